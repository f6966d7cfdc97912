"""Credentials in texts: single finds, and parts that only mean something together.

Assignments of secrets, access identifiers and long hexadecimal strings are
reported wherever they stand.  Weaker candidates are parts of a credential
set: a login name, an opaque token, an endpoint's address.  They are reported
only when at most ``SCOPE`` characters lie between them and complementary
parts: a login next to a secret, a token next to an identifier, an endpoint
next to both.  The parts meet in an interval join on (document, stretch of
``SCOPE`` characters), where each part is in every stretch that it touches.

Everything runs in the engine's own string and array functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored

SCOPE = 200
_VALUE = r"""["']?\x20*[:=]\x20*["']?"""
#: kind: pattern, group that is measured, least length of it.  Order settles equal starts.
STRONG = {
    "assign": (rf"(?i:password|passwd|secret|token|api_?key){_VALUE}([A-Za-z0-9+/_.=-]+)", 1, 12),
    # The longest possible run is taken either way, so a length in the pattern finds what a later test would.
    "access": (r"AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{16,}", 0, 16),
}
WEAK = {
    "login": (rf"\b(?i:user|username|user_?id|login|account|client_?id){_VALUE}([A-Za-z0-9_.@+-]+)", 1, 3),
    "opaque": (r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*[0-9])(?=[a-z0-9+/_-]*[A-Z])(?=[A-Z0-9+/_-]*[a-z])"
               r"[A-Za-z0-9+/_-]{20,}={0,2}", 0, 20),
    "endpoint": (r"\b[a-z][a-z0-9+.-]{1,15}://[^\x00-\x20\"'<>]+", 0, 8),
}
KINDS = [*STRONG, *WEAK]
IDENTIFIERS, SECRETS = ["access", "login"], ["assign", "hex", "opaque"]


def _matches(text: Column, kind: str) -> Column:
    """Per match of a kind's pattern: its number, the characters before it since the last one, and its lengths."""
    pattern, group, _ = (STRONG | WEAK)[kind]
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    found = F.transform(F.arrays_zip(F.split(text, pattern).alias("gap"), whole.alias("whole"), measured.alias("value")),
                        lambda m, i: F.struct(F.lit(kind).alias("kind"), i.alias("number"), F.length(m["gap"]).alias("gap"),
                                              F.length(m["whole"]).alias("length"), F.length(m["value"]).alias("measured")))
    # The last gap has no match behind it.  Most texts have no match at all and are not split.
    return F.when(F.regexp_like(text, F.lit(pattern)), F.filter(found, lambda m: m["length"].isNotNull())).otherwise(
        F.array().cast("array<struct<kind:string,number:int,gap:int,length:int,measured:int>>"))


def _located(matches: DataFrame) -> DataFrame:
    """``(row, kind, start, end)`` in characters for the matches that are long enough."""
    so_far = Window.partitionBy("row", "kind").orderBy("number")
    end = F.sum(F.col("gap") + F.col("length")).over(so_far)
    least = F.create_map(*[F.lit(x) for k, v in (STRONG | WEAK).items() for x in (k, v[2])])
    return (matches.withColumn("end", end).filter(F.col("measured") >= least[F.col("kind")])
            .select("row", "kind", (F.col("end") - F.col("length")).alias("start"), "end"))


def _in_company(parts: DataFrame) -> DataFrame:
    """The weak parts that have complementary parts within ``SCOPE`` and overlap no strong one."""
    stretches = lambda beyond: F.explode(F.sequence(F.floor(F.col("start") / SCOPE) - beyond, F.floor(F.col("end") / SCOPE) + beyond))
    weak = parts.filter(F.col("kind").isin(*WEAK)).withColumn("stretch", stretches(1))
    others = parts.select("row", F.col("kind").alias("other"), F.col("start").alias("other_start"),
                          F.col("end").alias("other_end"), stretches(0).alias("stretch"))
    near = (F.col("other_start") - F.col("end") <= SCOPE) & (F.col("start") - F.col("other_end") <= SCOPE)
    covers = F.col("other").isin(*STRONG) & (F.col("other_start") < F.col("end")) & (F.col("other_end") > F.col("start"))
    # Two weak readings of the same characters are no company for each other.
    apart = (F.col("other_start") >= F.col("end")) | (F.col("other_end") <= F.col("start"))
    met = weak.join(others, ["row", "stretch"]).filter(near).groupBy("row", "kind", "start", "end").agg(
        F.bool_or(covers).alias("covered"), F.bool_or(apart & F.col("other").isin(*IDENTIFIERS)).alias("identifier"),
        F.bool_or(apart & F.col("other").isin(*SECRETS)).alias("secret"))
    complete = ((F.col("kind") == "login") & F.col("secret") | (F.col("kind") == "opaque") & F.col("identifier")
                | (F.col("kind") == "endpoint") & F.col("secret") & F.col("identifier"))
    return met.filter(complete & ~F.col("covered")).select("row", "kind", "start", "end")


def find_credentials(documents: DataFrame, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """Return ``columns`` of every row (all by default) and ``credentials``: an array of (``start``, ``kind``, ``end``), by start and then kind.

    Positions count characters, the end exclusive.  Null and empty texts have
    none.  Repeated rows are searched each on its own.  An input column of
    that name is replaced.
    """
    columns = [c for c in columns or documents.columns if c != "credentials"]
    text = F.coalesce(text_col, F.lit(""))
    rows = stored(documents.select(F.struct(*columns).alias("doc"),
                                   F.monotonically_increasing_id().alias("row"),
                                   F.concat(*[_matches(text, k) for k in KINDS]).alias("matches")), "credentials")
    parts = stored(_located(rows.select("row", F.inline("matches"))), "credential-parts")
    spans = parts.filter(F.col("kind").isin(*STRONG)).union(_in_company(parts))
    order = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    per_row = spans.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "kind", "end")))
                                       .alias("credentials"))
    empty = F.array().cast("array<struct<start:bigint,order:bigint,kind:string,end:bigint>>")
    found = F.transform(F.coalesce("credentials", empty), lambda s: F.struct(s["start"], s["kind"], s["end"]))
    return rows.join(per_row, "row", "left").select("doc.*", found.alias("credentials"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def run_credentials(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its credentials: counts and a digest of the single finds, and all spans."""
    found = find_credentials(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    spans = F.col("credentials")
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    strong = F.filter(spans, lambda s: s["kind"].isin(*STRONG))
    return found.select("doc_id", *map(count, STRONG), F.sha2(_joined(strong), 256).alias("base_sha256"),
                        _joined(spans).alias("spans"))
