"""Exact duplicates by most-significant-first radix partitioning of the text's bytes.

Documents are split by their first block of bytes; every group that still
holds several documents is split by its next block, and so on.  A group is
decided when one document is left in it or when its texts have ended, which
makes them equal byte for byte.  No digest decides equality.

Blocks grow eightfold, so a text of n bytes needs about log8(n) levels, and
each level reads only the documents that still share everything before it.
A level counts its groups with map-side aggregation and joins the counts
back; a group holding a third of all documents is one row on the counted
side, and the joined side can be split over many tasks.  The documents are
read several times, so they should be a stored table.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.membership import mark_likely
from tidewater.llm.storage import read_table, stored

WHITE_SPACE = r"[\x20\x09-\x0D]+"
FIRST_BLOCK = 64
GROWTH = 8
VERDICT = ["keep_id", "group_size", "kept"]


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; null is the empty text."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def mark_exact_copies(documents: DataFrame, text: Column, id_col: str = "doc_id",
                      columns: list[str] | None = None) -> DataFrame:
    """Return ``columns`` of every row (all by default) with ``keep_id``, ``group_size`` and ``kept``.

    ``text`` is the column compared; it need not be returned.  Of equal texts the row with the smallest id stays.  Null and
    empty texts are equal.  A null id comes after all others, so it stays only
    in a group that has no id at all.  Rows that repeat an id and a text are
    copies like any others: exactly one row of a group has ``kept`` set.
    Input columns named like a verdict column are replaced.
    """
    columns = [c for c in columns or documents.columns if c not in VERDICT]
    rows = documents.select(F.struct(*columns).alias("doc"), F.col(id_col).alias("id"),
                            F.coalesce(text, F.lit("")).cast("binary").alias("body"))
    rows = rows.withColumn("path", F.substring("body", 1, FIRST_BLOCK))
    # Stored, so that a join with very many texts of one beginning can be split over tasks.
    heads = stored(rows.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("path", F.lit(False).alias("alone")),
                   "exact-heads")
    # Most texts begin like no other: they are decided where they are and never moved.
    rows = mark_likely(rows, "path", heads.select("path"))
    alone = F.coalesce("alone", F.lit(True))
    first = stored(
        rows.filter("likely").join(heads, "path", "left").select(
            "doc", "id", F.monotonically_increasing_id().alias("row"), alone.alias("done"),
            F.when(~alone, F.col("path")).alias("path"),
            F.when(~alone, F.expr(f"substring(body, {FIRST_BLOCK + 1})")).alias("rest")),
        "exact-copies")
    decided = [part.select("doc", F.col("id").alias("keep_id"), F.lit(1).cast("bigint").alias("group_size"), F.lit(True).alias("kept"))
               for part in (rows.filter("not likely"), first.filter("done"))]
    open_rows, width = first.filter("not done").drop("done"), FIRST_BLOCK * GROWTH
    while not open_rows.isEmpty():
        level = _split(open_rows, width)
        decided.append(level.filter("done").select("doc", "keep_id", "group_size", "kept"))
        open_rows, width = level.filter("not done").select("doc", "id", "row", "path", "rest"), width * GROWTH
    return reduce(DataFrame.unionAll, decided).select("doc.*", *VERDICT)


def _split(rows: DataFrame, width: int) -> DataFrame:
    """Split every group of ``rows`` (equal ``path``) by the next ``width`` bytes of ``rest``."""
    rows = rows.withColumns({"block": F.substring("rest", 1, width), "ended": F.octet_length("rest") <= width})
    keys = ["path", "block", "ended"]
    groups = stored(rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("group_size"),
        F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("first")).filter("group_size > 1"), "exact-groups")
    alone = F.col("group_size").isNull()
    done = F.col("ended") | alone
    return stored(
        rows.join(groups, keys, "left").select(
            "doc", "id", "row", done.alias("done"), F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
            F.when(alone, F.col("id")).otherwise(F.col("first.id")).alias("keep_id"),
            (alone | (F.col("row") == F.col("first.row"))).alias("kept"),
            # The first row's number names the group from here on.
            F.when(~done, F.col("first.row").cast("string").cast("binary")).alias("path"),
            F.when(~done, F.expr(f"substring(rest, {width + 1})")).alias("rest")),
        "exact-copies")


def drop_exact_copies(documents: DataFrame) -> DataFrame:
    """One row of every group of equal texts, with the columns of ``documents``."""
    return mark_exact_copies(documents, normalised(F.col("text"))).filter("kept").select(*documents.columns)


def run_exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the copy that stays for it and the digest of its normalised text."""
    text = normalised(F.col("text"))
    documents = read_table(spark, tables_dir, "documents").withColumn("text_sha256", F.sha2(text, 256))
    marked = mark_exact_copies(documents, text, columns=["doc_id", "text_sha256"])
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
