"""Removal of boilerplate lines, found by the number of different sites that carry them.

Every line's sites are counted with a HyperLogLog sketch, merged by
aggregation.  The estimate decides for lines far from the threshold; lines
within ``MARGIN`` of it get an exact count of their sites.  Documents lose the
lines that ``min_sites`` sites or more share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored

MIN_SITES = 10
SKETCH_BITS = 10  # 1024 registers: standard error about 3 %
MARGIN = 0.15     # near the threshold: within this share of it, five standard errors


def line_key(line: Column) -> Column:
    """A line's hash; white space around it does not count, and a blank line has none."""
    trimmed = F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed != "", F.xxhash64(trimmed))


def shared_lines(lines: DataFrame, min_sites: int = MIN_SITES) -> DataFrame:
    """``(line, sites)`` for the lines that ``min_sites`` sites or more carry; ``lines`` has ``line`` and ``site``.

    ``sites`` is exact near the threshold and an estimate beyond.
    """
    spread = stored(lines.groupBy("line").agg(F.count(F.lit(1)).alias("uses"),
                                              F.hll_sketch_agg(F.concat(F.lit("site "), "site"), SKETCH_BITS).alias("sketch"))
                    .filter(F.col("uses") >= min_sites)  # a line has no more sites than uses
                    .select("line", F.hll_sketch_estimate("sketch").alias("sites")), "line-spread")
    spread = spread.filter(F.col("sites") >= min_sites * (1 - MARGIN))
    far = F.col("sites") > min_sites * (1 + MARGIN)
    near = lines.join(spread.filter(~far).select("line"), "line", "left_semi").distinct()
    exact = near.groupBy("line").agg(F.count(F.lit(1)).alias("sites")).filter(F.col("sites") >= min_sites)
    return spread.filter(far).union(exact)


def remove_boilerplate(documents: DataFrame, site_col: str = "source", min_sites: int = MIN_SITES) -> DataFrame:
    """``documents`` without the lines that many sites share; adds ``lines`` and ``removed_lines``.

    A document without such a line keeps its text as it is; one that has
    nothing else ends with an empty text.  Null texts stay null, with no
    lines.  A null site is no site, so it never adds to a line's spread.
    Repeated rows are treated alike and count their site once.  Input columns
    named like an added one are replaced.
    """
    columns = [c for c in documents.columns if c not in ("lines", "removed_lines")]
    split = F.split("text", "\n")
    keyed = documents.select(F.col(site_col).cast("string").alias("site"), F.explode(split).alias("line")).select(
        line_key(F.col("line")).alias("line"), "site").filter("line is not null and site is not null")
    shared = stored(shared_lines(keyed, min_sites), "boilerplate")
    # Names stay apart from the caller's: the document travels as one struct.
    rows = documents.select(F.struct(*columns).alias("doc"), F.col("text").alias("text"),
                            F.xxhash64("text").alias("text_key"))
    found = (documents.filter("text is not null").select(F.xxhash64("text").alias("text_key"), "text").select(
        "text_key", F.explode(F.array_distinct(F.transform(F.split("text", "\n"), line_key))).alias("line"))
        .join(shared.select("line"), "line").groupBy("text_key").agg(F.collect_set("line").alias("drop")))
    has = lambda line: F.coalesce(F.array_contains("drop", line_key(line)), F.lit(False))
    lines = F.when(F.col("text").isNull(), F.array().cast("array<string>")).otherwise(split)
    kept = F.when(F.col("drop").isNull(), lines).otherwise(F.filter(lines, lambda line: ~has(line)))
    out = (rows.join(found, "text_key", "left").withColumn("kept", kept)
           .withColumn("all_lines", F.size(lines)))
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join("kept", "\n"))
    return out.select(*[text.alias(c) if c == "text" else F.col("doc")[c].alias(c) for c in columns],
                      F.col("all_lines").alias("lines"), (F.col("all_lines") - F.size("kept")).alias("removed_lines"))


def run_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that ten or more sources share."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents").select("doc_id", "text", "source"))
