"""Correcting published enrichment rows after late records arrive.

An enrichment row depends on the records of its user within the retention
before it and, through the debounce, on those of the quiet period behind it.
So a late record can only change rows of its user in a bounded stretch of time.
Only those stretches are computed, once without and once with the late
records, and the difference of the two is the correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .enrich import ENRICHED_COLUMNS, SECOND_US, enrich_debounced

SPAN_US = 3600 * SECOND_US


def _spans(time: str, back_us: int, ahead_us: int) -> Column:
    """The spans of time from ``back_us`` before ``time`` to ``ahead_us`` after it, one per row."""
    t = f"unix_micros({time})"
    return F.explode(F.expr(f"sequence(({t} - {back_us}) div {SPAN_US}, ({t} + {ahead_us}) div {SPAN_US})")).alias("span")


def enrichment_corrections(published: DataFrame, late: DataFrame, delay_s: float = 30, retention_s: float = 3600,
                           quiet_s: float = 60) -> DataFrame:
    """Rows to ``withdraw`` from and to ``add`` to the debounced enrichment of ``published`` once ``late`` has arrived.

    Both are routed entity records (``routing.routed_entities``), no position
    in both.  Rows compare in all columns, null equal to null; a row that occurs
    several times is withdrawn or added as often as its number differs.
    """
    reach_us, quiet_us = int(max(delay_s, retention_s) * SECOND_US), int(quiet_s * SECOND_US)
    touched = late.select("user_id", _spans("event_time", quiet_us, reach_us)).distinct()
    # What the rows of a touched span depend on; the enrichment drops the copies that lie in several spans.
    # They are matched per user and span only, so that a busy user is dealt over tasks.
    needed = (published.select("*", _spans("event_time", quiet_us, reach_us))
              .join(touched, ["user_id", "span"], "left_semi").drop("span"))

    def rows(records: DataFrame, weight: int) -> DataFrame:
        enriched = enrich_debounced(records, delay_s, retention_s, quiet_s).select(*ENRICHED_COLUMNS, "emitted_at")
        own = enriched.withColumn("span", F.expr(f"unix_micros(enriched_at) div {SPAN_US}"))
        return own.join(touched, ["user_id", "span"], "left_semi").select(*enriched.columns, F.lit(weight).alias("weight"))

    columns = [*ENRICHED_COLUMNS, "emitted_at"]
    # The late records around touched spans are all needed: each touches every span that it reaches.
    difference = rows(needed, -1).union(rows(needed.unionByName(late.select(*needed.columns)), 1)).groupBy(*columns).agg(
        F.sum("weight").alias("weight"))
    return difference.filter("weight <> 0").select(
        F.when(F.col("weight") < 0, "withdraw").otherwise("add").alias("change"), *columns,
        F.explode(F.array_repeat(F.lit(0), F.abs("weight").cast("int"))).alias("_")).drop("_")
