"""Health and sizing reports over landed topic data and routed records.

All reports are aggregations with partial (map-side) aggregation.  Where a
report needs an order inside a large group (a topic partition), it works in
two levels, per block of offsets and then over the small per-block table, so
that no single task receives a whole partition of a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import POSITION


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct records, gaps, repeated rows and time range."""
    per_offset = (records.groupBy(*POSITION)
                  .agg(F.count(F.lit(1)).alias("copies"),
                       F.min("event_time").alias("lo"), F.max("event_time").alias("hi")))
    return (per_offset.groupBy("topic", "partition")
            .agg(F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
                 F.count(F.lit(1)).alias("records"),
                 (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_rows"),
                 F.min("lo").alias("min_time"), F.max("hi").alias("max_time"))
            .withColumn("gaps", F.col("max_offset") - F.col("min_offset") + 1 - F.col("records"))
            .select("topic", "partition", "min_offset", "max_offset", "records", "gaps",
                    "repeated_rows", "min_time", "max_time"))


def partitions_with_gaps(ranges: DataFrame) -> DataFrame:
    """Only the partitions of ``partition_offset_ranges`` that miss offsets."""
    return ranges.filter(F.col("gaps") > 0)


def redelivered_messages(records: DataFrame) -> DataFrame:
    """Groups of records with equal topic, key, value and time at two or more positions."""
    grouped = (records.groupBy("topic", "key", "value", "event_time")
               .agg(F.array_distinct(F.collect_list(F.struct("partition", "offset"))).alias("pos")))
    return (grouped.filter(F.size("pos") >= 2)
            .select("topic", "key", "value", "event_time",
                    F.array_sort(F.transform("pos", lambda p: p["offset"])).alias("offsets"),
                    F.size("pos").alias("copies")))


def late_rows(records: DataFrame, delay_s: float = 600, block: int = 65536) -> DataFrame:
    """Records more than ``delay_s`` behind the greatest event_time of earlier offsets.

    Computed as a parallel prefix maximum: per block of ``block`` offsets the
    block's maximum, a running maximum over the small per-block table, and a
    running maximum inside each block.
    """
    delay_us = int(delay_s * 1_000_000)
    rows = records.select(*POSITION, "event_time").withColumn("_block", F.expr(f"offset div {block}"))
    blocks = rows.groupBy("topic", "partition", "_block").agg(F.max("event_time").alias("_bmax"))
    prior = Window.partitionBy("topic", "partition").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.withColumn("_before", F.max("_bmax").over(prior)).drop("_bmax")
    inner = (Window.partitionBy("topic", "partition", "_block").orderBy("offset")
             .rangeBetween(Window.unboundedPreceding, -1))
    with_max = (rows.join(carried, ["topic", "partition", "_block"])
                .withColumn("_prior", F.greatest(F.max("event_time").over(inner), F.col("_before"))))
    late = with_max.filter(F.unix_micros("_prior") - F.unix_micros("event_time") > delay_us)
    return (late.select(*POSITION, "event_time",
                        ((F.unix_micros("_prior") - F.unix_micros("event_time")) / 1e6).alias("lateness"))
            .dropDuplicates(list(POSITION)))


def topic_traffic_hourly(routed: DataFrame) -> DataFrame:
    """Per topic and hour: records, users, addresses, rejects and distinct keys."""
    keyed = F.when(F.col("route") != "rejected", F.col("user_id"))
    return (routed.groupBy("topic", F.date_trunc("hour", "event_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count(F.when(F.col("route") == "user", 1)).alias("users"),
                 F.count(F.when(F.col("route") == "address", 1)).alias("addresses"),
                 F.count(F.when(F.col("route") == "rejected", 1)).alias("rejected"),
                 F.count_distinct(keyed).alias("distinct_keys")))


def orphan_addresses(routed: DataFrame) -> DataFrame:
    """Keys that send addresses but never a user record."""
    is_addr = F.col("route") == "address"
    return (routed.groupBy("user_id")
            .agg(F.max((F.col("route") == "user").cast("int")).alias("_users"),
                 F.count(F.when(is_addr, 1)).alias("address_records"),
                 F.count_distinct(F.when(is_addr, F.col("address_id"))).alias("address_ids"),
                 F.min(F.when(is_addr, F.col("event_time"))).alias("first_time"),
                 F.max(F.when(is_addr, F.col("event_time"))).alias("last_time"))
            .filter((F.col("_users") == 0) & (F.col("address_records") > 0))
            .drop("_users"))


def top_users_by_addresses(routed: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` keys with the most distinct address ids (a top-k report)."""
    per_key = (routed.filter(F.col("route") == "address")
               .groupBy("user_id")
               .agg(F.count_distinct("address_id").alias("address_ids"),
                    F.count(F.lit(1)).alias("address_records")))
    top = per_key.orderBy(F.desc("address_ids"), F.desc("address_records"), F.asc("user_id")).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("address_ids"), F.desc("address_records"), F.asc("user_id"))).cast("int"))
    return ranked.select("rank", "user_id", "address_ids", "address_records")


def hot_keys(routed: DataFrame, threshold: float = 0.01, key: str = "user_id") -> DataFrame:
    """Keys holding at least ``threshold`` of the records, with their share.

    Exact counts per key with map-side combining; the total is the sum of
    those counts, a scalar subquery over the same aggregate (its exchange is
    reused, so the input is read once).
    """
    counts = routed.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.select(F.sum("n")).scalar()
    return (counts.withColumn("share", F.col("n") / total)
            .filter(F.col("share") >= threshold)
            .select(key, "share"))


def approx_distinct_daily(routed: DataFrame, key: str = "user_id", lg_k: int = 16) -> DataFrame:
    """Approximate distinct keys per UTC day.

    A HyperLogLog sketch with 2^lg_k buckets per day (lg_k 16: about 0.4 %
    standard error, at most 64 KB per sketch); sketches merge map-side, so
    only one small sketch per task and day is shuffled.  The prefix makes an
    empty key count, which a sketch would ignore.
    """
    return (routed.groupBy(F.to_date("event_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("k"), key), lg_k)).cast("double").alias("users")))
