"""Topic sources: landed topic data in files, or a live Kafka subscription.

Both give the same six columns (``RAW_RECORD_SCHEMA``), so every downstream
operator works on either.  A record is identified by its position
``(topic, partition, offset)``; a landed batch that was written twice repeats
positions, and ``distinct_positions`` keeps one row per position.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import POSITION, RAW_RECORD_SCHEMA
from ..session import TASK_BYTES, ensure_utc, keep_tasks_small, shuffle_in_proportion, stored_bytes

ENTITY_TOPICS = ("user-events", "address-events")


def _unique(topics: Iterable[str] | None) -> list[str] | None:
    return None if topics is None else list(dict.fromkeys(topics))


def read_landed(spark: SparkSession, path: str, topics: Iterable[str] | None = None) -> DataFrame:
    """Landed topic records under ``path`` with the declared schema.

    The topic filter is pushed down to the Parquet scan.
    """
    ensure_utc(spark)
    keep_tasks_small(spark)
    landed = spark.read.schema(RAW_RECORD_SCHEMA).parquet(path)
    wanted = _unique(topics)
    df = landed if wanted is None else landed.filter(F.col("topic").isin(wanted))
    pieces = -(-stored_bytes(spark, path) // TASK_BYTES)
    shuffle_in_proportion(spark, pieces)
    if pieces > 2 and pieces * largest_share(landed) > 2:
        # Copies of a record meet here, so removing them later takes no second shuffle.
        return df.repartition(max(pieces, spark.sparkContext.defaultParallelism), *POSITION)
    return spread(df)


def largest_share(landed: DataFrame) -> float:
    """The share of a table's rows that its largest task reads; only the files' row counts are read.

    Spark never divides a row group, so files with large ones leave most tasks
    without rows and a few with very many.
    """
    rows = landed.groupBy(F.spark_partition_id().alias("task")).count()
    return rows.agg(F.max("count") / F.sum("count")).first()[0] or 0.0


def spread(df: DataFrame) -> DataFrame:
    """Give per-record work (decoding) at least the cluster's default parallelism.

    A landed table stored as fewer splits than cores (one large row group)
    would otherwise be decoded by a handful of tasks; it is then dealt out
    round-robin.  A table already read by enough tasks is left as it is, so
    large inputs pay no extra shuffle.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def distinct_positions(df: DataFrame) -> DataFrame:
    """One row per ``(topic, partition, offset)``.

    Rows at one position are copies of the same record, so any one of them is
    kept.  This shuffles by position, which spreads evenly whatever the key skew.
    """
    return df.dropDuplicates(list(POSITION))


def topic_source(spark: SparkSession, path: str, topics: Iterable[str] = ENTITY_TOPICS) -> DataFrame:
    """Several topics as one feed of raw records, each position once."""
    return distinct_positions(read_landed(spark, path, topics)).select(*RAW_RECORD_SCHEMA.fieldNames())


def kafka_records(spark: SparkSession, bootstrap_servers: str, topics: Iterable[str],
                  group_id: str = "tidewater-consumer", starting_offsets: str = "latest",
                  streaming: bool = True, extra_options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to Kafka topics and return the six landed-record columns.

    The record timestamp becomes ``event_time``; key and value are read as text.
    Needs the Spark Kafka connector on the classpath.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(_unique(topics)))
              .option("groupIdPrefix", group_id)
              .option("startingOffsets", starting_offsets))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "topic", "partition", "offset",
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("event_time"),
    )
