"""Streams equal batch: multi-batch runs with a stop and resume at a batch boundary.

The landed tables are split into several files per topic partition in offset
order, so each micro-batch holds the next stretch of every partition.
"""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_root
from tidewater.plans import entities, streams

CHUNKS = 6
T0 = 1_772_409_600  # the first second of the records made up here
RELAY_SCHEMA = ("id bigint, op string, before struct<id:bigint,name:string,email:string>, "
                "after struct<id:bigint,name:string,email:string>, key string, value string, "
                "file string, pos bigint, row int")


def _stage(spark, table, folder, topics=None, by_time=False):
    """Write ``table`` as CHUNKS files, chunk k holding the k-th stretch of offsets of every partition
    (or, ``by_time``, the k-th stretch of event time, so that no record is ever behind)."""
    df = spark.read.parquet(os.path.join(data_root(), "sf0.001", f"{table}.parquet"))
    if topics:
        df = df.filter(F.col("topic").isin(topics))
    w = (Window.orderBy("event_time") if by_time
         else Window.partitionBy("topic", "partition").orderBy("offset"))
    staged = df.withColumn("_chunk", F.floor((F.percent_rank().over(w) * 0.9999) * CHUNKS).cast("int"))
    for k in range(CHUNKS):
        (staged.filter(F.col("_chunk") == k).drop("_chunk").coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"chunk-{k}")))
    return [os.path.join(folder, f"chunk-{k}") for k in range(CHUNKS)]


@pytest.fixture(scope="module")
def entity_chunks(spark, tmp_path_factory):
    return _stage(spark, "topic_records", str(tmp_path_factory.mktemp("entity-chunks")),
                  ["user-events", "address-events"])


def _rows(df):
    return sorted(map(str, df.collect()))


def _not_behind(spark, chunks, folder, delay_us=86400 * 10**6):
    """The staged records that no batch treats as behind, landed as ``topic_records`` in ``folder``."""
    kept, seen_max = None, None
    for path in chunks:
        df = spark.read.parquet(path)
        if seen_max is not None:
            df = df.filter(F.unix_micros("event_time") >= seen_max - delay_us)
        kept = df if kept is None else kept.unionByName(df)
        batch_max = spark.read.parquet(path).agg(F.max(F.unix_micros("event_time"))).first()[0]
        seen_max = batch_max if seen_max is None else max(seen_max, batch_max)
    kept.write.parquet(os.path.join(folder, "topic_records.parquet"))
    return folder


@pytest.fixture(scope="module")
def timed_chunks(spark, tmp_path_factory):
    """The landed records in stretches of event time, so that none is ever behind."""
    return _stage(spark, "topic_records", str(tmp_path_factory.mktemp("timed-chunks")), by_time=True)


def test_history_stream_takes_the_backlog_that_is_not_behind(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    landed, late = (spark.read.parquet(f"{tables}/{t}_records.parquet") for t in ("topic", "late"))
    latest = landed.agg(F.max("event_time")).first()[0]
    kept = late.filter(F.col("event_time") >= F.lit(latest) - F.expr("interval 24 hours"))
    assert 0 < kept.count() < late.count()
    landed.unionByName(kept).write.parquet(str(tmp_path / "topic_records.parquet"))
    assert _rows(streams.run_enrich_history_stream(spark, tables)) == _rows(entities.run_enrich_history(spark, str(tmp_path)))


@pytest.fixture(scope="module")
def change_chunks(spark, tmp_path_factory):
    return _stage(spark, "change_feed", str(tmp_path_factory.mktemp("change-chunks")))
