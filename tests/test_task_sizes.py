"""What one task reads does not grow with the landed tables."""

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tidewater.session import TASK_BYTES, shuffle_in_proportion, stored_bytes
from tidewater.sources.topics import read_landed

READ, SHUFFLED = "spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def test_tasks_read_little_unless_the_session_says_otherwise(spark, tables_small):
    plain, own = spark.newSession(), spark.newSession()
    own.conf.set(READ, 1 << 20)
    for session in (plain, own):
        read_landed(session, f"{tables_small}/topic_records.parquet")
    assert [int(plain.conf.get(s)) for s in (READ, SHUFFLED)] == [TASK_BYTES, TASK_BYTES]
    assert [int(own.conf.get(s)) for s in (READ, SHUFFLED)] == [1 << 20, TASK_BYTES]


def test_larger_tables_are_shuffled_over_more_partitions(spark):
    session, setting = spark.newSession(), "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    shuffle_in_proportion(session, 3)
    assert session.conf.get(setting, None) is None
    shuffle_in_proportion(session, 450)
    shuffle_in_proportion(session, 30)
    assert session.conf.get(setting) == "900"


def test_large_sizes_of_the_session_are_lowered(spark, tables_small):
    session = spark.newSession()
    session.conf.set(READ, "128m")
    session.conf.set(SHUFFLED, "67108864b")
    read_landed(session, f"{tables_small}/topic_records.parquet")
    assert [int(session.conf.get(s)) for s in (READ, SHUFFLED)] == [TASK_BYTES, TASK_BYTES]


def test_partitions_that_are_not_put_together_grow_in_number_too(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    shuffle_in_proportion(session, 3)
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"
    shuffle_in_proportion(session, 450)
    assert session.conf.get("spark.sql.shuffle.partitions") == "900"


def test_a_large_row_group_is_dealt_over_tasks(spark, tmp_path):
    """Spark reads a row group in one task, which then must not decode and sort all of it."""
    rows = 6_000
    table = pa.table({
        "topic": ["user-events"] * rows, "partition": pa.array([0] * rows, pa.int32()), "offset": list(range(rows)),
        "key": [str(i) for i in range(rows)],
        "value": [os.urandom(4_000).hex() for _ in range(rows)],  # made up: random text stays large when compressed
        "event_time": pa.array([dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)] * rows, pa.timestamp("us", "UTC"))})
    path = str(tmp_path / "topic_records.parquet")
    pq.write_table(table, path, compression="zstd", row_group_size=rows)
    assert stored_bytes(spark, path) == os.path.getsize(path) > 2 * TASK_BYTES

    read = read_landed(spark.newSession(), path, ["user-events"])
    tasks = [r["count"] for r in read.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(tasks) == rows
    assert max(tasks) < rows / 2
    assert read.select("offset").distinct().count() == rows
