"""A declared job with a user-written source, step and sink: each user's settled row after changes in the database.

The change log is read as a stream of user rows, debounced per user, and
published without the rows that only the first snapshot brought.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_folder
from ..sinks.files import read_committed, write_batch
from ..streaming.changes import users_change_events
from ..streaming.common import landed_stream, run_until_done
from .common import table_path
from .jobs import start_declared_stream

LOG_POSITION = ("phase", "file", "pos", "row")
SETTLED_SCHEMA = "user_id string, name string, email string, op string, changed_at timestamp, emitted_at timestamp"


def changed_users(spark: SparkSession, config: Mapping) -> DataFrame:
    """Source: a row per change event of the users table, with its place in the log."""
    events = users_change_events(landed_stream(spark, config["path"], max_files_per_trigger=config.get("files_per_batch")))
    snapshot = F.col("op") == "r"
    return events.select(F.col("id").cast("string").alias("user_id"), "after.name", "after.email", "op",
                         F.timestamp_millis("event.source.ts_ms").alias("changed_at"), F.when(snapshot, 0).otherwise(1).alias("phase"),
                         *[F.when(~snapshot, F.col(c)).alias(c) for c in ("file", "pos", "row")])


def without_snapshot(df: DataFrame) -> DataFrame:
    """Step: only rows that a change brought."""
    return df.filter(F.col("op") != "r").drop(*LOG_POSITION)


def to_folder(df: DataFrame, batch_id: int, path: str) -> None:
    """Sink: the rows as Parquet, each batch once."""
    write_batch(df, path, batch_id)


def run_custom_plugin_job(spark: SparkSession, tables: str, folder: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Run the declared job until the landed log is consumed; run again on ``folder``, it goes on where it was."""
    base = folder or new_run_folder(spark, "settled-changes")
    declaration = {
        "pipeline": {"name": "settled-changes", "parallelism": 2},
        "source": {"type": changed_users, "config": {"path": table_path(tables, "change_feed"), "files_per_batch": files_per_batch}},
        "processors": [
            {"type": "deduplication-processor", "enabled": True,
             "config": {"timeout_minutes": 1, "time_column": "changed_at", "order_columns": LOG_POSITION}},
            {"type": without_snapshot, "enabled": True},
        ],
        "sinks": [{"type": to_folder, "enabled": True, "config": {"path": f"{base}/settled"}}],
    }
    query, finish = start_declared_stream(spark, declaration, base, available_now=True)
    run_until_done(query)
    finish()
    return read_committed(spark, f"{base}/settled", SETTLED_SCHEMA)
