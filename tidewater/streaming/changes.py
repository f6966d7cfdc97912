"""Streaming jobs over a database change log and over the order topic.

* ``start_change_relay``: forward the users table's change events once each,
  keyed by id, in log order per id.  Redelivered events are recognised by a
  hash of their text, kept in state only within the watermark delay.
* ``start_changelog_merge``: merge each micro-batch into a keyed table; the
  table remembers each id's log position, so older or repeated events change
  nothing.
* ``start_order_validation``: validate each order record once, valid orders
  to the sink as JSON and the rest to a quarantine.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators import changes as C
from ..sinks.files import write_batch
from ..sinks.keyed_table import KeyedTable
from ..sinks.files import ProgressLog
from .common import trigger_options
from .entities import deduplicated_positions

USERS_TABLE = ("mydb.users",)
RELAY_COLUMNS = ("id", "op", "before", "after", "key", "value", "file", "pos", "row")


def users_change_events(raw: DataFrame, tables=USERS_TABLE) -> DataFrame:
    """Decoded change events of the listed tables (tombstones dropped), flattened."""
    return C.event_columns(C.filter_change_tables(C.decode_change_events(raw), tables))


def start_change_relay(raw: DataFrame, sink: str, checkpoint: str, delay: str = "24 hours",
                       available_now: bool = True) -> StreamingQuery:
    # Redeliveries repeat the event text; its hash is remembered for ``delay`` of arrival time.
    events = (users_change_events(raw).withColumn("event_hash", F.sha2(F.col("value"), 256))
              .withColumn("_arrival", F.current_timestamp()))
    unique = events.withWatermark("_arrival", delay).dropDuplicatesWithinWatermark(["event_hash"])

    def write(batch: DataFrame, batch_id: int) -> None:
        out = (batch.select(*RELAY_COLUMNS).repartition("id")
               .sortWithinPartitions("id", "file", "pos", "row"))
        write_batch(out, sink, batch_id)

    return (unique.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def start_changelog_merge(raw: DataFrame, table: KeyedTable, checkpoint: str, merge_events,
                          available_now: bool = True) -> StreamingQuery:
    """``merge_events(events, table)`` applies one batch's events to ``table``."""
    progress = ProgressLog(table.spark, f"{checkpoint}/merged")

    def write(batch: DataFrame, batch_id: int) -> None:
        if progress.done(batch_id):
            return
        version = merge_events(C.unique_events(users_change_events(batch)), table)
        progress.commit(batch_id, {"version": version})

    return (raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())


def start_order_validation(raw: DataFrame, validate, write_validated, sink: str, quarantine: str,
                           checkpoint: str, delay: str = "24 hours", available_now: bool = True) -> StreamingQuery:
    """``validate(records)`` gives validated rows; ``write_validated`` writes both outputs of a batch."""
    records = deduplicated_positions(raw, delay)

    def write(batch: DataFrame, batch_id: int) -> None:
        validated = validate(batch).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            write_validated(validated, sink, quarantine, batch_id)
        finally:
            validated.unpersist()

    return (records.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger_options(available_now)).start())
