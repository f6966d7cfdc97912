"""Queries and jobs over the users table: exports (``users_v1``, ``users_v2``) and its change log (``change_feed``)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes as C
from ..schemas import POSITION
from ..session import new_run_folder
from ..sinks.files import committed_batches, read_committed, write_batch
from ..sinks.keyed_table import KeyedTable
from ..sources.tables import key_ranges, read_export_by_key_ranges
from ..sources.topics import read_landed
from .common import table_path

USERS_TABLE = ("mydb.users",)
EVENT_COLUMNS = ("seq", "id", "op", "before", "after", "ts_ms", "file", "pos", "row")
RELAY_COLUMNS = ("id", "op", "before", "after", "key", "value")


def read_users(spark: SparkSession, tables: str, name: str, num_partitions: int | None = None) -> DataFrame:
    return read_export_by_key_ranges(spark, table_path(tables, name), "id", num_partitions)


def change_records(spark: SparkSession, tables: str, feed: str = "change_feed") -> DataFrame:
    return read_landed(spark, table_path(tables, feed))


def users_events(spark: SparkSession, tables: str, tables_listed: Sequence[str] = USERS_TABLE,
                 feed: str = "change_feed") -> DataFrame:
    """Distinct, flattened change events of the listed tables (tombstones and redeliveries dropped)."""
    events = C.filter_change_tables(C.decode_change_events(change_records(spark, tables, feed)), tables_listed)
    return C.event_columns(C.unique_events(events))


def log_order(restarts: int = 0) -> Column:
    """The order in which events apply: snapshot reads first, then log position.

    ``restarts`` counts the new snapshots that the log has begun with since the
    first one; all events behind a new snapshot come after those before it.
    """
    snapshot = F.col("op") == "r"
    return F.struct((F.when(snapshot, 0).otherwise(1) + F.lit(2 * restarts)).alias("phase"),
                    F.when(~snapshot, F.col("file")).alias("file"),
                    F.when(~snapshot, F.col("pos")).alias("pos"),
                    F.when(~snapshot, F.col("row")).alias("row"),
                    F.when(snapshot, F.col("id")).alias("id"))


def run_table_snapshot(spark: SparkSession, tables: str, table: str = "users_v2",
                       num_partitions: int = 8) -> DataFrame:
    return C.table_snapshot(read_users(spark, tables, table, num_partitions))


def run_snapshot_key_ranges(spark: SparkSession, tables: str, table: str = "users_v2", ranges: int = 16) -> DataFrame:
    """Key ranges of similar row counts, by which the table's snapshot can be read in parallel."""
    return key_ranges(read_users(spark, tables, table).select("id"), "id", ranges)


def run_change_capture(spark: SparkSession, tables: str) -> DataFrame:
    return C.change_capture(read_users(spark, tables, "users_v1"), read_users(spark, tables, "users_v2"))


def run_changelog_source(spark: SparkSession, tables: str) -> DataFrame:
    return C.sequence_events(users_events(spark, tables)).select(*EVENT_COLUMNS)


def run_filter_change_tables(spark: SparkSession, tables: str,
                             listed: Sequence[str] = USERS_TABLE) -> DataFrame:
    events = C.filter_change_tables(C.decode_change_events(change_records(spark, tables)), listed)
    return events.select(*POSITION, F.col("event.source.db").alias("db"),
                         F.col("event.source.table").alias("table"), F.col("event.op").alias("op"))


def run_encode_changes(spark: SparkSession, tables: str) -> DataFrame:
    captured = run_change_capture(spark, tables)
    return captured.select("id", "op", C.encode_change(F.col("op"), F.col("before"), F.col("after")).alias("value"))


def run_change_counts_by_op(spark: SparkSession, tables: str) -> DataFrame:
    events = C.unique_events(C.decode_change_events(change_records(spark, tables)))
    return (events.groupBy(F.col("event.source.db").alias("db"), F.col("event.source.table").alias("table"),
                           F.col("event.op").alias("op"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.timestamp_millis(F.min("event.ts_ms")).alias("first_ts"),
                 F.timestamp_millis(F.max("event.ts_ms")).alias("last_ts")))


def run_user_version_history(spark: SparkSession, tables: str) -> DataFrame:
    return C.version_history(C.sequence_events(users_events(spark, tables)))


def run_changelog_continuity_check(spark: SparkSession, tables: str) -> DataFrame:
    return C.continuity_problems(C.sequence_events(users_events(spark, tables)))


def run_snapshot_reconciliation(spark: SparkSession, tables: str) -> DataFrame:
    snap = users_events(spark, tables).filter(F.col("op") == "r").select("after.*")
    return C.reconcile(read_users(spark, tables, "users_v2"), snap)


def merge_change_log(events: DataFrame, target: KeyedTable, restarts: int = 0) -> int:
    """Upsert and delete the events' rows into ``target`` by id, skipping older positions."""
    return target.merge(events.select("id", F.col("after.name").alias("name"), F.col("after.email").alias("email"),
                                      "op", "file", "pos", "row"),
                        position=log_order(restarts), deleted=F.col("op") == "d")


def recovered_rows(old: DataFrame, events: DataFrame) -> DataFrame:
    """What a table missed while its change log lost events, from the log that begins anew with a snapshot.

    ``old`` is the table before the outage, ``events`` the new log alone.  One
    row per id that differs, or whose new events do not continue from one
    another (``breaks``), with the position of the id's last new event.  An old
    row that the new log never mentions was deleted during the outage.
    """
    image = F.struct("id", "name", "email")
    last = events.groupBy("id").agg(F.max_by(F.struct("op", "after", "file", "pos", "row"), log_order()).alias("last"))
    new = last.select("id", F.when(F.col("last.op") != "d", F.col("last.after")).alias("after"), "last.file", "last.pos", "last.row")
    breaks = C.continuity_problems(C.sequence_events(events)).groupBy("id").agg(F.count(F.lit(1)).alias("breaks"))
    both = old.select("id", image.alias("before")).join(new, "id", "full_outer").join(breaks, "id", "left")
    before, after = F.col("before"), F.col("after")
    differs = ~(before["name"].eqNullSafe(after["name"]) & before["email"].eqNullSafe(after["email"]))
    op = (F.when(before.isNull() & after.isNotNull(), "c").when(before.isNotNull() & after.isNull(), "d")
          .when(before.isNotNull() & differs, "u"))
    return (both.withColumns({"op": op, "breaks": F.coalesce("breaks", F.lit(0)).cast("bigint")})
            .filter(F.col("op").isNotNull() | (F.col("breaks") > 0)))


def run_changelog_recovery_job(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Bring the users table back in step after an outage of its change log; returns the corrections.

    The table is merged from the old log, then only the corrections are applied
    to it, deletes included.  Later events of the new log merge as usual.
    """
    base = folder or new_run_folder(spark, "users-recovery")
    table = users_table(spark, f"{base}/users")
    if not committed_batches(spark, f"{base}/corrections"):
        merge_change_log(users_events(spark, tables), table)
        rows = recovered_rows(table.read(), users_events(spark, tables, feed="resumed_feed"))
        write_batch(rows.select("id", "op", "before", "after", "breaks", "file", "pos", "row"), f"{base}/corrections", 0)
    image = "struct<id:bigint,name:string,email:string>"
    stored = read_committed(spark, f"{base}/corrections", f"id bigint, op string, before {image}, after {image}, breaks bigint, "
                                                          "file string, pos bigint, row int")
    # A row of the snapshot has no place in the log behind it; a missing row was gone by then.
    merge_change_log(stored.filter(F.col("op").isNotNull()), table, restarts=1)
    return stored.select("id", "op", "before", "after", "breaks")


def users_table(spark: SparkSession, folder: str) -> KeyedTable:
    return KeyedTable(spark, folder, "id", ["id", "name", "email"],
                      "struct<phase:int,file:string,pos:bigint,row:int,id:bigint>")


def run_changelog_merge_job(spark: SparkSession, tables: str, target: str | None = None) -> DataFrame:
    """Rebuild the users table by merging its change log into a keyed target table."""
    table = users_table(spark, target or new_run_folder(spark, "users-table"))
    merge_change_log(users_events(spark, tables), table)
    return table.read()


def run_user_change_relay_job(spark: SparkSession, tables: str, sink: str | None = None,
                              num_partitions: int = 8) -> DataFrame:
    """Snapshot ``users_v1`` then publish the changes up to ``users_v2``, keyed by id.

    The snapshot is sink batch 0 and the changes batch 1, so a consumer reads
    the snapshot first, and a rerun skips batches already committed.
    """
    target = sink or new_run_folder(spark, "user-changes")
    old = read_users(spark, tables, "users_v1", num_partitions)
    snapshot = C.table_snapshot(old).select("id", "op", "before", "after")
    captured = C.change_capture(old, read_users(spark, tables, "users_v2"))
    schema = None
    for batch_id, events in enumerate((snapshot, captured)):
        keyed = events.select(*RELAY_COLUMNS[:4], C.key_json(F.col("id")).alias("key"),
                              C.encode_change(F.col("op"), F.col("before"), F.col("after")).alias("value"))
        schema = keyed.schema
        write_batch(keyed, target, batch_id)
    return read_committed(spark, target, schema)


def run_changelog_forward_job(spark: SparkSession, tables: str, sink: str | None = None) -> DataFrame:
    """Forward each users change event once, in log order, keyed by id, to a sink."""
    target = sink or new_run_folder(spark, "user-changes")
    events = C.sequence_events(users_events(spark, tables))
    # All events of one id go to one writer partition, in seq order.
    out = (events.select("seq", "id", "op", "before", "after", "key", "value")
           .repartition("id").sortWithinPartitions("id", "seq"))
    write_batch(out, target, 0)
    return read_committed(spark, target, out.schema)

