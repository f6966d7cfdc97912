"""Change events of a keyed table: snapshots, version comparison and change logs.

Change events use the public Debezium envelope: ``before`` and ``after`` row
images, ``source`` (database, table and log position), ``op`` (``r``
snapshot read, ``c`` insert, ``u`` update, ``d`` delete), ``ts_ms`` and
``transaction``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CHANGE_EVENT_SCHEMA, USER_ROW
from .ordering import number_rows, with_neighbour

IMAGE_FIELDS = tuple(USER_ROW.fieldNames())


def row_image(df_cols: Sequence[str] = IMAGE_FIELDS) -> Column:
    return F.struct(*[F.col(c) for c in df_cols])


def table_snapshot(table: DataFrame, db: str = "mydb", name: str = "users", key: str = "id",
                   ts_ms: Column | None = None, columns: Sequence[str] = IMAGE_FIELDS) -> DataFrame:
    """One snapshot event (``op = 'r'``) per table row, all at one snapshot instant.

    The instant defaults to the query's start time, which Spark fixes once per query.
    """
    instant = ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())
    image = row_image(columns)
    return table.select(
        F.col(key).alias("id"), F.lit("r").alias("op"),
        F.lit(None).cast(image_type(table, columns)).alias("before"), image.alias("after"),
        F.lit(db).alias("db"), F.lit(name).alias("table"), instant.cast("bigint").alias("ts_ms"))


def image_type(table: DataFrame, columns: Sequence[str]):
    return table.select(row_image(columns)).schema[0].dataType


def change_capture(old: DataFrame, new: DataFrame, key: str = "id",
                   columns: Sequence[str] = IMAGE_FIELDS) -> DataFrame:
    """Inserts, updates and deletes that turn ``old`` into ``new``, compared by ``key``.

    Values compare exactly and null-safely.  The job fails when a key repeats in
    either version; the check rides on the per-key aggregation that also feeds
    the join, so both sides are shuffled by key once.
    """
    values = [c for c in columns if c != key]

    def side(df: DataFrame, tag: str) -> DataFrame:
        return (df.groupBy(key)
                .agg(F.count(F.lit(1)).alias(f"{tag}_n"), F.first(row_image(columns)).alias(tag)))

    joined = side(old, "before").join(side(new, "after"), key, "full_outer")
    repeated = (F.coalesce(F.col("before_n"), F.lit(0)) > 1) | (F.coalesce(F.col("after_n"), F.lit(0)) > 1)
    same = F.lit(True)
    for c in values:
        same = same & F.col("before")[c].eqNullSafe(F.col("after")[c])
    op = (F.when(repeated, F.raise_error(F.concat(F.lit(f"{key} repeats in a table version: "),
                                                   F.col(key).cast("string"))))
          .when(F.col("before").isNull(), F.lit("c"))
          .when(F.col("after").isNull(), F.lit("d"))
          .when(~same, F.lit("u")))
    return (joined.withColumn("op", op).filter(F.col("op").isNotNull())
            .select(F.col(key).alias("id"), "op", "before", "after"))


def decode_change_events(records: DataFrame, value: str = "value") -> DataFrame:
    """Parse change-event JSON with the declared envelope schema into ``event``.

    Tombstones (null values) are dropped.
    """
    return (records.filter(F.col(value).isNotNull())
            .withColumn("event", F.from_json(F.col(value), CHANGE_EVENT_SCHEMA, {"mode": "PERMISSIVE"})))


def filter_change_tables(events: DataFrame, tables: Sequence[str] = ("mydb.users",)) -> DataFrame:
    """Only events whose ``db.table`` is listed (exact, case-sensitive)."""
    qualified = F.concat_ws(".", F.col("event.source.db"), F.col("event.source.table"))
    return events.filter(F.col("event.source.db").isNotNull() & F.col("event.source.table").isNotNull()
                         & qualified.isin(list(tables)))


def unique_events(events: DataFrame, value: str = "value") -> DataFrame:
    """One row per distinct event text: redeliveries repeat the text exactly."""
    return events.dropDuplicates([value])


def event_columns(events: DataFrame) -> DataFrame:
    """Flatten decoded events into id, op, images, ts_ms and log position."""
    e = F.col("event")
    return events.select(
        "*",
        F.coalesce(e["after"]["id"], e["before"]["id"]).alias("id"),
        e["op"].alias("op"), e["before"].alias("before"), e["after"].alias("after"),
        e["ts_ms"].alias("ts_ms"), e["source"]["file"].alias("file"), e["source"]["pos"].alias("pos"),
        e["source"]["row"].alias("row"))


def sequence_events(events: DataFrame, id_block: int = 1 << 20, pos_block: int = 1 << 30) -> DataFrame:
    """Number flattened events 1, 2, ... : snapshot reads first by id, then the rest in log order.

    The numbering is a parallel prefix count (``ordering.number_rows``).  A
    block is a range of ``id_block`` snapshot ids or ``pos_block`` bytes of
    one log file, so the per-block count table stays small (about one row per
    log file) while each block is numbered by its own task.
    """
    snapshot = F.col("op") == "r"
    phase = F.when(snapshot, F.lit(0)).otherwise(F.lit(1))
    block_of = F.struct(phase.alias("p"),
                        F.when(snapshot, F.lit("")).otherwise(F.col("file")).alias("f"),
                        F.when(snapshot, F.expr(f"id div {id_block}"))
                        .otherwise(F.expr(f"pos div {pos_block}")).alias("b"))
    order = [phase, F.when(snapshot, F.col("id")), F.when(~snapshot, F.col("file")),
             F.when(~snapshot, F.col("pos")), F.when(~snapshot, F.col("row")), F.col("value")]
    return number_rows(events, order, block_of, out="seq")


def version_history(events: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Each id's versions with validity intervals, from sequenced events.

    Every r, c or u event opens a version holding its after image; the id's
    next event closes it; a delete opens none.
    """
    nexts = with_neighbour(events.select("id", "seq", "op", "after", "ts_ms"), "id", "seq", ["ts_ms"], block,
                           direction="next", prefix="next_")
    opened = nexts.filter(F.col("op") != "d")
    numbered = number_rows(opened, [F.col("seq")], F.expr(f"seq div {block}"), key="id", out="version")
    return numbered.select(
        "id", F.col("version").cast("int").alias("version"), "op",
        F.col("after.name").alias("name"), F.col("after.email").alias("email"),
        F.timestamp_millis("ts_ms").alias("valid_from"),
        F.when(F.col("next_exists"), F.timestamp_millis("next_ts_ms")).alias("valid_to"))


def continuity_problems(events: DataFrame, block: int = 1 << 16) -> DataFrame:
    """Events that do not continue from the previous image of their row."""
    prev = with_neighbour(events.select("seq", "id", "op", "before", "after"), "id", "seq", ["op", "after"], block)
    live = F.col("prev_exists") & (F.col("prev_op") != "d")
    same = F.col("before").eqNullSafe(F.col("prev_after"))
    problem = (F.when(F.col("op").isin("u", "d") & ~live, F.lit("no_prior_row"))
               .when(F.col("op").isin("u", "d") & ~same, F.lit("before_mismatch"))
               .when(F.col("op").isin("r", "c") & live, F.lit("already_present")))
    return prev.withColumn("problem", problem).filter(F.col("problem").isNotNull()).select("seq", "id", "op", "problem")


def encode_change(op: Column, before: Column, after: Column, db: str = "mydb", table: str = "users",
                  ts_ms: Column | None = None, source: Column | None = None) -> Column:
    """Change-event JSON text with null members written out."""
    src = source if source is not None else F.struct(
        F.lit("tidewater").alias("connector"), F.lit(db).alias("db"), F.lit(table).alias("table"))
    envelope = F.struct(before.alias("before"), after.alias("after"), src.alias("source"), op.alias("op"),
                        (ts_ms if ts_ms is not None else F.unix_millis(F.current_timestamp())).alias("ts_ms"),
                        F.lit(None).cast("struct<id:string,total_order:bigint,data_collection_order:bigint>")
                        .alias("transaction"))
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def key_json(id_col: Column) -> Column:
    """The message key ``{"id":N}`` of a change event."""
    return F.to_json(F.struct(id_col.alias("id")))


def reconcile(export: DataFrame, snapshot: DataFrame, key: str = "id",
              columns: Sequence[str] = IMAGE_FIELDS) -> DataFrame:
    """Rows that differ between a table export and a snapshot of the same table."""
    values = [c for c in columns if c != key]
    e = export.select(F.col(key), row_image(columns).alias("export"))
    s = snapshot.select(F.col(key), row_image(columns).alias("snapshot"))
    joined = e.join(s, key, "full_outer")
    same = F.lit(True)
    for c in values:
        same = same & F.col("export")[c].eqNullSafe(F.col("snapshot")[c])
    side = (F.when(F.col("snapshot").isNull(), F.lit("export_only"))
            .when(F.col("export").isNull(), F.lit("snapshot_only"))
            .when(~same, F.lit("different")))
    return joined.withColumn("side", side).filter(F.col("side").isNotNull()).select(key, "side", "export", "snapshot")
