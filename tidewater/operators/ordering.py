"""Order-dependent helpers that stay parallel when one key holds most rows.

A window over ``partitionBy(key)`` puts a whole key in one task, and a
window with no partition at all puts the whole table in one task.  These
helpers split the order into blocks of ``block`` consecutive order values,
work inside each ``(key, block)`` partition, and stitch blocks together
through a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _keys(key: str | Sequence[str] | None) -> list[str]:
    if key is None:
        return []
    return [key] if isinstance(key, str) else list(key)


def number_rows(df: DataFrame, order: Sequence[Column], block_of: Column, key: str | Sequence[str] | None = None,
                out: str = "row_number") -> DataFrame:
    """Number rows 1, 2, ... per key (or over the whole table) in ``order``.

    ``block_of`` maps a row to a block; it must never decrease along
    ``order`` within a key.  Rows are numbered inside each block, and each
    block is offset by the row count of the key's earlier blocks, taken from
    a per-block count table (one row per block).
    """
    keys = _keys(key)
    with_block = df.withColumn("_blk", block_of)
    counts = with_block.groupBy(*keys, "_blk").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)
    return (with_block.join(offsets, [*keys, "_blk"])
            .withColumn(out, (F.col("_off") + F.row_number().over(inside)).cast("bigint"))
            .drop("_blk", "_off"))


def with_neighbour(df: DataFrame, key: str | Sequence[str], order: str, cols: Sequence[str], block: int,
                   direction: str = "previous", prefix: str = "prev_") -> DataFrame:
    """Add the previous (or next) row's ``cols`` within the key, by the numeric ``order`` column.

    Inside each ``(key, order div block)`` partition the neighbour comes from
    ``lag``/``lead``; the first (last) row of a block takes the last (first)
    row of the nearest earlier (later) non-empty block of its key, found in a
    table with one row per block.
    """
    keys = _keys(key)
    previous = direction == "previous"
    blk = F.expr(f"{order} div {int(block)}")
    rows = df.withColumn("_blk", blk)
    payload = F.struct(*[F.col(c) for c in cols])
    inside = Window.partitionBy(*keys, "_blk").orderBy(order)
    near = (F.lag if previous else F.lead)(payload).over(inside)
    edge_fn = F.max_by if previous else F.min_by
    edges = rows.groupBy(*keys, "_blk").agg(edge_fn(payload, F.col(order)).alias("_edge"))
    across = Window.partitionBy(*keys).orderBy("_blk")
    carried = (edges.withColumn("_carry", (F.lag if previous else F.lead)("_edge").over(across))
               .drop("_edge"))
    joined = rows.withColumn("_near", near).join(carried, [*keys, "_blk"])
    nb = F.coalesce(F.col("_near"), F.col("_carry"))
    return (joined.withColumns({f"{prefix}{c}": nb[c] for c in cols})
            .withColumn(f"{prefix}exists", nb.isNotNull())
            .drop("_blk", "_near", "_carry"))


def latest_as_of(events: DataFrame, records: DataFrame, key: str, values: Sequence[str], order: Sequence[str],
                 block_s: int = 3600) -> DataFrame:
    """Add to each event its key's latest non-null value of each column in ``values``, at or before the event.

    ``events`` and ``records`` have ``key`` and a time ``t`` in microseconds;
    records of one instant follow ``order`` and count for events of that
    instant.  Nothing expires.  Each ``(key, block of time)`` is one window; the
    last values of a block are carried to the key's later blocks through a
    table with one row per block, so a key's records are split over tasks.
    """
    every = {*events.columns, *records.columns}
    blank = lambda df: [F.lit(None).cast((events if c in events.columns else records).schema[c].dataType).alias(c)
                        for c in sorted(every - set(df.columns))]
    both = (records.select("*", *blank(records), F.lit(0).alias("_event"))
            .unionByName(events.select("*", *blank(events), F.lit(1).alias("_event")))
            .withColumn("_blk", F.expr(f"t div {int(block_s) * 1_000_000}")))
    position = F.struct("t", *order)
    inside = (Window.partitionBy(key, "_blk").orderBy("t", "_event", *order)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    near = both.withColumns({f"_{c}": F.last(c, ignorenulls=True).over(inside) for c in values}).filter("_event = 1")
    edges = both.filter("_event = 0").groupBy(key, "_blk").agg(
        *[F.max_by(c, F.when(F.col(c).isNotNull(), position)).alias(c) for c in values])
    # A block with events but no record needs its row too.
    edges = edges.unionByName(near.select(key, "_blk", *[F.lit(None).cast(both.schema[c].dataType).alias(c) for c in values]).distinct())
    blocks = edges.groupBy(key, "_blk").agg(*[F.first(c, ignorenulls=True).alias(c) for c in values])
    earlier = Window.partitionBy(key).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carried = blocks.select(key, "_blk", *[F.last(c, ignorenulls=True).over(earlier).alias(f"_carried_{c}") for c in values])
    joined = near.join(carried, [key, "_blk"], "left")
    return joined.select(*events.columns, *[F.coalesce(f"_{c}", f"_carried_{c}").alias(c) for c in values])
