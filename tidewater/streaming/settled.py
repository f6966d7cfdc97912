"""Running a time-bounded batch step on a stream, with exactly the batch's rows.

A step is time-bounded when its row at an instant depends only on the records
of its key from ``back_s`` before it to ``ahead_s`` after it: enrichment with
retention, a debounce, an hourly count.  Event time is cut into spans.  Every
record waits in Spark's keyed state for each span whose rows can depend on it,
until the watermark passes the span; a timer then releases it, and the batch
step, which does its own grouping, runs over what is released.  The watermark
is the same everywhere, so a span is released whole, in one batch.  Its records
can therefore wait under any key: they are dealt evenly, hot users included.
They wait in packets, since the state costs as much for a packet as for a record.

The state is Spark's own (checkpointed, restored and expired with the query),
so a stopped stream goes on where it was.  At the end of a bounded input,
``finish`` runs the step over the records still waiting and delivers their rows
as the tail: a batch of its own that the next run replaces, while the records
keep waiting for later ones.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery

from ..sinks.files import TAIL, _fs
from .common import trigger_options

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PACKED = 64_000_000  # bytes of records that are packed at once
UNPACKED = 10_000    # rows of an unpacked batch
PASSING = -1     # the span of records that do not wait

#: ``results(rows, final)``: the step's rows; ``final(time)`` tells which of them are settled.
Results = Callable[[DataFrame, Callable[[Column], Column]], DataFrame]


@contextmanager
def keyed_state(spark: SparkSession, **settings: str):
    """Settings under which streams with keyed state are started and their state is read."""
    settings = {STATE_PROVIDER: ROCKSDB, **settings}
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


PACKET = T.StructType([T.StructField("_span", T.LongType()), T.StructField("_first", T.LongType()),
                       T.StructField("_last", T.LongType()), T.StructField("records", T.BinaryType())])
HELD = T.StructType([PACKET["_span"], PACKET["records"]])


def _packed(records: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, records.schema, options=pa.ipc.IpcWriteOptions(compression="lz4")) as writer:
        writer.write_table(records)
    return out.getvalue().to_pybytes()


def _packets(records: pa.Table) -> pa.RecordBatch:
    """One packet per span, with the least and greatest time in it."""
    records = records.sort_by("_span")
    spans = records["_span"].to_numpy()
    starts = np.flatnonzero(np.r_[True, spans[1:] != spans[:-1]])
    parts = [records.slice(a, b - a) for a, b in zip(starts, [*starts[1:], len(spans)])]
    times = [pc.min_max(part["_t"]).as_py() for part in parts]
    return pa.RecordBatch.from_arrays(
        [pa.array(spans[starts], pa.int64()), pa.array([t["min"] for t in times], pa.int64()),
         pa.array([t["max"] for t in times], pa.int64()), pa.array([_packed(part) for part in parts], pa.binary())],
        names=PACKET.names)


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0
    for batch in batches:
        if batch.num_rows:
            waiting.append(batch)
            size += batch.nbytes
        if size >= PACKED:
            yield _packets(pa.Table.from_batches(waiting))
            waiting, size = [], 0
    if waiting:
        yield _packets(pa.Table.from_batches(waiting))


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, rows = [], 0
    for batch in batches:
        for packet in batch.column("records"):
            records = pa.ipc.open_stream(packet.as_buffer()).read_all()
            waiting.append(records)
            rows += records.num_rows
            if rows >= UNPACKED:
                yield from pa.concat_tables(waiting).combine_chunks().to_batches(UNPACKED)
                waiting, rows = [], 0
    if waiting:
        yield from pa.concat_tables(waiting).combine_chunks().to_batches(UNPACKED)


class _Hold(StatefulProcessor):
    """Holds one share of a span's packets until event time passes the span."""

    def __init__(self, span_ms: int, ahead_ms: int):
        self.span_ms, self.ahead_ms = span_ms, ahead_ms
        self.row = Row(*HELD.names)

    def init(self, handle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", HELD)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[Row]:
        watermark = timerValues.getCurrentWatermarkInMs() * 1000
        known = key[1] == PASSING or self.held.exists()
        for row in rows:
            packet = bytes(row["records"])
            if key[1] == PASSING:
                yield self.row(key[1], packet)
            elif row["_last"] > watermark:  # the others are behind
                if row["_first"] <= watermark:
                    records = pa.ipc.open_stream(packet).read_all()
                    packet = _packed(records.filter(pc.greater(records["_t"], watermark)))
                self.held.appendValue((key[1], packet))
                if not known:
                    self.handle.registerTimer((key[1] + 1) * self.span_ms + self.ahead_ms)
                    known = True

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[Row]:
        for span, packet in self.held.get():
            yield self.row(span, bytes(packet))
        self.held.clear()

    def close(self) -> None:
        pass


class SettledStream:
    """A time-bounded step on a stream, with its checkpoint in ``folder``.

    ``deliver(rows, batch_id)`` gets each batch's settled rows and, from
    ``finish``, the tail under the number ``TAIL``.  ``passing`` names the
    records that do not wait: they go to ``aside(rows, batch_id)`` as they come.
    A record more than ``delay_s`` behind the greatest time of all earlier
    batches takes no part.  Columns of the records are flat.
    """

    def __init__(self, spark: SparkSession, folder: str, results: Results, deliver: Callable[[DataFrame, int], object],
                 time_col: str = "event_time", back_s: float = 0, ahead_s: float = 0,
                 span_s: int = 3600, delay_s: float = 86400, passing: Column | None = None,
                 aside: Callable[[DataFrame, int], object] | None = None):
        self.spark, self.checkpoint, self.results, self.deliver = spark, f"{folder}/checkpoint", results, deliver
        self.time_col, self.span_us = time_col, int(span_s * 1_000_000)
        self.back_us, self.ahead_us, self.delay_ms = int(back_s * 1e6), int(ahead_s * 1e6), int(delay_s * 1000)
        self.passing, self.aside = passing, aside

    def _waiting(self, records: DataFrame) -> DataFrame:
        """A row per record and span that needs it; times as microseconds."""
        w = self.span_us
        times = {f.name for f in records.schema if f.dataType == T.TimestampType()}
        flat = records.select(F.unix_micros(self.time_col).alias("_t"),
                              *[F.unix_micros(c).alias(c) if c in times else F.col(c) for c in records.columns],
                              *([self.passing.alias("_passing")] if self.passing is not None else []))
        spans = F.expr(f"sequence((_t - {self.ahead_us}) div {w}, (_t + {self.back_us}) div {w})")
        if self.passing is not None:
            spans = F.when(F.col("_passing"), F.array(F.lit(PASSING).cast("bigint"))).otherwise(spans)
        return flat.withColumn("_span", F.explode(spans)).drop("_passing")

    def start(self, records: DataFrame, trigger: dict | None = None, name: str | None = None, **settings: str) -> StreamingQuery:
        self.schema = records.schema
        waiting = self._waiting(records)
        self.waiting = waiting.schema
        # A record exactly ``delay`` behind still counts, and the watermark itself does not.
        packets = (waiting.mapInArrow(_pack, PACKET).withColumn("_event_time", F.timestamp_micros("_last"))
                   .withWatermark("_event_time", f"{self.delay_ms + 1} milliseconds"))
        partitions = "spark.sql.shuffle.partitions"
        share = F.pmod(F.xxhash64("records"), F.lit(int(settings.get(partitions, self.spark.conf.get(partitions)))))
        released = packets.withColumn("_share", share).groupBy("_share", "_span").transformWithState(
            _Hold(self.span_us // 1000, self.ahead_us // 1000), HELD, "append", "eventTime")
        writer = released.writeStream.foreachBatch(self._write).option("checkpointLocation", self.checkpoint)
        with keyed_state(self.spark, **settings):
            return (writer.queryName(name) if name else writer).trigger(**(trigger or trigger_options())).start()

    def _records(self, packets: DataFrame, first: int | None = None) -> DataFrame:
        """The packets' records; with ``first``, the first span of those released, each record is given once."""
        rows = packets.select("records").mapInArrow(_unpack, self.waiting)
        if first is not None:  # a record that waited for several released spans is taken from the earliest of them
            rows = rows.filter(F.col("_span") == F.greatest(F.lit(first), F.expr(f"(_t - {self.ahead_us}) div {self.span_us}")))
        return rows.select(*[F.timestamp_micros(f.name).alias(f.name) if f.dataType == T.TimestampType() else F.col(f.name)
                             for f in self.schema])

    def _settled(self, rows: DataFrame, batch_id: int) -> None:
        waited = rows.filter(F.col("_span") != PASSING)
        first, last = waited.agg(F.min("_span"), F.max("_span")).first()
        if first is not None or batch_id == TAIL:
            first, last = (first, last) if first is not None else (0, -1)
            final = lambda time: (F.unix_micros(time) >= first * self.span_us) & (F.unix_micros(time) < (last + 1) * self.span_us)
            self.deliver(self.results(self._records(waited, first), final), batch_id)

    def _write(self, rows: DataFrame, batch_id: int) -> None:
        rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if self.aside is not None:
                self.aside(self._records(rows.filter(F.col("_span") == PASSING)), batch_id)
            self._settled(rows, batch_id)
        finally:
            rows.unpersist()

    def finish(self) -> None:
        """End of a bounded input: deliver the rows of the records that still wait, as the tail."""
        fs, state = _fs(self.spark, f"{self.checkpoint}/state/0/_metadata")
        if fs.exists(state):
            with keyed_state(self.spark):
                held = (self.spark.read.format("statestore").option("path", self.checkpoint)
                        .option("stateVarName", "held").load().select("list_element.*"))
                self._settled(held, TAIL)
