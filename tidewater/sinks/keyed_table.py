"""Keyed tables kept current by merges that rewrite only the buckets they touch.

A table is split into ``buckets`` by a hash of its key.  Versions are
numbered; version n holds new files only for the buckets its merge touched::

    <folder>/v=<n>/_bucket=<b>/part-*     buckets rewritten by merge n
    <folder>/_versions/<n>                 manifest: for every bucket, the version holding it

A merge reads the touched buckets of the current version, combines them with
the incoming rows per key, writes those buckets as the next version and then
commits the manifest, which is the atomic switch.  Re-applying a merge
changes nothing when the combine is idempotent, and a merge interrupted
before its manifest leaves the previous version current.

``KeyedTable`` applies change events: every stored row carries its key, the
row's columns, the log position of the event that produced it and a
``deleted`` flag, so older events are skipped and deletes are remembered.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .files import ProgressLog


class BucketedTable:
    def __init__(self, spark: SparkSession, folder: str, key: str, buckets: int = 64):
        self.spark, self.folder, self.key, self.buckets = spark, folder, key, buckets
        self.log = ProgressLog(spark, f"{folder}/_versions")

    def _bucket(self) -> Column:
        return F.pmod(F.xxhash64(F.col(self.key)), F.lit(self.buckets)).cast("int")

    def manifest(self) -> tuple[int, dict[int, int]]:
        """Current version number and, per stored bucket, the version holding it."""
        last = self.log.latest()
        if last is None:
            return 0, {}
        return last[0], {int(b): v for b, v in last[1]["buckets"].items()}

    def read(self, buckets: Sequence[int] | None = None) -> DataFrame | None:
        _, manifest = self.manifest()
        chosen = sorted(manifest) if buckets is None else sorted(b for b in buckets if b in manifest)
        if not chosen:
            return None
        paths = [f"{self.folder}/v={manifest[b]}/_bucket={b}" for b in chosen]
        schema = self.spark.read.parquet(paths[0]).schema
        return self.spark.read.schema(schema).parquet(*paths)

    def upsert(self, incoming: DataFrame, combine: Callable[[DataFrame], DataFrame]) -> int:
        """Merge ``incoming`` rows into the buckets they touch; return the committed version."""
        version, manifest = self.manifest()
        incoming = incoming.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            # At most ``buckets`` small integers reach the driver.
            touched = [r[0] for r in incoming.select(self._bucket().alias("b")).distinct().collect()]
            current = self.read(touched)
            both = incoming if current is None else current.unionByName(incoming)
            merged = combine(both).withColumn("_bucket", self._bucket())
            number = version + 1
            (merged.repartition("_bucket").write.mode("overwrite").partitionBy("_bucket")
             .parquet(f"{self.folder}/v={number}"))
        finally:
            incoming.unpersist()
        self.log.commit(number, {"buckets": {**manifest, **{b: number for b in touched}}})
        return number


class KeyedTable:
    def __init__(self, spark: SparkSession, folder: str, key: str, columns: Sequence[str], position_type: str,
                 buckets: int = 64):
        self.spark, self.folder, self.key = spark, folder, key
        self.columns = list(columns)
        self.position_type = position_type
        self.table = BucketedTable(spark, folder, key, buckets)

    def merge(self, events: DataFrame, position: Column, deleted: Column) -> int:
        """Merge events (one or more per key) and commit the next version; return its number."""
        incoming = events.select(F.col(self.key), *[F.col(c) for c in self.columns if c != self.key],
                                 position.cast(self.position_type).alias("_position"),
                                 deleted.alias("_deleted"))
        key = self.key

        def latest(rows: DataFrame) -> DataFrame:
            payload = F.struct(*[F.col(c) for c in rows.columns if c != key])
            return rows.groupBy(key).agg(F.max_by(payload, F.col("_position")).alias("_r")).select(key, "_r.*")

        return self.table.upsert(incoming, latest)

    def read(self) -> DataFrame:
        """The live rows of the current version."""
        stored = self.table.read()
        if stored is None:
            raise ValueError(f"no committed version in {self.folder}")
        return stored.filter(~F.col("_deleted")).select(*self.columns)

    def positions(self) -> DataFrame:
        """Key and last applied log position of every key, deleted ones included."""
        return self.table.read().select(self.key, "_position", "_deleted")
