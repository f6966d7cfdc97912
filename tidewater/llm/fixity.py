"""Fixity audit of web archives: hash trees over the records of two replicas.

A record is a stretch of an archive file, known by its offset.  Its hash and
those of the records in the same ``RANGE_BYTES`` of offsets make the hash of a
range; ``FAN_OUT`` neighbouring ranges make one of the next level, up to one
root per archive.  Two replicas are compared from the roots down, and only
ranges whose hashes differ are opened, so an audit of intact archives reads
one hash for each.

Ranges are bounded by bytes, not by archives: the records of one large
archive are hashed by many tasks.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

RANGE_BYTES = 1 << 20
FAN_OUT = 16


def record_hashes(records: DataFrame) -> DataFrame:
    """``(archive, offset, length, hash)`` from records with ``archive``, ``offset`` and ``record`` (binary or text).

    A null record counts as an empty one.  Records without archive or offset
    cannot be located and are left out.  Copies of a record at one offset
    count once; different records at one offset are hashed together.
    """
    body = F.coalesce(F.col("record").cast("binary"), F.lit(b""))
    hashed = records.filter("archive is not null and offset is not null").select(
        "archive", F.col("offset").cast("bigint").alias("offset"), F.octet_length(body).alias("length"),
        F.sha2(body, 256).alias("hash"))
    return hashed.groupBy("archive", "offset").agg(
        F.max("length").alias("length"), F.array_join(F.array_sort(F.collect_set("hash")), " ").alias("hash"))


def hash_tree(records: DataFrame, levels: int) -> DataFrame:
    """``(archive, level, range, hash)`` of all ranges; ``records`` comes from ``record_hashes``."""
    level = records.select("archive", F.expr(f"offset div {RANGE_BYTES}").alias("range"), F.col("offset").alias("at"), "hash")
    tree = []
    for k in range(levels):
        node = F.sha2(F.to_json(F.array_sort(F.collect_list(F.struct("at", "hash")))), 256)
        level = level.groupBy("archive", "range").agg(node.alias("hash"))
        tree.append(level.select("archive", F.lit(k).alias("level"), "range", "hash"))
        level = level.select("archive", F.expr(f"range div {FAN_OUT}").alias("range"), F.col("range").alias("at"), "hash")
    return reduce(DataFrame.unionAll, tree)


def _differing(kept: DataFrame, replica: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of either side whose ``hash`` the other side lacks or contradicts."""
    a = kept.select(*keys, F.struct("*").alias("kept"))
    b = replica.select(*keys, F.struct("*").alias("replica"))
    return a.join(b, keys, "full").filter(~F.col("kept.hash").eqNullSafe(F.col("replica.hash")))


def audit_replica(records: DataFrame, replica: DataFrame) -> DataFrame:
    """Records in which ``replica`` departs: ``(archive, offset, length, finding)``.

    ``finding`` is ``changed``, ``missing`` from the replica, or ``unexpected``
    there; ``length`` is the record's in ``records``, or the replica's where
    only that has one.  Equal replicas, two empty ones among them, give no
    rows.
    """
    sides = [stored(record_hashes(side), "record-hashes") for side in (records, replica)]
    last = max([side.agg(F.max("offset")).first()[0] or 0 for side in sides])
    levels = 1
    while last // RANGE_BYTES // FAN_OUT ** (levels - 1):
        levels += 1
    trees = [stored(hash_tree(side, levels), "hash-tree") for side in sides]
    opened = None
    for k in reversed(range(levels)):
        nodes = [tree.filter(F.col("level") == k).select("archive", "range", "hash") for tree in trees]
        if opened is not None:
            parents = opened.select("archive", F.col("range").alias("parent"))
            nodes = [n.withColumn("parent", F.expr(f"range div {FAN_OUT}")).join(parents, ["archive", "parent"], "left_semi")
                     .drop("parent") for n in nodes]
        opened = stored(_differing(*nodes, ["archive", "range"]).select("archive", "range"), "opened-ranges")
    of_range = F.expr(f"offset div {RANGE_BYTES}")
    suspects = [side.withColumn("range", of_range).join(opened, ["archive", "range"], "left_semi") for side in sides]
    finding = F.when(F.col("replica").isNull(), "missing").when(F.col("kept").isNull(), "unexpected").otherwise("changed")
    return _differing(*suspects, ["archive", "offset"]).select(
        "archive", "offset", F.coalesce("kept.length", "replica.length").alias("length"), finding.alias("finding"))
