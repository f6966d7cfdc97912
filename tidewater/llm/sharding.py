"""Balanced shards that keep linked documents together, by label propagation under quotas.

Documents sharing a link key are neighbours.  They start in random shards; in
each round every group of neighbours turns to the shard where most of it lies
and that still has room, and its other members move there as far as the
shard's quota allows.  A group larger than a shard fills one after another.
Neighbour counts are sums per (key, shard), so a key shared by a third of all
documents costs no more than any other.

At the end documents without neighbours fill the shards up, and row counts
differ by one at most.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored
from tidewater.operators.ordering import number_rows

ROUNDS = 8
BLOCK = 4096  # rows numbered by one window partition


def _per_shard(values: dict[int, int | float], default: float = 0) -> Column:
    """A column holding the value of the row's ``shard`` (or ``target``)."""
    return F.array(*[F.lit(values.get(s, default)) for s in range(max(values, default=0) + 1)])


def _moves(placed: DataFrame, quotas: list[int], salt: int) -> tuple[DataFrame, int]:
    """Where each (key, shard) cell's documents turn to, with the share of them that has room; and the demand."""
    used = dict(placed.groupBy("shard").count().collect())
    room = {s: max(q - used.get(s, 0), 0) for s, q in enumerate(quotas)}
    cells = placed.groupBy("key", "shard").agg(F.count(F.lit(1)).alias("n"))
    free = _per_shard(room)[F.col("shard")] > 0
    # Equal counts are settled by an order of shards of the key's own, so that ties don't favour one shard.
    weight = F.struct("n", F.pmod(F.xxhash64("key", "shard"), F.lit(1 << 20)).alias("tie"), "shard")
    best = F.max(F.when(free, weight)).over(Window.partitionBy("key"))
    turns = cells.withColumn("best", best).withColumn("weight", weight).filter("weight < best").select(
        "key", "shard", "n", F.col("best.shard").alias("target"))
    turns = stored(turns, "shard-moves")
    demand = dict(turns.groupBy("target").agg(F.sum("n")).collect())
    share = {t: min(1.0, room[t] / n) for t, n in demand.items()}
    if not share:
        return turns, 0
    return turns.withColumn("share", _per_shard(share, 0.0)[F.col("target")]), sum(demand.values())


def assign_shards(documents: DataFrame, key: Column, shards: int = 8) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard) to every row.

    Rows with equal, non-null ``key`` are linked.  Ids play no part, so null
    and repeated ones are rows like any others.  Input columns named like an
    added one are replaced.
    """
    columns = [c for c in documents.columns if c not in ("shard", "slot")]
    rows = stored(documents.select(F.struct(*columns).alias("doc"), key.alias("key"),
                                   F.monotonically_increasing_id().alias("row")), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    linked = rows.groupBy("key").count().filter("key is not null and count > 1").select("key")
    placed = stored(rows.select("row", "key").join(linked, "key").select(
        "row", "key", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard")), "shards")
    for salt in range(ROUNDS):
        turns, demand = _moves(placed, quotas, salt)
        if not demand:
            break
        # Small groups move whole; a group too large for the room moves document by document.
        chance = F.when(F.col("n") > BLOCK, F.xxhash64("row", F.lit(salt))).otherwise(F.xxhash64("key", F.lit(salt)))
        goes = F.pmod(chance, F.lit(1 << 20)) < F.col("share") * (1 << 20)
        placed = stored(placed.join(turns, ["key", "shard"], "left").select(
            "row", "key", F.when(goes, F.col("target")).otherwise(F.col("shard")).alias("shard")), "shards")

    block = F.pmod(F.xxhash64("row"), F.lit(total // BLOCK + 1))
    order = [F.xxhash64("row"), F.col("row")]
    numbered = number_rows(placed.select("row", "shard"), order, block, key="shard", out="slot")
    quota = _per_shard(dict(enumerate(quotas)))
    settled = stored(numbered.withColumn("slot", F.col("slot") - 1)
                     .filter(F.col("slot") < quota[F.col("shard")]), "shards")
    used = dict(settled.groupBy("shard").count().collect())
    rest = number_rows(rows.select("row").join(settled, "row", "left_anti"), order, block, out="number")
    shard, slot, start = F.lit(None).cast("int"), F.lit(None).cast("bigint"), 0
    for s, q in enumerate(quotas):  # the rest fills shard after shard
        end = start + q - used.get(s, 0)
        inside = F.col("number").between(start + 1, end)
        shard = F.coalesce(shard, F.when(inside, F.lit(s)))
        slot = F.coalesce(slot, F.when(inside, F.col("number") - 1 - start + used.get(s, 0)))
        start = end
    places = settled.select("row", "shard", "slot").union(rest.select("row", shard, slot))
    return rows.join(places, "row").select("doc.*", "shard", "slot")


def run_sharding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document in one of eight shards of equal row counts, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    documents = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.when(F.length("text") > 0, F.xxhash64("text")).alias("text_key"))
    placed = assign_shards(documents, F.col("text_key"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
