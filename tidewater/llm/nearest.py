"""Approximate nearest neighbours by cosine, over a robust-pruned directed graph in every shard.

The index is built shard by shard.  For each vector a greedy search from the
shard's centre proposes neighbours; relaxed distance pruning then keeps the
nearest one and drops those that it covers (``ALPHA`` times nearer to it than
to the vector), and so on, which leaves edges in diverse directions.  A beam
search of every shard's graph answers the queries, and the shards' answers are
merged.

Equal vectors are one node of the graph, with the few smallest ids that an
answer can need, so copies neither crowd the graph nor a task.  Queries are
searched in blocks, each with its own copy of the shard's graph.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored

SHARD_ROWS = 8192
QUERY_BLOCK = 16384
DEGREE = 32
BEAM = 64
ALPHA = 1.2
AT_ONCE = 512  # searches that advance together


def _beam_search(unit: np.ndarray, graph: np.ndarray, entry: int, targets: np.ndarray, beam: int) -> np.ndarray:
    """For each target the ``beam`` nodes nearest to it that greedy search meets, nearest first; -1 where fewer."""
    n, rows = len(targets), np.arange(len(targets))[:, None]
    met = np.zeros((n, len(unit) + 1), dtype=bool)  # the last column stands for "no neighbour"
    met[:, [entry, -1]] = True
    ids = np.full((n, beam), -1)
    near = np.full((n, beam), -np.inf, dtype=np.float32)
    done = np.ones((n, beam), dtype=bool)
    ids[:, 0], near[:, 0], done[:, 0] = entry, targets @ unit[entry], False
    while not done.all():
        best = np.where(done, -np.inf, near).argmax(axis=1)[:, None]
        active = ~done[rows, best]
        done[rows, best] = True
        found = np.where(active, graph[ids[rows, best][:, 0]], -1)
        new = ~met[rows, found]
        met[rows, found] = True
        closeness = np.where(new, np.einsum("nrd,nd->nr", unit[found], targets), -np.inf)
        near, ids = np.hstack([near, closeness]), np.hstack([ids, np.where(new, found, -1)])
        done = np.hstack([done, ~new])
        order = np.argsort(-near, axis=1, kind="stable")[:, :beam]
        near, ids, done = near[rows, order], ids[rows, order], done[rows, order]
    return ids


def _prune(unit: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, alpha: float) -> np.ndarray:
    """At most ``DEGREE`` diverse neighbours for each node out of its candidates (-1: none)."""
    rows = np.arange(len(nodes))
    distance = 2 - 2 * np.einsum("ncd,nd->nc", unit[candidates], unit[nodes])
    distance = np.where((candidates < 0) | (candidates == nodes[:, None]), np.inf, distance)
    kept = np.full((len(nodes), DEGREE), -1)
    for k in range(DEGREE):
        best = distance.argmin(axis=1)
        alive = np.isfinite(distance[rows, best])
        if not alive.any():
            break
        chosen = candidates[rows, best]
        kept[alive, k] = chosen[alive]
        between = 2 - 2 * np.einsum("ncd,nd->nc", unit[candidates], unit[chosen])
        distance = np.where(alpha * between <= distance, np.inf, distance)
        distance[rows, best] = np.inf
    return kept


def build_graph(unit: np.ndarray) -> tuple[np.ndarray, int]:
    """Neighbours of each unit vector (-1: none) and the node where searches start."""
    n, random = len(unit), np.random.default_rng(7)
    entry = int((unit @ unit.mean(axis=0)).argmax())
    graph = random.integers(0, n, size=(n, DEGREE))
    graph[:, DEGREE // 2:] = -1
    for alpha in (1.0, ALPHA):
        order = random.permutation(n)
        for at in range(0, n, AT_ONCE):
            nodes = order[at:at + AT_ONCE]
            proposed = np.hstack([_beam_search(unit, graph, entry, unit[nodes], BEAM), graph[nodes]])
            graph[nodes] = _prune(unit, nodes, _distinct(proposed), alpha)
            # Edges go both ways; a node with too many is pruned again.
            source, target = np.repeat(nodes, DEGREE), graph[nodes].ravel()
            source, target = source[target >= 0], target[target >= 0]
            by_target = np.argsort(target, kind="stable")
            source, target = source[by_target], target[by_target]
            back, first, size = np.unique(target, return_index=True, return_counts=True)
            incoming = np.full((len(back), min(size.max(initial=0), 4 * DEGREE)), -1)
            place = np.arange(len(target)) - np.repeat(first, size)
            fits = place < incoming.shape[1]
            incoming[np.repeat(np.arange(len(back)), size)[fits], place[fits]] = source[fits]
            graph[back] = _prune(unit, back, _distinct(np.hstack([graph[back], incoming])), alpha)
    return graph, entry


def _distinct(candidates: np.ndarray) -> np.ndarray:
    """Candidates of each row with repeats blanked out."""
    ordered = np.sort(candidates, axis=1)
    ordered[:, 1:][ordered[:, 1:] == ordered[:, :-1]] = -1
    return ordered


def _unit(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _read(keys: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(keys), dtype="<f8").reshape(len(keys), -1)


def _index(shard: pd.DataFrame) -> pd.DataFrame:
    graph, entry = build_graph(_unit(_read(shard["vector"])))
    return shard.assign(node=range(len(shard)), neighbours=list(graph.astype(np.int32)), entry=entry)


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest other rows found for each query row.

    ``score`` is the cosine of the original vectors in double precision; ties
    go to the smaller id.  Vectors that are null, zero, or hold null or
    non-finite components take no part, nor do rows without an id.  Only
    vectors of one length are compared.  Repeated rows are candidates under
    one id once.
    """
    spark = vectors.sparkSession
    number = F.transform(F.col(vector_col), lambda x: x.cast("double"))
    valid = vectors.select(F.col(id_col).cast("bigint").alias("id"), number.alias("v"), is_query.alias("q")).filter(
        F.col("id").isNotNull() & F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
        & F.exists("v", lambda x: x != 0))

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each batch's queries, and the k + 1 smallest ids of each distinct vector."""
        for batch in batches:
            batch["vector"] = [(np.asarray(v, dtype="<f8") + 0.0).tobytes() for v in batch["v"]]
            rows = batch[["id", "vector", "q"]].drop_duplicates("id").sort_values("id")
            yield rows[rows["q"] | (rows.groupby("vector").cumcount() <= k)]

    rows = stored(valid.withColumn("q", F.coalesce("q", F.lit(False))).mapInPandas(
        smallest, "id bigint, vector binary, q boolean"), "nearest-vectors")
    ranked = rows.distinct().withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(64)))
    for by in (["vector", "salt"], ["vector"]):  # a common vector's ids are thinned out before they meet
        ranked = ranked.withColumn("n", F.row_number().over(Window.partitionBy(*by).orderBy("id"))).filter(F.col("n") <= k + 1)
    nodes = ranked.groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
    nodes = stored(nodes.withColumn("length", F.octet_length("vector")), "nearest-nodes")
    sizes = {r["length"]: math.ceil(r["count"] / SHARD_ROWS) for r in nodes.groupBy("length").count().collect()}
    shards = [(length, s) for length, n in sizes.items() for s in range(n)]
    if not shards:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    of = F.create_map(*[F.lit(x) for item in sizes.items() for x in item])
    sharded = nodes.withColumn("shard", F.pmod(F.xxhash64("vector"), of[F.col("length")]).cast("int"))
    schema = "vector binary, ids array<bigint>, length int, shard int, node int, neighbours array<int>, entry int"
    index = stored(sharded.groupBy("length", "shard").applyInPandas(lambda s: _index(s), schema), "nearest-graph")

    queries = rows.filter("q").select(F.col("id").alias("query_id"), "vector", F.octet_length("vector").alias("length"))
    blocks = queries.count() // QUERY_BLOCK + 1
    queries = queries.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0), of[F.col("length")] - 1)))
    copies = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def search(graph: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(graph) and len(asked):
            graph = graph.sort_values("node")
            vectors, edges = _read(graph["vector"]), np.stack(graph["neighbours"])
            unit, norms = _unit(vectors), np.linalg.norm(vectors, axis=1)
            for at in range(0, len(asked), AT_ONCE):
                part = asked.iloc[at:at + AT_ONCE]
                targets = _read(part["vector"])
                found = _beam_search(unit, edges, int(graph["entry"].iloc[0]), _unit(targets), BEAM)[:, :2 * k + 2]
                for query, target, nodes in zip(part["query_id"], targets, found):
                    nodes = nodes[nodes >= 0]
                    scores = vectors[nodes] @ target / (norms[nodes] * np.linalg.norm(target))
                    answers = sorted((-s, i) for s, ids in zip(scores, graph["ids"].iloc[nodes]) for i in ids if i != query)
                    out += [(query, i, -s) for s, i in answers[:k]]
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    keys = ["length", "shard", "block"]
    found = copies.groupBy(*keys).cogroup(queries.groupBy(*keys)).applyInPandas(
        search, "query_id bigint, vec_id bigint, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def run_nearest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
