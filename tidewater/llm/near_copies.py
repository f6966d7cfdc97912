"""Near duplicates by a chosen-path similarity join over minwise tokens.

A document is the set of its distinct five-word shingles; two are linked when
their sets' Jaccard similarity reaches the threshold.  Several
independent trees branch the documents by their minwise tokens: documents
with the same least token under one hash function go down the same path with
a probability equal to their similarity.  After ``DEPTH`` branchings a node
of at most ``SMALL`` documents is compared exhaustively on the full sets.
There are as many trees as it takes to miss a pair at the threshold in all of
them with a probability of at most ``MISSED``.

Larger nodes hold large groups of near copies, or pages that share a template
without being near copies.  Random blocks of their members are compared first,
which connects most of a group at a cost linear in its size.  Then the nodes
are branched again and again.  Every node chooses one or two hash functions,
1 / threshold on average, and its documents go down one path for each: a pair
at the threshold stays together in one branch on average however deep the
tree, and less similar ones part.  A branch ends when its documents are in one
group already, or when few enough are outside its largest group to compare
them with all others.

Equal sets are one document throughout, whatever their number, and join its
group at the end.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.components import components
from tidewater.llm.membership import mark_likely
from tidewater.llm.storage import read_table, stored

SHINGLE = 5
THRESHOLD = 85  # per cent, unless the caller gives another
MISSED = 1e-5
DEPTH = 3       # first branchings of each tree, by hash functions that no other tree uses
SMALL = 200
FUNCTIONS = 64  # hash functions that later branchings choose from, at least
LEVELS = 24     # later branchings; nodes that are still large then are compared block by block
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, size: int = SHINGLE) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of a text's lower-cased words.

    Words are separated by ASCII white space and only A-Z is lower-cased.
    Fewer words than ``size`` make one shingle of all of them; no word, none.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = min(size, len(hashes))
    out = np.full(len(hashes) - n + 1, n, dtype=np.uint64)
    for k in range(n):
        out = out * _STEP + hashes[k:len(hashes) - n + 1 + k]
    return np.unique(out)


def _trees(threshold: int) -> int:
    """How many trees miss a pair at the threshold with a probability of at most ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log(1 - min(threshold / 100, 0.99) ** DEPTH))


def _minima(shingle_set: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The least token under each hash function, as 32-bit integers."""
    least = np.full(len(factors), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingle_set), 1 << 14):
        np.minimum(least, (shingle_set[at:at + (1 << 14)] * factors[:, None]).min(axis=1), out=least)
    return (least >> np.uint64(32)).astype(np.uint32).view(np.int32)


def _sketches(batches: Iterator[pd.DataFrame], functions: int) -> Iterator[pd.DataFrame]:
    factors = np.random.default_rng(20).integers(0, 2**63, size=functions, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    for batch in batches:
        sets = [shingles(t) for t in batch["text"]]
        yield pd.DataFrame({
            "id": batch["id"], "n_shingles": [len(s) for s in sets],
            "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
            "minima": [_minima(s, factors) if len(s) else None for s in sets]})


def _linked_groups(leaf: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """Compare a leaf's documents on their full sets; link each to the least id of its group."""
    leaf = leaf.drop_duplicates("id").sort_values("id")
    ids, sets = leaf["id"].tolist(), [shingles(t) for t in leaf["text"]]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    group = np.arange(len(ids))
    for i in range(len(ids) - 1):
        if (group[i + 1:] == group[i]).all():
            continue
        present = np.zeros(len(vocabulary), dtype=np.int64)
        present[tokens[starts[i]:starts[i] + sizes[i]]] = 1
        shared = np.add.reduceat(present[tokens], starts)
        near = 100 * shared >= threshold * (sizes[i] + sizes - shared)
        group[np.isin(group, group[near])] = group[near].min()
    return pd.DataFrame([(ids[i], ids[g]) for i, g in enumerate(group) if i != g], columns=["a", "b"]).astype("int64")


def _sized(rows: DataFrame) -> DataFrame:
    """Add each node's ``size`` and leave out nodes of one document."""
    sizes = rows.groupBy("node").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return rows.join(sizes, "node")


def _leaves(nodes: DataFrame) -> DataFrame:
    """``(leaf, id)`` for nodes of ``(node, id)``; nodes with the same members are one leaf."""
    # Near copies meet in most trees: comparing each set of members once is enough.
    members = nodes.groupBy("node").agg(F.array_sort(F.collect_set("id")).alias("members")).select("members").distinct()
    return members.select(F.xxhash64("members").alias("leaf"), F.explode("members").alias("id"))


def tree_nodes(sets: DataFrame, trees: int) -> DataFrame:
    """``(node, id, size)``: the trees' nodes of more than one document.

    ``sets`` has one row per distinct shingle set: ``id`` and ``minima``.
    """
    path = [F.get("minima", F.col("tree") * DEPTH + k) for k in range(DEPTH)]
    return _sized(sets.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1))))
                  .select("id", F.xxhash64("tree", *path).alias("node")))


def branches(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """The next level below ``(node, id, component)``, of the same columns.

    A document goes down one path for each hash function that its node
    chooses, together with those that have the same least token there.
    """
    chance = F.pmod(F.xxhash64("node", F.lit("paths")), F.lit(1 << 20)) / (1 << 20)
    paths = F.floor(chance + 100 / threshold).cast("int")
    token = F.get("minima", F.pmod(F.xxhash64("node", "path"), F.size("minima")).cast("int"))
    return (nodes.select("node", "id", "component", F.explode(F.sequence(F.lit(1), paths)).alias("path"))
            .join(sets.select("id", "minima"), "id")
            .select(F.xxhash64("node", "path", token).alias("node"), "id", "component"))


def _between_groups(rows: DataFrame) -> DataFrame:
    """``(node, id)``: blocks in which every document outside a node's largest group meets all others."""
    each = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    block = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    everyone = rows.select("node", block("blocks").alias("i"), each("other_blocks").alias("j"), "id")
    others = rows.filter("component != largest").select("node", each("blocks").alias("i"), block("other_blocks").alias("j"), "id")
    return everyone.union(others).select(F.xxhash64("node", "i", "j").alias("node"), "id")


def small_nodes(nodes: DataFrame, sets: DataFrame, threshold: int) -> DataFrame:
    """``(node, id)``: the small nodes that large ones of ``(node, id, component)`` branch into.

    Nodes whose documents are all of one component have no link left to find
    and end without a comparison.
    """
    found = []
    for level in range(LEVELS + 1):
        nodes = stored(nodes, "near-branches")
        per_group = nodes.groupBy("node", "component").agg(F.count(F.lit(1)).alias("n"))
        # Stored, so that a join with a node of very many documents can be split over tasks.
        mixed = stored(per_group.groupBy("node").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("largest"))
                       .filter("n > largest.n")
                       .select("node", F.col("largest.component").alias("largest"), F.ceil(F.col("n") / SMALL).cast("int").alias("blocks"),
                               F.ceil((F.col("n") - F.col("largest.n")) / SMALL).cast("int").alias("other_blocks")), "near-mixed")
        large = mixed.filter("other_blocks > 1")
        if level == LEVELS or large.isEmpty():
            found.append(_between_groups(nodes.join(mixed, "node")))
            return reduce(DataFrame.union, found)
        found.append(_between_groups(nodes.join(mixed.filter("other_blocks = 1"), "node")))
        nodes = branches(nodes.join(large.select("node"), "node"), sets, threshold)


def likely_among(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """All rows of ``rows`` whose ``id`` is in ``ids``, and some others, so that the exact join behind it moves few texts."""
    return mark_likely(rows, "id", ids.select("id")).filter("likely").select(*rows.columns)


def near_copy_groups(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: int = THRESHOLD) -> DataFrame:
    """``(id, n_shingles, component_id, kept)`` for every row of ``documents``.

    Texts are linked from a similarity of ``threshold`` per cent.

    ``component_id`` is the least id reachable over links, the document's own
    if it has none, and ``kept`` marks the document of that id.  Null, empty
    and blank texts have no shingles and link with nothing.  A row without an
    id cannot be named by others: it is kept, with a null component.  Rows
    that repeat an id and a text are one document and get equal answers.
    """
    documents = documents.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    trees = _trees(threshold)
    functions = max(trees * DEPTH, FUNCTIONS)
    rows = stored(documents.mapInPandas(lambda batches: _sketches(batches, functions),
                                        "id bigint, n_shingles bigint, set_key binary, minima array<int>"), "near-sketches")
    named = rows.filter("n_shingles > 0 and id is not null")
    sets = stored(named.groupBy("set_key").agg(F.min(F.struct("id", "minima")).alias("first"))
                  .select("set_key", "first.*"), "near-sets")

    def linked(nodes: DataFrame) -> DataFrame:
        leaves = stored(_leaves(nodes), "near-leaves")
        return (leaves.join(likely_among(documents, leaves), "id").select("leaf", "id", "text")
                .groupBy("leaf").applyInPandas(lambda leaf: _linked_groups(leaf, threshold), "a bigint, b bigint"))

    nodes = stored(tree_nodes(sets.select("id", "minima"), trees), "near-nodes")
    block = F.pmod(F.xxhash64("id", "node"), F.ceil(F.col("size") / SMALL))
    groups = components(linked(nodes.select(F.xxhash64("node", block).alias("node"), "id")))
    crowded = nodes.filter(F.col("size") > SMALL).select("node", "id")
    if not crowded.isEmpty():
        grouped = groups.select(F.col("node").alias("id"), "component")
        crowded = crowded.join(grouped, "id", "left").select("node", "id", F.coalesce("component", "id").alias("component"))
        groups = components(linked(small_nodes(crowded, sets, threshold)).union(groups))
    of_set = (sets.join(groups, sets["id"] == groups["node"], "left")
              .select("set_key", F.coalesce("component", "id").alias("component_id")))
    found = named.join(of_set, "set_key").select("id", "n_shingles", "component_id")
    alone = rows.filter("n_shingles = 0 or id is null").select("id", "n_shingles", F.col("id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)))


def drop_near_copies(documents: DataFrame, threshold: int = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that stay: one document of each group, and all that are alone."""
    dropped = near_copy_groups(documents, threshold=threshold).filter("not kept").select(F.col("id").alias("dropped_id")).distinct()
    return documents.join(dropped, documents["doc_id"] == F.col("dropped_id"), "left_anti")


def run_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its number of shingles and its group of near duplicates."""
    return near_copy_groups(read_table(spark, tables_dir, "documents")).withColumnRenamed("id", "doc_id")
