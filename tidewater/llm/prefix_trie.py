"""The prefix trie of conversations: which openings they share, and what sharing them saves.

A turn is a fixed-width step: a digest of its role and text, and the text's
length.  A conversation's path is its steps in order, so sorted paths put
conversations with a common opening side by side, and the trie follows from
the common prefix lengths of neighbours alone.

Paths are dealt over tasks by range.  Each task joins neighbours with
union-find, deepest common prefix first: every merge of two components is a
branching node.  A task holds one block of paths at a time.  Only the nodes
above the first and the last path of a block can go on in another block; they
are keyed by their prefix and added up, and one correction per seam between
two blocks takes back what both sides counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.storage import stored

STEP_BYTES = 20          # 16 of the digest, 4 of the length
BLOCK_STEPS = 200_000    # turns held by a task at a time
ID_SPAN = 1_024          # ids of one path are listed in stretches of this length
NODE = ("key binary, parent_key binary, depth bigint, conv_id bigint, parent_conv_id bigint, n_convs bigint, "
        "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string, first_path binary, last_path binary")
_ARROW = pa.schema([(c, {"binary": pa.binary(), "bigint": pa.int64(), "string": pa.string()}[t])
                    for c, t in map(str.split, NODE.split(", "))])
NO_ENDS = hashlib.sha256(b"").hexdigest()


def step(role: Column, text: Column) -> Column:
    """One turn as 40 hexadecimal digits; null role or text is empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.substring(digest, 1, 32), F.lpad(F.hex(F.length(text)), 8, "0"))


def conversation_steps(turns: DataFrame) -> DataFrame:
    """``(conv_id, steps)`` of a table of turns ``(conv_id, turn, role, text)``.

    Turns follow their number, those without one first; equal numbers follow
    role and digest, and repeated rows are turns of their own.  Rows without a
    conversation are left out.
    """
    entry = F.struct(F.col("turn").isNotNull(), "turn", F.coalesce("role", F.lit("")), step(F.col("role"), F.col("text")).alias("step"))
    return (turns.filter(F.col("conv_id").isNotNull()).groupBy("conv_id")
            .agg(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["step"]).alias("steps")))


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct opening of the conversations ``(conv_id, steps)``, the empty one included.

    A node is known by its ``depth`` and ``conv_id``, the least of the
    ``n_convs`` conversations that begin with it; ``parent_conv_id`` names the
    node above (null at the root).  ``n_children`` counts the nodes right
    below, ``n_leaves`` the childless ones of the subtree, ``saved_tokens``
    the text lengths that its nodes need not store again, and ``ends_sha256``
    is the digest of the rising, comma-joined ids of the conversations that
    end there.  Ids are distinct integers; a conversation without turns ends
    at the root, and no conversations give no nodes.
    """
    path = F.unhex(F.array_join("steps", ""))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    paths = stored(conversations.select(path.alias("path"), F.col("conv_id").cast("bigint").alias("conv_id"))
                   .groupBy("path", F.floor(F.col("conv_id") / ID_SPAN).alias("span"))
                   .agg(F.count(F.lit(1)).alias("n"), F.min("conv_id").alias("least"), ids.alias("ids")), "trie-paths")
    forests = stored(paths.repartitionByRange("path").sortWithinPartitions("path", "span").mapInArrow(_forests, NODE),
                     "trie-forests")
    # One row per task: where its paths begin and end.
    bounds = forests.filter("first_path is not null").select("first_path", "last_path")
    before = F.lag("last_path").over(Window.orderBy("first_path"))
    seams = bounds.select(before.alias("before"), F.col("first_path").alias("after")).filter("before is not null")
    shared = stored(
        forests.filter("key is not null").union(seams.mapInArrow(_seams, NODE)).groupBy("key").agg(
            F.max("parent_key").alias("parent_key"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256")), "trie-shared")
    columns = ["depth", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
               F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256")]
    own = forests.filter("key is null and first_path is null")
    below = own.filter("parent_key is not null").select("parent_key", *columns).union(shared.select("parent_key", *columns))
    parents = shared.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return (own.filter("parent_key is null").select("parent_conv_id", *columns)
            .unionByName(below.join(parents, "parent_key", "left").drop("parent_key"))
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"))


def _common(a: bytes, b: bytes) -> int:
    """Steps that two paths share from their start."""
    n = min(len(a), len(b))
    differ = np.flatnonzero(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))
    return (int(differ[0]) if len(differ) else n) // STEP_BYTES


def _sizes(path: bytes) -> list[int]:
    """Text length of each step."""
    return [int.from_bytes(path[i - 4:i]) for i in range(STEP_BYTES, len(path) + 1, STEP_BYTES)]


def _keys(path: bytes, depth: int) -> list[bytes]:
    """A key for each prefix of ``path`` of 0 to ``depth`` steps."""
    digest, keys = hashlib.blake2b(digest_size=16), []
    for at in range(0, depth * STEP_BYTES + 1, STEP_BYTES):
        digest.update(path[at - STEP_BYTES:at] if at else b"")
        keys.append(digest.digest())
    return keys


def _seam(before: bytes, after: bytes) -> list[dict]:
    """What the nodes shared by two neighbouring blocks have counted twice, taken back."""
    depth = _common(before, after)
    keys, sizes, saved, rows = _keys(after, depth), _sizes(after), 0, []
    ended = -1 if len(before) == depth * STEP_BYTES else 0  # it was childless only in its own block
    for d in range(depth, -1, -1):
        saved += sizes[d - 1] if d else 0
        rows.append({"key": keys[d], "depth": d, "n_convs": 0, "n_children": -1 if d < depth else 0, "n_leaves": ended,
                     "saved_tokens": saved})
    return rows


def _forest(paths: list[tuple[bytes, int, int, str]]) -> list[dict]:
    """All nodes of the trie of sorted, distinct ``(path, conversations, least id, digest of ids)``."""
    nodes: list[dict] = []
    up: list[int] = []      # union-find over nodes: those found to be the same one
    above: list[int] = []   # the node above, -1 while there is none
    top = []                # per path: a node of its component that leads to the component's top

    def find(i: int) -> int:
        while up[i] != i:
            up[i] = i = up[up[i]]
        return i

    def new(**values) -> int:
        nodes.append(values)
        up.append(len(up))
        above.append(-1)
        return len(up) - 1

    def raised(path: int, depth: int, sizes: list[int]) -> int:
        """The top of a path's component after adding the single-child nodes up to ``depth``."""
        at = find(top[path])
        while above[at] >= 0:
            at = find(above[at])
        for d in range(nodes[at]["depth"] - 1, depth - 1, -1):
            child = nodes[at]
            above[at] = new(depth=d, conv_id=child["conv_id"], n_convs=child["n_convs"], n_children=1,
                            n_leaves=child["n_leaves"], ends_sha256=None,
                            saved_tokens=child["saved_tokens"] + ((child["n_convs"] - 1) * sizes[d - 1] if d else 0))
            at = above[at]
        top[path] = at
        return at

    sizes = [_sizes(path) for path, *_ in paths]
    ends = []
    for (_, n, least, digest), size in zip(paths, sizes):
        ends.append(new(depth=len(size), conv_id=least, n_convs=n, n_children=0, n_leaves=1, ends_sha256=digest,
                        saved_tokens=(n - 1) * size[-1] if size else 0))
    top = list(ends)
    edges = [_common(a[0], b[0]) for a, b in zip(paths, paths[1:])]
    for i in sorted(range(len(edges)), key=lambda i: -edges[i]):
        depth = edges[i]
        left, right = raised(i, depth, sizes[i]), raised(i + 1, depth, sizes[i + 1])
        a, b = nodes[left], nodes[right]
        leaves = sum(x["n_leaves"] for x in (a, b) if x["n_children"])
        up[right] = top[i + 1] = left
        a.update(conv_id=min(a["conv_id"], b["conv_id"]), n_convs=a["n_convs"] + b["n_convs"],
                 n_children=a["n_children"] + b["n_children"], n_leaves=leaves,
                 saved_tokens=a["saved_tokens"] + b["saved_tokens"] + (sizes[i][depth - 1] if depth else 0),
                 ends_sha256=a["ends_sha256"] or b["ends_sha256"])
    raised(0, 0, sizes[0])
    for i in {0, len(paths) - 1}:  # these nodes may go on in the neighbouring blocks
        keys, at = _keys(paths[i][0], len(sizes[i])), find(ends[i])
        while True:
            node = nodes[at]
            node["key"] = keys[node["depth"]]
            if above[at] < 0:
                break
            node["parent_key"] = keys[node["depth"] - 1]
            at = find(above[at])
    rows = []
    for i, node in enumerate(nodes):
        if up[i] == i:
            if above[i] >= 0 and "key" not in node:
                parent = nodes[find(above[i])]
                node["parent_key"] = parent.get("key")
                if "key" not in parent:
                    node["parent_conv_id"] = parent["conv_id"]
            rows.append(node)
    return rows


def _batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def _forests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of a task's sorted paths, block by block, and at the end the first and the last path."""
    def distinct_paths():
        held = None
        for batch in batches:
            for row in batch.to_pylist():
                if held and held[0] == row["path"]:
                    held[1] += row["n"]
                    held[2] = min(held[2], row["least"])
                    held[3].update(f",{row['ids']}".encode())
                else:
                    if held:
                        yield (*held[:3], held[3].hexdigest())
                    held = [row["path"], row["n"], row["least"], hashlib.sha256(row["ids"].encode())]
        if held:
            yield (*held[:3], held[3].hexdigest())

    block, size, first, last = [], 0, None, None
    for entry in distinct_paths():
        block.append(entry)
        size += len(entry[0]) // STEP_BYTES + 1
        if size >= BLOCK_STEPS:
            yield _batch(_forest(block) + (_seam(last, block[0][0]) if last is not None else []))
            first, last, block, size = block[0][0] if first is None else first, block[-1][0], [], 0
    if block:
        yield _batch(_forest(block) + (_seam(last, block[0][0]) if last is not None else []))
        first, last = block[0][0] if first is None else first, block[-1][0]
    if first is not None:
        yield _batch([{"first_path": first, "last_path": last}])


def _seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            yield _batch(_seam(row["before"], row["after"]))
