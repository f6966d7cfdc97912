"""How the tokens of one tokenizer line up with those of another.

Both tokenizers cut the same bytes.  Wherever a token of each ends at the same
byte, a group of tokens closes; tokens of one group belong together.

Fragments make this work on pieces of a text.  A fragment of a byte range has
an open head (the tokens up to its first common end), closed groups, and an
open tail.  Joining two fragments closes the group made of the left one's tail
and the right one's head.  Joining is associative, so the pieces of a very
long document are tokenised by many tasks and joined in a tree.

Texts are cut before single spaces between words: no token of either
vocabulary goes on there, so the pieces' tokens are those of the whole text.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import read_table, stored
from tidewater.llm.tokens import ByteTokenizer

PIECE = 1 << 16          # characters of a piece, at least; a text of twice as many is cut
JOINED_AT_ONCE = 16      # neighbouring fragments joined by one task
OUTPUT_BYTES = 1 << 24   # text held back for one batch of results
_SPACE = re.compile(r"(?<=\S)(?= \S)")
FRAGMENT = ("row bigint, piece bigint, same boolean, head_a array<bigint>, head_b array<bigint>, met boolean, closed string, "
            "tail_a array<bigint>, tail_b array<bigint>, n_a bigint, n_b bigint, n_groups bigint, pairs array<bigint>, uses array<bigint>")
ALIGNED = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, uses array<bigint>"
NONE = np.zeros(0, dtype=np.int64)


def _arrow(ddl: str) -> list[tuple[str, pa.DataType]]:
    types = {"bigint": pa.int64(), "boolean": pa.bool_(), "string": pa.string(),
             "array<bigint>": pa.list_(pa.int64()), "array<string>": pa.list_(pa.string())}
    return [(name, types[kind]) for name, kind in map(str.split, ddl.split(", "))]


@cache
def _numerals(bits: int) -> np.ndarray:
    """All numbers of so many bits as text, so that a token's id is looked up and not spelt each time."""
    return np.array([*map(str, range(1 << bits))], dtype="S")


def groups_text(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> str:
    """Groups of the given sizes, spelt ``a1,a2|b1;a3|b2``."""
    a_stops, b_stops = np.cumsum(a_sizes), np.cumsum(b_sizes)
    ids = np.empty(len(a) + len(b), dtype=np.int64)
    # A group's first tokens stand behind all tokens of the groups before it.
    ids[np.arange(len(a)) + np.repeat(b_stops - b_sizes, a_sizes)] = a
    ids[np.arange(len(b)) + np.repeat(a_stops, b_sizes)] = b
    words = _numerals(int(ids.max(initial=0)).bit_length())[ids]
    parts = np.empty(len(ids), dtype=[("word", words.dtype), ("sign", "S1")])
    parts["word"], signs = words, parts["sign"]
    signs[:] = b","
    signs[a_stops + b_stops - b_sizes - 1] = b"|"
    signs[a_stops + b_stops - 1] = b";"
    return parts.tobytes().translate(None, b"\0")[:-1].decode()  # shorter words are filled up with zero bytes


def counted(pairs: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each pair once, with its uses added up."""
    order = np.argsort(pairs)
    pairs, uses = pairs[order], uses[order]
    first = np.flatnonzero(np.diff(pairs, prepend=-1))
    return pairs[first], np.add.reduceat(uses, first) if len(first) else uses


def group_links(a: np.ndarray, b: np.ndarray, a_sizes: np.ndarray, b_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ids within groups, as ``a << 32 | b``, with the number of links of each."""
    alone_a, alone_b = (np.repeat((a_sizes == 1) & (b_sizes == 1), s) for s in (a_sizes, b_sizes))
    single = a[alone_a] << 32 | b[alone_b]  # most groups are one token of each
    group_a, group_b = (np.repeat(np.arange(len(s)), s)[~alone] for s, alone in ((a_sizes, alone_a), (b_sizes, alone_b)))
    # An id that repeats in a group is counted there, so a long group has no more pairs than different ids.
    (key_a, n_a), (key_b, n_b) = (counted(g << 32 | x, np.ones(len(x), np.int64))
                                  for g, x in ((group_a, a[~alone_a]), (group_b, b[~alone_b])))
    kinds = np.bincount(key_b >> 32, minlength=len(b_sizes))
    partners = kinds[key_a >> 32]
    start = (np.cumsum(kinds) - kinds)[key_a >> 32]
    left = np.repeat(np.arange(len(key_a)), partners)
    right = np.arange(len(left)) + np.repeat(start - (np.cumsum(partners) - partners), partners)
    ids = (1 << 32) - 1
    return counted(np.concatenate([single, (key_a[left] & ids) << 32 | key_b[right] & ids]),
                   np.concatenate([np.ones(len(single), np.int64), n_a[left] * n_b[right]]))


@dataclass
class Fragment:
    """Aligned tokens of a byte range; ``met`` tells whether both tokenizers end a token at one byte of it.

    Without such a byte all tokens are in the tail.  The head is empty when the
    range begins where a group ends.  ``same`` is false when the tokens do not
    spell the text.
    """

    head: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    closed: str = ""
    tail: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    met: bool = False
    links: tuple[np.ndarray, np.ndarray] = (NONE, NONE)
    n_groups: int = 0
    n_a: int = 0
    n_b: int = 0
    same: bool = True

    def __add__(self, right: Fragment) -> Fragment:
        between = tuple(np.concatenate(x) for x in zip(self.tail, right.head if right.met else right.tail))
        links, closed, groups = [self.links, right.links], [self.closed, right.closed], self.n_groups + right.n_groups
        if self.met and right.met and len(between[0]):
            sizes = [np.array([len(x)]) for x in between]
            links, groups = [*links, group_links(*between, *sizes)], groups + 1
            closed.insert(1, groups_text(*between, *sizes))
        return Fragment(self.head if self.met else between if right.met else (NONE, NONE), ";".join(filter(None, closed)),
                        right.tail if right.met else between, self.met or right.met,
                        counted(*map(np.concatenate, zip(*links))), groups, self.n_a + right.n_a, self.n_b + right.n_b,
                        self.same and right.same)


def fragment(a: np.ndarray, a_ends: np.ndarray, b: np.ndarray, b_ends: np.ndarray, begins: bool = False) -> Fragment:
    """Tokens with the byte where each ends, on one scale for both tokenizers; with ``begins`` a group starts with the first ones."""
    common = np.intersect1d(a_ends, b_ends, assume_unique=True)
    if not len(common):
        return Fragment(tail=(a, b), n_a=len(a), n_b=len(b))
    i, j = np.searchsorted(a_ends, common) + 1, np.searchsorted(b_ends, common) + 1
    if begins:
        i, j = np.append(0, i), np.append(0, j)
    inner = a[i[0]:i[-1]], b[j[0]:j[-1]], np.diff(i), np.diff(j)
    return Fragment((a[:i[0]], b[:j[0]]), groups_text(*inner), (a[i[-1]:], b[j[-1]:]), True, group_links(*inner),
                    len(i) - 1, len(a), len(b))


class Aligner:
    """Fragments of texts for two tokenizers; the first is byte-level, the second marks spaces by U+2581."""

    def __init__(self, rank_file: str, piece_file: str):
        import sentencepiece

        self.a = ByteTokenizer(rank_file)
        self.a_sizes = np.zeros(max(self.a.ranks.values()) + 1, dtype=np.int64)
        for token, rank in self.a.ranks.items():
            self.a_sizes[rank] = len(token)
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        spelt = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.b_bytes, self.b_sizes = np.array(spelt, dtype=object), np.array([*map(len, spelt)])

    def __call__(self, piece: str) -> Fragment:
        """The fragment of a piece of text, which begins with a space and where a group ends."""
        a, b = self.a(piece).astype(np.int64), np.fromiter(self.b.encode(piece[1:]), dtype=np.int64)
        if b"".join(self.b_bytes[b].tolist()) != piece.encode():  # the byte-level tokens always spell their text
            return Fragment(same=False)
        return fragment(a, np.cumsum(self.a_sizes[a]), b, np.cumsum(self.b_sizes[b]), begins=True)


def _finished(part: Fragment, digest: bool) -> tuple:
    """A whole text's values in the order of ``ALIGNED``: its start and its last byte are common ends."""
    if not part.same or not part.n_a:
        return 0, 0, 0, "", NONE, NONE
    if len(part.head[0]):
        part = Fragment(met=True) + part
    return (part.n_a, part.n_b, part.n_groups, hashlib.sha256(part.closed.encode()).hexdigest() if digest else part.closed,
            *part.links)


def _packed(row: int, piece: int, part: Fragment) -> tuple:
    """A fragment's values in the order of ``FRAGMENT``."""
    return (row, piece, part.same, *part.head, part.met, part.closed, *part.tail, part.n_a, part.n_b, part.n_groups, *part.links)


def _unpacked(r: dict) -> Fragment:
    array = lambda *names: tuple(np.array(r[n], dtype=np.int64) for n in names)
    return Fragment(array("head_a", "head_b"), r["closed"], array("tail_a", "tail_b"), r["met"], array("pairs", "uses"),
                    r["n_groups"], r["n_a"], r["n_b"], r["same"])


def _columns(rows: list[tuple], ddl: str) -> list[pa.Array]:
    return [pa.array(values, type=kind) for values, (_, kind) in zip(zip(*rows), _arrow(ddl))]


def _pieces(text: str) -> list[str]:
    """A long text cut before single spaces, each piece as short as it can be from ``PIECE`` characters on."""
    cuts, at = [0], 0
    while (cut := _SPACE.search(text, at + PIECE)) is not None:
        at = cut.start()
        cuts.append(at)
    return [text[i:j] for i, j in zip(cuts, [*cuts[1:], len(text)])]


def _joined_pieces(pieces: DataFrame, aligner, digest: bool) -> DataFrame:
    """``(row, aligned values)`` of texts given as ``(row, piece, text)``: tokenised by many tasks, joined in a tree."""
    def tokenised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner()
        for batch in batches:
            for r in batch.to_pylist():
                rows = [_packed(r["row"], r["piece"], align(r["text"]))]
                yield pa.RecordBatch.from_arrays(_columns(rows, FRAGMENT), names=[n for n, _ in _arrow(FRAGMENT)])

    def joined(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        first, *rest = (_unpacked(r) for r in sorted(table.to_pylist(), key=lambda r: r["piece"]))
        rows = [_packed(key[0].as_py(), key[1].as_py(), sum(rest, first))]
        return pa.Table.from_arrays(_columns(rows, FRAGMENT), names=[n for n, _ in _arrow(FRAGMENT)])

    def finished(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                rows = [(r["row"], *_finished(_unpacked(r), digest))]
                yield pa.RecordBatch.from_arrays(_columns(rows, f"row bigint, {ALIGNED}"), names=["row", *[n for n, _ in _arrow(ALIGNED)]])

    parts = stored(pieces.repartition("row", "piece").mapInArrow(tokenised, FRAGMENT), "alignment")
    while (parts.agg(F.max("piece")).first()[0] or 0) > 0:
        above = parts.withColumn("above", F.floor(F.col("piece") / JOINED_AT_ONCE))
        parts = stored(above.groupBy("row", "above").applyInArrow(joined, FRAGMENT), "alignment")
    return parts.mapInArrow(finished, f"row bigint, {ALIGNED}")


def align_tokenizers(documents: DataFrame, rank_file: str, piece_file: str, text_col: str = "text",
                     columns: list[str] | None = None, digest: bool = False) -> DataFrame:
    """Return ``columns`` of every row (all but the text by default) with the alignment of its tokens.

    ``n_a`` and ``n_b`` count the tokens of a space and the text,
    ``n_groups`` the groups and ``n_links`` the pairs of tokens within groups.
    ``groups`` spells the groups, ``a1,a2|b1;a3|b2``, or is its SHA-256 with
    ``digest``.  A pair of ids counts once per row that links it anywhere:
    ``count_sum`` adds these counts over the row's links, and ``n_best`` counts
    the links to a partner that no other one of the first tokenizer's id beats.
    Special tokens in a text are ordinary text.  Null and empty texts, and
    those that the tokenizers do not spell exactly, have zeros and no groups.
    Input columns named like a returned one are replaced.
    """
    names = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups"]
    columns = [c for c in columns or documents.columns if c != text_col and c not in names]
    rows = documents.select(F.struct(*columns, F.lit(0).alias("_")).alias("doc"), F.monotonically_increasing_id().alias("row"),
                            F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(f"row bigint, {ALIGNED}, pieces array<string>").fields])
    aligner = lambda: Aligner(rank_file, piece_file)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Short texts are done here; a long one is only cut into pieces."""
        align = aligner()

        def emit(batch: pa.RecordBatch, start: int, done: list[tuple]) -> pa.RecordBatch:
            given = [batch.column(c).slice(start, len(done)) for c in ("doc", "row")]
            return pa.RecordBatch.from_arrays([*given, *_columns(done, f"{ALIGNED}, pieces array<string>")], names=schema.names)

        for batch in batches:
            start, size, done = 0, 0, []
            for text in batch.column("text"):
                text = text.as_py()
                text = f" {text}" if text else ""
                is_long = len(text) > 2 * PIECE
                done.append((*_finished(Fragment() if is_long or not text else align(text), digest), _pieces(text) if is_long else None))
                size += len(text)
                if size >= OUTPUT_BYTES:
                    yield emit(batch, start, done)
                    start, size, done = start + len(done), 0, []
            if done:
                yield emit(batch, start, done)

    table = stored(rows.mapInArrow(aligned, schema), "alignment")
    in_pieces = F.col("pieces").isNotNull()
    pieces = table.filter(in_pieces).select("row", F.posexplode("pieces").alias("piece", "text"))
    long = _joined_pieces(pieces, aligner, digest).join(table.filter(in_pieces).select("row", "doc"), "row")
    table = table.filter(~in_pieces).drop("pieces").unionByName(long)

    links = table.select("row", F.inline(F.arrays_zip("pairs", "uses")))
    first_id = F.shiftright("pairs", 32)
    counts = stored(links.groupBy("pairs").agg(F.count(F.lit(1)).alias("count")), "alignment-pairs")
    best = counts.groupBy(first_id.alias("a")).agg(F.max("count").alias("highest"))
    counts = counts.join(best, first_id == F.col("a")).select("pairs", "count", (F.col("count") == F.col("highest")).alias("best"))
    sums = links.join(counts, "pairs").groupBy("row").agg(
        F.sum("uses").alias("n_links"), F.sum(F.when(F.col("best"), F.col("uses"))).alias("n_best"),
        F.sum(F.col("uses") * F.col("count")).alias("count_sum"))
    return table.drop("pairs", "uses").join(sums, "row", "left").select(
        *[F.col("doc")[c].alias(c) for c in columns], "n_a", "n_b", "n_groups",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_links", "n_best", "count_sum")], "groups")


def run_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's token alignment between the byte-level and the piece vocabulary, with a digest of its groups."""
    folder = os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokenizers(documents, f"{folder}/byte_bpe_50k.tiktoken", f"{folder}/piece_bpe_32k.model", digest=True)
    return aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", F.col("groups").alias("groups_sha256"))
