"""Order-preserving packing of documents into training windows of a fixed length.

Documents are tokenised and laid end to end in their order.  Dynamic
programming chooses where the windows are cut: the cost of a window is its
padding plus a penalty for cutting a document, low after a sentence and
higher inside one.  With ``best[j]`` the least cost of cutting at position
``p[j]``,

    best[j] = cut[j] + window - p[j] + min(best[i] + p[i])   over p[j] - window <= p[i] < p[j]

and a monotone queue holds the candidates of the sliding minimum, so each cut
point enters and leaves it once.

Every task packs the documents of its own partition as they stream by and
holds one block of about ``BLOCK_WINDOWS`` windows; nothing is shuffled.  The
last, partly filled window of a block opens the next block, so only the end
of a partition is padded.
"""

from __future__ import annotations

import json
import os
from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import read_table
from tidewater.llm.tokens import ByteTokenizer

WINDOW = 2048
SENTENCE_CUT = 4    # tokens of padding that cutting a document after a sentence is worth
INNER_CUT = 24      # the same inside a sentence
INNER_STEP = 64     # a cut inside a sentence is considered every so many tokens
BLOCK_WINDOWS = 256
PIECE = "start bigint, length bigint, token_ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def choose_cuts(points: np.ndarray, penalty: np.ndarray, window: int) -> list[int]:
    """Indices of the chosen cut points, the last included.

    ``points`` rises from 0 (always a cut) and has no gap over ``window``;
    ``penalty`` is the cost of cutting there.
    """
    points, penalty = points.tolist(), penalty.tolist()
    came, queue, last = [0] * len(points), deque([(0, 0, 0)]), len(points) - 1
    for j in range(1, last + 1):
        at = points[j]
        while queue[0][1] < at - window:
            queue.popleft()
        cost, _, came[j] = queue[0]
        cost += penalty[j] + window  # best[j] + p[j]; the padding's -p[j] cancels
        while queue and queue[-1][0] >= cost:
            queue.pop()
        queue.append((cost, at, j))
    cuts = [last]
    while came[cuts[-1]]:
        cuts.append(came[cuts[-1]])
    return cuts[::-1]


def _cut_points(ids: np.ndarray, ends: np.ndarray, closes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Candidate cuts in a run of tokens with their penalties; ``ends`` are the ends of its documents."""
    penalty = np.full(len(ids) + 1, -1, dtype=np.int64)
    penalty[INNER_STEP::INNER_STEP] = INNER_CUT
    closing = closes[ids]
    penalty[1:-1][closing[:-1] & ~closing[1:]] = SENTENCE_CUT
    penalty[[0, *ends, len(ids)]] = 0
    points = np.flatnonzero(penalty >= 0)
    return points, penalty[points]


def added_tokens(tokenizer_file: str) -> dict[str, int]:
    """The tokens that a tokenizer's JSON file adds to its vocabulary, with their ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        return {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}


def load_tokenizer(rank_file: str, added: dict[str, int]):
    """The byte-pair tokenizer of a rank file, and for each id whether its text ends a sentence or a line.

    A token of ``added`` is one id wherever its name stands in a text.
    """
    tokenizer = ByteTokenizer(rank_file, added)
    closes = np.zeros(max(*tokenizer.ranks.values(), *added.values()) + 1, dtype=bool)
    for token, rank in tokenizer.ranks.items():
        closes[rank] = token.rstrip(b" \"')]").endswith((b".", b"!", b"?", b"\n"))
    return tokenizer, closes


class _Packer:
    """Packs one partition's documents; ``add`` and ``finish`` yield rows of pieces."""

    def __init__(self, window: int, closes: np.ndarray, sequence_id: int):
        self.window, self.closes, self.sequence_id = window, closes, sequence_id
        self.held: list[tuple[int, int, int, np.ndarray]] = []  # row, start, document's tokens, ids
        self.size = 0

    def add(self, row: int, ids: np.ndarray) -> Iterator[tuple]:
        self.held.append((row, 0, len(ids), ids))
        self.size += len(ids)
        if self.size >= BLOCK_WINDOWS * self.window:
            yield from self._pack(keep_last=True)

    def finish(self) -> Iterator[tuple]:
        if self.size:
            yield from self._pack(keep_last=False)

    def _pack(self, keep_last: bool) -> Iterator[tuple]:
        ids = np.concatenate([part for *_, part in self.held])
        ends = np.cumsum([len(part) for *_, part in self.held])
        points, penalty = _cut_points(ids, ends, self.closes)
        cuts = [0, *points[choose_cuts(points, penalty, self.window)].tolist()]
        if keep_last and len(cuts) > 2:
            cuts.pop()
        held, self.held, self.size = self.held, [], 0
        at, window = 0, 1
        for row, start, total, part in held:
            done = 0
            while done < len(part):
                while window < len(cuts) and at >= cuts[window]:
                    window += 1
                if window == len(cuts):  # behind the last cut: it opens the next block
                    self.held.append((row, start + done, total, part[done:]))
                    self.size += len(part) - done
                    at += len(part) - done
                    break
                n = min(len(part) - done, cuts[window] - at)
                yield (row, start + done, n, part[done:done + n].astype("<u4", copy=False).tobytes(), total,
                       self.sequence_id + window - 1, at - cuts[window - 1])
                done, at = done + n, at + n
        self.sequence_id += len(cuts) - 1


def pack_documents(documents: DataFrame, rank_file: str, end_id: int, text_col: str = "text",
                   columns: list[str] | None = None, window: int = WINDOW,
                   added: dict[str, int] | None = None) -> DataFrame:
    """One row per piece of a document in a training window.

    Returns ``columns`` of the document (all but the text by default) with
    ``start`` and ``length`` of the piece in the document's tokens, the piece's
    ``token_ids`` (unsigned 32-bit, little-endian), ``doc_tokens``, and the
    ``sequence_id`` and ``offset`` where it lies.  Each document's tokens are
    those of its text, in which each name in ``added`` is the one id given
    there, followed by ``end_id``; a null text is empty, so it is
    the one token ``end_id``.  A text longer than a window fills several.
    Repeated rows are packed each time.  Input columns named like a returned
    one are replaced.
    """
    names = [f.split()[0] for f in PIECE.split(", ")]
    columns = [c for c in columns or documents.columns if c != text_col and c not in names]
    rows = documents.select(F.struct(*columns, F.lit(0).alias("_")).alias("doc"), F.col(text_col).alias("text"))
    schema = T.StructType([rows.schema["doc"], *T.StructType.fromDDL(PIECE).fields])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, closes = load_tokenizer(rank_file, added or {})
        packer = _Packer(window, closes, TaskContext.get().partitionId() << 33)
        kept: dict[int, pa.StructScalar] = {}  # columns of the documents not wholly packed yet
        row = 0

        def emit(pieces: list[tuple]) -> pa.RecordBatch:
            values = list(zip(*pieces))
            doc = pa.array([kept[r].as_py() for r in values[0]], type=doc_type)
            types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays(
                [doc, *(pa.array(v, type=t) for v, t in zip(values[1:], types))], names=["doc", *names])

        for batch in batches:
            doc_type = batch.schema.field("doc").type
            for doc, text in zip(batch.column("doc"), batch.column("text")):
                ids = tokenizer(text.as_py() or "")
                kept[row] = doc
                if pieces := list(packer.add(row, np.append(ids, np.uint32(end_id)))):
                    yield emit(pieces)
                    still = {r for r, *_ in packer.held}
                    kept = {r: v for r, v in kept.items() if r in still}
                row += 1
        if pieces := list(packer.finish()):
            yield emit(pieces)

    packed = rows.mapInArrow(pack, schema)
    return packed.select(*[F.col("doc")[c].alias(c) for c in columns], *names)


def run_packed_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document packed into windows of 2048 tokens, with a checksum of each piece's ids."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
    pieces = pack_documents(documents, f"{tokenizer}.tiktoken", end_id=1, added=added_tokens(f"{tokenizer}.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
