"""Packing: an exact round trip of the tokens, and cuts as good as an exhaustive search."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tidewater.llm.packing import choose_cuts, pack_documents, run_packed_windows

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def check_layout(pieces, window=2048):
    """Pieces fill their windows from offset 0 without gaps; returns the padding's share."""
    windows = defaultdict(list)
    for p in pieces:
        windows[p.sequence_id].append((p.offset, p.length))
    used = 0
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at and length > 0
            at += length
        assert at <= window
        used += at
    return 1 - used / (window * len(windows)) if windows else 0


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_every_token_lies_in_one_piece(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    tokenizer = Tokenizer.from_file(TOKENIZER)
    pieces = run_packed_windows(spark, folder).collect()
    assert check_layout(pieces) < 0.02
    of = defaultdict(list)
    for p in pieces:
        of[p.doc_id].append(p)
    documents = spark.read.parquet(f"{folder}/documents.parquet").collect()
    assert set(of) == {d.doc_id for d in documents}
    for d in documents:
        ids, at = [*tokenizer.encode(d.text or "", add_special_tokens=False).ids, 1], 0
        for p in sorted(of[d.doc_id], key=lambda p: p.start):
            assert p.start == at and p.doc_tokens == len(ids)
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], dtype="<u4").tobytes())
            at += p.length
        assert at == len(ids)


def test_cuts_cost_no_more_than_an_exhaustive_search():
    rng = np.random.default_rng(3)
    for _ in range(200):
        points = np.concatenate([[0], np.cumsum(rng.integers(1, 6, size=12))])
        penalty, window = rng.integers(0, 9, size=13), 10
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + window - (points[j] - points[i]) + penalty[j]
                          for i in range(j) if points[j] - points[i] <= window)
        cuts = [0, *choose_cuts(points, penalty, window)]
        cost = sum(window - (points[b] - points[a]) + penalty[b] for a, b in zip(cuts, cuts[1:]))
        assert all(points[b] - points[a] <= window for a, b in zip(cuts, cuts[1:])) and cost == best[12]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (1, None, "a"), (None, "", "b"), (2, "one word " * 9000, None), (3, "x", "c")]
    df = spark.createDataFrame(rows, "doc_id long, text string, length string").coalesce(1)
    pieces = pack_documents(df, RANKS, end_id=1).collect()
    check_layout(pieces)
    assert [(p.doc_id, p.length) for p in pieces[:3]] == [(1, 1), (1, 1), (None, 1)]
    assert sum(p.length for p in pieces if p.doc_id == 2) == pieces[3].doc_tokens > 8 * 2048
    assert pack_documents(df.limit(0), RANKS, end_id=1).collect() == []


def test_added_tokens_inside_a_text_are_one_id(spark, tmp_path):
    # Texts made up for the test.
    texts = ["<|endoftext|>", "One.  <|endoftext|> \n two<|endoftext|><|endoftext|>", "<|endoftext|", "<|ENDOFTEXT|> "]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer = Tokenizer.from_file(TOKENIZER)
    got = {p.doc_id: (p.doc_tokens, p.ids_crc32) for p in run_packed_windows(spark, str(tmp_path)).collect()}
    ids = [[*tokenizer.encode(t, add_special_tokens=False).ids, 1] for t in texts]
    assert ids[0] == [50256, 1]
    assert got == {i: (len(x), zlib.crc32(np.array(x, dtype="<u4").tobytes())) for i, x in enumerate(ids)}


def test_long_runs_of_white_space(spark, tmp_path):
    # Texts made up for the test.
    texts = ["a" + " " * 2_000_000 + "b", "a" + "\n" * 2_000_000 + "b", " " * 2_000_000, "a" + "\n" * 1_500_000 + " b\x1c" + " " * 20_000 + "\n."]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    tokenizer, ids = Tokenizer.from_file(TOKENIZER), defaultdict(list)
    for p in run_packed_windows(spark, str(tmp_path)).collect():
        ids[p.doc_id].append((p.start, p.length, p.ids_crc32))
    for i, text in enumerate(texts):
        whole = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 1], dtype="<u4")
        assert sum(n for _, n, _ in ids[i]) == len(whole)
        assert all(crc == zlib.crc32(whole[start:start + n].tobytes()) for start, n, crc in ids[i])
