"""Token alignment against a plain version over whole texts, and the laws of its fragments."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from tidewater.llm import alignment as A

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.tiktoken", f"{FOLDER}/piece_bpe_32k.model"


def plain_alignment(texts):
    """Per id: the counts and the text of the groups, from whole texts tokenised at once."""
    first, second = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json"), sentencepiece.SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    groups, counts = {}, Counter()
    for i, text in texts.items():
        a, b = first.encode(f" {text or ''}", add_special_tokens=False), second.encode(text or "")
        spelt = [bytes([int(p[1:-1], 16)]) if second.is_byte(x) else p.replace("▁", " ").encode()
                 for x in b for p in [second.id_to_piece(x)]]
        groups[i] = []
        if not text or b"".join(spelt) != f" {text}".encode():
            continue
        assert ByteLevel().decode(a.tokens) == f" {text}"
        a_ends, b_ends = np.cumsum([*map(len, a.tokens)]).tolist(), np.cumsum([*map(len, spelt)]).tolist()
        p = q = 0
        for end in sorted({*a_ends} & {*b_ends}):
            x, y = a_ends.index(end, p) + 1, b_ends.index(end, q) + 1
            groups[i].append((a.ids[p:x], b[q:y]))
            p, q = x, y
        counts.update({(x, y) for g in groups[i] for x in g[0] for y in g[1]})
    best = defaultdict(int)
    for (x, _), n in counts.items():
        best[x] = max(best[x], n)
    rows = {}
    for i, found in groups.items():
        links = [(x, y) for g in found for x in g[0] for y in g[1]]
        rows[i] = (sum(len(g[0]) for g in found), sum(len(g[1]) for g in found), len(found), len(links),
                   sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links),
                   ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in found))
    return rows


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_whole_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    got = {r.doc_id: tuple(r)[1:] for r in A.run_alignment(spark, folder).collect()}
    assert got == {i: (*r[:6], hashlib.sha256(r[6].encode()).hexdigest() if r[6] else "") for i, r in plain_alignment(texts).items()}


def test_difficult_and_long_texts(spark, monkeypatch):
    # Texts made up for the test.
    monkeypatch.setattr(A, "PIECE", 40)
    rng = random.Random(5)
    parts = ["a", " ", "  ", "\n", "\n ", " \n", "\t", "don't", " 1234", "é", "😀", "，", "中文字", "<|endoftext|>", "</s>", "...", " ", "\x00", "x" * 30]
    texts = {i: "".join(rng.choices(parts, k=rng.randrange(60))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " ", 303: "   ", 304: "a▁b c", 305: "\n" * 3000 + " " * 3000, 306: "word " * 5000, 307: "same", 308: "same"}
    rows = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, n_a string")
    got = {r.doc_id: tuple(r)[1:] for r in A.align_tokenizers(rows, *FILES).collect()}
    assert got == plain_alignment(texts)
    assert A.align_tokenizers(rows.limit(0), *FILES).collect() == []


def test_joining_fragments_is_associative():
    rng = random.Random(1)
    for _ in range(200):
        length = rng.randint(1, 30)
        ends = [np.array(sorted({*rng.sample(range(1, length + 1), rng.randint(1, length)), length})) for _ in "ab"]
        ids = [np.array([rng.randrange(5) for _ in e]) for e in ends]
        cuts = [0, *sorted(rng.choices(range(length + 1), k=4)), length]
        parts = []
        for low, high in zip(cuts, cuts[1:]):
            inside = [(e > low) & (e <= high) for e in ends]
            parts.append(A.fragment(ids[0][inside[0]], ends[0][inside[0]], ids[1][inside[1]], ends[1][inside[1]]))
        whole = A._finished(A.fragment(ids[0], ends[0], ids[1], ends[1]), digest=False)
        while len(parts) > 1:
            i = rng.randrange(len(parts) - 1)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        joined = A._finished(parts[0], digest=False)
        assert joined[:4] == whole[:4] and all(np.array_equal(x, y) for x, y in zip(joined[4:], whole[4:]))


def test_a_piece_begins_and_ends_with_whole_groups():
    # Pieces join by putting their groups side by side, so no group is aligned a second time.
    align = A.Aligner(*FILES)
    one, two = align(" Fragments meet"), align(" between words")
    assert one.met and not any(len(x) for x in (*one.head, *one.tail, *two.head, *two.tail))
    joined, whole = one + two, align(" Fragments meet between words")
    assert joined.closed == f"{one.closed};{two.closed}" == whole.closed and joined.n_groups == whole.n_groups
    assert all(np.array_equal(x, y) for x, y in zip(joined.links, whole.links))
