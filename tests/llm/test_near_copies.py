"""Near-duplicate groups against all pairs compared in plain Python."""

import random
from itertools import combinations

import corpus_pipeline
from tidewater.llm import near_copies
from tidewater.llm.near_copies import drop_near_copies, near_copy_groups


def words_of(text):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_groups_match_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for base in range(12):
        words = [f"w{rng.randrange(10**6)}" for _ in range(150)]
        for _ in range(60 if base == 0 else 4):  # one dense group, several small ones
            copy = list(words)
            for _ in range(rng.choice([0, 1, 2, 4])):
                copy[rng.randrange(150)] = f"x{rng.randrange(10**6)}"
            rows.append((len(rows), " ".join(copy)))
    rows += [(1000, None), (1001, ""), (1002, " \n"), (1003, "only three words"), (1004, "Only THREE\twords"), (1005, "x " * 30000)]
    sets, group = {i: words_of(t) for i, t in rows}, {i: i for i, _ in rows}
    for a, b in combinations(sets, 2):
        shared = len(sets[a] & sets[b])
        if shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = {i: low if g == high else g for i, g in group.items()}
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.id: (r.n_shingles, r.component_id, r.kept) for r in near_copy_groups(df).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_odd_rows_and_clashing_columns(spark):
    text = "one two three four five six seven"
    df = spark.createDataFrame([(3, text, 1), (2, text, 2), (None, text, 3), (2, text, 4), (None, None, 5)],
                               "doc_id long, text string, component_id int")
    assert sorted(r.component_id for r in drop_near_copies(df).collect()) == [2, 3, 4, 5]
    assert drop_near_copies(df.limit(0)).collect() == []


def test_corpus_drops_copies_from_four_fifths(spark):
    words = [f"w{i}" for i in range(104)]  # 100 shingles
    fair = ["x"] + words[1:50] + ["y"] + words[51:80] + ["z"] + words[81:]  # 11 differ: 89 / 111 = 0.802
    df = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(fair))], "doc_id long, text string")
    assert drop_near_copies(df).count() == 2
    assert [r.doc_id for r in corpus_pipeline.near_copies(spark, df, "").collect()] == [1]


def test_large_family_keeps_members_with_a_single_partner(spark):
    words = [f"w{i}" for i in range(150)]  # 146 shingles
    texts = []
    for i in range(1500):
        copy = list(words)
        copy[5 + 5 * (i % 28)] = f"x{i}"
        texts.append(copy)
    for i in range(300):  # 136 / 156 with one text, at most 131 / 161 with all others
        copy = list(texts[i])
        for k in (7, 14):
            copy[5 + 5 * ((i + k) % 28)] = f"y{i}-{k}"
        texts.append(copy)
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r.component_id for r in near_copy_groups(df).collect()} == {0}


def template_pages(n):
    """Pages of 146 shingles, 125 of them a template's: no two reach 0.85, any two have 0.75."""
    return [[f"t{k}" for k in range(129)] + [f"own{i}-{k}" for k in range(21)] for i in range(n)]


def test_near_copies_among_pages_of_one_template(spark):
    pages = template_pages(3000)
    for i in range(300):  # 136 / 156 = 0.87 with page i, less with all others
        copy = list(pages[i])
        copy[20], copy[60] = f"x{i}", f"y{i}"
        pages.append(copy)
    df = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(pages)], "doc_id long, text string")
    got = {r.id: r.component_id for r in near_copy_groups(df).collect()}
    assert all(got[i] == i for i in range(3000))
    assert sum(got[3000 + i] == i for i in range(300)) >= 297
    assert all(got[3000 + i] in (i, 3000 + i) for i in range(300))


def test_pages_of_one_template_part(spark, monkeypatch):
    sent = []

    def counted(nodes, sets, threshold, real=near_copies.small_nodes):
        small = real(nodes, sets, threshold)
        sent.append(small.count())
        return small

    monkeypatch.setattr(near_copies, "small_nodes", counted)
    for n in (1500, 6000):
        df = spark.createDataFrame([(i, " ".join(p)) for i, p in enumerate(template_pages(n))], "doc_id long, text string")
        assert near_copy_groups(df).filter("not kept").count() == 0
    assert sent[1] < 10 * sent[0]  # all pairs would be 16 times as many


def test_filter_of_texts_keeps_all_that_are_asked_for(spark):
    rows = spark.range(-5000, 5000).selectExpr("id", "'a text' text")
    asked = spark.range(-5000, 5000, 50)
    got = {r.id for r in near_copies.likely_among(rows, asked).collect()}
    assert got >= set(range(-5000, 5000, 50)) and len(got) < 220
    assert near_copies.likely_among(rows, asked.limit(0)).collect() == []
