"""Shards, boilerplate lines, nearest vectors and replicas against small brute-force versions."""

import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from tidewater.llm.boilerplate import remove_boilerplate
from tidewater.llm.fixity import audit_replica
from tidewater.llm.nearest import nearest
from tidewater.llm.sharding import assign_shards


def test_shards_are_even_gapless_and_keep_groups_together(spark):
    keys = [None] * 200 + ["hot"] * 150 + [f"g{i // 3}" for i in range(90)]
    df = spark.createDataFrame([(i, k, "mine") for i, k in enumerate(keys)], "id int, link string, slot string")
    shards, groups = defaultdict(list), defaultdict(set)
    for r in assign_shards(df, F.col("link"), 8).collect():
        shards[r.shard].append(r.slot)
        groups[r.link].add(r.shard)
    assert all(sorted(s) == list(range(55)) for s in shards.values()) and len(shards) == 8
    small = [len(s) for k, s in groups.items() if k and k != "hot"]
    assert sum(n == 1 for n in small) >= 0.7 * len(small)
    assert assign_shards(df.limit(0), F.col("link")).collect() == []


def test_lines_of_many_sites_go(spark):
    rows = [(i, f"own {i}\n shared by all \nshared by {'nine' if i < 9 else 'others'}", f"s{i}", 0) for i in range(30)]
    rows += [(30, None, "s1", 0), (31, "", None, 0), (32, "shared by all", None, 0), (32, "shared by all", None, 0)]
    df = spark.createDataFrame(rows, "doc_id int, text string, source string, lines int")
    got = {r.doc_id: (r.text, r.lines, r.removed_lines) for r in remove_boilerplate(df).collect()}
    assert got[0] == ("own 0\nshared by nine", 3, 1) and got[20] == ("own 20", 3, 2)
    assert got[30] == (None, 0, 0) and got[31] == ("", 1, 0) and got[32] == ("", 1, 1)
    assert remove_boilerplate(df.limit(0)).collect() == []


def test_nearest_recall_and_exact_scores(spark):
    rng = random.Random(2)
    vectors = {i: [rng.gauss(0, 1) for _ in range(12)] for i in range(1500)}
    vectors |= {i: vectors[0] for i in range(1500, 1700)}  # copies of a common vector
    odd = [(2000, None), (2050, [0.0] * 12), (2100, [math.nan] * 12), (2150, [None] * 12), (None, vectors[1]), (2200, [1.0, 2.0])]
    df = spark.createDataFrame([*vectors.items(), *odd], "vec_id long, embedding array<double>")
    cosine = lambda a, b: sum(x * y for x, y in zip(a, b)) / math.hypot(*a) / math.hypot(*b)
    got = defaultdict(dict)
    for r in nearest(df, F.col("vec_id") % 50 == 0).collect():
        got[r.query_id][r.rank] = r.vec_id
        assert abs(r.score - cosine(vectors[r.query_id], vectors[r.vec_id])) < 1e-12
    assert set(got) == {i for i in vectors if i % 50 == 0}
    assert list(dict(sorted(got[0].items())).values()) == [1500, 1501, 1502, 1503, 1504]
    hits = 0
    for q, found in got.items():
        best = sorted((-round(cosine(vectors[q], v), 12), i) for i, v in vectors.items() if i != q)[:5]
        hits += len({i for _, i in best} & set(found.values()))
    assert hits >= 0.9 * 5 * len(got)


def test_audit_finds_exactly_the_damage(spark):
    # Archives and their damage are made up for the test.
    records = [(a, i * 40_000, f"record {a} {i}") for a in ("a", "b", "c") for i in range(200)]
    replica = [r for r in records if r != records[7]]
    replica[300] = (*replica[300][:2], "damaged")
    replica += [("b", 999, "extra"), (None, 1, "x"), records[0]]
    schema = "archive string, offset long, record string"
    kept, copy = spark.createDataFrame(records, schema), spark.createDataFrame(replica, schema)
    got = {(r.archive, r.offset, r.finding) for r in audit_replica(kept, copy).collect()}
    assert got == {("a", 280_000, "missing"), (*replica[300][:2], "changed"), ("b", 999, "unexpected")}
    assert audit_replica(kept.limit(0), kept.limit(0)).collect() == []
