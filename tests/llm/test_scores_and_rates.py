"""Toxicity by held-out accuracy; mixing by held-out accuracy and by the totals it reaches."""

import os

import pytest
from pyspark.sql import functions as F

from tidewater.llm.mixing import TARGETS, domains_of, mix_to_targets, repeat_by_rate
from tidewater.llm.toxicity import continuation_counts, drop_toxic, score_toxicity

DOCUMENT = "doc_id long, text string, score string"


@pytest.fixture(scope="module")
def tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_toxicity(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    scored = score_toxicity(documents.select("doc_id", "text"), labels).filter("held_out").join(labels, "doc_id").collect()
    toxic, clean = ([r.predicted for r in scored if r.toxic == y] for y in (1, 0))
    assert sum(toxic) >= 0.75 * len(toxic) and sum(clean) <= 0.01 * len(clean)


def test_toxicity_without_labels_and_with_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (None, "", None), (2, "word " * 50000, "b")], DOCUMENT)
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r.score for r in score_toxicity(df, none).collect()} == {0.0}
    assert drop_toxic(df, none).count() == 4 and drop_toxic(df.limit(0), none).collect() == []


def test_mixture_reaches_its_targets(spark, tables):
    documents, labels = (spark.read.parquet(f"{tables}/{t}.parquet") for t in ("documents", "labels"))
    held = F.col("doc_id") % 4 == 0
    mixed = mix_to_targets(documents, domains_of(documents, labels.filter(~held)), least=1.0).cache()
    totals = mixed.select(*[F.sum(F.col("tokens") * F.col("rate") * F.col("memberships")[i]) for i in range(len(TARGETS))]).first()
    assert [t / sum(totals) for t in totals] == pytest.approx(list(TARGETS.values()), rel=0.02)
    best = F.array_position("memberships", F.array_max("memberships")) - 1
    seen = mixed.join(domains_of(documents, labels.filter(held)), "doc_id").filter("domain is not null").select(
        F.avg((F.array(*map(F.lit, TARGETS))[best.cast("int")] == F.col("domain")).cast("int"))).first()[0]
    assert seen > 0.95
    assert repeat_by_rate(mixed, ["doc_id"]).distinct().count() == documents.count()


def test_mixing_odd_rows(spark):
    df = spark.createDataFrame([(1, None, "a"), (None, "", "b"), (2, "some words", None)], "doc_id long, text string, rate string")
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert mix_to_targets(df, none, least=1.0).count() == 3 and mix_to_targets(df.limit(0), none).collect() == []


def test_copies_add_no_continuations(spark):
    words = [a + b + c for a in "abcdefgh" for b in "abcdefgh" for c in "abcde"]  # 320 words
    text = " ".join(f"{w} target" for w in words)
    df = spark.createDataFrame([(text, i % 2, 0) for i in range(20)] + [("new target", 1, 0), ("target", 0, 1)],
                               "text string, part int, toxic int").repartition(4)
    target = continuation_counts(df).filter(F.col("word") == F.lit(b"target")).first()
    assert (target.ordinary_0, target.ordinary_1, target.toxic_0, target.toxic_1) == (320, 321, 1, 1)
