"""Document rates that bring a corpus to target weights of its domains.

A document belongs to each domain in part: a classifier trained on a labelled
table predicts the probabilities.  With ``w`` tokens and memberships ``p`` per
document, the rates ``r`` minimise the squared relative misses

    sum over domains d of (sum over documents of r * w * p[d] - target[d])**2 / present[d]

with no rate under ``least``.  Projected gradient descent solves this: one
aggregation per step gives the domains' expected totals, and each document's
rate follows from its memberships and the steps so far, so no rate is stored
or sent anywhere.

The classifier compares how well each domain's byte pairs explain a text.  It
is trained on at most ``TRAINING_ROWS`` labelled documents; rates, totals and
memberships cover all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored

TRAINING_ROWS = 20_000
STEPS = 50
CLOSE = 1e-4  # the descent ends when every target is met up to this share, or the misses stop shrinking by it
#: Token shares of the mixture: running text by language, and text of low quality.
TARGETS = {"en": 0.50, "de": 0.13, "fr": 0.13, "es": 0.12, "low quality": 0.12}
_PAIRS = 1 << 16
_BYTES_AT_ONCE = 1 << 22


def _pairs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of texts: index of the first, their byte pairs end to end, and where each text starts."""
    at = 0
    while at < len(texts):
        parts, size = [], 0
        while at + len(parts) < len(texts) and size < _BYTES_AT_ONCE:
            parts.append(b"\n" + (texts[at + len(parts)] or "").lower().encode("utf-8", "replace") + b"\n")
            size += len(parts[-1])
        data = np.frombuffer(b"".join(parts) + b"\n", dtype=np.uint8).astype(np.int32)
        yield at, (data[:-1] << 8) | data[1:], np.cumsum([0, *map(len, parts)])[:-1]
        at += len(parts)


def _evidence(tables: np.ndarray, texts: list[str | None]) -> np.ndarray:
    """Per text, the mean log-likelihood of its byte pairs in each domain, less the mean over domains; and variety."""
    out = np.zeros((len(texts), len(tables) + 1))
    for at, pairs, starts in _pairs(texts):
        sizes = np.diff(np.append(starts, len(pairs)))
        for d, table in enumerate(tables):
            out[at:at + len(starts), d] = np.add.reduceat(table[pairs], starts) / sizes
    for i, text in enumerate(texts):
        words = (text or "").split()
        out[i, -1] = len(set(words)) / len(words) ** 0.9 if words else 1
    out[:, :-1] -= out[:, :-1].mean(axis=1, keepdims=True)
    return out


def _fit_softmax(x: np.ndarray, y: np.ndarray, classes: int) -> np.ndarray:
    """Weights (last row: bias) of a regularised multinomial logistic model, by accelerated gradient descent."""
    z = np.column_stack([x, np.ones(len(x))])
    step = 2 * len(x) / np.linalg.eigvalsh(z.T @ z)[-1]
    w = ahead = np.zeros((z.shape[1], classes))
    for k in range(1000):
        p = _softmax(z @ ahead)
        p[np.arange(len(y)), y] -= 1
        new = ahead - step * (z.T @ p / len(y) + 1e-5 * ahead)
        ahead, w = new + k / (k + 3) * (new - w), new
    return w


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def _train(documents: DataFrame, labels: DataFrame, domains: list[str]) -> dict:
    """The classifier's tables and weights from labelled documents; ``labels`` has ``id`` and ``domain``."""
    sample = labels.filter(F.col("domain").isin(*domains)).orderBy(F.xxhash64("id"), "id").limit(TRAINING_ROWS)
    number = F.array_position(F.array(*map(F.lit, domains)), F.col("domain")).cast("int") - 1
    rows = documents.join(F.broadcast(sample), "id").select("text", number.alias("domain"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for domain, own in batch.groupby("domain"):
                n = sum(np.bincount(pairs, minlength=_PAIRS) for _, pairs, _ in _pairs(own["text"].tolist()))
                yield pd.DataFrame({"domain": domain, "pair": np.flatnonzero(n), "n": n[n > 0]})

    counts = rows.mapInPandas(count, "domain int, pair int, n bigint").groupBy("domain", "pair").agg(
        F.sum("n").alias("n")).toPandas()  # at most 65,536 pairs a domain
    table = np.full((len(domains), _PAIRS), 0.1)
    table[counts["domain"], counts["pair"]] += counts["n"]
    table = np.log(table / table.sum(axis=1, keepdims=True)).astype(np.float32)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"domain": batch["domain"], "x": list(_evidence(table, batch["text"].tolist()))})

    seen = rows.mapInPandas(weigh, "domain int, x array<double>").toPandas()
    if not len(seen):
        return {"table": table, "mean": 0.0, "scale": 1.0, "weights": np.zeros((len(domains) + 2, len(domains)))}
    x = np.array(seen["x"].tolist())
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    return {"table": table, "mean": mean, "scale": scale,
            "weights": _fit_softmax((x - mean) / scale, seen["domain"].to_numpy(), len(domains))}


def _rate(memberships: Column, steps: list[list[float]], least: float) -> Column:
    """A document's rate after ``steps``, each a change of rate per unit of membership in each domain."""
    rate = lambda r, step: F.greatest(F.lit(least), r + F.aggregate(
        F.zip_with(memberships, step, lambda p, g: p * g), F.lit(0.0), lambda a, b: a + b))
    start = F.lit(max(1.0, least))
    return F.aggregate(F.array(*[F.array(*map(F.lit, s)) for s in steps]), start, rate) if steps else start


def mix_to_targets(documents: DataFrame, labels: DataFrame, targets: dict[str, float] = TARGETS,
                   total: float | None = None, least: float = 0.0) -> DataFrame:
    """Add ``tokens``, ``memberships`` and ``rate`` to every row of ``documents``.

    ``labels`` has ``doc_id`` and ``domain``; domains without a target are not
    learnt from.  ``memberships`` are probabilities in the order of
    ``targets``, ``tokens`` counts words, and ``rate`` is how often the
    document is to appear.  ``total`` is the mixture's size in tokens, by
    default the smallest in which no domain must be thinned out.  Null and
    empty texts have no tokens and get the rate of their memberships.  An
    empty table, or one without tokens, keeps every rate at its start.
    Repeated rows get equal rates.  Input columns named like an added one are
    replaced.
    """
    domains = list(targets)
    columns = [c for c in documents.columns if c not in ("tokens", "memberships", "rate")]
    named = labels.select(F.col("doc_id").alias("id"), "domain").filter("id is not null").dropDuplicates(["id"])
    model = _train(documents.select(F.col("doc_id").alias("id"), "text"), named, domains)
    shipped = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("tokens bigint, memberships array<double>")
    def classify(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = shipped.value
        for batch in texts:
            x = (_evidence(m["table"], batch.tolist()) - m["mean"]) / m["scale"]
            p = _softmax(np.column_stack([x, np.ones(len(x))]) @ m["weights"])
            yield pd.DataFrame({"tokens": [len((t or "").split()) for t in batch], "memberships": list(p)})

    rows = stored(documents.select(F.struct(*columns).alias("doc"), classify("text").alias("c")).select(
        "doc", "c.*"), "memberships")
    member = rows.select("tokens", "memberships")

    def totals(rate: Column) -> np.ndarray:
        sums = member.withColumn("w", F.col("tokens") * rate).agg(
            *[F.sum(F.col("w") * F.col("memberships")[d]) for d in range(len(domains))]).first()
        return np.array([s or 0.0 for s in sums])

    present, steps = totals(F.lit(1.0)), []
    if present.sum() > 0:
        share = np.array(list(targets.values())) / sum(targets.values())
        present = np.maximum(present, 1e-9)
        wanted = share * (total or (present / share).max())
        last = np.inf
        while len(steps) < STEPS:
            missing = wanted - totals(_rate(F.col("memberships"), steps, least))
            miss = np.sqrt(np.mean((missing / wanted) ** 2))
            if miss < CLOSE or last - miss < CLOSE:
                break
            last = miss
            steps.append((missing / present).tolist())
    return rows.select("doc.*", "tokens", "memberships", _rate(F.col("memberships"), steps, least).alias("rate"))


def domains_of(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The labelled table's domains: text of low quality, and the rest by language."""
    return labels.join(documents.select("doc_id", "lang"), "doc_id").select(
        "doc_id", F.when(F.col("quality") == 0, "low quality").when(F.col("quality") == 1, F.col("lang")).alias("domain"))


def repeat_by_rate(mixed: DataFrame, columns: list[str]) -> DataFrame:
    """Each row as often as its ``rate`` says; the fraction is settled by a hash of the row's id."""
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / (1 << 20)
    copies = F.floor(F.col("rate") + chance).cast("int")
    return mixed.withColumn("copies", F.array_repeat(F.lit(0), copies)).select(*columns, F.explode("copies")).select(*columns)


def run_mixing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its memberships and the rate that brings the corpus to the target weights."""
    documents, labels = (read_table(spark, tables_dir, t) for t in ("documents", "labels"))
    mixed = mix_to_targets(documents.select("doc_id", "text"), domains_of(documents, labels), least=1.0)
    names = F.array(*map(F.lit, TARGETS))
    return mixed.select("doc_id", "tokens", F.map_from_arrays(names, "memberships").alias("memberships"), "rate")
