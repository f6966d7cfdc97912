"""Toxicity from two class-conditional Kneser-Ney language models.

The toxic and the ordinary model give each word a likelihood,

    P_c(w) = max(n_c(w) - 1, 0) / N_c + types_c / N_c * S_c(w),

from Kneser-Ney continuation counts: ``n_c(w)`` is the number of different
words that ``w`` follows in documents of class c, so copies of a text add
nothing.  A rare word is spelt by ``S_c``, which predicts each byte from up
to five before it, the word's start included.  Its longest contexts count the
word types of the class; all shorter ones are shared by both classes.  An
expression that neither class has shown is then equally likely in both, and
one that only toxic documents use stands out, in unseen inflections too.

A document's score compares the two log-likelihoods normalised by length: over
the whole document and over its most toxic words.  A small logistic model,
fitted on labelled documents that the counts used for it have not seen, turns
the comparisons into a probability.

Counts cover every labelled training document.  They are kept exactly while
they are gathered, and then folded into a fixed number of slots per table, so
the model that every task receives has a fixed size however large the corpus.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.storage import read_table, stored

ORDER = 6           # bytes of an n-gram: up to five of context and the one predicted
DISCOUNT = 0.9
SLOTS = 1_048_573   # a prime; n-grams of one table that share a slot add up
WORD_SLOTS = 4_194_301
FITTED_ROWS = 20_000  # most labelled documents that the logistic model is fitted on
MARKED = 4.0        # log-ratio from which a word counts as marked
START = b"\x01"     # opens and closes a word
_LETTERS = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_TEXTS_AT_ONCE = 1 << 20  # characters; what a task holds besides grows with their different words


def fold(doc_id: Column) -> Column:
    """0 to 4 by the CRC-32 of the id's decimal text; fold 0 is held out from training."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "replace").translate(_LETTERS).split()


def _grams(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """N-grams of words as integers (last byte lowest), their lengths, and the index of each one's word."""
    data = np.frombuffer(START + START.join(words) + START, dtype=np.uint8).astype(np.int64)
    starts = data == 1
    word = np.cumsum(starts) - 1
    at = np.arange(len(data))
    since = at - np.maximum.accumulate(np.where(starts, at, 0))
    since[1:][starts[1:]] = since[:-1][starts[1:]] + 1  # a closing mark belongs to the word before it
    length = np.minimum(since, ORDER - 1) + 1
    gram = data.copy()
    for k in range(1, ORDER):
        gram[k:] += np.where(length[k:] > k, data[:-k] << (8 * k), 0)
    word = np.where(starts, word - 1, word)
    return gram[1:], length[1:], word[1:]


def _chunks(texts: list[str | None]) -> Iterator[tuple[int, list[list[bytes]], dict[bytes, int]]]:
    """Word lists of bounded runs of texts: index of the first text, the lists, and the distinct words numbered."""
    at = 0
    while at < len(texts):
        lists, size = [], 0
        while at + len(lists) < len(texts) and size < _TEXTS_AT_ONCE:
            size += len(texts[at + len(lists)] or "")
            lists.append(_words(texts[at + len(lists)]))
        yield at, lists, {w: i for i, w in enumerate({w for words in lists for w in words})}
        at += len(lists)


def _hashes(words: list[bytes]) -> np.ndarray:
    """Non-negative hashes that every task computes alike."""
    return (pd.util.hash_array(np.array(words, dtype=object), categorize=False) >> np.uint64(1)).astype(np.int64)


def _seen(part: int, toxic: int) -> int:
    """A bit for each part and class."""
    return 1 << (2 * int(part) + int(toxic))


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different pairs of a word and the one before it, as a hash, by part and class."""
    for batch in batches:
        for (part, toxic), rows in batch.groupby(["part", "toxic"]):
            for _, lists, names in _chunks(rows["text"].tolist()):
                if not names:
                    continue
                hashes = np.append(_hashes(list(names)), -1)  # nothing before a text's first word
                word = np.fromiter((names[w] for words in lists for w in words), dtype=np.int64)
                before = np.roll(word, 1)
                before[np.cumsum([0, *map(len, lists)])[:-1] % len(word)] = len(names)
                word, before = np.divmod(np.unique(word * len(hashes) + before), len(hashes))
                yield pd.DataFrame({"word": np.array(list(names), dtype=object)[word], "before": hashes[before],
                                    "seen": _seen(part, toxic)})


def _count_spellings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-grams of the distinct words with the number of toxic and ordinary words that hold them."""
    for batch in batches:
        gram, _, word = _grams(batch["word"].tolist())
        gram, at = np.unique(gram, return_inverse=True)
        yield pd.DataFrame({"gram": gram} | {
            c: np.bincount(at, weights=(batch[c].to_numpy() > 0)[word]).astype(np.int64) for c in ("toxic", "ordinary")})


def _slots(counts: DataFrame, key: Column, slots: int = SLOTS, tables: int = 1, **sums: Column) -> dict[str, np.ndarray]:
    """Sums per slot of ``key``, as one array of ``slots`` values for each of ``tables`` (column ``k``)."""
    k = F.col("k") if tables > 1 else F.lit(0)
    rows = counts.groupBy((k * slots + key % slots).cast("int").alias("slot")).agg(
        *[F.sum(v).cast("float").alias(name) for name, v in sums.items()]).toPandas()
    out = {name: np.zeros(tables * slots, dtype=np.float32) for name in sums}
    for name in sums:
        out[name][rows["slot"]] = rows[name]
    return {name: v.reshape(tables, slots) if tables > 1 else v for name, v in out.items()}


def language_models(words: DataFrame) -> dict:
    """The two models' tables from one row per word with its continuation counts ``toxic`` and ``ordinary``."""
    gram, one, classes = F.col("gram"), F.lit(1), ("toxic", "ordinary")
    totals = words.agg(*[F.sum(c).alias(c) for c in classes],
                       *[F.sum((F.col(c) > 0).cast("int")).alias(f"{c}_types") for c in classes]).first()
    # A word seen in one context only has nothing left after the discount.
    often = words.filter("toxic > 1 or ordinary > 1")
    counts = stored(words.select("word", *classes).mapInPandas(_count_spellings, "gram bigint, toxic bigint, ordinary bigint")
                    .groupBy("gram").agg(*[F.sum(c).alias(c) for c in classes]), "spelling-counts")
    both = {c: F.col(c) for c in classes}
    types = {f"{c}_types": (F.col(c) > 0).cast("int") for c in classes}
    # Continuation counts of an ending of k + 1 bytes: the different endings one byte longer.
    ending = lambda k: gram.bitwiseAND(
        F.call_function("shiftleft", F.lit(1).cast("bigint"), (8 * k).cast("int")) - 1)
    longer = counts.select("gram", F.explode(F.sequence(F.lit(0), F.lit(ORDER - 2))).alias("k")).filter(
        gram > ending(F.col("k") + 1)).select("k", ending(F.col("k") + 2).alias("gram")).distinct()
    ends = stored(longer.groupBy("k", ending(F.col("k") + 1).alias("gram")).agg(F.count(one).alias("n")), "spelling-counts")
    return {
        "totals": {k: float(v or 0) for k, v in totals.asDict().items()},
        "words": _slots(often, F.col("key"), WORD_SLOTS, **{c: F.greatest(F.col(c) - 1, F.lit(0)) for c in classes}),
        "uses": _slots(counts, gram, **both), "context": _slots(counts, F.shiftright(gram, 8), **both, **types),
        "shared": _slots(ends, gram, tables=ORDER - 1, n=F.col("n"))["n"],
        "shared_context": _slots(ends, F.shiftright(gram, 8), tables=ORDER - 1, n=F.col("n"), types=one)}


def word_ratios(model: dict, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each word, the log-ratio of its toxic to its ordinary likelihood, and its length."""
    gram, length, word = _grams(words)
    p = np.full(len(gram), 1 / 256, dtype=np.float64)
    for k in range(1, ORDER):
        end = gram & ((1 << (8 * k)) - 1)
        n, at = model["shared"][k - 1][end % SLOTS], (end >> 8) % SLOTS
        of, kinds = (model["shared_context"][name][k - 1][at] for name in ("n", "types"))
        known = (of > 0) & (length >= k)
        of = np.maximum(of, 1)
        p = np.where(known, np.maximum(n - DISCOUNT, 0) / of + DISCOUNT * kinds / of * p, p)
    ratio, slot = np.zeros(len(words)), _hashes(words) % WORD_SLOTS
    for name, sign in (("toxic", 1), ("ordinary", -1)):
        n, at = model["uses"][name][gram % SLOTS], (gram >> 8) % SLOTS
        of, kinds = model["context"][name][at], model["context"][f"{name}_types"][at]
        safe = np.maximum(of, 1)
        own = np.maximum(n - DISCOUNT, 0) / safe + DISCOUNT * np.minimum(kinds, safe) / safe * p
        spelt = np.exp(np.bincount(word, weights=np.log(np.where(of > 0, own, p)), minlength=len(words)))
        total = max(model["totals"][name], 1)
        ratio += sign * np.log((model["words"][name][slot] + model["totals"][f"{name}_types"] * spelt + 1e-9) / total)
    return ratio, np.bincount(word, minlength=len(words))


def compare_texts(model: dict, texts: list[str | None]) -> np.ndarray:
    """Per text: its log-ratio per byte; per word for its most toxic one and three; and how many words are marked."""
    out = np.zeros((len(texts), 4))
    for at, lists, names in _chunks(texts):
        if not names:
            continue
        ratio, length = word_ratios(model, list(names))
        for i, words in enumerate(lists):
            if words:
                own = np.fromiter(map(names.__getitem__, words), dtype=np.int64, count=len(words))
                r = ratio[own]
                top = np.partition(r, -3)[-3:] if len(r) > 3 else r
                out[at + i] = r.sum() / length[own].sum(), top.max(), top.mean(), np.log1p((r > MARKED).sum())
    return out


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, scale and weights (bias last) of a ridge-regularised logistic model, by Newton's method."""
    mean, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
    w, ridge = np.zeros(z.shape[1]), np.diag([1.0] * x.shape[1] + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        step = np.linalg.solve((z.T * (p * (1 - p))) @ z + ridge, z.T @ (y - p) - ridge @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return mean, scale, w


def continuation_counts(labelled: DataFrame) -> DataFrame:
    """Per ``word``, the number of different words before it in each class.

    ``labelled`` has ``text``, ``part`` (0 or 1) and ``toxic``.  The columns
    ``toxic_0`` and ``ordinary_0`` count part 0 alone, ``toxic_1`` and
    ``ordinary_1`` both parts.
    """
    # Where a pair was seen is one number, so it crosses the network once for both parts and classes.
    pairs = (labelled.mapInPandas(_count_words, "word binary, before bigint, seen int")
             .groupBy("word", "before").agg(F.bit_or("seen").alias("seen")))
    seen_in = lambda y, last: F.col("seen").bitwiseAND(sum(_seen(part, y) for part in range(last + 1))) != 0
    return pairs.groupBy("word").agg(*[
        F.count(F.when(seen_in(y, last), 1)).alias(f"{c}_{last}")
        for c, y in (("toxic", 1), ("ordinary", 0)) for last in (0, 1)])


def _continuations(counts: DataFrame, last: int) -> DataFrame:
    """``word``, its hash ``key``, and its counts ``toxic`` and ``ordinary`` in the parts up to ``last``."""
    @F.pandas_udf("bigint")
    def key(words: pd.Series) -> pd.Series:
        return pd.Series(_hashes(words.tolist()))

    return (counts.select("word", *[F.col(f"{c}_{last}").alias(c) for c in ("toxic", "ordinary")])
            .filter("toxic + ordinary > 0").withColumn("key", key("word")))


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5) to every row of ``documents``.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other values are left
    out).  Only labels outside fold 0 are learnt from, and a score depends on
    the text alone.  Empty and null texts compare equal in both models and get
    the score that goes with that.  Without labels of both kinds every score
    is 0.  Input columns named like an added one are replaced.
    """
    spark = documents.sparkSession
    # Stored first, so that their size is known: the texts are only shuffled when the labels are too many to be sent to them.
    learnt = stored(labels.filter("toxic in (0, 1)").filter(fold(F.col("doc_id")) != 0)
                    .select(F.col("doc_id").alias("id"), F.col("toxic").cast("int").alias("toxic")).distinct(), "learnt-labels")
    texts = documents.select(F.col("doc_id").alias("id"), "text").filter(fold(F.col("id")) != 0)
    # Part 1 is left out of the counts while the logistic model is fitted.
    part = (fold(F.col("id")) == 4).cast("int")
    labelled = texts.join(learnt, "id").select("text", part.alias("part"), "toxic")
    counts = stored(continuation_counts(labelled), "word-counts")

    fitted_on = learnt.filter(fold(F.col("id")) == 4).orderBy(F.xxhash64("id"), "id").limit(FITTED_ROWS)
    ship = lambda last: spark.sparkContext.broadcast(_filled(language_models(_continuations(counts, last)), _sparse))
    first = ship(0)
    sample = _with_ratios(texts.join(F.broadcast(fitted_on), "id"), first).select("toxic", "ratios").toPandas()
    first.destroy()
    names = [c for c in documents.columns if c not in ("held_out", "score", "predicted")]
    held_out = (fold(F.col("doc_id")) == 0).alias("held_out")
    if sample["toxic"].nunique() < 2:
        return documents.select(*names, held_out, F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    mean, scale, weights = _fit_logistic(np.array(sample["ratios"].tolist()), sample["toxic"].to_numpy())
    logit = F.lit(float(weights[-1]))
    for i, (m, s, w) in enumerate(zip(mean, scale, weights)):
        logit = logit + (F.col("ratios")[i] - float(m)) / float(s) * float(w)
    score = 1 / (1 + F.exp(-logit))
    packed = documents.select(F.struct(*names).alias("doc"), "text")
    return (_with_ratios(packed, ship(1)).withColumn("score", score).select("doc.*", "score")
            .select(*names, held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted")))


def _filled(model: object, change: Callable) -> object:
    """``model`` with ``change`` applied to each of its tables."""
    if isinstance(model, dict):
        return {k: _filled(v, change) for k, v in model.items()}
    return change(model)


def _sparse(table: object) -> object:
    """A table as its shape, the places that are not zero, and their values: most slots are empty."""
    if not isinstance(table, np.ndarray):
        return table
    at = np.flatnonzero(table).astype(np.int32)
    return table.shape, at, table.ravel()[at]


def _dense(table: object) -> object:
    if not isinstance(table, tuple):
        return table
    shape, at, values = table
    out = np.zeros(shape, dtype=np.float32)
    out.ravel()[at] = values
    return out


def _with_ratios(rows: DataFrame, shipped: Broadcast) -> DataFrame:
    """Add the column ``ratios`` with the comparison of each row's text by the models in ``shipped``."""
    @F.pandas_udf("array<double>")
    def compare(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        model = _filled(shipped.value, _dense)
        for batch in texts:
            yield pd.Series(list(compare_texts(model, batch.tolist())))

    return rows.withColumn("ratios", compare("text"))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are not predicted to be toxic."""
    return score_toxicity(documents, labels).filter("predicted = 0").select(*documents.columns)


def run_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its toxicity score."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return score_toxicity(documents, read_table(spark, tables_dir, "labels")).select(
        "doc_id", "held_out", "score", "predicted")
