"""Licences named or quoted in texts, by a positional index of rare words.

Every licence template is indexed by those of its words that the fewest
documents hold.  A document looks up its words there; each hit says where in
the document the template would have to begin.  A template is a candidate
where enough of its rare words agree on that place, and a find when its key
phrase stands there too.  A phrase template is its own key phrase, so one rare
word is enough to find every place of it.

Documents are read twice, once to count in how many of them each template word
occurs and once to look them up.  Nothing is shuffled but those counts.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.llm.storage import read_table

RARE_WORDS = 8   # of a notice that are indexed
AGREEING = 3     # of them that must agree on a place
SLACK = 5        # words by which a key phrase may be off in an edited notice

#: Phrases that name a licence, with its label.
PHRASES = [
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
]
#: Opening sentences of public licences: label, text, and the phrase in it that must be there.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files", "free of charge to any person obtaining a copy"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
            "following conditions are met", "source and binary forms with or without modification"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
            "granted", "for any purpose with or without fee"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
            "License as published by the Free Software Foundation", "gnu general public license"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
             "Public License as published by the Free Software Foundation", "gnu lesser general public license"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
               "with the License", "you may not use this file except in compliance"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "mozilla public license"),
    ("unlicense", "This is free and unencumbered software released into the public domain", "released into the public domain"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License",
     "creative commons attribution 4 0"),
]
FOUND = ("n_words bigint, licenses array<struct<label:string,start:bigint,length:int,score:double,phrase:boolean>>")
NAMES = ["n_words", "licenses"]
#: Lower-cases A-Z and blanks the other ASCII characters that are no digits or letters.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or bytes([c]).isalnum() else 32 for c in range(256))


def words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters, digits and characters beyond ASCII in a UTF-8 text, A-Z in lower case."""
    return (text or b"").translate(_FOLD).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    key: tuple[bytes, ...]   # the phrase that must be there
    is_phrase: bool

    @property
    def key_at(self) -> int:
        return next(i for i in range(len(self.words)) if self.words[i:i + len(self.key)] == self.key)


def templates(phrases: Sequence[tuple[str, str]], notices: Sequence[tuple[str, str, str]]) -> list[Template]:
    split = lambda text: tuple(words(text.encode()))
    return [*[Template(label, split(text), split(text), True) for label, text in phrases],
            *[Template(label, split(text), split(key), False) for label, text, key in notices]]


class Index:
    """Template postings of rare words, for weights (inverse document frequencies) of all template words."""

    def __init__(self, known: list[Template], weights: dict[bytes, float]):
        self.known, self.weights = known, weights
        self.postings: dict[bytes, list[tuple[int, int]]] = defaultdict(list)
        for number, template in enumerate(known):
            rarest = sorted(range(len(template.words)), key=lambda i: -weights[template.words[i]])
            for at in rarest[:1 if template.is_phrase else RARE_WORDS]:
                self.postings[template.words[at]].append((number, at))

    def find(self, text: list[bytes]) -> list[tuple]:
        """``(label, start, length, score, phrase)`` of every template's places, in words."""
        agreeing: Counter = Counter()
        for i, word in enumerate(text):
            if word in self.postings:
                agreeing.update((number, i - at) for number, at in self.postings[word])
        found = []
        for (number, start), n in agreeing.items():
            template = self.known[number]
            if n >= (1 if template.is_phrase else AGREEING) and self._has_key(text, template, start):
                found.append((template.label, max(start, 0), len(template.words), self._score(text, template, start), template.is_phrase))
        return sorted(found, key=lambda f: (f[1], f[0], f[4]))

    @staticmethod
    def _has_key(text: list[bytes], template: Template, start: int) -> bool:
        slack, at, size = 0 if template.is_phrase else SLACK, start + template.key_at, len(template.key)
        return any(tuple(text[i:i + size]) == template.key for i in range(max(at - slack, 0), at + slack + 1))

    def _score(self, text: list[bytes], template: Template, start: int) -> float:
        """The weight of the template's words that stand in their place, as a share of all."""
        weight = [self.weights[w] for w in template.words]
        there = [start + i >= 0 and text[start + i:start + i + 1] == [w] for i, w in enumerate(template.words)]
        return 1.0 if all(there) else sum(w for w, t in zip(weight, there) if t) / sum(weight)


def word_weights(documents: DataFrame, text_col: str, vocabulary: frozenset[bytes]) -> dict[bytes, float]:
    """Inverse document frequency over all rows of each word in ``vocabulary``, which bounds the result."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in batches:
            held[b""] += batch.num_rows
            for text in batch.column(0):
                held.update(vocabulary.intersection(words(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([*held], pa.binary()), pa.array([*held.values()], pa.int64())], names=["word", "n"])

    counts = documents.select(F.col(text_col).cast("binary")).mapInArrow(count, "word binary, n bigint")
    counts = {bytes(r.word): r.n for r in counts.groupBy("word").agg(F.sum("n").alias("n")).collect()}
    return {w: math.log((counts.get(b"", 0) + 2) / (counts.get(w, 0) + 1)) for w in vocabulary}


def find_licenses(documents: DataFrame, text_col: str = "text", columns: list[str] | None = None,
                  phrases: Sequence[tuple[str, str]] = PHRASES, notices: Sequence[tuple[str, str, str]] = NOTICES) -> DataFrame:
    """Return ``columns`` of every row (all but the text by default), ``n_words`` and ``licenses``.

    ``licenses`` lists the finds in the order of their ``start`` (words before
    it): a ``label``, the template's ``length`` in words, the share of it that
    is there (``score``, 0 to 1), and whether a licence is only named
    (``phrase``) or a notice is quoted.  Phrases are found exactly, wherever
    they stand; a notice may have edits.  Null and empty texts have no words.
    Input columns named like a returned one are replaced.
    """
    known = templates(phrases, notices)
    weights = word_weights(documents, text_col, frozenset(w for t in known for w in t.words))
    columns = [c for c in columns or documents.columns if c not in (text_col, *NAMES)]
    rows = documents.select(F.struct(*columns, F.lit(0).alias("_")).alias("doc"), F.col(text_col).cast("binary").alias("text"))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = Index(known, weights)
        place = pa.struct([("label", pa.string()), ("start", pa.int64()), ("length", pa.int32()), ("score", pa.float64()),
                           ("phrase", pa.bool_())])
        names = [f.name for f in place]
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text"):
                text = words(text.as_py())
                sizes.append(len(text))
                found.append([dict(zip(names, f)) for f in index.find(text)])
            yield pa.RecordBatch.from_arrays([batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(found, pa.list_(place))],
                                             names=["doc", *NAMES])

    found = rows.mapInArrow(find, T.StructType([rows.schema["doc"], *T.StructType.fromDDL(FOUND).fields]))
    return found.select(*[F.col("doc")[c].alias(c) for c in columns], *NAMES)


def run_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the licences it names and quotes."""
    found = find_licenses(read_table(spark, tables_dir, "documents"), columns=["doc_id"])
    named = F.filter("licenses", lambda f: f["phrase"])
    labels = lambda finds: F.array_join(F.array_sort(F.array_distinct(F.transform(finds, lambda f: f["label"]))), ",")
    starts = F.transform(named, lambda f: f["start"])
    return found.select("doc_id", "n_words", F.size(named).cast("bigint").alias("n_base"), F.array_min(starts).alias("first_word"),
                        F.array_max(starts).alias("last_word"), labels(named).alias("base_labels"),
                        labels(F.col("licenses")).alias("labels"),
                        F.coalesce(F.array_max(F.transform("licenses", lambda f: f["score"])), F.lit(0.0)).alias("score"))
