"""Named licences against a plain search, and notices with and without edits."""

import os
import re

import pytest

from tidewater.llm.licenses import find_licenses, run_licenses

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}


def plain(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    places = [(i, label) for phrase, label in PHRASES.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


@pytest.mark.parametrize("tables", ["odd", "sf0.01", "sf0.1"])
def test_named_licences_of_whole_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    rows = run_licenses(spark, folder).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {i: plain(t) for i, t in texts.items()}
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_notices_and_odd_texts(spark):
    mit = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated files"
    bsd = "# Redistribution and use in source and binary forms, with or\n# without modification, are permitted provided that"
    texts = [mit, bsd.upper(), f"one two three {mit} x {mit}", mit.replace("free of charge", "for a fee"), bsd.replace("use", "any use"),
             "permission is granted to any person", None, "", "MIT-License mit LICENSE é" * 2, "K mit licenſe", "cc\x00by " * 50_000,
             "mit license", "mit license"]
    rows = spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "id int, text string, licenses string")
    got = {r.id: r for r in find_licenses(rows).collect()}
    finds = {i: [(f.label, f.start) for f in r.licenses] for i, r in got.items()}
    assert finds[0] == [("mit", 0)] and finds[1] == [("bsd", 0)] and finds[2] == [("mit", 3), ("mit", 23)]
    assert finds[3] == [] and [x for x, _ in finds[4]] == ["bsd"] and finds[5] == finds[6] == finds[7] == finds[9] == []
    assert got[0].licenses[0].score < 1 and not got[0].licenses[0].phrase and got[6].n_words == 0
    for i in (8, 10, 11, 12):
        assert len(finds[i]) == plain(texts[i])[1]
    assert find_licenses(rows.limit(0)).collect() == []
