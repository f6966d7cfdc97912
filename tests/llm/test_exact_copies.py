"""Exact duplicates against equality of normalised texts in plain Python."""

import hashlib
import os
import re
from collections import defaultdict

import pytest

from tidewater.llm.exact_copies import drop_exact_copies, mark_exact_copies, normalised, run_exact_copies

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def expected(rows):
    groups = defaultdict(list)
    for i, text in rows:
        groups[re.sub("[\x20\x09-\x0D]+", " ", text or "")].append(i)
    return {i: (min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
def test_groups_equal_texts_of_whole_tables(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in run_exact_copies(spark, folder).collect()}
    assert got == expected(rows)


def test_long_shared_beginnings_blanks_and_nulls(spark):
    long = "é" * 5000
    texts = [long, long + "a", long, long + "b", None, "", " ", "a\n\tb", "a b", "x" * 64, "x" * 64, "x" * 65, "x" * 128]
    rows = [(i, t) for i, t in enumerate(texts)]
    df = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], SCHEMA)
    import pyspark.sql.functions as F
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_exact_copies(df, normalised(F.col("text"))).collect()}
    assert got == {i: v[:3] for i, v in expected(rows).items()}


def test_repeated_rows_null_ids_and_clashing_columns(spark):
    rows = [(1, "same"), (1, "same"), (None, "same"), (None, "alone"), (2, "other"), (2, "another")]
    df = spark.createDataFrame([(i, t, "en", "s", 1, "mine", 7) for i, t in rows], SCHEMA + ", kept string, row int")
    got = sorted((r.doc_id if r.doc_id is not None else -1, r.text, r.kept, r.row) for r in drop_exact_copies(df).collect())
    assert [g[:2] for g in got] == [(-1, "alone"), (1, "same"), (2, "another"), (2, "other")]
    assert all(g[3] == 7 for g in got)


def test_empty_table(spark):
    assert drop_exact_copies(spark.createDataFrame([], SCHEMA)).collect() == []
