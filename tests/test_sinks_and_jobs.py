"""Sinks (files, topics, fan-out, console) and declared jobs.

Declarations and rows here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from console import printed
from tidewater.plans import jobs, orders
from tidewater.sinks.files import committed_batches, read_committed, write_batch


def test_write_batch_is_idempotent(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, None)], "n int, s string")
    folder = str(tmp_path / "sink")
    assert write_batch(df, folder, 0) is True
    assert write_batch(df, folder, 0) is False
    assert write_batch(df, folder, 1) is True
    assert committed_batches(spark, folder) == [0, 1]
    assert sorted(read_committed(spark, folder, df.schema).collect()) == sorted(df.collect() * 2)


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_file_sink_round_trip(spark, tmp_path, fmt):
    tables = os.path.join(data_root(), "sf0.001")
    back = orders.run_file_sink(spark, tables, fmt=fmt, path=str(tmp_path / fmt))
    expected = orders.validate_orders(orders.order_records(spark, tables)).filter("valid").select(
        *orders.ENRICHED_ORDER_COLUMNS)
    assert sorted(back.collect()) == sorted(expected.collect())


def _order_decl(tables, sinks):
    decl = jobs.offline(jobs.DOCUMENTED_ORDER_JOB, os.path.join(tables, "order_records.parquet"))
    decl["sinks"] = sinks
    return decl


RUN_ORDERS = "from tidewater.plans import jobs; print(jobs.run_declaration(spark, {!r}).count(), 'rows')"


def test_no_sinks_prints_to_console():
    tables = os.path.join(data_root(), "sf0.001")
    out = printed(RUN_ORDERS.format(_order_decl(tables, [])))
    assert "order_id" in out
    assert " rows" in out and "\n0 rows" not in out


def test_disabled_sinks_get_nothing_and_no_console(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    path = str(tmp_path / "off")
    out = printed(RUN_ORDERS.format(_order_decl(tables, [{"type": "file", "enabled": False, "config": {"path": path}},
                                                         {"type": "file", "config": {"path": path}}])))
    assert committed_batches(spark, path) == []
    assert " rows" in out and "order_id" not in out


def test_unknown_types_fail_before_running(spark):
    tables = os.path.join(data_root(), "sf0.001")
    decl = _order_decl(tables, [])
    for part, bad in (("source", {"type": "mongodb", "config": {}}),
                      ("processors", [{"type": "no-such-step", "enabled": True}]),
                      ("sinks", [{"type": "doris", "enabled": True}])):
        broken = dict(decl, **{part: bad})
        with pytest.raises(ValueError, match="unknown"):
            jobs.check_declaration(broken)


def test_unreadable_option_fails(spark):
    decl = dict(jobs.SHIPPED_ENRICHMENT_JOB, pipeline={"parallelism": "two"})
    with pytest.raises(ValueError, match="integer"):
        jobs.check_declaration(decl)


def test_chain_without_steps_passes_through(spark):
    df = spark.createDataFrame([(1,)], "n int")
    assert jobs.transform_chain(df, []).collect() == df.collect()


def test_chain_skips_disabled_and_runs_user_steps(spark):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    steps = [{"type": lambda d, k=1: d.withColumn("m", F.col("n") * k), "enabled": True, "config": {"k": 10}},
             {"type": lambda d: d.filter("n > 1"), "enabled": False},
             {"type": lambda d: d.filter("n > 1")}]
    assert sorted(tuple(r) for r in jobs.transform_chain(df, steps).collect()) == [(1, 10), (2, 20)]


@pytest.mark.parametrize("fmt", ["parquet", "json", "csv"])
def test_file_formats_keep_odd_text(spark, tmp_path, fmt):
    # Made-up values: empty text, null, surrounding spaces, commas, quotes, a newline and Unicode.
    rows = [("", None), ("  padded  ", "a,b"), ('say "hi"', "line\nbreak"), ("Ré 東京", "x")]
    df = spark.createDataFrame(rows, "a string, b string")
    folder = str(tmp_path / fmt)
    write_batch(df, folder, 0, fmt=fmt)
    assert sorted(read_committed(spark, folder, df.schema, fmt=fmt).collect(), key=str) == sorted(rows, key=str)
