"""Approximate reports stay within their stated error of the exact answers."""

import math
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidewater.operators import enrich
from tidewater.plans import entities
from tidewater.plans.common import entity_stream_input


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_daily_distinct_users_within_two_percent(spark, folder):
    tables = os.path.join(data_root(), folder)
    approx = {r.day: r.users for r in entities.run_approx_distinct_users_daily(spark, tables).collect()}
    exact = {r.day: r.n for r in entity_stream_input(spark, tables)
             .groupBy(F.to_date("event_time").alias("day")).agg(F.countDistinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for day, n in exact.items():
        assert abs(approx[day] - n) <= 0.02 * n, (day, approx[day], n)


def test_percentiles_within_one_percent_of_rank(spark):
    tables = os.path.join(data_root(), "sf0.01")
    row = entities.run_address_count_percentiles(spark, tables).first()
    counts = sorted(r.address_count for r in
                    enrich.enrich_history(entity_stream_input(spark, tables)).select("address_count").collect())
    n = len(counts)
    assert row.rows == n and row.max == counts[-1]
    for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [i + 1 for i, c in enumerate(counts) if c == value]
        assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n, (q, value)


def test_hot_keys_include_every_key_over_the_threshold(spark):
    tables = os.path.join(data_root(), "sf0.01")
    hot = {r.user_id: r.share for r in entities.run_hot_user_keys(spark, tables).collect()}
    routed = entity_stream_input(spark, tables).dropDuplicates(["topic", "partition", "offset"])
    total = routed.count()
    exact = {r.user_id: r.n / total for r in routed.groupBy("user_id").agg(F.count("*").alias("n")).collect()}
    assert {k for k, s in exact.items() if s >= 0.01} <= hot.keys()
    assert all(exact[k] >= 0.009 and abs(s - exact[k]) <= 0.1 * exact[k] for k, s in hot.items())
