"""Properties of the physical plans: no Python in batch plans, no cartesian products,
filters and column pruning at the scan, and the enrichment in one exchange."""

import os
import re

import pytest

from conftest import data_root
from tidewater.operators import enrich
from tidewater.operators.backfill import enrichment_corrections
from tidewater.plans import changes, entities, orders, upkeep
from tidewater.plans.common import entity_stream_input

BATCH_QUERIES = [
    entities.run_decode_messages, entities.run_route_entities, entities.run_enrich_current,
    entities.run_enrich_history, entities.run_debounce_latest, entities.run_user_update_bursts,
    entities.run_late_rows_behind_watermark, entities.run_topic_traffic_hourly, entities.run_hot_user_keys,
    changes.run_change_capture, changes.run_changelog_source, changes.run_user_version_history,
    changes.run_changelog_continuity_check, orders.run_order_rule_failures,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=lambda q: q.__name__)
def test_batch_plans_stay_in_the_jvm(spark, query):
    plan = _plan(query(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_topic_filter_and_columns_reach_the_scan(spark):
    df = entities.run_route_entities(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "PushedFilters: [In(topic" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,value:string>" in plan


def test_messages_are_parsed_once(spark):
    plan = _plan(entities.run_route_entities(spark, os.path.join(data_root(), "sf0.001")))
    assert sum(1 for line in plan.splitlines() if "from_json" in line) == 1
    assert plan.count("from_json(ArrayType") == 1


def test_enrichment_and_debounce_share_one_exchange(spark):
    routed = entity_stream_input(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(enrich.enrich_debounced(routed))
    assert plan.count("Exchange hashpartitioning") == 1
    assert plan.count("Sort [") == 1


def test_state_filter_reaches_the_scan(spark):
    routed = entity_stream_input(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(enrich.state_as_of(routed, "2026-03-10 00:00:00", 3600))
    scan = next(line for line in plan.splitlines() if "FileScan parquet" in line)
    # The pushed filter list is abbreviated in plan text; its start shows the time bound reached the scan.
    assert "In(topic" in scan and "LessThanOrEqual(event_time" in scan


def test_corrections_never_gather_a_whole_user(spark):
    records = entity_stream_input(spark, os.path.join(data_root(), "sf0.001"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        plan = _plan(enrichment_corrections(records, records))
    finally:
        spark.conf.set(limit, before)
    assert re.search(r"hashpartitioning\(user_id#\d+, span#", plan)
    assert not re.search(r"hashpartitioning\(user_id#\d+, \d+\)", plan)


def test_schema_profile_sorts_no_entry_per_member(spark):
    plan = _plan(upkeep.run_message_schema_profile(spark, os.path.join(data_root(), "sf0.001")))
    assert re.search(r"first\(types#", plan) and not re.search(r"first\(members#", plan)
