"""Laws of the change-data operators: capture, encoding, merging, versions and continuity.

Table rows here are made up for the tests.
"""

import json
import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidewater.operators import changes as C
from tidewater.plans import changes as PC

ROW = "id bigint, name string, email string"


def _apply(old_rows, events):
    table = {r[0]: r for r in old_rows}
    for e in events:
        if e.op == "d":
            table.pop(e.id)
        else:
            table[e.id] = (e.after.id, e.after.name, e.after.email)
    return table


def test_capture_laws(spark):
    old = [(1, "Ann", "a@x"), (2, "Bob", None), (3, "Cy", "c@x"), (4, "Di ", "d@x"), (5, None, None)]
    new = [(1, "Ann", "a@x"), (2, "Bob", "b@x"), (4, "Di", "d@x"), (5, None, None), (6, "Ed", "e@x"), (3, "cy", "c@x")]
    events = C.change_capture(spark.createDataFrame(old, ROW), spark.createDataFrame(new, ROW)).collect()
    assert {(e.id, e.op) for e in events} == {(2, "u"), (3, "u"), (4, "u"), (6, "c")}
    assert _apply(old, events) == {r[0]: r for r in new}
    swapped = C.change_capture(spark.createDataFrame(new, ROW), spark.createDataFrame(old, ROW)).collect()
    flip = {"c": "d", "d": "c", "u": "u"}
    assert {(e.id, flip[e.op], e.after, e.before) for e in events} == \
        {(e.id, e.op, e.before, e.after) for e in swapped}


def test_capture_fails_on_repeated_id(spark):
    old = spark.createDataFrame([(1, "a", None), (1, "b", None)], ROW)
    new = spark.createDataFrame([(1, "a", None)], ROW)
    with pytest.raises(Exception, match="repeats"):
        C.change_capture(old, new).collect()


def test_encoded_changes_decode_back(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = PC.run_encode_changes(spark, tables).collect()
    captured = {r.id: r for r in PC.run_change_capture(spark, tables).collect()}
    assert rows and len(rows) == len(captured)
    for r in rows:
        event = json.loads(r.value)
        assert set(event) == {"before", "after", "source", "op", "ts_ms", "transaction"}
        assert event["op"] == r.op and event["transaction"] is None
        assert event["source"]["db"] == "mydb" and event["source"]["table"] == "users"
        original = captured[r.id]
        for side in ("before", "after"):
            image = getattr(original, side)
            assert event[side] == (None if image is None else image.asDict())


def test_relay_job_rebuilds_the_new_table(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = PC.run_user_change_relay_job(spark, tables).collect()
    snapshot = [r for r in rows if r.op == "r"]
    assert snapshot and all(json.loads(r.key) == {"id": r.id} for r in rows)
    table = {}
    for r in sorted(rows, key=lambda r: r.op != "r"):
        event = json.loads(r.value)
        if r.op == "d":
            table.pop(r.id)
        else:
            table[r.id] = tuple(event["after"][k] for k in ("id", "name", "email"))
    v2 = {r.id: tuple(r) for r in spark.read.parquet(os.path.join(tables, "users_v2.parquet")).collect()}
    assert table == v2


def test_merge_is_idempotent(spark, tmp_path):
    tables = os.path.join(data_root(), "sf0.001")
    table = PC.users_table(spark, str(tmp_path / "users"))
    events = PC.users_events(spark, tables)
    PC.merge_change_log(events, table)
    first = sorted(table.read().collect())
    PC.merge_change_log(events, table)
    assert sorted(table.read().collect()) == first
    merged_again = PC.users_table(spark, str(tmp_path / "users"))
    assert sorted(merged_again.read().collect()) == first


def test_versions_end_in_merged_table(spark):
    tables = os.path.join(data_root(), "sf0.001")
    current = {(r.id, r.name, r.email) for r in PC.run_user_version_history(spark, tables)
               .filter(F.col("valid_to").isNull()).collect()}
    merged = {(r.id, r.name, r.email) for r in PC.run_changelog_merge_job(spark, tables).collect()}
    assert current == merged


@pytest.mark.parametrize("block", [1, 3, 1 << 16])
def test_sequence_numbers_are_dense_for_any_block(spark, block):
    tables = os.path.join(data_root(), "sf0.001")
    events = PC.users_events(spark, tables)
    seqs = sorted(r.seq for r in C.sequence_events(events, block, block).select("seq").collect())
    assert seqs == list(range(1, len(seqs) + 1))
    base = {r.value: r.seq for r in C.sequence_events(events).select("value", "seq").collect()}
    other = {r.value: r.seq for r in C.sequence_events(events, block, block).select("value", "seq").collect()}
    assert base == other


def test_continuity_detects_breaks(spark):
    rows = [
        ("r1", 1, "r", None, (1, "a", None), 0, "f", 1, 0),
        ("r2", 2, "u", (2, "x", None), (2, "y", None), 0, "f", 2, 0),
        ("r3", 1, "u", (1, "b", None), (1, "c", None), 0, "f", 3, 0),
        ("r4", 1, "c", None, (1, "c", None), 0, "f", 4, 0),
        ("r5", 1, "d", (1, "c", None), None, 0, "f", 5, 0),
        ("r6", 1, "c", None, (1, "z", None), 0, "f", 6, 0),
    ]
    image = "struct<id:bigint,name:string,email:string>"
    df = spark.createDataFrame(rows, f"value string, id bigint, op string, before {image}, after {image}, "
                                     "ts_ms bigint, file string, pos bigint, row int")
    problems = {(r.id, r.op, r.problem) for r in C.continuity_problems(C.sequence_events(df), block=2).collect()}
    assert problems == {(2, "u", "no_prior_row"), (1, "u", "before_mismatch"), (1, "c", "already_present")}


def test_snapshot_is_the_table_at_one_instant(spark):
    tables = os.path.join(data_root(), "sf0.001")
    rows = PC.run_table_snapshot(spark, tables).collect()
    table = {r.id: tuple(r) for r in spark.read.parquet(os.path.join(tables, "users_v2.parquet")).collect()}
    assert len({r.ts_ms for r in rows}) == 1
    assert all(r.op == "r" and r.before is None and (r.db, r.table) == ("mydb", "users") for r in rows)
    assert {r.id: tuple(r.after) for r in rows} == table
