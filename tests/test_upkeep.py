"""Replay, erasure, profile versions and the schema profile, against plain versions over collected rows."""

import datetime as dt
import json
import os
from collections import Counter, defaultdict

import pytest

from conftest import data_root
from tidewater.operators import enrich
from tidewater.operators.members import message_schema_profile
from tidewater.operators.repair import repair_rejects
from tidewater.plans import entities, upkeep
from tidewater.plans.common import entity_stream_input
from tidewater.schemas import ENTITY_FIELDS, RAW_RECORD_SCHEMA
from tidewater.sinks.files import read_committed

FOLDERS = ["sf0.001", "odd"]
POSITION = ["topic", "partition", "offset"]


def counted(df):
    return Counter(map(str, df.collect()))


def kind(value):
    if value is None:
        return "nulls"
    return {str: "strings", bool: "booleans", dict: "objects", list: "arrays"}.get(type(value), "numbers")


@pytest.mark.parametrize("folder", FOLDERS)
def test_schema_profile(spark, folder):
    tables = os.path.join(data_root(), folder)
    names = ["topic_records", "order_records", "address_records"]
    objects, members, times = Counter(), defaultdict(Counter), defaultdict(list)
    for r in upkeep.decode_messages(entities.landed_records(spark, tables, names), keep_flag=True).filter("is_object").dropDuplicates(POSITION).collect():
        objects[r.topic] += 1
        for name, value in json.loads(r.value).items():
            members[r.topic, name][kind(value)] += 1
            times[r.topic, name].append(r.event_time)
    got = upkeep.run_message_schema_profile(spark, tables).collect()
    kinds = ["strings", "numbers", "booleans", "nulls", "objects", "arrays"]
    assert {(r.topic, r.member): [r[k] for k in kinds] for r in got} == {m: [c[k] for k in kinds] for m, c in members.items()}
    for r in got:
        seen = times[r.topic, r.member]
        assert (r.records, r.first_time, r.last_time) == (len(seen), min(seen), max(seen))
        assert r.share == len(seen) / objects[r.topic]


def test_schema_profile_of_unusual_members(spark):
    # Texts made up for this test.
    texts = ['{"a":1,"\\u0061":"x","A":null}', ' {"in":{"b":1,"b":2},"":[],"n":1e400} ', "[1]", None, '{"a":1} x', "{}"]
    rows = spark.createDataFrame([("t", 0, i, None, v, None) for i, v in enumerate(texts)], RAW_RECORD_SCHEMA)
    got = {r.member: r for r in message_schema_profile(rows.union(rows)).collect()}
    assert {m: next(k for k in ("strings", "numbers", "nulls", "objects", "arrays") if r[k]) for m, r in got.items()} == {
        "a": "strings", "A": "nulls", "in": "objects", "": "arrays", "n": "numbers"}
    assert all(r.records == 1 and abs(r.share - 1 / 3) < 1e-12 for r in got.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_replayed_records_are_routed_as_shown(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    got = upkeep.run_reject_replay_job(spark, tables, output=str(tmp_path / "job"))
    replayed = read_committed(spark, str(tmp_path / "job/replayed"), RAW_RECORD_SCHEMA)
    replayed.write.parquet(str(tmp_path / "topic_records.parquet"))
    shown = got.select(*POSITION, "user_id", "route")
    assert counted(entities.run_route_entities(spark, str(tmp_path)).drop("reason")) == counted(shown)
    left = spark.read.parquet(str(tmp_path / "job/quarantine/data")).select(*POSITION)
    assert counted(left.union(got.select(*POSITION))) == counted(entities.run_route_rejects(spark, tables).select(*POSITION))
    assert counted(upkeep.run_reject_replay_job(spark, tables, output=str(tmp_path / "job"))) == counted(got)


def test_each_repair(spark):
    # Rejected messages made up for this test.
    cases = [
        ('{"entity_type":" USER ","name":"a"}', "k", "unknown_type", ("user", "k", ["entity_type", "user_id"])),
        ('{"user_id":7,"email":"x" oops}', None, "not_json", ("user", "7", ["text_scan"])),
        ('{"user_id":null,"street":"x" oops}', "k", "not_json", ("address", "k", ["text_scan", "user_id"])),
        ('{"entity_type":"users","user_id":"1"}', "k", "unknown_type", ("rejected", "1", [])),
        ('{"name":"a"}', None, "no_user_id", ("rejected", None, [])),
        (None, "k", "not_json", ("rejected", "k", ["text_scan", "user_id"])),
    ]
    rows = [("t", 0, i, key, value, None, reason) for i, (value, key, reason, _) in enumerate(cases)]
    rejected = spark.createDataFrame(rows, "topic string, partition int, offset long, key string, value string, event_time timestamp, reason string")
    got = {r.offset: (r.route, r.user_id, r.repairs) for r in repair_rejects(rejected).collect()}
    assert got == {i: c[3] for i, c in enumerate(cases)}


def plain_versions(spark, tables):
    settled = {(r.topic, r.partition, r.offset): r.emitted_at for r in entities.run_debounce_latest(spark, tables).collect()}
    records = {(r.event_time, r.topic, r.partition, r.offset): r for r in entity_stream_input(spark, tables).collect()}
    state, published = {}, defaultdict(list)
    for place, r in sorted(records.items()):
        own, addresses = state.setdefault(r.user_id, ([], {}))
        if r.route == "user":
            own[:] = [r.entity.email, r.entity.name]
        else:
            addresses[r.entity.address_id] = (r.entity.street, r.entity.city)
        if place[1:] in settled and own:
            profile = (*own, [(a, *addresses[a]) for a in sorted(addresses, key=lambda a: (a is not None, a or ""))])
            if not published[r.user_id] or published[r.user_id][-1][1] != profile:
                published[r.user_id].append((settled[place[1:]], profile))
    return Counter(str((user, i + 1, at, *profile)) for user, all_ in published.items() for i, (at, profile) in enumerate(all_))


@pytest.mark.parametrize("folder", FOLDERS)
def test_profile_versions(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    got = upkeep.run_profile_change_job(spark, tables, output=str(tmp_path))
    plain = Counter(str((*r[:5], [tuple(a) for a in r.addresses])) for r in got.collect())
    assert plain == plain_versions(spark, tables) and got.filter("version > 1").count() > 0
    assert upkeep.run_profile_change_job(spark, tables, output=str(tmp_path)).count() == got.count()


@pytest.mark.parametrize("folder", FOLDERS)
def test_delivery_of_each_update(spark, folder):
    tables, hour, quiet = os.path.join(data_root(), folder), dt.timedelta(hours=1), dt.timedelta(seconds=60)
    records = defaultdict(dict)
    for r in entity_stream_input(spark, tables).collect():
        records[r.user_id][r.event_time, 0, r.topic, r.partition, r.offset] = r.route
    rows = lambda df: df.select("user_id", *enrich.TRIGGER_ORDER, "address_count").collect()
    carriers = {}
    for name, history in (("any", enrich.enrich_history), ("published", enrich.enrich_debounced)):
        carriers[name] = defaultdict(list)
        for row in rows(history(entity_stream_input(spark, tables), keep_trigger=True)):
            known = sorted(p for p in records[row.user_id] if p <= tuple(row)[1:6])
            user = [p for p in known if records[row.user_id][p] == "user"][-1:]
            addresses = [p for p in known if records[row.user_id][p] == "address" and row.trigger_time - p[0] < hour]
            assert len(addresses) == row.address_count
            for place in user + addresses:
                carriers[name][place].append(row.trigger_time + quiet)
    expected = {}
    for user, places in records.items():
        for p, route in places.items():
            at = carriers["published"][p]
            outcome = "published" if at else "suppressed" if carriers["any"][p] else "unmatched"
            expected[p[2:]] = (route, user, p[0], outcome, len(at), min(at, default=None),
                               (min(at) - p[0]).total_seconds() if at else None)
    got = upkeep.run_update_delivery_audit_job(spark, tables).collect()
    assert {tuple(r[:3]): tuple(r[3:]) for r in got} == expected and len(got) == len(expected)
    assert {r.outcome for r in got} == {"published", "suppressed", "unmatched"}
