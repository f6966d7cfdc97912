"""The enrichment timeline: re-emission, retention, ties and debounce on hand-made keys.

Settings are the shipped ones: re-emit after 30 s, retain for 3,600 s, debounce for 60 s.
The users and addresses are made up for the tests.
"""

import datetime as dt

import pytest

from tidewater.operators import enrich
from tidewater.plans.jobs import latest_after_quiet
from tidewater.schemas import ENTITY_STRUCT

T0 = dt.datetime(2026, 3, 2, 0, 0, 0)

# key -> events in arrival order: ("U", seconds, version) or ("a", seconds, address id)
TIMELINE = {
    "u1": [("U", 0, "v1"), ("a", 10, "a"), ("a", 20, "b")],
    "u2": [("a", 0, "a"), ("U", 5, "v1")],
    "u3": [("a", 0, "a")],
    "u4": [("U", 0, "v1"), ("U", 10, "v2"), ("a", 15, "a"), ("a", 200, "a")],
    "u5": [("U", 0, "v1"), ("a", 100, "a"), ("a", 3600, "b"), ("U", 3700, "v1")],
    "u6": [("U", 0, "v1"), ("a", 90, "a")],
    "u7": [("a", 0, "a"), ("U", 0, "v1"), ("a", 0, "b")],
}

# key -> (trigger second, addresses, user version)
HISTORY = {
    "u1": [(0, [], "v1"), (10, ["a"], "v1"), (20, ["a", "b"], "v1"), (30, ["a", "b"], "v1")],
    "u2": [(5, ["a"], "v1"), (35, ["a"], "v1")],
    "u4": [(0, [], "v1"), (10, [], "v2"), (15, ["a"], "v2"), (30, ["a"], "v2"), (40, ["a"], "v2"),
           (200, ["a", "a"], "v2")],
    "u5": [(0, [], "v1"), (30, [], "v1"), (100, ["a"], "v1"), (3700, ["b"], "v1"), (3730, ["b"], "v1")],
    "u6": [(0, [], "v1"), (30, [], "v1"), (90, ["a"], "v1")],
    "u7": [(0, ["a"], "v1"), (0, ["a", "b"], "v1"), (30, ["a", "b"], "v1")],
}
TIMER_ROWS = {("u1", 30), ("u2", 35), ("u4", 30), ("u4", 40), ("u5", 30), ("u5", 3730), ("u6", 30), ("u7", 30)}

DEBOUNCED = {"u1": [(90, ["a", "b"])], "u2": [(95, ["a"])], "u4": [(100, ["a"]), (260, ["a", "a"])],
             "u5": [(90, []), (160, ["a"]), (3790, ["b"])], "u6": [(150, ["a"])], "u7": [(90, ["a", "b"])]}
DEBOUNCED_NO_REEMIT = {"u1": [(80, ["a", "b"])], "u2": [(65, ["a"])], "u4": [(75, ["a"]), (260, ["a", "a"])],
                       "u5": [(60, []), (160, ["a"]), (3760, ["b"])], "u6": [(60, []), (150, ["a"])],
                       "u7": [(60, ["a", "b"])]}


@pytest.fixture(scope="module")
def routed(spark):
    rows, offset = [], 0
    for key, events in TIMELINE.items():
        for kind, sec, tag in events:
            offset += 1
            if kind == "U":
                entity = ("user", key, None, f"{key}@example.com", tag, None, None, None)
                route = "user"
            else:
                entity = ("address", key, tag, None, None, f"{tag} street", "City", None)
                route = "address"
            rows.append((key, route, entity, T0 + dt.timedelta(seconds=sec), "user-events", 0, offset))
    schema = f"user_id string, route string, entity {ENTITY_STRUCT.simpleString()}, event_time timestamp, " \
             "topic string, partition int, offset bigint"
    return spark.createDataFrame(rows, schema)


def _seconds(ts):
    return int((ts - T0).total_seconds())


def _history(df):
    return sorted((r.user_id, _seconds(r.enriched_at), [a.address_id for a in r.addresses], r.name)
                  for r in df.collect())


def _expected(keys_rows, drop_timers=False):
    out = []
    for key, rows in keys_rows.items():
        for sec, addrs, version in rows:
            if drop_timers and (key, sec) in TIMER_ROWS:
                continue
            out.append((key, sec, addrs, version))
    return sorted(out)


@pytest.mark.parametrize("bucket_s", [None, 7, 45])
def test_history_timeline(routed, bucket_s):
    got = _history(enrich.enrich_history(routed, 30, 3600, bucket_s=bucket_s))
    assert got == _expected(HISTORY)
    assert len(got) == 23


def test_history_without_reemit(routed):
    got = _history(enrich.enrich_without_reemit(routed, 3600))
    assert got == _expected(HISTORY, drop_timers=True)
    assert len(got) == 15


def test_timer_rows(routed):
    got = {(r.user_id, _seconds(r.enriched_at)) for r in enrich.timeout_reemit(routed, 30, 3600).collect()}
    assert got == TIMER_ROWS


@pytest.mark.parametrize("reemit,expected", [(True, DEBOUNCED), (False, DEBOUNCED_NO_REEMIT)])
def test_debounced_enrichment(routed, reemit, expected):
    history = enrich.enrich_history(routed, 30, 3600, reemit=reemit, keep_trigger=True)
    rows = latest_after_quiet(history, timeout_minutes=1).collect()
    got = sorted((r.user_id, _seconds(r.emitted_at), [a.address_id for a in r.addresses]) for r in rows)
    want = sorted((k, s, a) for k, v in expected.items() for s, a in v)
    assert got == want


def test_landed_copies_count_once(routed):
    doubled = routed.unionByName(routed)
    assert _history(enrich.enrich_history(doubled, 30, 3600)) == _expected(HISTORY)
    single = {r.user_id: r.address_count for r in enrich.enrich_current(routed).collect()}
    assert {r.user_id: r.address_count for r in enrich.enrich_current(doubled).collect()} == single


def test_current_state_matches_last_history_row(routed):
    current = {r.user_id: ([a.address_id for a in r.addresses], r.name) for r in enrich.enrich_current(routed).collect()}
    assert current == {"u1": (["a", "b"], "v1"), "u2": (["a"], "v1"), "u4": (["a", "a"], "v2"),
                       "u5": (["a", "b"], "v1"), "u6": (["a"], "v1"), "u7": (["a", "b"], "v1")}


def test_state_as_of(routed):
    as_of = (T0 + dt.timedelta(seconds=3650)).strftime("%Y-%m-%d %H:%M:%S")
    rows = {r.user_id: [a.address_id for a in r.addresses] for r in enrich.state_as_of(routed, as_of, 3600).collect()}
    # u5's first user record is 3650 s old and its second comes later: absent.
    assert rows == {}
    as_of = (T0 + dt.timedelta(seconds=3705)).strftime("%Y-%m-%d %H:%M:%S")
    rows = {r.user_id: [a.address_id for a in r.addresses] for r in enrich.state_as_of(routed, as_of, 3600).collect()}
    assert rows == {"u5": ["b"]}


@pytest.mark.parametrize("bucket_s", [None, 7, 45, 100])
@pytest.mark.parametrize("reemit,expected", [(True, DEBOUNCED), (False, DEBOUNCED_NO_REEMIT)])
def test_fused_enrichment_and_debounce(routed, reemit, expected, bucket_s):
    rows = enrich.enrich_debounced(routed, 30, 3600, 60, reemit=reemit, bucket_s=bucket_s).collect()
    got = sorted((r.user_id, _seconds(r.emitted_at), [a.address_id for a in r.addresses]) for r in rows)
    assert got == sorted((k, s, a) for k, v in expected.items() for s, a in v)
