"""Random per-key timelines against a brute-force model of enrichment, debounce and bursts.

Timelines are made up for the tests: few distinct times (many ties), retention and gaps
of the same order as the spacing, landed copies, and bucket widths down to one second.
"""

import datetime as dt
import random

import pytest

from tidewater.operators import enrich
from tidewater.schemas import ENTITY_STRUCT

T0 = dt.datetime(2026, 3, 2)
SCHEMA = (f"user_id string, route string, entity {ENTITY_STRUCT.simpleString()}, event_time timestamp, "
          "topic string, partition int, offset bigint")


def _timeline(seed, keys=12, events=14):
    rng = random.Random(seed)
    rows, offset = [], 0
    for k in range(keys):
        key = f"k{k}"
        for _ in range(rng.randint(1, events)):
            offset += 1
            route = "user" if rng.random() < 0.4 else "address"
            sec = rng.choice(range(0, 400, 5))
            tag = f"{route[0]}{offset}"
            entity = (route, key, tag if route == "address" else None, None, tag if route == "user" else None,
                      None, None, None)
            row = (key, route, entity, sec, "t", rng.randint(0, 1), offset)
            rows.append(row)
            if rng.random() < 0.1:
                rows.append(row)  # a landed copy: same position, counted once
    return rows


def _to_df(spark, rows):
    return spark.createDataFrame([(k, r, e, T0 + dt.timedelta(seconds=s), t, p, o) for k, r, e, s, t, p, o in rows],
                                 SCHEMA)


def _model_history(rows, delay, retention, reemit, in_trigger_order=False):
    """Walk each key's records and timers in order, as the enrichment defines it."""
    out = []
    distinct = {(r[0], r[4], r[5], r[6]): r for r in rows}.values()
    for key in sorted({r[0] for r in distinct}):
        records = sorted((r for r in distinct if r[0] == key), key=lambda r: (r[3], r[4], r[5], r[6]))
        triggers = [(r[3], 0, (r[4], r[5], r[6]), r) for r in records]
        if reemit:
            triggers += [(t, 1, ("", -1, -1), None) for t in {r[3] + delay for r in records if r[1] == "user"}]
        user, addresses = None, []
        for t, kind, _, rec in sorted(triggers, key=lambda x: (x[0], x[1], x[2])):
            if rec is not None:
                if rec[1] == "user":
                    user = (t, rec[2][4])
                else:
                    addresses.append((t, rec[2][2]))
            if user is not None and t - user[0] < retention:
                out.append((key, t, [a for at, a in addresses if t - at < retention], user[1]))
    return out if in_trigger_order else sorted(out)


def _model_debounce(items, gap):
    """Items ``(key, time, order...)``: keep those whose next item of the key is absent or more than gap later."""
    out = []
    for key in sorted({i[0] for i in items}):
        seq = sorted(i for i in items if i[0] == key)
        for a, b in zip(seq, seq[1:] + [None]):
            if b is None or b[1] - a[1] > gap:
                out.append(a)
    return out


def _history(df):
    return sorted((r.user_id, int((r.enriched_at - T0).total_seconds()), [a.address_id for a in r.addresses],
                   r.name) for r in df.collect())


@pytest.mark.parametrize("seed", [1, 2, 3])
@pytest.mark.parametrize("reemit", [True, False])
def test_history_matches_model(spark, seed, reemit):
    rows = _timeline(seed)
    expected = _model_history(rows, 30, 100, reemit)
    for bucket in (None, 1, 40):
        got = _history(enrich.enrich_history(_to_df(spark, rows), 30, 100, reemit=reemit, bucket_s=bucket))
        assert got == expected, (seed, reemit, bucket)


@pytest.mark.parametrize("seed", [4, 5])
def test_fused_debounce_matches_model(spark, seed):
    rows = _timeline(seed)
    history = _model_history(rows, 30, 100, True, in_trigger_order=True)
    # Rows of one trigger time keep their trigger order (records before timers, then position).
    expected = sorted((k, t + 20, addrs) for k, t, _, addrs in
                      _model_debounce([(k, t, i, a) for i, (k, t, a, _) in enumerate(history)], 20))
    for bucket in (None, 7, 60):
        rows_df = enrich.enrich_debounced(_to_df(spark, rows), 30, 100, 20, bucket_s=bucket).collect()
        got = sorted((r.user_id, int((r.emitted_at - T0).total_seconds()), [a.address_id for a in r.addresses])
                     for r in rows_df)
        assert got == expected, (seed, bucket)
