"""Corrections after late or lost data, as-of joins and volume counts, against plain versions over batch results."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import data_root
from tidewater.operators import enrich
from tidewater.plans import changes, entities, orders
from tidewater.plans.common import entity_stream_input
from tidewater.sources.tables import key_ranges, range_predicates
from tidewater.plans.settled_changes import run_custom_plugin_job

FOLDERS = ["sf0.001", "odd"]


def counted(rows):
    return Counter(map(str, rows))


@pytest.mark.parametrize("folder", FOLDERS)
def test_orders_with_the_customer_as_then_known(spark, folder):
    tables = os.path.join(data_root(), folder)
    users, addresses = defaultdict(dict), defaultdict(dict)
    for r in entity_stream_input(spark, tables).collect():
        place = (r.event_time, r.topic, r.partition, r.offset)
        (users if r.route == "user" else addresses)[f"C{r.user_id}"][place] = r.entity
    times = {(r.topic, r.partition, r.offset): r.event_time for r in orders.order_records(spark, tables).collect()}
    expected = []
    for o in orders.run_order_validation_job(spark, tables).filter("valid").collect():
        at = times[o.topic, o.partition, o.offset]
        known = [max(((p, e) for p, e in side.get(o.customer_id, {}).items() if p[0] <= at), default=(None, None))[1]
                 for side in (users, addresses)]
        expected.append((o.topic, o.partition, o.offset, *[o[c] for c in orders.ORDER_FIELDS], at, known[0] is not None,
                         *[known[0] and known[0][c] for c in ("email", "name")],
                         *[known[1] and known[1][c] for c in ("address_id", "street", "city")]))
    got = [tuple(r) for r in orders.run_order_customer_enrichment_job(spark, tables).collect()]
    assert sum(r[10] for r in got) > 0 and counted(got) == counted(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_recovery_brings_the_table_back_in_step(spark, tmp_path, folder):
    tables = os.path.join(data_root(), folder)
    spark.read.parquet(f"{tables}/resumed_feed.parquet").write.parquet(str(tmp_path / "new" / "change_feed.parquet"))
    image = lambda df: {r.id: tuple(r) for r in df.collect()}
    old = image(changes.run_changelog_merge_job(spark, tables))
    new = image(changes.run_changelog_merge_job(spark, str(tmp_path / "new")))
    events = {r.seq: r for r in changes.run_changelog_source(spark, str(tmp_path / "new")).collect()}
    breaks = Counter(events[r.seq].id for r in changes.run_changelog_continuity_check(spark, str(tmp_path / "new")).collect())
    expected = {}
    for i in {*old, *new, *breaks}:
        b, a = old.get(i), new.get(i)
        if a != b or breaks[i]:
            expected[i] = (None if a == b else "c" if b is None else "d" if a is None else "u", b, a, breaks[i])
    job = str(tmp_path / "job")
    for _ in range(2):  # running the job again changes nothing
        got = changes.run_changelog_recovery_job(spark, tables, folder=job).collect()
        assert {r.id: (r.op, r.before and tuple(r.before), r.after and tuple(r.after), r.breaks) for r in got} == expected
        assert image(changes.users_table(spark, f"{job}/users").read()) == new
    # The new log's events merge into the recovered table as usual.
    changes.merge_change_log(changes.users_events(spark, tables, feed="resumed_feed"), changes.users_table(spark, f"{job}/users"), restarts=1)
    assert image(changes.users_table(spark, f"{job}/users").read()) == new


def test_key_ranges_are_even_despite_gaps(spark):
    spread = lambda n: spark.range(n).select((F.col("id") * F.when(F.col("id") % 7 == 0, 10_000_000).otherwise(3) + F.col("id")).alias("id")).distinct()
    for n, ranges in ((0, 16), (1, 16), (5, 16), (17, 16), (31, 16), (1000, 16), (200_000, 7)):
        table = spread(n)
        rows = sorted(key_ranges(table, "id", ranges).collect())
        sizes = [r.rows for r in rows]
        assert len(rows) == max(min(table.count(), ranges), 1) and sum(sizes) == table.count() and max(sizes) <= 2 * min(sizes)
        assert rows[0].lower is None and rows[-1].upper is None and all(a.upper == b.lower for a, b in zip(rows, rows[1:]))
        predicates = range_predicates(key_ranges(table, "id", ranges))
        assert [table.filter(p).count() for p in predicates[:3]] == sizes[:3]


@pytest.mark.parametrize("folder", FOLDERS)
def test_volume_counts_equal_the_lists(spark, folder):
    tables = os.path.join(data_root(), folder)
    sizes = enrich.enrichment_sizes(entity_stream_input(spark, tables))
    columns = ["user_id", "enriched_at", "address_count", "trigger_kind"]
    history = enrich.enrich_history(entity_stream_input(spark, tables), keep_trigger=True)
    assert counted(sizes.select(*columns).collect()) == counted(history.select(*columns).collect())
    volume, hours = defaultdict(lambda: [0, 0]), defaultdict(list)
    for r in history.select("user_id", "address_count", F.date_trunc("hour", "enriched_at").alias("hour")).collect():
        volume[r.user_id, r.hour][0] += 1
        volume[r.user_id, r.hour][1] += r.address_count
    for (user, hour), (n, entries) in volume.items():
        hours[hour].append((-n - entries, user))
    got = {(r.user_id, r.hour): r for r in entities.run_hot_key_enrichment_volume(spark, tables).collect()}
    assert {k: [r.rows, r.address_entries] for k, r in got.items()} == volume
    for hour, users in hours.items():
        for rank, (entities_, user) in enumerate(sorted(users), 1):
            r = got[user, hour]
            assert (r.rank, r.entities) == (rank, -entities_) and abs(r.share - entities_ / sum(e for e, _ in users)) < 1e-12


def test_settled_changes_of_a_log_that_lands_in_parts(spark, tmp_path):
    events = changes.run_changelog_source(spark, os.path.join(data_root(), "sf0.001"))
    feed = spark.read.parquet(os.path.join(data_root(), "sf0.001", "change_feed.parquet"))
    source_time = {r.value: r.t for r in feed.select("value", F.get_json_object("value", "$.source.ts_ms").cast("long").alias("t")).distinct().collect()}
    by_user = defaultdict(list)
    texts = changes.C.sequence_events(changes.users_events(spark, os.path.join(data_root(), "sf0.001")))
    for r in texts.select("seq", "id", "op", "after", "value").collect():
        by_user[r.id].append((source_time[r.value], r.seq, r))
    expected = set()
    for user, changed in by_user.items():
        changed.sort(key=lambda c: c[:2])
        for (t, _, r), (later, *_) in zip(changed, [*changed[1:], (float("inf"),)]):
            if later - t > 60_000 and r.op != "r":
                expected.add((str(user), r.after and r.after.name, r.after and r.after.email, r.op, t))
    assert events.count() == sum(map(len, by_user.values()))
    order = F.get_json_object("value", "$.source.ts_ms").cast("long")
    bounds = feed.select(order.alias("t")).approxQuantile("t", [0.3, 0.7], 0.01)
    parts = [feed.filter(F.coalesce(order, F.lit(0)) <= bounds[0]), feed.filter((order > bounds[0]) & (order <= bounds[1])),
             feed.filter((order > bounds[1]) | (order <= bounds[0]))]  # the last part brings the first events again
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(str(tmp_path / "change_feed.parquet"))
        got = run_custom_plugin_job(spark, str(tmp_path), folder=str(tmp_path / "job"))
    rows = got.select("user_id", "name", "email", "op", F.unix_millis("changed_at"), F.unix_millis("emitted_at")).collect()
    assert len(rows) == len(expected) and {tuple(r)[:5] for r in rows} == expected and all(r[5] - r[4] == 60_000 for r in rows)
