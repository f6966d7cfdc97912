"""Attaching each user's addresses to the user: current state and event history.

Inputs are routed entity records (``routing.routed_entities``): ``user_id``,
``route`` (user or address), the struct ``entity`` of the eight message fields,
``event_time`` and the record position ``(topic, partition, offset)``.  Records
are ordered per key by ``(event_time, topic, partition, offset)``.  Landed
copies of a record (same position) count once; a redelivered message (new
position) is a record of its own.

Scale design
------------
* Current-state views (``latest_entity``, ``collect_children``,
  ``enrich_current``, ``state_as_of``) are single ``groupBy(user_id)``
  aggregations with partial (map-side) aggregation, so a hot key costs one
  row per task before the shuffle.  Landed copies are removed inside the
  aggregate (sorted entries that carry their position), so no
  separate de-duplication shuffle of the raw records is needed.
* The event history (``enrich_history``) depends only on the last
  ``retention`` of a key.  Triggers are partitioned by ``(user_id, bucket)``,
  where a bucket is a span of event time, and state records are copied into
  the buckets whose triggers can still see them.  A hot key is therefore split
  over time instead of landing in one task, and a running window never spans
  more than one bucket plus the retention before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ENTITY_FIELDS, ENTITY_STRUCT, POSITION
from .ordering import number_rows

SECOND_US = 1_000_000
RECORD, TIMER = 0, 1

ENRICHED_COLUMNS = ("source_type", *ENTITY_FIELDS, "addresses", "address_count", "enriched_at",
                    "enrichment_type", "processed_by", "original_user_id")

TRIGGER_ORDER = ("trigger_time", "trigger_kind", "trigger_topic", "trigger_partition", "trigger_offset")


def _is_user() -> Column:
    return F.col("route") == "user"


def _is_address() -> Column:
    return F.col("route") == "address"


def _position() -> Column:
    return F.struct(F.col("event_time"), F.col("topic"), F.col("partition"), F.col("offset"))


def distinct_in_order(entries: Column) -> Column:
    """An array's entries sorted, each once; equal ones lie side by side, so no entry meets all others."""
    once = lambda s: F.filter(s, lambda e, i: (i == 0) | ~e.eqNullSafe(F.get(s, i - 1)))
    return F.get(F.transform(F.array(F.array_sort(entries)), once), F.lit(0))


def _ordered_entities(entries: Column) -> Column:
    """Entries ``struct(event_time|t, topic, partition, offset, entity)``, copies removed, in order."""
    return F.transform(distinct_in_order(entries), lambda e: e["entity"])


def users_without_addresses(routed: DataFrame) -> DataFrame:
    """Each user's latest record, of users that no address record names."""
    users = routed.groupBy("user_id").agg(
        F.max_by(F.when(_is_user(), F.col("entity")), F.when(_is_user(), _position())).alias("user"),
        F.max(_is_address()).alias("has_address"))
    return users.filter(F.col("user").isNotNull() & ~F.col("has_address")).select(
        *[F.col("user")[f].alias(f) for f in ENTITY_FIELDS])


def latest_entity(routed: DataFrame) -> DataFrame:
    """Each user's latest user record, replacing earlier ones whole; its fields and event_time."""
    latest = (routed.filter(_is_user())
              .groupBy("user_id")
              .agg(F.max_by(F.struct(F.col("entity"), F.col("event_time")), _position()).alias("r")))
    return latest.select(*[F.col("r.entity")[f].alias(f) for f in ENTITY_FIELDS],
                         F.col("r.event_time").alias("event_time"))


def collect_children(routed: DataFrame) -> DataFrame:
    """Each user's address records in arrival order, repeats kept, with their count."""
    entry = F.struct("event_time", "topic", "partition", "offset", "entity")
    lists = (routed.filter(_is_address())
             .groupBy("user_id")
             .agg(F.collect_list(entry).alias("entries")))
    return (lists.withColumn("addresses", _ordered_entities(F.col("entries")))
            .select("user_id", "addresses", F.size("addresses").alias("address_count")))


def collect_by_blocks(addresses: DataFrame, block_s: int = 3600) -> DataFrame:
    """Each user's address records in order, repeats kept, as ``addresses``; no position is given twice.

    A user's records are sorted per block of time, by many tasks, and the
    sorted blocks are then put together in the order of their times.
    """
    block = F.floor(F.unix_micros("event_time") / (block_s * SECOND_US)).alias("block")
    entry = F.struct("event_time", "topic", "partition", "offset", "entity")
    blocks = addresses.groupBy("user_id", block).agg(
        F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["entity"]).alias("part"))
    return blocks.groupBy("user_id").agg(
        F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("block", "part"))), lambda b: b["part"])).alias("addresses"))


def enriched_row(user: Column, addresses: Column, enriched_at: Column) -> list[Column]:
    """The output row: the user's fields, the list and its size, time and provenance."""
    return [F.lit("enriched").alias("source_type"),
            *[user[f].alias(f) for f in ENTITY_FIELDS],
            addresses.alias("addresses"),
            F.size(addresses).alias("address_count"),
            enriched_at.alias("enriched_at"),
            F.lit("user_with_addresses").alias("enrichment_type"),
            F.lit("user_address_enrichment").alias("processed_by"),
            user["user_id"].alias("original_user_id")]


def enrich_current(routed: DataFrame) -> DataFrame:
    """Each user's latest profile with all of their addresses (no retention, no re-emission).

    One aggregation per key computes the latest user, the ordered address
    list and the key's latest event time together.
    """
    entry = F.when(_is_address(), F.struct("event_time", "topic", "partition", "offset", "entity"))
    agg = (routed.groupBy("user_id")
           .agg(F.max_by(F.when(_is_user(), F.col("entity")), F.when(_is_user(), _position())).alias("user"),
                F.collect_list(entry).alias("entries"),
                F.max("event_time").alias("latest_time"))
           .filter(F.col("user").isNotNull()))
    return agg.select(*enriched_row(F.col("user"), _ordered_entities(F.col("entries")), F.col("latest_time")))


def state_as_of(routed: DataFrame, as_of: Column | str | None = None, retention_s: int = 3600) -> DataFrame:
    """The live enrichment state at ``as_of``: users and addresses younger than the retention.

    ``as_of`` defaults to the greatest event_time of ``routed``, computed
    once up front.  Only records in ``(as_of - retention, as_of]`` can be
    live, so they are filtered before the aggregation; with a known instant
    the time filter reaches the Parquet scan and skips older row groups.
    """
    if as_of is None:
        as_of = routed.agg(F.max("event_time")).first()[0]
        if as_of is None:
            return routed.sparkSession.createDataFrame([], enriched_schema())
    as_of_col = F.lit(as_of).cast("timestamp") if not isinstance(as_of, Column) else as_of
    live = routed.filter((F.col("event_time") <= as_of_col)
                         & (F.col("event_time") > as_of_col - F.expr(f"make_dt_interval(0, 0, 0, {retention_s})")))
    entry = F.when(_is_address(), F.struct("event_time", "topic", "partition", "offset", "entity"))
    agg = (live.groupBy("user_id")
           .agg(F.max_by(F.when(_is_user(), F.col("entity")), F.when(_is_user(), _position())).alias("user"),
                F.collect_list(entry).alias("entries"))
           .filter(F.col("user").isNotNull()))
    return agg.select(*enriched_row(F.col("user"), _ordered_entities(F.col("entries")), as_of_col))


def enriched_schema() -> T.StructType:
    """The type of an enrichment row."""
    text, times = T.StringType(), {"enriched_at": T.TimestampType(), "address_count": T.IntegerType(), "addresses": T.ArrayType(ENTITY_STRUCT)}
    return T.StructType([T.StructField(c, times.get(c, text)) for c in ENRICHED_COLUMNS])


def _bucket_range(t: str, lo_us: int, hi_us: int, width_us: int) -> Column:
    """Buckets ``(t + lo) div width`` to ``(t + hi) div width`` as an array, for explode."""
    return F.expr(f"sequence(({t} + {lo_us}) div {width_us}, ({t} + {hi_us}) div {width_us})")


def _own_bucket(t: str, width_us: int) -> Column:
    return F.expr(f"{t} div {width_us}")


def _live_triggers(routed: DataFrame, delay_s: float, retention_s: float, reemit: bool,
                   bucket_s: float | None, lookahead_s: float = 0) -> tuple[DataFrame, Window]:
    """Triggers with a live user, partitioned by ``(user_id, bucket)``, before the output projection.

    One ``explode`` turns each record into its trigger row, its timer row and
    its copies for the buckets that can still see it; one exchange on
    ``(user_id, bucket)``; one sort; running windows carry the latest user
    (``_user``) and the address list (``_seen``) forward.  With
    ``lookahead_s`` each partition also holds the triggers of the first
    ``lookahead_s`` of the next bucket (``is_own`` false), with the state they
    need, so a following per-key step that looks that far ahead needs no
    second exchange.
    """
    r_us = int(retention_s * SECOND_US)
    d_us = int(delay_s * SECOND_US)
    w_us = int((bucket_s or retention_s) * SECOND_US)
    l_us = int(lookahead_s * SECOND_US)
    t = F.unix_micros("event_time")
    base = routed.select("user_id", "route", "entity", t.alias("t"), "topic", "partition", "offset")

    def row(bucket: Column, own: Column, kind: int, time: Column, state: bool) -> Column:
        is_record = kind == RECORD
        return F.struct(bucket.alias("bucket"), F.lit(kind).alias("kind"),
                        (bucket == own).alias("is_own"), (bucket <= own).alias("is_trigger"),
                        time.alias("t"),
                        (F.col("topic") if is_record else F.lit("")).alias("topic"),
                        (F.col("partition") if is_record else F.lit(-1)).alias("partition"),
                        (F.col("offset") if is_record else F.lit(-1).cast("bigint")).alias("offset"),
                        (F.col("route") if state else F.lit("timer")).alias("route"),
                        (F.col("entity") if state else F.lit(None).cast(ENTITY_STRUCT)).alias("entity"))

    # A record is a trigger in its own bucket (and a look-ahead trigger in earlier ones within
    # ``lookahead``), and state in every bucket whose triggers can still see it.
    own = _own_bucket("t", w_us)
    copies = F.transform(_bucket_range("t", -l_us, r_us - 1, w_us),
                         lambda b: row(b, own, RECORD, F.col("t"), True))
    rows = copies
    if reemit:
        timer_t = F.col("t") + F.lit(d_us)
        timer_own = F.floor(timer_t / F.lit(w_us)).cast("bigint")
        timers = F.transform(F.sequence(F.floor((timer_t - F.lit(l_us)) / F.lit(w_us)).cast("bigint"), timer_own),
                             lambda b: row(b, timer_own, TIMER, timer_t, False))
        rows = F.when(F.col("route") == "user", F.concat(copies, timers)).otherwise(copies)
    exploded = base.select("user_id", F.explode(rows).alias("r")).select("user_id", "r.*")

    order = [F.col("t"), F.col("kind"), F.col("topic"), F.col("partition"), F.col("offset")]
    w = Window.partitionBy("user_id", "bucket").orderBy(*order)
    pos = F.struct(*order)
    # Landed copies and merged timers are equal in every order column, hence adjacent.
    deduped = exploded.withColumn("_dup", F.coalesce(F.lag(pos).over(w) == pos, F.lit(False))).filter(~F.col("_dup"))
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    user = F.last(F.when(F.col("route") == "user", F.struct(F.col("t").alias("ut"), F.col("entity").alias("u"))),
                  ignorenulls=True).over(running)
    seen = F.collect_list(F.when(F.col("route") == "address",
                                 F.struct(F.col("t").alias("at"), F.col("entity").alias("a")))).over(running)
    live = (deduped.withColumn("_user", user).withColumn("_seen", seen)
            .filter(F.col("is_trigger") & F.col("_user").isNotNull() & (F.col("t") - F.col("_user.ut") < r_us)))
    return live, w


def _history_columns(retention_s: float, keep_trigger: bool) -> list[Column]:
    r_us = int(retention_s * SECOND_US)
    cur_t = F.col("t")
    addresses = F.transform(F.filter("_seen", lambda a: cur_t - a["at"] < r_us), lambda a: a["a"])
    enriched_at = F.timestamp_micros(F.col("t"))
    cols = enriched_row(F.col("_user.u"), addresses, enriched_at)
    if keep_trigger:
        cols += [enriched_at.alias("trigger_time"), F.col("kind").alias("trigger_kind"),
                 F.col("topic").alias("trigger_topic"), F.col("partition").alias("trigger_partition"),
                 F.col("offset").alias("trigger_offset")]
    return cols


def enrich_history(routed: DataFrame, delay_s: float = 30, retention_s: float = 3600,
                   reemit: bool = True, bucket_s: float | None = None,
                   keep_trigger: bool = False) -> DataFrame:
    """As of each event, the user with every address seen so far.

    Every user or address record is a trigger at its event_time; with
    ``reemit`` each user record also sets a timer at event_time + ``delay_s``
    (equal instants of a key merge; a timer sorts after all records at its
    instant).  A trigger emits a row when the key's latest user record up to
    that point is younger than ``retention_s``; the row lists the key's address
    records up to that point that are younger than the retention, in order.

    ``bucket_s`` (default: the retention) is the time span of one partition
    of a key.  With ``keep_trigger`` the trigger's order columns
    ``TRIGGER_ORDER`` are kept for downstream ordering.
    """
    live, _ = _live_triggers(routed, delay_s, retention_s, reemit, bucket_s)
    return live.filter(F.col("is_own")).select(*_history_columns(retention_s, keep_trigger))


def enrich_debounced(routed: DataFrame, delay_s: float = 30, retention_s: float = 3600, quiet_s: float = 60,
                     reemit: bool = True, bucket_s: float | None = None, keep_trigger: bool = False) -> DataFrame:
    """``enrich_history`` rows that survive a debounce of ``quiet_s`` per user_id, with ``emitted_at``.

    A row is kept when the key's next row is absent or more than ``quiet_s``
    later.  The next row is found in the same ``(user_id, bucket)`` partition,
    which also holds the first ``quiet_s`` of the next bucket, so enrichment
    and debounce share one exchange and one sort.
    """
    kept = _quiet_triggers(routed, delay_s, retention_s, quiet_s, reemit, bucket_s)
    emitted = F.timestamp_micros(F.col("t") + F.lit(int(quiet_s * SECOND_US)))
    return kept.select(*_history_columns(retention_s, keep_trigger), emitted.alias("emitted_at"))


def _quiet_triggers(routed: DataFrame, delay_s: float, retention_s: float, quiet_s: float, reemit: bool,
                    bucket_s: float | None = None) -> DataFrame:
    """The live triggers behind which a user is quiet for ``quiet_s``."""
    live, w = _live_triggers(routed, delay_s, retention_s, reemit, bucket_s, lookahead_s=quiet_s)
    nxt = F.lead("t").over(w)
    return live.withColumn("_next", nxt).filter(
        F.col("is_own") & (F.col("_next").isNull() | (F.col("_next") - F.col("t") > int(quiet_s * SECOND_US))))


def update_deliveries(routed: DataFrame, delay_s: float = 30, retention_s: float = 3600, quiet_s: float = 60) -> DataFrame:
    """Which rows of ``enrich_debounced`` carry each user and address record, and since when.

    One row per record with ``published_rows``, ``published_at``, ``delay`` in
    seconds and ``outcome``: published, suppressed (only rows that the debounce
    left out carry it) or unmatched (no row does).

    Rows of one user are more than ``quiet_s`` apart, so a span of one retention
    has few of them, however many records there are.  Records look them up per
    user and span; a hot user is split over time.
    """
    r_us, q_us = int(retention_s * SECOND_US), int(quiet_s * SECOND_US)
    records = (routed.select(*POSITION, "route", "user_id", "event_time").dropDuplicates(list(POSITION))
               .withColumn("t", F.unix_micros("event_time")).withColumn("span", F.floor(F.col("t") / r_us)))
    # A row can carry records of its own span and of the one before.
    own = F.floor(F.col("t") / r_us)
    rows = (_quiet_triggers(routed, delay_s, retention_s, quiet_s, True)
            .select("user_id", F.struct("t", F.col("_user.ut").alias("user_t")).alias("row"), F.explode(F.array(own - 1, own)).alias("span"))
            .groupBy("user_id", "span").agg(F.array_sort(F.collect_list("row")).alias("rows")))
    # An address is in some row, published or not, when a user record is less than the retention away.
    users = records.filter(_is_user()).groupBy("user_id", "span").agg(F.min("t").alias("least"), F.max("t").alias("most"))
    beside = lambda step: F.struct((F.col("span") + step).alias("span"), F.col("most" if step >= 0 else "least").alias("user_t"))
    users = (users.select("user_id", F.inline(F.array(beside(-1), beside(0), beside(1))))
             .groupBy("user_id", "span").agg(F.collect_list("user_t").alias("users")))
    found = records.join(rows.join(users, ["user_id", "span"], "full_outer"), ["user_id", "span"], "left")

    t = F.col("t")
    following = F.lead("t").over(Window.partitionBy("user_id", "span", "route").orderBy("t", *POSITION))
    in_time = F.filter("rows", lambda r: (r["t"] >= t) & (r["t"] - t < r_us))
    # Of user records of one instant, the last one counts.
    latest = F.when(~F.coalesce(F.col("_following") == t, F.lit(False)), F.filter("rows", lambda r: r["user_t"] == t))
    carried = F.transform(F.when(_is_user(), latest).otherwise(in_time), lambda r: r["t"])
    near_user = _is_user() | F.coalesce(F.exists("users", lambda u: F.abs(u - t) < r_us), F.lit(False))
    out = found.withColumn("_following", following).withColumn("_carried", carried).withColumn(
        "published_rows", F.greatest(F.coalesce(F.size("_carried"), F.lit(0)), F.lit(0)).cast("bigint"))
    at = F.get("_carried", F.lit(0)) + q_us
    return out.select(
        *POSITION, "route", "user_id", "event_time",
        F.when(F.col("published_rows") > 0, "published").when(near_user, "suppressed").otherwise("unmatched").alias("outcome"),
        "published_rows", F.timestamp_micros(at).alias("published_at"), ((at - t) / SECOND_US).alias("delay"))


def enrichment_sizes(routed: DataFrame, delay_s: float = 30, retention_s: float = 3600, reemit: bool = True) -> DataFrame:
    """``user_id``, ``enriched_at``, ``address_count`` and ``trigger_kind`` of every ``enrich_history`` row, without its lists.

    A running count goes up when an address arrives and down when it expires,
    so neither records nor lists are carried along, only times.
    """
    expiry, w_us = -1, int(retention_s * SECOND_US)
    r_us, d_us = w_us, int(delay_s * SECOND_US)
    base = routed.select("user_id", "route", F.unix_micros("event_time").alias("t"), "topic", "partition", "offset")

    def row(kind: int, time: Column, bucket: Column, step: Column) -> Column:
        # Timers of one instant merge, so they carry no position.
        place = ([F.lit(""), F.lit(-1), F.lit(-1).cast("bigint")] if kind == TIMER
                 else [F.col("topic"), F.col("partition"), F.col("offset")])
        return F.struct(bucket.alias("bucket"), time.alias("t"), F.lit(kind).alias("kind"),
                        *[p.alias(n) for p, n in zip(place, ("topic", "partition", "offset"))],
                        ((bucket == F.floor(time / w_us)) & F.lit(kind != expiry)).alias("is_trigger"),
                        F.when(_is_user() & F.lit(kind == RECORD), time).alias("user_t"), step.alias("step"))

    own, none = F.expr(f"t div {w_us}"), F.lit(0)
    arrives = F.when(_is_address(), 1).otherwise(0)
    # An address is counted in every bucket up to the one in which it expires.
    records = F.transform(_bucket_range("t", 0, r_us, w_us), lambda b: row(RECORD, F.col("t"), b, arrives))
    expired, timer = F.col("t") + F.lit(r_us), F.col("t") + F.lit(d_us)
    rows = F.when(_is_address(), F.concat(records, F.array(row(expiry, expired, F.floor(expired / w_us), F.lit(-1))))).otherwise(
        F.concat(records, F.array(row(TIMER, timer, F.floor(timer / w_us), none))) if reemit else records)
    order = ["t", "kind", "topic", "partition", "offset"]
    w = Window.partitionBy("user_id", "bucket").orderBy(*order)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    once = (base.select("user_id", F.inline(rows)).withColumn("_same", F.lag(F.struct(*order)).over(w).eqNullSafe(F.struct(*order)))
            .filter(~F.col("_same")))
    counted = once.withColumns({"address_count": F.sum("step").over(running), "_user": F.max("user_t").over(running)})
    return counted.filter(F.col("is_trigger") & (F.col("t") - F.col("_user") < r_us)).select(
        "user_id", F.timestamp_micros("t").alias("enriched_at"), F.col("address_count").cast("int").alias("address_count"),
        F.col("kind").alias("trigger_kind"))


def enrichment_volume_by_hour(sizes: DataFrame) -> DataFrame:
    """Per user and hour: rows, address entries, both together, their share of the hour and the user's rank in it."""
    volume = (sizes.groupBy("user_id", F.date_trunc("hour", "enriched_at").alias("hour"))
              .agg(F.count(F.lit(1)).alias("rows"), F.sum("address_count").cast("bigint").alias("address_entries"))
              .withColumn("entities", F.col("rows") + F.col("address_entries")))
    totals = volume.groupBy("hour").agg(F.sum("entities").alias("total"))
    # An hour is ranked in blocks of equal volume and equal first characters of the id, not by one task.
    block = F.struct(-F.col("entities"), F.substring("user_id", 1, 3))
    ranked = number_rows(volume, [-F.col("entities"), F.col("user_id")], block, key="hour", out="rank")
    return ranked.join(totals, "hour").select("user_id", "hour", "rows", "address_entries", "entities",
                                              (F.col("entities") / F.col("total")).alias("share"), F.col("rank").cast("int").alias("rank"))


def timeout_reemit(routed: DataFrame, delay_s: float = 30, retention_s: float = 3600) -> DataFrame:
    """Only the timer-triggered rows of ``enrich_history``."""
    rows = enrich_history(routed, delay_s, retention_s, reemit=True, keep_trigger=True)
    return rows.filter(F.col("trigger_kind") == TIMER).select(*ENRICHED_COLUMNS)


def enrich_without_reemit(routed: DataFrame, retention_s: float = 3600) -> DataFrame:
    """``enrich_history`` with re-emission switched off: rows on user and address records only."""
    return enrich_history(routed, retention_s=retention_s, reemit=False)


def enrichment_volume_by_user(history: DataFrame) -> DataFrame:
    """Rows, address entries, largest list and timer rows per user_id of ``enrich_history`` output.

    ``history`` must carry ``trigger_kind`` (``keep_trigger=True``).
    """
    return (history.groupBy("user_id")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.sum("address_count").cast("bigint").alias("address_entries"),
                 F.max("address_count").alias("max_address_count"),
                 F.count(F.when(F.col("trigger_kind") == TIMER, 1)).alias("timer_rows")))


def address_count_percentiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of ``address_count``, the exact max and the row count."""
    q = F.percentile_approx("address_count", [0.5, 0.9, 0.99], accuracy)
    return (history.agg(q.alias("q"), F.max("address_count").alias("max"), F.count(F.lit(1)).alias("rows"))
            .select(F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
                    F.col("q")[2].cast("int").alias("p99"), F.col("max").cast("int").alias("max"), "rows"))
