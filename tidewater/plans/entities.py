"""Queries over the landed entity topics (``topic_records``).

Each function takes a Spark session and the folder holding the landed tables
and returns the query's DataFrame.  Functions that write (a quarantine, a
sink) write under a new folder in the session's shared folder and return what
they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import debounce, enrich, monitoring
from ..operators.records import DECODED_COLUMNS, select_fields, stamp_provenance, text_fallback
from ..operators.routing import infer_entity_type, reject_summary
from ..schemas import ENTITY_FIELDS, POSITION
from ..session import new_run_folder
from ..sinks.files import read_committed, write_batch
from ..sources.topics import ENTITY_TOPICS, distinct_positions, topic_source
from .common import decoded_records, entity_records, entity_stream_input, routed_records, table_path

ROUTE_COLUMNS = (*POSITION, "user_id", "route", "reason")
REJECT_COLUMNS = (*POSITION, "key", "value", "event_time", "reason")
DEBOUNCED_COLUMNS = (*POSITION, *ENTITY_FIELDS, "event_time", "emitted_at")

# The shipped enrichment settings: re-emit after 30 s, retain for 60 min, debounce for 60 s.
REEMIT_S, RETENTION_S, QUIET_S = 30, 3600, 60


def run_topic_source(spark: SparkSession, tables: str, topics: Sequence[str] = ENTITY_TOPICS) -> DataFrame:
    return topic_source(spark, table_path(tables, "topic_records"), topics)


def _once(df: DataFrame) -> DataFrame:
    """Each position once.  Applied after projecting the output columns, so the
    de-duplicating shuffle carries those columns rather than the raw message text."""
    return distinct_positions(df)


def run_decode_messages(spark: SparkSession, tables: str) -> DataFrame:
    return _once(decoded_records(spark, tables, "json", distinct=False).select(*DECODED_COLUMNS))


def run_decode_messages_lenient(spark: SparkSession, tables: str) -> DataFrame:
    return _once(decoded_records(spark, tables, "lenient", distinct=False).select(*DECODED_COLUMNS))


def run_text_fallback(spark: SparkSession, tables: str, mode: str = "json") -> DataFrame:
    return _once(text_fallback(entity_records(spark, tables, distinct=False), mode))


def run_stamp_provenance(spark: SparkSession, tables: str) -> DataFrame:
    stamped = stamp_provenance(decoded_records(spark, tables, "json", distinct=False))
    return _once(stamped.select(*POSITION, *ENTITY_FIELDS, "message", "source_type", "arrival_time", "raw_message"))


def run_field_as_string(spark: SparkSession, tables: str,
                        fields: Sequence[str] = ("user_id", "email", "zip")) -> DataFrame:
    decoded = decoded_records(spark, tables, "json", distinct=False).select(*DECODED_COLUMNS)
    return _once(select_fields(decoded, fields))


def run_infer_entity_type(spark: SparkSession, tables: str) -> DataFrame:
    decoded = decoded_records(spark, tables, "json", distinct=False).filter(F.col("is_object"))
    return _once(infer_entity_type(decoded).select(*POSITION, "entity_type", "resolved_type"))


def run_route_entities(spark: SparkSession, tables: str) -> DataFrame:
    return _once(routed_records(spark, tables, distinct=False).select(*ROUTE_COLUMNS))


def run_route_rejects(spark: SparkSession, tables: str, quarantine: str | None = None) -> DataFrame:
    """Rejected records with their reason, written to a quarantine folder and read back."""
    rejected = _once(routed_records(spark, tables, distinct=False).filter(F.col("route") == "rejected")
                     .select(*REJECT_COLUMNS))
    target = quarantine or new_run_folder(spark, "quarantine")
    write_batch(rejected, target, batch_id=0, fmt="parquet")
    return read_committed(spark, target, rejected.schema)


def run_reject_summary(spark: SparkSession, tables: str) -> DataFrame:
    routed = routed_records(spark, tables, topics=None, distinct=False).select(*POSITION, "reason")
    return reject_summary(_once(routed))


def run_latest_entity(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.latest_entity(entity_stream_input(spark, tables))


def run_collect_children(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.collect_children(entity_stream_input(spark, tables))


def run_enrich_current(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.enrich_current(entity_stream_input(spark, tables))


def run_enrich_history(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.enrich_history(entity_stream_input(spark, tables), REEMIT_S, RETENTION_S)


def run_timeout_reemit(spark: SparkSession, tables: str, delay_s: float = REEMIT_S) -> DataFrame:
    return enrich.timeout_reemit(entity_stream_input(spark, tables), delay_s, RETENTION_S)


def run_enrich_without_reemit(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.enrich_without_reemit(entity_stream_input(spark, tables), RETENTION_S)


def latest_routed_time(spark: SparkSession, tables: str, window_s: float = RETENTION_S):
    """The greatest event_time of a user or address record.

    Messages are decoded only in a recent window that widens until it holds
    a routed record: the latest time of any record comes from the time column
    alone, so the whole input is never decoded for this.
    """
    newest = entity_records(spark, tables).agg(F.max("event_time")).first()[0]
    if newest is None:
        return None
    oldest = entity_records(spark, tables).agg(F.min("event_time")).first()[0]
    routed = entity_stream_input(spark, tables)
    window = window_s
    while True:
        since = newest - dt.timedelta(seconds=window)
        found = routed.filter(F.col("event_time") >= F.lit(since)).agg(F.max("event_time")).first()[0]
        if found is not None or since <= oldest:
            return found
        window *= 4


def run_state_retention(spark: SparkSession, tables: str, as_of: str | None = None) -> DataFrame:
    instant = as_of if as_of is not None else latest_routed_time(spark, tables)
    return enrich.state_as_of(entity_stream_input(spark, tables), instant, RETENTION_S)


def run_debounce_latest(spark: SparkSession, tables: str, gap_s: float = QUIET_S) -> DataFrame:
    routed = entity_stream_input(spark, tables)
    return debounce.debounce_latest(routed, "user_id", gap_s=gap_s).select(*DEBOUNCED_COLUMNS)


def run_user_update_bursts(spark: SparkSession, tables: str, gap_s: float = QUIET_S) -> DataFrame:
    return debounce.burst_profile(entity_stream_input(spark, tables), "user_id", gap_s=gap_s)


def run_users_without_addresses(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.users_without_addresses(entity_stream_input(spark, tables)).select("user_id", "email", "name")


def run_orphan_addresses(spark: SparkSession, tables: str) -> DataFrame:
    routed = entity_stream_input(spark, tables).select(*POSITION, "user_id", "route", "address_id", "event_time")
    return monitoring.orphan_addresses(_once(routed))


def run_top_users_by_addresses(spark: SparkSession, tables: str) -> DataFrame:
    routed = entity_stream_input(spark, tables).select(*POSITION, "user_id", "route", "address_id")
    return monitoring.top_users_by_addresses(_once(routed))


def run_enrichment_volume_by_user(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.enrichment_volume_by_user(enrich.enrichment_sizes(entity_stream_input(spark, tables), REEMIT_S, RETENTION_S))


def run_hot_key_enrichment_volume(spark: SparkSession, tables: str) -> DataFrame:
    """The enrichment's output per user and hour, ranked within the hour."""
    return enrich.enrichment_volume_by_hour(enrich.enrichment_sizes(entity_stream_input(spark, tables), REEMIT_S, RETENTION_S))


def run_address_count_percentiles(spark: SparkSession, tables: str) -> DataFrame:
    return enrich.address_count_percentiles(enrich.enrichment_sizes(entity_stream_input(spark, tables), REEMIT_S, RETENTION_S))


def run_hot_user_keys(spark: SparkSession, tables: str, threshold: float = 0.01) -> DataFrame:
    return monitoring.hot_keys(_once(entity_stream_input(spark, tables).select(*POSITION, "user_id")), threshold)


def run_approx_distinct_users_daily(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.approx_distinct_daily(entity_stream_input(spark, tables))


def run_topic_traffic_hourly(spark: SparkSession, tables: str) -> DataFrame:
    routed = routed_records(spark, tables, topics=None, distinct=False).select(
        *POSITION, "event_time", "user_id", "route")
    return monitoring.topic_traffic_hourly(_once(routed))


def run_redelivered_messages(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.redelivered_messages(entity_records(spark, tables, topics=None, distinct=False))


def run_late_rows_behind_watermark(spark: SparkSession, tables: str, delay_s: float = 600) -> DataFrame:
    return monitoring.late_rows(entity_records(spark, tables, topics=None, distinct=False), delay_s)


LANDED_TABLES = ("topic_records", "order_records", "change_feed")


def landed_records(spark: SparkSession, tables: str, names: Sequence[str] = LANDED_TABLES) -> DataFrame:
    """All landed topic tables as one feed of raw records (positions may repeat)."""
    from ..sources.topics import read_landed
    parts = [read_landed(spark, table_path(tables, n)) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_partition_offset_ranges(spark: SparkSession, tables: str) -> DataFrame:
    return monitoring.partition_offset_ranges(landed_records(spark, tables))


def report_gaps(spark: SparkSession, tables: str, names: Sequence[str] = LANDED_TABLES) -> list:
    """Topic partitions of the landed tables that miss offsets, printed before a job runs."""
    ranges = monitoring.partition_offset_ranges(landed_records(spark, tables, names))
    gaps = monitoring.partitions_with_gaps(ranges).collect()
    for r in gaps:
        print(f"landed data incomplete: {r.topic}[{r.partition}] misses {r.gaps} of offsets "
              f"{r.min_offset}..{r.max_offset}")
    return gaps
