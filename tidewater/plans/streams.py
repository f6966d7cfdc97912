"""The streaming jobs run over landed topic data until it is consumed.

Each function starts its stream over the landed table with the
``availableNow`` trigger, waits for it, releases what event time still holds
back (end of input), and returns the job's output read back from its sinks.
A new run folder under the shared folder holds checkpoints, state and outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators.enrich import ENRICHED_COLUMNS, enriched_schema
from ..schemas import ENTITY_FIELDS, POSITION
from ..session import new_run_folder
from ..sinks.files import read_committed
from ..sinks.topics import read_folder_topic
from ..sources.topics import ENTITY_TOPICS
from ..streaming import changes as SC
from ..streaming import entities as SE
from ..streaming.common import landed_stream, run_until_done
from ..streaming.settled import SettledStream
from . import changes as PC
from . import orders as PO
from .common import table_path
from .jobs import decode_enriched

DEBOUNCED_COLUMNS = (*POSITION, *ENTITY_FIELDS, "event_time", "emitted_at")


def run_decode_route_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    base = folder or new_run_folder(spark, "decode-route-stream")
    raw = landed_stream(spark, table_path(tables, "topic_records"), ENTITY_TOPICS)
    run_until_done(SE.start_decode_route(raw, f"{base}/routed", f"{base}/quarantine", f"{base}/checkpoint"))
    return SE.read_decode_route(spark, f"{base}/routed", f"{base}/quarantine")


def _run_settled(stream: SettledStream, records: DataFrame) -> None:
    run_until_done(stream.start(records))
    stream.finish()


def run_debounce_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Debounce the routed records as a stream over the landed table."""
    base = folder or new_run_folder(spark, "debounce-stream")
    raw = landed_stream(spark, table_path(tables, "topic_records"), ENTITY_TOPICS)
    _run_settled(SE.debounce_stream(spark, base), SE.routed_stream(raw))
    return read_committed(spark, f"{base}/debounced", SE.DEBOUNCED_SCHEMA).select(*DEBOUNCED_COLUMNS)


def run_topic_traffic_hourly_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Hourly traffic per topic computed by a stream with a 24-hour watermark."""
    base = folder or new_run_folder(spark, "traffic-stream")
    _run_settled(SE.traffic_stream(spark, base), SE.counted_stream(landed_stream(spark, table_path(tables, "topic_records"))))
    return read_committed(spark, f"{base}/hourly", SE.TRAFFIC_SCHEMA)


def run_user_address_enrichment_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """The shipped enrichment job as a stream, read back from its topic."""
    base = folder or new_run_folder(spark, "enrichment-stream")
    raw = landed_stream(spark, table_path(tables, "topic_records"), ENTITY_TOPICS)
    _run_settled(SE.enrichment_stream(spark, base), SE.routed_stream(raw))
    return decode_enriched(read_folder_topic(spark, f"{base}/enriched-users")).select(*ENRICHED_COLUMNS, "emitted_at")


def run_enrich_history_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    """Every enrichment row from a stream: the landed records, then the backlog that arrived after them.

    Records of the backlog that are more than a day behind take no part.
    """
    base = folder or new_run_folder(spark, "history-stream")
    stream = SE.enrichment_stream(spark, base, quiet_s=None)
    # The second run takes up the first one's checkpoint, in which the first table's files are known.
    for name in ("topic_records", "{topic,late}_records"):
        run_until_done(stream.start(SE.routed_stream(landed_stream(spark, table_path(tables, name), ENTITY_TOPICS))))
    stream.finish()
    return read_committed(spark, f"{base}/history", enriched_schema()).select(*ENRICHED_COLUMNS)


def run_enrich_current_upsert_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    table = SE.CurrentStateTable(spark, folder or new_run_folder(spark, "current-users"))
    run_until_done(table.start(landed_stream(spark, table_path(tables, "topic_records"), ENTITY_TOPICS)))
    return table.read()


def run_change_relay_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    base = folder or new_run_folder(spark, "change-relay-stream")
    raw = landed_stream(spark, table_path(tables, "change_feed"))
    run_until_done(SC.start_change_relay(raw, f"{base}/user-changes", f"{base}/checkpoint"))
    schema = ("id bigint, op string, before struct<id:bigint,name:string,email:string>, "
              "after struct<id:bigint,name:string,email:string>, key string, value string, "
              "file string, pos bigint, row int")
    return read_committed(spark, f"{base}/user-changes", schema).select(*SC.RELAY_COLUMNS[:6])


def run_changelog_merge_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    base = folder or new_run_folder(spark, "users-merge-stream")
    table = PC.users_table(spark, f"{base}/users")
    raw = landed_stream(spark, table_path(tables, "change_feed"))
    run_until_done(SC.start_changelog_merge(raw, table, f"{base}/checkpoint", PC.merge_change_log))
    return table.read()


def run_order_validation_stream(spark: SparkSession, tables: str, folder: str | None = None) -> DataFrame:
    base = folder or new_run_folder(spark, "orders-stream")
    sink, quarantine = f"{base}/valid-orders", f"{base}/quarantine"
    raw = landed_stream(spark, table_path(tables, "order_records"), PO.ORDER_TOPICS)
    run_until_done(SC.start_order_validation(raw, PO.validate_orders, PO.write_validated, sink, quarantine,
                                             f"{base}/checkpoint"))
    return PO.read_validated(spark, sink, quarantine)
