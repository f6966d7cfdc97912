"""Jobs that keep landed and published data right.

They replay repaired rejects, erase deleted users, publish only profiles that
changed, and tell what messages carry and when updates were published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.enrich import update_deliveries
from ..operators.members import message_schema_profile
from ..operators.profiles import profile_versions
from ..operators.records import decode_messages
from ..operators.repair import address_owner, changed_user, repair_rejects, without_users
from ..schemas import ENTITY_FIELDS, POSITION, RAW_RECORD_SCHEMA
from ..session import new_run_folder
from ..sinks.files import committed_batches, read_committed, write_batch
from ..sinks.topics import publish_folder, read_folder_topic
from ..sources.topics import distinct_positions, read_landed
from .changes import log_order, users_events
from .common import entity_stream_input, table_path
from .entities import landed_records, run_route_rejects

PROFILE = ("user_id string, version int, changed_at timestamp, email string, name string, "
           "addresses array<struct<address_id:string,street:string,city:string>>")
EXACT_TIMES = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def run_message_schema_profile(spark: SparkSession, tables: str) -> DataFrame:
    """The JSON members of all messages, to choose a job's fields and to notice producers that changed."""
    return message_schema_profile(landed_records(spark, tables, ["topic_records", "order_records", "address_records"]))


def run_update_delivery_audit_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every user and address record with the first published enrichment row that carries it."""
    return update_deliveries(entity_stream_input(spark, tables))


def run_reject_replay_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Repair quarantined records and replay them as valid messages.

    The folder ``replayed`` holds landed records that the enrichment reads like
    any others; what cannot be repaired is in ``quarantine`` with its reason.
    Both are written once, however often the job is run on one ``output``.
    """
    base = output or new_run_folder(spark, "reject-replay")
    records = repair_rejects(run_route_rejects(spark, tables, f"{base}/rejected"))
    still = F.col("route") == "rejected"
    write_batch(records.filter(still).select(*RAW_RECORD_SCHEMA.fieldNames(), "reason"), f"{base}/quarantine", 0)
    replayed = records.filter(~still).select(*POSITION, "key", F.to_json(F.struct(*ENTITY_FIELDS)).alias("value"),
                                             "route", *ENTITY_FIELDS, "repairs", "event_time")
    write_batch(replayed, f"{base}/replayed", 0)
    return read_committed(spark, f"{base}/replayed", replayed.schema).drop("key", "value")


def run_deleted_user_erasure_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Write the address records and the change log anew without users who were deleted from the database.

    ``output``, a new folder, then holds both as tables that every job here can
    read, and in ``erased_users`` the ids.  A user inserted again stays.
    """
    base = output or new_run_folder(spark, "erasure")
    last = users_events(spark, tables).groupBy("id").agg(F.max_by("op", log_order()).alias("op"))
    last.filter("op = 'd'").select(F.col("id").cast("string").alias("user_id")).write.parquet(table_path(base, "erased_users"))
    gone = spark.read.schema("user_id string").parquet(table_path(base, "erased_users"))
    addresses, log = (distinct_positions(read_landed(spark, table_path(tables, t))) for t in ("address_records", "change_feed"))
    columns = RAW_RECORD_SCHEMA.fieldNames()
    without_users(decode_messages(addresses), address_owner(), gone).select(*columns).write.parquet(table_path(base, "address_records"))
    without_users(log, changed_user(), gone).select(*columns).write.parquet(table_path(base, "change_feed"))
    return landed_records(spark, base, ["address_records", "change_feed"])


def run_profile_change_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Publish each settled profile whose content changed to ``enriched-users``; rejected records go to a quarantine.

    Run again on one ``output``, the job publishes only versions that are not there yet.
    """
    base = output or new_run_folder(spark, "profile-changes")
    topic = f"{base}/enriched-users"
    run_route_rejects(spark, tables, f"{base}/quarantine")

    def published() -> DataFrame:
        return read_folder_topic(spark, topic).select(F.from_json("value", PROFILE, EXACT_TIMES).alias("r")).select("r.*")

    versions = profile_versions(entity_stream_input(spark, tables))
    new = versions.join(published().select("user_id", "version"), ["user_id", "version"], "left_anti")
    value = F.to_json(F.struct(*versions.columns), {**EXACT_TIMES, "ignoreNullFields": "false"})
    publish_folder(new.select("user_id", value.alias("value")), topic, "enriched-users", "user_id",
                   batch_id=len(committed_batches(spark, topic)))
    return published()
