"""Mending landed records: repairing rejected messages, and erasing the records of deleted users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import CHANGE_EVENT_SCHEMA, ENTITY_FIELDS
from .records import decode_messages
from .routing import ADDRESS, USER, route_entities


def _fields(decoded: DataFrame, name: str) -> DataFrame:
    """The decoded fields as one struct ``name``, with only the columns that decoding began with."""
    return decoded.withColumn(name, F.struct(*ENTITY_FIELDS)).drop(*ENTITY_FIELDS, "message", "is_object")


def repair_rejects(rejected: DataFrame) -> DataFrame:
    """Repair rejected records where they tell how themselves; adds the fields, ``repairs`` and the new ``route``.

    ``rejected`` has the landed columns and ``reason``, which stays as it was.
    In this order: text that is no JSON object is read by the text scan
    (``text_scan``); a type that differs from user or address in letter case
    or outer spaces becomes that word (``entity_type``); a missing user id is
    taken from the record's key (``user_id``).
    """
    both = _fields(decode_messages(_fields(decode_messages(rejected), "_strict"), "lenient"), "_scan")
    scanned = F.col("reason") == "not_json"
    read = both.select(*rejected.columns, *[
        F.when(scanned, F.nullif(F.col("_scan")[f], F.lit("null"))).otherwise(F.col("_strict")[f]).alias(f) for f in ENTITY_FIELDS])
    word = F.lower(F.trim("entity_type"))
    retyped = F.coalesce(word.isin(USER, ADDRESS) & (word != F.col("entity_type")), F.lit(False))
    keyed = F.col("user_id").isNull() & F.col("key").isNotNull()
    applied = F.array(F.when(scanned, "text_scan"), F.when(retyped, "entity_type"), F.when(keyed, "user_id"))
    repaired = read.withColumns({
        "repairs": F.array_compact(applied),
        "entity_type": F.when(retyped, word).otherwise(F.col("entity_type")),
        "user_id": F.coalesce("user_id", "key"),
        "is_object": F.lit(True)})
    routed = route_entities(repaired.withColumnRenamed("reason", "_reason"))
    return routed.drop("reason", "is_object").withColumnRenamed("_reason", "reason")


def address_owner() -> Column:
    """The user that a decoded address record belongs to: its user id, or else its key."""
    return F.coalesce("user_id", "key")


def changed_user(topic: str = "dbserver1.mydb.users", db: str = "mydb", table: str = "users") -> Column:
    """The id, as text, of the user that a change log record is about; null for records of other tables.

    A record without a value marks a deleted row, which its key names.
    """
    event = F.from_json("value", CHANGE_EVENT_SCHEMA)
    of_table = (event["source"]["db"] == db) & (event["source"]["table"] == table)
    return (F.when(F.col("value").isNull() & (F.col("topic") == topic), F.from_json("key", "id bigint")["id"])
            .when(of_table, F.coalesce(event["after"]["id"], event["before"]["id"]))).cast("string")


def without_users(records: DataFrame, owner: Column, gone: DataFrame) -> DataFrame:
    """``records`` but for those whose ``owner`` is in ``gone``, a table with the one column ``user_id``."""
    # Records about nobody are spread over the tasks; no user id begins with this sign.
    owned = records.withColumn("_owner", F.coalesce(owner, F.concat(F.lit("#"), "partition", F.lit("/"), "offset")))
    return owned.join(gone.select(F.col("user_id").alias("_owner")), "_owner", "left_anti").select(*records.columns)
