"""Which members the JSON messages of a topic really carry, and with which types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import parse_once, strict_parse
from ..schemas import POSITION

# What each type count adds up, by the type that Spark finds in a JSON value.
JSON_TYPES = {
    "strings": ["STRING"],
    "numbers": ["BIGINT", "DECIMAL", "DOUBLE"],
    "booleans": ["BOOLEAN"],
    "nulls": ["VOID"],
    "objects": ["OBJECT"],
    "arrays": ["ARRAY"],
}


def message_members(records: DataFrame) -> DataFrame:
    """Records whose value is a JSON object, with ``members``: the name and type of each top-level member.

    A member that an object repeats counts once, with its last value.
    """
    # An object inside a member may repeat names too; without this the whole text would be unreadable.
    records.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    _, is_object = strict_parse("value", ["entity_type"])
    values = F.map_entries(F.from_json("value", "map<string,variant>"))
    placed = F.transform(values, lambda e, i: F.struct(
        e["key"].alias("member"), i.alias("place"),
        F.regexp_extract(F.schema_of_variant(e["value"]), "^[A-Z]+", 0).alias("type")))
    objects = parse_once(records.filter(is_object), F.array_sort(placed), "_members")
    last = F.filter("_members", lambda e, i: ~e["member"].eqNullSafe(F.get("_members", i + 1)["member"]))
    return objects.withColumn("members", last).drop("_members")


def message_schema_profile(records: DataFrame) -> DataFrame:
    """Per topic and member: objects that have it, their types, their share of the topic's objects, first and last use.

    Positions may repeat in ``records``; each counts once.  Only names and types
    are shuffled, not the texts.
    """
    # Records are sorted by position here, so they carry one letter per type, not an entry per member.
    letters = F.create_map(*[F.lit(x) for i, types in enumerate(JSON_TYPES.values()) for t in types for x in (t, "abcdef"[i])])
    objects = message_members(records).select(
        *POSITION, "event_time", F.transform("members", lambda m: m["member"]).alias("names"),
        F.array_join(F.transform("members", lambda m: F.coalesce(letters[m["type"]], F.lit("-"))), "").alias("types"),
    ).dropDuplicates(list(POSITION))
    # One more entry, without a name, counts the objects themselves.
    whole = F.array(F.struct(F.lit(None).cast("string").alias("member"), F.lit(None).cast("string").alias("type")))
    members = F.transform("names", lambda n, i: F.struct(n.alias("member"), F.substring("types", i + 1, F.lit(1)).alias("type")))
    counts = (objects.select("topic", "event_time", F.inline(F.concat(whole, members)))
              .groupBy("topic", "member")
              .agg(F.count(F.lit(1)).alias("records"),
                   *[F.count_if(F.col("type") == "abcdef"[i]).alias(name) for i, name in enumerate(JSON_TYPES)],
                   F.min("event_time").alias("first_time"), F.max("event_time").alias("last_time")))
    totals = counts.filter(F.col("member").isNull()).select("topic", F.col("records").alias("total"))
    return counts.filter(F.col("member").isNotNull()).join(totals, "topic").select(
        "topic", "member", "records", *JSON_TYPES, (F.col("records") / F.col("total")).alias("share"), "first_time", "last_time")
