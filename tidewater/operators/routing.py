"""Entity type resolution and routing of decoded records.

A record is a user or an address by its explicit ``entity_type`` (compared
exactly), or, when that is missing, by the fields it carries.  Everything else
is rejected with a reason instead of being dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..schemas import ENTITY_FIELDS

USER, ADDRESS, REJECTED = "user", "address", "rejected"


def resolved_type() -> Column:
    """Explicit type when given, else ``user`` (email or name), else ``address`` (street or address_id)."""
    inferred = (F.when(F.col("email").isNotNull() | F.col("name").isNotNull(), F.lit(USER))
                .when(F.col("street").isNotNull() | F.col("address_id").isNotNull(), F.lit(ADDRESS)))
    return F.coalesce(F.col("entity_type"), inferred)


def infer_entity_type(decoded: DataFrame) -> DataFrame:
    """Add ``resolved_type``; ``entity_type`` itself is left as it was."""
    return decoded.withColumn("resolved_type", resolved_type())


def route_entities(decoded: DataFrame) -> DataFrame:
    """Add ``route`` (user, address or rejected) and ``reason`` for rejects.

    ``decoded`` must carry ``is_object`` (``decode_messages(..., keep_flag=True)``).
    Reasons, tested in order: ``not_json``, ``unknown_type``, ``no_user_id``.
    """
    rt = resolved_type()
    reason = (F.when(~F.col("is_object"), F.lit("not_json"))
              .when(rt.isNull() | ~rt.isin(USER, ADDRESS), F.lit("unknown_type"))
              .when(F.col("user_id").isNull(), F.lit("no_user_id")))
    return (decoded.withColumn("reason", reason)
            .withColumn("route", F.when(F.col("reason").isNull(), rt).otherwise(F.lit(REJECTED))))


def routed_entities(decoded: DataFrame) -> DataFrame:
    """Only the users and addresses, with ``route`` and the entity struct ``entity``."""
    return (route_entities(decoded).filter(F.col("route") != REJECTED)
            .withColumn("entity", F.struct(*[F.col(f) for f in ENTITY_FIELDS])))


def rejects(decoded: DataFrame) -> DataFrame:
    """Only the rejected records, with their reason."""
    return route_entities(decoded).filter(F.col("route") == REJECTED)


def reject_summary(routed: DataFrame) -> DataFrame:
    """Rejected records per topic and reason, with their share of the topic's records.

    ``routed`` holds every record of every topic once, with ``route`` and ``reason``.
    One aggregation pass: a per-topic total over a tiny grouped result.
    """
    counts = routed.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("topic").agg(F.sum("n").alias("total"))
    return (counts.filter(F.col("reason").isNotNull())
            .join(totals, "topic")
            .select("topic", "reason", F.col("n").alias("rejected"),
                    (F.col("n") / F.col("total")).alias("share")))
