"""Versions of each user's settled profile: a new one only when its content changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..schemas import POSITION
from .debounce import SECOND_US, with_burst_end

SLOT = ("user_id", "is_user", "address_id")


def profile_versions(routed: DataFrame, quiet_s: float = 60) -> DataFrame:
    """``(user_id, version, changed_at, email, name, addresses)`` for every settled profile that differs from the one before.

    A profile settles when its user has been quiet for ``quiet_s``.  It holds
    the latest user record's email and name and, by address id, the latest
    street and city; nothing expires.  There is none before the first user
    record.

    Each part of a profile (the user's own fields, or one address) is followed
    by itself, so a user with very many addresses is dealt over tasks.  A part's
    value is then copied to the versions that it was valid in, which costs as
    much as the result is long.  A user settles at most once per quiet period,
    which bounds the rows that are numbered in one window.
    """
    is_user = F.col("route") == "user"
    part = F.when(is_user, F.struct(F.col("entity.email").alias("a"), F.col("entity.name").alias("b"))).otherwise(
        F.struct(F.col("entity.street").alias("a"), F.col("entity.city").alias("b")))
    parts = routed.select("user_id", is_user.alias("is_user"), F.when(~is_user, F.col("entity.address_id")).alias("address_id"),
                          part.alias("part"), "event_time", *POSITION)
    settled = (with_burst_end(parts, "user_id", gap_s=quiet_s).groupBy(*SLOT, "burst_end")
               .agg(F.max_by("part", F.struct("event_time", *POSITION)).alias("part")))
    before = F.lag("part").over(Window.partitionBy(*SLOT).orderBy("burst_end"))
    changed = settled.withColumn("_before", before).filter(~F.col("part").eqNullSafe(F.col("_before"))).drop("_before")

    # What was known before the first user record belongs to the first version.
    first = changed.filter("is_user").groupBy("user_id").agg(F.min("burst_end").alias("first_end"))
    changed = (changed.join(first, "user_id").groupBy(*SLOT, F.greatest("burst_end", "first_end").alias("end"))
               .agg(F.max_by("part", "burst_end").alias("part")))
    of_user = Window.partitionBy("user_id")
    versions = changed.select("user_id", "end").distinct().select(
        "user_id", "end", F.row_number().over(of_user.orderBy("end")).alias("version"), F.count(F.lit(1)).over(of_user).alias("last"))
    following = F.lead("version").over(Window.partitionBy(*SLOT).orderBy("version"))
    spans = changed.join(versions, ["user_id", "end"]).withColumn("until", F.coalesce(following - 1, F.col("last")).cast("int"))
    # The version's own end is that of the parts that changed in it, the latest of all.
    valid = spans.select("user_id", "is_user", "address_id", "part", "end", F.explode(F.sequence("version", "until")).alias("version"))
    address = F.struct("address_id", F.col("part.a").alias("street"), F.col("part.b").alias("city"))
    return (valid.groupBy("user_id", "version")
            .agg(F.max("end").alias("end"), F.max(F.when(F.col("is_user"), F.col("part"))).alias("own"),
                 F.array_sort(F.collect_list(F.when(~F.col("is_user"), address))).alias("addresses"))
            .select("user_id", "version", F.timestamp_micros(F.col("end") + int(quiet_s * SECOND_US)).alias("changed_at"),
                    F.col("own.a").alias("email"), F.col("own.b").alias("name"), "addresses"))
