"""A key holding a third of all records is spread over many partitions of the enrichment.

The records are made up for the test: one hot user id with a user or address record
every few minutes for two weeks, among many ordinary keys.
"""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators import enrich
from tidewater.schemas import ENTITY_STRUCT

T0 = dt.datetime(2026, 3, 2)
SCHEMA = (f"user_id string, route string, entity {ENTITY_STRUCT.simpleString()}, event_time timestamp, "
          "topic string, partition int, offset bigint")


def _records(spark):
    rows, offset = [], 0
    for i in range(4000):
        offset += 1
        route = "user" if i % 3 == 0 else "address"
        rows.append(("hot", route, (route, "hot", f"a{i % 7}", None, f"n{i}", None, None, None),
                     T0 + dt.timedelta(minutes=5 * i), "t", 0, offset))
    for k in range(8000):
        offset += 1
        rows.append((f"k{k}", "user", ("user", f"k{k}", None, None, "x", None, None, None),
                     T0 + dt.timedelta(minutes=(k * 7) % 20000), "t", 1, offset))
    return spark.createDataFrame(rows, SCHEMA)


def test_hot_key_is_split_by_time(spark):
    live, _ = enrich._live_triggers(_records(spark), 30, 3600, True, None)
    groups = live.groupBy("user_id", "bucket").count()
    hot = groups.filter(F.col("user_id") == "hot")
    total = live.count()
    assert hot.count() > 300
    assert groups.agg(F.max("count")).first()[0] < 0.01 * total
