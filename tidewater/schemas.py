"""Declared schemas of the inputs and outputs.  Nothing is ever inferred."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight message fields that the enrichment service reads from every
# user or address message, in the order the service lists them.
ENTITY_FIELDS = ("entity_type", "user_id", "address_id", "email", "name", "street", "city", "timestamp")

# One landed record of a topic: the transport columns plus the message text.
RAW_RECORD_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
])

POSITION = ("topic", "partition", "offset")

ENTITY_STRUCT = T.StructType([T.StructField(f, T.StringType()) for f in ENTITY_FIELDS])

# Row image of the users table in change events and table exports.
USER_ROW = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("email", T.StringType()),
])

USER_TABLE_SCHEMA = USER_ROW

# Source block of a change event (the public Debezium MySQL layout).
CHANGE_SOURCE = T.StructType([
    T.StructField("version", T.StringType()),
    T.StructField("connector", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("ts_ms", T.LongType()),
    T.StructField("snapshot", T.StringType()),
    T.StructField("db", T.StringType()),
    T.StructField("sequence", T.StringType()),
    T.StructField("table", T.StringType()),
    T.StructField("server_id", T.LongType()),
    T.StructField("gtid", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("row", T.IntegerType()),
    T.StructField("thread", T.LongType()),
    T.StructField("query", T.StringType()),
])

CHANGE_TRANSACTION = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("total_order", T.LongType()),
    T.StructField("data_collection_order", T.LongType()),
])


def change_event_schema(row_image: T.StructType = USER_ROW) -> T.StructType:
    """Envelope of one change event whose row images have ``row_image``'s shape."""
    return T.StructType([
        T.StructField("before", row_image),
        T.StructField("after", row_image),
        T.StructField("source", CHANGE_SOURCE),
        T.StructField("op", T.StringType()),
        T.StructField("ts_ms", T.LongType()),
        T.StructField("transaction", CHANGE_TRANSACTION),
    ])


CHANGE_EVENT_SCHEMA = change_event_schema()
