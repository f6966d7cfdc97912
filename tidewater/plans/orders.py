"""The order job over the landed ``input-orders`` topic (``order_records``).

Read the records, extract the six order fields, stamp a processing time,
validate the documented rules (``order_id`` required with at least three
characters, ``price`` required and not below zero), write valid orders as JSON
to the output sink and quarantine the rest with their errors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.json_fields import field_as_double, field_as_int
from ..operators.ordering import latest_as_of
from ..operators.validation import (ORDER_FIELDS, ORDER_RULES, data_validator, json_parser, rule_failures,
                                   timestamp_enricher)
from ..schemas import POSITION
from ..session import new_run_folder
from ..sinks.files import read_committed, write_batch
from ..sources.topics import distinct_positions, read_landed
from .common import entity_stream_input, table_path

ORDER_TOPICS = ("input-orders",)
ENRICHED_ORDER_COLUMNS = (*POSITION, *ORDER_FIELDS, "processed_time")
VALIDATED_COLUMNS = (*ENRICHED_ORDER_COLUMNS, "errors", "valid")
ERRORS_TYPE = T.ArrayType(T.StructType([T.StructField("field", T.StringType()),
                                        T.StructField("rule", T.StringType())]))


def order_records(spark: SparkSession, tables: str) -> DataFrame:
    """Order topic records, each position once."""
    return distinct_positions(read_landed(spark, table_path(tables, "order_records"), ORDER_TOPICS))


def parsed_orders(spark: SparkSession, tables: str, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    return json_parser(order_records(spark, tables), fields)


def validate_orders(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Extract, stamp (clock: the record's event_time) and validate order records; ``keep`` names more columns to return."""
    stamped = timestamp_enricher(json_parser(records), "processed_time", F.col("event_time"))
    return data_validator(stamped, ORDER_RULES).select(*VALIDATED_COLUMNS, *keep)


def run_json_parser(spark: SparkSession, tables: str, fields: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    return parsed_orders(spark, tables, fields).select(*POSITION, *fields, "message")


def run_timestamp_enricher(spark: SparkSession, tables: str) -> DataFrame:
    stamped = timestamp_enricher(parsed_orders(spark, tables), "processed_time", F.col("event_time"))
    return stamped.select(*ENRICHED_ORDER_COLUMNS)


def run_data_validator(spark: SparkSession, tables: str) -> DataFrame:
    return data_validator(parsed_orders(spark, tables), ORDER_RULES).select(*POSITION, "order_id", "price",
                                                                            "errors", "valid")


def run_field_as_number(spark: SparkSession, tables: str) -> DataFrame:
    parsed = parsed_orders(spark, tables)
    return parsed.select(*POSITION, "quantity", field_as_int("quantity").alias("quantity_int"),
                         "price", field_as_double("price").alias("price_double"))


def run_order_rule_failures(spark: SparkSession, tables: str) -> DataFrame:
    return rule_failures(data_validator(parsed_orders(spark, tables), ORDER_RULES))


def valid_order_json(validated: DataFrame) -> DataFrame:
    """Valid orders as sink records: position, and the six fields with processed_time as JSON."""
    body = F.to_json(F.struct(*[F.col(c) for c in (*ORDER_FIELDS, "processed_time")]), {"ignoreNullFields": "false"})
    return validated.filter(F.col("valid")).select(*POSITION, body.alias("value"))


def write_validated(validated: DataFrame, sink: str, quarantine: str, batch_id: int) -> None:
    """Valid rows to the JSON sink, the others with their errors to the quarantine."""
    validated = validated.persist()
    try:
        write_batch(valid_order_json(validated), sink, batch_id, fmt="json")
        write_batch(validated.filter(~F.col("valid")), quarantine, batch_id, fmt="parquet")
    finally:
        validated.unpersist()


POSITION_SCHEMA = "topic string, partition int, offset bigint"
SINK_SCHEMA = f"{POSITION_SCHEMA}, value string"
QUARANTINE_SCHEMA = (f"{POSITION_SCHEMA}, "
                     + ", ".join(f"{c} string" for c in (*ORDER_FIELDS, "processed_time"))
                     + ", errors array<struct<field:string,rule:string>>, valid boolean")


def read_validated(spark: SparkSession, sink: str, quarantine: str) -> DataFrame:
    """Both outputs read back as validated rows: the sink's JSON decoded, the quarantine as stored."""
    body = T.StructType([T.StructField(c, T.StringType()) for c in (*ORDER_FIELDS, "processed_time")])
    valid = (read_committed(spark, sink, SINK_SCHEMA, fmt="json")
             .select(*POSITION, F.from_json("value", body).alias("b"))
             .select(*POSITION, *[F.col("b")[c].alias(c) for c in (*ORDER_FIELDS, "processed_time")],
                     F.array().cast(ERRORS_TYPE).alias("errors"), F.lit(True).alias("valid")))
    return valid.unionByName(read_committed(spark, quarantine, QUARANTINE_SCHEMA))


def run_order_validation_job(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Run the order job as one batch and return both outputs read back."""
    base = output or new_run_folder(spark, "orders")
    sink, quarantine = f"{base}/valid-orders", f"{base}/quarantine"
    write_validated(validate_orders(order_records(spark, tables)), sink, quarantine, batch_id=0)
    return read_validated(spark, sink, quarantine)


def run_order_customer_enrichment_job(spark: SparkSession, tables: str) -> DataFrame:
    """Every valid order with its customer's profile and address as known when the order was sent.

    Customer ``C17`` is user ``17``.  A later record never changes an order's row.
    """
    orders = (validate_orders(order_records(spark, tables), keep=("event_time",)).filter(F.col("valid"))
              .select(*POSITION, *ORDER_FIELDS, F.col("event_time").alias("order_time"), F.unix_micros("event_time").alias("t")))
    is_user = F.col("route") == "user"
    known = entity_stream_input(spark, tables).select(
        F.concat(F.lit("C"), F.col("user_id")).alias("customer_id"), F.unix_micros("event_time").alias("t"), *POSITION,
        F.when(is_user, F.struct("email", "name")).alias("user"),
        F.when(~is_user, F.struct("address_id", "street", "city")).alias("address"))
    out = latest_as_of(orders, known, "customer_id", ["user", "address"], POSITION)
    return out.select(*POSITION, *ORDER_FIELDS, "order_time", F.col("user").isNotNull().alias("customer_known"), "user.*", "address.*")


def run_file_sink(spark: SparkSession, tables: str, fmt: str = "parquet", path: str | None = None) -> DataFrame:
    """Write the valid orders to a new folder in ``fmt`` and read them back."""
    target = path or new_run_folder(spark, f"orders-{fmt}")
    rows = validate_orders(order_records(spark, tables)).filter(F.col("valid")).select(*ENRICHED_ORDER_COLUMNS)
    write_batch(rows, target, 0, fmt=fmt)
    return read_committed(spark, target, rows.schema, fmt=fmt)
