"""Loading the landed tables that the jobs read."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ..operators.records import decode_messages
from ..operators.routing import route_entities, routed_entities
from ..sources.topics import ENTITY_TOPICS, distinct_positions, read_landed


def table_path(tables: str, name: str) -> str:
    """Path of the landed table ``name`` in the folder ``tables``."""
    return f"{tables.rstrip('/')}/{name}.parquet"


def entity_records(spark: SparkSession, tables: str, topics: Iterable[str] | None = ENTITY_TOPICS,
                   distinct: bool = False) -> DataFrame:
    """Raw records of the entity topics; with ``distinct`` each position once."""
    raw = read_landed(spark, table_path(tables, "topic_records"), topics)
    return distinct_positions(raw) if distinct else raw


def decoded_records(spark: SparkSession, tables: str, mode: str = "json", distinct: bool = False,
                    topics: Iterable[str] | None = ENTITY_TOPICS) -> DataFrame:
    """Decoded entity records, with ``is_object``."""
    return decode_messages(entity_records(spark, tables, topics, distinct), mode, keep_flag=True)


def routed_records(spark: SparkSession, tables: str, mode: str = "json", distinct: bool = False,
                   topics: Iterable[str] | None = ENTITY_TOPICS) -> DataFrame:
    """Every record with ``route`` and ``reason``."""
    return route_entities(decoded_records(spark, tables, mode, distinct, topics))


def entity_stream_input(spark: SparkSession, tables: str, mode: str = "json",
                        distinct: bool = False) -> DataFrame:
    """Users and addresses only, with the ``entity`` struct.

    By default landed copies are not removed here: the enrichment and
    debounce operators remove them inside their own keyed shuffle, which
    saves a full shuffle of the raw records.
    """
    return routed_entities(decoded_records(spark, tables, mode, distinct))
