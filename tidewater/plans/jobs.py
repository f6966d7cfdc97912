"""Declared jobs: one source, a chain of steps and a list of sinks.

A declaration is a plain dict (for example loaded from YAML)::

    {"pipeline": {"name": ..., "parallelism": 2, "checkpointing": {"enabled": True, "interval": 5000}},
     "source": {"type": "kafka", "config": {"kafka": {"bootstrap_servers": ..., "topics": [...]}}},
     "processors": [{"type": "user_address_enrichment", "enabled": True, "config": {...}}, ...],
     "sinks": [{"type": "kafka", "enabled": True, "config": {"topic": "enriched-users", ...}}]}

Source options sit under the source type's name; step and sink options are
flat.  A step or sink runs only when ``enabled`` is true.  No steps means the
source passes through; no sinks at all means the console.  Unknown types and
unreadable options are errors raised before any data is read.

User-written parts are given as the ``type`` itself:

* a source ``(SparkSession, options) -> DataFrame``; for a stream it returns a
  streaming DataFrame of flat columns,
* a step ``(DataFrame, **options) -> DataFrame``,
* a sink ``(DataFrame, batch_id, **options)``, which writes a batch once
  however often it is called with its number; the batch ``sinks.files.TAIL``
  is replaced each time.

Any data source known to Spark, a registered Python one included, can be used
as the type ``spark`` with its ``format`` and options.
"""

from __future__ import annotations

import copy
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import debounce, enrich
from ..operators.encoding import encode_json
from ..operators.records import decode_messages, stamp_provenance
from ..operators.routing import route_entities
from ..operators.validation import ORDER_FIELDS, Rule, data_validator, json_parser, timestamp_enricher
from ..schemas import ENTITY_FIELDS, ENTITY_STRUCT, POSITION
from ..sinks.fanout import enabled, fan_out, print_rows
from ..sinks.files import write_batch
from ..sinks.topics import publish_folder, publish_kafka
from ..sources.topics import distinct_positions, kafka_records, read_landed

Step = Callable[..., DataFrame]

INTERNAL_COLUMNS = ("is_object", "route", "reason", "entity", "raw_message", "arrival_time", "message",
                    "trigger_time", "trigger_kind", "trigger_topic", "trigger_partition", "trigger_offset")


def _int_option(config: Mapping, name: str, default: int) -> int:
    value = config.get(name, default)
    try:
        return int(value)
    except (TypeError, ValueError) as err:
        raise ValueError(f"option {name!r} must be an integer, got {value!r}") from err


def _bool_option(config: Mapping, name: str, default: bool) -> bool:
    value = config.get(name, default)
    if isinstance(value, bool):
        return value
    if str(value).lower() in ("true", "false"):
        return str(value).lower() == "true"
    raise ValueError(f"option {name!r} must be true or false, got {value!r}")


# ---- steps ---------------------------------------------------------------------------------------------------

def user_address_enrichment(df: DataFrame, timeout_seconds: int = 30, state_retention_minutes: int = 60,
                            enable_partial_enrichment: bool = True, bucket_seconds: int | None = None) -> DataFrame:
    """Attach addresses to users (``enrich.enrich_history``); rejected records are left out."""
    routed = df if "route" in df.columns else route_entities(df)
    entities = (routed.filter(F.col("route").isin("user", "address"))
                .withColumn("entity", F.struct(*[F.col(f) for f in ENTITY_FIELDS])))
    return enrich.enrich_history(entities, delay_s=int(timeout_seconds), retention_s=int(state_retention_minutes) * 60,
                                 reemit=bool(enable_partial_enrichment), bucket_s=bucket_seconds, keep_trigger=True)


def latest_after_quiet(df: DataFrame, timeout_minutes: float = 5, key: str = "user_id",
                       bucket_seconds: int = 3600, time_column: str | None = None,
                       order_columns: Sequence[str] = POSITION) -> DataFrame:
    """Debounce per key: each burst's last row once the key is quiet for ``timeout_minutes``.

    Enrichment rows are ordered by their trigger, other records by
    ``(time_column, *order_columns)``; the time is ``event_time`` by default.
    """
    time_col, order = time_column or "event_time", tuple(order_columns)
    if time_column is None and "trigger_time" in df.columns:
        time_col, order = "trigger_time", ("trigger_kind", "trigger_topic", "trigger_partition", "trigger_offset")
    return debounce.debounce_latest(df, key, time_col, order, gap_s=float(timeout_minutes) * 60,
                                    bucket_s=bucket_seconds)


def enrichment_then_debounce(df: DataFrame, timeout_seconds: int = 30, state_retention_minutes: int = 60,
                             enable_partial_enrichment: bool = True, timeout_minutes: float = 5,
                             bucket_seconds: int | None = None) -> DataFrame:
    """``user_address_enrichment`` followed by ``latest_after_quiet`` on user_id, in one keyed pass."""
    routed = df if "route" in df.columns else route_entities(df)
    entities = (routed.filter(F.col("route").isin("user", "address"))
                .withColumn("entity", F.struct(*[F.col(f) for f in ENTITY_FIELDS])))
    return enrich.enrich_debounced(entities, delay_s=int(timeout_seconds),
                                   retention_s=int(state_retention_minutes) * 60,
                                   quiet_s=float(timeout_minutes) * 60, reemit=bool(enable_partial_enrichment),
                                   bucket_s=bucket_seconds, keep_trigger=True)


def json_parser_step(df: DataFrame, fields_to_extract: Sequence[str] = ORDER_FIELDS) -> DataFrame:
    """Extract the listed JSON fields of ``value`` as text."""
    return json_parser(df.drop(*[f for f in fields_to_extract if f in df.columns], "message"), fields_to_extract)


def timestamp_enricher_step(df: DataFrame, timestamp_field: str = "processed_time",
                            format: str = "ISO_LOCAL_DATE_TIME", clock: str | None = None) -> DataFrame:
    """Add a processing time as an ISO local date-time; ``clock`` names a time column (default: now)."""
    if format != "ISO_LOCAL_DATE_TIME":
        raise ValueError(f"unsupported timestamp format {format!r}")
    return timestamp_enricher(df, timestamp_field, F.col(clock) if clock else None)


def data_validator_step(df: DataFrame, rules: Sequence[Mapping] = (), drop_invalid: bool = False) -> DataFrame:
    """Add ``errors`` and ``valid`` from per-field rules; with ``drop_invalid`` only valid rows go on."""
    checked = data_validator(df, [Rule.of(r) for r in rules])
    return checked.filter("valid") if drop_invalid else checked


STEPS: dict[str, Step] = {
    "user_address_enrichment": user_address_enrichment,
    "deduplication-processor": latest_after_quiet,
    "json_parser": json_parser_step,
    "timestamp_enricher": timestamp_enricher_step,
    "data_validator": data_validator_step,
}


def _resolve_step(spec: Mapping, registry: Mapping[str, Step]) -> Step:
    kind = spec.get("type")
    if callable(kind):
        return kind
    if kind in registry:
        return registry[kind]
    raise ValueError(f"unknown step type {kind!r}")


def _fused(chosen: list[tuple[Step, dict]]) -> list[tuple[Step, dict]]:
    """Enrichment directly followed by a user_id debounce runs as one keyed pass."""
    out: list[tuple[Step, dict]] = []
    for step, options in chosen:
        if (step is latest_after_quiet and out and out[-1][0] is user_address_enrichment
                and options.get("key", "user_id") == "user_id"
                and options.get("bucket_seconds", 3600) == 3600 and "time_column" not in options):
            enrichment_options = out.pop()[1]
            out.append((enrichment_then_debounce,
                        {**enrichment_options, "timeout_minutes": options.get("timeout_minutes", 5)}))
        else:
            out.append((step, options))
    return out


def transform_chain(df: DataFrame, steps: Sequence[Mapping], registry: Mapping[str, Step] = STEPS) -> DataFrame:
    """Apply the enabled steps in order; every step type is checked before any runs."""
    chosen = [(_resolve_step(s, registry), dict(s.get("config") or {})) for s in steps if enabled(s)]
    for step, options in _fused(chosen):
        df = df.transform(step, **options)
    return df


# ---- sources and sinks ---------------------------------------------------------------------------------------

def topic_source(spark: SparkSession, config: Mapping) -> DataFrame:
    """Records of the declared topics, decoded, stamped and routed.

    ``landed_path`` reads landed topic files instead of Kafka.  With
    ``distinct_positions`` (default true) repeated landed rows are dropped
    here; a job whose steps drop them themselves can turn it off.
    """
    options = config.get("kafka", {})
    topics = options.get("topics", [])
    if options.get("landed_path"):
        records = read_landed(spark, options["landed_path"], topics)
    else:
        records = kafka_records(spark, options["bootstrap_servers"], topics, options.get("group_id", "tidewater-consumer"),
                                streaming=False, starting_offsets=options.get("starting_offsets", "earliest"))
    if _bool_option(options, "distinct_positions", True):
        records = distinct_positions(records)
    decoded = decode_messages(records, options.get("decode", "json"), keep_flag=True)
    return route_entities(stamp_provenance(decoded))


def _format_options(config: Mapping) -> tuple[str, dict]:
    options = dict(config)
    if not options.get("format"):
        raise ValueError("a source or sink of type 'spark' needs a format")
    return options.pop("format"), options


def format_source(spark: SparkSession, config: Mapping) -> DataFrame:
    """Rows of any Spark data source."""
    kind, options = _format_options(config.get("spark", {}))
    return spark.read.format(kind).options(**options).load()


SOURCES: dict[str, Callable[[SparkSession, Mapping], DataFrame]] = {"kafka": topic_source, "spark": format_source}


def public_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in INTERNAL_COLUMNS]


def _topic_writer(config: Mapping) -> Callable[[DataFrame, int], object]:
    topic = config.get("topic")
    if not topic:
        raise ValueError("a kafka sink needs a topic")
    key_col = config.get("key_column")

    def write(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*([F.col(key_col)] if key_col else []),
                         encode_json(df, public_columns(df)).alias("value"))
        if config.get("path"):
            publish_folder(rows, config["path"], topic, key_col, batch_id=batch_id,
                           partitions=_int_option(config, "partitions", 3))
        else:
            publish_kafka(rows, config["bootstrap_servers"], topic, key_col)
    return write


def _file_writer(config: Mapping) -> Callable[[DataFrame, int], object]:
    if not config.get("path"):
        raise ValueError("a file sink needs a path")

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df.select(*public_columns(df)), config["path"], batch_id, config.get("format", "parquet"))
    return write


def _console_writer(config: Mapping) -> Callable[[DataFrame, int], object]:
    return lambda df, batch_id: print_rows(df.select(*public_columns(df)))


def _format_writer(config: Mapping) -> Callable[[DataFrame, int], object]:
    kind, options = _format_options(config)
    return lambda df, batch_id: df.select(*public_columns(df)).write.format(kind).options(**options).mode("append").save()


SINKS = {"kafka": _topic_writer, "file": _file_writer, "console": _console_writer, "spark": _format_writer}


def check_declaration(decl: Mapping) -> None:
    """Raise for unknown source, step or sink types and unreadable settings."""
    source = decl.get("source") or {}
    if not callable(source.get("type")) and source.get("type") not in SOURCES:
        raise ValueError(f"unknown source type {source.get('type')!r}")
    for spec in decl.get("processors") or []:
        _resolve_step(spec, STEPS)
    for spec in decl.get("sinks") or []:
        if not callable(spec.get("type")) and spec.get("type") not in SINKS:
            raise ValueError(f"unknown sink type {spec.get('type')!r}")
    pipeline = decl.get("pipeline") or {}
    _int_option(pipeline, "parallelism", 1)
    checkpointing = pipeline.get("checkpointing") or {}
    if checkpointing:
        _bool_option(checkpointing, "enabled", False)
        _int_option(checkpointing, "interval", 0)


def run_declaration(spark: SparkSession, decl: Mapping, batch_id: int = 0,
                    quarantine: str | None = None) -> DataFrame:
    """Run a declared job as one batch and return its result rows.

    Rejected source records are written to ``quarantine`` (each position once)
    when it is given.  Results go to every enabled sink, computed once.
    """
    check_declaration(decl)
    kind = decl["source"]["type"]
    source = (kind if callable(kind) else SOURCES[kind])(spark, decl["source"].get("config") or {})
    if quarantine:
        rejected = distinct_positions(source.filter(F.col("route") == "rejected")).select(
            *POSITION, "key", "value", "event_time", "reason")
        write_batch(rejected, quarantine, batch_id)
    result = transform_chain(source, decl.get("processors") or [])
    _deliver(result, decl, batch_id)
    return result


def _sink_writers(decl: Mapping) -> list[tuple[Mapping, Callable[[DataFrame, int], object]]]:
    def writer(kind, config: Mapping):
        return (lambda df, batch_id: kind(df, batch_id, **config)) if callable(kind) else SINKS[kind](config)
    return [(spec, writer(spec["type"], spec.get("config") or {})) for spec in decl.get("sinks") or []]


def _deliver(result: DataFrame, decl: Mapping, batch_id: int) -> None:
    """Every enabled sink, or the console when the declaration has no sinks."""
    if not decl.get("sinks"):
        print_rows(result.select(*public_columns(result)))
        return
    fan_out(result, _sink_writers(decl), batch_id)


def _reach(step: Step, options: Mapping) -> tuple[float, float] | None:
    """Seconds that a step's rows look back and ahead in event time; None for steps on single rows."""
    back = max(_int_option(options, "timeout_seconds", 30), 60 * _int_option(options, "state_retention_minutes", 60))
    ahead = float(options.get("timeout_minutes", 5)) * 60
    return {user_address_enrichment: (back, 0), latest_after_quiet: (0, ahead), enrichment_then_debounce: (back, ahead)}.get(step)


def _stream_source(spark: SparkSession, decl: Mapping) -> DataFrame:
    kind, config = decl["source"]["type"], decl["source"].get("config") or {}
    if callable(kind):
        return kind(spark, config)
    if kind == "spark":
        name, options = _format_options(config.get("spark", {}))
        return spark.readStream.format(name).options(**options).load()
    from ..streaming.common import landed_stream

    kafka = config.get("kafka", {})
    if kafka.get("landed_path"):
        return landed_stream(spark, kafka["landed_path"], kafka.get("topics", []))
    return kafka_records(spark, kafka["bootstrap_servers"], kafka.get("topics", []), kafka.get("group_id", "tidewater-consumer"),
                         streaming=True, starting_offsets=kafka.get("starting_offsets", "latest"))


def start_declared_stream(spark: SparkSession, decl: Mapping, folder: str, available_now: bool = False):
    """Run a declared job as a named, restartable stream; returns ``(query, finish)``.

    Checkpoints and state live under ``folder``.  The trigger follows the
    declared checkpointing interval (or ``availableNow`` for a bounded catch-up
    run).  ``parallelism`` is the least number of tasks that the job's shuffles
    are dealt to; a session set to more keeps its number.

    Steps that look only at single rows run on each micro-batch.  With an
    enrichment or a debounce in the chain, alone or with any steps before and
    behind it, records first wait until event time has passed them
    (``streaming.settled``), and ``finish()`` delivers the rows of those that
    still wait once a bounded input is consumed.
    """
    from ..streaming.entities import deduplicated_positions, quarantine_writer, routed_stream
    from ..streaming.settled import SettledStream, keyed_state

    check_declaration(decl)
    pipeline, own_source = decl.get("pipeline") or {}, decl["source"]["type"] != "kafka"
    records = _stream_source(spark, decl)
    steps = _fused([(_resolve_step(s, STEPS), dict(s.get("config") or {}))
                    for s in decl.get("processors") or [] if enabled(s)])
    checkpointing = pipeline.get("checkpointing") or {}
    if available_now:
        trigger = {"availableNow": True}
    elif _bool_option(checkpointing, "enabled", False) and checkpointing.get("interval"):
        trigger = {"processingTime": f"{_int_option(checkpointing, 'interval', 5000)} milliseconds"}
    else:
        trigger = {"processingTime": "0 seconds"}
    partitions = "spark.sql.shuffle.partitions"
    settings = {partitions: str(max(_int_option(pipeline, "parallelism", 1), int(spark.conf.get(partitions))))}
    name = pipeline.get("name")
    decode = ((decl["source"].get("config") or {}).get("kafka") or {}).get("decode", "json")

    def apply(df: DataFrame, chain: Sequence[tuple[Step, dict]]) -> DataFrame:
        for step, options in chain:
            df = df.transform(step, **options)
        return df

    timed = [i for i, (step, options) in enumerate(steps) if _reach(step, options)]
    if timed:
        reach = [_reach(*steps[i]) for i in timed]
        options = steps[timed[0]][1]
        time_col = options.get("time_column", "event_time")

        def results(rows: DataFrame, final) -> DataFrame:
            held = apply(rows, steps[:timed[-1] + 1])
            return apply(held.filter(final(F.col("trigger_time" if "trigger_time" in held.columns else time_col))), steps[timed[-1] + 1:])

        enriched_first = steps[0][0] in (user_address_enrichment, enrichment_then_debounce)
        if not own_source:
            records = routed_stream(records) if enriched_first else route_entities(
                stamp_provenance(decode_messages(records, decode, keep_flag=True)))
        job = SettledStream(spark, folder, results, lambda rows, batch_id: _deliver(rows, decl, batch_id),
                            time_col=time_col, back_s=sum(b for b, _ in reach),
                            ahead_s=sum(a for _, a in reach), passing=None if own_source else F.col("route") == "rejected",
                            aside=None if own_source else quarantine_writer(f"{folder}/quarantine"))
        return job.start(records, trigger, name, **settings), job.finish

    def each(batch: DataFrame, batch_id: int) -> None:
        source = batch if own_source else route_entities(stamp_provenance(decode_messages(batch, decode, keep_flag=True)))
        _deliver(apply(source, steps), decl, batch_id)

    writer = ((records if own_source else deduplicated_positions(records)).writeStream.foreachBatch(each)
              .option("checkpointLocation", f"{folder}/checkpoint"))
    with keyed_state(spark, **settings):
        return (writer.queryName(name) if name else writer).trigger(**trigger).start(), (lambda: None)


# The shipped enrichment job: both entity topics, enrichment with a 30 s re-emit and
# 60 min retention, a 1 min quiet period, and the enriched-users topic.
SHIPPED_ENRICHMENT_JOB = {
    "pipeline": {"name": "user-address-enrichment-pipeline", "parallelism": 2,
                 "checkpointing": {"enabled": True, "interval": 5000}},
    "source": {"type": "kafka", "config": {"kafka": {
        "bootstrap_servers": "kafka:29092", "topics": ["user-events", "address-events"],
        "group_id": "user-enrichment-consumer"}}},
    "processors": [
        {"type": "user_address_enrichment", "enabled": True,
         "config": {"timeout_seconds": 30, "state_retention_minutes": 60, "enable_partial_enrichment": True}},
        {"type": "deduplication-processor", "enabled": True, "config": {"timeout_minutes": 1}},
    ],
    "sinks": [{"type": "kafka", "enabled": True,
               "config": {"bootstrap_servers": "kafka:29092", "topic": "enriched-users"}}],
}

# The documented order job: extract six fields, stamp a processing time, validate.
DOCUMENTED_ORDER_JOB = {
    "pipeline": {"name": "order-validation", "parallelism": 2},
    "source": {"type": "kafka", "config": {"kafka": {"bootstrap_servers": "kafka:29092",
                                                    "topics": ["input-orders"]}}},
    "processors": [
        {"type": "json_parser", "enabled": True, "config": {"fields_to_extract": list(ORDER_FIELDS)}},
        {"type": "timestamp_enricher", "enabled": True,
         "config": {"timestamp_field": "processed_time", "format": "ISO_LOCAL_DATE_TIME"}},
        {"type": "data_validator", "enabled": True, "config": {"drop_invalid": True, "rules": [
            {"field": "order_id", "required": True, "min_length": 3},
            {"field": "price", "required": True, "min_value": 0}]}},
    ],
    "sinks": [{"type": "kafka", "enabled": True, "config": {"bootstrap_servers": "kafka:29092",
                                                           "topic": "processed-orders"}}],
}


def offline(decl: Mapping, landed_path: str, sink_folders: Sequence[str | None] = (),
            distinct: bool | None = None) -> dict:
    """A copy of ``decl`` that reads landed files and writes topic sinks to folders."""
    out = copy.deepcopy(dict(decl))
    kafka = out["source"]["config"]["kafka"]
    kafka["landed_path"] = landed_path
    if distinct is not None:
        kafka["distinct_positions"] = distinct
    for spec, folder in zip(out.get("sinks") or [], sink_folders):
        if folder:
            spec.setdefault("config", {})["path"] = folder
    return out


ENRICHED_ROW_TYPE = T.StructType(
    [T.StructField("source_type", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ENTITY_FIELDS]
    + [T.StructField("addresses", T.ArrayType(ENTITY_STRUCT)), T.StructField("address_count", T.IntegerType()),
       T.StructField("enriched_at", T.StringType()), T.StructField("enrichment_type", T.StringType()),
       T.StructField("processed_by", T.StringType()), T.StructField("original_user_id", T.StringType()),
       T.StructField("emitted_at", T.StringType())])


def decode_enriched(records: DataFrame) -> DataFrame:
    """Enriched rows back from their JSON text (``value``)."""
    row = F.from_json("value", ENRICHED_ROW_TYPE)
    out = records.select(row.alias("r")).select("r.*")
    addresses = F.transform(F.coalesce(F.col("addresses"), F.array()),
                            lambda a: F.struct(*[a[f].alias(f) for f in ENTITY_FIELDS]))
    return out.withColumns({
        "addresses": addresses,
        "enriched_at": F.to_timestamp("enriched_at", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
        "emitted_at": F.to_timestamp("emitted_at", "yyyy-MM-dd'T'HH:mm:ss.SSS"),
    })
