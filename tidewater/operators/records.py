"""Decoding raw topic records into entity fields, and the provenance columns.

``decode_messages`` is the strict JSON decoder, ``decode_messages_lenient`` the
text scan of the original service; ``text_fallback`` keeps messages that are
not objects, and ``stamp_provenance`` adds where and when a record came from.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.json_fields import field_as_string as _field_cols
from ..functions.json_fields import lenient_fields, strict_fields
from ..schemas import ENTITY_FIELDS, POSITION

DECODED_COLUMNS = (*POSITION, *ENTITY_FIELDS, "message", "event_time")


def decode_messages(records: DataFrame, mode: str = "json", fields: Sequence[str] = ENTITY_FIELDS,
                    keep_flag: bool = False) -> DataFrame:
    """Decode ``value`` into the text ``fields`` plus ``message``.

    ``mode`` is ``"json"`` (strict JSON rules) or ``"lenient"`` (the per-field
    text scan).  Other columns of ``records`` are kept.  With ``keep_flag`` the
    boolean ``is_object`` tells whether the value was decoded as an object.
    """
    if mode == "json":
        return strict_fields(records, fields, keep_flag=keep_flag)
    if mode == "lenient":
        return lenient_fields(records, fields, keep_flag=keep_flag)
    raise ValueError(f"unknown decode mode {mode!r}; use 'json' or 'lenient'")


def text_fallback(records: DataFrame, mode: str = "json") -> DataFrame:
    """Records whose non-null value is not an object, with the whole text as ``message``."""
    decoded = decode_messages(records, mode, fields=("entity_type",), keep_flag=True)
    return (decoded.filter(F.col("value").isNotNull() & ~F.col("is_object"))
            .select(*POSITION, F.col("value").alias("message")))


def stamp_provenance(decoded: DataFrame, source_type: str = "kafka",
                     arrival: str = "event_time", raw: str = "value") -> DataFrame:
    """Add ``source_type``, ``arrival_time`` and ``raw_message`` to decoded records."""
    return decoded.withColumns({
        "source_type": F.lit(source_type),
        "arrival_time": F.col(arrival),
        "raw_message": F.col(raw),
    })


def select_fields(decoded: DataFrame, names: Sequence[str], keep: Sequence[str] = POSITION) -> DataFrame:
    """``keep`` columns plus one text column per name; unknown names are typed nulls."""
    return decoded.select(*keep, *_field_cols(decoded, names))
