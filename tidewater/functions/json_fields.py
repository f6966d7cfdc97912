"""Column functions that read named fields out of JSON message text.

Two decoders are offered:

* ``strict_fields`` parses the text as one JSON object with Spark's JSON reader
  (``from_json``), so escapes, nesting and repeated members follow JSON rules.
* ``lenient_fields`` reproduces the original service's per-field text scan: a
  regular expression per field over any text that starts with ``{`` and ends
  with ``}``.  It salvages broken text and reproduces old outputs exactly.

Both stay inside the JVM (no Python UDF), so they run in whole-stage code
generation and scale with the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..schemas import ENTITY_FIELDS

# Strict JSON: no single quotes, no bare NaN/Infinity, no comments.
_STRICT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowComments": "false",
}

# Characters that Java's String.trim() removes: every code point up to and including space.
_TRIM_CHARS = "".join(chr(c) for c in range(33))


def _as_col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _read_in_array(value: str | Column, fields: Sequence[str]) -> Column:
    """The text read as the first element of an array, with an empty object behind it."""
    schema = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in fields]))
    return F.from_json(F.concat(F.lit("["), _as_col(value), F.lit(",{}]")), schema, _STRICT_OPTIONS)


def _is_one_object(value: str | Column) -> Column:
    """Whether a text whose reading in an array has two elements is one JSON object.

    Spark's reader stops after the first JSON value, so the text is read as the
    first element of an array with an empty object behind it: anything after
    the text's own object breaks the array or changes its length, unless it
    closes the array itself.  A text that could do so is also read as a member
    of an object; nothing closes both.
    """
    v = _as_col(value)
    member = F.from_json(F.concat(F.lit('{"text":'), v, F.lit(',"end":"1"}')), "text string, end string", _STRICT_OPTIONS)
    # Most texts begin with a brace and hold no bracket, which is told faster than a pattern is matched.
    opens = v.startswith("{") | v.rlike(r"^[ \t\n\r]*\{")
    closes = v.contains("]") & v.rlike(r"(?s)\}[ \t\n\r]*,.*\]")
    return opens & F.when(closes, member["end"] == "1").otherwise(F.lit(True))


def strict_parse(value: str | Column, fields: Sequence[str]) -> tuple[Column, Column]:
    """Return ``(parsed_struct, is_object)`` for message text.

    ``is_object`` is true when the text, ignoring surrounding JSON white space,
    is one JSON object.  Every requested field is read as text: strings
    unescaped, numbers, booleans, objects and arrays as their JSON text.
    """
    parsed = _read_in_array(value, fields)
    return F.get(parsed, F.lit(0)), F.coalesce((F.size(parsed) == 2) & _is_one_object(value), F.lit(False))


def parse_once(df: DataFrame, parsed: Column, name: str) -> DataFrame:
    """Add ``parsed`` as column ``name``, computed exactly once per row.

    A filter on a decoded field would otherwise be pushed below the
    projection with the parser inlined, so every message would be parsed
    twice.  Producing the value from a one-element ``inline`` (a Generate
    node) stops that pushdown; the generator itself is trivial and runs in
    the same code-generated stage.
    """
    return df.select("*", F.inline(F.array(F.struct(parsed.alias(name)))))


def strict_fields(df: DataFrame, fields: Sequence[str] = ENTITY_FIELDS, value: str = "value",
                  keep_flag: bool = True) -> DataFrame:
    """Add one text column per field, ``message`` and (optionally) ``is_object``.

    Objects give their top-level members (last one wins when repeated) and a
    null ``message``; any other non-null text gives null fields and
    ``message`` = the text; a null value gives nulls throughout.
    """
    # The fields and the flag both come from one reading of the text.
    read = F.struct(_read_in_array(value, fields).alias("array"), _is_one_object(value).alias("one"))
    out = parse_once(df, read, "_read").withColumn(
        "is_object", F.coalesce((F.size("_read.array") == 2) & F.col("_read.one"), F.lit(False)))
    cols = {f: F.when(F.col("is_object"), F.get("_read.array", F.lit(0))[f]) for f in fields}
    cols["message"] = F.when(F.col(value).isNotNull() & ~F.col("is_object"), F.col(value))
    out = out.withColumns(cols).drop("_read")
    return out if keep_flag else out.drop("is_object")


def lenient_is_scanned(value: str | Column) -> Column:
    """True when the text starts with ``{`` and ends with ``}``, untrimmed."""
    v = _as_col(value)
    return v.startswith("{") & v.endswith("}")


def lenient_field(value: str | Column, name: str) -> Column:
    """The first ``"name": value`` match anywhere in the text, Java-trimmed.

    The value runs to the next comma, closing brace or double quote.
    """
    v = _as_col(value)
    pattern = '"' + name + r'"\s*:\s*"?([^,}"]+)"?'
    found = F.regexp_extract(v, pattern, 1)
    return F.when(found != "", F.trim(found, F.lit(_TRIM_CHARS)))


def lenient_fields(df: DataFrame, fields: Sequence[str] = ENTITY_FIELDS, value: str = "value",
                   keep_flag: bool = True) -> DataFrame:
    """Add one text column per field by the text scan, plus ``message`` and ``is_object``."""
    scanned = F.coalesce(lenient_is_scanned(value), F.lit(False))
    found = F.struct(*[F.when(scanned, lenient_field(value, f)).alias(f) for f in fields], scanned.alias("is_object"))
    out = parse_once(df, found, "_scan")
    cols = {f: F.col("_scan")[f] for f in fields}
    cols["is_object"] = F.col("_scan.is_object")
    cols["message"] = F.when(F.col(value).isNotNull() & ~F.col("_scan.is_object"), F.col(value))
    out = out.withColumns(cols).drop("_scan")
    return out if keep_flag else out.drop("is_object")


def field_as_string(df: DataFrame, names: Sequence[str]) -> list[Column]:
    """One text column per name: the column when it exists, else a typed null."""
    present = set(df.columns)
    return [(F.col(n).cast("string") if n in present else F.lit(None).cast("string")).alias(n)
            for n in names]


def field_as_int(text: str | Column) -> Column:
    """Text as a 32-bit integer: optional sign and ASCII digits only, in range; else null."""
    t = _as_col(text)
    return F.when(t.rlike(r"^[+-]?[0-9]+\z"), t.try_cast("int"))


# A decimal number with optional sign, fraction and exponent, or NaN/Infinity with optional sign.
_DOUBLE_PATTERN = r"^[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"


def field_as_double(text: str | Column) -> Column:
    """Text as a double after trimming control characters and spaces; else null."""
    t = F.trim(_as_col(text), F.lit(_TRIM_CHARS))
    unsigned = F.regexp_replace(t, r"^[+-]", "")
    negative = t.startswith("-")
    special = (F.when(unsigned == "NaN", F.lit(float("nan")))
               .when(unsigned == "Infinity",
                     F.when(negative, F.lit(float("-inf"))).otherwise(F.lit(float("inf")))))
    return F.when(t.rlike(_DOUBLE_PATTERN),
                  F.coalesce(special, t.try_cast("double")))
