"""A filter of fixed size that tells which rows may have a key in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 19  # of 64 bits: a few MB, whatever the number of keys


def mark_likely(rows: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Add ``likely``: true for every row whose ``column`` is in ``keys`` (one column of that name), and for some others.

    Each key sets one bit, so what is sent to all tasks has a fixed size.  With
    an exact join behind it, few rows without a partner are moved.
    """
    place = f"pmod(xxhash64({column}), {WORDS * 64})"
    bits = keys.groupBy(F.expr(f"shiftright({place}, 6)").alias("_word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast({place} % 64 as int))")).alias("_bits"))
    found = F.getbit("_bits", F.expr(f"cast({place} % 64 as int)")) == 1
    return (rows.join(F.broadcast(bits), F.expr(f"shiftright({place}, 6)") == F.col("_word"), "left")
            .select(*rows.columns, F.coalesce(found, F.lit(False)).alias("likely")))
