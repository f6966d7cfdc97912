"""Keyed table sources: a database table over JDBC, or a table export in files.

Both are read in parallel by ranges of the primary key, the way a snapshot
of a large table is taken without one reader scanning it end to end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..schemas import USER_TABLE_SCHEMA
from ..session import ensure_utc


def read_jdbc_by_key_ranges(spark: SparkSession, url: str, table: str, key: str, num_partitions: int,
                            properties: dict[str, str] | None = None) -> DataFrame:
    """A JDBC table split into ``num_partitions`` reads over ``key`` ranges.

    The key bounds come from one ``min``/``max`` query pushed to the database.
    """
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = (bounds["lo"], bounds["hi"]) if bounds and bounds["lo"] is not None else (0, 0)
    return spark.read.jdbc(url, table, column=key, lowerBound=int(lo), upperBound=int(hi) + 1,
                           numPartitions=num_partitions, properties=props)


def read_export_by_key_ranges(spark: SparkSession, path: str, key: str = "id", num_partitions: int | None = None,
                              schema=USER_TABLE_SCHEMA) -> DataFrame:
    """A table export in Parquet with its declared schema, split into key ranges.

    File splits are read in parallel; with ``num_partitions`` the rows are
    also range-partitioned by ``key`` (sampled bounds, one exchange) so that
    downstream writers see the table in key order per partition.
    """
    ensure_utc(spark)
    df = spark.read.schema(schema).parquet(path)
    if num_partitions:
        df = df.repartitionByRange(num_partitions, F.col(key))
    return df


def key_ranges(table: DataFrame, key: str = "id", ranges: int = 16) -> DataFrame:
    """Split a table's distinct integer keys into ranges of similar row counts: ``range, lower, upper, rows``.

    The bounds are quantiles of the keys, so gaps between keys do not matter.
    ``lower`` is inside the range and ``upper`` is not; the first and the last
    bound are null, so every possible key lies in one range.  There are no
    more ranges than rows, and one for an empty table.
    """
    count = max(min(ranges, table.count()), 1)
    # Bounds are off by a hundredth of a range at most.
    shares = [i / count for i in range(1, count)]
    bounds = table.select(F.percentile_approx(key, shares, 100 * count)).first()[0] if shares else []
    bounds = sorted({b + 1 for b in bounds or []})
    number = sum((F.when(F.col(key) >= b, 1).otherwise(0) for b in bounds), F.lit(1))
    rows = table.groupBy(number.alias("range")).agg(F.count(F.lit(1)).alias("rows"))
    limits = [(i, low, high) for i, (low, high) in enumerate(zip([None, *bounds], [*bounds, None]), 1)]
    listed = table.sparkSession.createDataFrame(limits, "range int, lower bigint, upper bigint")
    return listed.join(rows, "range", "left").select("range", "lower", "upper", F.coalesce("rows", F.lit(0)).alias("rows"))


def range_predicates(ranges: DataFrame, key: str = "id") -> list[str]:
    """One SQL condition per range, for reading a database table by ``predicates``."""
    sides = lambda r: [f"{key} >= {r.lower}"] * (r.lower is not None) + [f"{key} < {r.upper}"] * (r.upper is not None)
    return [" AND ".join(sides(r)) or "1 = 1" for r in ranges.orderBy("range").collect()]
