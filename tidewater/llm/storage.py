"""Intermediate tables in the folder that the whole cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.session import new_run_folder


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new shared folder and return it as a table.

    The lineage ends there, so a lost executor costs a re-read and not a
    recomputation, and values made while writing (row numbers, for example)
    stay as they are.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)
