"""File sinks that are idempotent per batch.

Layout of a sink folder::

    <folder>/data/batch_id=<n>/part-*      the rows of batch n
    <folder>/_commits/<n>                  written after batch n's files are complete

A batch is written with Spark's file commit protocol into its own partition
folder, replacing whatever an interrupted earlier attempt left there, and only
then marked committed.  Writing a batch whose marker exists does nothing, so a
retried or resumed batch never doubles rows; readers see only committed
batches.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

FORMATS = ("parquet", "json", "csv")

#: The batch number of rows that are not final: writing it again replaces them.
TAIL = -1

# CSV keeps text exactly: a header line, no trimming of leading or trailing spaces, quoted values
# may span lines, and null is written as \N so that it stays apart from empty text.
CSV_OPTIONS = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "multiLine": "true", "nullValue": "\\N"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def committed_batches(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids whose files are complete."""
    fs, marker_dir = _fs(spark, f"{folder}/_commits")
    if not fs.exists(marker_dir):
        return []
    return sorted(int(s.getPath().getName()) for s in fs.listStatus(marker_dir)
                  if s.getPath().getName().removeprefix("-").isdigit())


def write_batch(df: DataFrame, folder: str, batch_id: int, fmt: str = "parquet",
                options: dict[str, str] | None = None) -> bool:
    """Write ``df`` as batch ``batch_id`` of the sink at ``folder``.

    Returns False, writing nothing, when that batch is already committed; only
    the batch ``TAIL`` is replaced.
    """
    if fmt not in FORMATS:
        raise ValueError(f"unknown file format {fmt!r}; use one of {FORMATS}")
    spark = df.sparkSession
    fs, marker = _fs(spark, f"{folder}/_commits/{int(batch_id)}")
    if fs.exists(marker) and batch_id != TAIL:
        return False
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "csv":
        writer = writer.options(**CSV_OPTIONS)
    for k, v in (options or {}).items():
        writer = writer.option(k, v)
    writer.save(f"{folder}/data/batch_id={int(batch_id)}")
    fs.create(marker, True).close()
    return True


def read_committed(spark: SparkSession, folder: str, schema, fmt: str = "parquet") -> DataFrame:
    """The rows of every committed batch of the sink at ``folder``, with ``schema``."""
    batches = committed_batches(spark, folder)
    if not batches:
        return spark.createDataFrame([], schema)
    reader = spark.read.format(fmt).schema(schema)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.load([f"{folder}/data/batch_id={b}" for b in batches])


class ProgressLog:
    """Per-batch JSON entries in ``<folder>/<batch_id>``, written after a batch's outputs.

    An entry is the batch's commit: a batch whose entry exists is skipped when
    it is retried, and the latest entry carries the state the next batch needs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def batches(self) -> list[int]:
        fs, d = _fs(self.spark, self.folder)
        if not fs.exists(d):
            return []
        return sorted(int(s.getPath().getName()) for s in fs.listStatus(d) if s.getPath().getName().isdigit())

    def read(self, batch_id: int) -> dict:
        fs, p = _fs(self.spark, f"{self.folder}/{batch_id}")
        stream = fs.open(p)
        try:
            text = self.spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(text)

    def latest(self, before: int | None = None) -> tuple[int, dict] | None:
        ids = [b for b in self.batches() if before is None or b < before]
        return (ids[-1], self.read(ids[-1])) if ids else None

    def done(self, batch_id: int) -> bool:
        fs, p = _fs(self.spark, f"{self.folder}/{batch_id}")
        return fs.exists(p)

    def commit(self, batch_id: int, entry: dict) -> None:
        fs, p = _fs(self.spark, f"{self.folder}/{batch_id}")
        out = fs.create(p, True)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
