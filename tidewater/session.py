"""Spark session settings and the shared work folder used by sinks and checkpoints."""

from __future__ import annotations

import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall time (all inputs are UTC instants),
# adaptive execution for skewed keys and small partitions, and no web UI.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}

TASK_BYTES = 8 << 20  # what one task reads, compressed


def build_session(app_name: str = "tidewater", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings above plus any overrides in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """All event times, hours, days and ISO texts of the jobs are defined in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") not in ("UTC", "Etc/UTC", "Z", "+00:00"):
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _bytes(size: str) -> int:
    """The number of bytes that a size setting such as ``64m`` or ``8388608b`` stands for."""
    number, unit = re.fullmatch(r"(\d+)([kmgtp]?)b?", size.strip().lower()).groups()
    return int(number) << (10 * " kmgtp".index(unit or " "))


def keep_tasks_small(spark: SparkSession) -> None:
    """Let a task read a few megabytes of a table or of a shuffle at most; smaller settings of the session stay.

    Landed messages take up to 60 times as much memory as on disk once a task
    sorts or collects them, so Spark's default sizes fill an executor.
    """
    for setting in ("spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"):
        own = spark.conf.get(setting, None)
        if own is None or _bytes(own) > TASK_BYTES:
            spark.conf.set(setting, TASK_BYTES)


def shuffle_in_proportion(spark: SparkSession, pieces: int) -> None:
    """Deal shuffles over at least twice as many partitions as a table has pieces of ``TASK_BYTES``.

    Small partitions are put together again, unless the session has that switched off.
    """
    least = "spark.sql.shuffle.partitions"
    merged = all(spark.conf.get(f"spark.sql.adaptive.{s}enabled") == "true" for s in ("", "coalescePartitions."))
    setting = "spark.sql.adaptive.coalescePartitions.initialPartitionNum" if merged else least
    if 2 * pieces > int(spark.conf.get(setting, None) or spark.conf.get(least)):
        spark.conf.set(setting, 2 * pieces)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """The size of the files under ``path``, which may be a pattern."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sum(fs.getContentSummary(found.getPath()).getLength() for found in fs.globStatus(place) or [])


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and job output.

    It is the session's ``spark.checkpoint.dir``.  Only a local-mode session
    without that setting gets a fresh temporary folder, which then also becomes
    the RDD checkpoint folder.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")
    folder = getattr(spark, "_tidewater_local_folder", None)
    if folder is None:
        folder = tempfile.mkdtemp(prefix="tidewater-")
        spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
        spark._tidewater_local_folder = folder
    return folder


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/tidewater-runs/{name}-{uuid.uuid4().hex[:12]}"
