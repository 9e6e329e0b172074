"""Where jobs write: new table versions, appended logs and JSON exports.

Parquet has no MERGE, so a merge writes the whole new state of a table as a new
version folder and never overwrites a path that is being read.  All output goes
under one warehouse folder: the session setting ``spark.jobsync.warehouse`` when
given, else ``jobsync`` inside the cluster's shared ``spark.checkpoint.dir``.
Reading the written version back also cuts the lineage of long jobs.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

WAREHOUSE_CONF = "spark.jobsync.warehouse"


def _checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        try:
            d = spark.sparkContext.getCheckpointDir()
        except Exception:
            d = None
    return d or None


def warehouse(spark: SparkSession) -> str:
    """The warehouse folder.  Only a local-mode session without any configured
    folder gets a fresh temporary one (a single machine is its own shared disk)."""
    wh = spark.conf.get(WAREHOUSE_CONF, None)
    if wh:
        return wh.rstrip("/")
    cp = _checkpoint_dir(spark)
    if cp:
        return cp.rstrip("/") + "/jobsync"
    if spark.sparkContext.master.startswith("local"):
        wh = tempfile.mkdtemp(prefix="jobsync-")
        spark.conf.set(WAREHOUSE_CONF, wh)
        return wh
    raise RuntimeError(f"set spark.checkpoint.dir or {WAREHOUSE_CONF} to a shared folder")


def new_version_name() -> str:
    """Version names sort by creation time and never collide."""
    return f"v{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:8]}"


def write_new(df: DataFrame, table: str) -> str:
    """Write ``df`` as a new version of ``table``; returns its folder."""
    path = f"{warehouse(df.sparkSession)}/{table}/{new_version_name()}"
    df.write.parquet(path)
    return path


def write_version(df: DataFrame, table: str, version: str | None = None) -> DataFrame:
    """Write ``df`` as a new version of ``table`` and return it read back."""
    spark = df.sparkSession
    path = f"{warehouse(spark)}/{table}/{version or new_version_name()}"
    df.write.mode("overwrite" if version else "errorifexists").parquet(path)
    return spark.read.parquet(path)


def append(df: DataFrame, table: str) -> None:
    """Append rows to a log table (job_changes, run_steps, sync_state ...)."""
    spark = df.sparkSession
    df.write.mode("append").parquet(f"{warehouse(spark)}/{table}")


def export_json(df: DataFrame, name: str) -> str:
    """Write a result set as JSON lines; returns the folder."""
    spark = df.sparkSession
    path = f"{warehouse(spark)}/exports/{name}/{new_version_name()}"
    df.write.json(path)
    return path


def stage(df: DataFrame, name: str) -> DataFrame:
    """Materialise an intermediate result once, so several sinks and the returned
    result read it instead of recomputing it."""
    spark = df.sparkSession
    path = f"{warehouse(spark)}/_stage/{name}/{new_version_name()}"
    df.write.parquet(path)
    return spark.read.parquet(path)


def stage_counted(df: DataFrame, name: str, column: str, values: list[str]) -> tuple[DataFrame, dict[str, int]]:
    """``stage``, and how many rows hold each of the values in a column, counted while writing."""
    seen = Observation()
    counts = [F.count_if(F.col(column).eqNullSafe(v)).alias(v) for v in values]
    return stage(df.observe(seen, *counts), name), seen.get
