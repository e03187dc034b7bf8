"""Session-level helpers: table paths and the shared work folder."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored Parquet table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs put intermediate tables there so that lineage can be cut and lost
    executors do not force recomputation from the sources.
    """
    base = spark.conf.get(CHECKPOINT_CONF, None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the whole cluster")
    return base.rstrip("/")


def work_path(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder, for one run of a job."""
    return f"{shared_dir(spark)}/prepflow/{label}-{uuid.uuid4().hex}"


def resolve_run_date(spark: SparkSession, run_date: _dt.date | str | None) -> _dt.date:
    """The run date: the given one, or the session's current date, fixed once per run."""
    if run_date is None:
        return spark.sql("SELECT current_date() AS d").first()["d"]
    if isinstance(run_date, str):
        return _dt.date.fromisoformat(run_date)
    return run_date
