"""Session helpers: time zone, table locations and input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> None:
    """All dates in the lakehouse are UTC calendar dates; pin the session zone."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).  The
    caller must configure it; a cluster names a shared file system there.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return configured.rstrip("/")


def output_path(spark: SparkSession, name: str) -> str:
    """A fresh location for one run of a job's table, under the shared folder."""
    return f"{shared_dir(spark)}/risklake/{name}/{uuid.uuid4().hex}"


def read_input(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one raw input table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
