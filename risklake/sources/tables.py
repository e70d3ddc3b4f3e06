"""Lakehouse table reads and writes (Parquet by default; the format is a parameter)."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from risklake.sources.folders import Folders


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), *,
                mode: str = "overwrite", fmt: str = "parquet", dynamic: bool = False) -> None:
    """Write a table, partitioned by ``partition_by``.

    Rows are rebalanced on the partition columns first: AQE then sizes the writer tasks from
    the measured data, merging small partitions and splitting a large one (one date of a big
    table) over several tasks, so each partition gets a few files of sensible size.
    ``dynamic`` replaces only the partitions present in ``df``.
    """
    writer_df = df.hint("rebalance", *partition_by) if partition_by else df
    writer = writer_df.write.mode(mode).format(fmt)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def read_table(spark: SparkSession, path: str, fmt: str = "parquet",
               merge_schema: bool = False) -> DataFrame:
    """Read a lakehouse table; ``merge_schema`` accepts columns added by later writes."""
    reader = spark.read.format(fmt)
    if merge_schema:
        reader = reader.option("mergeSchema", "true")
    return reader.load(path)


def retire_partitions(spark: SparkSession, path: str, column: str, before: date) -> list[str]:
    """Take the partitions dated before ``before`` out of a table; returns their names.

    Only folder names are read, and the other partitions aren't touched.  The table may be years old, so
    its data isn't deleted here: the folders move to ``_retired`` in the table, which no reader looks into
    and which its owner can purge.
    """
    folders = Folders(spark, path)
    names = [n for n in folders.names("", f"{column}=") if n.partition("=")[2] < before.isoformat()]  # rows without a date sort after all
    run = uuid.uuid4().hex
    for name in names:
        folders.move(name, f"_retired/{run}/{name}")
    return names
