"""Merge the small files that a stream leaves in closed dates of its Silver table.

The stream writes ``event_date=D/batch_id=B`` folders.  A merge replaces all folders of a date up to the
last committed batch N by one folder ``batch_id=-(N+1)``: the negative number says that it holds batches
0 to N.  Later batches are left alone, as the stream may still repeat the last one, and it can go on
writing meanwhile.

Merged files are written beside the table first, and only then are folders swapped by renaming.  The
folders that they replace are moved to ``_replaced`` in the table, where no reader looks; nothing is
deleted.  If a run stops between the two renames, the next one finishes them before it does anything else.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.sources.folders import Folders
from risklake.streaming.silver import BATCH_COLUMN

MERGING, REPLACED = "_merging", "_replaced"
#: Merged files are about this large.
FILE_BYTES = 128 << 20


def last_committed_batch(spark: SparkSession, checkpoint_path: str) -> int:
    """The highest micro-batch that a stream's checkpoint has committed; -1 if none."""
    return max((int(n) for n in Folders(spark, checkpoint_path).names("commits") if n.isdigit()), default=-1)


def swap_in(spark: SparkSession, table_path: str) -> None:
    """Put completely written merges in the place of what they replace.  May be repeated at any point."""
    folders = Folders(spark, table_path)
    for run in folders.names(MERGING):
        written = f"{MERGING}/{run}"
        if "_SUCCESS" not in folders.names(written):
            continue  # stopped while writing; the table still has everything
        for date in folders.names(written, "event_date="):
            for merged in folders.names(f"{written}/{date}"):
                through = -int(merged.partition("=")[2]) - 1
                for old in folders.names(date, f"{BATCH_COLUMN}="):
                    if int(old.partition("=")[2]) <= through and old != merged:
                        folders.move(f"{date}/{old}", f"{REPLACED}/{run}/{date}/{old}")
                folders.move(f"{written}/{date}/{merged}", f"{date}/{merged}")


def date_files(spark: SparkSession, table_path: str) -> DataFrame:
    """Per event date: ``rows``, ``files``, their ``bytes``, and ``batches`` (the ids of its folders)."""
    each = (spark.read.parquet(table_path).groupBy(F.col("event_date").cast("date").alias("event_date"), BATCH_COLUMN, "_metadata.file_path")
            .agg(F.count(F.lit(1)).alias("rows"), F.first("_metadata.file_size").alias("size")))
    return each.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"),
                                          F.collect_set(F.col(BATCH_COLUMN).cast("bigint")).alias("batches"))


def compact_closed_dates(spark: SparkSession, table_path: str, checkpoint_path: str, closed_before: str) -> DataFrame:
    """Merge the files of event dates before ``closed_before``; returns what changed, one row per date.

    A date is merged if it has more files than its size needs and a committed batch since its last merge.
    Later dates and rows without a date keep their files.  Columns: ``event_date``, ``closed``, ``rows``,
    ``files_before``, ``files_after``.
    """
    swap_in(spark, table_path)
    through = last_committed_batch(spark, checkpoint_path)
    closed = F.coalesce(F.col("event_date") < F.lit(closed_before).cast("date"), F.lit(False))
    before = date_files(spark, table_path).withColumn("closed", closed).checkpoint()  # one row per date
    wanted = F.ceil(F.col("bytes") / FILE_BYTES)
    fresh = F.exists("batches", lambda b: b.between(0, through))
    merge = before.where(F.col("closed") & (F.col("files") > wanted) & fresh).select("event_date", wanted.alias("wanted"))
    rows = spark.read.parquet(table_path).where(F.col(BATCH_COLUMN) <= through).withColumn("event_date", F.col("event_date").cast("date"))
    columns = [c for c in rows.columns if c != BATCH_COLUMN]
    chosen = rows.join(F.broadcast(merge), "event_date")  # one row per date of the calendar
    share = F.pmod(F.xxhash64("transaction_id"), "wanted")
    (chosen.repartition("event_date", share).select(*columns, F.lit(-through - 1).cast("bigint").alias(BATCH_COLUMN))
     .write.partitionBy("event_date", BATCH_COLUMN).parquet(f"{table_path}/{MERGING}/{uuid.uuid4().hex}"))
    swap_in(spark, table_path)
    after = date_files(spark, table_path).select("event_date", F.col("files").alias("files_after"))
    same_date = F.col("b.event_date").eqNullSafe(F.col("a.event_date"))
    return before.alias("b").join(after.alias("a"), same_date).select("b.event_date", "closed", "rows", F.col("files").alias("files_before"), "files_after")
