"""Inputs shared by the jobs: raw tables read from a source folder and Silver derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.transactions import silver_transactions, topic_records
from risklake.session import output_path, read_input, use_utc
from risklake.sources.silver import read_silver, write_silver


def card_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """The card topic's records from the landed event table."""
    use_utc(spark)
    return topic_records(read_input(spark, source_dir, "card_events"))


def silver(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Silver card transactions: the table stored at ``silver_path``, else derived from the landed events.

    The stored table is partitioned by event_date, so a job over a few days reads only those.
    """
    if silver_path is not None:
        use_utc(spark)
        return read_silver(spark, silver_path)
    return silver_transactions(card_records(spark, source_dir))


def stored_silver(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Silver as a stored table, built first unless ``silver_path`` names one.

    For jobs that read Silver more than once: reading the stored table cuts the lineage, so
    later branches do not parse the raw payloads again.
    """
    if silver_path is not None:
        return silver(spark, source_dir, silver_path)
    return write_silver(silver(spark, source_dir), output_path(spark, "silver_card_transactions"))


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One raw input table."""
    use_utc(spark)
    return read_input(spark, source_dir, name)


def as_of_date(as_of: str) -> F.Column:
    return F.lit(as_of).cast("date")
