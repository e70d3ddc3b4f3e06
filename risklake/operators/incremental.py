"""Incremental Silver refresh: append new arrivals to the event dates they change.

Silver is stored partitioned by event_date beside a table of first-seen keys (every
transaction id ever seen with its earliest arrival, valid or not).  A refresh parses the new
records, keeps each new id's earliest copy, drops ids already seen (earlier arrivals always
win), validates the rest and appends them to their own event_date partitions; untouched
partitions keep their files.  The keys table is first reduced to the ids that arrived again; there
the new ids are the side that Spark can broadcast, so the full history is not shuffled.  Rows that an
interrupted refresh already wrote are found in their event dates and not written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.functions.payload import ARRIVAL_ORDER
from risklake.operators.transactions import (earliest_arrival, parse_card_payloads, valid_transactions,
                                             with_silver_columns)
from risklake.session import output_path
from risklake.sources.tables import read_table, write_table


def first_copies(card_records: DataFrame) -> DataFrame:
    """Each id's earliest copy, written to the shared folder: payloads are parsed once for all later uses."""
    path = output_path(card_records.sparkSession, "silver_arrivals")
    earliest_arrival(parse_card_payloads(card_records)).write.parquet(path)
    return card_records.sparkSession.read.parquet(path)


def build_silver(card_records: DataFrame, silver_path: str, keys_path: str) -> None:
    """Full build of Silver and its first-seen keys."""
    first = first_copies(card_records)
    write_table(first.select("transaction_id", *ARRIVAL_ORDER), keys_path)
    write_table(with_silver_columns(valid_transactions(first)), silver_path, ["event_date"])


def refresh_silver(spark: SparkSession, new_records: DataFrame, silver_path: str, keys_path: str) -> DataFrame:
    """Apply records that arrived after the last build; returns the new Silver rows."""
    seen = spark.read.parquet(keys_path).select("transaction_id")
    arrived = first_copies(new_records)
    again = seen.join(arrived.select("transaction_id"), "transaction_id", "left_semi")
    fresh = arrived.join(again, "transaction_id", "left_anti")
    staged = output_path(spark, "silver_incoming")
    fresh.write.parquet(staged)  # both writes below use these rows, and the second changes the keys
    fresh = spark.read.parquet(staged)
    rows = with_silver_columns(valid_transactions(fresh))
    dates = rows.select("event_date").distinct()
    stored = read_table(spark, silver_path).withColumn("event_date", F.col("event_date").cast("date"))
    written = (stored.join(dates, "event_date", "left_semi").select("transaction_id")
               .unionByName(stored.where("event_date is null").select("transaction_id")))
    missing = rows.join(written.join(rows.select("transaction_id"), "transaction_id", "left_semi"), "transaction_id", "left_anti")
    write_table(missing.select(*rows.columns), silver_path, ["event_date"], mode="append")
    write_table(fresh.select("transaction_id", *ARRIVAL_ORDER), keys_path, mode="append")
    return rows
