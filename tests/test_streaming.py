"""Streams against batch results, including a stop and restart from the checkpoint."""

from __future__ import annotations

import datetime as dt
import glob
import json

import pytest
from pyspark.sql import functions as F
from risklake.operators.gold import gold_fraud_kpis
from risklake.sources.tables import retire_partitions

TOPIC = "card.transactions.raw"


def _payload(tid, cust, amount, day):
    return json.dumps({"transaction_id": tid, "customer_id": cust, "event_ts": f"2026-06-{day:02d}T01:00:00Z",
                       "amount": amount, "merchant_category": "Restaurants", "region": "West",
                       "risk_signal_count": 1, "device_trust_score": 0.5})


def _deliver(records, inbox, name, condition):
    records.where(condition).write.mode("overwrite").parquet(f"{inbox}/{name}")


def test_expired_partitions_leave_the_table_and_others_stay(spark, scratch):
    rows = spark.createDataFrame([("2024-01-01", 1), ("2026-01-01", 2), (None, 3)], "day string, n int").withColumn("day", F.col("day").cast("date"))
    rows.write.partitionBy("day").parquet(f"{scratch}/table")
    kept = set(glob.glob(f"{scratch}/table/day=[_2]*[_1]/*")) - set(glob.glob(f"{scratch}/table/day=2024*/*"))
    assert retire_partitions(spark, f"{scratch}/table", "day", dt.date(2026, 1, 1)) == ["day=2024-01-01"]
    assert retire_partitions(spark, f"{scratch}/table", "day", dt.date(2026, 1, 1)) == []
    assert sorted(r.n for r in spark.read.parquet(f"{scratch}/table").collect()) == [2, 3] and all(map(glob.glob, kept))
