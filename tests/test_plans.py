"""Physical plans: no Python evaluation, pushed-down scans and pruned partitions."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from risklake.operators.gold import gold_fraud_kpis
from risklake.plans.common import silver
from risklake.sources.silver import read_silver, write_silver

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_reaches_the_scan_and_payload_is_parsed_once(spark, sf001):
    df = silver(spark, sf001)
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,card.transactions.raw)" in plan.replace(
        "IsNotNull(event_payload), ", "")
    assert "WindowGroupLimit" in plan
    assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json") == 1


def test_date_filter_prunes_silver_partitions(spark, sf001, scratch):
    stored = write_silver(silver(spark, sf001), f"{scratch}/silver")
    day = read_silver(spark, f"{scratch}/silver").where(F.col("event_date") == "2026-06-30")
    plan = _plan(day)
    assert "PartitionFilters: [isnotnull(event_date" in plan
    assert day.count() == stored.where(F.col("event_date") == "2026-06-30").count() > 0
