"""Marts and keyed merges on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from risklake.operators.marts import (customer_360, insert_if_absent, regulatory_rows, upsert_by_key,
                                      weekly_rollup)


def test_trailing_window_keeps_midnight_and_future(spark):
    rows = [("h1", "2026-04-01T00:00:00Z", 1.0, "m1", "high"), ("h1", "2026-03-31T23:59:59Z", 1.0, "m1", "low"),
            ("h1", "2026-08-01T00:00:00Z", 2.0, None, "critical"), ("h1", "2026/05/01 00:00:00", 9.0, "m2", "low")]
    df = spark.createDataFrame(rows, "customer_id_hash string, event_ts string, amount double, merchant_id string, "
                                     "risk_band string")
    r = customer_360(df, "2026-06-30").collect()[0]
    assert (r.transaction_count_90d, r.transaction_amount_90d, r.merchant_count_90d,
            r.high_risk_transaction_count) == (2, 3.0, 1, 2)
    assert r.last_transaction_ts == dt.datetime(2026, 8, 1)


def test_weekly_rollup_sunday_belongs_to_monday_week(spark):
    gold = spark.createDataFrame([(dt.date(2026, 6, 8), 2, 1026.62, 1), (dt.date(2026, 6, 14), 2, 1650.89, 1),
                                  (None, 5, 1.0, 5)],
                                 "event_date date, transaction_count long, transaction_amount double, "
                                 "high_risk_transactions long")
    q = spark.createDataFrame([(dt.date(2026, 6, 8), 99.5), (dt.date(2026, 6, 14), 97.25)], "event_date date, score double")
    r = weekly_rollup(gold, q.withColumn("score", F.col("score").cast("decimal(5,2)"))).collect()
    assert len(r) == 1 and str(r[0].report_week) == "2026-06-08"
    assert r[0].transaction_volume == 4 and str(r[0].transaction_amount) == "2677.51"
    assert str(r[0].confirmed_fraud_rate_bps) == "5000.00" and str(r[0].fraud_loss_avoided) == "237.50"
    assert str(r[0].gold_quality_score) == "97.25"


def test_upsert_keeps_created_at_and_is_idempotent(spark):
    t0, t1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)
    target = spark.createDataFrame([(1, 10, t0), (2, 20, t0)], "k int, v int, created_at timestamp")
    updates = spark.createDataFrame([(2, 21), (3, 30)], "k int, v int")
    once = upsert_by_key(target, updates, ["k"], ["v"], "created_at", F.lit(t1))
    got = {r.k: (r.v, r.created_at) for r in once.collect()}
    assert got == {1: (10, t0), 2: (21, t0), 3: (30, t1)}
    twice = upsert_by_key(once, updates, ["k"], ["v"], "created_at", F.lit(dt.datetime(2026, 3, 1)))
    assert {r.k: (r.v, r.created_at) for r in twice.collect()} == got


def test_insert_if_absent_leaves_existing_rows(spark):
    target = spark.createDataFrame([("2026-06-30", "a", 1)], "d string, n string, v int")
    rows = spark.createDataFrame([("2026-06-30", "a", 2), ("2026-06-30", "b", 3), ("2026-06-30", "b", 3)],
                                 "d string, n string, v int")
    assert [tuple(r) for r in insert_if_absent(target, rows, ["d", "n"]).collect()] == [("2026-06-30", "b", 3)]


def test_regulatory_status(spark):
    mart = spark.createDataFrame([(dt.date(2026, 6, 8), 4, 1.0, 31.4, 98.0), (dt.date(2026, 6, 15), 4, 1.0, 31.4, 95.0),
                                  (dt.date(2026, 6, 22), 4, None, 31.4, None)],
                                 "report_week date, transaction_volume long, confirmed_fraud_rate_bps double, "
                                 "chargeback_rate_bps double, gold_quality_score double")
    got = {(str(r.report_week), r.metric_name): (r.metric_value, r.control_status) for r in regulatory_rows(mart).collect()}
    assert got[("2026-06-08", "gold_quality_score")] == (98.0, "passed")
    assert got[("2026-06-15", "transaction_volume")] == (4.0, "review")
    assert got[("2026-06-22", "confirmed_fraud_rate_bps")] == (None, "failed")
