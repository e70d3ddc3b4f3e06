"""Velocity features, purchase points, thresholds and outcomes against plain Python on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from risklake.operators.asof import monthly_balances, risk_features
from risklake.operators.outcomes import case_outcomes, chargeback_ratios
from risklake.operators.purchase_points import common_purchase_points
from risklake.operators.reach import daily_summaries, merged_summaries, reach, trailing_periods
from risklake.operators.thresholds import threshold_curve

START = datetime(2026, 3, 1)
SILVER = "transaction_id string, customer_id string, merchant_id string, event_ts string, amount double, event_date date"


@pytest.fixture(scope="module")
def paid():
    """One customer makes most payments, many of them at the same second or exactly an hour or a day apart."""
    chance = random.Random(11)
    moments = [START + timedelta(hours=h) for h in (0, 1, 24, 25, 48)] + [START + timedelta(seconds=chance.randrange(300_000)) for _ in range(60)]
    rows = []
    for n in range(400):
        customer = chance.choices(["busy", "rare", "late", ""], [8, 1, 1, 1])[0]
        at = None if n % 29 == 0 else chance.choice(moments)
        text = "not a time" if at is None else at.isoformat() + "Z"
        rows.append((f"t{n}", customer, chance.choice(["m1", "m2", "m3", None]), text, chance.choice([0.1, 7.25, 1e6]), START.date()))
    return rows


def times(rows):
    return {r[0]: None if r[3] == "not a time" else datetime.fromisoformat(r[3].rstrip("Z")) for r in rows}


def test_purchase_points_of_victims(spark):
    def day(n):
        return (START + timedelta(days=n)).isoformat()

    rows = [("a1", "a", "x", day(0)), ("a2", "a", "y", day(9)), ("a3", "a", "z", day(10)), ("a4", "a", "w", day(11)),
            ("b1", "b", "x", day(0)), ("c1", "c", "y", day(0)), ("c2", "c", "y", day(100)), ("d1", "", "x", day(0)), ("e1", "e", "x", "never")]
    silver = spark.createDataFrame(rows, "transaction_id string, customer_id string, merchant_id string, event_ts string")
    alerts = spark.createDataFrame([("a3", "confirmed"), ("a3", "confirmed"), ("c2", "confirmed"), ("b1", "Confirmed"), ("?", "confirmed")],
                                   "transaction_id string, case_status string")
    found = {r.merchant_id: (r.customers, r.victims, r.lift) for r in common_purchase_points(silver, alerts).collect()}
    # a's fraud was on day 10: x on day 0 and y on day 9 count, z and w don't.  c's only earlier visit was 100 days before.
    assert found == {"x": (2, 1, pytest.approx(0.5 / (2 / 3))), "y": (2, 1, pytest.approx(0.5 / (2 / 3))), "z": (1, 0, 0), "w": (1, 0, 0)}
    assert {r.lift for r in common_purchase_points(silver, alerts.limit(0)).collect()} == {None}


def test_reach_of_any_period_comes_from_daily_summaries(spark):
    chance = random.Random(1)
    rows = [(START.date() + timedelta(days=d), f"c{chance.randrange(3000)}") for d in range(20) for _ in range(1500)] + [(None, "c")]
    silver = spark.createDataFrame(rows, "event_date date, customer_id string")
    first = daily_summaries(silver.where("event_date < '2026-03-11' or customer_id > 'c2'"))
    late = daily_summaries(silver.where("event_date >= '2026-03-11' and customer_id <= 'c2'"))
    stored = merged_summaries(first, late).unionByName(first.join(late, "event_date", "left_anti"))
    for r in reach(stored, trailing_periods(stored, (1, 5, 20)).persist()).collect():
        held = [c for d, c in rows if d and r.start <= d <= r.period_end]
        assert r.transactions == len(held) and r.customers == pytest.approx(len(set(held)), rel=0.05)


def test_every_threshold_is_counted(spark):
    rows = [(f"t{n}", float(n), score) for n, score in enumerate([0.0, 0.29, 0.57, 0.5699, 0.99, None, 0.29])]
    scored = spark.createDataFrame(rows, "transaction_id string, amount double, fraud_score double")
    alerts = spark.createDataFrame([("t1", "confirmed"), ("t1", "confirmed"), ("t4", "confirmed"), ("t5", "confirmed"), ("t2", "open")],
                                   "transaction_id string, case_status string")
    curve = threshold_curve(scored, alerts).collect()
    assert [float(r.threshold) for r in sorted(curve)] == [n / 100 for n in range(100)]
    for r in curve:
        flagged = [x for x in rows if x[2] is not None and x[2] >= float(r.threshold)]
        caught = [x for x in flagged if x[0] in ("t1", "t4", "t5")]
        assert (r.flagged, r.caught, r.amount_caught, r.recall) == (len(flagged), len(caught), sum(x[1] for x in caught), len(caught) / 3)
        assert r.precision == (len(caught) / len(flagged) if flagged else None)
    assert {(r.flagged, r.precision, r.recall) for r in threshold_curve(scored.limit(0), alerts).collect()} == {(0, None, None)}


def test_outcomes_and_chargebacks_count_each_case_once(spark):
    silver = spark.createDataFrame([("t1", "m1", "2026-06-01"), ("t2", "m1", "2026-06-02"), ("t3", "m2", "2025-01-01"), ("t4", None, None)],
                                   "transaction_id string, merchant_id string, day string").withColumn("event_date", F.col("day").cast("date"))
    alerts = spark.createDataFrame(
        [("a1", "t1", "confirmed"), ("a1", "t1", "confirmed"), ("a2", "t1", "Confirmed"), ("a3", "t2", "cleared"), ("a4", "?", "confirmed")],
        "alert_id string, transaction_id string, case_status string").withColumns(
        {"event_ts": F.lit("2026-06-07 23:00:00").cast("timestamp"), "alert_type": F.lit("spike")})
    row, = case_outcomes(alerts, silver).collect()
    assert (str(row.report_week), *row[1:]) == ("2026-06-01", "spike", 3, 1, 1, 0, pytest.approx(1 / 3))
    chargebacks = spark.createDataFrame(
        [("c1", "t1", None, "fraud", "2026-06-30"), ("c1", "t1", None, "fraud", "2026-06-30"), ("c2", "t3", None, "quality", "2026-06-01"),
         ("c3", "?", "m1", "fraud", "2026-06-01"), ("c4", "?", None, "fraud", "2026-06-01"), ("c5", "t1", "m1", "fraud", "2026-01-01")],
        "chargeback_id string, transaction_id string, merchant_id string, dispute_reason string, day string").withColumn(
        "event_ts", F.col("day").cast("timestamp"))
    merchants = spark.createDataFrame([("m1", "low"), ("m1", "low")], "merchant_id string, onboarding_risk_tier string")
    found = {r.merchant_id: tuple(r)[1:] for r in chargeback_ratios(chargebacks, silver, merchants, "2026-06-30").collect()}
    assert found == {"m1": ("low", 2, 2, 10000.0, {"fraud": 2}), "m2": (None, 0, 1, None, {"quality": 1})}


def test_only_earlier_facts_reach_a_transaction(spark):
    def dated(rows, schema, *columns):
        return spark.createDataFrame(rows, schema).withColumns({c: F.col(c).cast("date" if c != "event_ts" else "timestamp") for c in columns})

    silver = dated([("t1", "a", "c", "2026-03-10"), ("t2", "a", "c", "2026-03-11"), ("t3", "a", "c", None), ("t4", None, "x", "2026-03-10")],
                   "transaction_id string, account_id string, customer_id string, event_date string", "event_date")
    balances = dated([("b1", "a", "2026-03-01", 5), ("b2", "a", "2026-03-10", 6), ("b3", "a", "2026-03-10", None)],
                     "balance_id string, account_id string, snapshot_date string, ledger_balance int", "snapshot_date")
    scores = dated([("r1", "c", "2026-03-09", 40), ("r2", "c", "2026-03-10", None)],
                   "risk_score_id string, customer_id string, snapshot_date string, fraud_risk_score int", "snapshot_date")
    disputes = dated([("k1", "c", "2026-03-09 23:59:59"), ("k1", "c", "2026-03-09 23:59:59"), ("k2", "c", "2026-03-10 00:00:00")],
                     "chargeback_id string, customer_id string, event_ts string", "event_ts")
    found = {r.transaction_id: tuple(r)[2:] for r in risk_features(silver, balances, scores, disputes).collect()}
    assert found == {"t1": (5, 9, 40, 1, 1), "t2": (None, 1, 40, 2, 2), "t3": (None,) * 5, "t4": (None, None, None, None, 0)}
    months = {str(r.month): tuple(r)[2:] for r in monthly_balances(balances, "2026-04-02").collect()}
    assert months == {"2026-03-01": (31, pytest.approx((9 * 5 + 22 * 6) / 31), 5), "2026-04-01": (2, 6.0, 6)}
