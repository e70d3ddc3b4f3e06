"""Silver and Gold card operators on small rows built here, with odd cases."""

from __future__ import annotations

import datetime as dt
import json


from risklake.operators.gold import gold_fraud_kpis
from risklake.operators.transactions import (daily_totals_from_text, silver_transactions,
                                             silver_transactions_from_text, valid_transactions,
                                             parse_card_payloads)

TOPIC = "card.transactions.raw"


def payload(tid, cust, amount, ts="2026-06-09T10:00:00Z", signals=0, category="Restaurants", **extra):
    d = {"transaction_id": tid, "customer_id": cust, "account_id": "A", "merchant_id": "M", "event_ts": ts,
         "amount": amount, "currency": "USD", "merchant_category": category, "channel": "tap", "region": "West",
         "authorization_status": "approved", "device_trust_score": 0.5, "card_present": True,
         "risk_signal_count": signals}
    d.update(extra)
    return json.dumps(d)


def records(spark, rows):
    """(offset, arrival second, payload) rows of partition 0, made up for the test."""
    base = dt.datetime(2026, 6, 9, 12, 0, 0)
    data = [(TOPIC, 0, off, None, p, base + dt.timedelta(seconds=sec)) for off, sec, p in rows]
    return spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset long, event_key string, "
                                       "event_payload string, timestamp timestamp")


def test_invalid_first_copy_removes_later_valid_copy(spark):
    df = records(spark, [(0, 1, payload("T1", None, 10.0)), (1, 2, payload("T1", "C1", 10.0)),
                         (2, 3, payload("T2", "C2", 5.0)), (3, 4, payload("T2", "C2", 7.0)),
                         (4, 5, '{"transaction_id":"T3","amount":1'), (5, 6, payload(None, "C3", 1.0)),
                         (6, 7, payload("T4", "", 0.0)), (7, 8, payload("T5", "C5", -0.01))])
    got = {r.transaction_id: r for r in silver_transactions(df).collect()}
    assert set(got) == {"T2", "T4"}
    assert got["T2"].amount == 5.0 and got["T4"].customer_id == ""


def test_earliest_arrival_breaks_ties_by_partition_and_offset(spark):
    base = dt.datetime(2026, 6, 9, 12, 0, 0)
    data = [(TOPIC, 2, 5, None, payload("T1", "C", 1.0), base), (TOPIC, 1, 9, None, payload("T1", "C", 2.0), base),
            (TOPIC, 1, 3, None, payload("T1", "C", 3.0), base)]
    df = spark.createDataFrame(data, "topic string, kafka_partition int, kafka_offset long, event_key string, "
                                     "event_payload string, timestamp timestamp")
    assert [r.amount for r in silver_transactions(df).collect()] == [3.0]


def test_valid_filter_edge_cases(spark):
    df = records(spark, [(0, 0, payload("T1", "C", 0.0)), (1, 0, payload("", "C", 1.0)),
                         (2, 0, payload("T3", "C", None)), (3, 0, payload("T4", None, 1.0)),
                         (4, 0, '{"broken'), (5, 0, payload("T6", "C", -0.01))])
    got = sorted(r.transaction_id for r in valid_transactions(parse_card_payloads(df)).collect())
    assert got == ["", "T1"]


def test_gold_groups_and_rates(spark):
    df = records(spark, [(0, 0, payload("T1", "C", 1200.0, category="Cross-border luxury resale")),
                         (1, 0, payload("T2", "C", 10.0)), (2, 0, payload("T3", "C", 10.0, category="restaurants ")),
                         (3, 0, payload("T4", "C", 10.0, ts="junk"))])
    gold = {(str(r.event_date), r.merchant_category): r for r in gold_fraud_kpis(silver_transactions(df)).collect()}
    assert gold[("2026-06-09", "Cross-border luxury resale")].risk_rate_bps == 10000.0
    assert gold[("2026-06-09", "Restaurants")].risk_rate_bps == 0.0
    assert ("2026-06-09", "restaurants ") in gold and ("None", "Restaurants") in gold
    assert sum(r.transaction_count for r in gold.values()) == 4


def test_text_path_keeps_negatives_and_first_seen(spark):
    cols = ["transaction_id", "customer_id", "account_id", "merchant_id", "event_ts", "amount", "currency",
            "merchant_category", "channel", "region", "authorization_status", "device_trust_score",
            "card_present", "risk_signal_count"]
    rows = [("T1", "", "", "", "2026-06-09T01:00:00Z", "-5", "", "", "", "", "", "", "", "", 1),
            ("T1", "C", "", "", "2026-06-09T01:00:00Z", "950", "", "", "", "", "", "", "", "", 2),
            ("", "C", "", "", "2026-06-09", "1", "", "", "", "", "", "", "", "", 3),
            ("T2", "C", "", "", "2026-06-10T00:00:00Z", "", "", "", "", "", "", "", "", "3", 4),
            ("T3", "C", "", "", "", "1000.005", "", "", "", "", "", "", "", "", 5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in cols) + ", seq long")
    silver = silver_transactions_from_text(df, ["seq"], "demo-salt")
    got = {r.transaction_id: r for r in silver.collect()}
    assert set(got) == {"T1", "T2", "T3"}
    assert got["T1"].amount == "-5" and got["T1"].risk_band == "low"
    assert got["T2"].risk_band == "medium" and got["T3"].risk_band == "high"
    totals = {r.business_date: r for r in daily_totals_from_text(silver).collect()}
    assert str(totals["2026-06-09"].amount) == "-5.00" and totals[""].transactions == 1
    assert str(totals[""].risk_rate_bps) == "10000.00"
