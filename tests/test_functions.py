"""Column functions on small rows built here, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from risklake.functions.payload import event_date_from_text, parse_transaction
from risklake.functions.risk import (behavior_cluster, code_point_checksum, fraud_band, fraud_score,
                                     placeholder_score, placeholder_segment, reason_codes, risk_band)
from risklake.operators.assistant import route_topic


def test_risk_band_thresholds(spark):
    df = spark.createDataFrame([(900.0, 1), (900.01, 0), (1.0, 2), (1.0, 3), (1.0, 4), (1.0, None), (None, 5)],
                               "amount double, signals int")
    got = [r[0] for r in df.select(risk_band(F.col("amount"), F.col("signals"))).collect()]
    assert got == ["low", "high", "medium", "medium", "high", "low", "high"]


SAMPLE = [  # (amount, category, trust, present, signals) and the expected score, band and reasons
    (42.18, "Everyday grocery", 0.932, True, 0, 0.475, "medium", ["BASELINE_BEHAVIOR"]),
    (984.44, "Cross-border luxury resale", 0.284, False, 5, 0.99, "critical",
     ["AMOUNT_SPIKE", "MULTIPLE_RISK_SIGNALS", "LOW_DEVICE_TRUST", "CARD_NOT_PRESENT",
      "HIGH_RISK_MERCHANT_CATEGORY"]),
    (1432.77, "Digital gaming marketplaces", 0.351, False, 4, 0.99, "critical",
     ["AMOUNT_SPIKE", "MULTIPLE_RISK_SIGNALS", "CARD_NOT_PRESENT", "HIGH_RISK_MERCHANT_CATEGORY"]),
    (218.12, "Restaurants", 0.811, True, 1, 0.5916, "medium", ["BASELINE_BEHAVIOR"]),
    (0.0, None, None, None, None, 0.37, "low", ["CARD_NOT_PRESENT"]),
]


def test_fraud_score_band_and_reasons(spark):
    df = spark.createDataFrame([s[:5] for s in SAMPLE] + [(-5.0, None, None, None, None), (None, None, None, None, None)],
                               "amount double, cat string, trust double, present boolean, signals int")
    args = [F.col("amount"), F.col("signals"), F.col("trust"), F.col("present"), F.col("cat")]
    out = df.select(fraud_score(*args).alias("s"), reason_codes(*args).alias("r")).select(
        "s", fraud_band(F.col("s")).alias("b"), "r").collect()
    for row, exp in zip(out, SAMPLE):
        assert abs(row.s - exp[5]) < 1e-9 and row.b == exp[6] and row.r == exp[7]
    assert out[5].s is None and out[5].b is None
    assert out[6].s is None


def test_event_date_only_from_iso_prefix(spark):
    df = spark.createDataFrame([("2026-01-01T23:30:00-05:00",), ("2026/01/16 13:26:03",), ("",), (None,),
                                ("2026-02-30T00:00:00Z",)], "ts string")
    got = [r[0] for r in df.select(event_date_from_text(F.col("ts"))).collect()]
    assert [str(g) if g else None for g in got] == ["2026-01-01", None, None, None, None]


def test_parse_wrong_types_are_null(spark):
    # made-up payloads for the test: quoted amount, text TRUE, truncated JSON, an extra field
    df = spark.createDataFrame([('{"transaction_id":"T1","amount":"12.5","card_present":true}',),
                                ('{"transaction_id":"T2","amount":12,"card_present":"TRUE","memo":"x"}',),
                                ('{"transaction_id":"T3","amount":1',)], "p string")
    got = df.select(parse_transaction(F.col("p")).alias("s")).select("s.*").collect()
    assert (got[0].transaction_id, got[0].amount, got[0].card_present) == ("T1", None, True)
    assert (got[1].amount, got[1].card_present) == (12.0, None)
    assert got[2].transaction_id is None and got[2].amount is None


def test_behavior_cluster_cases(spark):
    df = spark.createDataFrame([(50001.0, 34.0, 200), (0.0, 71.0, 200), (0.0, 70.0, 141), (50000.0, 34.0, 140)],
                               "b double, r double, n int")
    got = [r[0] for r in df.select(behavior_cluster(F.col("b"), F.col("r"), F.col("n"))).collect()]
    assert got == ["relationship_growth", "risk_intervention", "digital_power_user", "core_banking"]


def test_placeholder_profile_matches_python(spark):
    ids = ["CUST-0000000007", "", "é😀x", "ABC"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    seed = code_point_checksum(F.col("id"))
    got = df.select(seed.alias("s"), placeholder_score(seed).alias("score"), placeholder_segment(seed).alias("seg")).collect()
    segments = ["Prime Reserve", "Everyday Plus", "Credit Starter", "Small Business Pro"]
    for i, r in zip(ids, got):
        s = sum(ord(c) for c in i) % 100
        assert r.s == s and r.score == max(12, min(96, s)) and r.seg == segments[s % 4]


def test_topic_route_priority(spark):
    df = spark.createDataFrame([("merchant fraud",), ("Transactions by channel",), ("chargeback",),
                                ("hello",), ("KPI summary",)], "q string")
    got = [r[0] for r in df.select(route_topic(F.col("q"))).collect()]
    assert got == ["gold.fraud_daily_kpis", "gold.transaction_volume_kpis", "gold.chargeback_kpis", None,
                   "warehouse.executive_risk_mart"]


def test_payload_parser_takes_only_standard_json(spark):
    from risklake.functions.payload import parse_transaction, timestamp_from_text

    # payloads made up for the test, most of them deliberately broken
    payloads = ['{"amount":"NaN"}', '{"amount":"Infinity"}', '{"amount":NaN}', "{'amount':1}", '{"amount":1.5}']
    rows = spark.createDataFrame([(p,) for p in payloads], "payload string")
    assert [r.a for r in rows.select(parse_transaction(rows.payload)["amount"].alias("a")).collect()] == [None] * 4 + [1.5]
    times = spark.createDataFrame([("10:15:00",), ("2026-01-02T10:15:00Z",), (None,)], "t string")
    assert [r.x is None for r in times.select(timestamp_from_text(times.t).alias("x")).collect()] == [True, False, True]
