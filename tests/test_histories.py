"""Merchant tiers, roll rates, rejected records and restated weeks on made-up rows."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

from pyspark.sql import functions as F

from risklake.functions.payload import TRANSACTION_COLUMNS
from risklake.operators.histories import merchant_tiers, periods
from risklake.operators.loans import roll_rates
from risklake.operators.restatement import compared, weekly_versions
from risklake.operators.transactions import parse_card_payloads

RECORDS = "topic string, kafka_partition int, kafka_offset bigint, event_key string, event_payload string, timestamp timestamp"


def records(spark, payloads, at=None):
    return spark.createDataFrame(
        [("card.transactions.raw", n % 2, n, None, p, (at or {}).get(n, datetime(2026, 6, 1) + timedelta(minutes=n))) for n, p in enumerate(payloads)],
        RECORDS)


def card(**fields):
    return json.dumps({"transaction_id": "t", "customer_id": "c", "amount": 1.5, "event_ts": "2026-06-01T10:00:00Z"} | fields)


def test_text_fields_take_strings_only(spark):
    payloads = [card(transaction_id=123), card(customer_id={"a": "b"}), card(region=True, currency=[1]), card(channel=None), card(region='x": 1'),
                card(amount="1.5"), '{"transaction_id": "t", "customer_id"  :\n 7}']
    rows = parse_card_payloads(records(spark, payloads)).orderBy("kafka_offset").select(*TRANSACTION_COLUMNS).collect()
    assert [r.transaction_id for r in rows] == [None, "t", "t", "t", "t", "t", "t"]
    assert [r.customer_id for r in rows] == ["c", None, "c", "c", "c", "c", None]
    assert [(r.region, r.currency, r.channel) for r in rows[2:5]] == [(None,) * 3, (None,) * 3, ('x": 1', None, None)]
    assert rows[5].amount is None and rows[0].amount == 1.5 and tuple(rows[0].asDict()) == TRANSACTION_COLUMNS


def test_periods_merge_equal_states_across_days(spark):
    chance, start = random.Random(2), datetime(2026, 1, 1)
    states = [(m, chance.choice(["low", "low", "high", None]), start + timedelta(hours=7 * n + len(m))) for m in ("a", "bb") for n in range(80)]
    expected = []
    for merchant in ("a", "bb"):
        own = [s for s in states if s[0] == merchant]
        starts = [s for before, s in zip([("", "nothing", None), *own], own) if s[1] != before[1]]
        expected += [(*s, following and following[2]) for s, following in zip(starts, [*starts[1:], None])]
    table = spark.createDataFrame(states, "merchant_id string, tier string, valid_from timestamp").repartition(5)
    assert sorted(map(tuple, periods(table, "merchant_id", "tier").collect()), key=str) == sorted(expected, key=str)


def test_tiers_start_with_the_list(spark):
    def change(merchant, value, at, kind="onboarding_risk_tier"):
        return json.dumps({"merchant_id": merchant, "change": kind, "new_value": value, "event_ts": at})

    payloads = [change("m1", "high", "2026-02-01T00:00:00Z"), change("m1", "low", "2026-02-01T00:00:00Z"), change("m1", "high", "2025-01-01T00:00:00Z"),
                change("m1", "high", "2026-03-01T00:00:00Z"), change("m1", "x", "2026-03-02T00:00:00Z", "name"), change("m2", None, "2026-04-01"), "{"]
    listed = spark.createDataFrame([("m1", "low", date(2026, 1, 1)), ("m1", "low", date(2026, 1, 1))],
                                   "merchant_id string, onboarding_risk_tier string, active_since date")
    found = merchant_tiers(listed, records(spark, payloads)).orderBy("merchant_id", "valid_from").collect()
    january, february, april = (datetime(2026, month, 1) for month in (1, 2, 4))
    assert [tuple(r) for r in found] == [("m1", "low", january, february), ("m1", "high", february, None), ("m2", None, april, None)]


def test_roll_rates_skip_months_without_payment(spark):
    rows = [("p1", "a", "2026-01-05", 0), ("p2", "a", "2026-01-20", 45), ("p3", "a", "2026-04-01", 90), ("p4", "b", "2026-04-01", 1),
            ("p5", "b", "2026-04-01", -3), ("p6", "c", "2026-04-30", None)]
    payments = spark.createDataFrame(rows, "payment_id string, loan_id string, day string, days_past_due int").withColumn("event_ts", F.col("day").cast("timestamp"))
    found = {(r.month.month, r.from_bucket, r.to_bucket): (r.loans, r.roll_rate) for r in roll_rates(payments).collect()}
    assert found == {(1, "new", "30-59"): (1, 1.0), (4, "30-59", "90+"): (1, 1.0), (4, "new", "current"): (1, 1.0)}


def test_late_records_restate_a_week(spark):
    payloads = [card(transaction_id="a"), card(transaction_id="b", amount=1000), card(transaction_id="a", amount=5), card(transaction_id="c", event_ts="2026-06-09")]
    late = datetime(2026, 6, 8)  # the Monday after the first week
    weeks = weekly_versions(records(spark, payloads, {1: late, 2: late, 3: datetime(2026, 6, 20)}))
    found = [tuple(map(str, r)) for r in compared(weeks, weeks.limit(0)).orderBy("report_week").collect()]
    assert found == [("2026-06-01", "1", "2", "1.50", "1001.50", "0.00", "5000.00", "True"),
                     ("2026-06-08", "0", "1", "0.00", "1.50", "None", "0.00", "True")]
    stored = weeks.withColumn("published_volume", F.lit(2).cast("bigint"))  # what an earlier run had published stays
    assert {r.published_volume for r in compared(weeks, stored).collect()} == {2}
