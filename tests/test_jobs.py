"""Jobs over stored tables, reruns of lasting marts, and the assistant's and analysts' tables."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from helpers import spark_rows
from risklake.operators import incremental
from risklake.operators.assistant import APPROVED_AI_DATASETS, answer_audit
from risklake.operators.entities import ENTITY_SPECS, silver_entity
from risklake.operators.marts import masked_card_transactions, masked_customer_360
from risklake.plans import assistant, io, kpis
from risklake.plans.common import silver
from risklake.sources.silver import write_silver


@pytest.fixture
def small(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


def payload(tid: str, amount: float, event_ts: str) -> str:
    return json.dumps({"transaction_id": tid, "customer_id": f"C-{tid}", "event_ts": event_ts, "amount": amount})


def arrivals(spark, rows):
    """Card records (made up for the test) that arrive in the order given."""
    start = dt.datetime(2026, 6, 1)
    return spark.createDataFrame(
        [(payload(*row), start + dt.timedelta(minutes=at), 0, at) for at, row in enumerate(rows)],
        "event_payload string, timestamp timestamp, kafka_partition int, kafka_offset long")


def test_weekly_figures_read_only_their_dates_of_a_stored_silver(spark, small, scratch):
    write_silver(silver(spark, small), f"{scratch}/silver")
    found = kpis.executive_kpis_7d(spark, small, silver_path=f"{scratch}/silver")
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(event_date" in plan and "from_json" not in plan
    assert spark_rows(found) == spark_rows(kpis.executive_kpis_7d(spark, small))


def test_interrupted_refresh_adds_nothing_twice(spark, scratch, monkeypatch):
    paths = f"{scratch}/silver", f"{scratch}/keys"
    incremental.build_silver(arrivals(spark, [("T1", 1.0, "2026-06-01T01:00:00Z"), ("T2", 2.0, "2026-06-02T01:00:00Z")]), *paths)
    untouched = set(os.listdir(f"{paths[0]}/event_date=2026-06-01"))
    new = arrivals(spark, [("T2", 9.0, "2026-06-02T01:00:00Z"), ("T3", 3.0, "2026-06-02T02:00:00Z"), ("T4", 4.0, "not a date")])
    write = incremental.write_table

    def stop_before_keys(df, path, *args, **options):
        if path == paths[1]:
            raise RuntimeError("stopped")
        write(df, path, *args, **options)

    monkeypatch.setattr(incremental, "write_table", stop_before_keys)
    with pytest.raises(RuntimeError):
        incremental.refresh_silver(spark, new, *paths)
    monkeypatch.setattr(incremental, "write_table", write)
    for _ in range(2):
        incremental.refresh_silver(spark, new, *paths)
    stored = spark.read.parquet(paths[0]).select("transaction_id", "amount").collect()
    assert sorted(map(tuple, stored)) == [("T1", 1.0), ("T2", 2.0), ("T3", 3.0), ("T4", 4.0)]
    assert set(os.listdir(f"{paths[0]}/event_date=2026-06-01")) == untouched


def test_analysts_see_no_raw_customer(spark):
    rows = spark.createDataFrame([("T1", "C1", "A1", "hash"), ("T2", "C1", None, "hash")],
                                 "transaction_id string, customer_id string, account_id string, customer_id_hash string")
    masked = {r.transaction_id: r for r in masked_card_transactions(rows, "salt").collect()}
    assert "customer_id" not in masked["T1"] and masked["T1"].account_id.startswith("tok_") and masked["T2"].account_id is None
    mart = rows.where("transaction_id = 'T1'").select(F.sha2("customer_id", 256).alias("customer_id_hash"), F.lit(3).alias("n"))
    profiles = spark.createDataFrame([("C1", "Ann Made Up", "retail", "West", "ok")],
                                     "customer_id string, full_name string, segment string, home_region string, kyc_status string")
    row = masked_customer_360(mart, profiles).collect()[0].asDict()
    assert row.pop("customer_id_hash") and row == {"n": 3, "segment": "retail", "home_region": "West", "kyc_status": "ok"}


def test_entities_need_their_keys_and_appear_once(spark):
    spec = next(s for s in ENTITY_SPECS if s.key == "merchant_id")
    rows = spark.createDataFrame([("M1", "Fuel"), ("M1", "Fuel"), ("M1", "Hotels"), (None, "Fuel"), ("", "Fuel"), ("M2", None)],
                                 "merchant_id string, merchant_category string")
    assert [tuple(r) for r in silver_entity(rows, spec, "salt").collect()] == [("M1", "Fuel")]


def test_every_question_leaves_one_audit_row(spark):
    # made-up questions for the test
    requests = spark.createDataFrame([(1, "u1", "analyst", "fraud?"), (2, "u2", None, "hi")],
                                     "request_id long, user_id string, role string, question string"
                                     ).withColumn("requested_at", F.lit("2026-06-01").cast("timestamp"))
    answers = spark.createDataFrame([(1, False, False, ["a", "b"]), (2, True, None, None)],
                                    "request_id long, rejected boolean, refused boolean, citations array<string>")
    got = {r.request_id: r for r in answer_audit(answers, requests).collect()}
    assert (got[1].dataset, got[1].status, got[1].actor) == ("a,b", "success", "api:u1")
    assert (got[2].dataset, got[2].status, got[2].metadata["role"]) == ("unresolved_dataset_request", "refused", "")


def test_assistant_corpus_cites_its_datasets(spark, small):
    docs = {r.doc_id: r for r in assistant.metric_context_docs(spark, small).collect()}
    assert {"gold.fraud_daily_kpis", "gold.transaction_volume_kpis", "gold.data_quality_scorecards"} < set(docs)
    assert all(r.text and r.doc_id.startswith(r.dataset) for r in docs.values())
    approved = {r.dataset for r in assistant.approved_context_filter(spark, small).collect()}
    assert approved == {r.dataset for r in docs.values()} & set(APPROVED_AI_DATASETS)


def test_approximate_figures_stay_near_exact_ones(spark, small):
    rows = silver(spark, small).toPandas()
    reach = io.approx_customer_reach(spark, small).toPandas().set_index(["event_date", "merchant_category"])
    exact = rows.groupby(["event_date", "merchant_category"]).customer_id.nunique()
    assert (abs(reach.customers - exact.reindex(reach.index)) <= 0.05 * exact.reindex(reach.index)).mean() >= 0.95
    for r in io.approx_amount_quantiles(spark, small).collect():
        amounts = rows.amount[rows.merchant_category == r.merchant_category]
        assert r.transactions == len(amounts)
        for value, share in ((r.p50, 0.5), (r.p99, 0.99)):
            low, high = (amounts < value).sum(), (amounts <= value).sum()
            assert low - 1 - 0.01 * len(amounts) <= share * len(amounts) <= high + 1 + 0.01 * len(amounts)
