"""Search, answers and report checks against brute-force Python on small rows built here."""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import functions as F

from risklake.operators import retrieval
from risklake.operators.assistant import governed_answers
from risklake.operators.retrieval import add_to_index, cosine_scores, load_index, save_index, term_counts, top_k

DOCS = [(1, "Fraud rate is 12 bps and fraud loss is low."), (2, "The volume of the week."),
        (3, "Éclair _x_ FRAUD fraud"), (4, ""), (5, None), (6, "the the the week")]
QUERIES = [(10, "weekly fraud trends?"), (11, "the week"), (12, "nothing matches zzz")]


def brute(q: str, d: str) -> float:
    a, b = (Counter(t.lower() for t in re.findall(r"[a-zA-Z0-9_]+", text or "")) for text in (q, d))
    num = sum(a[t] * b[t] for t in set(a) & set(b))
    na, nb = math.sqrt(sum(v * v for v in a.values())), math.sqrt(sum(v * v for v in b.values()))
    return 0.0 if na == 0 or nb == 0 else num / (na * nb)


def test_cosine_and_top_k_match_brute_force(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    qs = spark.createDataFrame(QUERIES, "doc_id long, text string")
    scores = cosine_scores(term_counts(qs), term_counts(docs))
    got = {(r.query_id, r.doc_id): r.score for r in scores.collect()}
    want = {(q, d): brute(qt, dt) for q, qt in QUERIES for d, dt in DOCS if brute(qt, dt) > 0}
    assert got.keys() == want.keys() and all(abs(got[k] - want[k]) < 1e-12 for k in want)
    best = top_k(scores, 2).collect()
    for q, _ in QUERIES:
        ranked = sorted(((-s, d) for (qq, d), s in want.items() if qq == q))[:2]
        assert [(r.doc_id, r.rank) for r in sorted(best, key=lambda r: r.rank) if r.query_id == q] == \
            [(d, i + 1) for i, (_, d) in enumerate(ranked)]


def test_tasks_get_a_bounded_share_of_the_text(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PART_CHARS", 100)
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words of some length").alias("text"))
    assert term_counts(docs).select(F.spark_partition_id()).distinct().count() > 5


def test_scores_do_not_depend_on_the_parts(spark, monkeypatch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    qs = spark.createDataFrame(QUERIES, "doc_id long, text string")
    whole = cosine_scores(term_counts(qs), term_counts(docs)).collect()
    monkeypatch.setattr(retrieval, "PART_CHARS", 10)
    assert sorted(cosine_scores(term_counts(qs), term_counts(docs)).collect()) == sorted(whole)


def test_a_repeated_document_is_counted_once_over_all_parts(spark, monkeypatch):
    monkeypatch.setattr(retrieval, "PART_CHARS", 10)
    docs = spark.createDataFrame([(1, "a few words")] * 20 + [(2, "a")], "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, term_counts(docs).collect())) == [(1, "a", 20), (1, "few", 20), (1, "words", 20), (2, "a", 1)]


def test_index_is_written_by_many_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(retrieval, "PART_CHARS", 100)
    save_index(spark.range(50).select(F.col("id").alias("doc_id"), F.lit("some words of some length").alias("text")), f"{scratch}/idx")
    assert spark.read.parquet(f"{scratch}/idx/postings").select("_metadata.file_path").distinct().count() > 5


def test_index_round_trip_and_missing_index(spark, scratch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    save_index(docs, f"{scratch}/idx")
    postings, norms = load_index(spark, f"{scratch}/idx")
    assert sorted(map(tuple, postings.collect())) == sorted(map(tuple, term_counts(docs).collect()))
    assert {r.doc_id: r.terms for r in norms.collect()}[4] == 0
    p2, n2 = load_index(spark, f"{scratch}/missing")
    assert p2.count() == 0 and n2.count() == 0


def test_documents_can_be_added_in_any_order(spark, scratch):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string")
    save_index(docs, f"{scratch}/whole")
    save_index(docs.where("doc_id > 4"), f"{scratch}/grown")
    for part in ("doc_id < 3", "false", "doc_id in (3, 4)", "doc_id < 3"):  # one batch is empty, one comes twice
        add_to_index(docs.where(part), f"{scratch}/grown")
    term_counts(docs).withColumn("batch", F.lit("stopped")).write.mode("append").partitionBy("batch").parquet(f"{scratch}/grown/postings")
    for grown, whole in zip(load_index(spark, f"{scratch}/grown"), load_index(spark, f"{scratch}/whole")):
        assert sorted(map(tuple, grown.collect())) == sorted(map(tuple, whole.collect()))


def test_governed_answer_cases(spark):
    docs = spark.createDataFrame([
        ("gold.fraud_daily_kpis", "gold.fraud_daily_kpis", "Fraud trend: confirmed fraud rate is 12 bps.", 1),
        ("gold.transaction_volume_kpis", "gold.transaction_volume_kpis", "Transaction volume for the week.", 2)],
        "doc_id string, dataset string, text string, seq long")
    # made-up questions for the test
    reqs = spark.createDataFrame([(1, "What are the weekly fraud trends?"), (2, "chargeback"), (3, "hello there"),
                                  (4, "hi"), (5, "x" * 801), (6, "What are the weekly fraud trends?")],
                                 "request_id long, question string")
    got = {r.request_id: r for r in governed_answers(reqs, docs).collect()}
    assert not got[1].refused and got[1].confidence == 0.88
    assert got[1].citations == ["gold.fraud_daily_kpis", "gold.transaction_volume_kpis"]
    assert got[1].answer.startswith("Fraud trend") and got[6].answer == got[1].answer
    assert got[2].refused and got[2].confidence == 0.1 and got[2].citations == ["gold.chargeback_kpis"]
    assert got[3].refused and got[3].confidence == 0.0 and got[3].citations == []
    assert got[4].rejected and got[5].rejected and got[4].refused is None
