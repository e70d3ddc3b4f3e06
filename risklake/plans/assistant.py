"""Assistant jobs: document search, the metric corpus, routed and cited answers, and reports."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators import assistant as A
from risklake.operators import kpis as K
from risklake.operators import reports as R
from risklake.operators import retrieval as T
from risklake.operators.marts import PIPELINE_SLA_PERCENT, insert_if_absent
from risklake.operators.quality import scorecards
from risklake.operators.transactions import deduplicated_payload_text
from risklake.plans.common import card_records, stored_silver, table
from risklake.plans.governance import chat_requests
from risklake.plans.marts import executive_risk_mart
from risklake.session import output_path, read_input
from risklake.sources.tables import read_table, write_table

AS_OF = "2026-06-30"

_TOKENS_SQL = """
SELECT doc_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token FROM documents
"""

TERM_COUNTS_SQL = f"SELECT doc_id, token, count(*) AS tf FROM ({_TOKENS_SQL}) GROUP BY ALL"

TERM_POSTINGS_INDEX_SQL = f"""
SELECT d.doc_id, coalesce(p.terms, 0) AS terms, coalesce(p.norm, 0.0) AS norm
FROM documents d LEFT JOIN (SELECT doc_id, count(*) AS terms, sqrt(sum(tf * tf)) AS norm
                            FROM ({TERM_COUNTS_SQL}) GROUP BY doc_id) p USING (doc_id)
"""

DOCUMENT_COSINE_SCORES_SQL = f"""
WITH d AS ({TERM_COUNTS_SQL}),
q AS (SELECT item_id, token, count(*) AS tf FROM (
        SELECT item_id, lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS token FROM benchmark)
      GROUP BY ALL),
dn AS (SELECT doc_id, sqrt(sum(tf * tf)) AS norm FROM d GROUP BY 1),
qn AS (SELECT item_id, sqrt(sum(tf * tf)) AS norm FROM q GROUP BY 1)
SELECT item_id, doc_id, sum(q.tf * d.tf) / (any_value(qn.norm) * any_value(dn.norm)) AS score
FROM q JOIN d USING (token) JOIN qn USING (item_id) JOIN dn USING (doc_id)
GROUP BY item_id, doc_id
"""

DOCUMENT_SEARCH_TOP_K_SQL = f"""
SELECT item_id, CAST(rank AS INTEGER) AS rank, doc_id, round(score, 4) AS score FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS rank
  FROM ({DOCUMENT_COSINE_SCORES_SQL}) WHERE score > 0) WHERE rank <= 4
"""

QUESTION_TOPIC_ROUTE_SQL = "SELECT request_id, CASE " + " ".join(
    f"WHEN contains(lower(question), '{k}') THEN '{d}'" for k, d in A.TOPIC_ROUTES
) + " END AS dataset FROM assistant_requests WHERE request_type = 'chat'"


def term_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lower-cased ASCII word tokens counted per document."""
    return T.term_counts(table(spark, source_dir, "documents"))


def term_postings_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build, store and reload the postings and norms of the document table."""
    path = output_path(spark, "search_index")
    T.save_index(table(spark, source_dir, "documents"), path)
    _, norms = T.load_index(spark, path)
    return norms


def document_cosine_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cosine of raw term counts for each benchmark query and each document sharing a token."""
    docs, queries = read_input(spark, source_dir, "documents"), read_input(spark, source_dir, "benchmark")
    scores = T.cosine_scores(T.term_counts(queries, "item_id"), T.term_counts(docs))
    return scores.select(F.col("query_id").alias("item_id"), "doc_id", "score")


def document_search_top_k(spark: SparkSession, source_dir: str, k: int = 4, index_path: str | None = None) -> DataFrame:
    """The best k documents per benchmark query with a score above zero.

    Searches the index stored at ``index_path``, else the documents themselves.
    """
    queries = T.term_counts(read_input(spark, source_dir, "benchmark"), "item_id")
    postings = T.load_index(spark, index_path)[0] if index_path else T.term_counts(read_input(spark, source_dir, "documents"))
    best = T.top_k(T.cosine_scores(queries, postings), k)
    return best.select(F.col("query_id").alias("item_id"), "rank", "doc_id", F.round("score", 4).alias("score"))


def metric_documents(silver: DataFrame, card: DataFrame, alerts: DataFrame, merchants: DataFrame,
                     as_of: str = AS_OF) -> DataFrame:
    """Gold KPIs rendered as sentences, each tagged with the dataset it cites.

    Fraud, volume and quality facts come from the seven days ending at ``as_of``; there is one
    sentence per merchant category of the merchant risk KPIs.  ``seq`` is the insertion order.
    """
    spark = card.sparkSession
    empty_cb = spark.createDataFrame([], "transaction_id string")
    kpi = K.executive_kpis_7d(silver, alerts, empty_cb, merchants, as_of)
    quality = scorecards(deduplicated_payload_text(card), ["event_date"]).where(
        K.in_current(F.col("event_date"), as_of)).agg(F.min("score").alias("q"))
    fraud = F.concat(F.lit("Confirmed fraud in the past week: "),
                     F.coalesce(F.col("confirmed_fraud_rate_bps").cast("string"), F.lit("n/a")),
                     F.lit(" per 10,000 transactions; prevented fraud loss in USD: "), F.format_number("fraud_loss_avoided_7d", 2),
                     F.lit("; active merchants with a high risk tier: "), F.col("high_risk_merchants").cast("string"), F.lit("."))
    volume = F.concat(F.lit("Card transaction volume in the past week: "),
                      F.format_number("transaction_volume_7d", 0), F.lit(" transactions, with a total amount in USD of "),
                      F.format_number("transaction_amount_7d", 2), F.lit("."))
    facts = kpi.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("doc_id"), F.lit(name).alias("dataset"), text.alias("text"), F.lit(seq).alias("seq"))
        for seq, name, text in ((1, "gold.fraud_daily_kpis", fraud), (2, "gold.transaction_volume_kpis", volume))])))
    qual = quality.select(
        F.lit("gold.data_quality_scorecards").alias("doc_id"), F.lit("gold.data_quality_scorecards").alias("dataset"),
        F.concat(F.lit("Lowest daily data quality score in the past week: "), F.coalesce(F.col("q").cast("string"), F.lit("n/a")),
                 F.lit("; share of pipeline runs within their SLA: "), F.lit(f"{PIPELINE_SLA_PERCENT:.2f}"), F.lit("%.")).alias("text"),
        F.lit(3).alias("seq"))
    cats = K.merchant_risk_kpis(silver, as_of).select(
        F.concat(F.lit("gold.merchant_risk_kpis::"), F.col("category")).alias("doc_id"),
        F.lit("gold.merchant_risk_kpis").alias("dataset"),
        F.concat(F.lit("Risk of merchants in "), F.col("category"), F.lit(": mean fraud score "),
                 F.col("risk_score").cast("string"), F.lit(", weekly change in volume "),
                 F.coalesce(F.col("volume_delta_pct").cast("string"), F.lit("n/a")), F.lit("%.")).alias("text"),
        (F.lit(3) + F.col("rank")).alias("seq"))
    return facts.unionByName(qual).unionByName(cats).withColumn("seq", F.col("seq").cast("long"))


def _corpus(spark: SparkSession, source_dir: str) -> DataFrame:
    """The metric corpus, stored because the search reads it several times.

    Silver is stored first, as the KPIs read it several times.
    """
    docs = metric_documents(stored_silver(spark, source_dir), card_records(spark, source_dir),
                            table(spark, source_dir, "fraud_alerts"), table(spark, source_dir, "merchants"))
    path = output_path(spark, "metric_context_docs")
    write_table(docs, path)
    return read_table(spark, path).select("doc_id", "dataset", "text", "seq")


def metric_context_docs(spark: SparkSession, source_dir: str) -> DataFrame:
    """The assistant's retrieval corpus: cited metric sentences, stored as a table."""
    return _corpus(spark, source_dir)


def approved_context_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Corpus documents of approved datasets only."""
    return A.approved_documents(_corpus(spark, source_dir)).select("doc_id", "dataset")


def question_topic_route(spark: SparkSession, source_dir: str) -> DataFrame:
    """The dataset each chat question routes to by keyword priority."""
    return chat_requests(spark, source_dir).select("request_id", A.route_topic(F.col("question")).alias("dataset"))


def _append_new(df: DataFrame, path: str, key: str) -> None:
    spark = df.sparkSession
    try:
        existing = read_table(spark, path)
    except AnalysisException:  # first append creates the table
        existing = spark.createDataFrame([], df.schema)
    write_table(insert_if_absent(existing, df, [key]), path, mode="append")


def answer_chat_requests(spark: SparkSession, source_dir: str, audit_dir: str) -> DataFrame:
    """Answer chat requests; append answer-audit rows and audit events under ``audit_dir``."""
    requests = chat_requests(spark, source_dir)
    answers = A.governed_answers(requests, _corpus(spark, source_dir))
    answers_path = f"{audit_dir}/answers"
    write_table(answers, answers_path)
    answers = read_table(spark, answers_path)
    audit = A.answer_audit(answers, requests)
    _append_new(audit, f"{audit_dir}/ai_answer_audit", "request_id")
    events = audit.select(
        F.col("metadata")["audit_event_id"].alias("event_id"), "actor", "action", "dataset", "status",
        F.col("created_at").alias("timestamp"),
        F.create_map(F.lit("role"), F.col("metadata")["role"],
                     F.lit("question_hash"), F.col("question_hash")).alias("metadata"))
    _append_new(events, f"{audit_dir}/audit_events", "event_id")
    return answers


def governed_chat_answers(spark: SparkSession, source_dir: str, audit_dir: str | None = None) -> DataFrame:
    """Cited answers or refusals for every chat request, with audit rows appended under ``audit_dir``."""
    return answer_chat_requests(spark, source_dir, audit_dir or output_path(spark, "assistant_audit"))


def answer_audit_rows(spark: SparkSession, source_dir: str, audit_dir: str | None = None) -> DataFrame:
    """The answer-audit table after answering the chat requests; a lasting ``audit_dir`` keeps earlier rows."""
    audit_dir = audit_dir or output_path(spark, "assistant_audit")
    answer_chat_requests(spark, source_dir, audit_dir)
    return read_table(spark, f"{audit_dir}/ai_answer_audit")


def _reports(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    mart = executive_risk_mart(spark, source_dir)
    reports = R.weekly_report_text(mart)
    checks = R.check_numbers(reports, R.metric_values(mart))
    return mart, reports, checks


def weekly_risk_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Markdown report per week with its validation result."""
    _, reports, checks = _reports(spark, source_dir)
    return reports.join(checks, "report_week")


def report_number_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Numbers in each weekly report that match no metric of its week."""
    return _reports(spark, source_dir)[2]


def executive_report_requests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each report request answered with the selected week's metrics and validation status."""
    mart, _, checks = _reports(spark, source_dir)
    requests = table(spark, source_dir, "assistant_requests").where(F.col("request_type") == "report")
    return R.report_requests(requests, mart, checks)
