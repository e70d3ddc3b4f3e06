"""The governed assistant: metric documents, topic routing, cited answers and their audit rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklake.operators.retrieval import cosine_scores, term_counts, top_k

# Keywords tested on the lower-cased question in this priority, with the dataset each routes to.
TOPIC_ROUTES = (
    ("fraud", "gold.fraud_daily_kpis"),
    ("merchant", "gold.merchant_risk_kpis"),
    ("transaction", "gold.transaction_volume_kpis"),
    ("customer", "gold.customer_360"),
    ("chargeback", "gold.chargeback_kpis"),
    ("regional", "gold.regional_risk_kpis"),
    ("quality", "gold.data_quality_scorecards"),
    ("pipeline", "gold.pipeline_observability"),
    ("kpi", "warehouse.executive_risk_mart"),
)

# Gold datasets the catalog approves for AI use.
APPROVED_AI_DATASETS = ("gold.fraud_daily_kpis", "gold.customer_360", "gold.data_quality_scorecards")

MIN_QUESTION_CHARS = 3
MAX_QUESTION_CHARS = 800

NO_TOPIC_ANSWER = "No approved dataset covers this question, so it was not answered."


def route_topic(question: Column) -> Column:
    """The dataset of the first keyword (by priority, not position) in the question, else NULL."""
    q = F.lower(question)
    return F.coalesce(*[F.when(q.contains(k), F.lit(d)) for k, d in TOPIC_ROUTES], F.lit(None).cast("string"))


def approved_documents(docs: DataFrame) -> DataFrame:
    """Only documents of approved Gold datasets with AI use allowed."""
    return docs.where(F.col("dataset").isin(*APPROVED_AI_DATASETS))


def governed_answers(requests: DataFrame, docs: DataFrame, k: int = 3) -> DataFrame:
    """Answer each question from the top ``k`` documents, or refuse it.

    Identical questions are searched once: distinct question texts are scored against the
    document postings and the answers joined back to every request.
    """
    q = requests.select("request_id", "question", F.sha2("question", 256).alias("key"))
    length_ok = F.length("question").between(MIN_QUESTION_CHARS, MAX_QUESTION_CHARS)
    distinct_q = q.where(length_ok).select("key", "question").dropDuplicates(["key"])
    hits = top_k(cosine_scores(term_counts(distinct_q, "key", "question"), term_counts(docs, "doc_id", "text")),
                 k, tie_col="doc_id")
    hit_docs = hits.join(docs.select("doc_id", "text", "dataset"), "doc_id")
    per_q = hit_docs.groupBy(F.col("query_id").alias("key")).agg(
        F.array_sort(F.collect_list(F.struct("rank", "text"))).alias("_ranked"),
        F.array_sort(F.array_distinct(F.collect_list("dataset"))).alias("_cited"),
        F.count(F.lit(1)).alias("_n"))
    answered = distinct_q.select("key").join(per_q, "key", "left")
    topic = route_topic(F.col("question"))
    joined = q.join(answered, "key", "left").withColumn("_topic", topic)
    n = F.coalesce(F.col("_n"), F.lit(0))
    rejected = ~F.coalesce(length_ok, F.lit(False))
    refused = F.col("_topic").isNull() | (n == 0)
    empty = F.array().cast("array<string>")
    return joined.select(
        "request_id",
        rejected.alias("rejected"),
        F.when(~rejected, refused).alias("refused"),
        F.when(rejected, F.lit(None).cast("double"))
         .when(F.col("_topic").isNull(), F.lit(0.0))
         .when(n == 0, F.lit(0.1))
         .otherwise(F.round(F.least(F.lit(0.96), F.lit(0.72) + F.lit(0.08) * n), 2)).alias("confidence"),
        F.when(rejected, F.lit(None).cast("array<string>"))
         .when(F.col("_topic").isNull(), empty)
         .when(n == 0, F.array(F.col("_topic")))
         .otherwise(F.col("_cited")).alias("citations"),
        F.when(rejected, F.lit(None).cast("string"))
         .when(F.col("_topic").isNull(), F.lit(NO_TOPIC_ANSWER))
         .when(n == 0, F.concat(F.lit("Nothing in the approved documents matches this question about "),
                                F.col("_topic"), F.lit(".")))
         .otherwise(F.array_join(F.transform("_ranked", lambda s: s["text"]), " ")).alias("answer"),
    )


def answer_audit(answers: DataFrame, requests: DataFrame) -> DataFrame:
    """One audit row per answered or refused question, with citations and a question hash."""
    r = requests.select("request_id", "user_id", "role", "question", "requested_at")
    a = answers.join(r, "request_id")
    refused = F.coalesce(F.col("refused"), F.col("rejected"))
    audit_id = F.concat(F.lit("ai-audit-"), F.substring(F.sha2(F.col("request_id").cast("string"), 256), 1, 12))
    return a.select(
        "request_id",
        F.concat(F.lit("api:"), F.col("user_id")).alias("actor"),
        F.lit("ask_governed_chatbot").alias("action"),
        F.when(F.size(F.coalesce("citations", F.array().cast("array<string>"))) > 0,
               F.array_join("citations", ",")).otherwise(F.lit("unresolved_dataset_request")).alias("dataset"),
        F.when(refused, F.lit("refused")).otherwise(F.lit("success")).alias("status"),
        F.sha2(F.col("question"), 256).alias("question_hash"),
        F.create_map(F.lit("role"), F.coalesce(F.col("role"), F.lit("")),
                     F.lit("audit_event_id"), audit_id).alias("metadata"),
        F.col("requested_at").alias("created_at"),
    )
