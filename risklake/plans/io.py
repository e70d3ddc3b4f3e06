"""Jobs around sources and sinks: exports, load metrics, schema evolution, incremental refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from risklake.functions.payload import TRANSACTION_SCHEMA
from risklake.operators.fraud import score_transactions
from risklake.operators.incremental import build_silver, refresh_silver
from risklake.operators.transactions import parse_card_payloads
from risklake.plans.common import card_records, silver, table
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.sources.silver import read_silver, write_silver
from risklake.session import output_path
from risklake.sources.files import event_envelopes, export_csv_batches, export_json_lines, publish_envelopes
from risklake.sources.landing import load_metrics as table_load_metrics
from risklake.sources.tables import read_table, write_table

REWARD_COLUMNS = ("reward_event_id", "customer_id", "transaction_id", "event_ts", "points_earned",
                  "points_redeemed", "reward_program")
EVOLUTION_CUTOFF = "2026-05-01 00:00:00"
REFRESH_CUTOFF = "2026-06-01 00:00:00"

SILVER_INCREMENTAL_REFRESH_SQL = f"""
SELECT transaction_id, customer_id, event_ts, amount, merchant_category, region, event_date, risk_band,
       customer_id_hash FROM ({SILVER_CARD_TRANSACTIONS_SQL})
"""


EVENT_ENVELOPE_EXPORT_SQL = f"""
SELECT 'card.transactions.raw' AS topic, transaction_id AS key,
  CAST(json_object(
    {", ".join(f"'{c}', {c}" for c in TRANSACTION_SCHEMA.names)}) AS VARCHAR) AS value
FROM ({SILVER_CARD_TRANSACTIONS_SQL})
"""

SCHEMA_EVOLUTION_APPEND_SQL = f"""
SELECT CASE WHEN ok THEN json_extract_string(event_payload, '$.transaction_id') END AS transaction_id,
  CASE WHEN ok AND json_type(event_payload, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(event_payload, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN ok AND "timestamp" >= TIMESTAMPTZ '{EVOLUTION_CUTOFF}+00'
       THEN json_extract_string(event_payload, '$.wallet_provider') END AS wallet_provider
FROM (SELECT *, coalesce(json_valid(event_payload), false) AS ok FROM card_events
      WHERE topic = 'card.transactions.raw')
"""

APPROX_EXACT_REACH_SQL = f"""
SELECT event_date, merchant_category, count(DISTINCT customer_id) AS customers, count(*) AS transactions
FROM ({SILVER_CARD_TRANSACTIONS_SQL}) GROUP BY ALL
"""


def json_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fraud scores written as JSON Lines and read back with an explicit schema."""
    return export_json_lines(score_transactions(silver(spark, source_dir)), output_path(spark, "fraud_scores_json"))


def event_envelope_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver rows published as keyed JSON envelopes for the card topic (file sink here)."""
    env = event_envelopes(silver(spark, source_dir))
    path = output_path(spark, "card_envelopes")
    publish_envelopes(env, path)
    return spark.read.schema(env.schema).json(path)


def csv_batched_export(spark: SparkSession, source_dir: str, batch_size: int = 10000) -> DataFrame:
    """Reward events as header CSV parts of at most ``batch_size`` rows; the manifest of parts."""
    path = output_path(spark, "reward_events_csv")
    manifest = export_csv_batches(table(spark, source_dir, "reward_events"), path, REWARD_COLUMNS, batch_size)
    manifest.write.mode("overwrite").json(f"{path}_manifest")
    return spark.read.schema(manifest.schema).json(f"{path}_manifest")


def load_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Operation, files and rows of each event_date partition of a Silver load, plus ALL."""
    path = output_path(spark, "silver_card_transactions")
    write_silver(silver(spark, source_dir), path)
    return table_load_metrics(spark, path, "event_date", "overwrite")


def schema_evolution_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write early card payloads, then append later ones that carry a new field."""
    records = card_records(spark, source_dir)
    cutoff = F.lit(EVOLUTION_CUTOFF).cast("timestamp")
    wide_schema = T.StructType(TRANSACTION_SCHEMA.fields + [T.StructField("wallet_provider", T.StringType())])
    early = parse_card_payloads(records.where(F.col("timestamp") < cutoff))
    late = (records.where(F.col("timestamp") >= cutoff)
            .select(F.from_json("event_payload", wide_schema).alias("p")).select("p.*"))
    path = output_path(spark, "silver_evolving")
    write_table(early.select(*TRANSACTION_SCHEMA.names), path)
    write_table(late, path, mode="append")
    return read_table(spark, path, merge_schema=True).select("transaction_id", "amount", "wallet_provider")


def silver_incremental_refresh(spark: SparkSession, source_dir: str, cutoff: str = REFRESH_CUTOFF) -> DataFrame:
    """Build Silver from arrivals before ``cutoff``, then refresh it with the rest."""
    records = card_records(spark, source_dir)
    before = records.where(F.col("timestamp") < F.lit(cutoff).cast("timestamp"))
    after = records.where(F.col("timestamp") >= F.lit(cutoff).cast("timestamp"))
    base = output_path(spark, "silver_incremental")
    build_silver(before, f"{base}/silver", f"{base}/keys")
    refresh_silver(spark, after, f"{base}/silver", f"{base}/keys")
    return read_silver(spark, f"{base}/silver").select(
        "transaction_id", "customer_id", "event_ts", "amount", "merchant_category", "region", "event_date",
        "risk_band", "customer_id_hash")


def approx_customer_reach(spark: SparkSession, source_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers (HyperLogLog++) and exact rows per date and category."""
    return silver(spark, source_dir).groupBy("event_date", "merchant_category").agg(
        F.approx_count_distinct("customer_id", rsd).alias("customers"), F.count(F.lit(1)).alias("transactions"))


def approx_amount_quantiles(spark: SparkSession, source_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of amount per category, and exact counts."""
    q = F.percentile_approx("amount", [0.5, 0.99], accuracy)
    return (silver(spark, source_dir).groupBy("merchant_category")
            .agg(q.alias("_q"), F.count(F.lit(1)).alias("transactions"))
            .select("merchant_category", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"),
                    "transactions"))
