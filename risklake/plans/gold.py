"""Gold jobs: fraud KPIs, the file-path daily totals and the risk mix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.gold import gold_fraud_kpis as aggregate_fraud_kpis
from risklake.operators.gold import risk_mix as band_shares
from risklake.plans.common import silver
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.session import output_path
from risklake.sources.tables import read_table, write_table

GOLD_FRAUD_KPIS_SQL = f"""
SELECT event_date, region, merchant_category,
  count(*) AS transaction_count,
  sum(amount) AS transaction_amount,
  count(*) FILTER (WHERE risk_band = 'high') AS high_risk_transactions,
  avg(device_trust_score) AS avg_device_trust_score,
  CAST(round(CAST(10000 * count(*) FILTER (WHERE risk_band = 'high') AS DECIMAL(38, 6))
             / greatest(count(*), 1), 2) AS DOUBLE) AS risk_rate_bps
FROM ({SILVER_CARD_TRANSACTIONS_SQL})
GROUP BY ALL
"""

RISK_MIX_SQL = f"""
SELECT risk_band, count(*) AS transactions,
       count(*) / sum(count(*)) OVER () AS share
FROM ({SILVER_CARD_TRANSACTIONS_SQL}) GROUP BY risk_band
"""


def gold_fraud_kpis(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Silver to Gold fraud KPIs, overwritten partitioned by event_date."""
    gold = aggregate_fraud_kpis(silver(spark, source_dir, silver_path))
    path = output_path(spark, "gold_fraud_kpis")
    write_table(gold, path, ["event_date"])
    stored = read_table(spark, path)
    return stored.select("event_date", "region", "merchant_category", "transaction_count",
                         "transaction_amount", "high_risk_transactions",
                         "avg_device_trust_score", "risk_rate_bps"
                         ).withColumn("event_date", F.col("event_date").cast("date"))


def risk_mix(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Shares of Silver transactions per risk band."""
    return band_shares(silver(spark, source_dir, silver_path))
