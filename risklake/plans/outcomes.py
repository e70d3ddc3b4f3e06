"""Follow-up jobs: alert outcomes, merchant chargebacks and customer reach."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.outcomes import case_outcomes, chargeback_ratios
from risklake.operators.reach import daily_summaries, merged_summaries, reach, trailing_periods
from risklake.plans.common import silver, stored_silver, table
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.session import output_path
from risklake.sources.tables import read_table, write_table

AS_OF = "2026-06-30"

ALERT_CASE_OUTCOMES_SQL = f"""
WITH a AS (
  SELECT alert_id, min((event_ts, alert_type, case_status)) AS a FROM fraud_alerts
  WHERE transaction_id IN (SELECT transaction_id FROM ({SILVER_CARD_TRANSACTIONS_SQL})) GROUP BY 1
), e AS (SELECT a[1] AS event_ts, a[2] AS alert_type, a[3] AS case_status FROM a)
SELECT CAST(date_trunc('week', event_ts) AS DATE) AS report_week, alert_type, count(*) AS opened,
  count(*) FILTER (WHERE case_status = 'confirmed') AS confirmed, count(*) FILTER (WHERE case_status = 'cleared') AS cleared,
  count(*) FILTER (WHERE case_status = 'escalated') AS escalated,
  count(*) FILTER (WHERE case_status = 'confirmed') / count(*) AS confirmed_share
FROM e GROUP BY 1, 2
"""

MERCHANT_CHARGEBACK_RATIO_SQL = f"""
WITH s AS ({SILVER_CARD_TRANSACTIONS_SQL}),
c AS (
  SELECT DISTINCT chargeback_id, coalesce(c.merchant_id, s.merchant_id) AS merchant_id, dispute_reason
  FROM chargebacks c LEFT JOIN s USING (transaction_id)
  WHERE CAST(c.event_ts AS DATE) BETWEEN DATE '{AS_OF}' - 90 AND DATE '{AS_OF}'
), r AS (
  SELECT merchant_id, sum(n) AS chargebacks, map_from_entries(list((dispute_reason, n))) AS dispute_reasons
  FROM (SELECT merchant_id, dispute_reason, count(*) AS n FROM c WHERE merchant_id IS NOT NULL GROUP BY ALL) GROUP BY 1
), v AS (
  SELECT merchant_id, count(*) AS transactions FROM s
  WHERE event_date BETWEEN DATE '{AS_OF}' - 90 AND DATE '{AS_OF}' AND merchant_id IS NOT NULL GROUP BY 1
), m AS (SELECT merchant_id, min(onboarding_risk_tier) AS onboarding_risk_tier FROM merchants GROUP BY 1)
SELECT merchant_id, onboarding_risk_tier, coalesce(transactions, 0) AS transactions, CAST(coalesce(chargebacks, 0) AS BIGINT) AS chargebacks,
  10000.0 * coalesce(chargebacks, 0) / transactions AS chargeback_rate_bps, coalesce(dispute_reasons, MAP {{}}) AS dispute_reasons
FROM v FULL JOIN r USING (merchant_id) LEFT JOIN m USING (merchant_id)
"""


def alert_case_outcomes(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Per week and alert type: alerts opened, confirmed, cleared and escalated."""
    return case_outcomes(table(spark, source_dir, "fraud_alerts"), silver(spark, source_dir, silver_path))


def merchant_chargeback_ratio(spark: SparkSession, source_dir: str, as_of: str = AS_OF, silver_path: str | None = None) -> DataFrame:
    """Per merchant: chargebacks against card transactions over the trailing 90 days."""
    return chargeback_ratios(table(spark, source_dir, "chargebacks"), stored_silver(spark, source_dir, silver_path),
                             table(spark, source_dir, "merchants"), as_of)


def add_to_summaries(new_rows: DataFrame, path: str) -> DataFrame:
    """Take new Silver rows into the daily customer summaries stored at ``path``; returns all of them.

    Only the summaries of the rows' own dates are written again.
    """
    spark = new_rows.sparkSession
    late = daily_summaries(new_rows)
    schema = "customers binary, transactions bigint, event_date date"
    try:
        late = merged_summaries(spark.read.schema(schema).parquet(path), late).checkpoint()  # as it replaces what it reads
    except AnalysisException:  # no summaries yet
        pass
    write_table(late, path, ["event_date"], dynamic=True)
    return spark.read.schema(schema).parquet(path)


def customer_reach_periods(spark: SparkSession, source_dir: str, summaries_path: str | None = None,
                           silver_path: str | None = None) -> DataFrame:
    """Approximate distinct customers of the 1, 7, 30 and 90 dates up to each date, from stored daily summaries.

    With ``summaries_path`` the summaries that are stored there are used as they are.
    """
    if summaries_path is None:
        summaries = add_to_summaries(silver(spark, source_dir, silver_path), output_path(spark, "daily_customers"))
    else:
        summaries = read_table(spark, summaries_path).withColumn("event_date", F.col("event_date").cast("date"))
    return reach(summaries, trailing_periods(summaries)).select("period_end", "days", "customers", "transactions")
