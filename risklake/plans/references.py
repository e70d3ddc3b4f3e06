"""Jobs across domains: key relations, features as known at the time, and balances by month."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.asof import monthly_balances, risk_features
from risklake.operators.references import reference_check
from risklake.plans.common import stored_silver, table
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.session import output_path
from risklake.sources.tables import read_table, write_table

AS_OF = "2026-06-30"
SILVER = "silver_card_transactions"
#: Column, the table that it refers to, and the tables that refer by it.
RELATIONS = (
    ("transaction_id", SILVER, ("fraud_alerts", "chargebacks", "reward_events")),
    ("customer_id", "customer_profiles", (SILVER, "fraud_alerts", "chargebacks", "reward_events", "account_balances", "risk_scores",
                                          "loan_payments")),
    ("merchant_id", "merchants", (SILVER, "chargebacks")),
)

ORPHANED_REFERENCES_SQL = f"WITH {SILVER} AS ({SILVER_CARD_TRANSACTIONS_SQL})" + " UNION ALL ".join(f"""
SELECT '{child}' AS child, '{column}' AS reference, '{parent}' AS parent, count(*) AS row_count, count(*) - count({column}) AS null_references,
  count(*) FILTER (WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS orphans,
  count(DISTINCT {column}) FILTER (WHERE {column} NOT IN (SELECT {column} FROM {parent} WHERE {column} IS NOT NULL)) AS missing_keys
FROM {child}""" for column, parent, children in RELATIONS for child in children)

POINT_IN_TIME_RISK_FEATURES_SQL = f"""
WITH s AS (SELECT transaction_id, event_date, account_id, customer_id FROM ({SILVER_CARD_TRANSACTIONS_SQL})),
b AS (SELECT transaction_id, ledger_balance, snapshot_date, row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_date DESC, balance_id DESC) AS n
      FROM s JOIN account_balances a ON a.account_id = s.account_id AND snapshot_date < event_date),
r AS (SELECT transaction_id, fraud_risk_score, snapshot_date, row_number() OVER (PARTITION BY transaction_id ORDER BY snapshot_date DESC, risk_score_id DESC) AS n
      FROM s JOIN risk_scores a ON a.customer_id = s.customer_id AND snapshot_date < event_date AND fraud_risk_score IS NOT NULL),
c AS (SELECT s.transaction_id, count(DISTINCT chargeback_id) AS prior
      FROM s JOIN chargebacks a ON a.customer_id = s.customer_id AND CAST(event_ts AS DATE) < event_date GROUP BY 1)
SELECT s.transaction_id, event_date, ledger_balance, CAST(event_date - b.snapshot_date AS INTEGER) AS balance_age_days,
  fraud_risk_score, CAST(event_date - r.snapshot_date AS INTEGER) AS score_age_days,
  CASE WHEN event_date IS NOT NULL THEN coalesce(prior, 0) END AS prior_chargebacks
FROM s LEFT JOIN (SELECT * FROM b WHERE n = 1) b USING (transaction_id) LEFT JOIN (SELECT * FROM r WHERE n = 1) r USING (transaction_id)
LEFT JOIN c USING (transaction_id)
"""

ACCOUNT_AVERAGE_BALANCES_SQL = f"""
WITH k AS (SELECT * FROM account_balances WHERE snapshot_date <= DATE '{AS_OF}' AND ledger_balance IS NOT NULL),
f AS (SELECT account_id, min(snapshot_date) AS first FROM k GROUP BY 1),
d AS (SELECT account_id, CAST(unnest(generate_series(first, DATE '{AS_OF}', INTERVAL 1 DAY)) AS DATE) AS day FROM f),
s AS (SELECT account_id, snapshot_date, arg_max(ledger_balance, balance_id) AS balance FROM k GROUP BY 1, 2)
SELECT account_id, CAST(date_trunc('month', day) AS DATE) AS month, CAST(count(*) AS INTEGER) AS days, CAST(sum(balance) AS DOUBLE) / count(*) AS average_balance,
  min(balance) AS lowest_balance
FROM d ASOF JOIN s ON d.account_id = s.account_id AND d.day >= s.snapshot_date GROUP BY 1, 2
""".replace("SELECT account_id, CAST(date_trunc", "SELECT d.account_id, CAST(date_trunc")


def orphaned_references(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """How many rows of each table refer to a transaction, customer or merchant that doesn't exist."""
    silver = stored_silver(spark, source_dir, silver_path)

    def rows(name: str) -> DataFrame:
        return silver if name == SILVER else table(spark, source_dir, name)

    checks = [reference_check(rows(child), rows(parent), column).select(
        F.lit(child).alias("child"), F.lit(column).alias("reference"), F.lit(parent).alias("parent"), "*")
        for column, parent, children in RELATIONS for child in children]
    return reduce(DataFrame.unionByName, checks)


def point_in_time_risk_features(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Balance, fraud risk score and chargebacks known before each transaction's date, by event date."""
    features = risk_features(stored_silver(spark, source_dir, silver_path), *[
        table(spark, source_dir, name) for name in ("account_balances", "risk_scores", "chargebacks")])
    path = output_path(spark, "point_in_time_risk_features")
    write_table(features, path, ["event_date"])
    return read_table(spark, path).select(*features.columns).withColumn("event_date", F.col("event_date").cast("date"))


def account_average_balances(spark: SparkSession, source_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Average and lowest daily ledger balance per account and month."""
    return monthly_balances(table(spark, source_dir, "account_balances"), as_of)
