"""Dashboard KPI jobs over Silver card transactions and the activity tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators import kpis as K
from risklake.operators.gold import gold_fraud_kpis as aggregate_fraud_kpis
from risklake.operators.governance import LAYER_RETENTION_DAYS
from risklake.functions.payload import utc_date
from risklake.plans.common import card_records, silver, stored_silver, table
from risklake.plans.fraud import FRAUD_SCORING_SQL
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL

AS_OF = "2026-06-30"
_S = f"({SILVER_CARD_TRANSACTIONS_SQL})"
_CUR = f"event_date BETWEEN DATE '{AS_OF}' - 6 AND DATE '{AS_OF}'"
_PRIOR = f"event_date BETWEEN DATE '{AS_OF}' - 13 AND DATE '{AS_OF}' - 7"

EXECUTIVE_KPIS_7D_SQL = f"""
WITH cur AS (SELECT * FROM {_S} WHERE {_CUR}),
conf AS (SELECT DISTINCT transaction_id FROM fraud_alerts WHERE case_status = 'confirmed'),
cb AS (SELECT DISTINCT transaction_id FROM chargebacks),
hm AS (SELECT DISTINCT merchant_id FROM merchants WHERE onboarding_risk_tier = 'high')
SELECT count(*) AS transaction_volume_7d,
  CAST(round(coalesce(sum(amount), 0), 2) AS DECIMAL(22, 2)) AS transaction_amount_7d,
  CAST(118.75 * count(*) FILTER (WHERE risk_band = 'high') AS DECIMAL(22, 2)) AS fraud_loss_avoided_7d,
  CAST(round(CAST(10000 * count(*) FILTER (WHERE transaction_id IN (SELECT * FROM conf)) AS DECIMAL(38, 10))
             / nullif(count(*), 0), 2) AS DECIMAL(10, 2)) AS confirmed_fraud_rate_bps,
  CAST(round(CAST(10000 * count(*) FILTER (WHERE transaction_id IN (SELECT * FROM cb)) AS DECIMAL(38, 10))
             / nullif(count(*), 0), 2) AS DECIMAL(10, 2)) AS chargeback_rate_bps,
  count(DISTINCT customer_id) AS active_customers,
  count(DISTINCT merchant_id) FILTER (WHERE merchant_id IN (SELECT * FROM hm)) AS high_risk_merchants
FROM cur
"""

MERCHANT_RISK_KPIS_SQL = f"""
WITH s AS (SELECT s.*, f.fraud_score FROM {_S} s JOIN ({FRAUD_SCORING_SQL}) f USING (transaction_id)),
agg AS (
  SELECT merchant_category AS category,
    CAST(round(100 * avg(fraud_score) FILTER (WHERE {_CUR})) AS INTEGER) AS risk_score,
    count(*) FILTER (WHERE {_CUR}) AS cur, count(*) FILTER (WHERE {_PRIOR}) AS prior
  FROM s GROUP BY 1 HAVING count(*) FILTER (WHERE {_CUR}) > 0
)
SELECT category, risk_score,
  CASE WHEN prior <> 0 THEN round(100.0 * (cur - prior) / prior, 2) END AS volume_delta_pct,
  CAST(row_number() OVER (ORDER BY risk_score DESC NULLS LAST, category) AS INTEGER) AS rank
FROM agg
"""

CHARGEBACK_SPIKES_SQL = f"""
WITH cb AS (
  SELECT CAST(event_ts AS DATE) AS chargeback_date, count(*) AS chargebacks,
         CAST(coalesce(sum(amount), 0) AS DECIMAL(22, 2)) AS amount
  FROM (SELECT DISTINCT ON (chargeback_id) * FROM chargebacks) GROUP BY 1
), vol AS (SELECT event_date, count(*) AS n FROM {_S} GROUP BY 1),
w AS (
  SELECT cb.*, vol.n,
    coalesce(sum(chargebacks) OVER (ORDER BY chargeback_date RANGE BETWEEN INTERVAL 7 DAY PRECEDING
                                    AND INTERVAL 1 DAY PRECEDING), 0) AS prev7
  FROM cb LEFT JOIN vol ON vol.event_date = cb.chargeback_date
)
SELECT chargeback_date, chargebacks, amount,
  CAST(round(CAST(10000 * chargebacks AS DECIMAL(38, 10)) / n, 2) AS DOUBLE) AS rate_bps,
  CASE WHEN prev7 = 0 THEN false ELSE chargebacks > 1.5 * prev7 / 7.0 END AS spike
FROM w
"""

TRANSACTION_VOLUME_KPIS_SQL = f"""
WITH d AS (SELECT event_date, count(*) AS n, sum(amount) AS amount FROM {_S}
           WHERE event_date IS NOT NULL GROUP BY 1),
cal AS (SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE)
          AS event_date FROM d),
f AS (SELECT cal.event_date, coalesce(n, 0) AS n, coalesce(amount, 0.0) AS amount
      FROM cal LEFT JOIN d USING (event_date)),
w AS (SELECT event_date,
        sum(n) OVER (ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS v,
        sum(amount) OVER (ORDER BY event_date RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS a,
        coalesce(sum(n) OVER (ORDER BY event_date RANGE BETWEEN INTERVAL 13 DAY PRECEDING
                              AND INTERVAL 7 DAY PRECEDING), 0) AS p
      FROM f)
SELECT event_date, CAST(v AS BIGINT) AS volume_7d, a AS amount_7d, CAST(p AS BIGINT) AS prior_volume_7d,
  CASE WHEN p <> 0 THEN round(100.0 * (v - p) / p, 2) END AS volume_change_pct
FROM w
"""


_SCORED = f"(SELECT s.*, f.fraud_score FROM {_S} s JOIN ({FRAUD_SCORING_SQL}) f USING (transaction_id))"
_DAY_CUR = f"BETWEEN DATE '{AS_OF}' - 6 AND DATE '{AS_OF}'"
_DAY_PRIOR = f"BETWEEN DATE '{AS_OF}' - 13 AND DATE '{AS_OF}' - 7"


def _pct_sql(cur: str, prior: str) -> str:
    return f"CASE WHEN {prior} <> 0 THEN round(100.0 * ({cur} - {prior}) / {prior}, 2) END"


REGIONAL_RISK_KPIS_SQL = f"""
WITH cur AS (SELECT region, CAST(round(100 * avg(fraud_score)) AS INTEGER) AS risk_score
             FROM {_SCORED} WHERE {_CUR} GROUP BY region),
cb AS (SELECT s.region, CAST(c.event_ts AS DATE) AS d
       FROM (SELECT DISTINCT ON (chargeback_id) * FROM chargebacks) c JOIN {_S} s USING (transaction_id)),
w AS (SELECT region, count(*) FILTER (WHERE d {_DAY_CUR}) AS c, count(*) FILTER (WHERE d {_DAY_PRIOR}) AS p
      FROM cb GROUP BY region)
SELECT cur.region, risk_score, {_pct_sql("coalesce(c, 0)", "coalesce(p, 0)")} AS chargeback_delta_pct
FROM cur LEFT JOIN w USING (region)
"""

FRAUD_WEEKDAY_TREND_SQL = f"""
WITH a AS (SELECT DISTINCT * FROM fraud_alerts WHERE CAST(event_ts AS DATE) {_DAY_CUR}),
d AS (SELECT CAST(event_ts AS DATE) AS dt, count(*) AS alerts,
             count(*) FILTER (WHERE case_status = 'confirmed') AS confirmed FROM a GROUP BY 1),
l AS (SELECT dt, sum(s.amount) AS loss
      FROM (SELECT DISTINCT CAST(event_ts AS DATE) AS dt, transaction_id FROM a WHERE case_status = 'confirmed') x
      JOIN {_S} s USING (transaction_id) GROUP BY dt)
SELECT strftime(d.dt, '%a') AS day, alerts, confirmed, coalesce(loss, 0.0) AS loss_avoided
FROM d LEFT JOIN l USING (dt)
"""

BEHAVIOR_CHANGES_SQL = f"""
WITH s AS (SELECT
    sum(amount) FILTER (WHERE channel = 'mobile_wallet' AND {_CUR}) AS w_c,
    sum(amount) FILTER (WHERE channel = 'mobile_wallet' AND {_PRIOR}) AS w_p,
    count(*) FILTER (WHERE channel = 'atm' AND {_CUR}) AS a_c,
    count(*) FILTER (WHERE channel = 'atm' AND {_PRIOR}) AS a_p FROM {_S}),
lp AS (SELECT
    count(*) FILTER (WHERE payment_channel = 'autopay' AND CAST(event_ts AS DATE) {_DAY_CUR})
      / nullif(count(*) FILTER (WHERE CAST(event_ts AS DATE) {_DAY_CUR}), 0) AS p_c,
    count(*) FILTER (WHERE payment_channel = 'autopay' AND CAST(event_ts AS DATE) {_DAY_PRIOR})
      / nullif(count(*) FILTER (WHERE CAST(event_ts AS DATE) {_DAY_PRIOR}), 0) AS p_p FROM loan_payments),
rw AS (SELECT sum(points_redeemed) FILTER (WHERE CAST(event_ts AS DATE) {_DAY_CUR}) AS r_c,
              sum(points_redeemed) FILTER (WHERE CAST(event_ts AS DATE) {_DAY_PRIOR}) AS r_p FROM reward_events)
SELECT 'mobile_wallet_spend' AS metric, {_pct_sql("coalesce(w_c, 0.0)", "coalesce(w_p, 0.0)")} AS change_pct FROM s
UNION ALL SELECT 'atm_transactions', {_pct_sql("CAST(a_c AS DOUBLE)", "CAST(a_p AS DOUBLE)")} FROM s
UNION ALL SELECT 'autopay_share', {_pct_sql("coalesce(p_c, 0.0)", "coalesce(p_p, 0.0)")} FROM lp
UNION ALL SELECT 'points_redeemed', {_pct_sql("coalesce(CAST(r_c AS DOUBLE), 0.0)", "coalesce(CAST(r_p AS DOUBLE), 0.0)")} FROM rw
"""

LAYER_STATS_SQL = f"""
SELECT 'bronze' AS layer, count(*) FILTER (WHERE CAST("timestamp" AS DATE) {_DAY_CUR}) AS records_7d,
       count(DISTINCT CAST("timestamp" AS DATE)) AS partitions, 730 AS retention_days
FROM card_events WHERE topic = 'card.transactions.raw'
UNION ALL
SELECT 'silver', count(*) FILTER (WHERE {_CUR}), count(DISTINCT event_date), 365 FROM {_S}
UNION ALL
SELECT 'gold', count(*) FILTER (WHERE {_CUR}), count(DISTINCT event_date), 2555
FROM (SELECT DISTINCT event_date, region, merchant_category FROM {_S})
"""


def executive_kpis_7d(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                      silver_path: str | None = None) -> DataFrame:
    """One row of seven-day executive KPIs."""
    return K.executive_kpis_7d(silver(spark, source_dir, silver_path), table(spark, source_dir, "fraud_alerts"),
                               table(spark, source_dir, "chargebacks"), table(spark, source_dir, "merchants"),
                               as_of)


def fraud_weekday_trend(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                        silver_path: str | None = None) -> DataFrame:
    """Current-week fraud alerts by weekday."""
    return K.fraud_weekday_trend(table(spark, source_dir, "fraud_alerts"), silver(spark, source_dir, silver_path), as_of)


def merchant_risk_kpis(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       silver_path: str | None = None) -> DataFrame:
    """Per merchant category: mean fraud score, volume change and rank."""
    return K.merchant_risk_kpis(silver(spark, source_dir, silver_path), as_of)


def regional_risk_kpis(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                       silver_path: str | None = None) -> DataFrame:
    """Per region: mean fraud score and chargeback change."""
    return K.regional_risk_kpis(stored_silver(spark, source_dir, silver_path), table(spark, source_dir, "chargebacks"), as_of)


def chargeback_spikes(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Daily chargebacks, amount and rate with spike flags."""
    return K.chargeback_spikes(table(spark, source_dir, "chargebacks"), silver(spark, source_dir, silver_path))


def transaction_volume_kpis(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Daily trailing seven-day volume and amount, with the week-over-week change."""
    return K.transaction_volume_kpis(silver(spark, source_dir, silver_path))


def behavior_changes(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                     silver_path: str | None = None) -> DataFrame:
    """Week-over-week change of four customer behaviours."""
    return K.behavior_changes(silver(spark, source_dir, silver_path), table(spark, source_dir, "loan_payments"),
                              table(spark, source_dir, "reward_events"), as_of)


def layer_stats(spark: SparkSession, source_dir: str, as_of: str = AS_OF,
                silver_path: str | None = None) -> DataFrame:
    """Per layer: seven-day records, distinct date partitions and retention days."""
    card = card_records(spark, source_dir)
    s = stored_silver(spark, source_dir, silver_path)
    g = aggregate_fraud_kpis(s)

    def stats(layer: str, df: DataFrame, d) -> DataFrame:
        return df.select(d.alias("_d")).agg(
            F.count_if(K.in_current(F.col("_d"), as_of)).alias("records_7d"),
            F.count_distinct("_d").alias("partitions")).select(
            F.lit(layer).alias("layer"), "records_7d", "partitions",
            F.lit(LAYER_RETENTION_DAYS[layer]).alias("retention_days"))

    return (stats("bronze", card, utc_date(F.col("timestamp")))
            .unionByName(stats("silver", s, F.col("event_date")))
            .unionByName(stats("gold", g, F.col("event_date"))))
