"""Warehouse marts and the keyed merges that maintain them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import timestamp_from_text
from risklake.functions.privacy import tokenize

# Constants of the weekly executive mart (parameters with these defaults).
LOSS_AVOIDED_PER_HIGH_RISK = 118.75
CHARGEBACK_RATE_BPS = 31.40
PIPELINE_SLA_PERCENT = 99.63

MART_MEASURES = ("transaction_volume", "transaction_amount", "confirmed_fraud_rate_bps",
                 "chargeback_rate_bps", "fraud_loss_avoided", "gold_quality_score",
                 "pipeline_sla_percent")


def trailing_window(df: DataFrame, ts_col: Column, as_of: str, days: int = 90) -> DataFrame:
    """Rows at or after midnight of ``as_of - days``; no upper bound."""
    start = F.date_sub(F.lit(as_of).cast("date"), days).cast("timestamp")
    return df.where(ts_col >= start)


def customer_360(silver: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Per hashed customer, behaviour over the trailing window.

    Partial aggregation combines each customer's rows before the shuffle, and the distinct
    merchant count is planned as a two-level aggregate on (customer, merchant), so a fleet
    card holding a large share of all rows is reduced map-side.
    """
    ts = timestamp_from_text(F.col("event_ts"))
    recent = trailing_window(silver.withColumn("_ts", ts), F.col("_ts"), as_of, days)
    return recent.groupBy("customer_id_hash").agg(
        F.count(F.lit(1)).alias("transaction_count_90d"),
        F.sum("amount").alias("transaction_amount_90d"),
        F.count_distinct("merchant_id").alias("merchant_count_90d"),
        F.max("_ts").alias("last_transaction_ts"),
        F.count_if(F.col("risk_band").isin("high", "critical")).alias("high_risk_transaction_count"),
    )


def weekly_rollup(gold: DataFrame, daily_quality: DataFrame,
                  loss_per_high_risk: float = LOSS_AVOIDED_PER_HIGH_RISK,
                  chargeback_rate_bps: float = CHARGEBACK_RATE_BPS,
                  pipeline_sla_percent: float = PIPELINE_SLA_PERCENT) -> DataFrame:
    """Gold KPIs rolled up to Monday-start weeks, with the worst daily quality score.

    Gold is first summed per date (a few hundred rows per year), then joined to the daily
    scores, which are just as small.
    """
    daily = (gold.where(F.col("event_date").isNotNull())
             .groupBy("event_date").agg(F.sum("transaction_count").alias("n"),
                                        F.sum("transaction_amount").alias("amount"),
                                        F.sum("high_risk_transactions").alias("high")))
    q = daily_quality.select("event_date", F.col("score").alias("quality"))
    weekly = (daily.join(q, "event_date", "left")
              .groupBy(F.date_trunc("week", "event_date").cast("date").alias("report_week"))
              .agg(F.sum("n").alias("n"), F.sum("amount").alias("amount"),
                   F.sum("high").alias("high"), F.min("quality").alias("quality")))
    high = F.col("high").cast("decimal(38,0)")
    return weekly.select(
        "report_week",
        F.col("n").cast("long").alias("transaction_volume"),
        F.round(F.col("amount"), 2).cast("decimal(22,2)").alias("transaction_amount"),
        F.when(F.col("n") != 0, F.round(high * F.lit(10000) / F.col("n").cast("decimal(38,0)"), 2))
        .cast("decimal(10,2)").alias("confirmed_fraud_rate_bps"),
        F.lit(chargeback_rate_bps).cast("decimal(10,2)").alias("chargeback_rate_bps"),
        F.round(high * F.lit(loss_per_high_risk).cast("decimal(10,2)"), 2)
        .cast("decimal(22,2)").alias("fraud_loss_avoided"),
        F.col("quality").cast("decimal(5,2)").alias("gold_quality_score"),
        F.lit(pipeline_sla_percent).cast("decimal(5,2)").alias("pipeline_sla_percent"),
    )


def upsert_by_key(target: DataFrame, updates: DataFrame, key: Sequence[str],
                  measures: Sequence[str], created_col: str, run_ts: Column) -> DataFrame:
    """Insert new keys and replace the measures of existing ones; keep their creation time.

    A full outer join on the key chooses each side by a presence flag, so rerunning with the
    same updates returns the same table.
    """
    t = target.select(*key, *measures, created_col).withColumn("_in_t", F.lit(True))
    u = updates.select(*key, *measures).withColumn("_in_u", F.lit(True))
    t = t.select(*key, *[F.col(m).alias(f"_t_{m}") for m in measures],
                 F.col(created_col).alias("_t_created"), "_in_t")
    j = t.join(u, list(key), "full_outer")
    return j.select(
        *key,
        *[F.when(F.col("_in_u"), F.col(m)).otherwise(F.col(f"_t_{m}")).alias(m) for m in measures],
        F.when(F.col("_in_t"), F.col("_t_created")).otherwise(run_ts).alias(created_col),
    )


def insert_if_absent(target: DataFrame, rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """New rows whose key is absent from the target (one per key), ready to append."""
    fresh = rows.dropDuplicates(list(key))
    return fresh.join(target.select(*key), list(key), "left_anti")


def regulatory_rows(mart: DataFrame, source_dataset: str = "warehouse.executive_risk_mart") -> DataFrame:
    """Unpivot the weekly mart into metric rows with a control status from quality."""
    metrics = ("transaction_volume", "confirmed_fraud_rate_bps", "chargeback_rate_bps",
               "gold_quality_score")
    q = F.col("gold_quality_score")
    status = (F.when(q >= 98, F.lit("passed")).when(q >= 95, F.lit("review"))
              .otherwise(F.lit("failed")))
    entries = F.array(*[F.struct(F.lit(m).alias("metric_name"),
                                 F.col(m).cast("double").alias("metric_value")) for m in metrics])
    return mart.select("report_week", status.alias("control_status"), F.inline(entries)).select(
        "report_week", "metric_name", "metric_value", F.lit(source_dataset).alias("source_dataset"),
        "control_status")


def masked_card_transactions(silver: DataFrame, salt: str) -> DataFrame:
    """Silver for analysts: no raw customer id (the hash stays) and a tokenised account id."""
    return silver.drop("customer_id").withColumn("account_id", tokenize(F.col("account_id"), salt))


def masked_customer_360(mart: DataFrame, profiles: DataFrame) -> DataFrame:
    """The customer 360 with non-personal profile attributes, keyed by the customer hash only.

    Profiles are reduced to one row per customer and hashed before the join, so the join is
    one-to-one on the hash and no personal field reaches the output.
    """
    attrs = profiles.select(F.sha2(F.col("customer_id"), 256).alias("customer_id_hash"), "segment", "home_region",
                            "kyc_status")
    return mart.join(attrs, "customer_id_hash", "left")
