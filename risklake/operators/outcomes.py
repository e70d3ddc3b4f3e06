"""What became of alerts and transactions: case outcomes and chargebacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import utc_date

OUTCOMES = ("confirmed", "cleared", "escalated")


def case_outcomes(alerts: DataFrame, silver: DataFrame) -> DataFrame:
    """Per Monday-start week and alert type: alerts on Silver transactions by case status, each alert once.

    If rows of one alert differ, the first by event time, type and status counts.
    """
    entry = F.struct("event_ts", "alert_type", "case_status", "transaction_id")
    known = alerts.join(silver.select("transaction_id"), "transaction_id", "left_semi")
    each = known.groupBy("alert_id").agg(F.min(entry).alias("alert")).select("alert.*")
    week = F.date_trunc("week", utc_date(F.col("event_ts"))).cast("date").alias("report_week")
    return each.groupBy(week, "alert_type").agg(
        F.count(F.lit(1)).alias("opened"), *[F.count_if(F.col("case_status") == o).alias(o) for o in OUTCOMES]
    ).withColumn("confirmed_share", F.col("confirmed") / F.col("opened"))


def chargeback_ratios(chargebacks: DataFrame, silver: DataFrame, merchants: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Per merchant: transactions and chargebacks of the trailing window, their ratio and the dispute reasons.

    A chargeback without a merchant belongs to its transaction's.  Both inputs are reduced to one row per
    merchant before they are joined.  If rows of one chargeback, or of one listed merchant, differ, the
    first by their columns counts.
    """
    end = F.lit(as_of).cast("date")

    def in_window(date: F.Column) -> F.Column:
        return date.between(F.date_sub(end, days), end)

    entry = F.struct("merchant_id", "transaction_id", "dispute_reason")
    disputes = chargebacks.where(in_window(utc_date(F.col("event_ts")))).groupBy("chargeback_id").agg(F.min(entry).alias("c")).select("c.*")
    paid_at = silver.select("transaction_id", F.col("merchant_id").alias("paid_at"))
    placed = (disputes.join(paid_at, "transaction_id", "left").withColumn("merchant_id", F.coalesce("merchant_id", "paid_at"))
              .where("merchant_id is not null"))
    by_reason = placed.groupBy("merchant_id", "dispute_reason").agg(F.count(F.lit(1)).alias("n"))
    reasons = by_reason.groupBy("merchant_id").agg(
        F.sum("n").alias("chargebacks"),
        F.map_from_entries(F.collect_list(F.when(F.col("dispute_reason").isNotNull(), F.struct("dispute_reason", "n")))).alias("dispute_reasons"))
    volume = silver.where(in_window(F.col("event_date")) & F.col("merchant_id").isNotNull()).groupBy("merchant_id").agg(
        F.count(F.lit(1)).alias("transactions"))
    tiers = merchants.groupBy("merchant_id").agg(F.min("onboarding_risk_tier").alias("onboarding_risk_tier"))
    both = volume.join(reasons, "merchant_id", "full_outer").join(tiers, "merchant_id", "left")

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0)).alias(name)

    return both.select("merchant_id", "onboarding_risk_tier", count("transactions"), count("chargebacks"),
                       (10000 * F.coalesce("chargebacks", F.lit(0)) / F.col("transactions")).alias("chargeback_rate_bps"),
                       F.coalesce("dispute_reasons", F.create_map().cast("map<string,bigint>")).alias("dispute_reasons"))
