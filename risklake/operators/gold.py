"""Gold aggregates of Silver card transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GOLD_KEYS = ("event_date", "region", "merchant_category")


def rate_bps(part: Column, whole: Column) -> Column:
    """round(10000 * part / max(whole, 1), 2), computed in decimals and rounded half up."""
    ratio = (part.cast("decimal(20,0)") * F.lit(10000)) / F.greatest(whole, F.lit(1)).cast("decimal(20,0)")
    return F.round(ratio, 2)


def gold_fraud_kpis(silver: DataFrame) -> DataFrame:
    """Per event date, region and category: counts, amount, high-risk rows, trust and rate.

    Groups keep their text exactly as stored and NULL is a group of its own.  The aggregate
    runs partially on each input partition before the shuffle, so hot groups are combined
    map-side.
    """
    agg = silver.groupBy(*GOLD_KEYS).agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("transaction_amount"),
        F.count_if(F.col("risk_band") == "high").alias("high_risk_transactions"),
        F.avg("device_trust_score").alias("avg_device_trust_score"),
    )
    return agg.select(
        *GOLD_KEYS, "transaction_count", "transaction_amount", "high_risk_transactions",
        "avg_device_trust_score",
        rate_bps(F.col("high_risk_transactions"), F.col("transaction_count"))
        .cast("double").alias("risk_rate_bps"),
    )


def risk_mix(silver: DataFrame) -> DataFrame:
    """Share of Silver rows in each risk band present.

    The total is a window over the (at most three) band counts, not a second scan.
    """
    counts = silver.groupBy("risk_band").agg(F.count(F.lit(1)).alias("transactions"))
    total = F.sum("transactions").over(Window.partitionBy())
    return counts.select("risk_band", "transactions",
                         (F.col("transactions") / total).alias("share"))
