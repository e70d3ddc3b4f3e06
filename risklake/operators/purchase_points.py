"""Merchants that card-fraud victims have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import timestamp_from_text


def common_purchase_points(silver: DataFrame, alerts: DataFrame, days: int = 90) -> DataFrame:
    """Per merchant: its customers, the victims who paid there in the ``days`` (1 or more) before their first fraud, and the lift.

    A victim's visits are looked for in an interval of time.  Only its two ends need exact times, so
    visits are first reduced to the first and last of each customer, merchant and date; the join then
    has a bounded number of rows for each customer and merchant.  ``lift`` compares the share of victims
    among the merchant's customers with that among all customers; it is null without any victim.
    """
    visits = (silver.select("transaction_id", "customer_id", "merchant_id", timestamp_from_text(F.col("event_ts")).alias("at"))
              .where("at is not null and customer_id != '' and merchant_id is not null"))
    confirmed = alerts.where("case_status = 'confirmed'").select("transaction_id")
    victims = (visits.join(confirmed, "transaction_id", "left_semi")
               .groupBy("customer_id").agg(F.min("at").alias("first_fraud")))
    daily = visits.groupBy("customer_id", "merchant_id", F.to_date("at").alias("date")).agg(
        F.min("at").alias("first"), F.max("at").alias("last"))
    start = F.col("first_fraud") - F.make_dt_interval(F.lit(days))
    within = (F.col("last") >= start) & (F.col("first") < F.col("first_fraud"))  # as the interval spans whole dates
    pairs = (daily.join(victims, "customer_id", "left").groupBy("customer_id", "merchant_id")
             .agg(F.coalesce(F.max(within), F.lit(False)).alias("is_victim")))
    by_merchant = pairs.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("customers"), F.count_if("is_victim").alias("victims"))
    all_customers = visits.select(F.count_distinct("customer_id")).scalar()
    all_victims = victims.select(F.count(F.lit(1))).scalar()
    share = F.col("victims") / F.col("customers")
    return by_merchant.select("merchant_id", "customers", "victims",
                              F.when(all_victims > 0, share / (all_victims / all_customers)).alias("lift"))
