"""How loans move between delinquency buckets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def delinquency_bucket(days_past_due: Column) -> Column:
    """``current`` up to 0 days past due, then steps of 30 days."""
    return (F.when(days_past_due <= 0, "current").when(days_past_due < 30, "1-29").when(days_past_due < 60, "30-59")
            .when(days_past_due < 90, "60-89").otherwise("90+"))


def roll_rates(payments: DataFrame) -> DataFrame:
    """Per month, bucket before and bucket now: loans, and their share of all loans with that bucket before.

    A loan's bucket in a month comes from its latest payment there (ties: the largest id).  Months without
    a payment are skipped, so the bucket before may be several months old; ``new`` means none.  A payment
    whose days past due are unknown doesn't count.  A loan's payments are reduced to one row per month
    before they are put in order.
    """
    month = F.trunc("event_ts", "month").alias("month")
    latest = F.max_by("days_past_due", F.struct("event_ts", "payment_id")).alias("days")
    monthly = payments.where("days_past_due is not null").groupBy("loan_id", month).agg(latest)
    bucket = delinquency_bucket(F.col("days"))
    before = F.lag(bucket).over(Window.partitionBy("loan_id").orderBy("month"))
    moves = monthly.select("month", F.coalesce(before, F.lit("new")).alias("from_bucket"), bucket.alias("to_bucket"))
    counted = moves.groupBy("month", "from_bucket", "to_bucket").agg(F.count(F.lit(1)).alias("loans"))
    total = F.sum("loans").over(Window.partitionBy("month", "from_bucket"))
    return counted.withColumn("roll_rate", F.col("loans") / total)
