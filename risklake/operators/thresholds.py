"""What each alert threshold on the fraud score would flag and catch."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEPS = 100


def threshold_curve(scored: DataFrame, alerts: DataFrame) -> DataFrame:
    """One row for each threshold 0.00, 0.01, ... 0.99 on ``fraud_score``.

    ``scored`` has ``transaction_id``, ``amount`` and ``fraud_score``.  A transaction is confirmed if any of
    its alerts is.  All transactions are counted once into a histogram of 100 steps; sums from its top
    then give every threshold, so the cost doesn't depend on the number of thresholds.
    """
    confirmed = alerts.where("case_status = 'confirmed'").select("transaction_id").distinct().withColumn("confirmed", F.lit(True))
    step = F.when(F.col("fraud_score").isNotNull(), F.least(F.floor(F.col("fraud_score").cast("decimal(10,6)") * STEPS), F.lit(STEPS - 1)))
    histogram = (scored.join(confirmed, "transaction_id", "left")
                 .groupBy(step.cast("bigint").alias("step"))
                 .agg(F.count(F.lit(1)).alias("flagged"), F.count("confirmed").alias("caught"),
                      F.sum(F.when(F.col("confirmed"), F.col("amount"))).alias("amount_caught")))
    steps = scored.sparkSession.range(STEPS).withColumnRenamed("id", "step")
    every = steps.join(histogram, "step", "full_outer").withColumn("all", F.lit(0))  # at most one row more than steps
    above = Window.partitionBy("all").orderBy(F.desc_nulls_last("step")).rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("caught").over(Window.partitionBy("all"))
    summed = every.select("step", *[F.coalesce(F.sum(c).over(above), F.lit(0)).alias(c) for c in ("flagged", "caught", "amount_caught")],
                          total.alias("confirmed"))
    return summed.where("step is not null").select(
        (F.col("step") / STEPS).cast("decimal(3,2)").alias("threshold"), "flagged", "caught", F.col("amount_caught").cast("double").alias("amount_caught"),
        F.when(F.col("flagged") > 0, F.col("caught") / F.col("flagged")).alias("precision"),
        F.when(F.col("confirmed") > 0, F.col("caught") / F.col("confirmed")).alias("recall"))
