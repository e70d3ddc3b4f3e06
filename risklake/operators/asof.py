"""What was known before a date: balances, scores and counts joined to transactions without later knowledge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklake.functions.payload import utc_date


def known_before(requests: DataFrame, facts: DataFrame, key: str, date: str, latest: dict[str, Column] | None = None,
                 counted: str | None = None) -> DataFrame:
    """One row for each distinct ``key`` and ``date`` of ``requests``, with what ``facts`` said before that date.

    ``facts`` has one row for each key and date.  ``latest`` names columns taken from the last fact before
    the date; ``counted`` names a column that is summed over all facts before it.  Requests are reduced to
    their keys and dates first, so a key has at most as many rows as the calendar has dates.
    """
    asked = requests.where(F.col(key).isNotNull() & F.col(date).isNotNull()).select(key, date).distinct()
    columns = latest or {}
    told = facts.select(key, date, *([F.struct(*[c.alias(n) for n, c in columns.items()]).alias("_fact")] if columns else []),
                        *([counted] if counted else []))
    day = F.datediff(date, F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(key).orderBy(day).rangeBetween(Window.unboundedPreceding, -1)
    both = told.withColumn("_asked", F.lit(False)).unionByName(asked.withColumn("_asked", F.lit(True)), allowMissingColumns=True)
    found = both.select(key, date, "_asked", *([F.last("_fact", True).over(before).alias("_fact")] if columns else []),
                        *([F.sum(counted).over(before).alias(counted)] if counted else [])).where("_asked")
    return found.select(key, date, *[F.col(f"_fact.{n}").alias(n) for n in columns], *([counted] if counted else []))


def risk_features(silver: DataFrame, balances: DataFrame, scores: DataFrame, chargebacks: DataFrame) -> DataFrame:
    """Per Silver transaction: the balance, fraud risk score and chargebacks known before its date."""
    daily_balance = balances.groupBy("account_id", F.col("snapshot_date").alias("event_date")).agg(
        F.max_by(F.struct("ledger_balance"), "balance_id").alias("b"))
    daily_score = scores.where("fraud_risk_score is not null").groupBy("customer_id", F.col("snapshot_date").alias("event_date")).agg(
        F.max_by("fraud_risk_score", "risk_score_id").alias("score"))
    disputes = (chargebacks.groupBy("customer_id", "chargeback_id").agg(F.min(utc_date(F.col("event_ts"))).alias("event_date"))
                .groupBy("customer_id", "event_date").agg(F.count(F.lit(1)).alias("prior_chargebacks")))
    balance = known_before(silver, daily_balance, "account_id", "event_date",
                           {"ledger_balance": F.col("b.ledger_balance"), "balance_date": F.col("event_date")})
    score = known_before(silver, daily_score, "customer_id", "event_date",
                         {"fraud_risk_score": F.col("score"), "score_date": F.col("event_date")})
    prior = known_before(silver, disputes, "customer_id", "event_date", counted="prior_chargebacks")
    joined = (silver.select("transaction_id", "event_date", "account_id", "customer_id")
              .join(balance, ["account_id", "event_date"], "left").join(score, ["customer_id", "event_date"], "left")
              .join(prior, ["customer_id", "event_date"], "left"))
    return joined.select(
        "transaction_id", "event_date", "ledger_balance", F.datediff("event_date", "balance_date").alias("balance_age_days"),
        "fraud_risk_score", F.datediff("event_date", "score_date").alias("score_age_days"),
        F.when(F.col("event_date").isNotNull(), F.coalesce("prior_chargebacks", F.lit(0))).alias("prior_chargebacks"))


def monthly_balances(balances: DataFrame, as_of: str) -> DataFrame:
    """Per account and month up to ``as_of``: days with a balance, their average and lowest balance.

    A balance holds until the next snapshot, so it is worth its number of days in each month that it
    spans; days are never written out one by one.
    """
    end = F.lit(as_of).cast("date")
    daily = (balances.where((F.col("snapshot_date") <= end) & F.col("ledger_balance").isNotNull())
             .groupBy("account_id", "snapshot_date").agg(F.max_by("ledger_balance", "balance_id").alias("balance")))
    following = F.lead("snapshot_date").over(Window.partitionBy("account_id").orderBy("snapshot_date"))
    held = daily.withColumn("until", F.coalesce(F.date_sub(following, 1), end))
    spans = held.select("account_id", "balance", "snapshot_date", "until", F.explode(F.sequence(
        F.trunc("snapshot_date", "month"), F.trunc("until", "month"), F.expr("interval 1 month"))).alias("month"))
    days = F.datediff(F.least("until", F.last_day("month")), F.greatest("snapshot_date", "month")) + 1
    return spans.withColumn("n", days).groupBy("account_id", "month").agg(
        F.sum("n").cast("int").alias("days"), (F.sum(F.col("balance") * F.col("n")).cast("double") / F.sum("n")).alias("average_balance"),
        F.min("balance").alias("lowest_balance"))
