"""Executive and dashboard KPIs computed from Silver, alerts, chargebacks and activity tables.

"Current" is the seven dates ending at ``as_of`` and "prior" the seven before.  A change is
``100 * (current - prior) / prior`` rounded to 2 places, NULL when prior is 0.  Daily series
(one row per calendar date) are bounded by the calendar, not by the data, so windows over
them run on a single small partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from risklake.functions.payload import utc_date
from risklake.operators.fraud import with_fraud_score
from risklake.operators.marts import LOSS_AVOIDED_PER_HIGH_RISK


def _d(as_of: str) -> Column:
    return F.lit(as_of).cast("date")


def in_current(date_col: Column, as_of: str) -> Column:
    return date_col.between(F.date_sub(_d(as_of), 6), _d(as_of))


def in_prior(date_col: Column, as_of: str) -> Column:
    return date_col.between(F.date_sub(_d(as_of), 13), F.date_sub(_d(as_of), 7))


def change_pct(current: Column, prior: Column) -> Column:
    """round(100 * (current - prior) / prior, 2); NULL when prior is 0 or NULL."""
    return F.when(prior != 0, F.round(F.try_divide(F.lit(100.0) * (current - prior), prior), 2)).cast("double")


def week_flags(df: DataFrame, date_col: str, as_of: str) -> DataFrame:
    """Keep the two weeks and tag each row current or prior."""
    d = F.col(date_col)
    return (df.where(d.between(F.date_sub(_d(as_of), 13), _d(as_of)))
              .withColumn("_current", in_current(d, as_of)))


def distinct_keys(df: DataFrame, key: str, condition: Column | None = None, flag: str = "_hit") -> DataFrame:
    """The distinct non-null values of ``key`` (optionally filtered), with a flag column."""
    if condition is not None:
        df = df.where(condition)
    return df.select(key).where(F.col(key).isNotNull()).distinct().withColumn(flag, F.lit(True))


def executive_kpis_7d(silver: DataFrame, alerts: DataFrame, chargebacks: DataFrame,
                      merchants: DataFrame, as_of: str,
                      loss_per_high_risk: float = LOSS_AVOIDED_PER_HIGH_RISK) -> DataFrame:
    """One row of seven-day KPIs.

    Each flag is a join to a distinct key set; Spark broadcasts those that turn out small.
    """
    cur = silver.where(in_current(F.col("event_date"), as_of))
    confirmed = distinct_keys(alerts, "transaction_id", F.col("case_status") == "confirmed", "_confirmed")
    disputed = distinct_keys(chargebacks, "transaction_id", None, "_charged")
    risky_merchants = distinct_keys(merchants, "merchant_id",
                                    F.col("onboarding_risk_tier") == "high", "_risky_merchant")
    flagged = (cur.join(confirmed, "transaction_id", "left")
                  .join(disputed, "transaction_id", "left")
                  .join(risky_merchants, "merchant_id", "left"))
    agg = flagged.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("amount").alias("amount"),
        F.count_if(F.col("risk_band") == "high").alias("high"),
        F.count_if(F.col("_confirmed")).alias("confirmed"),
        F.count_if(F.col("_charged")).alias("charged"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.count_distinct(F.when(F.col("_risky_merchant"), F.col("merchant_id"))).alias("high_risk_merchants"),
    )
    n = F.col("n").cast("decimal(38,0)")

    def bps(c: str) -> Column:
        return F.when(F.col("n") != 0, F.round(F.col(c).cast("decimal(38,0)") * F.lit(10000) / n, 2)
                      ).cast("decimal(10,2)")

    return agg.select(
        F.col("n").alias("transaction_volume_7d"),
        F.coalesce(F.round(F.col("amount"), 2), F.lit(0.0)).cast("decimal(22,2)").alias("transaction_amount_7d"),
        F.round(F.col("high").cast("decimal(38,0)") * F.lit(loss_per_high_risk).cast("decimal(10,2)"), 2)
        .cast("decimal(22,2)").alias("fraud_loss_avoided_7d"),
        bps("confirmed").alias("confirmed_fraud_rate_bps"),
        bps("charged").alias("chargeback_rate_bps"),
        "active_customers", "high_risk_merchants",
    )


def fraud_weekday_trend(alerts: DataFrame, silver: DataFrame, as_of: str) -> DataFrame:
    """Current-week alerts per weekday, confirmed cases and the amount they protected."""
    a = (alerts.dropDuplicates()
               .withColumn("_date", utc_date(F.col("event_ts")))
               .where(in_current(F.col("_date"), as_of)))
    counts = a.groupBy("_date").agg(F.count(F.lit(1)).alias("alerts"),
                                    F.count_if(F.col("case_status") == "confirmed").alias("confirmed"))
    confirmed_tx = (a.where(F.col("case_status") == "confirmed")
                     .select("_date", "transaction_id").distinct()
                     .join(silver.select("transaction_id", "amount"), "transaction_id")
                     .groupBy("_date").agg(F.sum("amount").alias("loss_avoided")))
    daily = counts.join(confirmed_tx, "_date", "left")
    return daily.select(
        F.date_format("_date", "EEE").alias("day"),
        "alerts", "confirmed",
        F.coalesce(F.col("loss_avoided"), F.lit(0.0)).alias("loss_avoided"),
    )


def merchant_risk_kpis(silver: DataFrame, as_of: str) -> DataFrame:
    """Per merchant category of the current week: mean fraud score, volume change and rank."""
    weeks = week_flags(with_fraud_score(silver), "event_date", as_of)
    agg = weeks.groupBy("merchant_category").agg(
        F.count_if(F.col("_current")).alias("cur"),
        F.count_if(~F.col("_current")).alias("prior"),
        F.avg(F.when(F.col("_current"), F.col("fraud_score"))).alias("mean_score"))
    out = agg.where(F.col("cur") > 0).select(
        F.col("merchant_category").alias("category"),
        F.round(F.col("mean_score") * 100).cast("int").alias("risk_score"),
        change_pct(F.col("cur"), F.col("prior")).alias("volume_delta_pct"))
    rank = F.row_number().over(Window.orderBy(F.col("risk_score").desc_nulls_last(), F.col("category").asc()))
    return out.withColumn("rank", rank.cast("int"))


def regional_risk_kpis(silver: DataFrame, chargebacks: DataFrame, as_of: str) -> DataFrame:
    """Per region of the current week: mean fraud score and chargeback change."""
    cur = with_fraud_score(silver).where(in_current(F.col("event_date"), as_of)).groupBy("region").agg(
        F.round(F.avg("fraud_score") * 100).cast("int").alias("risk_score"))
    cb = (chargebacks.dropDuplicates(["chargeback_id"])
          .select("transaction_id", utc_date(F.col("event_ts")).alias("_date"))
          .join(silver.select("transaction_id", "region"), "transaction_id"))
    cbw = week_flags(cb, "_date", as_of).groupBy("region").agg(
        F.count_if(F.col("_current")).alias("cur"), F.count_if(~F.col("_current")).alias("prior"))
    return cur.join(cbw, "region", "left").select(
        "region", "risk_score",
        change_pct(F.coalesce("cur", F.lit(0)), F.coalesce("prior", F.lit(0))).alias("chargeback_delta_pct"))


def chargeback_spikes(chargebacks: DataFrame, silver: DataFrame, factor: float = 1.5) -> DataFrame:
    """Daily chargebacks with a spike flag against the mean of the seven previous dates."""
    cb = (chargebacks.dropDuplicates(["chargeback_id"])
          .groupBy(utc_date(F.col("event_ts")).alias("chargeback_date"))
          .agg(F.count(F.lit(1)).alias("chargebacks"),
               F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("amount")))
    volume = silver.groupBy(F.col("event_date").alias("chargeback_date")).agg(
        F.count(F.lit(1)).alias("_volume"))
    daily = cb.join(volume, "chargeback_date", "left")
    day = F.unix_date("chargeback_date")
    prev7 = F.coalesce(F.sum("chargebacks").over(Window.orderBy(day).rangeBetween(-7, -1)), F.lit(0))
    return daily.select(
        "chargeback_date", "chargebacks", "amount",
        F.when(F.col("_volume") > 0,
               F.round(F.col("chargebacks").cast("decimal(38,0)") * F.lit(10000)
                       / F.col("_volume").cast("decimal(38,0)"), 2)).cast("double").alias("rate_bps"),
        F.when(prev7 == 0, F.lit(False))
        .otherwise(F.col("chargebacks") > F.lit(factor) * prev7 / F.lit(7.0)).alias("spike"),
    )


def transaction_volume_kpis(silver: DataFrame) -> DataFrame:
    """Per calendar date: trailing seven-day volume and amount, and the change on the week before."""
    daily = (silver.where(F.col("event_date").isNotNull())
             .groupBy("event_date").agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount")))
    calendar = daily.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("event_date"))
    filled = calendar.join(daily, "event_date", "left").fillna({"n": 0, "amount": 0.0})
    day = F.unix_date("event_date")
    w_cur = Window.orderBy(day).rangeBetween(-6, 0)
    w_prior = Window.orderBy(day).rangeBetween(-13, -7)
    out = filled.select(
        "event_date",
        F.sum("n").over(w_cur).cast("long").alias("volume_7d"),
        F.sum("amount").over(w_cur).alias("amount_7d"),
        F.coalesce(F.sum("n").over(w_prior), F.lit(0)).cast("long").alias("prior_volume_7d"))
    return out.withColumn("volume_change_pct", change_pct(F.col("volume_7d"), F.col("prior_volume_7d")))


def behavior_changes(silver: DataFrame, loans: DataFrame, rewards: DataFrame, as_of: str) -> DataFrame:
    """Week-over-week change of wallet spend, ATM use, autopay share and points redeemed."""
    s = week_flags(silver, "event_date", as_of).agg(
        F.sum(F.when(F.col("_current") & (F.col("channel") == "mobile_wallet"), F.col("amount"))).alias("w_c"),
        F.sum(F.when(~F.col("_current") & (F.col("channel") == "mobile_wallet"), F.col("amount"))).alias("w_p"),
        F.count_if(F.col("_current") & (F.col("channel") == "atm")).alias("a_c"),
        F.count_if(~F.col("_current") & (F.col("channel") == "atm")).alias("a_p"))
    lp = week_flags(loans.withColumn("_date", utc_date(F.col("event_ts"))), "_date", as_of).agg(
        F.try_divide(F.count_if(F.col("_current") & (F.col("payment_channel") == "autopay")),
                     F.count_if(F.col("_current"))).alias("p_c"),
        F.try_divide(F.count_if(~F.col("_current") & (F.col("payment_channel") == "autopay")),
                     F.count_if(~F.col("_current"))).alias("p_p"))
    rw = week_flags(rewards.withColumn("_date", utc_date(F.col("event_ts"))), "_date", as_of).agg(
        F.sum(F.when(F.col("_current"), F.col("points_redeemed"))).alias("r_c"),
        F.sum(F.when(~F.col("_current"), F.col("points_redeemed"))).alias("r_p"))

    def metric(df: DataFrame, name: str, c: str, p: str) -> DataFrame:
        return df.select(F.lit(name).alias("metric"),
                         change_pct(F.coalesce(F.col(c).cast("double"), F.lit(0.0)),
                                    F.coalesce(F.col(p).cast("double"), F.lit(0.0))).alias("change_pct"))

    return (metric(s, "mobile_wallet_spend", "w_c", "w_p")
            .unionByName(metric(s, "atm_transactions", "a_c", "a_p"))
            .unionByName(metric(lp, "autopay_share", "p_c", "p_p"))
            .unionByName(metric(rw, "points_redeemed", "r_c", "r_p")))
