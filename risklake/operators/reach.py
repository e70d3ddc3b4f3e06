"""Distinct customers over any period, from one small summary for each date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 2 ** SKETCH_SIZE registers for each date: a standard error of about 1.6 %, in 2 to 4 KB.
SKETCH_SIZE = 12


def daily_summaries(silver: DataFrame) -> DataFrame:
    """``event_date``, ``customers`` (a mergeable sketch of the customer ids) and ``transactions``."""
    return silver.where("event_date is not null").groupBy("event_date").agg(
        F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("customers"), F.count(F.lit(1)).alias("transactions"))


def merged_summaries(stored: DataFrame, late: DataFrame) -> DataFrame:
    """The summaries of the dates in ``late`` with what was stored for them before."""
    touched = stored.join(late.select("event_date"), "event_date", "left_semi")
    return touched.unionByName(late).groupBy("event_date").agg(
        F.hll_union_agg("customers").alias("customers"), F.sum("transactions").alias("transactions"))


def reach(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """Customers (approximate) and transactions (exact) of each period, from the summaries alone.

    ``periods`` has ``start`` and ``period_end``, both included, and any other columns.  Every date is sent to
    the periods that hold it; both tables grow with the calendar only.
    """
    held = F.col("event_date").between(F.col("start"), F.col("period_end"))
    return periods.join(F.broadcast(summaries), held).groupBy(*periods.columns).agg(
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"), F.sum("transactions").alias("transactions"))


def trailing_periods(summaries: DataFrame, lengths: Sequence[int] = (1, 7, 30, 90)) -> DataFrame:
    """For each date with a summary the periods of the given numbers of dates that end there."""
    return summaries.select(F.col("event_date").alias("period_end"), F.explode(F.array(*map(F.lit, lengths))).alias("days")).select(
        "period_end", "days", F.date_sub("period_end", F.col("days") - 1).alias("start"))
