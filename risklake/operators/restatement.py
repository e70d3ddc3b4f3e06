"""Weekly figures as first published and as they stand after late records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import event_date_from_text
from risklake.functions.risk import risk_band
from risklake.operators.gold import rate_bps
from risklake.operators.transactions import earliest_arrival, parse_card_payloads, valid_transactions

FIGURES = ("volume", "amount", "rate_bps")


def weekly_versions(card_records: DataFrame) -> DataFrame:
    """``report_week`` with ``published_*`` and ``current_*`` volume, amount and rate of high-risk transactions.

    Published figures count only what had arrived when the week ended.  A transaction's first arrival
    wins in both versions, so both come from one pass: a transaction belongs to the published version
    exactly if its first arrival was in time.
    """
    first = valid_transactions(earliest_arrival(parse_card_payloads(card_records)))
    week = F.date_trunc("week", event_date_from_text(F.col("event_ts")))
    rows = first.select(week.alias("week"), "amount", (risk_band(F.col("amount"), F.col("risk_signal_count")) == "high").alias("high"),
                        (F.col("timestamp") < week + F.expr("interval 7 days")).alias("in_time")).where("week is not null")

    def figures(name: str, counts) -> list:
        return [F.count_if(counts).alias(f"{name}_volume"), F.sum(F.when(counts, F.col("amount"))).alias(f"{name}_sum"),
                F.count_if(counts & F.col("high")).alias(f"{name}_high")]

    weekly = rows.groupBy("week").agg(*figures("published", F.col("in_time")), *figures("current", F.lit(True)))
    columns = [F.col("week").cast("date").alias("report_week")]
    for name in ("published", "current"):
        volume = F.col(f"{name}_volume")
        columns += [volume, F.round(F.coalesce(f"{name}_sum", F.lit(0.0)), 2).cast("decimal(22,2)").alias(f"{name}_amount"),
                    F.when(volume > 0, rate_bps(F.col(f"{name}_high"), volume)).cast("decimal(10,2)").alias(f"{name}_rate_bps")]
    return weekly.select(*columns)


def compared(current: DataFrame, published: DataFrame) -> DataFrame:
    """Every current week beside its published figures, and whether any of them differ.

    ``current`` comes from ``weekly_versions``; its own published figures stand in for weeks that
    ``published`` (stored by earlier runs) doesn't hold yet.
    """
    names = [f"published_{f}" for f in FIGURES]
    stored = published.select("report_week", F.struct(*names).alias("stored"))
    both = current.join(stored, "report_week", "left").select(
        "report_week", F.coalesce("stored", F.struct(*names)).alias("p"), *[f"current_{f}" for f in FIGURES])
    same = [F.col(f"p.published_{f}").eqNullSafe(F.col(f"current_{f}")) for f in FIGURES]
    pairs = [c for f in FIGURES for c in (f"p.published_{f}", f"current_{f}")]
    return both.select("report_week", *pairs, (~(same[0] & same[1] & same[2])).alias("restated"))
