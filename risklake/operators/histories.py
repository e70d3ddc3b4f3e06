"""Histories with validity periods, built from a stream of changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import ARRIVAL_ORDER, STRICT_JSON, timestamp_from_text
from risklake.operators.timelines import with_neighbour

CHANGE_SCHEMA = "merchant_id string, change string, new_value string, event_ts string"


def periods(states: DataFrame, key: str, value: str) -> DataFrame:
    """``key``, ``value``, ``valid_from``, ``valid_to``: one row per unbroken period of one value.

    ``states`` has ``key``, ``value`` and ``valid_from``, one row for each moment.  A state equal to the one
    in force starts no period; null is a value too.  The last period has no end.
    """
    at = F.unix_micros("valid_from")
    before = with_neighbour(states.select(key, value, at.alias("at")), [key], "at", F.struct(value), "before")
    starts = before.where(F.col("before").isNull() | ~F.col(f"before.{value}").eqNullSafe(F.col(value))).drop("before")
    ended = with_neighbour(starts, [key], "at", F.col("at"), "end", later=True)
    return ended.select(key, value, F.timestamp_micros("at").alias("valid_from"), F.timestamp_micros("end").alias("valid_to"))


def tier_changes(records: DataFrame) -> DataFrame:
    """Tier changes of the merchant topic's records: of one merchant's changes at one moment the earliest arrival."""
    change = records.select(*ARRIVAL_ORDER, F.from_json("event_payload", CHANGE_SCHEMA, STRICT_JSON).alias("c")).select(*ARRIVAL_ORDER, "c.*")
    known = (change.withColumn("valid_from", timestamp_from_text(F.col("event_ts")))
             .where("merchant_id is not null and change = 'onboarding_risk_tier' and valid_from is not null"))
    first = F.min_by(F.struct("new_value"), F.struct(*ARRIVAL_ORDER))
    return known.groupBy("merchant_id", "valid_from").agg(first.alias("first")).select(
        "merchant_id", F.col("first.new_value").alias("onboarding_risk_tier"), "valid_from")


def merchant_tiers(merchants: DataFrame, records: DataFrame) -> DataFrame:
    """Periods of every merchant's onboarding risk tier, from the merchant list and later changes.

    A listed merchant starts with the list's tier on ``active_since``; changes up to then are ignored.
    Merchants missing from the list start with their first change.  If the list names a merchant twice
    with different entries, the earliest, then the first by tier, counts.
    """
    entry = F.struct("active_since", "onboarding_risk_tier")
    listed = merchants.groupBy("merchant_id").agg(F.min(entry).alias("first")).select(
        "merchant_id", F.col("first.onboarding_risk_tier").alias("onboarding_risk_tier"),
        F.col("first.active_since").cast("timestamp").alias("valid_from"))
    start = listed.select("merchant_id", F.col("valid_from").alias("listed_from"))
    later = (tier_changes(records).join(start, "merchant_id", "left")
             .where("listed_from is null or valid_from > listed_from").drop("listed_from"))
    return periods(listed.unionByName(later), "merchant_id", "onboarding_risk_tier")
