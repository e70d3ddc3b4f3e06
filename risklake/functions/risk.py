"""Risk rules over transaction columns: bands, the additive fraud score and reason codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Merchant categories that add to the fraud score.
HIGH_RISK_CATEGORIES = ("Cross-border luxury resale", "Digital gaming marketplaces")

# Thresholds of the Silver risk band.
HIGH_AMOUNT = 900
HIGH_SIGNALS = 4
MEDIUM_SIGNALS = 2


def risk_band(amount: Column, signals: Column) -> Column:
    """high if amount > 900 or signals >= 4, medium if signals >= 2, else low; NULLs fail tests."""
    return (F.when((amount > HIGH_AMOUNT) | (signals >= HIGH_SIGNALS), F.lit("high"))
            .when(signals >= MEDIUM_SIGNALS, F.lit("medium"))
            .otherwise(F.lit("low")))


def velocity_bucket(signals: Column) -> Column:
    """elevated at 4 or more risk signals, watch at 2 or more, else baseline."""
    return (F.when(signals >= 4, F.lit("elevated"))
            .when(signals >= 2, F.lit("watch"))
            .otherwise(F.lit("baseline")))


def fraud_score(amount: Column, signals: Column, trust: Column, card_present: Column,
                category: Column) -> Column:
    """The additive anomaly score, capped at 0.99 and rounded to 4 places.

    Missing signals count 0, missing trust 0.5 and a missing card_present counts as not
    present.  The terms are added in a fixed order so that doubles agree everywhere.  An
    amount that is NULL or at most -1 has no logarithm, so its score is NULL.
    """
    sig = F.coalesce(signals, F.lit(0))
    tru = F.coalesce(trust, F.lit(0.5))
    present = F.coalesce(card_present, F.lit(False))
    total = (F.lit(0.18)
             + F.least(F.log1p(amount) / F.lit(12.0), F.lit(0.28))
             + F.lit(0.09) * sig
             + F.lit(0.22) * (F.lit(1.0) - tru)
             + F.when(~present, F.lit(0.08)).otherwise(F.lit(0.0))
             + F.when(category.isin(*HIGH_RISK_CATEGORIES), F.lit(0.12)).otherwise(F.lit(0.0)))
    return F.when(amount > -1, F.round(F.least(total, F.lit(0.99)), 4))


def fraud_band(score: Column) -> Column:
    """critical from 0.82, high from 0.66, medium from 0.42, else low; NULL score, NULL band."""
    return (F.when(score.isNull(), F.lit(None).cast("string"))
            .when(score >= 0.82, F.lit("critical"))
            .when(score >= 0.66, F.lit("high"))
            .when(score >= 0.42, F.lit("medium"))
            .otherwise(F.lit("low")))


def reason_codes(amount: Column, signals: Column, trust: Column, card_present: Column,
                 category: Column) -> Column:
    """The reasons behind a score in fixed order; BASELINE_BEHAVIOR when there are none."""
    sig = F.coalesce(signals, F.lit(0))
    tru = F.coalesce(trust, F.lit(0.5))
    present = F.coalesce(card_present, F.lit(False))
    codes = F.array_compact(F.array(
        F.when(amount > 900, F.lit("AMOUNT_SPIKE")),
        F.when(sig >= 3, F.lit("MULTIPLE_RISK_SIGNALS")),
        F.when(tru < 0.35, F.lit("LOW_DEVICE_TRUST")),
        F.when(~present, F.lit("CARD_NOT_PRESENT")),
        F.when(category.isin(*HIGH_RISK_CATEGORIES), F.lit("HIGH_RISK_MERCHANT_CATEGORY")),
    ))
    return F.when(F.size(codes) == 0, F.array(F.lit("BASELINE_BEHAVIOR"))).otherwise(codes)


def behavior_cluster(avg_balance: Column, risk_score: Column, count_90d: Column) -> Column:
    """First match wins: relationship_growth, risk_intervention, digital_power_user, core_banking."""
    return (F.when((avg_balance > 50000) & (risk_score < 35), F.lit("relationship_growth"))
            .when(risk_score > 70, F.lit("risk_intervention"))
            .when(count_90d > 140, F.lit("digital_power_user"))
            .otherwise(F.lit("core_banking")))


# Segments of the placeholder customer profile, indexed by checksum modulo 4.
PLACEHOLDER_SEGMENTS = ("Prime Reserve", "Everyday Plus", "Credit Starter", "Small Business Pro")


def code_point_checksum(text: Column) -> Column:
    """Sum of the Unicode code points of a text, modulo 100 (0 for an empty text)."""
    chars = F.regexp_extract_all(text, F.lit("(?s)."), 0)  # one element per code point
    points = F.transform(chars, lambda c: F.ascii(c).cast("long"))
    return F.pmod(F.aggregate(points, F.lit(0).cast("long"), lambda acc, x: acc + x), F.lit(100))


def placeholder_score(seed: Column) -> Column:
    """The checksum clamped to 12..96."""
    return F.least(F.greatest(seed, F.lit(12)), F.lit(96)).cast("int")


def placeholder_segment(seed: Column) -> Column:
    """Entry ``seed % 4`` of the placeholder segments, on the unclamped checksum."""
    return F.element_at(F.array(*[F.lit(s) for s in PLACEHOLDER_SEGMENTS]),
                        (F.pmod(seed, F.lit(4)) + 1).cast("int"))
