"""Silver for the other domain tables: typed, null-checked, deduplicated and masked."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.privacy import mask_personal_fields
from risklake.operators.dedup import keep_first


@dataclass(frozen=True)
class EntitySpec:
    """How one domain table becomes Silver: its key, required columns and tie order."""

    name: str
    key: str
    required: Sequence[str]
    latest_by: Sequence[str] = ()


# Domain tables with their Silver names, keys and required columns.
ENTITY_SPECS = (
    EntitySpec("silver.fraud_alerts", "alert_id", ("alert_id", "transaction_id", "event_ts")),
    EntitySpec("silver.chargebacks", "chargeback_id", ("chargeback_id", "transaction_id", "event_ts")),
    EntitySpec("silver.account_balances", "balance_id", ("balance_id", "account_id", "snapshot_date")),
    EntitySpec("silver.risk_scores", "risk_score_id", ("risk_score_id", "customer_id", "snapshot_date")),
    EntitySpec("silver.loan_payments", "payment_id", ("payment_id", "loan_id", "event_ts")),
    EntitySpec("silver.reward_events", "reward_event_id", ("reward_event_id", "customer_id", "event_ts")),
    EntitySpec("silver.merchants", "merchant_id", ("merchant_id", "merchant_category")),
)


def silver_entity(df: DataFrame, spec: EntitySpec, salt: str) -> DataFrame:
    """Drop rows missing a required value, keep one row per key, mask personal fields by name.

    Among rows of one key the tie order is ``latest_by`` descending, then every column, so
    the kept row does not depend on partitioning.
    """
    present = df
    for c in spec.required:
        present = present.where(F.col(c).isNotNull() & (F.col(c).cast("string") != ""))
    order = [F.col(c).desc_nulls_last() for c in spec.latest_by] + \
            [F.col(c).asc_nulls_last() for c in df.columns if c not in spec.latest_by]
    return mask_personal_fields(keep_first(present, [spec.key], order), salt)
