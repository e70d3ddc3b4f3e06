"""Card transactions from Bronze payloads to Silver.

The steps follow the Silver definition: parse the payload, keep each transaction's
earliest arrival, validate, then add the event date, the risk band and the customer hash.
Deduplication runs before validation, so an invalid first copy removes later valid ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from risklake.functions.payload import (ARRIVAL_ORDER, CARD_TOPIC, TRANSACTION_COLUMNS,
                                        checked_types, event_date_from_text, parse_transaction,
                                        transaction_text)
from risklake.functions.privacy import mask_personal_fields
from risklake.functions.risk import risk_band
from risklake.operators.gold import rate_bps
from risklake.operators.dedup import keep_first

SILVER_COLUMNS = TRANSACTION_COLUMNS + ("event_date", "risk_band", "customer_id_hash")


def topic_records(events: DataFrame, topic: str = CARD_TOPIC) -> DataFrame:
    """Records of one topic (a pushed-down filter on the Bronze scan)."""
    return events.where(F.col("topic") == topic)


def parse_card_payloads(records: DataFrame, *others: str) -> DataFrame:
    """Arrival columns, any ``others``, and the 14 typed transaction fields of each record."""
    kept = (*ARRIVAL_ORDER, *others)
    return (records.select(*{*kept, "event_payload"}, parse_transaction(F.col("event_payload")).alias("p"))
            .select(*kept, checked_types(F.col("p"), F.col("event_payload")).alias("p"))
            .select(*kept, *[F.col(f"p.{c}").alias(c) for c in TRANSACTION_COLUMNS]))


def card_payload_text(records: DataFrame) -> DataFrame:
    """Arrival columns plus the 14 fields as text (numbers as written)."""
    return (records
            .select(*ARRIVAL_ORDER, transaction_text(F.col("event_payload")).alias("p"))
            .select(*ARRIVAL_ORDER, *[F.col(f"p.{c}").alias(c) for c in TRANSACTION_COLUMNS]))


def earliest_arrival(parsed: DataFrame, key: str = "transaction_id") -> DataFrame:
    """Per key, the row that arrived first by (timestamp, kafka_partition, kafka_offset)."""
    return keep_first(parsed, [key], list(ARRIVAL_ORDER))


def valid_transactions(parsed: DataFrame) -> DataFrame:
    """Both ids present and a non-negative amount; empty strings and amount 0 pass.

    The test is one predicate (not three conjuncts) on purpose: a conjunct on the
    deduplication key alone would be pushed below the window and into the scan, where the
    optimizer would inline the JSON parser a second time.
    """
    valid = F.coalesce(F.col("transaction_id").isNotNull() & F.col("customer_id").isNotNull()
                       & (F.col("amount") >= 0), F.lit(False))
    return parsed.where(valid)


def with_silver_columns(df: DataFrame) -> DataFrame:
    """Add event_date (from the text of event_ts), risk_band and customer_id_hash."""
    return df.select(
        *TRANSACTION_COLUMNS,
        event_date_from_text(F.col("event_ts")).alias("event_date"),
        risk_band(F.col("amount"), F.col("risk_signal_count")).alias("risk_band"),
        F.sha2(F.col("customer_id"), 256).alias("customer_id_hash"),
    )


def silver_transactions(card_records: DataFrame) -> DataFrame:
    """Card topic records to Silver rows, one per surviving transaction id.

    Each payload is parsed once.  Rows with a NULL transaction id form a single group in
    the deduplication, which the partial group limit cuts to one row per input partition
    before the shuffle, and validation then drops it.
    """
    parsed = parse_card_payloads(card_records)
    return with_silver_columns(valid_transactions(earliest_arrival(parsed)))


def deduplicated_payload_text(card_records: DataFrame) -> DataFrame:
    """The 14 fields as text for each transaction id's earliest arrival, before validation.

    NULL ids form one group, as in the Silver deduplication, and keep its earliest row.
    """
    text = card_payload_text(card_records)
    first = earliest_arrival(text)
    return first.withColumn("event_date", event_date_from_text(F.col("event_ts")))


def silver_transactions_from_text(rows: DataFrame, order: list, salt: str) -> DataFrame:
    """The file-path Silver: first-seen deduplication in file order, text risk band, no validation.

    ``rows`` hold the 14 fields as text (a missing value is empty text).  Rows with an empty
    transaction id are dropped; the first row per id in ``order`` is kept; amounts and signal
    counts are read as numbers (empty as 0) only to derive the band, and all fields stay text.
    """
    text = rows.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in TRANSACTION_COLUMNS], *order)
    kept = keep_first(text.where(F.col("transaction_id") != ""), ["transaction_id"], order)
    amount = F.when(F.col("amount") == "", F.lit(0.0)).otherwise(F.col("amount").try_cast("double"))
    signals = F.when(F.col("risk_signal_count") == "", F.lit(0)).otherwise(
        F.col("risk_signal_count").try_cast("int"))
    banded = kept.select(*TRANSACTION_COLUMNS, risk_band(amount, signals).alias("risk_band"))
    return mask_personal_fields(banded, salt)


def daily_totals_from_text(silver_text: DataFrame) -> DataFrame:
    """Per business date (the first ten characters of event_ts): rows, amount, high-risk rows, rate."""
    amount = F.when(F.col("amount") == "", F.lit(0)).otherwise(F.col("amount").try_cast("decimal(38,10)"))
    agg = silver_text.groupBy(F.substring("event_ts", 1, 10).alias("business_date")).agg(
        F.count(F.lit(1)).alias("transactions"), F.sum(amount).alias("_amount"),
        F.count_if(F.col("risk_band") == "high").alias("high_risk_transactions"))
    return agg.select("business_date", "transactions",
                      F.round("_amount", 2).cast("decimal(22,2)").alias("amount"), "high_risk_transactions",
                      rate_bps(F.col("high_risk_transactions"), F.col("transactions"))
                      .cast("decimal(10,2)").alias("risk_rate_bps"))
