"""Jobs that parse, deduplicate, validate and land card transactions in Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.dedup import dedup_by_key as drop_repeated_keys
from risklake.operators.transactions import earliest_arrival, parse_card_payloads, valid_transactions
from risklake.plans.common import card_records, silver
from risklake.session import output_path
from risklake.sources.silver import write_silver

# Reference SQL (DuckDB) for the typed payload fields: a field of the wrong JSON type,
# a missing field or broken JSON is NULL.
PARSED_CARD_PAYLOADS_SQL = """
WITH card AS (
  SELECT kafka_partition, kafka_offset, "timestamp", event_payload AS p,
         coalesce(json_valid(event_payload), false) AS ok
  FROM card_events WHERE topic = 'card.transactions.raw'
)
SELECT kafka_partition, kafka_offset, "timestamp",
  CASE WHEN ok AND json_type(p, '$.transaction_id') = 'VARCHAR' THEN json_extract_string(p, '$.transaction_id') END AS transaction_id,
  CASE WHEN ok AND json_type(p, '$.customer_id') = 'VARCHAR' THEN json_extract_string(p, '$.customer_id') END AS customer_id,
  CASE WHEN ok AND json_type(p, '$.account_id') = 'VARCHAR' THEN json_extract_string(p, '$.account_id') END AS account_id,
  CASE WHEN ok AND json_type(p, '$.merchant_id') = 'VARCHAR' THEN json_extract_string(p, '$.merchant_id') END AS merchant_id,
  CASE WHEN ok AND json_type(p, '$.event_ts') = 'VARCHAR' THEN json_extract_string(p, '$.event_ts') END AS event_ts,
  CASE WHEN ok AND json_type(p, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(p, '$.amount') AS DOUBLE) END AS amount,
  CASE WHEN ok AND json_type(p, '$.currency') = 'VARCHAR' THEN json_extract_string(p, '$.currency') END AS currency,
  CASE WHEN ok AND json_type(p, '$.merchant_category') = 'VARCHAR' THEN json_extract_string(p, '$.merchant_category') END AS merchant_category,
  CASE WHEN ok AND json_type(p, '$.channel') = 'VARCHAR' THEN json_extract_string(p, '$.channel') END AS channel,
  CASE WHEN ok AND json_type(p, '$.region') = 'VARCHAR' THEN json_extract_string(p, '$.region') END AS region,
  CASE WHEN ok AND json_type(p, '$.authorization_status') = 'VARCHAR' THEN json_extract_string(p, '$.authorization_status') END AS authorization_status,
  CASE WHEN ok AND json_type(p, '$.device_trust_score') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
       THEN CAST(json_extract(p, '$.device_trust_score') AS DOUBLE) END AS device_trust_score,
  CASE WHEN ok AND json_type(p, '$.card_present') = 'BOOLEAN'
       THEN CAST(json_extract(p, '$.card_present') AS BOOLEAN) END AS card_present,
  CASE WHEN ok AND json_type(p, '$.risk_signal_count') IN ('BIGINT', 'UBIGINT')
       THEN TRY_CAST(json_extract(p, '$.risk_signal_count') AS INTEGER) END AS risk_signal_count
FROM card
"""

PARSE_EVENT_PAYLOAD_SQL = f"""
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, amount, event_ts,
       card_present, risk_signal_count, merchant_category
FROM ({PARSED_CARD_PAYLOADS_SQL})
"""

DEDUP_FIRST_SEEN_SQL = f"""
SELECT transaction_id, customer_id, amount, event_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY "timestamp", kafka_partition, kafka_offset) AS rn
  FROM ({PARSED_CARD_PAYLOADS_SQL}) WHERE transaction_id IS NOT NULL AND transaction_id <> ''
) WHERE rn = 1
"""

VALID_TRANSACTION_FILTER_SQL = f"""
SELECT kafka_partition, kafka_offset, transaction_id, customer_id, amount
FROM ({PARSED_CARD_PAYLOADS_SQL})
WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount >= 0
"""

SILVER_CARD_TRANSACTIONS_SQL = f"""
SELECT transaction_id, customer_id, account_id, merchant_id, event_ts, amount, currency,
  merchant_category, channel, region, authorization_status, device_trust_score,
  card_present, risk_signal_count,
  TRY_CAST(regexp_extract(event_ts, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) AS DATE) AS event_date,
  CASE WHEN amount > 900 OR risk_signal_count >= 4 THEN 'high'
       WHEN risk_signal_count >= 2 THEN 'medium' ELSE 'low' END AS risk_band,
  lower(sha256(customer_id)) AS customer_id_hash
FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id
                               ORDER BY "timestamp", kafka_partition, kafka_offset) AS rn
  FROM ({PARSED_CARD_PAYLOADS_SQL})
) WHERE rn = 1 AND transaction_id IS NOT NULL AND customer_id IS NOT NULL AND amount >= 0
"""


def parse_event_payload(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every card record, repeats included, with its payload parsed into typed fields."""
    parsed = parse_card_payloads(card_records(spark, source_dir))
    return parsed.select("kafka_partition", "kafka_offset", "transaction_id", "customer_id",
                         "amount", "event_ts", "card_present", "risk_signal_count",
                         "merchant_category")


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One parsed card row per transaction id, whichever copy Spark meets first."""
    parsed = parse_card_payloads(card_records(spark, source_dir))
    return drop_repeated_keys(parsed, ["transaction_id"]).select(
        "transaction_id", "customer_id", "amount")


def dedup_first_seen(spark: SparkSession, source_dir: str) -> DataFrame:
    """The earliest-arrived parsed row of each non-empty transaction id."""
    parsed = parse_card_payloads(card_records(spark, source_dir)).where(
        F.col("transaction_id").isNotNull() & (F.col("transaction_id") != ""))
    return earliest_arrival(parsed).select("transaction_id", "customer_id", "amount", "event_ts")


def valid_transaction_filter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parsed card rows with both ids and a non-negative amount; repeats kept."""
    parsed = parse_card_payloads(card_records(spark, source_dir))
    return valid_transactions(parsed).select(
        "kafka_partition", "kafka_offset", "transaction_id", "customer_id", "amount")


def silver_card_transactions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze card payloads to the Silver table, written partitioned by event_date."""
    return write_silver(silver(spark, source_dir), output_path(spark, "silver_card_transactions"))
