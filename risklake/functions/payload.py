"""Card event payloads: the topic names, the 14-field transaction schema and its parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The card topic consumed by the lakehouse, then the seven other declared topics.
CARD_TOPIC = "card.transactions.raw"
DECLARED_TOPICS = (
    "card.transactions.raw",
    "fraud.alerts.raw",
    "payment.events.raw",
    "customer.profile.updates",
    "merchant.events.raw",
    "rewards.events.raw",
    "ai.report.requests",
    "audit.events",
)

# The transaction payload: field names in order with their Silver types.
TRANSACTION_FIELDS = (
    ("transaction_id", T.StringType()),
    ("customer_id", T.StringType()),
    ("account_id", T.StringType()),
    ("merchant_id", T.StringType()),
    ("event_ts", T.StringType()),
    ("amount", T.DoubleType()),
    ("currency", T.StringType()),
    ("merchant_category", T.StringType()),
    ("channel", T.StringType()),
    ("region", T.StringType()),
    ("authorization_status", T.StringType()),
    ("device_trust_score", T.DoubleType()),
    ("card_present", T.BooleanType()),
    ("risk_signal_count", T.IntegerType()),
)
TRANSACTION_COLUMNS = tuple(name for name, _ in TRANSACTION_FIELDS)
TRANSACTION_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in TRANSACTION_FIELDS])
TRANSACTION_TEXT_SCHEMA = T.StructType([T.StructField(n, T.StringType(), True) for n in TRANSACTION_COLUMNS])

# Arrival order of a record on the topic: broker time, then partition and offset.
ARRIVAL_ORDER = ("timestamp", "kafka_partition", "kafka_offset")

# Only JSON as its standard defines it: no NaN or Infinity, no single quotes.
STRICT_JSON = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


TEXT_FIELDS = tuple(name for name, kind in TRANSACTION_FIELDS if isinstance(kind, T.StringType))
# A line that may be the text of a JSON number, boolean, array or object.
OTHER_TYPE = r"(?m)^(?:[-\d.]++(?:[eE][-+]?\d++)?|true|false|[\[{].*)$"


def parse_transaction(payload: Column) -> Column:
    """Struct of the 14 fields as Spark's parser reads them; see ``checked_types`` for text fields.

    A value of the wrong JSON type becomes NULL on its own (Spark keeps the other fields),
    broken JSON gives NULL everywhere, and extra fields are ignored.
    """
    return F.from_json(payload, TRANSACTION_SCHEMA, STRICT_JSON)


def checked_types(fields: Column, payload: Column) -> Column:
    """Parsed fields without the numbers, booleans and objects that the parser took for text.

    Payloads with a text that looks like one are looked at a second time, field by field.  ``fields`` should
    be a column of its own, so that the payload isn't parsed again for each use.
    """
    value = F.try_parse_json(payload)
    strict = F.struct(*[
        F.when(F.schema_of_variant(F.try_variant_get(value, f"$.{name}", "variant")) == "STRING", fields[name]).alias(name)
        if name in TEXT_FIELDS else fields[name].alias(name) for name in TRANSACTION_COLUMNS])
    return F.when(F.concat_ws("\n", *[fields[name] for name in TEXT_FIELDS]).rlike(OTHER_TYPE), strict).otherwise(fields)


def transaction_text(payload: Column) -> Column:
    """The 14 fields as text: strings as stored, numbers and booleans as written."""
    return F.from_json(payload, TRANSACTION_TEXT_SCHEMA, STRICT_JSON)


def event_date_from_text(event_ts: Column) -> Column:
    """The calendar date written as yyyy-MM-dd at the start of an ISO-8601 text, else NULL."""
    return F.regexp_extract(event_ts, r"^(\d{4}-\d{2}-\d{2})", 1).try_cast("date")


def timestamp_from_text(event_ts: Column) -> Column:
    """An ISO-8601 text read as a UTC timestamp; NULL when it is not one or has no date."""
    return F.when(event_ts.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), F.try_to_timestamp(event_ts))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp (the session zone is pinned to UTC)."""
    return F.to_date(ts)
