"""Bronze landing streams: records land unchanged, partitioned by arrival date."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from risklake.functions.payload import CARD_TOPIC, DECLARED_TOPICS, utc_date

BRONZE_TRIGGER = "1 minute"
#: Tasks, and so files, that share the writing of one partition in a micro-batch.
WRITERS = 8


def bronze_rows(records: DataFrame, topics: Sequence[str] = (CARD_TOPIC,), with_topic: bool = False) -> DataFrame:
    """Records of the given topics, unchanged, with ``date`` the UTC date of arrival."""
    r = records.where(F.col("topic").isin(*topics))
    cols = (["topic"] if with_topic else []) + ["event_key", "event_payload", "timestamp"]
    return r.select(*cols, utc_date(F.col("timestamp")).alias("date"))


def start_landing(rows: DataFrame, table_path: str, checkpoint_path: str, partition_by: Sequence[str],
                  trigger_interval: str | None = BRONZE_TRIGGER, query_name: str | None = None,
                  fmt: str = "parquet", writers: int = WRITERS) -> StreamingQuery:
    """Start an append-only landing stream into a partitioned table.

    The file sink commits each micro-batch in its metadata log and the checkpoint records the
    source offsets, so a restart resumes exactly where the last committed batch ended.  Each
    micro-batch is dealt by the partition columns and a hash of the record, so a date gets at
    most ``writers`` files per batch and no single task writes a whole date.  ``trigger_interval=None`` drains what is available and stops.
    """
    share = F.pmod(F.xxhash64("event_key", "event_payload"), F.lit(writers))
    writer = (rows.repartition(*partition_by, share).writeStream.format(fmt).outputMode("append")
              .option("checkpointLocation", checkpoint_path)
              .partitionBy(*partition_by))
    writer = writer.trigger(availableNow=True) if trigger_interval is None \
        else writer.trigger(processingTime=trigger_interval)
    if query_name:
        writer = writer.queryName(query_name)
    return writer.start(table_path)


def land_card_topic(records: DataFrame, table_path: str, checkpoint_path: str,
                    trigger_interval: str | None = BRONZE_TRIGGER) -> StreamingQuery:
    """Land the card topic in Bronze partitioned by arrival date."""
    return start_landing(bronze_rows(records), table_path, checkpoint_path, ["date"], trigger_interval)


def land_all_topics(records: DataFrame, table_path: str, checkpoint_path: str,
                    topics: Sequence[str] = DECLARED_TOPICS,
                    trigger_interval: str | None = BRONZE_TRIGGER) -> StreamingQuery:
    """Land every declared topic in one Bronze table partitioned by topic and arrival date."""
    return start_landing(bronze_rows(records, topics, with_topic=True), table_path, checkpoint_path,
                         ["topic", "date"], trigger_interval)


def drain(query: StreamingQuery) -> None:
    """Process everything available, then stop the query."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
