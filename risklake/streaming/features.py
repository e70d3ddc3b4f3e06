"""The fraud feature table, kept up to date while transactions and alerts stream in.

Both streams meet in one keyed aggregate.  For each transaction id the state holds the earliest copy
of the transaction and all of its alerts, so either may come first, however late the other is.  Each
micro-batch puts out the ids that it touched, whole.  They are stored as versions in ``(event_date,
batch_id)`` partitions, and the feature table's partitions of these dates are written again from the
latest version of each transaction.  A batch that is repeated after a failure replaces its own versions.

The state grows with the number of transactions, because none of them may be forgotten.  On a cluster,
keep it in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from risklake.functions.payload import ARRIVAL_ORDER, TRANSACTION_COLUMNS, event_date_from_text
from risklake.operators.fraud import with_features
from risklake.operators.transactions import parse_card_payloads, valid_transactions
from risklake.streaming.silver import BATCH_COLUMN, clustered_by_date, date_partitions, write_batch_partitions

ALERT = "struct<alert_score: double, case_status: string>"


def joined_updates(card_records: DataFrame, alerts: DataFrame) -> DataFrame:
    """Per transaction id: its earliest copy (null until one came) and the list of its alerts."""
    parsed = parse_card_payloads(card_records)
    card = F.struct(*ARRIVAL_ORDER, *TRANSACTION_COLUMNS)
    cards = parsed.where("transaction_id is not null").select("transaction_id", card.alias("card"), F.lit(None).cast(ALERT).alias("alert"))
    other = alerts.select("transaction_id", F.lit(None).cast(cards.schema["card"].dataType).alias("card"),
                          F.struct("alert_score", "case_status").cast(ALERT).alias("alert"))
    arrival = F.when(F.col("card").isNotNull(), F.struct(*[f"card.{c}" for c in ARRIVAL_ORDER]))
    return cards.unionByName(other).groupBy("transaction_id").agg(
        F.min_by("card", arrival).alias("card"), F.collect_list("alert").alias("alerts"))


def feature_versions(updates: DataFrame) -> DataFrame:
    """Silver transactions among the updates, with their alerts."""
    first = valid_transactions(updates.where("card is not null").select("card.*", "alerts"))
    return first.select("transaction_id", event_date_from_text(F.col("event_ts")).alias("event_date"), "amount", "risk_signal_count", "alerts")


def start_feature_table(card_records: DataFrame, alerts: DataFrame, base: str, trigger_interval: str | None = None) -> StreamingQuery:
    """Maintain ``{base}/features`` from both streams; versions and the checkpoint lie beside it.

    ``trigger_interval=None`` drains what is available and stops.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        rows = feature_versions(batch).persist()
        try:
            # the dates one micro-batch touches are bounded by the calendar, not by the data
            touched = [r[0] for r in rows.select("event_date").distinct().collect()]
            if not touched:
                return
            write_batch_partitions(rows, f"{base}/versions", "event_date", batch_id)
            stored = date_partitions(batch.sparkSession, f"{base}/versions", touched)
            latest = stored.groupBy("transaction_id", "event_date").agg(
                F.max_by(F.struct("amount", "risk_signal_count", "alerts"), BATCH_COLUMN).alias("t")).select("transaction_id", "event_date", "t.*")
            features = with_features(latest.select("*", F.explode_outer("alerts").alias("alert")).select("*", "alert.*"))
            (clustered_by_date(features, "event_date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("event_date").parquet(f"{base}/features"))
        finally:
            rows.unpersist()

    writer = (joined_updates(card_records, alerts).writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", f"{base}/checkpoint"))
    return (writer.trigger(availableNow=True) if trigger_interval is None else writer.trigger(processingTime=trigger_interval)).start()
