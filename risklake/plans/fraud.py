"""Fraud jobs: scores, the alert feature table and a trained classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.operators.fraud import fraud_features, score_transactions, transaction_labels
from risklake.plans.common import silver, stored_silver, table
from risklake.plans.ingest import SILVER_CARD_TRANSACTIONS_SQL
from risklake.session import output_path
from risklake.sources.tables import read_table, write_table

FRAUD_SCORING_SQL = f"""
WITH s AS (
  SELECT transaction_id, amount, coalesce(risk_signal_count, 0) AS sig,
         coalesce(device_trust_score, 0.5) AS tru, coalesce(card_present, false) AS present,
         merchant_category IN ('Cross-border luxury resale', 'Digital gaming marketplaces') AS risky
  FROM ({SILVER_CARD_TRANSACTIONS_SQL})
), scored AS (
  SELECT *, CASE WHEN amount > -1 THEN round(least(
      0.18::DOUBLE + least(ln(1 + amount) / 12.0, 0.28::DOUBLE) + 0.09::DOUBLE * sig
      + 0.22::DOUBLE * (1 - tru) + CASE WHEN NOT present THEN 0.08::DOUBLE ELSE 0.0 END
      + CASE WHEN risky THEN 0.12::DOUBLE ELSE 0.0 END, 0.99::DOUBLE), 4) END AS fraud_score
  FROM s
)
SELECT transaction_id, fraud_score,
  CASE WHEN fraud_score IS NULL THEN NULL WHEN fraud_score >= 0.82 THEN 'critical'
       WHEN fraud_score >= 0.66 THEN 'high' WHEN fraud_score >= 0.42 THEN 'medium' ELSE 'low' END
    AS fraud_band,
  coalesce(nullif(list_filter([
      CASE WHEN amount > 900 THEN 'AMOUNT_SPIKE' END,
      CASE WHEN sig >= 3 THEN 'MULTIPLE_RISK_SIGNALS' END,
      CASE WHEN tru < 0.35 THEN 'LOW_DEVICE_TRUST' END,
      CASE WHEN NOT present THEN 'CARD_NOT_PRESENT' END,
      CASE WHEN risky THEN 'HIGH_RISK_MERCHANT_CATEGORY' END], lambda x: x IS NOT NULL), []),
    ['BASELINE_BEHAVIOR']) AS reason_codes
FROM scored
"""

FRAUD_FEATURE_TABLE_SQL = f"""
SELECT s.transaction_id, s.event_date, s.amount, s.risk_signal_count, a.alert_score, a.case_status,
  ln(1 + s.amount) AS amount_log,
  CASE WHEN a.case_status = 'confirmed' THEN 1 ELSE 0 END AS is_confirmed_fraud,
  CASE WHEN s.risk_signal_count >= 4 THEN 'elevated' WHEN s.risk_signal_count >= 2 THEN 'watch'
       ELSE 'baseline' END AS velocity_bucket
FROM ({SILVER_CARD_TRANSACTIONS_SQL}) s LEFT JOIN fraud_alerts a USING (transaction_id)
"""


def fraud_scoring(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Score every Silver transaction and export the scores as JSON Lines."""
    scores = score_transactions(silver(spark, source_dir, silver_path))
    path = output_path(spark, "fraud_scores")
    scores.write.mode("overwrite").json(path)
    return spark.read.schema(scores.schema).json(path)


def fraud_feature_table(spark: SparkSession, source_dir: str, silver_path: str | None = None) -> DataFrame:
    """Silver joined to fraud alerts with features and label, overwritten by event_date."""
    feats = fraud_features(silver(spark, source_dir, silver_path), table(spark, source_dir, "fraud_alerts"))
    path = output_path(spark, "fraud_features")
    write_table(feats, path, ["event_date"])
    return read_table(spark, path).select(*feats.columns).withColumn(
        "event_date", F.col("event_date").cast("date"))


# Features of the trained classifier.
MODEL_FEATURES = ("amount_log", "signals_log", "trust", "not_present", "risky_category", "rule_score")


def model_frame(silver_df: DataFrame, features: DataFrame) -> DataFrame:
    """One row per transaction: numeric features, the rule score and the confirmed label."""
    from risklake.functions.risk import HIGH_RISK_CATEGORIES, fraud_score

    labels = transaction_labels(features)
    rule = fraud_score(F.col("amount"), F.col("risk_signal_count"), F.col("device_trust_score"),
                       F.col("card_present"), F.col("merchant_category"))
    frame = silver_df.select(
        "transaction_id", "event_date",
        F.log1p("amount").alias("amount_log"),
        F.log1p(F.greatest(F.coalesce("risk_signal_count", F.lit(0)), F.lit(0))).alias("signals_log"),
        F.coalesce("device_trust_score", F.lit(0.5)).alias("trust"),
        F.when(F.coalesce("card_present", F.lit(False)), 0.0).otherwise(1.0).alias("not_present"),
        F.when(F.col("merchant_category").isin(*HIGH_RISK_CATEGORIES), 1.0).otherwise(0.0)
        .alias("risky_category"),
        F.coalesce(rule, F.lit(0.0)).alias("rule_score"),
    )
    return frame.join(labels, "transaction_id", "left").fillna({"label": 0})


def fraud_classifier_training(spark: SparkSession, source_dir: str, train_before: str = "2026-06-01",
                              silver_path: str | None = None) -> DataFrame:
    """Train a logistic fraud classifier on the confirmed-fraud label; score every transaction.

    Confirmed fraud is rare (well under one percent of transactions), so the model is a regularised
    logistic regression.  It is fitted on the transactions before ``train_before``, saved, and its
    probabilities are written beside it.  MLlib makes distributed passes over the stored frame.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.functions import vector_to_array

    s = stored_silver(spark, source_dir, silver_path)  # read twice below: features and the model frame
    feats = fraud_features(s, table(spark, source_dir, "fraud_alerts"))
    base = output_path(spark, "fraud_classifier")
    model_frame(s, feats).withColumn("label", F.col("label").cast("double")).write.parquet(f"{base}/frame")
    frame = spark.read.parquet(f"{base}/frame")
    model = Pipeline(stages=[
        VectorAssembler(inputCols=list(MODEL_FEATURES), outputCol="features"),
        LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.1),
    ]).fit(frame.where(F.col("event_date") < F.lit(train_before).cast("date")))
    model.write().save(f"{base}/model")
    scored = model.transform(frame).select(
        "transaction_id", vector_to_array("probability")[1].alias("probability"))
    scored.write.parquet(f"{base}/scores")
    return spark.read.parquet(f"{base}/scores")
