"""The stored Silver card-transaction table: schema, write and read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from risklake.functions.payload import TRANSACTION_SCHEMA
from risklake.operators.transactions import SILVER_COLUMNS
from risklake.sources.tables import read_table, write_table

SILVER_SCHEMA = T.StructType(TRANSACTION_SCHEMA.fields + [
    T.StructField("risk_band", T.StringType()), T.StructField("customer_id_hash", T.StringType()),
    T.StructField("event_date", T.DateType())])


def write_silver(silver_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Silver table partitioned by event_date and read it back."""
    write_table(silver_df, path, ["event_date"])
    spark = silver_df.sparkSession
    return read_silver(spark, path)


def read_silver(spark: SparkSession, path: str, merge_schema: bool = False) -> DataFrame:
    """Silver as stored; with ``merge_schema`` columns added by later writes are merged in.

    Without it the known Silver schema is applied, which avoids a job reading every file
    footer to infer the schema.
    """
    if merge_schema:
        stored = read_table(spark, path, merge_schema=True)
    else:
        stored = spark.read.schema(SILVER_SCHEMA).parquet(path)
    extra = [c for c in stored.columns if c not in SILVER_COLUMNS]
    typed = [F.col(c).cast(TRANSACTION_SCHEMA[c].dataType).alias(c) if c in TRANSACTION_SCHEMA.names
             else F.col(c) for c in SILVER_COLUMNS]
    return stored.select(*typed, *extra).withColumn("event_date", F.col("event_date").cast("date"))


