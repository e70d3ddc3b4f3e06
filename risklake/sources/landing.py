"""Batch landing of source files into Bronze, and load metrics of a written table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Name Spark gives the partition of a NULL value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

LANDED_FILE_SCHEMA = T.StructType([T.StructField("event_key", T.StringType()),
                                   T.StructField("event_payload", T.StringType())])


def land_files(spark: SparkSession, files_path: str, bronze_path: str,
               schema: T.StructType = LANDED_FILE_SCHEMA, fmt: str = "json") -> DataFrame:
    """Land a batch of files unchanged in Bronze, one partition per source file name.

    Dynamic partition overwrite replaces only the partitions of the files in this batch, so
    landing a file again replaces its earlier copy and other files keep their rows.  A task reads
    whole files or a large part of one, so rows are written where they are read, without a shuffle.
    """
    rows = (spark.read.format(fmt).schema(schema).load(files_path)
            .withColumn("source_file", F.col("_metadata.file_name")))
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("source_file").parquet(bronze_path))
    return spark.read.schema(rows.schema).parquet(bronze_path)  # else a name like 2026-01-01 reads as a date


def load_metrics(spark: SparkSession, table_path: str, partition_col: str, operation: str) -> DataFrame:
    """Per partition of a written table: the operation, data files and rows; plus an ALL row."""
    t = spark.read.parquet(table_path).select(
        F.coalesce(F.col(partition_col).cast("string"), F.lit(NULL_PARTITION)).alias("partition"),
        F.col("_metadata.file_path").alias("_file"))
    per = t.groupBy("partition").agg(F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows"))
    total = t.agg(F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")).select(
        F.lit("ALL").alias("partition"), "files", "rows")
    return per.unionByName(total).select("partition", F.lit(operation).alias("operation"), "files", "rows")
