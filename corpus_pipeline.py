"""Prepare a document corpus for training: four filters, then token ids.

``run(spark, folder)`` reads ``documents``, ``labels`` and ``benchmark`` from a folder of Parquet tables.
Every stage gets what its predecessor kept, and its result is written before the next one starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.llm import bpe, decontaminate, language, near_dedup, quality
from risklake.llm.jobs import ranks_path
from risklake.llm.shipping import ship_package
from risklake.session import read_input, shared_dir


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that read like none of the corpus's languages."""
    ship_package(spark)
    found = language.identify(docs, language.train(docs))
    return docs.withColumn("__found", found).where("__found.accepted").drop("__found")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier calls bad; without labels all stay."""
    ship_package(spark)
    model = quality.train(docs, read_input(spark, sf_dir, "labels"))
    score = F.coalesce(quality.quality_score(docs, model), F.lit(1.0))
    return docs.withColumn("__score", score).where("__score >= 0.5").drop("__score")


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, once; none without an id."""
    ship_package(spark)
    groups = near_dedup.near_duplicates(docs.select(F.col("doc_id").alias("id"), "text"))
    kept = groups.where("kept").select(F.col("id").alias("doc_id"))
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    ship_package(spark)
    found = decontaminate.find_passages(docs, read_input(spark, sf_dir, "benchmark"))
    return docs.withColumn("__found", found).where(F.size("__found") == 0).drop("__found")


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every text, and drop none: ``decodes`` says whether the ids decode to the text."""
    ship_package(spark)
    encoded = docs.select("doc_id", "text", bpe.encode_and_decode("text", ranks_path()).alias("found"))
    same = F.col("found.decoded") == F.encode(F.coalesce("text", F.lit("")), "utf-8")
    return encoded.select("doc_id", "found.ids", "found.n_tokens", same.alias("decodes"))


STAGES = [("language", known_languages), ("quality", good_quality), ("near duplicates", one_of_each_group),
          ("benchmark", without_benchmark), ("tokens", token_ids)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents.  Results go to the cluster's shared folder."""
    docs = read_input(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/risklake/corpus/{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
