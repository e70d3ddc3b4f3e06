"""Term-count search over a document table: postings, norms, cosine scores and top-k.

Documents and queries are tables.  Postings ``(id, token, tf)`` are built once and stored;
scores come from an equi-join of query and document postings on the token, so only pairs
that share a token are ever formed.  There is no inverse document frequency: a score is the
cosine of raw term counts.

Documents are hash-partitioned by id once, before tokenising, into parts of about ``PART_CHARS``
characters, so that a task's memory doesn't grow with the table.  Counting tokens per document,
the norms and the per-pair sums all group by keys that start with the document id, so none of
them shuffles again.  Spark broadcasts the query postings when their measured size allows; beyond
that it splits the partitions of words that most documents hold.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from risklake.functions.text import tokens

#: Characters of text that one task counts and scores.
PART_CHARS = 4_000_000
_POSTINGS = "doc_id {id_type}, token string, tf bigint, batch string"


def term_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per (id, token) with its number of occurrences; empty or NULL text gives none.

    The documents are clustered by id first, so the count per (id, token) needs no second
    shuffle of the (larger) token stream.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("_text"))
    chars = rows.agg(F.sum(F.length("_text"))).first()[0] or 0
    by_id = rows.repartition(chars // PART_CHARS + 1, "doc_id")
    return (by_id.select("doc_id", F.explode(tokens(F.col("_text"))).alias("token"))
                 .groupBy("doc_id", "token").agg(F.count(F.lit(1)).alias("tf")))


def vector_norms(docs: DataFrame, postings: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: distinct terms and the Euclidean norm of its counts (0 with no tokens)."""
    per_doc = postings.groupBy("doc_id").agg(F.count(F.lit(1)).alias("terms"),
                                             F.sqrt(F.sum(F.col("tf") * F.col("tf"))).alias("norm"))
    ids = docs.select(F.col(id_col).alias("doc_id"))
    return ids.join(per_doc, "doc_id", "left").select(
        "doc_id", F.coalesce("terms", F.lit(0)).cast("long").alias("terms"),
        F.coalesce("norm", F.lit(0.0)).alias("norm"))


def _store(docs: DataFrame, path: str, mode: str, id_col: str, text_col: str) -> None:
    """Write one batch of documents: first its postings, then its norms, which make it visible."""
    batch = f"b{uuid.uuid4().hex}"

    def write(rows: DataFrame, name: str) -> None:
        rows.withColumn("batch", F.lit(batch)).write.mode(mode).partitionBy("batch").parquet(f"{path}/{name}")

    write(term_counts(docs, id_col, text_col), "postings")
    schema = _POSTINGS.format(id_type=docs.schema[id_col].dataType.simpleString())
    stored = docs.sparkSession.read.schema(schema).parquet(f"{path}/postings").where(F.col("batch") == batch)
    write(vector_norms(docs, stored, id_col), "norms")


def save_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Store the postings and norms of a document table as two Parquet tables under ``path``, replacing what is there."""
    _store(docs, path, "overwrite", id_col, text_col)


def add_to_index(docs: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Add documents to the index stored at ``path``, without reading the postings that it holds.

    Documents whose id is stored already are left out, so a batch may be sent again after a failure.
    """
    _, norms = load_index(docs.sparkSession, path, docs.schema[id_col].dataType.simpleString())
    known = norms.select(F.col("doc_id").alias(id_col))
    _store(docs.join(known, id_col, "left_anti"), path, "append", id_col, text_col)


def load_index(spark: SparkSession, path: str, id_type: str = "bigint") -> tuple[DataFrame, DataFrame]:
    """Reload ``(postings, norms)``; a missing index loads as two empty tables.

    Postings of a batch whose norms were never written, because its run failed, don't count.
    """
    try:
        norms = spark.read.schema(f"doc_id {id_type}, terms bigint, norm double, batch string").parquet(f"{path}/norms")
        postings = spark.read.schema(_POSTINGS.format(id_type=id_type)).parquet(f"{path}/postings")
        complete = norms.select("batch").distinct()
        return postings.join(complete, "batch", "left_semi").drop("batch"), norms.drop("batch")
    except AnalysisException:  # nothing stored at that path yet
        postings = spark.createDataFrame([], f"doc_id {id_type}, token string, tf bigint")
        norms = spark.createDataFrame([], f"doc_id {id_type}, terms bigint, norm double")
        return postings, norms


def with_norms(postings: DataFrame) -> DataFrame:
    """Postings with their document's norm, from a window over the document's own rows.

    Postings from ``term_counts`` are already partitioned by document id, so the window only
    sorts within partitions and the token stream is produced once.
    """
    return postings.withColumn("norm", F.sqrt(F.sum(F.col("tf") * F.col("tf")).over(Window.partitionBy("doc_id"))))


def cosine_scores(q_postings: DataFrame, d_postings: DataFrame) -> DataFrame:
    """Cosine of raw counts for every (query, document) pair sharing at least one token."""
    q = with_norms(q_postings).select(F.col("doc_id").alias("query_id"), "token", F.col("tf").alias("qtf"),
                                      F.col("norm").alias("qnorm"))
    d = with_norms(d_postings).select("doc_id", "token", F.col("tf").alias("dtf"), F.col("norm").alias("dnorm"))
    dots = d.join(q, "token").groupBy("doc_id", "query_id").agg(
        F.sum(F.col("qtf") * F.col("dtf")).alias("dot"), F.max("dnorm").alias("dnorm"),
        F.max("qnorm").alias("qnorm"))
    return dots.select("query_id", "doc_id", (F.col("dot") / (F.col("qnorm") * F.col("dnorm"))).alias("score"))


def top_k(scores: DataFrame, k: int, tie_col: str = "doc_id") -> DataFrame:
    """Per query the best ``k`` documents with score > 0, ties by ``tie_col`` ascending."""
    w = Window.partitionBy("query_id").orderBy(F.col("score").desc(), F.col(tie_col).asc())
    return (scores.where(F.col("score") > 0).withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k).withColumn("rank", F.col("rank").cast(T.IntegerType())))
