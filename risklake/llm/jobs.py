"""One job for each corpus operator: ``(spark, source_dir) -> DataFrame`` over the folder's tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from risklake.llm import (bpe, decontaminate, fingerprints, language, near_dedup, pieces, quality,
                          token_counts, warc)
from risklake.llm.shipping import ship_package
from risklake.session import read_input, shared_dir

RANKS = "byte_bpe_50k.tiktoken"
PIECES = "piece_bpe_32k.model"


def ranks_path(folder: str | None = None) -> str:
    """The byte-level BPE rank file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def pieces_path(folder: str | None = None) -> str:
    """The SentencePiece model file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECES)


def token_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document and decode it again: token count and digests of ids and decoded bytes."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", bpe.encode_and_decode("text", ranks_path()).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", "n_tokens", F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def piece_digests(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every document with SentencePiece and decode it again: token count and digests of ids and text."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents").select("doc_id", "text")
    found = docs.select("doc_id", pieces.encode_and_decode("text", pieces_path()).alias("found")).select("doc_id", "found.*")
    return found.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """The probability that each document is of good quality; ``good`` is null where there is no score."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents")
    model = quality.train(docs, read_input(spark, source_dir, "labels"))
    scored = docs.select("doc_id", quality.quality_score(docs, model).alias("quality"))
    return scored.withColumn("good", F.col("quality") >= 0.5)


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document.  One in three, by a hash of the id, is held out from training."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents").select(
        "doc_id", "text", "lang", (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", language.identify(docs, model).alias("found"))
    return found.select("doc_id", "held_out", "found.*")


def line_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every line of every document, each document encoded once as a whole."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents").select("doc_id", "text")
    lines = docs.select("doc_id", "text", token_counts.line_sections("text").alias("lines"))
    counted = lines.select("doc_id", "lines", token_counts.section_tokens("text", "lines", ranks_path()).alias("tokens"))
    return counted.select("doc_id", F.posexplode(F.arrays_zip("lines", "tokens")).alias("line", "found")).select(
        "doc_id", "line", "found.lines.start", "found.lines.end", F.col("found.tokens").cast("bigint").alias("n_tokens"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every page to web archives under the shared folder, read them back and describe each record."""
    ship_package(spark)
    pages = read_input(spark, source_dir, "pages")
    path = f"{shared_dir(spark)}/risklake/archives/{uuid.uuid4().hex}"
    warc.write_archives(pages.select(F.col("page_id").alias("id"), "url", F.encode("html", "utf-8").alias("payload")),
                        path, date="2026-01-01T00:00:00Z")
    records = warc.read_archives(spark, path)
    return records.select(F.col("record_id").cast("bigint").alias("page_id"),
                          F.coalesce(F.length("payload").cast("bigint"), "payload_bytes").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"),
                          "record_type", F.col("refers_to").cast("bigint").alias("refers_to"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint every document and an edited copy whose last quarter comes from the next document."""
    docs = read_input(spark, source_dir, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = fingerprints.with_next(docs, "doc_id", {"next_text": "text"})
    cut = F.floor(F.col("n_chars") / 4).cast("int")
    texts = (paired.withColumn("n_chars", F.length("text").cast("bigint"))
             .withColumn("edited", F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - cut),
                                            F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), cut))))
    for text, name in (("text", "own"), ("edited", "other"), ("next_text", "next")):
        texts = fingerprints.with_fingerprint(texts, text, name).withColumn(
            f"{name}_hashes", fingerprints.kept_hashes(name))
        if name == "other":
            texts = texts.withColumn("edited_sha256", F.sha2("edited", 256)).drop("edited")
    digest = lambda name: F.sha2(F.array_join(F.col(name), ","), 256)
    return texts.select("doc_id", "n_chars", "edited_sha256", digest("own").alias("fingerprint"),
                        digest("other").alias("edited_fingerprint"),
                        fingerprints.likeness("own_hashes", "other_hashes").alias("near_edited"),
                        fingerprints.likeness("own_hashes", "next_hashes").alias("near_next"),
                        F.size("own").alias("n_hashes"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every document the benchmark passages that it holds, exactly or slightly edited."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents")
    found = docs.select("doc_id", decontaminate.find_passages(docs, read_input(spark, source_dir, "benchmark")).alias("matches"))
    return found.select("doc_id", (F.size("matches") > 0).alias("contaminated"),
                        F.array_distinct("matches.item_id").alias("item_ids"), "matches")


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents whose sets of word pairs are at least 80 % alike."""
    ship_package(spark)
    docs = read_input(spark, source_dir, "documents").select(F.col("doc_id").alias("id"), "text")
    return near_dedup.near_duplicates(docs, shingle=2).withColumnRenamed("id", "doc_id")
