"""Tokens against a second library, exact round trips, and counts by section."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from risklake.llm import bpe
from risklake.llm.token_counts import line_sections, section_tokens, tokens_in

TEXTS = ["", "   ", "\n\n  a  b 　c   ", "<|endoftext|> it's", "\U0001f600\U0001f600 日本語テキスト", "a" * 20_000, " " * 3000,
         "x  y  z", "\x1c \x85 a", "I'LL 'S don't\r\n\t x", " lead", "trail ", "١٢٣ ½ ①²", None]


def test_ids_equal_those_of_a_second_library(ranks, monkeypatch):
    import tiktoken

    monkeypatch.setattr(bpe, "BLOCK_CHARS", 1000)  # so that the long texts are cut
    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    for text in [*TEXTS, "some words and more, " * 500]:
        assert bpe.encode_text(text, ranks).tolist() == other.encode_ordinary(text or "")


def test_round_trip_and_spans(spark, ranks):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    found = rows.select("text", bpe.encode_with_spans("text", ranks).alias("e")).select(
        "text", "e.*", bpe.decode("e.ids", ranks).alias("back"), bpe.packed_ids("e.ids").alias("packed")).collect()
    for row in found:
        text = row.text or ""
        assert bytes(row.back) == text.encode() and len(row.packed) == 4 * len(row.ids)
        assert all(a < b for a, b in zip(row.starts, row.ends))
        assert (max(row.ends, default=0), min(row.starts, default=0)) == (len(text), 0)


def test_a_part_of_a_character_decodes_to_its_bytes(ranks):
    ids = bpe.encode_text("\U0001f9ff", ranks)
    assert len(ids) > 1
    assert b"".join(bpe.decode_ids(ids[i:i + 1], ranks) for i in range(len(ids))) == "\U0001f9ff".encode()


def test_section_counts_add_up(spark, ranks):
    rows = spark.createDataFrame([(t,) for t in [*TEXTS, "first line\nsecond\r\n\nlast"]], "text string")
    found = rows.select(F.size(bpe.encode("text", ranks)).alias("n"), line_sections("text").alias("lines"), "text")
    for rule in ("first", "share"):
        for row in found.withColumn("tokens", section_tokens("text", "lines", ranks, rule)).collect():
            assert sum(row.tokens) == pytest.approx(row.n) and len(row.tokens) == len(row.lines)


def test_rules_for_a_token_on_a_boundary():
    starts, ends = np.array([0, 3]), np.array([3, 7])
    cut = np.array([0, 4]), np.array([4, 7])
    assert tokens_in(starts, ends, *cut, "first").tolist() == [2, 0]
    assert tokens_in(starts, ends, *cut, "share").tolist() == [1.25, 0.75]


def test_one_pass_gives_the_same_as_two(spark, ranks):
    rows = spark.createDataFrame([(t,) for t in TEXTS], "text string")
    both = rows.select(bpe.encode("text", ranks).alias("ids"), bpe.encode_and_decode("text", ranks).alias("found"), "text")
    for row in both.select("text", "found.*", F.size("ids").alias("n"), bpe.packed_ids("ids").alias("packed")).collect():
        assert (row.n_tokens, row.packed_ids, row.decoded) == (row.n, row.packed, (row.text or "").encode())


def test_memory_stays_within_its_limit_on_indented_text(ranks, monkeypatch):
    monkeypatch.setattr(bpe.PieceEncoder, "MEMORY", 100)
    encoder = bpe.PieceEncoder(ranks)
    for at in range(500):
        encoder.ids(f"def name{at}():\n        return other{at}")
        assert len(encoder.pieces) <= 120 and len(encoder.words) <= 120
