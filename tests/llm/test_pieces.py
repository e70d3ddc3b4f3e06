"""SentencePiece ids and decoded texts against the library."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from risklake.llm import pieces

TEXTS = ["", " ", "   ", "\n\n  a  b 　c   ", "<s> it's </s> <0x0A> <unk>", "\U0001f600\U0001f600 日本語テキスト", "a" * 20_000,
         " " * 3000, "x  y  z", "\x00 \x85 a", "▁already ▁▁ marked", " lead", "trail ", "١٢٣ ½ ①²", "some words, and more. " * 300, None]


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_equal_the_librarys(model):
    encoder, chance = pieces.PieceEncoder(model), random.Random(7)
    known = list(encoder.pieces)
    mixed = ["".join(chance.choices(known, k=8)) for _ in range(2000)]
    repeated = [chance.choice(known) * 25 for _ in range(500)]
    for text in [*TEXTS, *mixed, *repeated]:
        assert encoder.ids(text).tolist() == encoder.library.encode(text or "")


def test_memory_stays_within_its_limit(model, monkeypatch):
    monkeypatch.setattr(pieces.PieceEncoder, "MEMORY", 50)
    encoder = pieces.PieceEncoder(model)
    for at in range(400):
        text = f"word{at}  and\n    other{at}"
        assert encoder.ids(text).tolist() == encoder.library.encode(text)
        assert len(encoder.words) < 60


def test_columns_and_repeated_rows(spark, model):
    rows = spark.createDataFrame([(t, 1) for t in TEXTS * 2], "text string, ids int")
    library = pieces.piece_encoder(model).library
    encoded = rows.select("text", pieces.encode("text", model).alias("e"))
    for row in encoded.select("text", "e", pieces.decode("e", model).alias("back")).collect():
        assert row.e == library.encode(row.text or "")
        assert row.back == library.decode(row.e)
    both = rows.select("text", pieces.encode_and_decode("text", model).alias("f")).collect()
    assert all(r.f.ids == library.encode(r.text or "") and r.f.decoded == library.decode(r.f.ids) for r in both)
    assert rows.where("false").select(pieces.encode("text", model)).collect() == []


def test_null_ids_and_broken_bytes(spark, model):
    encoder = pieces.piece_encoder(model)
    half = [encoder.of_byte[0xE6], encoder.of_byte[0x97]]
    rows = spark.createDataFrame([(None,), (half,), ([],)], "ids array<int>")
    assert [r[0] for r in rows.select(pieces.decode("ids", model)).collect()] == [None, encoder.library.decode(half), ""]


def test_each_text_is_encoded_once(spark, model):
    ids = spark.createDataFrame([("a b",)], "text string").select(pieces.encode("text", model).alias("ids"))
    plan = ids.select(F.size("ids"), pieces.decode("ids", model), F.array_join("ids", ","))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("piece_encode(") == 1
