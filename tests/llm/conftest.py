"""Fixtures for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    from risklake.llm.shipping import ship_package

    ship_package(spark)


@pytest.fixture(scope="session")
def ranks() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture
def docs(spark):
    """Documents made up for the test: near copies, nulls, empty texts, a repeated row, extra columns."""
    words = [f"word{i}" for i in range(60)]
    texts = [(1, " ".join(words)), (2, " ".join(words[:-2] + ["other", "end"])), (3, " ".join(words)),
             (4, "entirely different short text"), (5, None), (6, ""), (7, " \n\t "), (8, "one"), (9, "ONE"),
             (9, "ONE"), (10, "é" * 50_000 + " end")]
    return spark.createDataFrame([(i, t, "x", 0.5, "y") for i, t in texts],
                                 "doc_id bigint, text string, id string, quality double, component string")
