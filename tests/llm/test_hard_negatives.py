"""Mined triples against a search of all pairs in plain Python."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from risklake.llm import hard_negatives


def test_products_are_exact():
    numbers = np.random.default_rng(3)
    for rows, inner, columns, size in ((130, 65, 201, 1000), (64, 64, 64, 1 << 26), (300, 257, 129, 1 << 24), (3, 5, 0, 9)):
        a, b = numbers.integers(-size, size, (rows, inner)), numbers.integers(-size, size, (inner, columns))
        assert (hard_negatives.multiply(a, b) == a @ b).all()


def all_pairs(rows, positives=5, negatives=10, low=30, high=90):
    vectors = {i: [math.floor(256 * x) for x in v] for i, _, v, _ in rows if v and all(x is not None and math.isfinite(x) for x in v)}
    known, out = [r for r in rows if r[1] is not None and r[0] in vectors], []
    for anchor, label, _, _ in (r for r in known if r[3]):
        ranked = sorted((-sum(x * y for x, y in zip(vectors[anchor], vectors[i])), i, other) for i, other, _, _ in known)
        for minus, positive, _ in [r for r in ranked if r[2] == label and r[1] != anchor][:positives]:
            fits = [r for r in ranked if r[2] != label and -low * minus <= -100 * r[0] <= -high * minus][:negatives]
            out += [(anchor, positive, n, i, -minus, -score) for n, (score, i, _) in enumerate(fits, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(1024, 2048), (3, 7)])
def test_triples_equal_those_of_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", blocks[0])
    monkeypatch.setattr(hard_negatives, "CANDIDATE_BLOCK", blocks[1])
    chance = random.Random(5)
    rows = [(i, chance.choice([0, 0, 0, 1, 2]), [chance.choice([-0.5, 0.0, 0.1, 0.25, 1.0]) for _ in range(5)], i % 4 == 0)
            for i in range(90)]
    rows += [(100, None, [1.0] * 5, True), (101, 0, None, True), (102, 0, [1.0, None], True), (103, 0, [math.nan] * 5, False),
             (104, 1, [math.inf] * 5, True), (105, 9, [1.0] * 5, True), (106, 0, [1.0, 1.0], True)]  # 105: no positive; 106: short
    table = spark.createDataFrame([(*r, "x") for r in rows], "id bigint, label int, raw array<double>, is_anchor boolean, score string")
    found = hard_negatives.mine(table.withColumn("vector", hard_negatives.scaled("raw")))
    assert sorted(map(tuple, found.collect())) == all_pairs(rows)


def test_no_rows(spark):
    none = spark.createDataFrame([], "id bigint, label int, vector array<bigint>, is_anchor boolean")
    assert hard_negatives.mine(none).collect() == []
