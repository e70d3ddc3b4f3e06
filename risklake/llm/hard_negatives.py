"""Hard negatives for contrastive training, from exact integer inner products.

Anchors and candidates are cut into blocks by a hash of their ids.  Each task multiplies one block of
anchors with one block of candidates by Strassen's recursion, which needs seven products of half-size
tiles instead of eight.  It keeps only the best few candidates of each anchor, and the lists of all tasks
are merged by rank.  The first pass finds the positives, among rows of an anchor's own label.  Their
scores set the windows in which the second pass looks for negatives, among all other rows.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a block of anchors and of a block of candidates.
ANCHOR_BLOCK, CANDIDATE_BLOCK = 1024, 2048
#: Tiles with a side below this are multiplied directly.
LEAF = 64
#: Components are held within this bound, so that sums over 2,048 of their products fit 64 bits.
BOUND = 1 << 26


def scaled(vector: Column | str, factor: int = 256) -> Column:
    """Components as whole numbers: ``floor(factor * x)``, held within ``BOUND``.

    Null for a null vector and for one with a null or non-finite component.
    """
    whole = F.transform(F.col(vector) if isinstance(vector, str) else vector, lambda x: x.cast("double"))
    known = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    held = F.transform(whole, lambda x: F.floor(F.greatest(F.lit(-float(BOUND)), F.least(F.lit(float(BOUND)), factor * x))))
    return F.when(known, held)


def multiply(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's recursion.

    Odd sides are padded with a row or column of zeros.  Small tiles are multiplied in floating point
    where every sum stays below 2**53 and is therefore exact, else as integers.
    """
    (rows, inner), columns = a.shape, b.shape[1]
    if min(rows, inner, columns) < LEAF:
        if inner and a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * inner < 2.0 ** 53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
        return a @ b
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = (np.hsplit(half, 2) for half in np.vsplit(a, 2))
    (b11, b12), (b21, b22) = (np.hsplit(half, 2) for half in np.vsplit(b, 2))
    m1 = multiply(a11 + a22, b11 + b22)
    m2 = multiply(a21 + a22, b11)
    m3 = multiply(a11, b12 - b22)
    m4 = multiply(a22, b21 - b11)
    m5 = multiply(a11 + a12, b22)
    m6 = multiply(a21 - a11, b11 + b12)
    m7 = multiply(a12 - a22, b21 + b22)
    return np.block([[m1 + m4 - m5 + m7, m3 + m5], [m2 + m4, m1 - m2 + m3 + m6]])[:rows, :columns]


def matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each vector, filled up with zeros to a common width."""
    lists = vectors.combine_chunks()
    sizes, out = np.diff(np.asarray(lists.offsets)), np.zeros((len(lists), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best allowed scores, higher first, ties by smaller id."""
    at = np.flatnonzero(allowed)
    if len(at) > count:
        at = at[scores[at] >= np.partition(scores[at], len(at) - count)[len(at) - count]]
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def in_blocks(anchors: DataFrame, rows: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``search`` on every block of anchors with every block of rows.  Both have ``id``."""
    across, down = (max(1, -(-table.count() // size)) for table, size in ((anchors, ANCHOR_BLOCK), (rows, CANDIDATE_BLOCK)))

    def grid(table: DataFrame, own: str, of: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        columns = [F.col(c).alias(c) for c in table.columns]  # new columns, as both sides may come from one table
        return table.select(*columns, F.pmod(F.xxhash64("id"), F.lit(of)).cast("int").alias(own), every).groupBy("across", "down")

    return (grid(anchors, "across", across, "down", down).cogroup(grid(rows, "down", down, "across", across))
            .applyInArrow(search, schema))


def first_by_score(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """Merge the lists of all tasks: the best ``count`` rows for each key, with their ``rank`` from 1."""
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def mine(rows: DataFrame, positives: int = 5, negatives: int = 10, window: tuple[int, int] = (30, 90)) -> DataFrame:
    """Positives and hard negatives of every anchor.

    ``rows`` has ``id`` (unique), ``label``, ``vector`` (whole numbers, see ``scaled``) and ``is_anchor``.
    Rows without a label or vector take no part.  Vectors of different lengths are filled up with zeros.
    The score of two rows is their inner product; higher scores come first, ties by smaller id.  An
    anchor's positives are the first other rows of its label.  For each positive the negatives are the
    first rows of other labels whose score lies within ``window`` percent of the positive's, both bounds
    included; a positive with a negative score has none.  Returns ``anchor_id``, ``positive_id``,
    ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``, also without any rows.
    """
    rows = rows.where("label is not null and vector is not null").select("id", "label", "vector", "is_anchor")
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    anchors, rows, (low, high) = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor"), window

    def find_positives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(right[c]) for c in ("id", "label"))
        own, own_labels = (np.asarray(left[c]) for c in ("id", "label"))
        a, b, out = matrix(left["vector"], width), matrix(right["vector"], width), []
        for label in np.intersect1d(own_labels, labels):
            mine, theirs = np.flatnonzero(own_labels == label), np.flatnonzero(labels == label)
            for at, scores in zip(mine, multiply(a[mine], b[theirs].T)):
                chosen = best(scores, ids[theirs], ids[theirs] != own[at], positives)
                out.append((np.full(len(chosen), own[at]), ids[theirs][chosen], scores[chosen]))
        return table_of(out, ["anchor_id", "id", "score"])

    def find_negatives(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, labels = (np.asarray(right[c]) for c in ("id", "label"))
        out = []
        products = multiply(matrix(left["vector"], width), matrix(right["vector"], width).T)
        for anchor, label, known, scores in zip(*(left[c].to_pylist() for c in ("id", "label", "positives")), products):
            other = labels != label
            for positive in known:
                score = positive["score"]
                lowest, highest = -(-low * score // 100), high * score // 100  # whole numbers within the window
                chosen = best(scores, ids, other & (scores >= lowest) & (scores <= highest), negatives)
                size = len(chosen)
                out.append((np.full(size, anchor), np.full(size, positive["id"]), np.full(size, score), ids[chosen], scores[chosen]))
        return table_of(out, ["anchor_id", "positive_id", "positive_score", "id", "score"])

    near = first_by_score(in_blocks(anchors, rows, find_positives, "anchor_id bigint, id bigint, score bigint"), ["anchor_id"], positives)
    known = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(F.struct("id", "score")).alias("positives")).checkpoint()
    found = in_blocks(anchors.join(known, "id"), rows, find_negatives,
                      "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    return first_by_score(found, ["anchor_id", "positive_id"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def table_of(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    """One table of int64 columns from pieces of its columns."""
    columns = [np.concatenate(c) for c in zip(*parts)] if parts else [np.zeros(0, dtype=np.int64)] * len(names)
    return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(names, columns)})
