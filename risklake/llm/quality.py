"""Quality classifier trained by two views that teach each other.

One view reads the text (character runs, how repetitive it is); the other sees only page metadata
(source, language, length, line layout, kinds of characters).  Both start from the labelled documents.
In each round a view labels the unlabelled documents that it is sure of for the other view.  At the end
both views' scores are calibrated together on labelled documents that neither was trained on.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_BINS = 512
NAME_BINS = 16
BLOCK_BYTES = 1 << 20
PRIOR_BYTES = 300
METADATA = ("source", "lang")


def text_features(text: str | None) -> np.ndarray:
    """Square roots of the shares of hashed three-byte runs, and how much a few runs dominate.

    Shares of short texts are drawn towards equal ones, as a few words say little.
    """
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    counts = np.zeros(TEXT_BINS)
    for at in range(0, max(len(data) - 2, 0), BLOCK_BYTES):
        part = data[at:at + BLOCK_BYTES + 2].astype(np.uint32)
        run = (part[:-2] * 0x9E37 + part[1:-1] * 0x79B9 + part[2:] * 0x85EB) >> 3 & (TEXT_BINS - 1)
        counts += np.bincount(run, minlength=TEXT_BINS)
    share = (counts + PRIOR_BYTES / TEXT_BINS) / (counts.sum() + PRIOR_BYTES)
    return np.append(np.sqrt(share), [np.sqrt((share ** 2).sum()), share.max()]).astype(np.float32)


def metadata_features(text: str | None, source: object, lang: object) -> np.ndarray:
    """Hashed names of source and language, size and line lengths, and shares of kinds of characters."""
    data = np.frombuffer((text or "").encode("utf-8", "replace"), dtype=np.uint8)
    kinds = np.bincount(data, minlength=256)
    size = max(len(data), 1)
    lines = kinds[10] + 1
    names = np.zeros(2 * NAME_BINS)
    for at, name in enumerate((source, lang)):
        names[at * NAME_BINS + zlib.crc32(str(name).encode()) % NAME_BINS] = 1
    upper, lower, digits, spaces = (kinds[a:b].sum() / size for a, b in ((65, 91), (97, 123), (48, 58), (32, 33)))
    marks = (kinds[33:48].sum() + kinds[58:65].sum() + kinds[91:97].sum() + kinds[123:127].sum()) / size
    layout = [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / lines) / 10]
    return np.concatenate([names, layout, np.sqrt([upper, lower, digits, spaces, marks])]).astype(np.float32)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-4, steps: int = 25) -> np.ndarray:
    """Weights (the last is the intercept) of a ridge logistic regression by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weight = 1 / max(len(y), 1)
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-9
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (weight * (p - y)) + penalty * w
        hessian = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def logits(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return np.clip(x @ w[:-1] + w[-1], -30, 30)


@dataclass
class QualityModel:
    """Weights of both views, and of their scores in the final one.  Empty if nothing was learned."""

    views: tuple[np.ndarray, ...]
    combine: np.ndarray | None

    def score(self, text: str | None, source: object, lang: object) -> float | None:
        if self.combine is None or not (text or "").strip():
            return None
        seen = np.array([logits(f, w) for f, w in zip(
            (text_features(text), metadata_features(text, source, lang)), self.views)])
        return float(1 / (1 + np.exp(-logits(seen, self.combine))))


def co_train(views: tuple[np.ndarray, np.ndarray], label: np.ndarray, rounds: int, sure: float) -> QualityModel:
    """Train both views.  ``label`` is 1 or 0 where known and -1 elsewhere.

    A fifth of the labelled rows is kept aside for the calibration.  In every round each view hands
    the other at most as many new labels as there are known ones, the surest of each class first.
    """
    known = np.flatnonzero(label >= 0)
    if len(set(label[known])) < 2:
        return QualityModel((), None)
    aside, taught = known[::5], np.setdiff1d(known, known[::5])
    if len(set(label[aside])) < 2 or len(set(label[taught])) < 2:
        aside = taught = known
    free = np.flatnonzero(label < 0)
    lessons = [label.copy(), label.copy()]
    for lesson in lessons:
        lesson[np.setdiff1d(aside, taught)] = -1
    weights: list[np.ndarray] = []
    for turn in range(rounds + 1):
        weights = [fit_logistic(x[at], y[at]) for x, y in zip(views, lessons) for at in [np.flatnonzero(y >= 0)]]
        if turn == rounds or not len(free):
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            told = logits(views[teacher][free], weights[teacher])
            for kind, sign in ((1, 1), (0, -1)):
                surest = free[np.argsort(-sign * told, kind="stable")[:(label[taught] == kind).sum()]]
                is_sure = sign * logits(views[teacher][surest], weights[teacher]) > np.log(sure / (1 - sure))
                new = surest[is_sure]
                lessons[pupil][new[lessons[pupil][new] < 0]] = kind
    seen = np.column_stack([logits(x[aside], w) for x, w in zip(views, weights)])
    return QualityModel(tuple(weights), fit_logistic(seen, label[aside], ridge=1e-4))


def features_of(docs: DataFrame, label: Column) -> DataFrame:
    """Both views' features of each document, computed in the tasks."""
    @F.arrow_udf("binary")
    def both_views(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array([np.concatenate([text_features(t), metadata_features(t, s, g)]).tobytes() for t, s, g in
                         zip(texts.to_pylist(), sources.to_pylist(), langs.to_pylist())], pa.binary())

    return docs.select(both_views("text", *metadata_columns(docs)).alias("features"), label.alias("label"))


def metadata_columns(docs: DataFrame) -> list[Column]:
    return [F.col(c).cast("string") if c in docs.columns else F.lit(None).cast("string") for c in METADATA]


def train(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, max_unlabelled: int = 8000,
          rounds: int = 3, sure: float = 0.95) -> QualityModel:
    """Learn from ``docs`` (``doc_id``, ``text`` and, if there, ``source`` and ``lang``) and ``labels``
    (``doc_id``, ``quality`` 0 or 1).

    Training uses a bounded sample: the ``max_labelled`` labelled and ``max_unlabelled`` other
    documents with the lowest hashes of their ids, about 2 kB each on the driver.  Without documents
    of both classes nothing is learned.
    """
    by_hash = F.xxhash64("doc_id")
    known = labels.where(F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality"))
    ids = docs.where("doc_id is not null and text is not null").select("doc_id").distinct()
    sample = (ids.join(known, "doc_id").orderBy(by_hash, "doc_id").limit(max_labelled)
              .unionByName(ids.join(known, "doc_id", "left_anti").withColumn("quality", F.lit(-1))
                           .orderBy(by_hash, "doc_id").limit(max_unlabelled)))
    views = docs.select("doc_id", "text", *(c for c in METADATA if c in docs.columns))
    rows = features_of(views.join(F.broadcast(sample), "doc_id"), F.col("quality").cast("int")).toPandas()
    if not len(rows):
        return QualityModel((), None)
    x = np.frombuffer(b"".join(sorted_features(rows)), dtype=np.float32).reshape(len(rows), -1)
    return co_train((x[:, :TEXT_BINS + 2], x[:, TEXT_BINS + 2:]), rows["label"].to_numpy(), rounds, sure)


def sorted_features(rows) -> list[bytes]:
    """Features in an order that does not depend on how Spark delivered the rows."""
    rows.sort_values(["features", "label"], inplace=True, ignore_index=True)
    return rows["features"].tolist()


def quality_score(docs: DataFrame, model: QualityModel) -> Column:
    """Probability that a document is of good quality; null for empty texts or an untrained model."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score_quality(texts: pa.Array, sources: pa.Array, langs: pa.Array) -> pa.Array:
        return pa.array([shared.value.score(t.as_py(), s, g) for t, s, g in
                         zip(texts, sources.to_pylist(), langs.to_pylist())], pa.float64())

    return score_quality("text", *metadata_columns(docs))
