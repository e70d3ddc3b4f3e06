"""Language identification with character language models.

Each language gets an interpolated Kneser-Ney model over runs of ``ORDER`` characters.  Spark counts
the runs of all training texts, and the model keeps every distinct one, so it grows with the variety of
the texts and not with their number.  It is sent to every task as sorted arrays of run hashes with
one log-probability for each language beside every hash.  A text gets the language whose model needs
the fewest nats per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklake.llm.characters import fold

ORDER = 4
DISCOUNT = 0.75
#: Characters scored at once; bounds a task's memory for texts of any length.
BLOCK_CHARS = 1_000_000
UNKNOWN = "und"


def runs(text: str | None) -> Iterator[np.ndarray]:
    """The hash of each run of ``ORDER`` characters, 16 bits a character, in blocks.

    Case is dropped; everything between words counts as one gap, which also stands before the text.
    """
    carry = np.zeros(ORDER - 1, dtype=np.uint64)
    text = text or ""
    for at in range(0, len(text), BLOCK_CHARS):
        marks = np.concatenate([carry, fold(text[at:at + BLOCK_CHARS], before=int(carry[-1]))[0].astype(np.uint64)])
        key = marks[ORDER - 1:].copy()
        for back in range(1, ORDER):
            key |= marks[ORDER - 1 - back:len(marks) - back] << np.uint64(16 * back)
        carry = marks[-(ORDER - 1):]
        yield key


def count_runs(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """``lang``, ``ngram``, ``n``: how often each language has each of its runs.

    Tasks count their own batches first, so only distinct runs are shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: dict[str, list[np.ndarray]] = {}
            size = 0
            langs, values = batch.column(0).to_pylist(), batch.column(1)
            for at, name in enumerate(langs):
                for key in runs(values[at].as_py()):
                    texts.setdefault(name, []).append(key)
                    size += len(key)
                if size > 4 * BLOCK_CHARS or at == len(langs) - 1:
                    for known, parts in texts.items():
                        keys, n = np.unique(np.concatenate(parts), return_counts=True)
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([known] * len(keys), pa.string()), pa.array(keys.view(np.int64)),
                             pa.array(n.astype(np.int64))], names=["lang", "ngram", "n"])
                    texts, size = {}, 0

    known = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    return (known.mapInArrow(count, "lang string, ngram bigint, n bigint")
            .groupBy("lang", "ngram").agg(F.sum("n").alias("n")))


@dataclass
class LanguageModel:
    """Sorted run hashes for every order, each with one value for each language.

    ``log_p[k]`` holds the log-probability of the last character of a run of ``k + 1`` characters
    after the others, for all runs that any language has.  ``log_gap[k]`` is what a run costs that no
    language has, by its first ``k`` characters, before the next shorter run is looked up.
    """

    langs: list[str]
    grams: list[np.ndarray]
    log_p: list[np.ndarray]
    contexts: list[np.ndarray]
    log_gap: list[np.ndarray]
    unseen: float
    limit: np.ndarray
    spread: np.ndarray

    def cost(self, keys: np.ndarray) -> np.ndarray:
        """Nats for all of these runs, by language."""
        total = np.zeros(len(self.langs))
        for k in range(ORDER - 1, -1, -1):
            found, at = look_up(self.grams[k], keys)
            total -= self.log_p[k][at[found]].sum(axis=0, dtype=np.float64)
            keys = keys[~found]
            if not len(keys):
                return total
            found, at = look_up(self.contexts[k], keys >> np.uint64(16))
            total -= self.log_gap[k][at[found]].sum(axis=0, dtype=np.float64)
            keys = keys & np.uint64((1 << 16 * k) - 1)
        return total - len(keys) * self.unseen

    def judge(self, text: str | None) -> tuple[str, float, float | None, bool]:
        """Language, confidence, nats per character, and whether the text reads like that language."""
        cost, n, some = np.zeros(len(self.langs)), 0, False
        for keys in runs(text):
            cost += self.cost(keys)
            n += len(keys)
            some = some or bool((keys & np.uint64(0xFFFF)).any())
        if not some or not self.langs:
            return UNKNOWN, 0.0, None, False
        best = int(np.argmin(cost))
        confidence = 1 / np.exp(np.maximum(cost[best] - cost, -700)).sum()
        limit = self.limit[best] + self.spread[best] / np.sqrt(n)
        return self.langs[best], float(confidence), float(cost[best] / n), bool(cost[best] / n <= limit)


def look_up(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys a sorted array holds, and where."""
    if not len(table):
        return np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return table[at] == keys, at


def build_model(langs: list[str], lang_of: np.ndarray, keys: np.ndarray, n: np.ndarray) -> LanguageModel:
    """Interpolated Kneser-Ney estimates from run counts.

    The longest runs use their counts; shorter runs use the number of different characters seen
    before them.  A text is rejected when it costs more per character than three quarters of the way from texts of
    the language to the nearest texts of another, plus three standard errors for its length.
    """
    width = len(langs)
    counts = [np.zeros((0, width))] * ORDER
    grams = [np.zeros(0, dtype=np.uint64)] * ORDER
    grams[-1], row = np.unique(keys, return_inverse=True)
    counts[-1] = np.zeros((len(grams[-1]), width))
    np.add.at(counts[-1], (row, lang_of), n)
    for k in range(ORDER - 2, -1, -1):
        grams[k], row = np.unique(grams[k + 1] & np.uint64((1 << 16 * (k + 1)) - 1), return_inverse=True)
        counts[k] = np.zeros((len(grams[k]), width))
        np.add.at(counts[k], row, counts[k + 1] > 0)
    vocabulary = max(len(grams[0]), 1) + 1
    log_p, contexts, log_gap = [], [], []
    lower = np.full((1, width), 1 / vocabulary)
    for k in range(ORDER):
        context, row = np.unique(grams[k] >> np.uint64(16), return_inverse=True)
        total = np.zeros((len(context), width))
        kinds = np.zeros((len(context), width))
        np.add.at(total, row, counts[k])
        np.add.at(kinds, row, counts[k] > 0)
        gap = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1.0)
        if k:
            lower = p[np.searchsorted(grams[k - 1], grams[k] & np.uint64((1 << 16 * k) - 1))]
        p = np.maximum(counts[k] - DISCOUNT, 0) / np.maximum(total[row], 1) + gap[row] * lower
        log_p.append(np.log(p).astype(np.float32))
        contexts.append(context)
        log_gap.append(np.log(gap).astype(np.float32))
    share = counts[-1] / np.maximum(counts[-1].sum(axis=0), 1)
    cost = -share.T @ log_p[-1]
    own = np.diag(cost)
    other = np.where(np.eye(width, dtype=bool), np.log(vocabulary), cost).min(axis=0, initial=np.log(vocabulary))
    deviation = np.sqrt(np.maximum((share * log_p[-1].astype(np.float64) ** 2).sum(axis=0) - own ** 2, 0))
    return LanguageModel(langs, grams, log_p, contexts, log_gap, float(np.log(1 / vocabulary)),
                         own + 0.75 * np.maximum(other - own, 0), 3 * deviation)


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn one model for each language from all rows that have both a text and a language.

    The distinct runs of all languages have to fit in the memory of the driver and of each task.
    """
    table = count_runs(docs, text, lang).toPandas()
    langs = sorted(table["lang"].unique())
    codes = np.searchsorted(np.array(langs, dtype=object), table["lang"].to_numpy()) if langs else np.zeros(0, int)
    return build_model(langs, codes, table["ngram"].to_numpy(np.int64).view(np.uint64), table["n"].to_numpy(float))


def identify(docs: DataFrame, model: LanguageModel, text: str = "text") -> Column:
    """``struct<lang_pred, score, nats_per_char, accepted>`` for a text column of ``docs``.

    A null text, or one without letters, is ``und`` with score 0 and is not accepted.  So is every
    text when the model has learned no language.  ``score`` is the posterior of the chosen language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double, nats_per_char double, accepted boolean")
    def identify_language(texts: pa.Array) -> pa.Array:
        found = [shared.value.judge(t.as_py()) for t in texts]
        columns = list(zip(*found)) or [()] * 4
        return pa.StructArray.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.float64(), pa.float64(), pa.bool_()))],
            names=["lang_pred", "score", "nats_per_char", "accepted"])

    return identify_language(F.col(text))
