"""Find benchmark passages in documents, also slightly edited ones.

A passage of ``m`` characters that was changed by at most ``e`` edits still shares at least
``m - q + 1 - q * e`` runs of ``q`` characters with the original, and all of them lie on diagonals
(position in the text minus position in the passage) at most ``e`` apart.  Shared runs are counted in
overlapping bands of diagonals; only bands that reach the bound are aligned.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from risklake.llm.characters import fold

Q = 8
#: Longest piece of a passage that is searched for as a whole; longer passages are cut.
PIECE_CHARS = 400
#: Passages searched for in one pass; bounds what each task holds (about 10 kB for each passage).
BLOCK_PASSAGES = 10_000
#: Only shorter texts are compared as a whole with passages of fewer than ``Q`` characters.
SHORT_TEXT = 1000
FILTER_BITS = 20
MATCHES = "array<struct<item_id bigint, start int, end int, edits int>>"


def hashes(marks: np.ndarray) -> np.ndarray:
    """Every run of ``Q`` folded characters as one number, 8 bits a character."""
    key = (marks & 0xFF).astype(np.uint64)
    for width in (1, 2, 4):
        key = key[:-width] << np.uint64(8 * width) | key[width:]
    return key


def without_edges(marks: np.ndarray) -> np.ndarray:
    """Folded characters without a gap at either end."""
    letters = np.flatnonzero(marks)
    return marks[letters[0]:letters[-1] + 1] if len(letters) else marks[:0]


def slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - FILTER_BITS)


@dataclass
class Passages:
    """Pieces of passages with their runs in sorted order."""

    item: np.ndarray
    marks: list[np.ndarray]
    budget: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    first: np.ndarray
    piece: np.ndarray
    at: np.ndarray
    maybe: np.ndarray
    short: dict[bytes, list[int]]

    @classmethod
    def build(cls, rows: list[tuple[int, str]], edit_rate: float) -> Passages:
        item, marks, short = [], [], {}
        for item_id, text in rows:
            folded = without_edges(fold(text or "", digits=True)[0])
            parts = max(1, -(-len(folded) // PIECE_CHARS))
            for part in np.array_split(folded, parts):
                if len(part) >= Q:
                    item.append(item_id)
                    marks.append(part)
                elif len(part):
                    short.setdefault(part.tobytes(), []).append(item_id)
        size = np.array([len(m) for m in marks], dtype=np.int64)
        budget = np.minimum((size * edit_rate).astype(np.int64), (size - Q) // Q)  # so that a shared run is needed
        runs = [hashes(m) for m in marks]
        keys = np.concatenate([*runs, np.zeros(0, np.uint64)])
        order = np.argsort(keys, kind="stable")
        known, first = np.unique(keys[order], return_index=True)
        maybe = np.zeros(1 << FILTER_BITS, dtype=bool)
        maybe[slot(known)] = True
        return cls(np.array(item, np.int64), marks, budget, size - Q + 1 - Q * budget, known,
                   np.append(first, len(keys)), np.repeat(np.arange(len(marks)), [len(r) for r in runs])[order],
                   np.concatenate([*(np.arange(len(r)) for r in runs), np.zeros(0, np.int64)])[order], maybe, short)

    def find(self, text: str | None) -> list[dict]:
        """Matches in a text, best first for each item and place."""
        if not text:
            return []
        if len(text) < SHORT_TEXT and self.short:
            whole = self.short.get(without_edges(fold(text, digits=True)[0]).tobytes(), [])
            if whole:
                return [{"item_id": i, "start": 0, "end": len(text), "edits": 0} for i in whole]
        if not len(self.keys):
            return []
        marks, positions = fold(text, digits=True)
        if len(marks) < Q:
            return []
        keys = hashes(marks)
        spot = np.flatnonzero(self.maybe[slot(keys)])
        row = np.minimum(np.searchsorted(self.keys, keys[spot]), len(self.keys) - 1)
        same = self.keys[row] == keys[spot]
        spot, row = spot[same], row[same]
        times = self.first[row + 1] - self.first[row]
        run = np.repeat(self.first[row] - np.cumsum(times) + times, times) + np.arange(times.sum())
        piece = self.piece[run]
        enough = (np.bincount(piece, minlength=len(self.marks)) >= self.needed)[piece]
        if not enough.any():
            return []
        spot, run, piece = np.repeat(spot, times)[enough], run[enough], piece[enough]
        width = self.budget[piece] + 1
        band = (spot - self.at[run] + PIECE_CHARS) // width
        codes = piece << 40 | band
        bands, shared = np.unique(codes, return_counts=True)
        both = shared.copy()
        follows = np.flatnonzero(np.diff(bands) == 1)
        both[follows] += shared[follows + 1]
        found: dict[tuple[int, int], dict] = {}
        for code in bands[both >= self.needed[bands >> 40]]:
            p, low = int(code >> 40), int(code & ((1 << 40) - 1))
            width = int(self.budget[p]) + 1
            distinct = np.zeros(len(self.marks[p]), dtype=bool)  # a text may repeat the same run
            distinct[self.at[run[(codes == code) | (codes == code + 1)]]] = True
            if np.count_nonzero(distinct) < self.needed[p]:
                continue
            hit = align(self.marks[p], marks, low * width - PIECE_CHARS, 2 * width, width - 1)
            if hit:
                edits, end = hit
                start = max(0, end - len(self.marks[p]))
                match = {"item_id": int(self.item[p]), "start": int(positions[start]),
                         "end": int(positions[end - 1]) + 1, "edits": edits}
                place = next((k for k in ((p, end // PIECE_CHARS + d) for d in (0, -1, 1)) if k in found and
                              abs(found[k]["end"] - match["end"]) <= 4 * width), (p, end // PIECE_CHARS))
                if place not in found or edits < found[place]["edits"]:
                    found[place] = match
        return sorted(found.values(), key=lambda m: (m["start"], m["item_id"]))


def align(passage: np.ndarray, text: np.ndarray, diagonal: int, band: int, budget: int) -> tuple[int, int] | None:
    """Fewest edits that turn the passage into a part of the text, and where that part ends.

    Only paths within ``band`` diagonals from ``diagonal`` on count.  None if over the budget.
    """
    size, far = len(passage), len(passage) + band
    window = np.zeros(size + band, dtype=np.int64) - 1  # -1: beyond the text, equal to nothing
    low, high = max(0, diagonal), min(len(text), diagonal + size + band)
    window[low - diagonal:max(low, high) - diagonal] = text[low:max(low, high)]
    steps = np.arange(band + 1)
    cost = np.zeros(band + 1, dtype=np.int64)
    outside = diagonal + steps
    cost[(outside < 0) | (outside > len(text))] = 0
    for row in range(size):
        change = np.full(band + 1, far)
        change[:band] = cost[:band] + (window[row:row + band] != passage[row])
        change[:band] = np.minimum(change[:band], cost[1:] + 1)
        cost = np.minimum.accumulate(change - steps) + steps
        if cost.min() > budget:
            return None
    ends = diagonal + size + steps
    cost[(ends < 1) | (ends > len(text))] = far
    best = int(np.argmin(cost))
    return (int(cost[best]), int(ends[best])) if cost[best] <= budget else None


def find_passages(docs: DataFrame, benchmark: DataFrame, text: str = "text", edit_rate: float = 0.1) -> Column:
    """All benchmark passages in a text column of ``docs``: ``array<struct<item_id, start, end, edits>>``.

    ``benchmark`` has ``item_id`` and ``text``.  Letters and digits are compared, without case; up to
    ``edit_rate`` edits a character are allowed, fewer for passages under 80 characters and none under 16,
    so that a run of ``Q`` characters always stays whole.  A passage of fewer than ``Q`` characters would be
    found almost everywhere; it matches only a text that says nothing else.  A repeated row of the benchmark
    gives its matches again.  ``start`` is exact up to the number of edits.  A
    null or empty text has no matches, and so has an empty benchmark.  The benchmark is taken in
    blocks of about ``BLOCK_PASSAGES`` rows, each sent to all tasks; every text meets every block.
    """
    context = docs.sparkSession.sparkContext
    blocks = -(-benchmark.count() // BLOCK_PASSAGES)
    part = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(blocks, 1)))

    def search(block: int) -> Column:
        rows = benchmark.where(part == block).select("item_id", "text").collect()
        shared = context.broadcast(Passages.build([(r[0], r[1]) for r in rows], edit_rate))

        @F.arrow_udf(MATCHES)
        def find_in_text(texts: pa.Array) -> pa.Array:
            kind = pa.list_(pa.struct([("item_id", pa.int64()), ("start", pa.int32()), ("end", pa.int32()),
                                       ("edits", pa.int32())]))
            return pa.array([shared.value.find(t.as_py()) for t in texts], kind)

        return find_in_text(F.col(text))

    return F.concat(F.array().cast(MATCHES), *(search(b) for b in range(blocks)))
