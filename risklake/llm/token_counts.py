"""Token counts of the sections of a text.

Cutting a text into sections before encoding changes its tokens at every cut.  Here each text is
encoded once as a whole; its tokens are mapped to character positions and joined to the sections.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from risklake.llm.bpe import character_spans, encode_text

RULES = ("first", "share")


def tokens_in(starts: np.ndarray, ends: np.ndarray, first: np.ndarray, last: np.ndarray, rule: str) -> np.ndarray:
    """Tokens of each section ``[first, last)``, given the sorted character spans of all tokens.

    ``first`` gives a token to the section with its first character.  ``share`` splits it in
    proportion to its characters in each section.
    """
    if rule == "first":
        return (np.searchsorted(starts, last) - np.searchsorted(starts, first)).astype(float)
    if not len(starts):
        return np.zeros(len(first))
    # tokens that share one split character stand for one span together
    edge, tokens = np.unique(ends, return_counts=True)
    return np.diff(np.interp([first, last], np.append(0, edge), np.append(0, np.cumsum(tokens))), axis=0)[0]


def section_tokens(text: Column | str, sections: Column | str, ranks_path: str, rule: str = "first") -> Column:
    """The number of tokens of each section as ``array<double>``, in the order of ``sections``.

    ``sections`` is an ``array<struct<start, end>>`` of character positions, the end exclusive.  They
    may overlap or leave gaps.  If they cover a text without overlap, their counts add up to the
    tokens of the whole text.  A null text has no tokens; null sections give null.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    @F.arrow_udf("array<double>")
    def count_section_tokens(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for value, parts in zip(texts, spans):
            if not parts.is_valid:
                out.append(None)
                continue
            value = value.as_py() or ""
            starts, ends = character_spans(value, encode_text(value, ranks_path), ranks_path)
            edges = np.array([(p["start"], p["end"]) for p in parts.as_py()], dtype=np.int64).reshape(-1, 2)
            out.append(tokens_in(starts, ends, edges[:, 0], edges[:, 1], rule).tolist())
        return pa.array(out, pa.list_(pa.float64()))

    return count_section_tokens(text, sections)


def line_sections(text: Column | str) -> Column:
    """The lines of a text as sections, each with its line break; an empty text has one empty line."""
    @F.arrow_udf("array<struct<start int, end int>>")
    def find_lines(texts: pa.Array) -> pa.Array:
        out = []
        for value in texts:
            ends = np.cumsum([len(line) for line in (value.as_py() or "").splitlines(keepends=True) or [""]])
            out.append([{"start": s, "end": e} for s, e in zip([0, *ends[:-1].tolist()], ends.tolist())])
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    return find_lines(text)
