"""Byte-level BPE encoding and decoding with the ``tokenizers`` library over Arrow batches.

Byte-level BPE works on the UTF-8 bytes of a text.  The library holds each byte as one printable
character, so a rank file has to be translated through that byte table on the way in, and token
strings have to be translated back on the way out.  A token may hold only a part of a character;
``decode`` therefore joins the bytes of all tokens before it reads them as UTF-8, and
``character_spans`` gives every token that touches a character that character's position.
"""

from __future__ import annotations

import base64
import codecs
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: How the rank files' vocabulary splits a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters encoded at once; bounds the memory of a task whatever the batch or text size.
BLOCK_CHARS = 1_000_000
SPACE_AFTER_SPACE = re.compile(r"\s ").search


def byte_characters() -> list[str]:
    """The printable character that stands for each byte: itself where printable, else from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and rank from a file of ``<base64> <rank>`` lines."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


class PieceEncoder:
    """Token ids of texts, merging each distinct piece of text once.

    A space that follows a non-space always starts a new match of the split pattern.  Texts are cut
    there into words, whose ids come from a dictionary; only words not met before go through the
    pattern and the library.  That is several times faster than handing over whole texts.  Both
    dictionaries are emptied when they hold ``MEMORY`` entries.
    """

    MEMORY = 250_000

    def __init__(self, ranks_path: str):
        import regex
        from tokenizers import models

        ranks, self.characters = read_ranks(ranks_path), "".join(byte_characters())
        text = {token: self.as_characters(token) for token in ranks}
        # Merging by rank joins any two neighbours whose joined bytes are a token, lowest rank first.
        # The library wants explicit pairs, so every split of a token into two tokens is a merge.
        merges = [(text[token[:i]], text[token[i:]])
                  for token in sorted(ranks, key=ranks.get) for i in range(1, len(token))
                  if token[:i] in ranks and token[i:] in ranks]
        self.merge = models.BPE(vocab={text[t]: r for t, r in ranks.items()}, merges=merges,
                                ignore_merges=True, cache_capacity=0).tokenize
        self.split = regex.compile(SPLIT_PATTERN).findall
        self.pieces: dict[str, bytes] = {}
        self.words: dict[str, bytes] = {}

    def as_characters(self, data: bytes) -> str:
        """Bytes as the characters that stand for them."""
        return codecs.charmap_decode(data, "strict", self.characters)[0]

    def matches(self, text: str) -> bytes:
        """Ids, four bytes each, of every match of the split pattern in turn."""
        out = []
        for piece in self.split(text):
            ids = self.pieces.get(piece)
            if ids is None:
                tokens = self.merge(self.as_characters(piece.encode()))
                ids = self.pieces[piece] = array("I", [t.id for t in tokens]).tobytes()
            out.append(ids)
        return b"".join(out)

    def ids(self, text: str) -> np.ndarray:
        for memory in (self.words, self.pieces):
            if len(memory) > self.MEMORY:
                memory.clear()
        if SPACE_AFTER_SPACE(text):
            return np.frombuffer(self.matches(text), dtype=np.uint32)
        first, *rest = text.split(" ")
        found = list(map(self.words.get, rest))
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    word = rest[at]
                    found[at] = self.words.get(word) or self.words.setdefault(word, self.matches(" " + word))
        return np.frombuffer(self.matches(first) + b"".join(found), dtype=np.uint32)


@lru_cache(maxsize=4)
def piece_encoder(ranks_path: str) -> PieceEncoder:
    """Each worker process builds the encoder of a rank file once."""
    return PieceEncoder(ranks_path)


@lru_cache(maxsize=4)
def token_table(ranks_path: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all tokens in id order, each id's first position there and its length."""
    ranks = read_ranks(ranks_path)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    lengths = np.array([len(t) for t in tokens], dtype=np.int64)
    return np.frombuffer(b"".join(tokens), dtype=np.uint8), np.cumsum(lengths) - lengths, lengths


def decode_ids(ids: np.ndarray, ranks_path: str) -> bytes:
    """The joined bytes of tokens, copied in blocks of ids."""
    data, first, lengths = token_table(ranks_path)
    parts = []
    for at in range(0, len(ids), BLOCK_CHARS):
        block = ids[at:at + BLOCK_CHARS]
        size = lengths[block]
        before = np.cumsum(size) - size
        parts.append(data[np.repeat(first[block] - before, size) + np.arange(size.sum())].tobytes())
    return b"".join(parts)


def text_blocks(text: str) -> Iterator[str]:
    """Cut a long text where a space follows a non-space; no match of the split pattern spans that."""
    start = 0
    while len(text) - start > BLOCK_CHARS:
        cut = text.find(" ", start + BLOCK_CHARS)
        while cut > 0 and text[cut - 1].isspace():
            cut = text.find(" ", cut + 1)
        if cut < 0:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def encode_text(text: str | None, ranks_path: str) -> np.ndarray:
    """Token ids of one text, taken in blocks of about ``BLOCK_CHARS`` characters; none for null."""
    parts = [piece_encoder(ranks_path).ids(block) for block in text_blocks(text or "")]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def character_spans(text: str, ids: np.ndarray, ranks_path: str) -> tuple[np.ndarray, np.ndarray]:
    """First character and end character (exclusive) of each token.

    The tokens' byte lengths add up to the text's, so running sums give byte spans; a byte maps to
    the character that it is part of.  Tokens that share a split character all cover it.
    """
    data = np.frombuffer(text.encode(), dtype=np.uint8)
    size = token_table(ranks_path)[2][ids]
    ends = np.cumsum(size)
    starts = ends - size
    if len(data) == len(text):
        return starts, ends
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[starts], character[ends - 1] + 1


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list column from one numpy array for each row."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, type=kind))


def encode(text: Column | str, ranks_path: str) -> Column:
    """Token ids of a text column as ``array<int>``; a null text has none.

    ``ranks_path`` must name the same file on every machine.  No special tokens are added, and
    their names in a text are encoded as ordinary text.  The column counts as non-deterministic, so that
    Spark never computes it twice.
    """
    @F.arrow_udf("array<int>")
    def bpe_encode(texts: pa.Array) -> pa.Array:
        return list_array([encode_text(t.as_py(), ranks_path) for t in texts], pa.int32())

    return bpe_encode.asNondeterministic()(text)


def encode_and_decode(text: Column | str, ranks_path: str) -> Column:
    """``struct<ids, n_tokens, packed_ids, decoded>`` in one pass through Python.

    ``packed_ids`` holds the token ``ids`` as little-endian unsigned 32-bit integers, ``decoded`` the bytes that
    they decode to.  Two columns would keep two encoders in memory for every running task.
    """
    @F.arrow_udf("ids array<int>, n_tokens bigint, packed_ids binary, decoded binary")
    def bpe_round_trip(texts: pa.Array) -> pa.Array:
        ids = [encode_text(t.as_py(), ranks_path) for t in texts]
        return pa.StructArray.from_arrays(
            [list_array(ids, pa.int32()), pa.array([len(i) for i in ids], pa.int64()),
             pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()),
             pa.array([decode_ids(i, ranks_path) for i in ids], pa.binary())], names=["ids", "n_tokens", "packed_ids", "decoded"])

    return bpe_round_trip.asNondeterministic()(text)


def encode_with_spans(text: Column | str, ranks_path: str) -> Column:
    """``struct<ids, starts, ends>``: token ids with the character span that each token touches."""
    @F.arrow_udf("ids array<int>, starts array<int>, ends array<int>")
    def bpe_encode_spans(texts: pa.Array) -> pa.Array:
        values = texts.to_pylist()
        ids = [encode_text(t, ranks_path) for t in values]
        spans = [character_spans(t or "", i, ranks_path) for t, i in zip(values, ids)]
        return pa.StructArray.from_arrays(
            [list_array(ids, pa.int32()), *(list_array([s[k] for s in spans], pa.int32()) for k in (0, 1))],
            names=["ids", "starts", "ends"])

    return bpe_encode_spans(text)


def decode(ids: Column | str, ranks_path: str) -> Column:
    """The bytes that a token id column stands for; null ids give null.

    The result is binary because a slice of a text's ids may begin or end inside a character.
    """
    @F.arrow_udf("binary")
    def bpe_decode(lists: pa.Array) -> pa.Array:
        values, offsets = np.asarray(lists.values), np.asarray(lists.offsets)
        return pa.array([decode_ids(values[a:b], ranks_path) if known else None for a, b, known in
                         zip(offsets, offsets[1:], lists.is_valid().to_pylist())], type=pa.binary())

    return bpe_decode(ids)


def packed_ids(ids: Column | str) -> Column:
    """Token ids as little-endian unsigned 32-bit integers in one binary value; null ids give none."""
    @F.arrow_udf("binary")
    def bpe_pack(lists: pa.Array) -> pa.Array:
        values = np.asarray(lists.values, dtype="<u4")
        offsets = np.asarray(lists.offsets)
        return pa.array([values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])], type=pa.binary())

    return bpe_pack(ids)
