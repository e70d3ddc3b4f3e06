"""SentencePiece BPE encoding by a table of last tokens, and decoding.

Merging always leads to one sequence of tokens, and so does merging any prefix of a text.  The last
token of every prefix is therefore unique, and it is the only piece ending there that can stand after
the last token of what precedes it: merging the two pieces' characters gives back just these two.  An
automaton finds the pieces that end at each character, so one pass over a text fills the table of last
tokens, in time that grows with the text's length alone.  The ids are then read from the table backwards.
"""

from __future__ import annotations

import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from risklake.llm.bpe import list_array

SPACE = "▁"  # stands for a space inside of pieces
#: Spaces, then other characters, then letters; no piece goes on after these.
WORDS = re.compile(rf"(?s)(?=.){SPACE}*(?:[^\w{SPACE}]|[\d_¹²³])*[^\W\d_¹²³]*").findall


class PieceEncoder:
    """Token ids of texts under one model file.

    No piece spans the end of a word, so texts are encoded word by word.  The ids of short words are
    remembered; both memories are emptied when they hold ``MEMORY`` entries.
    """

    MEMORY = 300_000
    SHORT = 64

    def __init__(self, model_path: str):
        import ahocorasick
        import sentencepiece

        self.library = library = sentencepiece.SentencePieceProcessor(model_file=model_path)
        ids = range(library.get_piece_size())
        self.of_byte = [i for i in ids if library.is_byte(i)]
        self.pieces = {library.id_to_piece(i): i for i in ids if not (
            library.is_byte(i) or library.is_control(i) or library.is_unknown(i) or library.is_unused(i))}
        if len(self.of_byte) != 256 or any(WORDS(p) != [p] for p in self.pieces) or \
                not set("".join(self.pieces)) <= self.pieces.keys():
            raise ValueError(f"{model_path}: needs bytes for unknown characters, every character of a piece as "
                             "a piece, and no piece that goes on after a word's end")
        self.text = {i: p for p, i in self.pieces.items()}
        self.size = {i: len(p) for p, i in self.pieces.items()}
        self.score = {p: library.get_score(i) for p, i in self.pieces.items()}
        self.automaton = ahocorasick.Automaton()
        for piece, i in self.pieces.items():
            self.automaton.add_word(piece, (i, len(piece)))
        self.automaton.make_automaton()
        self.follows: dict[int, bool] = {}  # by both ids in one number, which takes less memory than a pair
        self.words: dict[str, bytes] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces of a short text, by joining the best-scored neighbours again and again, leftmost first."""
        parts = list(text)
        while True:
            joined = [(-self.score[a + b], at) for at, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not joined:
                return parts
            at = min(joined)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def can_follow(self, before: int, token: int) -> bool:
        """Whether merging keeps ``token`` apart from the token ``before`` it (0: there is none)."""
        pair = [self.text[t] for t in (before, token) if t]
        fits = self.follows[before << 32 | token] = self.merged("".join(pair)) == pair
        return fits

    def word_ids(self, word: str) -> bytes:
        """Ids of one word, four bytes each.  A character that is no piece becomes its UTF-8 bytes."""
        last = [0] * (len(word) + 1)  # 0 for such a character; the spare one at the end is what precedes the word
        known = self.follows.get
        for end, (token, size) in self.automaton.iter(word):
            if not last[end]:
                before = last[end - size]
                fits = known(before << 32 | token)
                if fits or fits is None and self.can_follow(before, token):
                    last[end] = token
        out, at = [], len(word) - 1
        while at >= 0:
            token = last[at]
            if token:
                out.append(token)
                at -= self.size[token]
            else:
                out.extend(self.of_byte[b] for b in reversed(word[at].encode()))
                at -= 1
        return array("i", out[::-1]).tobytes()

    def ids(self, text: str | None) -> np.ndarray:
        for memory in (self.words, self.follows):
            if len(memory) > self.MEMORY:
                memory.clear()
        words = WORDS(self.library.normalize(text or ""))
        found = list(map(self.words.get, words))
        if None in found:
            for at, ids in enumerate(found):
                if ids is None:
                    word = words[at]
                    ids = found[at] = self.words.get(word) or self.word_ids(word)
                    if len(word) <= self.SHORT:
                        self.words[word] = ids
        return np.frombuffer(b"".join(found), dtype=np.int32)


@lru_cache(maxsize=4)
def piece_encoder(model_path: str) -> PieceEncoder:
    """Each worker process builds the encoder of a model file once."""
    return PieceEncoder(model_path)


def encode(text: Column | str, model_path: str) -> Column:
    """Token ids of a text column as ``array<int>``, without begin or end ids; null and empty texts have none.

    ``model_path`` must name the same file on every machine.  Names of special tokens in a text are
    ordinary text.  The column counts as non-deterministic, so that Spark never computes it twice.
    """
    @F.arrow_udf("array<int>")
    def piece_encode(texts: pa.Array) -> pa.Array:
        return list_array([piece_encoder(model_path).ids(t.as_py()) for t in texts], pa.int32())

    return piece_encode.asNondeterministic()(text)


def decode(ids: Column | str, model_path: str) -> Column:
    """The text that a token id column stands for; null ids give null.  Broken UTF-8 becomes U+FFFD."""
    @F.arrow_udf("string")
    def piece_decode(lists: pa.Array) -> pa.Array:
        decode_list = piece_encoder(model_path).library.decode
        return pa.array([i if i is None else decode_list(i.as_py()) for i in (x if x.is_valid else None for x in lists)], pa.string())

    return piece_decode(ids)


def encode_and_decode(text: Column | str, model_path: str) -> Column:
    """``struct<ids, decoded>``: token ids and the text that they decode to, in one pass through Python.

    Two columns would keep two encoders in memory for every running task.
    """
    @F.arrow_udf("ids array<int>, decoded string")
    def piece_round_trip(texts: pa.Array) -> pa.Array:
        encoder = piece_encoder(model_path)
        ids = [encoder.ids(t.as_py()) for t in texts]
        return pa.StructArray.from_arrays([list_array(ids, pa.int32()), pa.array(
            [encoder.library.decode(i.tolist()) for i in ids], pa.string())], names=["ids", "decoded"])

    return piece_round_trip.asNondeterministic()(text)
