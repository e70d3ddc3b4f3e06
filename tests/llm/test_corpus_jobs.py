"""The corpus jobs over small tables made up for the tests, against plain Python."""

from __future__ import annotations

import hashlib
import os
import random
import zlib

import pytest

from risklake.llm import bpe, jobs

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint, ids string, found string"  # the last two clash
PAGES = "page_id bigint, url string, html string, payload string"


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    pick = random.Random(9)
    english, german = "the cat sat on a mat and then it ran away".split(), "der hund lief über die straße und bellte laut".split()
    made = {n: " ".join(pick.choices((english, german)[n % 2], k=pick.randrange(5, 60))) for n in range(40, 100)}
    return made | {1: None, 2: "", 5: " \n\t", 9: "one", 10: made[40], 11: made[40].upper(), 17: "é\U0001f600" * 9, 30: "long text " * 20_000, 31: "12 %"}


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(n, t, None if n % 10 == 0 else ("en", "de")[n % 2], "web", len(t or ""), "x", "y") for n, t in texts.items()]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(f"{path}/documents.parquet")
    pages = [(1, "u", "a" * 1000), (2, "u", "a" * 1000), (3, None, "a" * 1000), (4, "u", "small"), (5, "u", "small"), (6, "u", None), (7, "u", "é" * 600)]
    spark.createDataFrame([(*p, "x") for p in pages], PAGES).write.parquet(f"{path}/pages.parquet")
    return path


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("none"))
    spark.createDataFrame([], DOCUMENTS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([], PAGES).write.parquet(f"{path}/pages.parquet")
    return path


def test_token_digests(spark, folder, texts, ranks):
    import tiktoken

    other = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=bpe.read_ranks(ranks), special_tokens={})
    for r in jobs.token_digests(spark, folder).collect():
        ids = other.encode_ordinary(texts[r.doc_id] or "")
        assert tuple(r)[1:] == (len(ids), sha(b"".join(i.to_bytes(4, "little") for i in ids)), sha(texts[r.doc_id] or ""))


def test_piece_digests(spark, folder, texts):
    import sentencepiece

    other = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for r in jobs.piece_digests(spark, folder).collect():
        ids = other.encode(texts[r.doc_id] or "")
        assert tuple(r)[1:] == (len(ids), sha(",".join(map(str, ids))), sha(other.decode(ids)))


def test_fingerprints_of_edited_texts(spark, folder, texts):
    order = sorted(texts)
    following = dict(zip(order, order[1:] + order[:1]))
    found = {r.doc_id: r for r in jobs.document_fingerprints(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for n, r in found.items():
        own, after = texts[n] or "", texts[following[n]] or ""
        cut = len(own) // 4
        assert (r.n_chars, r.edited_sha256) == (len(own), sha(own[:len(own) - cut] + after[:cut]))
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
    assert found[10].fingerprint == found[40].fingerprint != found[41].fingerprint


def test_languages_are_learned_without_the_held_out(spark, folder, texts):
    found = {r.doc_id: r for r in jobs.document_languages(spark, folder).collect()}
    assert {n: r.held_out for n, r in found.items()} == {n: zlib.crc32(str(n).encode()) % 3 == 1 for n in texts}
    assert all(found[n].lang_pred == ("en", "de")[n % 2] for n in range(41, 100) if n % 10)
    assert {found[n].lang_pred for n in (1, 2, 5, 31)} == {"und"}


def test_archived_pages(spark, folder):
    found = {r.page_id: tuple(r)[1:] for r in jobs.archived_pages(spark, folder).collect()}
    payloads = {1: b"a" * 1000, 2: b"a" * 1000, 3: b"a" * 1000, 4: b"small", 5: b"small", 6: b"", 7: "é".encode() * 600}
    assert found == {n: (len(p), hashlib.sha1(p).hexdigest(), "revisit" if n < 3 else "response", 3 if n < 3 else None) for n, p in payloads.items()}


def test_line_tokens_add_up(spark, folder, texts):
    whole = {r.doc_id: r.n_tokens for r in jobs.token_digests(spark, folder).collect()}
    lines: dict[int, int] = {}
    for r in jobs.line_tokens(spark, folder).collect():
        lines[r.doc_id] = lines.get(r.doc_id, 0) + r.n_tokens
    assert {n: lines.get(n, 0) for n in texts} == whole


@pytest.mark.parametrize("job", ["token_digests", "piece_digests", "document_languages", "line_tokens", "archived_pages",
                                 "document_fingerprints", "near_duplicate_groups"])
def test_empty_tables_give_no_rows(spark, empty, job):
    assert getattr(jobs, job)(spark, empty).collect() == []
