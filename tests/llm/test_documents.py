"""Near duplicates, fingerprints, leaks, languages and quality on small tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from risklake.llm import decontaminate, fingerprints, language, quality, shingles
from risklake.llm.near_dedup import near_duplicates


def brute_force_groups(rows: list[tuple[int, str | None]], size: int, percent: int) -> dict[int, int]:
    sets = {}
    for id_, text in rows:
        words = (text or "").encode().lower().split()
        sets[id_] = {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {i: new if g == old else g for i, g in group.items()}
    return group


@pytest.mark.parametrize("size", [2, 5])
def test_groups_equal_brute_force(spark, docs, size):
    pick = random.Random(size)
    base = [f"w{i}" for i in range(80)]
    edited = [(100 + n, " ".join(w if pick.random() > 0.002 * n else "new" for w in base)) for n in range(60)]
    rows = [(r.doc_id, r.text) for r in docs.collect()] + edited
    found = near_duplicates(spark.createDataFrame(rows, "id bigint, text string"), size).collect()
    expected = brute_force_groups(rows, size, 80)
    assert len(found) == len(rows)
    assert {r.id: r.component_id for r in found} == expected
    assert all(r.kept == (r.id == r.component_id) for r in found)


def test_groups_of_an_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "id bigint, text string")).collect() == []


def test_windows_keep_the_rightmost_smallest_hash(spark, docs):
    found = fingerprints.with_fingerprint(docs, "text", "f")
    rows = found.select("text", "f", fingerprints.kept_positions("f").alias("at")).collect()
    assert len(rows) == docs.count() and len({tuple(r.f) for r in rows if r.text and r.text.startswith("word0 ") and
                                              r.text.endswith("word59")}) == 1
    for row in rows:
        if not (row.text or "").split():
            assert row.f == []
        elif len(row.text) < 1000:
            runs = max(1, len(row.text.split()) - fingerprints.K + 1)
            edges = [-1, *row.at, runs]
            assert all(0 < b - a <= fingerprints.WINDOW for a, b in zip(edges, edges[1:]))


def test_repeated_words_keep_the_last_of_each_window(spark):
    row = fingerprints.with_fingerprint(spark.createDataFrame([("a " * 24,)], "text string"), "text", "f").select(
        fingerprints.kept_positions("f").alias("at")).first()
    assert row["at"] == list(range(7, 20))


def test_next_row_goes_round(spark, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 7)
    ids = [3 * i * i for i in range(100)]
    rows = spark.createDataFrame([(i, f"t{i}") for i in ids], "id bigint, text string").repartition(5)
    found = {r.id: r.after for r in fingerprints.with_next(rows, "id", {"after": "text"}).collect()}
    assert found == {a: f"t{b}" for a, b in zip(ids, ids[1:] + ids[:1])}
    assert fingerprints.with_next(rows.limit(0), "id", {"after": "text"}).collect() == []


def test_edited_passages_are_found(spark, docs):
    passage = "The quick survey of seven rivers began at dawn and ended late, when the last boat came home."
    edited = passage.replace("seven", "eight").upper()
    benchmark = spark.createDataFrame([(7, passage), (8, None), (9, "short"), (7, passage)], "item_id bigint, text string")
    rows = docs.select("doc_id", "text").unionAll(spark.createDataFrame(
        [(50, "Before. " + passage + " After."), (51, "x" * 900 + " " + edited), (52, passage[:40])], "doc_id bigint, text string"))
    found = {r.doc_id: r.m for r in rows.select("doc_id", decontaminate.find_passages(rows, benchmark).alias("m")).collect()}
    assert {i for i, m in found.items() if m} == {50, 51}
    assert found[50][0].edits == 0 and 0 < found[51][0].edits <= 5 and found[50][0].start == 8
    nothing = rows.select(decontaminate.find_passages(rows, benchmark.limit(0)).alias("m"))
    assert nothing.where("size(m) > 0").count() == 0


def test_short_passages_are_found_too(spark):
    benchmark = spark.createDataFrame([(1, "Who wrote Hamlet?"), (2, "Yes."), (3, "Which river flows through Paris and Rouen?")], "item_id bigint, text string")
    texts = ["Asked: who wrote HAMLET", "who wrote Macbeth", "yes!", "yes, of course", "Which river flows thru Paris and Rouen", "which river flows"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    found = rows.select("text", decontaminate.find_passages(rows, benchmark).alias("m")).collect()
    assert {r.text: [m.item_id for m in r.m] for r in found} == dict(zip(texts, [[1], [], [2], [], [3], []]))


def test_words_of_any_length_are_one_word(monkeypatch):
    texts = ["w" * 200, "a bb  ccc " * 30, " lead " + "x" * 64 + " y", "a" * 64, "a" * 63 + " b"]
    expected = [shingles.word_hashes(t.encode()).tolist() for t in texts]
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 16)
    assert [shingles.word_hashes(t.encode()).tolist() for t in texts] == expected
    assert [len(set(e)) for e in expected] == [1, 3, 3, 1, 2]


def test_an_inserted_character_leaves_unspaced_text_alike(spark):
    pick = random.Random(3)
    text = "".join(chr(pick.randrange(0x4E00, 0x5E00)) for _ in range(600))
    rows = spark.createDataFrame([(text, chr(0x3042) + text[:300] + chr(0x3044) + text[300:])], "a string, b string")
    for name in ("a", "b"):
        rows = fingerprints.with_fingerprint(rows, name, f"{name}_f").withColumn(f"{name}_h", fingerprints.kept_hashes(f"{name}_f"))
    assert rows.select(fingerprints.likeness("a_h", "b_h")).first()[0] > 0.85


def test_languages_of_held_out_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language.train(docs.where("doc_id % 3 != 1"))
    odd = spark.createDataFrame([(-1, None, "en"), (-2, " 12 %", "en"), (-3, "", None)], "doc_id bigint, text string, lang string")
    rows = docs.where("doc_id % 3 = 1").select("doc_id", "text", "lang").unionAll(odd)
    found = rows.select("doc_id", "lang", language.identify(rows, model).alias("f")).select("doc_id", "lang", "f.*").collect()
    assert all(r.lang_pred == "und" and r.score == 0 and not r.accepted for r in found if r.doc_id < 0)
    real = [r for r in found if r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in real) >= 0.98 * len(real)
    assert all(0 <= r.score <= 1 for r in found)


def test_probabilities_of_a_language_add_up(spark):
    import numpy as np

    rows = spark.createDataFrame([("abab abba", "a"), ("bcbc", "b")], "text string, lang string")
    model = language.train(rows)
    context = model.grams[-1][0] >> np.uint64(16) << np.uint64(16)
    marks = np.append(model.grams[0], np.uint64(60_000))  # every known character, and any unknown one
    total = sum(np.exp([-model.cost(np.array([context | m])) for m in marks]))
    assert total == pytest.approx([1, 1], abs=1e-3)


def test_no_language_to_learn(spark, docs):
    model = language.train(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.f.lang_pred for r in docs.select(language.identify(docs, model).alias("f")).collect()} == {"und"}


def test_quality_of_held_out_documents(spark, sf001, docs):
    every = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    model = quality.train(every.where("doc_id % 4 != 0").withColumn("quality", F.lit("clash")), labels)
    held = every.where("doc_id % 4 = 0")
    judged = held.select("doc_id", quality.quality_score(held, model).alias("score")).join(labels, "doc_id").collect()
    assert sum((r.score >= 0.5) == (r.quality == 1) for r in judged) >= 0.93 * len(judged)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality.quality_score(docs, model).alias("score")).collect()}
    assert scores[5] is None and scores[6] is None and scores[7] is None and scores[4] is not None


def test_quality_without_labels(spark, docs):
    model = quality.train(docs, spark.createDataFrame([(1, 1)], "doc_id bigint, quality int"))
    assert docs.select(quality.quality_score(docs, model).alias("s")).where("s is not null").count() == 0


def test_languages_keep_all_their_runs(spark):
    # made-up texts of random letters from a large alphabet, so that nearly every run is a new one
    letters = np.random.default_rng(1).integers(0x4E00, 0x9000, (2, 300_000))
    texts = ["".join(map(chr, row)) for row in letters]
    model = language.train(spark.createDataFrame([(texts[0], "a"), (texts[1], "b")], "text string, lang string"))
    assert len(model.grams[-1]) == len(np.unique(np.concatenate([keys for text in texts for keys in language.runs(text)])))
