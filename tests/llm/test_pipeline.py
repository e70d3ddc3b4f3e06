"""The corpus pipeline, stage by stage and as a whole, on tables built here."""

from __future__ import annotations

import corpus_pipeline
import pytest


@pytest.fixture
def corpus(spark, sf001, scratch):
    """Real documents with a made-up leak, copies, nulls, odd texts and extra columns whose names the stages use."""
    documents = spark.read.parquet(f"{sf001}/documents.parquet").where("doc_id < 400")
    passage = " ".join(f"passage{i} about harbours" for i in range(8))
    clean = documents.where("lang = 'en' and length(text) > 400").orderBy("doc_id").first()
    odd = spark.createDataFrame(
        [(9001, clean.text + "\n" + passage), (9002, clean.text), (9003, None), (9004, ""), (9005, " \n"), (9006, "12 34 ?!"),
         (9002, clean.text), (None, clean.text)], "doc_id bigint, text string")
    documents = (documents.unionByName(odd, allowMissingColumns=True)
                 .selectExpr("*", "'x' as id", "1 as quality", "2 as label", "'c' as component", "'b' as bands"))
    documents.write.parquet(f"{scratch}/documents.parquet")
    spark.read.parquet(f"{sf001}/labels.parquet").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage), (2, None)], "item_id bigint, text string").write.parquet(f"{scratch}/benchmark.parquet")
    return scratch, documents


def test_whole_pipeline(spark, corpus):
    folder, documents = corpus
    result = corpus_pipeline.run(spark, folder).collect()
    kept = [r.doc_id for r in result]
    assert len(kept) == len(set(kept)) and None not in kept
    assert all(r.decodes and r.n_tokens == len(r.ids) > 0 for r in result)
    assert not {9001, 9002, 9003, 9004, 9005, 9006} & set(kept)
    assert len(kept) > 0.4 * documents.count()


def test_filters_keep_the_columns_of_documents_and_take_empty_tables(spark, corpus):
    folder, documents = corpus
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, documents.limit(0), folder)
        assert left.collect() == [], name
        if name != "tokens":
            assert left.columns == documents.columns, name
