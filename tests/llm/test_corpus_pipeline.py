"""Stages of the corpus pipeline on rows that the usual tables don't have. All texts are made up."""

from __future__ import annotations

import pytest

from corpus_pipeline import distinct_documents, distinct_passages, distinct_texts, known_language

DOCS = "doc_id long, text string, lang string"


def test_documents_stay_if_no_language_was_learned(spark):
    docs = spark.createDataFrame([(1, "One plain sentence.", None), (2, "12 + 34", None), (3, None, None), (4, "Été", None)], DOCS)
    assert {r.doc_id for r in known_language(spark, docs, "").collect()} == {1, 4}


def test_one_row_stays_whatever_its_id(spark):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "b"), (2, "unlike", "c"), (None, "without an id", "d"), (None, "another one", "e")]
    docs = spark.createDataFrame(rows, DOCS)
    want = [text, "another one", "unlike", "without an id"]
    for stage in (distinct_texts, distinct_documents):
        assert sorted(r.text for r in stage(spark, docs, "").collect()) == sorted(want)
    similar = spark.createDataFrame([(7, text, "a"), (3, f"{text} more", "b"), (None, f"{text} less", "c")], DOCS)
    assert [r.doc_id for r in distinct_documents(spark, similar, "").collect()] == [3]


def test_a_stage_frees_the_tables_of_the_one_before_but_not_its_result(spark, tmp_path):
    docs = spark.createDataFrame([(1, "One sentence.", "a"), (2, "Another one.", "b")], DOCS)
    first = distinct_texts(spark, docs, "")
    first.write.parquet(f"{tmp_path}/first")
    stored = spark.read.parquet(f"{tmp_path}/first")
    assert sorted(r.doc_id for r in distinct_documents(spark, stored, "").collect()) == [1, 2]
    with pytest.raises(Exception, match="(?i)does not exist|not.exist"):
        first.collect()


def test_repeated_passages_stay_in_one_document(spark):
    passage = " ".join(f"shared{i}" for i in range(80)) + "."
    docs = spark.createDataFrame([(i, f"{' '.join(f'own{i}x{k}' for k in range(60))}. {passage}", "a", 0) for i in (1, 2)],
                                 f"{DOCS}, n_chars long")
    kept = {r.doc_id: r for r in distinct_passages(spark, docs, "").collect()}
    assert passage in kept[1].text and "shared" not in kept[2].text
    assert kept[2].text.count("own2x") == 60 and kept[2].n_chars == len(kept[2].text)
