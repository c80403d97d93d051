"""Language identification on two made-up languages."""

import random

import numpy as np
from conftest import DOCUMENTS, sentence

from ledgerlens.llm import language_id as li


def made_up_documents():
    rng = random.Random(1)
    rows = []
    for i in range(200):
        language = "aa" if i % 2 else "bb"
        rows.append((i, sentence(language, 12, rng), language, "web", 0))
    odd = [None, "", " 12 + 3 \n", sentence("aa", 30_000, rng)]
    return rows + [(1_000 + i, text, None, None, None) for i, text in enumerate(odd)] + rows[:3]


def test_held_out_documents_are_recognised(spark, write_tables):
    folder = write_tables(documents=(made_up_documents(), DOCUMENTS))
    found = li.document_languages(spark, folder).collect()
    assert len(found) == 207
    right = {i: "aa" if i % 2 else "bb" for i in range(200)}
    assert any(row.held_out for row in found)
    assert all(row.lang_pred == right[row.doc_id] for row in found if row.doc_id < 200)
    assert all(0 <= row.score <= 1 for row in found)
    odd = {row.doc_id: row.lang_pred for row in found if row.doc_id >= 1_000}
    assert odd == {1_000: "und", 1_001: "und", 1_002: "und", 1_003: "aa"}


def test_batches_score_like_single_texts(monkeypatch):
    monkeypatch.setattr(li, "BATCH", 40)
    table = np.log(np.random.default_rng(5).random((1 << li.BITS, 3)))
    model = li.LanguageModel(["aa", "bb", "cc"], table.astype(np.float32))
    texts = ["a", "two words", None, "", "?!", "\u0130stanbul", "x" * 100, "two words", "last one"]
    found = model.predict(texts)
    for text, lang, score in zip(texts, found["lang"], found["score"], strict=True):
        if not text or text == "?!":
            assert (lang, score) == ("und", 0.0)
            continue
        odds = np.exp(sum(model.log_probability[bucket].astype(float) for bucket in li.trigrams(text)))
        assert lang == model.languages[odds.argmax()]
        assert np.isclose(score, odds.max() / odds.sum())


def test_equal_probabilities_go_to_the_first_language():
    model = li.LanguageModel(["aa", "bb"], np.zeros((1 << li.BITS, 2), np.float32))
    assert model.predict(["some text"]).to_numpy().tolist() == [["aa", 0.5]]


def test_filter_keeps_other_columns_whatever_their_names(spark, write_tables):
    folder = write_tables(documents=(made_up_documents(), DOCUMENTS))
    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "1 found", "2 score")
    kept = li.keep_identified(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.count() == 204


def test_empty_table(spark, write_tables):
    folder = write_tables(documents=([], DOCUMENTS))
    assert li.document_languages(spark, folder).collect() == []
