"""Toxicity and quality scores on made-up texts, judged on texts they did not learn from."""

import random
from functools import partial

import numpy as np
from conftest import DOCUMENTS, sentence

from ledgerlens.llm import quality_classifier as qc
from ledgerlens.llm import toxicity as tx

LABELS = "doc_id long, quality int, toxic int"


def test_toxic_texts_stand_out(spark, write_tables):
    rng = random.Random(2)
    docs, labels = [], []
    for i in range(400):
        words = sentence("aa", rng.randint(5, 60), rng).split()
        if i % 4 == 0:
            # A made-up insult.
            words.insert(rng.randrange(len(words)), "grobblefink")
        docs.append((i, " ".join(words), "aa", "web", 0))
        labels.append((i, None, int(i % 4 == 0)))
    docs += [(900, None, None, None, None), (901, "", None, None, None), docs[0]]
    labels += [(900, 1, 0), (5_000, 1, 1), (7, None, None)]
    folder = write_tables(documents=(docs, DOCUMENTS), labels=(labels, LABELS))
    found = tx.document_toxicity(spark, folder).collect()
    assert len(found) == len(docs)
    assert all(row.predicted == int(row.doc_id < 400 and row.doc_id % 4 == 0) for row in found)

    docs = spark.read.parquet(f"{folder}/documents.parquet").selectExpr("*", "9 toxic_score")
    kept = tx.drop_toxic(spark, docs, folder)
    assert kept.columns == docs.columns
    assert kept.count() == 302


def test_without_labels_nothing_is_toxic(spark, write_tables):
    docs = [(1, "some text", "aa", "web", 9), (2, None, None, None, None)]
    folder = write_tables(documents=(docs, DOCUMENTS), labels=([], LABELS))
    assert {row.predicted for row in tx.document_toxicity(spark, folder).collect()} == {0}
    assert {row.predicted for row in qc.document_quality(spark, folder).collect()} == {0}


def test_quality_is_learnt_from_positives_alone(spark, write_tables):
    rng = random.Random(3)
    docs, labels = [], []
    for i in range(1_200):
        text = sentence("aa", 80, rng)
        good = i % 3 > 0
        if not good:
            text = " ".join(rng.choice("#$*|") + w.upper() for w in text.split())
        docs.append((i, text, "aa", "web", 0))
        if good and i % 2:
            labels.append((i, 1, None))
    docs += [(9_000, None, None, None, None), (9_001, "", None, None, None)]
    folder = write_tables(documents=(docs, DOCUMENTS), labels=(labels, LABELS))
    found = qc.document_quality(spark, folder).collect()
    assert len(found) == len(docs)
    held_out = [row for row in found if row.held_out and row.doc_id < 1_200]
    right = sum(row.predicted == int(row.doc_id % 3 > 0) for row in held_out)
    assert right >= 0.97 * len(held_out)
    assert all(0 <= row.score <= 1 for row in found)


def test_share_of_good_texts_is_counted_over_all_documents(spark, monkeypatch):
    monkeypatch.setattr(qc, "MAX_POSITIVES", 200)
    rng = random.Random(4)
    docs = []
    for i in range(4_000):
        text = sentence("aa", 40, rng)
        if i % 5 > 2:
            text = " ".join(rng.choice("#$*|") + w.upper() for w in text.split())
        docs.append((i, text))
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    model = qc.fit(docs, docs.where("doc_id % 5 = 0"))
    assert abs(model.prior - 0.6) < 0.02


def test_weights_have_the_least_risk_over_all_unlabelled_texts(spark):
    rng = np.random.default_rng(6)
    size = len(qc.shape(None))
    good, more = rng.normal(0.5, 0.2, (300, size)), rng.normal(0.5, 0.2, (1_000, size))
    mixed = np.concatenate([more, rng.normal(0.6, 0.2, (1_000, size))])
    rows = [(row.tolist(),) for row in mixed]
    shapes = spark.createDataFrame(rows, "shape array<double>").repartition(5)
    model = qc.QualityModel(good.mean(axis=0), good.std(axis=0), np.zeros(2 * size + 1), 0.0)
    p, u, prior = model.inputs(good), model.inputs(mixed), 0.4

    def unlabelled(weight: np.ndarray) -> qc.Loss:
        sums = qc.sum_over(shapes, model, partial(qc.loss_sums, weight=weight))
        return qc.mean_loss(sums, len(weight))

    def risk(weight: np.ndarray) -> float:
        as_bad = np.logaddexp(0, u @ weight).mean() - prior * np.logaddexp(0, p @ weight).mean()
        assert as_bad > 0
        as_good = prior * np.logaddexp(0, -p @ weight).mean()
        return as_good + as_bad + qc.PENALTY / 2 * weight @ weight

    found = qc.unbiased_weights(p, unlabelled, prior)
    for change in 0.05 * np.eye(len(found)):
        assert risk(found) < min(risk(found + change), risk(found - change))


def test_quality_of_no_documents(spark, write_tables):
    folder = write_tables(documents=([], DOCUMENTS), labels=([(1, 1, 0)], LABELS))
    assert qc.document_quality(spark, folder).collect() == []
