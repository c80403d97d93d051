"""All stages in order over a small made-up corpus."""

import random

import corpus_pipeline
from conftest import DOCUMENTS, sentence


def test_each_stage_decides(spark, write_tables):
    rng = random.Random(12)
    docs = [(i, sentence("aa" if i % 2 else "bb", 60, rng), "aa" if i % 2 else "bb", "web", 0) for i in range(300)]
    # Every tenth text gets a made-up insult.
    docs = [(i, text + " grobblefink" * (i % 10 == 0), *rest) for i, text, *rest in docs]
    docs += [(1_000 + i, docs[5][1], "aa", "web", 0) for i in range(20)]
    docs += [(2_000, None, None, None, None), (2_001, "123", "aa", "web", 3)]
    labels = [(i, 1, int(i % 10 == 0)) for i in range(300)]
    folder = write_tables(
        documents=(docs, DOCUMENTS), labels=(labels, "doc_id long, quality int, toxic int")
    )
    packed = corpus_pipeline.run(spark, folder).collect()
    assert {row.doc_id for row in packed} == {i for i in range(300) if i % 10}
