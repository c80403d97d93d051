"""Benchmark passages in made-up documents against a plain search for every window."""

import hashlib
import random
import re

from ledgerlens.llm import decontamination as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_search(text: str | None, items: list[tuple]) -> tuple:
    held = words(text)
    hit, found = set(), set()
    for item_id, item in items:
        said = words(item)
        size = min(len(said), 10)
        windows = {tuple(said[i : i + size]) for i in range(len(said) - size + 1)} if size else set()
        for i in range(len(held) - size + 1):
            if tuple(held[i : i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(item_id)
    ids = sorted(str(item) for item in found if item is not None)
    digest = hashlib.sha256(",".join(ids).encode()).hexdigest()
    return len(held), len(hit), len(ids), digest, bool(hit)


def test_hits_equal_a_plain_search(spark, write_tables):
    rng = random.Random(8)

    def phrase(n: int) -> str:
        marks = [" ", ", ", "\n", "-", " été "]
        return "".join(rng.choice(["One", "two", "Über", "4", "five"]) + rng.choice(marks) for _ in range(n))

    items = [(i, phrase(rng.choice([1, 4, 7, 9, 10, 11, 30]))) for i in range(3, 14)]
    items = [(i, t) for i, t in items if len(words(t)) > 3]
    items += [(99, None), (98, "!?"), (100, items[0][1]), items[1], (None, phrase(12)), (7, phrase(15))]
    texts = [phrase(rng.randint(0, 60)) for _ in range(60)]
    for _ in range(60):
        copied = words(rng.choice(items)[1] or "")
        begin = rng.randint(0, 5)
        passage = "; ".join(copied[begin : begin + rng.randint(5, 30)])
        texts.append(phrase(5) + re.sub("[a-z]", lambda m: m[0].upper(), passage) + " " + phrase(5))
    texts += [None, "", " .,", texts[70], "word " * 5000 + phrase(3)]
    docs = [(i, text, "clashes") for i, text in enumerate(texts)] + [(0, texts[90], None), (None, texts[91], None)]
    folder = write_tables(
        documents=(docs, "doc_id long, text string, item_ids string"),
        benchmark=(items, "item_id long, text string"),
    )
    got = sorted((repr(tuple(row)) for row in dc.document_contamination(spark, folder).collect()))
    assert got == sorted(repr((doc_id, *by_search(text, items))) for doc_id, text, _ in docs)
    assert sum("True" in row for row in got) > 30


def test_empty_tables(spark, write_tables):
    folder = write_tables(
        documents=([(1, "some made-up words")], "doc_id long, text string"),
        benchmark=([], "item_id long, text string"),
    )
    row = dc.document_contamination(spark, folder).first()
    assert (row.n_words, row.n_hit, row.n_items, row.contaminated) == (4, 0, 0, False)
    nothing = spark.createDataFrame([], "doc_id long, text string")
    assert dc.contaminated_words(nothing, spark.read.parquet(f"{folder}/benchmark.parquet")).count() == 0
