"""Counts against their plain definitions, and outliers among ordinary texts."""

import random
import re

from conftest import DOCUMENTS, sentence

from ledgerlens.llm import quality_rules as qr


def plain_counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = text.split("\n")
    again = [line for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line) and line in lines[:i]]
    return (
        len(words),
        sum(map(len, words)),
        sum(text.count(c) for c in "#*$%&|<>"),
        len(again),
        len(repeated),
    )


def test_counts_equal_their_definition():
    rng = random.Random(10)
    texts = [None, "", "\n\n", "a b c d e", "a b c d e a b c d e", "x\x85y z é👍 \x0b#<"]
    texts += ["".join(rng.choices("ab #\n\té", k=rng.randint(0, 120))) for _ in range(500)]
    for text in texts:
        assert qr.text_statistics(text)[:5] == plain_counts(text)


def test_outliers_are_rejected_and_ordinary_texts_stay(spark):
    rng = random.Random(11)
    rows = []
    for i in range(600):
        text = sentence("aa", rng.randint(20, 200), rng).capitalize() + "."
        rows.append((i, text, "aa", "web" if i % 3 else None, 0))
    for i in range(1_000, 1_020):
        # Made-up junk: symbols in every word.
        text = " ".join(f"#{word}|$$" for word in sentence("aa", 90, rng).split())
        rows.append((i, text, "aa", "web", 0))
    rows += [(2_000, None, None, None, None), (2_001, "short text", "aa", "web", 0)]
    rows += [(2_002, sentence("bb", 40, rng), "bb", "alone", 0)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 size", "2 pool", "3 centre")
    found = {row.doc_id: row for row in qr.judge_documents(docs).collect()}
    assert len(found) == len(rows)
    assert {i for i, row in found.items() if row.base_failed} == {2_000, 2_001}
    assert {i for i, row in found.items() if not row.kept} == {*range(1_000, 1_020), 2_000, 2_001}


def test_documents_without_a_source_have_their_own_pool(spark, monkeypatch):
    monkeypatch.setattr(qr, "MIN_GROUP", 3)
    rows = [("aa", None)] * 3 + [("aa", "small"), ("aa", "tiny"), (None, None)]
    docs = spark.createDataFrame([(*row, False) for row in rows], "lang string, source string, base_failed boolean")
    pools = {(row.lang, row.source): row.pool for row in qr.pooled(docs).collect()}
    assert pools["aa", "small"] == pools["aa", "tiny"]
    assert len({pools["aa", None], pools["aa", "small"], pools[None, None]}) == 3


def test_empty_table(spark):
    assert qr.judge_documents(spark.createDataFrame([], DOCUMENTS)).collect() == []
