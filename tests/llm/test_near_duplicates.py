"""Groups of near duplicates equal those of comparing every pair."""

import random
from itertools import combinations

from conftest import DOCUMENTS, sentence

from ledgerlens.llm import near_duplicates as nd


def brute_force_groups(texts: dict[int, str | None], alike: nd.Resemblance) -> dict[int, int]:
    sets = {i: nd.shingles(nd.words_of(text), alike.words) for i, text in texts.items()}
    group = {i: i for i in texts}
    for a, b in combinations(sorted(texts), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= alike.percent * len(sets[a] | sets[b]):
            joined = {group[a], group[b]}
            group = {i: min(joined) if g in joined else g for i, g in group.items()}
    return group


def made_up_texts() -> dict[int, str | None]:
    rng = random.Random(4)
    texts: dict[int, str | None] = {}
    for _ in range(30):
        words = sentence("aa", rng.randint(40, 200), rng).split()
        for _ in range(rng.choice([1, 1, 2, 8])):
            for _ in range(rng.randint(0, 3)):
                words = list(words)
                words[rng.randrange(len(words))] = "changed"
            texts[len(texts) * 7 % 1_009] = " ".join(words)
    odd = [None, None, "", " \n", "Two words", "two\tWORDS", "two", "a a a a a a a a", "a a a a a a"]
    return texts | {2_000 + i: text for i, text in enumerate(odd)}


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for alike in (nd.Resemblance(), nd.Resemblance(words=3, percent=85)):
        found = nd.group_documents(docs, alike).collect()
        assert {row.doc_id: row.component_id for row in found} == brute_force_groups(texts, alike)
        assert all(row.kept == (row.doc_id == row.component_id) for row in found)
        sizes = {i: len(nd.shingles(nd.words_of(t), alike.words)) for i, t in texts.items()}
        assert {row.doc_id: row.n_shingles for row in found} == sizes


def test_repeated_ids_and_missing_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (5, text), (5, "zzz"), (3, text + " 50"), (None, text), (9, "else")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {row.doc_id: row.component_id for row in nd.group_documents(docs).collect()}
    assert found == {5: 3, 3: 3, 9: 9}


def test_one_document_of_each_group_stays(spark):
    text = " ".join(map(str, range(50)))
    rows = [(i, text, "aa", "web", 0) for i in range(4)] + [(7, None, None, None, None)]
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 kept", "2 component_id")
    kept = nd.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == [0, 7]


def test_distinct_texts_stay_whatever_their_ids(spark):
    text = " ".join(map(str, range(50)))
    rows = [(5, text), (5, "another text"), (None, "no id"), (None, "no id either"), (6, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = nd.keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(row.text for row in kept.collect()) == sorted({text for _, text in rows})


def test_empty_table(spark):
    assert nd.group_documents(spark.createDataFrame([], DOCUMENTS)).collect() == []
