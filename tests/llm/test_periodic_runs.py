"""Runs against a search over all periods of made-up word sequences."""

import hashlib
import random

from ledgerlens.llm import periodic_runs as pr


def all_runs(words: list) -> list[tuple[int, int, int]]:
    """Every maximal stretch with a period, smallest periods only, found by comparing word by word."""
    found, spans = [], set()
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            inside = any(a <= start and start + length <= a + n and p < period and period % p == 0 for a, n, p in spans)
            if length >= max(24, 3 * period) and not inside:
                found.append((start, length, period))
                spans.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def sequence(rng: random.Random) -> list[bytes]:
    """Words of a small vocabulary with loops of random lengths in between."""
    words: list[bytes] = []
    for _ in range(rng.randint(1, 5)):
        some = [b"w%d" % rng.randint(0, rng.choice([1, 3, 50])) for _ in range(rng.randint(1, 20))]
        words += (some * rng.randint(1, 9))[: rng.randint(1, 150)]
    return words


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    n_runs = 0
    for _ in range(800):
        words = sequence(rng)
        runs = pr.find_runs(words)
        assert runs == all_runs(words), words
        n_runs += len(runs)
    assert n_runs > 400


def test_common_extensions_equal_comparison():
    rng = random.Random(6)
    for _ in range(50):
        words = pr.np.array([rng.randint(1, 3) for _ in range(rng.randint(1, 60))])
        extensions = pr.Extensions(words)
        pairs = [(a, b) for a in range(len(words) + 1) for b in range(a)]
        got = extensions(*pr.np.array(pairs).T)
        for (a, b), common in zip(pairs, got, strict=True):
            agree = words[a:] == words[b : b + len(words) - a]
            assert common == (len(agree) if agree.all() else agree.argmin())


def test_a_long_loop_is_found_whole():
    words = [b"%d" % i for i in range(4000)] * 4 + [b"end"]
    assert pr.find_runs(words) == [(0, 16000, 4000)]


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_documents_are_cut_to_one_period(spark):
    loop = "a made-up \u00a0loop\n" * 10
    rows = [
        (1, f"Before {loop} after", "x"),
        (1, f"Before {loop} after", "x"),
        (2, None, "x"),
        (3, "", "x"),
        (4, "no loop here", None),
        (None, "b " * 30, "x"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(2)
    found = sorted(pr.run_digests(docs).collect(), key=lambda row: (row.doc_id or 0))
    assert tuple(found[0]) == (None, 1, 0, 30, 1, 30000, digest("0,30,1\n"), digest("b"))
    kept = "Before a made-up \u00a0loop after"
    assert tuple(found[1]) == (1, 1, 1, 30, 3, 10000, digest("1,30,3\n"), digest(kept))
    assert found[1] == found[2]
    assert [tuple(row)[1:6] for row in found[3:]] == [(0, None, None, None, None)] * 3
    assert [row.collapsed_sha256 for row in found[3:]] == [digest(""), digest(""), digest("no loop here")]
    assert found[3].runs_sha256 == digest("")


def test_no_documents_give_no_rows(spark):
    assert pr.run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
