"""Nearest neighbours against a search of all vectors."""

import numpy as np

from ledgerlens.llm import permutation_index as pi

VECTORS = "vec_id long, embedding array<float>, score double"


def exact_neighbours(vectors: dict[int, np.ndarray], query: int, k: int) -> list[tuple[float, int]]:
    gaps = [(float(np.sqrt(((v - vectors[query]) ** 2).sum())), i) for i, v in vectors.items() if i != query]
    return sorted(gaps)[:k]


def test_recall_and_scores(spark):
    random = np.random.default_rng(8)
    matrix = random.normal(size=(6_000, 24)).astype(np.float32)
    matrix[100:140] = matrix[0]
    rows = [(i, v.tolist(), 0.0) for i, v in enumerate(matrix)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [1.0] * 5, [float("inf")] * 24]
    rows += [(10_000 + 100 * i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, VECTORS).repartition(3)
    found = pi.nearest(frame, frame.where("vec_id % 100 = 0"), k=10).collect()
    vectors = {i: v.astype(np.float64) for i, v in enumerate(matrix)}
    hits = 0
    for query in range(0, 6_000, 100):
        expected = exact_neighbours(vectors, query, 10)
        answer = sorted((row for row in found if row.query_id == query), key=lambda r: r["rank"])
        assert [row["rank"] for row in answer] == list(range(1, 11))
        assert [(row.score, row.vec_id) for row in answer] == sorted((r.score, r.vec_id) for r in answer)
        for row in answer:
            gap = np.sqrt(((vectors[row.vec_id] - vectors[query]) ** 2).sum())
            assert abs(row.score - gap) < 1e-12
        hits += len({i for _, i in expected} & {row.vec_id for row in answer})
    assert hits >= 0.95 * 600
    assert {row.query_id for row in found} == set(range(0, 6_000, 100))
    assert [r.vec_id for r in sorted(found, key=lambda r: r["rank"]) if r.query_id == 0] == list(range(100, 110))


def test_many_copies_leave_room_for_nearer_vectors():
    random = np.random.default_rng(3)

    def around(centres: np.ndarray, distance: float) -> np.ndarray:
        steps = random.normal(size=centres.shape)
        return centres + distance * steps / np.linalg.norm(steps, axis=1, keepdims=True)

    copied = random.normal(size=(1, 24))
    queries = around(np.repeat(copied, 60, axis=0), 3.0)
    nearer = around(np.repeat(queries, 10, axis=0), 2.7)
    others = random.normal(size=(2_071, 24))
    matrix = np.concatenate([np.repeat(copied, 1_365, axis=0), queries, nearer, others])
    ids, pivots = np.arange(len(matrix)), others[: pi.PIVOTS]
    asked = slice(1_365, 1_425)
    found = pi.Block.build(ids, matrix, pivots).search(pi.Queries.build(ids[asked], queries, pivots), k=10)
    vectors = dict(enumerate(matrix))
    hits = 0
    for query, answer in zip(ids[asked], found, strict=True):
        hits += len({i for _, i in exact_neighbours(vectors, query, 10)} & set(answer["vec_id"]))
    assert hits >= 0.95 * 600


def test_a_search_reads_a_small_part_of_the_places():
    random = np.random.default_rng(4)
    matrix = random.normal(size=(4_096, 24))
    pivots = matrix[: pi.PIVOTS]
    block = pi.Block.build(np.arange(len(matrix)), matrix, pivots)
    asked = pi.Queries.build(np.arange(20), matrix[:20], pivots)
    read = np.diff(block.starts)[asked.pivots].sum(axis=1)
    assert read.mean() < len(matrix) * pi.PIVOTS / 16
    for i, own in enumerate(asked.pivots):
        place = dict(zip(own.tolist(), range(pi.READ), strict=True))
        footrule = []
        for row in pi.nearest_pivots(matrix, pivots, pi.POSTED).tolist():
            theirs = {pivot: n for n, pivot in enumerate(row)}
            either = place.keys() | theirs.keys()
            footrule.append(sum(abs(place.get(p, pi.READ) - theirs.get(p, pi.READ)) for p in either))
        expected = np.argsort(footrule, kind="stable")[:100]
        assert block.candidates(own, 100).tolist() == expected.tolist(), i


def test_few_or_no_vectors(spark):
    frame = spark.createDataFrame([(0, [1.0, 2.0], 0.0), (1, [1.0, 3.0], 0.0)], VECTORS)
    found = pi.nearest(frame, frame.where("vec_id = 0"), k=10).collect()
    assert [(row.query_id, row["rank"], row.vec_id, row.score) for row in found] == [(0, 1, 1, 1.0)]
    empty = spark.createDataFrame([], VECTORS)
    assert pi.nearest(empty, empty, k=10).collect() == []
