"""Connected components against a union-find, on paths, hubs and random graphs."""

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import graph as gr


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        if a in parent and b in parent:
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def components(spark, vertices, edges, **options):
    vdf = spark.createDataFrame([(v,) for v in vertices], "id bigint")
    edf = spark.createDataFrame(edges or [], "src bigint, dst bigint")
    rows = gr.connected_components(vdf, edf, **options).collect()
    return {r.id: r.component for r in rows}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_graphs_match_union_find(spark, seed):
    rng = random.Random(seed)
    vertices = rng.sample(range(1, 10**12), 300)
    edges = [(rng.choice(vertices), rng.choice(vertices)) for _ in range(250)]
    # Edges to vertices outside the vertex set are ignored.
    edges += [(vertices[0], 5 * 10**12), (5 * 10**12, vertices[1])]
    assert components(spark, vertices, edges) == union_find(vertices, edges)


def test_long_path_with_shuffled_ids_converges(spark):
    rng = random.Random(11)
    ids = rng.sample(range(10**6), 10_000)
    edges = list(zip(ids, ids[1:]))
    rng.shuffle(edges)
    labels = components(spark, ids, edges)
    assert set(labels.values()) == {min(ids)}


def test_hub_with_many_leaves(spark):
    leaves = 100_000
    vdf = spark.range(leaves + 1).withColumnRenamed("id", "id")
    edf = spark.range(1, leaves + 1).select(F.lit(leaves // 2).cast("bigint").alias("src"), F.col("id").alias("dst"))
    result = gr.connected_components(vdf, edf)
    assert result.select("component").distinct().collect()[0].component == 0
    assert result.count() == leaves + 1


def test_isolated_vertices_and_self_loops(spark):
    labels = components(spark, [5, 6, 7], [(6, 6)])
    assert labels == {5: 5, 6: 6, 7: 7}


def test_round_limit_raises(spark):
    ids = list(range(64))
    edges = list(zip(ids, ids[1:]))
    with pytest.raises(gr.RoundLimitExceeded):
        components(spark, ids, edges, max_rounds=1)


def test_stopped_run_resumes_from_committed_rounds(spark, scratch):
    rng = random.Random(5)
    ids = rng.sample(range(10**6), 2_000)
    edges = list(zip(ids, ids[1:]))
    state = os.path.join(scratch, "state")
    with pytest.raises(gr.RoundLimitExceeded):
        components(spark, ids, edges, state_dir=state, max_rounds=2)
    committed = sorted(n for n in os.listdir(state) if n.startswith("round-") and ".committed." in n)
    assert committed[-1].startswith("round-0002.committed.")
    labels = components(spark, ids, edges, state_dir=state)
    assert set(labels.values()) == {min(ids)}


def test_later_rounds_handle_only_edges_that_are_not_settled(spark, scratch):
    rng = random.Random(8)
    path = rng.sample(range(1, 10**6), 200)
    edges = [*zip(path, path[1:]), *((0, 10**6 + i) for i in range(3_000)), (0, path[0])]
    vertices = {v for edge in edges for v in edge}
    state = os.path.join(scratch, "state")
    assert set(components(spark, vertices, edges, state_dir=state).values()) == {0}
    assert spark.read.parquet(f"{state}/round-0002").count() < 1_000
