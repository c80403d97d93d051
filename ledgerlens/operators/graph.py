"""Connected components of an undirected graph, as iterated DataFrame plans.

The method alternates the large-star and small-star operations of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Edges are
kept oriented as (hi, lo) with hi > lo.

* Large-star, at every vertex u: link each larger neighbour to m(u), the
  lowest of u and its neighbours.
* Small-star, at every vertex u: link u and its smaller neighbours to the
  lowest of them.

Every step is a ``groupBy`` (partial aggregation, so a hub vertex costs one row
per map partition) plus an equi-join against one row per vertex.  These rows have a
shuffle of their own, so adaptive execution can split a hub's edges between tasks.
No vertex's neighbours are ever collected into one row.

After every round the vertices that hang on one lower neighbour and on nothing else are
set aside with that neighbour.  The others stay linked without them, so later rounds only
handle the edges that are not settled yet: mostly a small part, even of a giant component.
Both star operations leave a star forest unchanged, and there every vertex but the lowest
is such a leaf, so the iteration stops when no edges are left.  In the end, each vertex set
aside takes over the component of its neighbour.

Each round's edges are written as a Parquet table under a state folder with a commit
marker; a run given the same folder resumes after its last committed round, and lineage
never grows beyond one round.  Reaching the round limit raises instead of returning
partial labels.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.joins import in_own_shuffle
from ledgerlens.session import shared_dir
from ledgerlens.sources.rounds import RoundStore

DEFAULT_MAX_ROUNDS = 100


class RoundLimitExceeded(RuntimeError):
    """The components did not converge within the allowed number of rounds."""


def orient(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct undirected edges as (hi, lo), self-loops and nulls dropped."""
    a, b = F.col(src), F.col(dst)
    return (
        edges.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
        .distinct()
    )


def lowest_neighbours(edges: DataFrame, vertex: str) -> DataFrame:
    """The lowest smaller neighbour ``m`` of every vertex that has one."""
    lowest = edges.groupBy(F.col("hi").alias(vertex)).agg(F.min("lo").alias("m"))
    return in_own_shuffle(lowest, vertex)


def large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each vertex to that vertex's minimum."""
    linked = edges.join(lowest_neighbours(edges, "lo"), "lo", "left")
    return linked.select("hi", F.coalesce("m", "lo").alias("lo")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the lowest of them."""
    linked = edges.join(lowest_neighbours(edges, "hi"), "hi")
    # The lowest neighbour's own edge stays and links the vertex itself.
    vertex = F.when(F.col("lo") == F.col("m"), F.col("hi")).otherwise(F.col("lo"))
    return linked.select(vertex.alias("hi"), F.col("m").alias("lo")).distinct()


def mark_leaves(edges: DataFrame) -> DataFrame:
    """The edges, with ``leaf`` true where the higher vertex has no other edge."""
    as_child = edges.select("hi", F.lit(1).alias("n"))
    as_parent = edges.select(F.col("lo").alias("hi"), F.lit(1).alias("n"))
    # Partial sums keep a hub to one row per map partition.
    degrees = as_child.unionByName(as_parent).groupBy("hi").agg(F.sum("n").alias("n"))
    linked = in_own_shuffle(degrees.where(F.col("n") > 1), "hi")
    return edges.join(linked, "hi", "left").select("hi", "lo", F.col("n").isNull().alias("leaf"))


def follow(leaves: list[DataFrame]) -> DataFrame:
    """Lead the vertices set aside in each round to where those of later rounds went."""
    found = leaves[0]
    for later in leaves[1:]:
        known = in_own_shuffle(later.select(F.col("hi").alias("lo"), F.col("lo").alias("next")), "lo")
        led = found.join(known, "lo", "left").select("hi", F.coalesce("next", "lo").alias("lo"))
        found = led.unionByName(later)
    return found


def component_edges(
    edges: DataFrame,
    state_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    src: str = "src",
    dst: str = "dst",
    oriented: bool = False,
) -> DataFrame:
    """Star-forest edges (hi = vertex, lo = its component's lowest vertex).

    Vertices without edges do not appear.  ``oriented`` promises that the
    edges are already distinct with src < dst, which saves one shuffle.
    ``state_dir`` holds the committed rounds; given the folder of a stopped
    run, the iteration resumes there.
    """
    spark = edges.sparkSession
    folder = state_dir or f"{shared_dir(spark)}/ledgerlens/components-{uuid.uuid4().hex}"
    store, linked = RoundStore(spark, folder), RoundStore(spark, f"{folder}/linked")
    last = store.last_committed()
    if last is None:
        start = (
            edges.select(F.col(dst).alias("hi"), F.col(src).alias("lo"))
            if oriented
            else orient(edges, src, dst)
        )
        last = 0, {"round": 0}
        store.commit(0, start.withColumn("leaf", F.lit(False)), last[1])
    k = last[0]

    def part(i: int, leaf: bool) -> DataFrame:
        return store.read_committed(i, store.info(i)).where(F.col("leaf") == leaf).select("hi", "lo")

    while not (current := part(k, leaf=False)).isEmpty():
        if k >= max_rounds:
            raise RoundLimitExceeded(
                f"connected components did not converge in {max_rounds} rounds (state: {folder})"
            )
        k += 1
        stars = linked.step(k, lambda: small_star(large_star(current)))
        store.commit(k, mark_leaves(stars), {"round": k})
    leaves = [part(i, leaf=True) for i in range(1, k + 1)]
    if len(leaves) < 2:
        return leaves[0] if leaves else current
    # The first round sets most vertices aside; the rest is put together before they join it.
    rest = RoundStore(spark, f"{folder}/rest").step(0, lambda: follow(leaves[1:]))
    return follow([leaves[0], rest])


def edges_between(edges: DataFrame, ids: DataFrame) -> DataFrame:
    """The edges (src, dst) whose ends are both among the distinct vertices ``v`` of ``ids``."""
    usable = edges.select("src", "dst")
    for end in usable.columns:
        known = in_own_shuffle(ids.select(F.col("v").cast("bigint").alias(end)), end)
        usable = usable.join(known, end, "left_semi")
    return usable


def connected_components(
    vertices: DataFrame,
    edges: DataFrame,
    state_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
    id_col: str = "id",
) -> DataFrame:
    """Label each vertex with the lowest vertex id of its component.

    Edges with an endpoint that is not a vertex are ignored; vertices without
    usable edges are their own component.  Returns (id, component).
    """
    ids = vertices.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("v")).distinct()
    usable = edges_between(edges, ids)
    stars = component_edges(usable, state_dir=state_dir, max_rounds=max_rounds)
    return label_vertices(ids, stars)


def label_vertices(ids: DataFrame, stars: DataFrame) -> DataFrame:
    """Join vertex ids (column ``v``) to star-forest edges: (id, component)."""
    return ids.join(stars.withColumnRenamed("hi", "v"), "v", "left").select(
        F.col("v").alias("id"), F.coalesce("lo", "v").alias("component")
    )
