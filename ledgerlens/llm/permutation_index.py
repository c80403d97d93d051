"""Approximate nearest neighbours by the few pivots that vectors are nearest to.

A permutation index (Amato and Savino, 2008) represents each vector by the order
in which it finds reference vectors, the pivots, near.  Every pivot has an inverted
file of the vectors that count it among their ``POSTED`` nearest, with the place it
takes there.  A search reads only the files of the query's ``READ`` nearest pivots,
about a twentieth of what files of whole orders would hold.  What it finds there
gives the footrule distance of the two orders, in which a missing pivot counts as
having place ``READ``.  The best share is ranked by exact Euclidean distance.

Vectors are indexed in blocks, and blocks of queries meet blocks of the index, so
memory is bounded by two blocks whatever the number of queries and vectors.  Equal
vectors of a block are posted once, so that many copies neither cost time nor crowd
out other neighbours.  Every vector is indexed; only the pivots come from a sample,
picked by a hash of the ids.  On vectors without much structure in 64 dimensions,
reranking an eighth finds over 95% of the ten nearest.

Vectors that are null, all zero, of another dimension than the pivots, or hold null
or non-finite components take no part.  Equal distances go to the smaller id.  A
vector never answers a query with its own id.  Rows repeated with their id are
separate candidates, and a repeated query id gets one list for all its rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import astuple, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, table

PIVOTS = 256
POSTED = 32
READ = 64
# More are read than needed, since repeated vectors make one pivot only.
PIVOT_SAMPLE = 1_024
BLOCK = 4_096
QUERY_BLOCK = 512
RERANKED_SHARE = 1 / 8
LEAST_RERANKED = 512

FOUND = "query_id long, vec_id long, score double"


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and embedding, as doubles, of the rows that can be compared."""
    rows = vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall(
        "embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    )
    return rows.where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Up to ``count`` different vectors, the first by a hash of their ids."""
    first = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toPandas()
    pivots: dict[tuple, None] = {}
    for vector in first["embedding"]:
        if not pivots or len(vector) == len(next(iter(pivots))):
            pivots[tuple(vector)] = None
    return np.array(list(pivots)[:count], np.float64)


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, count: int) -> np.ndarray:
    """For each vector, a row with its ``count`` nearest pivots, nearest first."""
    distance = (pivots**2).sum(axis=1) - 2 * vectors @ pivots.T
    return np.argsort(distance, axis=1, kind="stable")[:, :count].astype(np.int16)


@dataclass
class Queries:
    """Vectors to search for, with their nearest pivots."""

    ids: np.ndarray
    vectors: np.ndarray
    pivots: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> Queries:
        return cls(ids, vectors, nearest_pivots(vectors, pivots, READ))

    @classmethod
    def read(cls, ids: bytes, vectors: bytes, pivots: bytes) -> Queries:
        ids = np.frombuffer(ids, np.int64)
        return cls(
            ids,
            np.frombuffer(vectors, np.float64).reshape(len(ids), -1),
            np.frombuffer(pivots, np.int16).reshape(len(ids), -1),
        )


@dataclass
class Block:
    """Ascending ids, the different vectors they have, and one inverted file per pivot.

    ``vector_of`` gives the vector of each id.  The file of pivot ``p`` is the part of
    ``members`` and ``places`` from ``starts[p]`` to ``starts[p + 1]``.
    """

    ids: np.ndarray
    vector_of: np.ndarray
    vectors: np.ndarray
    starts: np.ndarray
    members: np.ndarray
    places: np.ndarray

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, pivots: np.ndarray) -> Block:
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Adding zero makes vectors equal that differ only in the sign of a zero.
        vector_of, _ = pd.factorize(np.array([v.tobytes() for v in vectors + 0.0], object))
        vectors = vectors[np.unique(vector_of, return_index=True)[1]]
        posted = nearest_pivots(vectors, pivots, POSTED)
        files = np.argsort(posted, axis=None, kind="stable")
        members, places = np.divmod(files, posted.shape[1])
        starts = np.searchsorted(posted.ravel()[files], np.arange(len(pivots) + 1))
        return cls(
            ids,
            vector_of.astype(np.int32),
            vectors,
            starts,
            members.astype(np.int32),
            places.astype(np.int16),
        )

    @classmethod
    def read(cls, *parts: bytes) -> Block:
        types = (np.int64, np.int32, np.float64, np.int64, np.int32, np.int16)
        block = cls(*map(np.frombuffer, parts, types))
        block.vectors = block.vectors.reshape(block.vector_of.max() + 1, -1)
        return block

    def candidates(self, pivots: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` vectors whose order of pivots is most like the query's."""
        starts = self.starts[pivots]
        lengths = self.starts[pivots + 1] - starts
        shift = starts - (np.cumsum(lengths) - lengths)
        entries = np.arange(lengths.sum()) + np.repeat(shift, lengths)
        own = np.repeat(np.arange(len(pivots)), lengths)
        # Half of what a shared pivot takes off the footrule distance of orders that share none.
        nearness = READ - np.maximum(self.places[entries], own)
        total = np.bincount(self.members[entries], nearness, minlength=len(self.vectors))
        return np.argsort(-total, kind="stable")[:count]

    def search(self, queries: Queries, k: int) -> Iterator[pd.DataFrame]:
        """Each query's ``k`` nearest vectors of this block."""
        reranked = max(LEAST_RERANKED, int(len(self.ids) * RERANKED_SHARE))
        for query_id, query, pivots in zip(queries.ids, queries.vectors, queries.pivots, strict=True):
            near = self.candidates(pivots, reranked)
            distance = np.full(len(self.vectors), np.nan)
            distance[near] = np.sqrt(((self.vectors[near] - query) ** 2).sum(axis=1))
            distance = distance[self.vector_of]
            rows = np.flatnonzero(~np.isnan(distance) & (self.ids != query_id))
            best = rows[np.argsort(distance[rows], kind="stable")[:k]]
            yield pd.DataFrame({"query_id": query_id, "vec_id": self.ids[best], "score": distance[best]})


def build_blocks(
    vectors: DataFrame, pivots: np.ndarray, kind: type[Block] | type[Queries], size: int
) -> DataFrame:
    """Rows of ``kind``, each made of up to ``size`` vectors."""

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        matrix = np.array(rows["embedding"].tolist(), np.float64)
        built = kind.build(rows["vec_id"].to_numpy(np.int64), matrix, pivots)
        return pd.DataFrame([[part.tobytes() for part in astuple(built)]])

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting = None
        for batch in batches:
            waiting = batch if waiting is None else pd.concat([waiting, batch])
            while len(waiting) >= size:
                yield block(waiting[:size])
                waiting = waiting[size:]
        if waiting is not None and len(waiting):
            yield block(waiting)

    same_dimension = F.size("embedding") == (pivots.shape[1] if len(pivots) else 0)
    columns = ", ".join(f"{kind.__name__}_{field} binary" for field in kind.__annotations__)
    return vectors.where(same_dimension).mapInPandas(build, columns)


def nearest(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Each query's ``k`` nearest vectors: query_id, rank from 1, vec_id and score."""
    vectors = usable(vectors)
    pivots = choose_pivots(vectors)
    index = stored(build_blocks(vectors, pivots, Block, BLOCK), "permutation_index")
    asked = stored(build_blocks(usable(queries), pivots, Queries, QUERY_BLOCK), "queries")
    parts = len(index.columns)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False, name=None):
                yield pd.concat(Block.read(*row[:parts]).search(Queries.read(*row[parts:]), k))

    found = index.crossJoin(asked).mapInPandas(search, FOUND)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (
        found.withColumn("rank", rank)
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth id."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
