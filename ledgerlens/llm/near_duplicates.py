"""Near-duplicate documents: MinHash with tensored banding, confirmed on whole texts.

A document is the set of its shingles (runs of words).  Two documents are linked
if their sets overlap enough, and linked documents form groups.

Plain MinHash banding needs fresh hashes for every one of its many tables.  Here
two small collections of hashes are computed, and every pair made of one from each
is the key of a table, so m + n small hashes make m * n tables (Christiani, 2019).
The collections are sized so that a pair at the threshold misses all tables with a
probability of at most ``MISS``.

Candidates are confirmed without comparing all members of a table entry:

1. Documents with equal sets are one class; one of them stands for all.
2. Every class in an entry is compared with the entry's first class.
3. What is then still not connected to the first class is compared with the rest
   of the entry.

Texts are only fetched and compared if an odd sketch (Mitzenmacher, Pagh and Pham,
2014) allows a link.  Its bits hold the parity of the shingles hashed to each, so two
sketches differ in no more bits than the sets differ in shingles: a pair that it
rules out is certainly not linked.  That keeps thousands of texts made from one
template, alike but not alike enough, from being compared with each other.

No link that the tables show is lost.  Entries are joined, never collected, so
Spark can split those of a very common text.

A text with fewer words than a shingle is one shingle; null texts and texts
without words are linked with nothing.  Repeated rows of one id count as one
document, with the text that sorts first; rows without an id are left out.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from ledgerlens.llm.common import stored, table
from ledgerlens.operators.graph import component_edges

MISS = 5e-5
# Minhashes that make one small hash of either collection.
ROWS = (2, 3)
MAX_CACHED_WORDS = 500_000
SKETCH_BITS = 1_024

SIGNATURE = StructType(
    [
        StructField("n_shingles", LongType()),
        StructField("set_id", BinaryType()),
        StructField("left", ArrayType(LongType())),
        StructField("right", ArrayType(LongType())),
        StructField("sketch", ArrayType(LongType())),
    ]
)
OVERLAP = StructType([StructField("shared", LongType()), StructField("total", LongType())])


@dataclass(frozen=True)
class Resemblance:
    """Words in a shingle, and the percentage of shared shingles that links two documents."""

    words: int = 5
    percent: int = 80

    def collection_sizes(self) -> list[int]:
        """Small hashes in either collection, so that a pair at the threshold hardly misses both."""
        return [
            math.ceil(math.log(MISS) / math.log(1 - (self.percent / 100) ** rows)) for rows in ROWS
        ]


def words_of(text: str | None) -> list[bytes]:
    """Runs without ASCII white space, with A to Z in lower case."""
    return (text or "").encode().lower().split()


def odd_sketch(hashes: np.ndarray) -> np.ndarray:
    """The parity of the number of hashes that fall on each of ``SKETCH_BITS`` bits."""
    counts = np.bincount((hashes % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS)
    return np.packbits((counts & 1).astype(bool)).view(np.int64)


def shingles(words: list[bytes], width: int) -> set[tuple[bytes, ...]]:
    if len(words) <= width:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(width)), strict=False))


class Signer:
    """Computes signatures; remembers the hashes of words."""

    def __init__(self, width: int, sizes: list[int]):
        self.width, self.sizes = width, sizes
        self.words: dict[bytes, int] = {}
        random = np.random.default_rng(20_240_229)
        count = sum(n * rows for n, rows in zip(sizes, ROWS, strict=True))
        self.mask = random.integers(0, 1 << 64, count, np.uint64)[:, None]
        self.factor = random.integers(0, 1 << 64, count, np.uint64)[:, None] | np.uint64(1)

    def word(self, word: bytes) -> int:
        if len(self.words) >= MAX_CACHED_WORDS:
            self.words.clear()
        found = int.from_bytes(blake2b(word, digest_size=8).digest(), "little")
        self.words[word] = found
        return found

    def shingle_hashes(self, words: list[bytes]) -> np.ndarray:
        """The distinct shingles as sorted 64-bit hashes."""
        known = self.words.get
        hashes = np.array([known(w) or self.word(w) for w in words], np.uint64)
        width = min(self.width, len(words))
        n = len(words) - width + 1
        mixed = np.full(n, width, np.uint64)
        for i in range(width):
            mixed = (mixed ^ hashes[i : i + n]) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        return np.unique(mixed)

    def minhashes(self, hashes: np.ndarray) -> np.ndarray:
        lowest = np.full(len(self.mask), np.iinfo(np.uint64).max, np.uint64)
        for i in range(0, len(hashes), 4_096):
            part = ((hashes[i : i + 4_096] ^ self.mask) * self.factor).min(axis=1)
            np.minimum(lowest, part, out=lowest)
        return lowest

    def sign(self, text: str | None) -> tuple:
        words = words_of(text)
        if not words:
            return 0, None, [], [], []
        hashes = self.shingle_hashes(words)
        lowest = self.minhashes(hashes)
        small, at = [], 0
        for side, (n, rows) in enumerate(zip(self.sizes, ROWS, strict=True)):
            together = np.arange(n, dtype=np.uint64) * np.uint64(2) + np.uint64(side)
            for row in lowest[at : at + n * rows].reshape(rows, n):
                together = (together ^ row) * np.uint64(0xC2B2AE3D27D4EB4F)
                together ^= together >> np.uint64(31)
            small.append(together.view(np.int64))
            at += n * rows
        set_id = blake2b(hashes.tobytes(), digest_size=16).digest()
        return len(hashes), set_id, *small, odd_sketch(hashes)


def signatures(docs: DataFrame, alike: Resemblance) -> DataFrame:
    """doc_id, the size and a digest of each document's set, both hash collections and the sketch."""
    # Workers keep a broadcast value between tasks, and with it the words they know.
    shared = docs.sparkSession.sparkContext.broadcast({})
    width, sizes = alike.words, alike.collection_sizes()

    @pandas_udf(SIGNATURE)
    def sign(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        signer = shared.value.setdefault("signer", Signer(width, sizes))
        for batch in texts:
            yield pd.DataFrame([signer.sign(t) for t in batch], columns=SIGNATURE.names)

    return docs.select("doc_id", sign("text").alias("s")).select("doc_id", "s.*")


def overlap(width: int) -> Callable[..., Column]:
    """A function of two text columns: shared and total shingles of the two whole texts."""

    @pandas_udf(OVERLAP)
    def count(pairs: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        known_text, known = None, set()
        for left, right in pairs:
            rows = []
            for a, b in zip(left, right, strict=True):
                # Pairs arrive in the order of their right document.
                if b != known_text:
                    known_text, known = b, shingles(words_of(b), width)
                own = shingles(words_of(a), width)
                both = len(own & known)
                rows.append((both, len(own) + len(known) - both))
            yield pd.DataFrame(rows, columns=OVERLAP.names)

    return count


def may_be_linked(a: str, b: str, alike: Resemblance) -> Column:
    """False if the sketches of the structs ``a`` and ``b`` prove that their sets differ too much."""
    differ = [
        F.bit_count(F.col(f"{a}.sketch")[i].bitwiseXOR(F.col(f"{b}.sketch")[i]))
        for i in range(SKETCH_BITS // 64)
    ]
    shingles_of_both = F.col(f"{a}.n_shingles") + F.col(f"{b}.n_shingles")
    return sum(differ[1:], differ[0]) * (100 + alike.percent) <= shingles_of_both * (
        100 - alike.percent
    )


def confirmed_links(pairs: DataFrame, docs: DataFrame, alike: Resemblance) -> DataFrame:
    """The pairs of document ids ``src`` and ``dst`` whose whole texts are alike enough."""
    left = docs.select(F.col("doc_id").alias("dst"), F.col("text").alias("dst_text"))
    right = docs.select(F.col("doc_id").alias("src"), F.col("text").alias("src_text"))
    counted = pairs.join(left, "dst").join(right, "src").select(
        "src", "dst", overlap(alike.words)("dst_text", "src_text").alias("o")
    )
    return counted.where(F.col("o.shared") * 100 >= F.col("o.total") * alike.percent).select(
        "src", "dst"
    )


def table_entries(classes: DataFrame) -> DataFrame:
    """Each class under its keys, with the entry's first class; entries of one class are left out."""
    keys = F.flatten(
        F.transform("left", lambda x: F.transform("right", lambda y: F.xxhash64(x, y)))
    )
    keyed = classes.select(F.explode(keys).alias("key"), "id")
    shared = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
    shared = shared.where(F.col("first") < F.col("last")).select("key", "first")
    return keyed.join(stored(shared, "shared_entries"), "key")


def first_pairs(entries: DataFrame, sketches: DataFrame, alike: Resemblance) -> DataFrame:
    """Every class with the first classes of its entries, where a link is possible."""
    pairs = entries.where(F.col("id") != F.col("first")).select("id", "first").distinct()
    first = sketches.select(F.col("id").alias("first"), F.col("s").alias("first_s"))
    possible = pairs.join(sketches, "id").join(first, "first")
    return possible.where(may_be_linked("s", "first_s", alike)).select(
        F.col("first").alias("src"), F.col("id").alias("dst")
    )


def remaining_pairs(
    entries: DataFrame, sketches: DataFrame, groups: DataFrame, alike: Resemblance
) -> DataFrame:
    """Pairs of one entry, without its first class, that are not connected but may be linked."""
    group = groups.select(F.col("hi").alias("id"), F.col("lo").alias("group"))
    first_group = group.select(F.col("id").alias("first"), F.col("group").alias("first_group"))
    members = (
        entries.where(F.col("id") != F.col("first"))
        .join(group, "id", "left")
        .join(first_group, "first", "left")
        .select(
            "key",
            "id",
            F.coalesce("group", "id").alias("group"),
            F.coalesce("first_group", "first").alias("first_group"),
        )
    )
    members = stored(members, "entry_members")
    # Of two unconnected members, at least one is not connected to the first class.
    apart = members.where(F.col("group") != F.col("first_group"))
    others = members.join(apart.select("key").distinct(), "key", "left_semi").join(sketches, "id")
    others = others.select(
        "key", F.col("id").alias("other"), F.col("group").alias("other_group"), F.col("s").alias("other_s")
    )
    met = apart.join(sketches, "id").join(others, "key").where(
        (F.col("group") != F.col("other_group")) & may_be_linked("s", "other_s", alike)
    )
    return met.select(
        F.least("id", "other").alias("src"), F.greatest("id", "other").alias("dst")
    ).distinct()


def has_own_ids(docs: DataFrame) -> bool:
    """Whether every row has an id that no other row has."""
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    return rows == ids


def one_text_each(docs: DataFrame) -> DataFrame:
    """doc_id and text; of the texts that share an id, the one that sorts first."""
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    if has_own_ids(docs):
        return docs
    return stored(docs.groupBy("doc_id").agg(F.min("text").alias("text")), "single_texts")


def group_documents(docs: DataFrame, alike: Resemblance = Resemblance()) -> DataFrame:
    """doc_id, n_shingles, component_id (the group's smallest id) and kept (whether it is the own one)."""
    docs = one_text_each(docs)
    signed = stored(signatures(docs, alike), "signatures")
    classes = stored(
        signed.where(F.col("n_shingles") > 0)
        .groupBy("set_id")
        .agg(F.min(F.struct("doc_id", "left", "right", "n_shingles", "sketch")).alias("c"))
        .select(
            "set_id",
            F.col("c.doc_id").alias("id"),
            "c.left",
            "c.right",
            F.struct("c.n_shingles", "c.sketch").alias("s"),
        ),
        "shingle_classes",
    )
    entries = stored(table_entries(classes), "table_entries")
    sketches = classes.select("id", "s")
    pairs = stored(first_pairs(entries, sketches, alike), "first_pairs")
    groups = component_edges(confirmed_links(pairs, docs, alike))
    rest = stored(remaining_pairs(entries, sketches, groups, alike), "remaining_pairs")
    if not rest.isEmpty():
        known = groups.select(F.col("lo").alias("src"), F.col("hi").alias("dst"))
        groups = component_edges(known.unionByName(confirmed_links(rest, docs, alike)))
    labelled = classes.join(groups.withColumnRenamed("hi", "id"), "id", "left").select(
        "set_id", F.coalesce("lo", "id").alias("component_id")
    )
    grouped = signed.select("doc_id", "n_shingles", "set_id").join(
        stored(labelled, "class_groups"), "set_id", "left"
    )
    component = F.coalesce("component_id", "doc_id")
    return grouped.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id") == F.col("component_id")
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group all of ``documents`` whose sets of three-word shingles overlap by 85% or more."""
    return group_documents(table(spark, folder, "documents"), Resemblance(words=3, percent=85))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The first document of every group of near duplicates, and all others without a group.

    If ids are missing or repeated, rows are numbered instead, so that only near
    duplicates are left out.
    """
    if has_own_ids(docs):
        kept = stored(group_documents(docs).where("kept").select("doc_id"), "kept_documents")
        return docs.join(kept, "doc_id").select(*docs.columns)
    number = F.monotonically_increasing_id().alias("doc_id")
    rows = stored(docs.select(number, F.struct(*docs.columns).alias("row")), "numbered_documents")
    groups = group_documents(rows.select("doc_id", F.col("row.text").alias("text")))
    kept = stored(groups.where("kept").select("doc_id"), "kept_documents")
    return rows.join(kept, "doc_id").select("row.*")
