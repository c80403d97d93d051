"""Find benchmark passages in documents by winnowing.

Texts are compared as words of ASCII letters, digits and all characters beyond ASCII,
A-Z in lower case.  A document holds a benchmark item's passage if it shares a *window*
of ``WINDOW`` consecutive words with it, or the whole item if that is shorter.

Winnowing picks, from the phrases of ``PHRASE`` words in each window, the one with the
smallest hash as the window's fingerprint.  Equal windows have equal fingerprints, so no
shared window can be missed, and neighbouring windows mostly share theirs.  The benchmark's
fingerprints are marked in a bitmap of fixed size.  Where a document's fingerprint is marked,
the hit is extended over all windows around it that have the fingerprint: their digests are
joined with those of the benchmark.  A full bitmap only means more rows to join.

The join is between tables written before, so Spark knows their sizes, sends a small
benchmark to all tasks and splits frequent passages between tasks otherwise.

Each row of documents keeps its own result, whatever its id.  Null texts and texts without
words hold nothing.  Items without words match nothing; words of an item without an id count
as hit, but the item is not listed.  Repeated items count once.  Other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.common import stored, table
from ledgerlens.llm.word_hashes import hash_words, phrase_hashes

WINDOW = 10
PHRASE = 5
# The bitmap holds 2 ** BITS marks.
BITS = 25
# Spark's bitmap functions work in pieces of this many.
CHUNK_BITS = 1 << 15
SPREAD = np.uint64(0x9E3779B97F4A7C15)

WORD_BYTES = bytes(
    byte + 32 if 65 <= byte <= 90 else byte if 48 <= byte <= 57 or 97 <= byte <= 122 or byte >= 128 else 32
    for byte in range(256)
)

ITEM_WINDOWS = "item_id string, size int, digest binary, slot long"
SUSPECTS = "doc_id long, n_words long, windows array<struct<size: int, digest: binary, starts: array<int>>>"


def window_fingerprints(words: np.ndarray, size: int) -> np.ndarray:
    """The fingerprint of each window of ``size`` words; shorter items are their own one phrase."""
    if size < WINDOW:
        return phrase_hashes(words, size)
    phrases = phrase_hashes(words, PHRASE)
    n = len(words) - WINDOW + 1
    least = phrases[: max(n, 0)].copy()
    for i in range(1, WINDOW - PHRASE + 1):
        np.minimum(least, phrases[i : i + n], out=least)
    return least


def slots(fingerprints: np.ndarray) -> np.ndarray:
    """The place of each fingerprint in the bitmap.

    Smallest hashes crowd at the low end; multiplying spreads them over all places.
    """
    return (fingerprints * SPREAD >> np.uint64(64 - BITS)).astype(np.int64)


def window_digest(data: bytes, start: int, end: int) -> bytes:
    return hashlib.blake2b(b" ".join(data[start:end].split()), digest_size=16).digest()


def _item_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for item_id, text in batch.itertuples(index=False, name=None):
            data = text.encode(errors="surrogatepass").translate(WORD_BYTES)
            starts, ends, words = hash_words(data)
            size = min(len(words), WINDOW)
            if size:
                for i, slot in enumerate(slots(window_fingerprints(words, size)).tolist()):
                    digest = window_digest(data, starts[i], ends[i + size - 1])
                    rows.append((None if pd.isna(item_id) else item_id, size, digest, slot))
        yield pd.DataFrame(rows, columns=["item_id", "size", "digest", "slot"])


def benchmark_windows(items: DataFrame) -> DataFrame:
    """Each distinct window of the benchmark: size, digest, bitmap place and the items that hold it."""
    found = (
        items.where(F.col("text").isNotNull())
        .select(F.col("item_id").cast("string"), "text")
        .mapInPandas(_item_windows, ITEM_WINDOWS)
    )
    return found.groupBy("size", "digest").agg(
        F.min("slot").alias("slot"), F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )


def marked_slots(windows: DataFrame) -> np.ndarray:
    """The bitmap, put together from at most 2 ** BITS / CHUNK_BITS pieces."""
    place = F.col("slot") + 1
    pieces = (
        windows.groupBy(F.bitmap_bucket_number(place).alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("marks"))
        .collect()
    )
    marks = np.zeros((1 << BITS) // 8, np.uint8)
    for piece, bits in pieces:
        begin = (piece - 1) * CHUNK_BITS // 8
        marks[begin : begin + len(bits)] = np.frombuffer(bits, np.uint8)
    return marks


def suspect_windows(text: str, sizes: list[int], marks: np.ndarray) -> tuple[int, list[tuple]]:
    """A text's number of words, and its windows whose fingerprint the benchmark has."""
    data = text.encode(errors="surrogatepass").translate(WORD_BYTES)
    starts, ends, words = hash_words(data)
    found: dict[tuple[int, bytes], list[int]] = {}
    for size in sizes:
        slot = slots(window_fingerprints(words, size))
        for i in np.flatnonzero(marks[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).tolist():
            digest = window_digest(data, starts[i], ends[i + size - 1])
            found.setdefault((size, digest), []).append(i)
    return len(words), [(size, digest, places) for (size, digest), places in found.items()]


def document_suspects(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """doc_id, n_words and the windows that may be the benchmark's, for every document."""
    sizes = sorted(row[0] for row in windows.select("size").distinct().collect())
    marks = docs.sparkSession.sparkContext.broadcast(marked_slots(windows))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [suspect_windows("" if pd.isna(text) else text, sizes, marks.value) for text in batch["text"]]
            yield pd.DataFrame(
                {
                    "doc_id": batch["doc_id"].array,
                    "n_words": [n for n, _ in found],
                    "windows": [
                        [dict(zip(("size", "digest", "starts"), window, strict=True)) for window in held]
                        for _, held in found
                    ],
                }
            )

    given = docs.select(F.col("doc_id").cast("long"), "text")
    return given.mapInPandas(search, SUSPECTS)


def contaminated_words(docs: DataFrame, items: DataFrame) -> DataFrame:
    """One row per document: its words, how many lie in benchmark windows, and the items these are from."""
    windows = stored(benchmark_windows(items), "benchmark_windows")
    suspects = document_suspects(docs, windows).withColumn("row", F.monotonically_increasing_id())
    suspects = stored(suspects, "suspect_windows")
    hits = (
        suspects.select("row", F.explode("windows").alias("window"))
        .select("row", "window.*")
        .join(windows.select("size", "digest", "item_ids"), ["size", "digest"])
    )
    # Where windows overlap, each adds only the words beyond all those that begin before it.
    earlier = Window.partitionBy("row").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    spans = hits.select("row", F.explode("starts").alias("start"), "size").select(
        "row", "start", (F.col("start") + F.col("size")).alias("end")
    )
    reached = F.greatest("start", F.coalesce(F.max("end").over(earlier), F.lit(0)))
    hit_words = (
        spans.withColumn("new", F.greatest(F.col("end") - reached, F.lit(0)))
        .groupBy("row")
        .agg(F.sum("new").alias("n_hit"))
    )
    held = (
        hits.select("row", "item_ids")
        .distinct()
        .groupBy("row")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("item_ids")))).alias("item_ids"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (
        suspects.select("row", "doc_id", "n_words")
        .join(hit_words, "row", "left")
        .join(held, "row", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Search all of ``documents`` for passages of ``benchmark``."""
    found = contaminated_words(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
    )
