"""Pack tokenised documents into as few sequences of a fixed length as possible.

A document is its token ids and an end token.  Only documents longer than a
sequence are cut.  ``sequence_plan`` decides from the number of pieces of each
length, at most one count per token of a sequence, how lengths share sequences;
each piece then finds its place from its length and its rank among the pieces of
that length.  Neither the pieces nor their ids pass through the driver.

Null and empty texts become a piece with the end token alone.  Repeated document
ids are packed as separate documents.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructField, StructType
from tokenizers import Tokenizer

from ledgerlens.llm.common import stored, table, tokenizer_dir
from ledgerlens.llm.sequence_plan import plan_sequences

TOKENIZER_FILE = "word_bpe_49k.json"
END_TOKEN = 1
SEQUENCE_TOKENS = 4096
# Bytes of a token id in the packed ids.
ID_BYTES = 4

MAX_CACHED_WORDS = 500_000
# New words are learnt from so much text together.
CHARS_AT_ONCE = 500_000
MARKS = b"!\"#$%&()*+,-./:;<=>?@[]^_`{|}~"
WORDS_AT_ONCE = 1_000

# Pieces of one length are ranked in so many parts, so that a very common length
# doesn't gather in one task.
RANK_PARTS = 32

PLACE = StructType([StructField("sequence_id", LongType()), StructField("offset", LongType())])


@dataclass
class WordEncoder:
    """Encodes texts word by word, and remembers words.

    It is for tokenizers that drop white space, ignore case and part letters from
    punctuation marks, so that a word of letters is encoded by itself wherever it
    stands.
    """

    tokenizer: Tokenizer
    words: dict[bytes, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self.tokenizer.encode_special_tokens = True
        suffix = self.tokenizer.model.end_of_word_suffix
        vocabulary = self.tokenizer.get_vocab()
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self.ends_word[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
        self.words[b""] = b""

    def ids(self, text: bytes) -> bytes:
        found = self.tokenizer.encode_batch_fast([text.decode()], add_special_tokens=False)[0].ids
        return np.array(found, "<u4").tobytes()

    def learn_letters(self, words: list[bytes]) -> None:
        """Encode words of letters together; their last tokens show where each ends."""
        for i in range(0, len(words), WORDS_AT_ONCE):
            some = words[i : i + WORDS_AT_ONCE]
            packed = self.ids(b" ".join(some))
            ends = np.flatnonzero(self.ends_word[np.frombuffer(packed, "<u4")]) + 1
            if len(ends) == len(some):
                at = 0
                for word, end in zip(some, (ends * ID_BYTES).tolist(), strict=True):
                    self.words[word] = packed[at:end]
                    at = end
            else:
                self.words.update((word, self.ids(word)) for word in some)

    def learn(self, words: set[bytes]) -> None:
        parts = {}
        for word in words:
            core = word.rstrip(MARKS)
            # In lower case, a letter can become a letter and a mark.
            if core.isalpha() or core.decode().isalpha() and core.decode().lower().isalpha():
                parts[word] = core.lower(), word[len(core) :]
        self.learn_letters(sorted({core for core, _ in parts.values()}.difference(self.words)))
        for word in words:
            core, marks = parts.get(word, (b"", word))
            if marks and marks not in self.words:
                self.words[marks] = self.ids(marks)
            if core:
                self.words[word] = self.words[core] + self.words[marks]

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text."""
        waiting, size = [], 0
        for text in texts:
            waiting.append(text.encode().split())
            size += len(text)
            if size >= CHARS_AT_ONCE:
                yield from self._encode_words(waiting)
                waiting, size = [], 0
        yield from self._encode_words(waiting)

    def _encode_words(self, texts: list[list[bytes]]) -> Iterator[bytes]:
        missing = set().union(*texts).difference(self.words)
        if len(self.words) + len(missing) > MAX_CACHED_WORDS:
            self.words.clear()
            self.words[b""] = b""
            missing = set().union(*texts)
        self.learn(missing)
        for words in texts:
            yield b"".join(map(self.words.__getitem__, words))


def token_ids(spark: SparkSession, path: str, text: str = "text") -> Column:
    """Token ids of the text column as little-endian unsigned 32-bit integers, end token included.

    ``path`` is a tokenizer file that drops white space, readable by the driver.
    """
    with open(path, encoding="utf-8") as source:
        definition = source.read()
    # Workers keep a broadcast value between tasks, and with it the words they know.
    shared = spark.sparkContext.broadcast({"definition": definition})
    end = np.array([END_TOKEN], "<u4").tobytes()

    @pandas_udf(BinaryType())
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        kept = shared.value
        if "encoder" not in kept:
            # There is a worker for every core; more threads in each only cost memory.
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            kept["encoder"] = WordEncoder(Tokenizer.from_str(kept["definition"]))
        for batch in texts:
            ids = kept["encoder"].encode([t or "" for t in batch])
            yield pd.Series([found + end for found in ids], dtype=object)

    return encoded(text)


def cut(docs: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of at most ``most`` tokens: doc_id, piece, start, length and their packed ids."""
    tokens = (F.length("ids") / ID_BYTES).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.col("tokens") - 1, F.lit(most).cast("long"))
    pieces = docs.select("doc_id", "ids", tokens.alias("tokens")).select(
        "doc_id", "ids", "tokens", F.posexplode(starts).alias("piece", "start")
    )
    at = (F.col("start") * ID_BYTES + 1).cast("int")
    return pieces.select(
        "doc_id",
        "piece",
        "start",
        F.least(F.col("tokens") - F.col("start"), F.lit(most)).alias("length"),
        F.substring("ids", at, F.lit(most * ID_BYTES)).alias("ids"),
    )


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank``, from 0, among the pieces of equal length."""
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS))
    parts = pieces.withColumn("part", part)
    sizes = parts.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(
        "length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    return (
        parts.withColumn("within", F.row_number().over(within) - 1)
        .join(before, ["length", "part"])
        .withColumn("rank", F.col("before") + F.col("within"))
        .drop("part", "within", "before")
    )


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows of doc_id, piece and length (1 to ``capacity``).

    ``pieces`` is read several times and should be a stored table.  Pieces that
    fill a sequence need no partner and get negative sequence ids.
    """
    spark = pieces.sparkSession
    whole = pieces.where(F.col("length") == capacity).select(
        "*",
        (-1 - F.monotonically_increasing_id()).alias("sequence_id"),
        F.lit(0).cast("long").alias("offset"),
    )
    partial = pieces.where(F.col("length") < capacity)
    counts = {row["length"]: row["count"] for row in partial.groupBy("length").count().collect()}
    plan = sorted(plan_sequences(counts, capacity), key=lambda p: (p.length, p.first))
    columns = ("length", "first", "sequence", "offset")
    places = spark.sparkContext.broadcast(
        {c: np.array([getattr(p, c) for p in plan], np.int64) for c in columns}
    )

    @pandas_udf(PLACE)
    def place(lengths: pd.Series, ranks: pd.Series) -> pd.DataFrame:
        known = places.value
        # Lengths are below 2 ** 20, ranks below 2 ** 43.
        key = (lengths.to_numpy(np.int64) << 43) | ranks.to_numpy(np.int64)
        at = np.searchsorted((known["length"] << 43) | known["first"], key, side="right") - 1
        sequence = known["sequence"][at] + ranks.to_numpy(np.int64) - known["first"][at]
        return pd.DataFrame({"sequence_id": sequence, "offset": known["offset"][at]})

    placed = (
        _ranked(partial)
        .withColumn("place", place("length", "rank"))
        .select(*pieces.columns, "place.sequence_id", "place.offset")
    )
    return placed.unionByName(whole)


def pack_documents(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Tokenise, cut and pack ``docs``; one row per piece, with its packed ids."""
    ids = token_ids(docs.sparkSession, f"{tokenizers or tokenizer_dir()}/{TOKENIZER_FILE}")
    return pack(stored(cut(docs.select("doc_id", ids.alias("ids"))), "token_pieces"))


def packed_sequences(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Pack all of ``documents``; the ids of each piece as a checksum."""
    ids = token_ids(spark, f"{tokenizers or tokenizer_dir()}/{TOKENIZER_FILE}")
    docs = table(spark, folder, "documents").select("doc_id", ids.alias("ids"))
    digests = cut(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack(stored(digests, "token_pieces"))
