"""Byte-level BPE: whole texts to token ids and back, in time linear in the text.

A text is cut by the tokenizer's split pattern, and every piece is encoded by
itself.  Instead of merging pairs in rank order, the encoder walks through a
piece: it takes the longest token that starts at the current byte and checks
that the token before it and this one are compatible, that is, that merging
their joined bytes gives back just these two.  If not, it tries shorter tokens
and, when none is left, goes back one token.  Tokens that are pairwise compatible
are exactly the result of the merges.  An Aho-Corasick automaton finds the tokens
at every byte; it works on text, so each byte stands for the character with its
number.

Compatibility and whole pieces are remembered in a cache that lives as long as
the Python worker and is emptied when it has grown too large.

A null text has null ids; an empty one has none.
"""

from __future__ import annotations

import base64
import hashlib
from array import array
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, BinaryType, IntegerType

from ledgerlens.llm.common import table, tokenizer_dir

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
MAX_CACHED = 500_000
# Longer pieces are too rare to remember.
MAX_CACHED_PIECE = 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their rank, which is also the token's id."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in pairs}


@dataclass
class BytePairEncoder:
    """Encodes pieces by the ranks of a vocabulary that holds every single byte."""

    ranks: dict[bytes, int]
    # Tokens that merges can produce; vocabularies list some that they can't.
    reachable: list[bytes] | None = None
    compatible: dict[tuple[bytes, bytes], bool] = field(default_factory=dict)
    pieces: dict[str, bytes] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.reachable is None:
            self.reachable = [token for token in self.ranks if self.merge(token) == [token]]
        self.automaton = ahocorasick.Automaton()
        for token in self.reachable:
            self.automaton.add_word(token.decode("latin-1"), len(token))
        self.automaton.make_automaton()

    def merge(self, piece: bytes) -> list[bytes]:
        """The plain method: join the adjacent pair of lowest rank until none is a token."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b) for a, b in zip(parts, parts[1:], strict=False)]
            lowest = min((rank for rank in pairs if rank is not None), default=None)
            if lowest is None:
                break
            i = pairs.index(lowest)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def fit_together(self, left: bytes, right: bytes) -> bool:
        """Whether the joined bytes of two tokens are encoded as these two."""
        if len(self.compatible) >= MAX_CACHED:
            self.compatible.clear()
        together = self.merge(left + right) == [left, right]
        self.compatible[left, right] = together
        return together

    def tokens(self, piece: bytes) -> list[bytes]:
        """The tokens of a piece."""
        if piece in self.ranks:
            return [piece]
        # Lengths of the tokens that start at each byte, shortest first.
        starting: list[list[int]] = [[] for _ in piece]
        for end, length in self.automaton.iter(piece.decode("latin-1")):
            starting[end + 1 - length].append(length)
        found: list[bytes] = []
        at, end_of_piece, known = 0, len(piece), self.compatible
        while at < end_of_piece:
            # Each length is tried once at each byte: where a token fails, no
            # later way back to this byte makes it succeed.
            lengths = starting[at]
            while lengths:
                end = at + lengths.pop()
                # A byte with no length left to try is a dead end.
                if end != end_of_piece and not starting[end]:
                    continue
                token = piece[at:end]
                if found:
                    fits = known.get((found[-1], token))
                    if fits is None:
                        fits = self.fit_together(found[-1], token)
                    if not fits:
                        continue
                found.append(token)
                at = end
                break
            else:
                at -= len(found.pop())
        return found

    def piece_ids(self, piece: str) -> bytes:
        """The ids of a piece of text as packed 32-bit integers (the machine's byte order)."""
        ids = array("i", map(self.ranks.__getitem__, self.tokens(piece.encode()))).tobytes()
        if len(piece) <= MAX_CACHED_PIECE:
            if len(self.pieces) >= MAX_CACHED:
                self.pieces.clear()
            self.pieces[piece] = ids
        return ids

    def encode(self, text: str, pattern: regex.Pattern) -> np.ndarray:
        """The token ids of a text, each match of ``pattern`` encoded by itself."""
        known = self.pieces.get
        return np.frombuffer(
            b"".join([known(p) or self.piece_ids(p) for p in pattern.findall(text)]), np.int32
        )


def share_encoder(spark: SparkSession, path: str) -> Callable[[], BytePairEncoder]:
    """A function for tasks that returns their worker's encoder, built once per worker."""
    encoder = BytePairEncoder(read_ranks(path))
    # Workers keep a broadcast value between tasks, and with it their encoder.
    shared = spark.sparkContext.broadcast({"vocabulary": (encoder.ranks, encoder.reachable)})

    def of_worker() -> BytePairEncoder:
        kept = shared.value
        if "encoder" not in kept:
            kept["encoder"] = BytePairEncoder(*kept["vocabulary"])
        return kept["encoder"]

    return of_worker


def encode(
    spark: SparkSession, path: str, text: str = "text", pattern: str = SPLIT_PATTERN
) -> Column:
    """The token ids (array of int) of the text column, by the rank file at ``path``."""
    worker_encoder = share_encoder(spark, path)

    @pandas_udf(ArrayType(IntegerType()))
    def encoded(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder, split = worker_encoder(), regex.compile(pattern)
        for batch in texts:
            yield pd.Series(
                [None if t is None else encoder.encode(t, split) for t in batch], dtype=object
            )

    return encoded(text)


def decode(spark: SparkSession, path: str, ids: str = "ids") -> Column:
    """The bytes that the token ids of a column stand for."""
    shared = spark.sparkContext.broadcast({rank: token for token, rank in read_ranks(path).items()})

    @pandas_udf(BinaryType())
    def decoded(columns: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = shared.value.__getitem__
        for batch in columns:
            yield pd.Series(
                [None if row is None else b"".join(map(token, row.tolist())) for row in batch],
                dtype=object,
            )

    return decoded(ids)


def round_trip(docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Encode every text, decode its ids again, and keep their number and digests of both.

    Ids and bytes never leave the task's one Python worker.  Null texts count as empty;
    every row of ``docs`` keeps its own result, and other columns are ignored.
    """
    worker_encoder = share_encoder(docs.sparkSession, path)

    def read_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, split = worker_encoder(), regex.compile(pattern)
        token = {rank: token for token, rank in encoder.ranks.items()}.__getitem__
        number = {rank: str(rank) for rank in encoder.ranks.values()}.__getitem__
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = encoder.encode(text, split).tolist()
                listed, decoded = ",".join(map(number, ids)), b"".join(map(token, ids))
                digests = [hashlib.sha256(data).hexdigest() for data in (listed.encode(), decoded)]
                rows.append((len(ids), *digests))
            found = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            yield found.assign(doc_id=batch["doc_id"].array)

    given = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return given.mapInPandas(
        read_back, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def document_token_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Encode and decode all of ``documents``; ids and decoded bytes as digests."""
    return round_trip(table(spark, folder, "documents"), f"{tokenizers or tokenizer_dir()}/{RANKS_FILE}")
