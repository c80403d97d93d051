"""Find stretches of text that repeat one passage over and over, and cut them to one copy.

A run is a stretch of consecutive words that agree with the words one period on, for at
least ``REPEATS`` periods and ``SHORTEST`` words, and that no neighbouring word extends.
Loops of generators and of copied pages show up this way, however long their period.

Every run starts at one of its period's rotations that is a Lyndon word: smaller than all
its own endings, for the words' order or for the reverse order.  So each position gives two
candidates, the distances to the next smaller and to the next greater suffix.  Each is
extended to both sides, by suffix trees of the words and of the words reversed.

Trees are only built where they are needed: every word of a run lies in a passage of
``PASSAGE`` words that the document holds twice, so stretches without such passages are left
out.  A document is handled as a whole, at a few hundred bytes for each word of such stretches.

Words are separated by ASCII white space.  Null and empty texts have no words and no runs.
Rows are handled one by one, so repeated documents and ids each keep their row; other columns
are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.suffix_tree import Extensions
from ledgerlens.llm.word_hashes import hash_words, phrase_hashes

SHORTEST = 24
REPEATS = 3
PASSAGE = 16

RUN = "struct<start: long, length: long, period: long>"
RUNS = f"doc_id long, runs array<{RUN}>, strongest {RUN}, collapsed string"

Run = tuple[int, int, int]


def repeated_stretches(words: np.ndarray) -> list[tuple[int, int]]:
    """The stretches covered by passages of ``PASSAGE`` words that occur at least twice.

    ``words`` are hashes.  Two passages with one hash by chance only cost time.
    """
    passages = phrase_hashes(words, PASSAGE)
    ordered = np.sort(passages)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return []
    begins = np.flatnonzero(np.isin(passages, twice))
    breaks = np.flatnonzero(np.diff(begins) > PASSAGE) + 1
    firsts = begins[np.append(0, breaks)]
    lasts = begins[np.append(breaks - 1, len(begins) - 1)] + PASSAGE
    return [(a, b) for a, b in zip(firsts.tolist(), lasts.tolist(), strict=True) if b - a >= SHORTEST]


def next_beyond(ranks: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place the next one with a smaller and with a greater rank, or the end."""
    size = len(ranks)
    smaller, greater = [size] * size, [size] * size
    falling, rising = [], []
    for i, rank in enumerate(ranks):
        while falling and ranks[falling[-1]] > rank:
            smaller[falling.pop()] = i
        falling.append(i)
        while rising and ranks[rising[-1]] < rank:
            greater[rising.pop()] = i
        rising.append(i)
    return np.array(smaller), np.array(greater)


def stretch_runs(words: np.ndarray) -> list[Run]:
    """All runs of a sequence of integers from 1 up."""
    size = len(words)
    after, before = Extensions(words), Extensions(words[::-1])
    smaller, greater = next_beyond(after.rank[:size].tolist())
    start = np.tile(np.arange(size), 2)
    period = np.concatenate([smaller, greater]) - start
    near = (period * REPEATS <= size) & (start + period < size)
    start, period = start[near], period[near]
    if not len(start):
        return []
    stop = start + period + after(start, start + period)
    begin = start - before(size - start, size - start - period)
    length = stop - begin
    long = length >= np.maximum(SHORTEST, REPEATS * period)
    found = zip(begin[long].tolist(), length[long].tolist(), period[long].tolist(), strict=True)
    return list(set(found))


def find_runs(words: list[bytes]) -> list[Run]:
    """Start, length and period of each run, in order of start and period."""
    runs = []
    for first, last in repeated_stretches(hash_words(b" ".join(words))[2]):
        numbers: dict[bytes, int] = {}
        local = [numbers.setdefault(word, len(numbers) + 1) for word in words[first:last]]
        runs += [(first + start, length, period) for start, length, period in stretch_runs(np.array(local))]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse(words: list[bytes], runs: list[Run]) -> str:
    """The words without those that repeat the first period of a run."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period : start + length] = False
    kept = words if keep.all() else [words[i] for i in np.flatnonzero(keep)]
    return b" ".join(kept).decode(errors="surrogatepass")


def _document_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    def named(run: Run) -> dict[str, int]:
        return dict(zip(("start", "length", "period"), run, strict=True))

    for batch in batches:
        rows = []
        for doc_id, text in batch.itertuples(index=False, name=None):
            # Bytes split at ASCII white space alone.
            words = [] if pd.isna(text) else text.encode(errors="surrogatepass").split()
            runs = find_runs(words)
            strongest = max(runs, key=lambda run: (Fraction(run[1], run[2]), -run[0], -run[2]), default=None)
            rows.append(
                (doc_id, [named(run) for run in runs], strongest and named(strongest), collapse(words, runs))
            )
        table = pd.DataFrame(rows, columns=["doc_id", "runs", "strongest", "collapsed"])
        yield table.astype({"doc_id": "Int64"})


def document_runs(docs: DataFrame) -> DataFrame:
    """Per document its runs, the one with most repetitions, and the text with each run cut to one period."""
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(_document_runs, RUNS)


def run_digests(docs: DataFrame) -> DataFrame:
    """One row per document: its number of runs, the strongest one, and digests of all runs and of the text left."""

    def line(run: Column) -> Column:
        return F.concat_ws(",", run["start"], run["length"], run["period"])

    listed = F.concat_ws("\n", F.transform("runs", line), F.array(F.lit("")))
    return document_runs(docs).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.start",
        "strongest.length",
        "strongest.period",
        F.floor(F.col("strongest.length") * 1000 / F.col("strongest.period")).alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, listed).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
