"""Language identification: multinomial naive Bayes over hashed character trigrams.

Trigram counts per language are summed over all documents that may be learnt
from.  The resulting log-probability matrix, whose size is set by the number of
buckets and languages and not by the documents, is broadcast.  Texts are scored in
batches: the trigrams of a batch make one sparse matrix of texts by buckets, kept as
the list of its buckets with each text's range, which is multiplied by the matrix.

A null text, or one without any letter, is ``und`` with score 0.  Texts with
letters but fewer than three characters are padded with spaces.  Equal
probabilities go to the language that sorts first.  Repeated rows count as often as
they occur, and each gets its prediction.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from ledgerlens.llm.common import is_held_out, table
from ledgerlens.llm.ngrams import hashed_ngrams

UNDETERMINED = "und"
NGRAM = 3
BITS = 15
SMOOTHING = 0.5
# Characters scored at once; a longer text makes a batch of its own.
BATCH = 1 << 20
# Below this probability no language stands out from the others; texts without
# letters have 0.
LEAST_SCORE = 0.5

PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType())])


def trigrams(text: str) -> np.ndarray:
    return hashed_ngrams(f" {text.lower()} ", NGRAM, BITS)


@dataclass
class LanguageModel:
    """``log_probability[bucket, i]`` of ``languages[i]``; the languages are sorted."""

    languages: list[str]
    log_probability: np.ndarray

    def predict(self, texts: Iterable[str | None]) -> pd.DataFrame:
        """``lang`` and ``score`` of each text."""
        texts = list(texts)
        found = pd.DataFrame({"lang": UNDETERMINED, "score": 0.0}, index=range(len(texts)))
        rows, waiting, size = [], [], 0

        def score() -> None:
            best, probability = self.most_likely(waiting)
            found.loc[rows, "lang"] = np.array(self.languages, object)[best]
            found.loc[rows, "score"] = probability

        for row, text in enumerate(texts):
            if text is None or not self.languages or not any(map(str.isalpha, text)):
                continue
            rows.append(row)
            waiting.append(f" {text.lower()} ")
            size += len(waiting[-1])
            if size >= BATCH:
                score()
                rows, waiting, size = [], [], 0
        if rows:
            score()
        return found

    def most_likely(self, padded: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The most likely language of each padded text, by number, and its probability."""
        # One more character, so that the last text's range ends inside the list.
        buckets = hashed_ngrams("".join(padded) + " ", NGRAM, BITS)
        ends = np.cumsum([len(text) for text in padded])
        starts = np.append(0, ends[:-1])
        # Every second sum is over trigrams that reach from one text into the next.
        ranges = np.stack([starts, ends - (NGRAM - 1)], axis=1).ravel()
        likelihood = np.stack(
            [
                np.add.reduceat(column[buckets], ranges, dtype=np.float64)[::2]
                for column in np.ascontiguousarray(self.log_probability.T)
            ],
            axis=1,
        )
        best = likelihood.argmax(axis=1)
        return best, 1.0 / np.exp(likelihood - likelihood.max(axis=1, keepdims=True)).sum(axis=1)


def _count_trigrams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for language, text in zip(batch["lang"], batch["text"], strict=True):
            total = counts.setdefault(language, np.zeros(1 << BITS, np.int64))
            np.add.at(total, trigrams(text), 1)
    for language, total in counts.items():
        found = np.flatnonzero(total)
        yield pd.DataFrame({"lang": language, "bucket": found, "n": total[found]})


def fit(docs: DataFrame) -> LanguageModel:
    """Learn from the texts and languages of all given documents; null ones teach nothing."""
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    counts = (
        known.mapInPandas(_count_trigrams, "lang string, bucket long, n long")
        .groupBy("lang", "bucket")
        .agg(F.sum("n").alias("n"))
        .toPandas()
    )
    languages = sorted(counts["lang"].unique())
    matrix = np.full((1 << BITS, len(languages)), SMOOTHING)
    column = counts["lang"].map({name: i for i, name in enumerate(languages)}).astype(int)
    matrix[counts["bucket"], column] += counts["n"]
    return LanguageModel(languages, np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


def predict(spark: SparkSession, model: LanguageModel, text: str = "text") -> Column:
    """A struct of ``lang`` and ``score`` for the text column."""
    shared = spark.sparkContext.broadcast((model.languages, model.log_probability))

    @pandas_udf(PREDICTION)
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        local = LanguageModel(*shared.value)
        for batch in texts:
            yield local.predict(batch)

    return scored(text)


def fit_on_documents(spark: SparkSession, folder: str) -> LanguageModel:
    return fit(table(spark, folder, "documents").where(~is_held_out()))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all of ``documents``."""
    found = predict(spark, fit_on_documents(spark, folder))
    docs = table(spark, folder, "documents").select("doc_id", found.alias("found"))
    return docs.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
    )


def keep_identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of ``docs`` whose text is in one of the learned languages."""
    found = predict(spark, fit_on_documents(spark, folder))
    return docs.where(found["score"] >= LEAST_SCORE)
