"""Toxicity: a linear classifier over character n-grams scaled by naive Bayes ratios.

A text's features are the hashed character n-grams that it contains, each
counted once.  Every feature is scaled by the log of how much more often
labelled toxic texts contain it than labelled clean ones, and a logistic
regression on the scaled features gives the score.  An insult therefore weighs
the same in a short remark and in a long article.

Spark counts how many toxic and clean texts hold each n-gram.  Only those that tell the
two apart count further, so little of the labelled texts reaches the driver, which fits
the regression.  At most about ``MAX_LABELLED`` labelled texts are used, picked by a hash
of their ids; rows with a null text or label teach nothing.  Null and
empty texts have no features and get the score of the intercept alone.  Without
labels of both kinds every score is 0.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, DoubleType

from ledgerlens.llm.common import is_held_out, sample_by_hash, stored, table
from ledgerlens.llm.ngrams import hashed_ngrams

NGRAM = 5
BITS = 18
MAX_LABELLED = 12_000
# A text scoring this much or more is toxic.
THRESHOLD = 0.3

SMOOTHING = 1.0
# An n-gram counts if its ratio is so many standard errors away from chance; the
# many others would only add noise.
SIGNIFICANT = 4.0
PENALTY = 0.001
STEPS = 100
STEP_SIZE = 0.02


def contained_ngrams(text: str | None) -> np.ndarray:
    """The distinct buckets of a text's n-grams, case ignored, in order."""
    if not text:
        return np.empty(0, np.int32)
    seen = np.zeros(1 << BITS, bool)
    seen[hashed_ngrams(f" {text.lower()} ", NGRAM, BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


@dataclass
class ToxicityModel:
    """``weight`` of each bucket, its naive Bayes scale included."""

    weight: np.ndarray
    intercept: float

    def score(self, text: str | None) -> float:
        margin = self.intercept + float(self.weight[contained_ngrams(text)].sum(dtype=np.float64))
        return float(1.0 / (1.0 + np.exp(-np.clip(margin, -50, 50))))


def naive_bayes_ratios(found: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each bucket's log-count ratio, and whether it is significant.

    ``found`` counts the clean and the toxic texts (first axis) that hold each bucket,
    ``texts`` all clean and all toxic ones.
    """
    found, texts = found + SMOOTHING, texts + SMOOTHING
    ratio = np.log(found[1] / texts[1]) - np.log(found[0] / texts[0])
    return ratio, np.abs(ratio) >= SIGNIFICANT * np.sqrt(1 / found[0] + 1 / found[1])


def fit_features(features: list[np.ndarray], toxic: np.ndarray, ratio: np.ndarray) -> ToxicityModel:
    """Fit on the significant buckets of each text, its 0/1 label and all buckets' ratios."""
    size = len(ratio)
    row = np.repeat(np.arange(len(features)), [len(text) for text in features])
    bucket = np.concatenate(features)

    # Adam on the mean logistic loss with an L2 penalty: steps of one size for
    # every feature let rare n-grams learn as fast as common ones.
    scaled = ratio[bucket].astype(np.float32)
    weight, mean, square = np.zeros(size + 1), np.zeros(size + 1), np.zeros(size + 1)
    weight[-1] = np.log(toxic.mean() / (1 - toxic.mean()))
    for step in range(1, STEPS + 1):
        margin = np.bincount(row, weight[bucket] * scaled, len(features)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - toxic) / len(features)
        slope = np.append(np.bincount(bucket, error[row] * scaled, size), error.sum())
        slope[:-1] += PENALTY * weight[:-1]
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope * slope
        weight -= STEP_SIZE * mean / (1 - 0.9**step) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    weight, bias = weight[:-1], weight[-1]
    return ToxicityModel((weight * ratio).astype(np.float32), float(bias))


def _count_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many clean and toxic texts of a task hold each bucket."""
    found = np.zeros((2, 1 << BITS), np.int64)
    for batch in batches:
        for toxic, text in zip(batch["toxic"], batch["text"], strict=True):
            found[int(toxic), contained_ngrams(text)] += 1
    held = np.flatnonzero(found.any(axis=0))
    yield pd.DataFrame({"bucket": held, "clean": found[0, held], "toxic": found[1, held]})


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from the labelled ones of ``docs``; ``labels`` holds doc_id and toxic (0 or 1)."""
    spark = docs.sparkSession
    known = sample_by_hash(
        labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id", MAX_LABELLED
    )
    texts = docs.where(F.col("text").isNotNull()).select("doc_id", "text")
    labelled = stored(texts.join(known, "doc_id").select("toxic", "text"), "labelled_texts")
    size = 1 << BITS
    n_texts = np.zeros(2)
    for toxic, n in labelled.groupBy("toxic").count().collect():
        n_texts[int(toxic)] = n
    if not n_texts.all():
        return ToxicityModel(np.zeros(size, np.float32), -50.0)

    counted = labelled.mapInPandas(_count_texts, "bucket int, clean long, toxic long")
    sums = counted.groupBy("bucket").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    found = np.zeros((2, size))
    found[:, sums["bucket"]] = sums[["clean", "toxic"]].to_numpy().T
    ratio, told = naive_bayes_ratios(found, n_texts)
    shared = spark.sparkContext.broadcast(told)

    @pandas_udf(BinaryType())
    def significant(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        """The significant n-grams of each text as packed 32-bit integers."""
        for batch in texts:
            held = map(contained_ngrams, batch)
            yield pd.Series([text[shared.value[text]].tobytes() for text in held], dtype=object)

    rows = labelled.select("toxic", significant("text").alias("ngrams")).toPandas()
    features = [np.frombuffer(packed, np.int32) for packed in rows["ngrams"]]
    return fit_features(features, rows["toxic"].to_numpy(np.int64), ratio)


def score(spark: SparkSession, model: ToxicityModel, text: str = "text") -> Column:
    """Probability that the text column is toxic."""
    shared = spark.sparkContext.broadcast((model.weight, model.intercept))

    @pandas_udf(DoubleType())
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        local = ToxicityModel(*shared.value)
        for batch in texts:
            yield pd.Series([local.score(t) for t in batch], dtype="float64")

    return scored(text)


def fit_on_documents(spark: SparkSession, folder: str) -> ToxicityModel:
    labels = table(spark, folder, "labels").where(~is_held_out())
    return fit(table(spark, folder, "documents"), labels)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all of ``documents`` for toxicity."""
    toxicity = score(spark, fit_on_documents(spark, folder))
    scored = table(spark, folder, "documents").select(
        "doc_id", is_held_out().alias("held_out"), toxicity.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents of ``docs`` that score below the threshold."""
    return docs.where(score(spark, fit_on_documents(spark, folder)) < THRESHOLD)
