"""Document quality learnt from trusted positives and unlabelled web text.

Only documents marked as good serve as labels; whatever is wrong with web text
is never enumerated.  The fraction of good documents in the unlabelled text (the
class prior) is estimated first: a classifier of trusted against unlabelled text
ranks both, and the top of the ranking, where hardly any bad text is left, shows
the ratio in which the two hold good documents.  A second classifier then
minimises the non-negative unbiased risk of positive-unlabelled learning
(Kiryo et al., NeurIPS 2017), whose estimate of the loss on bad documents, the
unlabelled loss less the good documents' share of it, may not fall below zero.

The features are shares that describe a text's shape in any language: word
length, symbols, capitals, punctuation marks, repeated lines and repeated words.
They are stored once for all unlabelled texts, and every step of Newton's method
sums loss, gradient and curvature over all of them in Spark.  Trusted positives are
labelled rows; about ``MAX_POSITIVES`` of them are used, picked by a hash of their ids.

Null and empty texts get the score of a text without words.  Repeated rows count as
often as they occur, and each is scored.  Without any positive label, or without any
text to learn from, every score is 0.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType

from ledgerlens.llm.common import is_held_out, sample_by_hash, stored, table
from ledgerlens.llm.quality_rules import text_statistics

MAX_POSITIVES = 20_000
# A text scoring this much or more is good.
THRESHOLD = 0.7

# Typical words mixed into each share, so that short texts don't stand out.
PRIOR_WORDS = 20.0
# Beyond so many standard deviations, a feature says no more.
CLIP = 8.0
# Newton's method ends after so many sums over all texts, or when a step would
# lower the risk by less than this.
MOST_SUMS = 30
LEAST_GAIN = 1e-5
PENALTY = 0.001


def shape(text: str | None) -> list[float]:
    """Shares that describe the text."""
    n, chars, symbols, lines, repeats, capitals, marks = text_statistics(text)
    words = n + PRIOR_WORDS
    return [
        (chars + 5 * PRIOR_WORDS) / words,
        (symbols / words) ** 0.5,
        (capitals / words) ** 0.5,
        (marks / words) ** 0.5,
        (lines / words) ** 0.5,
        (repeats / words) ** 0.5,
    ]


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(margin, -50, 50)))


@dataclass
class Loss:
    """A mean loss with its gradient and curvature in the weights."""

    value: float
    slope: np.ndarray
    curve: np.ndarray


def loss_sums(inputs: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Logistic loss of calling the rows bad: number of rows, loss, slope and curvature, summed."""
    margin = inputs @ weight
    score = _sigmoid(margin)
    curve = (inputs * (score * (1 - score))[:, None]).T @ inputs
    value = np.logaddexp(0, margin).sum()
    return np.concatenate([[len(inputs), value], score @ inputs, curve.ravel()])


def mean_loss(sums: np.ndarray, size: int) -> Loss:
    means = sums[1:] / sums[0]
    return Loss(means[0], means[1 : size + 1], means[size + 1 :].reshape(size, size))


@dataclass
class QualityModel:
    """A linear model on the standardised shape and its absolute deviations."""

    centre: np.ndarray
    spread: np.ndarray
    weight: np.ndarray
    prior: float

    def inputs(self, shapes: np.ndarray) -> np.ndarray:
        z = np.clip((shapes - self.centre) / self.spread, -CLIP, CLIP)
        return np.hstack([z, np.abs(z), np.ones((len(z), 1))])

    def score(self, shapes: np.ndarray) -> np.ndarray:
        return _sigmoid(self.inputs(shapes) @ self.weight)


def minimise(risk: Callable[[np.ndarray], Loss | None], size: int) -> np.ndarray:
    """Newton's method with step halving on a convex risk, which is None where not allowed."""
    weight = np.zeros(size)
    here = risk(weight)
    step, gain = None, 0.0
    for _ in range(MOST_SUMS):
        if step is None:
            step = np.linalg.solve(here.curve, here.slope)
            gain = here.slope @ step
        if gain < LEAST_GAIN:
            break
        there = risk(weight - step)
        if there is not None and there.value <= here.value - gain / 10:
            weight, here, step = weight - step, there, None
        else:
            step, gain = step / 2, gain / 2
    return weight


def with_penalty(loss: Loss, weight: np.ndarray) -> Loss:
    return Loss(
        loss.value + PENALTY / 2 * weight @ weight,
        loss.slope + PENALTY * weight,
        loss.curve + PENALTY * np.eye(len(weight)),
    )


def ranking_weights(positive: np.ndarray, unlabelled: Callable[[np.ndarray], Loss]) -> np.ndarray:
    """A classifier of trusted against unlabelled texts, both kinds weighing the same."""

    def risk(weight: np.ndarray) -> Loss:
        bad, good = unlabelled(weight), mean_loss(loss_sums(-positive, weight), len(weight))
        both = Loss(bad.value + good.value, bad.slope + good.slope, bad.curve + good.curve)
        return with_penalty(both, weight)

    return minimise(risk, positive.shape[1])


def unbiased_weights(
    positive: np.ndarray, unlabelled: Callable[[np.ndarray], Loss], prior: float
) -> np.ndarray:
    """The classifier of good against bad texts with the least non-negative unbiased risk.

    The loss on good texts less that of calling them bad is linear in the weights, so
    the risk is convex.  Weights that make the estimated loss on bad texts negative
    are not allowed.
    """
    centre = positive.mean(axis=0)

    def risk(weight: np.ndarray) -> Loss | None:
        bad = unlabelled(weight)
        if bad.value < prior * np.logaddexp(0, positive @ weight).mean():
            return None
        value, slope = bad.value - prior * centre @ weight, bad.slope - prior * centre
        return with_penalty(Loss(value, slope, bad.curve), weight)

    return minimise(risk, positive.shape[1])


def estimate_prior(
    positive: np.ndarray, weight: np.ndarray, count_reached: Callable[[np.ndarray], np.ndarray]
) -> float:
    """Fraction of positives among all unlabelled texts.

    ``weight`` ranks positives, which it was not fitted on, and all unlabelled texts.
    Every cut of the ranking bounds the fraction from above; the cut with the smallest
    bound, sampling error included, gives the estimate.  ``count_reached`` takes the
    ascending cuts and returns how many unlabelled texts reach none of them, one, two
    and so on.
    """
    if not len(positive):
        return 0.5
    scores = positive @ weight
    cuts = np.quantile(scores, np.linspace(0, 0.9, 91))
    p_above = (scores >= cuts[:, None]).mean(axis=1)
    reached = count_reached(cuts)
    u_above = reached[::-1].cumsum()[-2::-1] / reached.sum()

    def error(share: np.ndarray, rows: float) -> np.ndarray:
        return 3 * np.sqrt(share * (1 - share) / rows) + 1 / rows

    sure = np.maximum(p_above - error(p_above, len(scores)), 1e-9)
    best = int(np.argmin((u_above + error(u_above, reached.sum())) / sure))
    return float(np.clip(u_above[best] / p_above[best], 0.01, 0.99))


def sum_over(
    shapes: DataFrame, model: QualityModel, terms: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """The sum of ``terms``, an array for the inputs of many texts, over all stored shapes."""

    def part(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0.0
        for batch in batches:
            if len(batch):
                total = total + terms(model.inputs(np.array(batch["shape"].tolist())))
        if isinstance(total, np.ndarray):
            yield pd.DataFrame({"place": np.arange(len(total)), "value": total})

    parts = shapes.mapInPandas(part, "place int, value double")
    sums = parts.groupBy("place").agg(F.sum("value").alias("value")).toPandas()
    return sums.sort_values("place")["value"].to_numpy()


def fit_shapes(positive: np.ndarray, unlabelled: DataFrame) -> QualityModel:
    """Fit on the shapes of trusted positives and the stored ones of all unlabelled texts."""
    size = 2 * len(shape(None)) + 1
    if not len(positive) or unlabelled.isEmpty():
        never = np.zeros(size)
        never[-1] = -50.0
        return QualityModel(np.zeros(size // 2), np.ones(size // 2), never, 0.0)
    model = QualityModel(positive.mean(axis=0), positive.std(axis=0) + 0.05, np.zeros(size), 0.0)
    inputs = model.inputs(positive)

    def loss(weight: np.ndarray) -> Loss:
        return mean_loss(sum_over(unlabelled, model, lambda rows: loss_sums(rows, weight)), size)

    # Ranking needs few positives to learn from; the cuts are the surer the more are left.
    learnt = np.arange(len(inputs)) % 4 == 0
    ranking = ranking_weights(inputs[learnt], loss)

    def count_reached(cuts: np.ndarray) -> np.ndarray:
        def reached(rows: np.ndarray) -> np.ndarray:
            return np.bincount(np.searchsorted(cuts, rows @ ranking, side="right"), minlength=len(cuts) + 1)

        return sum_over(unlabelled, model, reached)

    prior = estimate_prior(inputs[~learnt], ranking, count_reached)
    return QualityModel(model.centre, model.spread, unbiased_weights(inputs, loss, prior), prior)


@pandas_udf(ArrayType(DoubleType()))
def _shape(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([shape(t) for t in batch], dtype=object)


def fit(docs: DataFrame, positives: DataFrame) -> QualityModel:
    """Learn from ``docs`` as unlabelled text; ``positives`` holds the doc_id of trusted ones."""
    docs = docs.where(F.col("text").isNotNull())
    shapes = stored(docs.select("doc_id", _shape("text").alias("shape")), "text_shapes")
    trusted = sample_by_hash(positives.select("doc_id"), "doc_id", MAX_POSITIVES)
    positive = shapes.join(trusted, "doc_id").select("shape").toPandas()["shape"]
    return fit_shapes(
        np.array(positive.tolist()).reshape(len(positive), len(shape(None))), shapes.select("shape")
    )


def score(spark: SparkSession, model: QualityModel, text: str = "text") -> Column:
    """Probability that the text column is a good document."""
    parts = (model.centre, model.spread, model.weight, model.prior)

    @pandas_udf(DoubleType())
    def scored(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        local = QualityModel(*parts)
        for batch in texts:
            shapes = np.array([shape(t) for t in batch]).reshape(len(batch), len(local.centre))
            yield pd.Series(local.score(shapes))

    return scored(text)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score all of ``documents`` for quality."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~is_held_out() & (F.col("quality") == 1))
    quality = score(spark, fit(docs.where(~is_held_out()), labels))
    scored = docs.select("doc_id", is_held_out().alias("held_out"), quality.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
