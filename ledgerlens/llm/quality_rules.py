"""Rule-based document quality: fixed limits, then robust multivariate outliers.

Each document gets a few counts.  Fixed limits on length and repetition reject
first.  The remaining documents are judged against their own population: the
counts become a vector of shares, and for every (language, source) group the
minimum covariance determinant (MCD) estimates say what is usual there.  A
document whose Mahalanobis distance from its group's centre is too large is
rejected.

The MCD estimates come from concentration steps that run as grouped aggregates
over all documents: measure every distance, take the share ``SUPPORT`` of each
group with the smallest ones, and re-estimate centre and covariance from those.
Only running moments and quantile summaries are shuffled, so a source that
holds a third of the documents costs one row per map partition.

Sources with fewer than ``MIN_GROUP`` documents in a language are pooled with
the other small sources of that language; a pool that is itself too small
rejects nobody.  Null languages and sources form groups like any other value.
Null and empty texts have no words and fail the fixed limits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from ledgerlens.llm.common import stored, table

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\x0b\x0c\r"
WINDOW = 5

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Share of a group's documents that the estimates rest on, and how often they
# are refined; few groups still move after four steps.
SUPPORT = 0.75
CONCENTRATION_STEPS = 4
MIN_GROUP = 60

# Words of typical text mixed into each share, so that the shares of a short
# text, which vary by chance, stay near the centre.
PRIOR_WORDS = 20.0
PRIOR_WORD_LENGTH = 5.0

# Of word length and the shares of symbols, capitals, punctuation marks,
# repeated lines and repeated words: standard deviations that every group is taken to have at least: where all
# texts of a source agree in a share, a slight difference is no defect.
LEAST_SPREAD = (0.35, 0.05, 0.12, 0.06, 0.02, 0.05)
# The tightest three quarters of normally spread data show less than its whole
# covariance; in six dimensions this factor restores it.
CONSISTENCY = 1.36
# Ordinary documents stay within about four standard deviations.
MAX_DISTANCE = 8.0

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capitals",
    "n_marks",
)


def repeat_words(words: list[bytes], width: int = WINDOW) -> int:
    """Words inside windows of ``width`` words that occur twice or more."""
    if len(words) <= width:
        return 0
    windows = list(zip(*(words[i:] for i in range(width)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    repeated = np.fromiter((counts[w] > 1 for w in windows), bool, len(windows))
    covered = np.zeros(len(words), bool)
    for i in range(width):
        covered[i : i + len(repeated)] |= repeated
    return int(covered.sum())


def dup_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(lines) == len(set(lines)):
        return 0
    lines = [line for line in lines if line.strip(WHITE_SPACE)]
    return len(lines) - len(set(lines))


def text_statistics(text: str | None) -> tuple[int, ...]:
    """The counts named in ``STATISTICS`` for one text; words are runs without ASCII white space."""
    raw = (text or "").encode()
    words = raw.split()
    bytes_of = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    continuation = bytes_of[0x80:0xC0].sum()
    chars = len(raw) - continuation - bytes_of[list(WHITE_SPACE)].sum()
    return (
        len(words),
        int(chars),
        int(bytes_of[list(SYMBOLS)].sum()),
        dup_lines(raw),
        repeat_words(words),
        int(bytes_of[ord("A") : ord("Z") + 1].sum()),
        int(bytes_of[list(b".,;:!?")].sum()),
    )


@pandas_udf(StructType([StructField(name, LongType()) for name in STATISTICS]))
def _statistics(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for batch in texts:
        yield pd.DataFrame([text_statistics(t) for t in batch], columns=list(STATISTICS), dtype="int64")


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts of each whole text, and ``base_failed``."""
    counted = docs.select("doc_id", "lang", "source", _statistics("text").alias("s")).select(
        "doc_id", "lang", "source", "s.*"
    )
    repeats = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return counted.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | repeats)


def features() -> list[Column]:
    """Shares of the counts, on scales where ordinary documents are spread evenly."""
    words = F.col("n_words") + PRIOR_WORDS
    return [
        (F.col("word_chars") + PRIOR_WORDS * PRIOR_WORD_LENGTH) / words,
        F.sqrt(F.col("n_symbols") / words),
        F.sqrt(F.col("n_capitals") / words),
        F.sqrt(F.col("n_marks") / words),
        F.col("n_dup_lines") / words,
        F.col("n_repeat_words") / words,
    ]


@pandas_udf(ArrayType(DoubleType()))
def _precision(covariances: pd.Series) -> pd.Series:
    """Inverse of each flattened covariance matrix, with the least spread added."""
    floor = np.diag(np.square(LEAST_SPREAD))
    return covariances.map(
        lambda c: np.linalg.inv(CONSISTENCY * np.reshape(c, floor.shape) + floor).ravel()
    )


def squared_distance() -> Column:
    """Squared Mahalanobis distance of the features from ``centre`` under ``precision``."""
    p = len(LEAST_SPREAD)
    gap = [x - F.col("centre")[i] for i, x in enumerate(features())]
    terms = [F.col("precision")[i * p + j] * gap[i] * gap[j] for i in range(p) for j in range(p)]
    return sum(terms[1:], terms[0])


def _estimates(docs: DataFrame, centre: list[Column], covariance: list[Column]) -> DataFrame:
    """One row per pool that is large enough: its centre and precision matrix."""
    moments = docs.groupBy("pool").agg(
        F.count(F.lit(1)).alias("n"),
        F.array(*centre).alias("centre"),
        F.array(*covariance).alias("covariance"),
    )
    return moments.select("pool", "n", "centre", _precision("covariance").alias("precision"))


def first_estimates(docs: DataFrame) -> DataFrame:
    """Median and interquartile spread of every feature."""
    p = len(LEAST_SPREAD)
    quartiles = [F.percentile_approx(x, [0.25, 0.5, 0.75], 1000) for x in features()]
    spread = [((q[2] - q[0]) / 1.349) ** 2 for q in quartiles]
    covariance = [spread[i] if i == j else F.lit(0.0) for i in range(p) for j in range(p)]
    return _estimates(docs, [q[1] for q in quartiles], covariance)


def concentrate(docs: DataFrame, estimates: DataFrame) -> DataFrame:
    """One concentration step: re-estimate from the nearest share ``SUPPORT`` of each pool."""
    near = squared_distance()
    reach = docs.join(estimates, "pool").groupBy("pool").agg(
        F.percentile_approx(near, SUPPORT, 1000).alias("reach")
    )
    bounded = stored(estimates.join(reach, "pool"), "outlier_reach")
    x = features()
    return _estimates(
        docs.join(bounded, "pool").where(near <= F.col("reach")),
        [F.avg(v) for v in x],
        [F.covar_pop(v, w) for v in x for w in x],
    )


def pooled(docs: DataFrame) -> DataFrame:
    """Add ``pool``: the (language, source) group, or the language for a small group.

    A missing source is a source of its own.
    """
    group = F.to_json(F.struct("lang", "source"), {"ignoreNullFields": "false"})
    docs = docs.withColumn("group", group)
    sizes = docs.where(~F.col("base_failed")).groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    language = F.to_json(F.struct("lang"))
    return docs.join(stored(sizes, "outlier_groups"), "group", "left").withColumn(
        "pool", F.when(F.col("size") >= MIN_GROUP, F.col("group")).otherwise(language)
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``.

    ``distance`` is null where a fixed limit has rejected the document or its
    pool is too small for estimates.
    """
    counted = pooled(stored(with_statistics(docs), "document_statistics"))
    judged = counted.where(~F.col("base_failed"))
    estimates = stored(first_estimates(judged), "outlier_estimates")
    for _ in range(CONCENTRATION_STEPS):
        estimates = stored(concentrate(judged, estimates), "outlier_estimates")
    large = estimates.where(F.col("n") >= SUPPORT * MIN_GROUP)
    distance = F.when(~F.col("base_failed"), F.sqrt(squared_distance()))
    return (
        counted.join(large, "pool", "left")
        .select("doc_id", *STATISTICS, "base_failed", distance.alias("distance"))
        .withColumn(
            "kept",
            ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= MAX_DISTANCE),
        )
    )


def document_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge all of ``documents`` by the fixed limits and the outlier rule."""
    return judge_documents(table(spark, folder, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )
