"""Small helpers shared by the training-data operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import new_path

LEARNING_FOLDS = 4
HELD_OUT_FOLD = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def is_held_out(id_col: str = "doc_id") -> Column:
    """True for the quarter of ids that no model may learn from."""
    fold = F.crc32(F.col(id_col).cast("string")) % LEARNING_FOLDS
    return F.coalesce(fold == HELD_OUT_FOLD, F.lit(False))


def stored(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new path in the shared folder and read it back.

    This cuts the lineage: later stages, and tasks repeated after the loss of an
    executor, start from the written rows.  A read-back table also has a known
    size, from which Spark chooses between a broadcast and a splittable join.
    """
    path = new_path(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def sample_by_hash(frame: DataFrame, id_col: str, most: int) -> DataFrame:
    """About ``most`` rows of ``frame``, or all if there are no more, chosen by a hash of the id."""
    rows = frame.count()
    if rows <= most:
        return frame
    slots = 1 << 30
    slot = F.pmod(F.xxhash64(F.col(id_col), F.lit("sample")), F.lit(slots))
    return frame.where(slot < int(slots * most / rows))


def tokenizer_dir() -> str:
    """The folder of tokenizer files that the environment names."""
    return os.environ["TOKENIZER_DIR"]
