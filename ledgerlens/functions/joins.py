"""Joins that stay balanced when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def in_own_shuffle(per_key: DataFrame, key: str) -> DataFrame:
    """``per_key``, a table grouped by ``key``, ready for a join with skewed rows.

    Adaptive execution splits a hot key between tasks only where both sides of the
    join come straight from a shuffle.  A grouped table is not shuffled again, since it
    is already partitioned by its key.  Here the key passes through an expression that
    changes nothing but hides this, so the table, one row per key, gets a shuffle of
    its own.

    The join looks keys up in a hash table of ``per_key``, one shuffle partition at a time.
    So neither side is sorted, which would spill the large one to disk where memory is short.
    """
    return per_key.withColumn(key, F.greatest(key, key)).hint("shuffle_hash")
