"""Approximate statistics with stated error bounds.

* Distinct active addresses: HyperLogLog++ (``approx_count_distinct``) at a
  relative standard deviation of 0.4%, so a 2% error is five deviations out.
* Quantiles of transaction value: Greenwald-Khanna (``percentile_approx``)
  with accuracy 10,000, a rank error of at most 0.01%.
* Heavy receivers: ``approx_top_k``, a frequent-items sketch whose counts are off
  by far less than 0.1% of all outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACTIVE_ADDRESS_RSD = 0.004
QUANTILES = (0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99)
QUANTILE_ACCURACY = 10_000
# Addresses estimated at or above this share of all outputs are reported, which
# takes in every address with a 1% share and none under 0.5%.
HEAVY_REPORT_SHARE = 0.0075
# No more addresses than this can have half a percent each.
HEAVY_MOST = 200
HEAVY_TRACKED = 20_000


def approx_active_address_count(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    ids = tx_inputs.select("addr_id").unionByName(tx_outputs.select("addr_id"))
    return ids.agg(
        F.approx_count_distinct("addr_id", ACTIVE_ADDRESS_RSD).cast("double").alias("n_active_estimate")
    )


def approx_value_quantiles(values: DataFrame, column: str = "output_value") -> DataFrame:
    """One row per quantile q with an approximate member value of ``column``."""
    qs = F.array(*[F.lit(q) for q in QUANTILES])
    summary = values.agg(
        F.percentile_approx(column, qs, QUANTILE_ACCURACY).alias("v")
    )
    exploded = summary.select(F.posexplode("v").alias("i", "value"))
    q_of = F.element_at(qs, F.col("i") + 1)
    return exploded.where(F.col("value").isNotNull()).select(
        q_of.alias("q"), F.col("value").cast("bigint").alias("value")
    )


def approx_top_receivers(tx_outputs: DataFrame) -> DataFrame:
    """Addresses receiving a large share of all output rows, with estimated counts."""
    ids = tx_outputs.where(F.col("addr_id").isNotNull())
    summary = ids.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(addr_id, {HEAVY_MOST}, {HEAVY_TRACKED})").alias("top"),
    )
    return (
        summary.select("n", F.explode("top").alias("t"))
        .where(F.col("t.count") >= F.lit(HEAVY_REPORT_SHARE) * F.col("n"))
        .select(F.col("t.item").alias("addr_id"), F.col("t.count").cast("double").alias("est_outputs"))
    )
