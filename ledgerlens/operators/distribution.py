"""Distribution of balances: magnitude histogram and concentration measures.

``balance_concentration`` needs the rank of every positive balance.  A global
sort window would run in one task, so ranks are computed in two levels: equal
balances are first collapsed to (value, count) — a single value held by many
addresses costs one row — then a window per range of values computes its local
running counts, and a summary row per range supplies the offset of every range.
A value's range follows from its leading bits alone, so there are at most a few
thousand ranges and every branch of the plan agrees on them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import digit_bucket, ratio, sum_or_zero
from ledgerlens.model import UNKNOWN_ADDRESS

LEADING_BITS = 7


def balance_histogram(balances: DataFrame) -> DataFrame:
    """Addresses and total balance per order of magnitude of the balance."""
    return balances.groupBy(digit_bucket("balance").alias("bucket")).agg(
        F.count(F.lit(1)).alias("n_addresses"), F.sum("balance").alias("total_balance")
    )


def value_range() -> Column:
    """The number of bits of ``value`` and its seven leading ones, which order like the values."""
    bits = F.length(F.bin("value"))
    leading = F.expr(f"shiftright(value, greatest(length(bin(value)) - {LEADING_BITS}, 0))")
    return bits * (1 << LEADING_BITS) + leading


def balance_concentration(balances: DataFrame) -> DataFrame:
    """Share of the top 1% and the Gini coefficient of positive balances (-1 excluded).

    With x sorted ascending and ranks 1..n, Gini = 2 * sum(i * x_i) / (n * sum x) - (n + 1) / n,
    which equals the mean absolute difference over all ordered pairs divided by
    twice the mean.  A run of c equal values starting after rank r contributes
    x * (c * r + c * (c + 1) / 2) to sum(i * x_i).
    """
    positive = balances.where((F.col("balance") > 0) & (F.col("addr_id") != F.lit(UNKNOWN_ADDRESS)))
    values = positive.groupBy(F.col("balance").alias("value")).agg(F.count(F.lit(1)).alias("c"))
    ranged = values.withColumn("part", value_range())
    earlier = Window.partitionBy("part").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "part", "value", "c", F.coalesce(F.sum("c").over(earlier), F.lit(0)).cast("bigint").alias("before")
    )
    summary = local.groupBy("part").agg(F.min("value").alias("lo"), F.sum("c").alias("size"))
    offsets = summary.select(
        "part",
        F.coalesce(
            F.sum("size").over(
                Window.orderBy("lo").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("offset"),
    )
    ranked = local.join(F.broadcast(offsets), "part").select(
        "value", "c", (F.col("before") + F.col("offset")).alias("r")
    )
    totals = ranked.agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("bigint").alias("n"),
        sum_or_zero(F.col("value") * F.col("c")).alias("total"),
    )
    k = F.ceil(F.col("n") / F.lit(100.0))
    with_totals = ranked.crossJoin(totals)
    # Members of a run at ranks above n - k belong to the top k.
    in_top = F.greatest(
        F.lit(0), F.least(F.col("c"), F.col("r") + F.col("c") - (F.col("n") - k))
    )
    weighted = F.col("value").cast("double") * (
        F.col("c").cast("double") * F.col("r").cast("double")
        + F.col("c").cast("double") * (F.col("c").cast("double") + 1.0) / 2.0
    )
    sums = with_totals.agg(
        F.sum(F.col("value") * in_top).alias("top_sum"), F.sum(weighted).alias("rank_weighted")
    )
    result = totals.crossJoin(sums)
    n = F.col("n").cast("double")
    gini = 2.0 * F.col("rank_weighted") / (n * F.col("total").cast("double")) - (n + 1.0) / n
    return result.select(
        F.col("n").alias("n_positive"),
        F.col("total").alias("total_positive"),
        ratio(F.coalesce("top_sum", F.lit(0)), "total").alias("top1pct_share"),
        F.when(F.col("total") > 0, gini).alias("gini"),
    )


BALANCE_HISTOGRAM_SQL_TEMPLATE = """
SELECT CAST(CASE WHEN balance < 0 THEN -1 WHEN balance = 0 THEN 0 ELSE length(CAST(balance AS VARCHAR)) END AS INTEGER)
       AS bucket, count(*) AS n_addresses, CAST(sum(balance) AS BIGINT) AS total_balance
FROM ({balances}) GROUP BY 1
"""
BALANCE_CONCENTRATION_SQL_TEMPLATE = """
WITH x AS (SELECT balance AS v, row_number() OVER (ORDER BY balance) AS i, count(*) OVER () AS n
           FROM ({balances}) WHERE balance > 0 AND addr_id <> -1)
SELECT CAST((SELECT count(*) FROM x) AS BIGINT) AS n_positive,
       CAST(coalesce((SELECT sum(v) FROM x), 0) AS BIGINT) AS total_positive,
       (SELECT sum(v) FROM x WHERE i > n - ceil(n / 100.0)) / nullif((SELECT sum(v) FROM x), 0) AS top1pct_share,
       (SELECT 2.0 * sum(i * v) / (max(n) * sum(v)) - (max(n) + 1.0) / max(n) FROM x) AS gini
"""
