"""How outputs live on: which return change to their sender, and how long value stays unspent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero, utc_date
from ledgerlens.model import UNKNOWN_ADDRESS
from ledgerlens.operators.blocks import tx_times
from ledgerlens.operators.quality import distinct_outputs


def change_outputs(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """The output of each spending transaction that most likely returns change.

    Wallets send change to an address that was never paid before.  So a
    transaction with at least two outputs has a change output if exactly one of
    them pays such a fresh address.  It has none if an output lacks its address or
    pays an address that the transaction spends from, which then is the change.

    Outputs are counted per transaction and address first, so a busy address costs
    one row per transaction in a partial aggregate and is never a join key.
    """
    known = F.col("addr_id") != UNKNOWN_ADDRESS
    paid = (
        distinct_outputs(tx_outputs)
        .groupBy("tx_id", "addr_id")
        .agg(
            F.count(F.lit(1)).alias("n_paid"),
            F.min(F.struct("output_seq", "amount")).alias("output"),
        )
    )
    first_payment = (
        paid.where(known)
        .groupBy("addr_id")
        .agg(F.min(F.struct("tx_id", "n_paid", "output")).alias("first"))
    )
    single_fresh = (
        first_payment.select("addr_id", "first.*")
        .groupBy("tx_id")
        .agg(F.sum("n_paid").alias("n_fresh"), F.min(F.struct("addr_id", "output")).alias("fresh"))
        .where(F.col("n_fresh") == 1)
    )
    zero = F.lit(0).cast("bigint")
    sides = (
        paid.select("tx_id", "addr_id", "n_paid", F.lit(False).alias("spends"))
        .unionByName(
            tx_inputs.select("tx_id", "addr_id", zero.alias("n_paid"), F.lit(True).alias("spends"))
        )
        .groupBy("tx_id", "addr_id")
        .agg(F.sum("n_paid").alias("n_paid"), F.max("spends").alias("spends"))
    )
    is_paid = F.col("n_paid") > 0
    spoils = is_paid & (F.col("addr_id").isNull() | (known & F.col("spends")))
    eligible = (
        sides.groupBy("tx_id")
        .agg(
            F.sum("n_paid").alias("n_outputs"),
            F.max("spends").alias("has_inputs"),
            F.max(spoils).alias("spoilt"),
        )
        .where((F.col("n_outputs") >= 2) & F.col("has_inputs") & ~F.col("spoilt"))
    )
    return single_fresh.join(eligible, "tx_id").select(
        "tx_id", "fresh.output.output_seq", "fresh.addr_id", "fresh.output.amount"
    )


def unspent_value_by_age(
    tx_outputs: DataFrame, tx_inputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Outputs and value unspent at each month's end, by the month that created them.

    An output counts from its own month to the month before it is first spent.
    Outputs without a block time, or spent only by transactions without one, are
    left out.  Outputs are summed per pair of creating and spending month before
    the months between are filled in, so only that small table is expanded.
    """
    months = tx_times(tx_headers, blocks).select(
        "tx_id", F.trunc(utc_date("block_time"), "month").alias("month")
    )
    spent = (
        tx_inputs.select("tx_id", "prev_tx_id", "prev_output_seq")
        .join(months, "tx_id", "left")
        .groupBy(F.col("prev_tx_id").alias("tx_id"), F.col("prev_output_seq").alias("output_seq"))
        .agg(F.min("month").alias("spent_month"), F.lit(True).alias("is_spent"))
    )
    periods = (
        distinct_outputs(tx_outputs)
        .select("tx_id", "output_seq", "amount")
        .join(months.withColumnRenamed("month", "created_month"), "tx_id")
        .join(spent, ["tx_id", "output_seq"], "left")
        .where(F.col("is_spent").isNull() | F.col("spent_month").isNotNull())
        .groupBy("created_month", "spent_month")
        .agg(F.count(F.lit(1)).alias("n_outputs"), sum_or_zero("amount").alias("value"))
    )
    latest = blocks.agg(F.trunc(F.max(utc_date("block_time")), "month").alias("latest"))
    last = F.least("latest", F.add_months("spent_month", -1))
    return (
        periods.crossJoin(latest)
        .withColumn("last", last)
        .where(F.col("last") >= F.col("created_month"))
        .select(
            F.explode(F.sequence("created_month", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"),
            "created_month",
            "n_outputs",
            "value",
        )
        .groupBy("month", "created_month")
        .agg(F.sum("n_outputs").alias("n_outputs"), F.sum("value").alias("value"))
    )


CHANGE_OUTPUTS_SQL = """
WITH o AS (SELECT DISTINCT tx_id, output_seq, addr_id, amount FROM tx_outputs),
f AS (SELECT o.*, coalesce(o.addr_id <> -1 AND o.tx_id = min(o.tx_id) OVER (PARTITION BY o.addr_id), false) AS fresh
      FROM o)
SELECT tx_id, output_seq, addr_id, amount FROM f
WHERE fresh AND tx_id IN (SELECT tx_id FROM tx_inputs)
  AND tx_id IN (SELECT tx_id FROM f GROUP BY tx_id
                HAVING count(*) >= 2 AND count(*) = count(addr_id) AND count(*) FILTER (WHERE fresh) = 1)
  AND tx_id NOT IN (SELECT o.tx_id FROM o JOIN tx_inputs i ON i.tx_id = o.tx_id AND i.addr_id = o.addr_id
                    WHERE o.addr_id <> -1)
"""
UNSPENT_VALUE_BY_AGE_SQL = """
WITH t AS (SELECT h.tx_id, date_trunc('month', CAST(b.block_time AS DATE)) AS month
           FROM tx_headers h JOIN blocks b ON b.block_id = h.block_id),
o AS (SELECT DISTINCT tx_id, output_seq, amount FROM tx_outputs),
s AS (SELECT i.prev_tx_id, i.prev_output_seq, min(t.month) AS month
      FROM tx_inputs i LEFT JOIN t ON t.tx_id = i.tx_id GROUP BY 1, 2),
e AS (SELECT min(CAST(block_time AS DATE)) AS first, max(CAST(block_time AS DATE)) AS last FROM blocks),
m AS (SELECT unnest(generate_series(date_trunc('month', first), date_trunc('month', last), INTERVAL 1 MONTH)) AS month
      FROM e)
SELECT CAST(m.month AS DATE) AS month, CAST(t.month AS DATE) AS created_month, count(*) AS n_outputs,
       CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS value
FROM o JOIN t ON t.tx_id = o.tx_id JOIN m ON m.month >= t.month
LEFT JOIN s ON s.prev_tx_id = o.tx_id AND s.prev_output_seq = o.output_seq
WHERE s.prev_tx_id IS NULL OR m.month < s.month
GROUP BY 1, 2
"""
