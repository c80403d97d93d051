"""Block- and time-based statistics.

Flows meet block times through ``tx_headers`` (tx_id -> block_id) and
``blocks`` (block_id -> block_time).  Flows are reduced per transaction before
they meet the header table, and the block table is left for Spark to broadcast
only when its measured size is under the broadcast threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero, utc_date
from ledgerlens.operators.transactions import transaction_values

# Width of the id ranges used to order blocks without a single global window.
BLOCK_BUCKET_WIDTH = 1 << 16


def tx_times(tx_headers: DataFrame, blocks: DataFrame) -> DataFrame:
    """tx_id, block_id, block_time and the coinbase flag of each headed transaction."""
    return tx_headers.join(blocks.select("block_id", "block_time"), "block_id", "inner").select(
        "tx_id", "block_id", "block_time", (F.col("n_inputs") == 0).alias("is_coinbase")
    )


def block_statistics(blocks: DataFrame, tx_headers: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Per block: stated and found transactions, coinbases and output value."""
    values = transaction_values(tx_outputs)
    per_block = (
        tx_headers.join(values, "tx_id", "left")
        .groupBy("block_id")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.count(F.when(F.col("n_inputs") == 0, 1)).alias("n_coinbase"),
            sum_or_zero("output_value").alias("output_value"),
        )
    )
    zero = F.lit(0).cast("bigint")
    return blocks.join(per_block, "block_id", "left").select(
        "block_id",
        "block_time",
        F.col("n_tx").alias("stated_n_tx"),
        F.coalesce("n_transactions", zero).alias("n_transactions"),
        F.coalesce("n_coinbase", zero).alias("n_coinbase"),
        F.coalesce("output_value", zero).alias("output_value"),
    )


def block_intervals(blocks: DataFrame, bucket_width: int = BLOCK_BUCKET_WIDTH) -> DataFrame:
    """Seconds between each block and the next lower block id present.

    Blocks are ordered within fixed id ranges; the first block of a range takes
    its predecessor from the last block of the nearest lower non-empty range,
    found over one summary row per range.  No window spans the whole table.
    """
    b = blocks.select(
        "block_id",
        "block_time",
        F.floor(F.col("block_id") / F.lit(bucket_width)).alias("bucket"),
    )
    within = Window.partitionBy("bucket").orderBy("block_id")
    local = b.select(
        "block_id",
        "block_time",
        "bucket",
        F.lag("block_id").over(within).alias("local_prev_id"),
        F.lag("block_time").over(within).alias("local_prev_time"),
    )
    last = b.groupBy("bucket").agg(F.max(F.struct("block_id", "block_time")).alias("last"))
    carried = last.select(
        "bucket", F.lag("last").over(Window.orderBy("bucket")).alias("carry")
    )
    joined = local.join(carried, "bucket", "left")
    prev_id = F.coalesce("local_prev_id", F.col("carry.block_id"))
    prev_time = F.when(F.col("local_prev_id").isNotNull(), F.col("local_prev_time")).otherwise(
        F.col("carry.block_time")
    )
    seconds = F.unix_micros(F.col("block_time")) - F.unix_micros(prev_time)
    interval = (seconds.cast("double") / F.lit(1_000_000.0)).alias("interval_seconds")
    result = joined.select("block_id", "block_time", prev_id.alias("prev_block_id"), interval)
    return result.withColumn("is_late", F.coalesce(F.col("interval_seconds") < 0, F.lit(False)))


def daily_activity(
    blocks: DataFrame, tx_headers: DataFrame, tx_inputs: DataFrame, tx_outputs: DataFrame
) -> DataFrame:
    """Per UTC day of block time: blocks, transactions, coinbases, value, addresses."""
    days = blocks.select("block_id", utc_date("block_time").alias("day"))
    tx_day = tx_headers.join(days, "block_id", "inner").select(
        "tx_id", "day", (F.col("n_inputs") == 0).alias("is_coinbase")
    )
    n_blocks = days.groupBy("day").agg(F.count(F.lit(1)).alias("n_blocks"))
    tx_stats = tx_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transactions"),
        F.count(F.when(F.col("is_coinbase"), 1)).alias("n_coinbase"),
    )
    value = (
        transaction_values(tx_outputs)
        .join(tx_day, "tx_id", "inner")
        .groupBy("day")
        .agg(sum_or_zero("output_value").alias("output_value"))
    )
    active = (
        flow_pairs(tx_inputs, tx_outputs)
        .join(tx_day, "tx_id", "inner")
        .select("day", "addr_id")
        .distinct()
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("active_addresses"))
    )
    zero = F.lit(0).cast("bigint")
    return (
        n_blocks.join(tx_stats, "day", "left")
        .join(value, "day", "left")
        .join(active, "day", "left")
        .select(
            "day",
            "n_blocks",
            F.coalesce("n_transactions", zero).alias("n_transactions"),
            F.coalesce("n_coinbase", zero).alias("n_coinbase"),
            F.coalesce("output_value", zero).alias("output_value"),
            F.coalesce("active_addresses", zero).alias("active_addresses"),
        )
    )


def flow_pairs(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """The distinct pairs of a transaction and an address that it spends from or pays."""
    return (
        tx_inputs.select("tx_id", "addr_id")
        .unionByName(tx_outputs.select("tx_id", "addr_id"))
        .where(F.col("addr_id").isNotNull())
        .distinct()
    )


def address_first_last_seen(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Earliest and latest block time of each address's flows, and its block count."""
    per_block = (
        flow_pairs(tx_inputs, tx_outputs)
        .join(tx_times(tx_headers, blocks), "tx_id", "inner")
        .groupBy("addr_id", "block_id")
        .agg(F.min("block_time").alias("t"))
    )
    return per_block.groupBy("addr_id").agg(
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count(F.lit(1)).alias("n_blocks"),
    )


def first_last_seen_by(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    tx_headers: DataFrame,
    blocks: DataFrame,
    address_users: DataFrame,
) -> DataFrame:
    """Per user: earliest and latest block time of its addresses' flows, and its block count.

    Flows are reduced to (addr_id, block_id) pairs before the mapping join, so
    the join sees each address once per block.
    """
    per_block = (
        flow_pairs(tx_inputs, tx_outputs)
        .join(tx_times(tx_headers, blocks), "tx_id", "inner")
        .groupBy("addr_id", "block_id")
        .agg(F.min("block_time").alias("t"))
    )
    per_user_block = (
        per_block.join(address_users, "addr_id", "inner")
        .groupBy("user_id", "block_id")
        .agg(F.min("t").alias("t"))
    )
    return per_user_block.groupBy("user_id").agg(
        F.min("t").alias("first_seen"),
        F.max("t").alias("last_seen"),
        F.count(F.lit(1)).alias("n_blocks"),
    )


def address_balance_history(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Monthly received and spent per address, with the running balance.

    Flows are summed per (tx_id, addr_id) before meeting the header table; the
    running sum is a window per address over its active months only.
    """
    zero = F.lit(0).cast("bigint")
    flows = (
        tx_outputs.select("tx_id", "addr_id", F.col("amount").alias("r"), zero.alias("s"))
        .unionByName(tx_inputs.select("tx_id", "addr_id", zero.alias("r"), F.col("amount").alias("s")))
        .where(F.col("addr_id").isNotNull())
        .groupBy("tx_id", "addr_id")
        .agg(sum_or_zero("r").alias("r"), sum_or_zero("s").alias("s"))
    )
    months = tx_times(tx_headers, blocks).select(
        "tx_id", F.trunc(utc_date("block_time"), "month").alias("month")
    )
    monthly = (
        flows.join(months, "tx_id", "inner")
        .groupBy("addr_id", "month")
        .agg(F.sum("r").alias("received"), F.sum("s").alias("spent"))
    )
    running = Window.partitionBy("addr_id").orderBy("month").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return monthly.select(
        "addr_id",
        "month",
        "received",
        "spent",
        F.sum(F.col("received") - F.col("spent")).over(running).alias("balance_end"),
    )


BLOCK_STATISTICS_SQL = """
SELECT b.block_id, b.block_time, b.n_tx AS stated_n_tx,
       coalesce(s.n_transactions, 0) AS n_transactions, coalesce(s.n_coinbase, 0) AS n_coinbase,
       CAST(coalesce(s.output_value, 0) AS BIGINT) AS output_value
FROM blocks b LEFT JOIN (
  SELECT h.block_id, count(*) AS n_transactions, count(*) FILTER (WHERE h.n_inputs = 0) AS n_coinbase,
         sum(coalesce(v.value, 0)) AS output_value
  FROM tx_headers h LEFT JOIN (SELECT tx_id, sum(amount) AS value FROM tx_outputs GROUP BY tx_id) v
    ON v.tx_id = h.tx_id
  GROUP BY h.block_id) s ON s.block_id = b.block_id
"""
BLOCK_INTERVALS_SQL = """
SELECT block_id, block_time, lag(block_id) OVER w AS prev_block_id,
       (epoch_us(block_time) - epoch_us(lag(block_time) OVER w)) / 1000000.0 AS interval_seconds,
       coalesce((epoch_us(block_time) - epoch_us(lag(block_time) OVER w)) < 0, false) AS is_late
FROM blocks WINDOW w AS (ORDER BY block_id)
"""
DAILY_ACTIVITY_SQL = """
WITH d AS (SELECT block_id, CAST(block_time AS DATE) AS day FROM blocks),
t AS (SELECT h.tx_id, d.day, h.n_inputs FROM tx_headers h JOIN d ON d.block_id = h.block_id),
f AS (SELECT tx_id, addr_id FROM tx_inputs UNION ALL SELECT tx_id, addr_id FROM tx_outputs)
SELECT d.day, d.n_blocks, coalesce(x.n_transactions, 0) AS n_transactions,
       coalesce(x.n_coinbase, 0) AS n_coinbase, CAST(coalesce(v.value, 0) AS BIGINT) AS output_value,
       coalesce(a.n, 0) AS active_addresses
FROM (SELECT day, count(*) AS n_blocks FROM d GROUP BY day) d
LEFT JOIN (SELECT day, count(*) AS n_transactions, count(*) FILTER (WHERE n_inputs = 0) AS n_coinbase
           FROM t GROUP BY day) x ON x.day = d.day
LEFT JOIN (SELECT t.day, sum(o.amount) AS value FROM tx_outputs o JOIN t ON t.tx_id = o.tx_id
           GROUP BY t.day) v ON v.day = d.day
LEFT JOIN (SELECT t.day, count(DISTINCT f.addr_id) AS n FROM f JOIN t ON t.tx_id = f.tx_id
           WHERE f.addr_id IS NOT NULL GROUP BY t.day) a ON a.day = d.day
"""
ADDRESS_FIRST_LAST_SEEN_SQL = """
SELECT f.addr_id, min(b.block_time) AS first_seen, max(b.block_time) AS last_seen,
       count(DISTINCT b.block_id) AS n_blocks
FROM (SELECT tx_id, addr_id FROM tx_inputs UNION ALL SELECT tx_id, addr_id FROM tx_outputs) f
JOIN tx_headers h ON h.tx_id = f.tx_id JOIN blocks b ON b.block_id = h.block_id
WHERE f.addr_id IS NOT NULL GROUP BY f.addr_id
"""
ADDRESS_BALANCE_HISTORY_SQL = """
WITH m AS (
  SELECT f.addr_id, date_trunc('month', CAST(b.block_time AS DATE)) AS month,
         CAST(coalesce(sum(f.r), 0) AS BIGINT) AS received, CAST(coalesce(sum(f.s), 0) AS BIGINT) AS spent
  FROM (SELECT tx_id, addr_id, amount AS r, 0 AS s FROM tx_outputs
        UNION ALL SELECT tx_id, addr_id, 0, amount FROM tx_inputs) f
  JOIN tx_headers h ON h.tx_id = f.tx_id JOIN blocks b ON b.block_id = h.block_id
  WHERE f.addr_id IS NOT NULL GROUP BY 1, 2)
SELECT addr_id, CAST(month AS DATE) AS month, received, spent,
       CAST(sum(received - spent) OVER (PARTITION BY addr_id ORDER BY month) AS BIGINT) AS balance_end
FROM m
"""
