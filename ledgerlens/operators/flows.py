"""Balances and activity keyed by address (or, with ``key``, by user).

An input is value an address spends, an output value it receives; a balance is
received minus spent.  Balances are built in one shuffle: both sides are
unioned and aggregated once, which Spark plans as a partial (map-side)
aggregate, one exchange on the key and a final aggregate.  Hot keys (a busy
service address takes a tenth of all outputs) are pre-combined map-side, so no
task sees more than one row per key and map partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio, sum_or_zero
from ledgerlens.model import UNKNOWN_ADDRESS


def project_flows(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Inputs and outputs in one shape: side, tx_id, addr_id, amount."""
    ins = tx_inputs.select(F.lit("input").alias("side"), "tx_id", "addr_id", "amount")
    outs = tx_outputs.select(F.lit("output").alias("side"), "tx_id", "addr_id", "amount")
    return ins.unionByName(outs)


def _key_totals(flows: DataFrame, key: str, name: str) -> DataFrame:
    return flows.where(F.col(key).isNotNull()).groupBy(key).agg(sum_or_zero("amount").alias(name))


def address_spent(tx_inputs: DataFrame, key: str = "addr_id") -> DataFrame:
    """Total non-null input amount per non-null key."""
    return _key_totals(tx_inputs, key, "spent")


def address_received(tx_outputs: DataFrame, key: str = "addr_id") -> DataFrame:
    """Total non-null output amount per non-null key."""
    return _key_totals(tx_outputs, key, "received")


def balances(spent_rows: DataFrame, received_rows: DataFrame, key: str = "addr_id") -> DataFrame:
    """received, spent and balance per key over rows carrying ``key`` and ``amount``.

    Equal to a full outer join of the per-key totals with a missing side
    counted as 0, but planned with a single exchange.
    """
    zero = F.lit(0).cast("bigint")
    received = received_rows.select(key, F.col("amount").alias("r"), zero.alias("s"))
    spent = spent_rows.select(key, zero.alias("r"), F.col("amount").alias("s"))
    totals = (
        received.unionByName(spent)
        .where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(sum_or_zero("r").alias("received"), sum_or_zero("s").alias("spent"))
    )
    return totals.select(key, "received", "spent", (F.col("received") - F.col("spent")).alias("balance"))


def address_balances(
    tx_inputs: DataFrame, tx_outputs: DataFrame, include_unknown: bool = True
) -> DataFrame:
    """Balance of every address with flows; -1 is kept unless excluded."""
    result = balances(tx_inputs, tx_outputs, "addr_id")
    if not include_unknown:
        result = result.where(F.col("addr_id") != F.lit(UNKNOWN_ADDRESS))
    return result


def balance_summary(balance_rows: DataFrame, n_keys: DataFrame, n_name: str) -> DataFrame:
    """Sum of balances, the key count from ``n_keys`` (one row), and their ratio."""
    total = balance_rows.agg(sum_or_zero("balance").alias("total_balance"))
    return total.crossJoin(n_keys).select(
        "total_balance", n_name, ratio("total_balance", n_name).alias("avg_balance")
    )


def row_count(df: DataFrame, name: str) -> DataFrame:
    """One-row frame with the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias(name))


def address_balance_summary(
    tx_inputs: DataFrame, tx_outputs: DataFrame, addresses: DataFrame
) -> DataFrame:
    return balance_summary(
        address_balances(tx_inputs, tx_outputs), row_count(addresses, "n_addresses"), "n_addresses"
    )


def richest(balance_rows: DataFrame, key: str = "addr_id") -> DataFrame:
    """The key with the highest balance, lowest key on ties; no row when empty.

    Planned as TakeOrderedAndProject: each partition keeps its best row.
    """
    return balance_rows.orderBy(F.desc("balance"), F.asc(key)).limit(1).select(key, "balance")


def top_balances(balance_rows: DataFrame, key: str, k: int = 100) -> DataFrame:
    """The ``k`` highest balances ranked 1..k (balance desc, key asc).

    Each partition keeps its own top k before one task ranks at most
    k x partitions rows, so the ranking window sees a bounded input.
    """
    top = balance_rows.orderBy(F.desc("balance"), F.asc(key)).limit(k)
    order = Window.orderBy(F.desc("balance"), F.asc(key))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), key, "balance")


def tx_key_counts(flows: DataFrame, key: str, count_name: str) -> DataFrame:
    """Rows per (tx_id, key) among rows with a non-null key."""
    return (
        flows.where(F.col(key).isNotNull())
        .groupBy("tx_id", key)
        .agg(F.count(F.lit(1)).alias(count_name))
    )


def address_tx_inputs(tx_inputs: DataFrame) -> DataFrame:
    return tx_key_counts(tx_inputs, "addr_id", "n_inputs")


def address_tx_outputs(tx_outputs: DataFrame) -> DataFrame:
    return tx_key_counts(tx_outputs, "addr_id", "n_outputs")


def activity(input_pairs: DataFrame, output_pairs: DataFrame, n_keys: DataFrame, n_name: str) -> DataFrame:
    """Pair counts in total and per key, the denominator from ``n_keys``."""
    n_in = row_count(input_pairs, "n_input_pairs")
    n_out = row_count(output_pairs, "n_output_pairs")
    return (
        n_in.crossJoin(n_out)
        .crossJoin(n_keys)
        .select(
            "n_input_pairs",
            "n_output_pairs",
            ratio("n_input_pairs", n_name).alias("avg_input_txs"),
            ratio("n_output_pairs", n_name).alias("avg_output_txs"),
        )
    )


def address_activity(tx_inputs: DataFrame, tx_outputs: DataFrame, addresses: DataFrame) -> DataFrame:
    return activity(
        address_tx_inputs(tx_inputs),
        address_tx_outputs(tx_outputs),
        row_count(addresses, "n_addresses"),
        "n_addresses",
    )


SIDE_SPENT = 0
SIDE_RECEIVED = 1


def sided_flows(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Inputs (side 0, spent) and outputs (side 1, received): tx_id, addr_id, side, amount."""
    spent = tx_inputs.select("tx_id", "addr_id", F.lit(SIDE_SPENT).alias("side"), "amount")
    received = tx_outputs.select("tx_id", "addr_id", F.lit(SIDE_RECEIVED).alias("side"), "amount")
    return spent.unionByName(received)


def flow_pairs(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Flows reduced to one row per (tx_id, addr_id, side): row count and amount.

    side 0 is spent (inputs), side 1 received (outputs); rows with a null
    address keep their own group so that totals over all rows stay exact.
    The rows are hash-partitioned by tx_id, which also satisfies later
    groupings that start with tx_id.
    """
    return (
        sided_flows(tx_inputs, tx_outputs)
        .repartition("tx_id")
        .groupBy("tx_id", "addr_id", "side")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("amount"))
    )


def side_sum(side: int, column: str = "amount") -> Column:
    """Sum of ``column`` over rows of one side, 0 when there are none."""
    return sum_or_zero(F.when(F.col("side") == side, F.col(column)))


def pair_totals(pairs: DataFrame) -> DataFrame:
    """One row over ``flow_pairs``: pairs of either side, transactions with outputs, and output value.

    The rows are partitioned by transaction, so counting per transaction first
    needs no further shuffle.
    """
    known = F.col("addr_id").isNotNull()
    per_tx = pairs.groupBy("tx_id").agg(
        F.count(F.when(known & (F.col("side") == SIDE_SPENT), 1)).alias("n_in"),
        F.count(F.when(known & (F.col("side") == SIDE_RECEIVED), 1)).alias("n_out"),
        F.max("side").alias("side"),
        side_sum(SIDE_RECEIVED).alias("value"),
    )
    return per_tx.agg(
        sum_or_zero("n_in").alias("n_input_pairs"),
        sum_or_zero("n_out").alias("n_output_pairs"),
        F.count(F.when(F.col("side") == SIDE_RECEIVED, 1)).alias("n_tx_with_outputs"),
        sum_or_zero("value").alias("total_output_value"),
    )


def wealth(balance_rows: DataFrame, key: str) -> DataFrame:
    """One row: the sum of all balances and the richest key, lowest on ties."""
    best = F.max(F.struct("balance", (-F.col(key)).alias("low"), key))
    return balance_rows.agg(sum_or_zero("balance").alias("total_balance"), best.alias("best")).select(
        "total_balance", F.col(f"best.{key}").alias("richest"), F.col("best.balance").alias("richest_balance")
    )


def address_tx_counts(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Distinct transactions per address as spender, receiver and either.

    Rows are first reduced to distinct (addr_id, tx_id, side) pairs, then one
    aggregate per address counts them; the hot address contributes one row per
    transaction rather than per flow.
    """
    ins = tx_inputs.select("addr_id", "tx_id", F.lit(1).alias("is_in"), F.lit(0).alias("is_out"))
    outs = tx_outputs.select("addr_id", "tx_id", F.lit(0).alias("is_in"), F.lit(1).alias("is_out"))
    per_tx = (
        ins.unionByName(outs)
        .where(F.col("addr_id").isNotNull())
        .groupBy("addr_id", "tx_id")
        .agg(F.max("is_in").alias("is_in"), F.max("is_out").alias("is_out"))
    )
    return per_tx.groupBy("addr_id").agg(
        F.sum("is_in").cast("bigint").alias("n_input_txs"),
        F.sum("is_out").cast("bigint").alias("n_output_txs"),
        F.count(F.lit(1)).alias("n_txs"),
    )


def address_reuse(tx_outputs: DataFrame) -> DataFrame:
    """Distinct transactions paying each address; more than one links its payments."""
    paid = tx_outputs.where(F.col("addr_id").isNotNull()).select("addr_id", "tx_id").distinct()
    return paid.groupBy("addr_id").agg(F.count(F.lit(1)).alias("n_paying_txs"))


# DuckDB statements of the same results, used as test oracles.
ADDRESS_BALANCES_SQL = """
SELECT addr_id, CAST(sum(r) AS BIGINT) AS received, CAST(sum(s) AS BIGINT) AS spent,
       CAST(sum(r) - sum(s) AS BIGINT) AS balance
FROM (SELECT addr_id, coalesce(amount, 0) AS r, 0 AS s FROM tx_outputs
      UNION ALL SELECT addr_id, 0, coalesce(amount, 0) FROM tx_inputs) f
WHERE addr_id IS NOT NULL GROUP BY addr_id
"""
PROJECT_FLOWS_SQL = """
SELECT 'input' AS side, tx_id, addr_id, amount FROM tx_inputs
UNION ALL SELECT 'output', tx_id, addr_id, amount FROM tx_outputs
"""
ADDRESS_SPENT_SQL = """
SELECT addr_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS spent
FROM tx_inputs WHERE addr_id IS NOT NULL GROUP BY addr_id
"""
ADDRESS_RECEIVED_SQL = """
SELECT addr_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS received
FROM tx_outputs WHERE addr_id IS NOT NULL GROUP BY addr_id
"""
ADDRESS_BALANCE_SUMMARY_SQL = f"""
SELECT CAST(coalesce((SELECT sum(balance) FROM ({ADDRESS_BALANCES_SQL})), 0) AS BIGINT) AS total_balance,
       (SELECT count(*) FROM addresses) AS n_addresses,
       coalesce((SELECT sum(balance) FROM ({ADDRESS_BALANCES_SQL})), 0)
         / nullif((SELECT count(*) FROM addresses), 0) AS avg_balance
"""
RICHEST_ADDRESS_SQL = f"""
SELECT addr_id, balance FROM ({ADDRESS_BALANCES_SQL}) ORDER BY balance DESC, addr_id LIMIT 1
"""
RICHEST_KNOWN_ADDRESS_SQL = f"""
SELECT addr_id, balance FROM ({ADDRESS_BALANCES_SQL}) WHERE addr_id <> -1
ORDER BY balance DESC, addr_id LIMIT 1
"""
TOP_RICHEST_ADDRESSES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY balance DESC, addr_id) AS INTEGER) AS rank, addr_id, balance
FROM ({ADDRESS_BALANCES_SQL}) ORDER BY balance DESC, addr_id LIMIT 100
"""
ADDRESS_TX_INPUTS_SQL = """
SELECT tx_id, addr_id, count(*) AS n_inputs FROM tx_inputs WHERE addr_id IS NOT NULL GROUP BY 1, 2
"""
ADDRESS_TX_OUTPUTS_SQL = """
SELECT tx_id, addr_id, count(*) AS n_outputs FROM tx_outputs WHERE addr_id IS NOT NULL GROUP BY 1, 2
"""
ADDRESS_ACTIVITY_SQL = f"""
SELECT i.n AS n_input_pairs, o.n AS n_output_pairs,
       i.n / nullif(a.n, 0) AS avg_input_txs, o.n / nullif(a.n, 0) AS avg_output_txs
FROM (SELECT count(*) AS n FROM ({ADDRESS_TX_INPUTS_SQL})) i,
     (SELECT count(*) AS n FROM ({ADDRESS_TX_OUTPUTS_SQL})) o,
     (SELECT count(*) AS n FROM addresses) a
"""
ADDRESS_TX_COUNTS_SQL = """
SELECT addr_id,
       count(DISTINCT CASE WHEN side = 0 THEN tx_id END) AS n_input_txs,
       count(DISTINCT CASE WHEN side = 1 THEN tx_id END) AS n_output_txs,
       count(DISTINCT tx_id) AS n_txs
FROM (SELECT addr_id, tx_id, 0 AS side FROM tx_inputs UNION ALL SELECT addr_id, tx_id, 1 FROM tx_outputs)
WHERE addr_id IS NOT NULL GROUP BY addr_id
"""
ADDRESS_REUSE_SQL = """
SELECT addr_id, count(DISTINCT tx_id) AS n_paying_txs FROM tx_outputs WHERE addr_id IS NOT NULL GROUP BY addr_id
"""
