"""Transaction-level statistics: coinbases, hashes, counts, values, ratios.

Scalars are one-row DataFrames combined with cross joins of one-row frames, so
the whole report stays one lazy plan and nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import ratio, sum_or_zero
from ledgerlens.operators.flows import row_count


def coinbase_transactions(tx_headers: DataFrame) -> DataFrame:
    """Transactions whose header states no inputs."""
    return tx_headers.where(F.col("n_inputs") == 0).select("tx_id")


def transactions_with_hash(tx_headers: DataFrame, tx_hashes: DataFrame) -> DataFrame:
    """Header columns plus the stored hash; headers without a hash drop out."""
    return tx_headers.join(tx_hashes.select("tx_id", "tx_hash"), "tx_id", "inner").select(
        "tx_id", "block_id", "n_inputs", "n_outputs", "tx_hash"
    )


def ledger_counts(tx_headers: DataFrame, addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Rows of the header, address and block tables."""
    return (
        row_count(tx_headers, "n_transactions")
        .crossJoin(row_count(addresses, "n_addresses"))
        .crossJoin(row_count(blocks, "n_blocks"))
    )


def last_record_id(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Highest id per table: ``tables`` maps a name to (frame, id column)."""
    parts = [
        frame.agg(F.max(F.col(column).cast("bigint")).alias("last_id")).select(
            F.lit(name).alias("table_name"), "last_id"
        )
        for name, (frame, column) in tables.items()
    ]
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


def transaction_values(tx_outputs: DataFrame) -> DataFrame:
    """Sum of the non-null output amounts per transaction, whatever the address."""
    return tx_outputs.groupBy("tx_id").agg(sum_or_zero("amount").alias("output_value"))


def total_output_value(tx_outputs: DataFrame) -> DataFrame:
    """Transactions with outputs and the sum of all output value."""
    values = transaction_values(tx_outputs)
    return values.agg(
        F.count(F.lit(1)).alias("n_tx_with_outputs"),
        sum_or_zero("output_value").alias("total_output_value"),
    )


def output_value_total(tx_outputs: DataFrame) -> DataFrame:
    """One-row sum of all non-null output amounts (no per-transaction shuffle)."""
    return tx_outputs.agg(sum_or_zero("amount").alias("total_output_value"))


def coinbase_count(tx_headers: DataFrame) -> DataFrame:
    return tx_headers.agg(F.count(F.when(F.col("n_inputs") == 0, 1)).alias("n_coinbase"))


def max_input_transactions(tx_headers: DataFrame, tx_hashes: DataFrame) -> DataFrame:
    """All headers tied for the most stated inputs that have a hash.

    The maximum is a one-row frame, so its broadcast has a proven size.
    """
    top = tx_headers.agg(F.max("n_inputs").alias("max_inputs"))
    tied = tx_headers.join(F.broadcast(top), F.col("n_inputs") == F.col("max_inputs"), "left_semi")
    return transactions_with_hash(tied, tx_hashes)


def ledger_ratios(counts: DataFrame, total_value: DataFrame) -> DataFrame:
    """Transactions per address, value per transaction, transactions per block."""
    return counts.crossJoin(total_value).select(
        ratio("n_transactions", "n_addresses").alias("avg_txs_per_address"),
        ratio("total_output_value", "n_transactions").alias("avg_tx_value"),
        ratio("n_transactions", "n_blocks").alias("avg_txs_per_block"),
    )


def coinbase_payouts(tx_headers: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Per receiving address: outputs of coinbase transactions and their value.

    Shows how newly minted value concentrates on mining-pool addresses.  The
    coinbase set is a semi join on tx_id, so outputs are never duplicated.
    """
    coinbase = coinbase_transactions(tx_headers)
    return (
        tx_outputs.where(F.col("addr_id").isNotNull())
        .join(coinbase, "tx_id", "left_semi")
        .groupBy("addr_id")
        .agg(
            F.count(F.lit(1)).alias("n_outputs"),
            F.countDistinct("tx_id").alias("n_transactions"),
            sum_or_zero("amount").alias("value"),
        )
    )


COINBASE_TRANSACTIONS_SQL = "SELECT tx_id FROM tx_headers WHERE n_inputs = 0"
TRANSACTIONS_WITH_HASH_SQL = """
SELECT h.tx_id, h.block_id, h.n_inputs, h.n_outputs, x.tx_hash
FROM tx_headers h JOIN tx_hashes x ON h.tx_id = x.tx_id
"""
LEDGER_COUNTS_SQL = """
SELECT (SELECT count(*) FROM tx_headers) AS n_transactions,
       (SELECT count(*) FROM addresses) AS n_addresses,
       (SELECT count(*) FROM blocks) AS n_blocks
"""
LAST_RECORD_ID_SQL = """
SELECT 'blocks' AS table_name, max(block_id) AS last_id FROM blocks
UNION ALL SELECT 'tx_headers', max(tx_id) FROM tx_headers
UNION ALL SELECT 'tx_hashes', max(tx_id) FROM tx_hashes
UNION ALL SELECT 'addresses', max(addr_id) FROM addresses
"""
TRANSACTION_VALUES_SQL = """
SELECT tx_id, CAST(coalesce(sum(amount), 0) AS BIGINT) AS output_value FROM tx_outputs GROUP BY tx_id
"""
TOTAL_OUTPUT_VALUE_SQL = """
SELECT count(DISTINCT tx_id) AS n_tx_with_outputs,
       CAST(coalesce(sum(amount), 0) AS BIGINT) AS total_output_value FROM tx_outputs
"""
COINBASE_COUNT_SQL = "SELECT count(*) FILTER (WHERE n_inputs = 0) AS n_coinbase FROM tx_headers"
MAX_INPUT_TRANSACTIONS_SQL = f"""
SELECT * FROM ({TRANSACTIONS_WITH_HASH_SQL})
WHERE n_inputs = (SELECT max(n_inputs) FROM tx_headers)
"""
LEDGER_RATIOS_SQL = """
SELECT t.n / nullif(a.n, 0) AS avg_txs_per_address,
       v.total / nullif(t.n, 0) AS avg_tx_value,
       t.n / nullif(b.n, 0) AS avg_txs_per_block
FROM (SELECT count(*) AS n FROM tx_headers) t, (SELECT count(*) AS n FROM addresses) a,
     (SELECT count(*) AS n FROM blocks) b,
     (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) AS total FROM tx_outputs) v
"""
COINBASE_PAYOUTS_SQL = """
SELECT o.addr_id, count(*) AS n_outputs, count(DISTINCT o.tx_id) AS n_transactions,
       CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS value
FROM tx_outputs o WHERE o.addr_id IS NOT NULL AND o.tx_id IN (SELECT tx_id FROM tx_headers WHERE n_inputs = 0)
GROUP BY o.addr_id
"""
