"""Transaction and block statistics jobs, and the transaction report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import blocks as bl
from ledgerlens.operators import coins as co
from ledgerlens.operators import transactions as tr
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path
from ledgerlens.sources.ledger import read_tsv
from ledgerlens.sources.tsv import write_tsv


def coinbase_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return tr.coinbase_transactions(ledger(spark, ledger_dir).tx_headers)


def transactions_with_hash(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tr.transactions_with_hash(book.tx_headers, book.tx_hashes)


def ledger_counts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tr.ledger_counts(book.tx_headers, book.addresses, book.blocks)


def last_record_id(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tr.last_record_id(
        {
            "blocks": (book.blocks, "block_id"),
            "tx_headers": (book.tx_headers, "tx_id"),
            "tx_hashes": (book.tx_hashes, "tx_id"),
            "addresses": (book.addresses, "addr_id"),
        }
    )


def transaction_values(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return tr.transaction_values(ledger(spark, ledger_dir).tx_outputs)


def total_output_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return tr.total_output_value(ledger(spark, ledger_dir).tx_outputs)


def coinbase_count(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return tr.coinbase_count(ledger(spark, ledger_dir).tx_headers)


def max_input_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tr.max_input_transactions(book.tx_headers, book.tx_hashes)


def coinbase_payouts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tr.coinbase_payouts(book.tx_headers, book.tx_outputs)


def ledger_ratios(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    counts = tr.ledger_counts(book.tx_headers, book.addresses, book.blocks)
    return tr.ledger_ratios(counts, tr.output_value_total(book.tx_outputs))


def block_statistics(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return bl.block_statistics(book.blocks, book.tx_headers, book.tx_outputs)


def block_intervals(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return bl.block_intervals(ledger(spark, ledger_dir).blocks)


def daily_activity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return bl.daily_activity(book.blocks, book.tx_headers, book.tx_inputs, book.tx_outputs)


def change_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return co.change_outputs(book.tx_inputs, book.tx_outputs)


def unspent_value_by_age(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return co.unspent_value_by_age(book.tx_outputs, book.tx_inputs, book.tx_headers, book.blocks)


def transaction_report_rows(book) -> DataFrame:
    """Ledger counts, ratios and coinbase count beside each most-inputs transaction.

    The one-row statistics are sent to the tied transactions, however many there
    are, and stand alone when no tied transaction has a hash.
    """
    counts = tr.ledger_counts(book.tx_headers, book.addresses, book.blocks)
    stats = (
        counts.crossJoin(tr.ledger_ratios(counts, tr.output_value_total(book.tx_outputs)))
        .crossJoin(tr.coinbase_count(book.tx_headers))
    )
    tied = tr.max_input_transactions(book.tx_headers, book.tx_hashes)
    some = tied.select(F.lit(True).alias("some")).limit(1)
    alone = stats.join(some, how="left").where(F.col("some").isNull()).drop("some")
    rows = tied.crossJoin(F.broadcast(stats)).unionByName(alone, allowMissingColumns=True)
    return rows.select(
        "tx_id",
        "block_id",
        "n_inputs",
        "n_outputs",
        "tx_hash",
        "n_transactions",
        "n_addresses",
        "n_blocks",
        "avg_txs_per_address",
        "avg_tx_value",
        "avg_txs_per_block",
        "n_coinbase",
    )


def transaction_report(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the transaction report, store it as TSV at a new path, read it back."""
    rows = transaction_report_rows(ledger(spark, ledger_dir))
    path = output_path or new_path(spark, "transaction_report")
    write_tsv(rows, path)
    return read_tsv(spark, path, rows.schema)


TRANSACTION_REPORT_SQL = f"""
SELECT m.tx_id, m.block_id, m.n_inputs, m.n_outputs, m.tx_hash, c.n_transactions, c.n_addresses, c.n_blocks,
       r.avg_txs_per_address, r.avg_tx_value, r.avg_txs_per_block, k.n_coinbase
FROM ({tr.LEDGER_COUNTS_SQL}) c CROSS JOIN ({tr.LEDGER_RATIOS_SQL}) r CROSS JOIN ({tr.COINBASE_COUNT_SQL}) k
LEFT JOIN ({tr.MAX_INPUT_TRANSACTIONS_SQL}) m ON true
"""
