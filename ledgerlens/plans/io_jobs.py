"""Scan and sink jobs: typed reads of each table and TSV round trips."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import ledger as src
from ledgerlens.sources.ledger import table_path
from ledgerlens.session import new_path
from ledgerlens.sources.tsv import round_trip_tsv


def scan_tx_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_tx_inputs(spark, table_path(ledger_dir, "tx_inputs"))


def scan_tx_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_tx_outputs(spark, table_path(ledger_dir, "tx_outputs"))


def scan_tx_headers(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_tx_headers(spark, table_path(ledger_dir, "tx_headers"))


def scan_tx_hashes(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_tx_hashes(spark, table_path(ledger_dir, "tx_hashes"))


def scan_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_addresses(spark, table_path(ledger_dir, "addresses"))


def scan_blocks(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return src.scan_blocks(spark, table_path(ledger_dir, "blocks"))


def write_tsv(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the output table as TSV part files at a new path and read it back."""
    outputs = scan_tx_outputs(spark, ledger_dir)
    return round_trip_tsv(outputs, output_path or new_path(spark, "tx_outputs_tsv"))


def write_tsv_single_file(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Write the output table as one TSV file at a new path and read it back."""
    outputs = scan_tx_outputs(spark, ledger_dir)
    return round_trip_tsv(outputs, output_path or new_path(spark, "tx_outputs_file"), single_file=True)


# Each scan returns its table unchanged (DuckDB test oracles).
SCAN_TX_INPUTS_SQL = "SELECT tx_id, input_seq, prev_tx_id, prev_output_seq, addr_id, amount FROM tx_inputs"
SCAN_TX_OUTPUTS_SQL = "SELECT tx_id, output_seq, addr_id, amount FROM tx_outputs"
SCAN_TX_HEADERS_SQL = "SELECT tx_id, block_id, n_inputs, n_outputs FROM tx_headers"
SCAN_TX_HASHES_SQL = "SELECT tx_id, tx_hash FROM tx_hashes"
SCAN_ADDRESSES_SQL = "SELECT addr_id, addr_hash FROM addresses"
SCAN_BLOCKS_SQL = "SELECT block_id, block_hash, block_time, n_tx FROM blocks"
