"""Data-quality jobs: cleaned tables with quarantines, defect lists and the validation report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import quality as qa
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path


def _clean(spark: SparkSession, flows: DataFrame, key: list[str], name: str, output_dir: str | None):
    cleaned, quarantine = qa.clean_flows(flows, key)
    root = output_dir or new_path(spark, f"clean_{name}")
    cleaned.write.parquet(f"{root}/{name}")
    quarantine.write.parquet(f"{root}/{name}_quarantine")
    return spark.read.parquet(f"{root}/{name}")


def clean_tx_inputs(spark: SparkSession, ledger_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated usable inputs and the quarantine; return the former."""
    return _clean(spark, ledger(spark, ledger_dir).tx_inputs, qa.INPUT_KEY, "tx_inputs", output_dir)


def clean_tx_outputs(spark: SparkSession, ledger_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the deduplicated usable outputs and the quarantine; return the former."""
    return _clean(spark, ledger(spark, ledger_dir).tx_outputs, qa.OUTPUT_KEY, "tx_outputs", output_dir)


def dangling_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return qa.dangling_inputs(book.tx_inputs, book.tx_outputs)


def double_spent_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return qa.double_spent_outputs(ledger(spark, ledger_dir).tx_inputs)


def unspent_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return qa.unspent_outputs(book.tx_outputs, book.tx_inputs)


def transaction_fees(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return qa.transaction_fees(book.tx_inputs, book.tx_outputs)


def header_count_mismatches(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return qa.header_count_mismatches(book.tx_headers, book.tx_inputs, book.tx_outputs)


def duplicate_tx_hashes(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return qa.duplicate_tx_hashes(ledger(spark, ledger_dir).tx_hashes)


def orphan_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return qa.orphan_transactions(book.tx_inputs, book.tx_outputs, book.tx_headers)


def validate_ledger(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Count every defect, write the one-row report as a table at a new path, read it back."""
    book = ledger(spark, ledger_dir)
    report = qa.validate_ledger(book.tx_inputs, book.tx_outputs, book.tx_headers, book.tx_hashes, book.blocks)
    path = output_path or new_path(spark, "validation")
    report.write.parquet(path)
    return spark.read.parquet(path)
