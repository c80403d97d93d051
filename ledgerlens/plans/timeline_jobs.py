"""Jobs over addresses' histories: balances at given times, sessions, rolling activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import timelines as tl
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path

ROLLING_WINDOWS = [7, 30, 365]


def balance_at_times(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """What each paid address holds 30 days after the payment."""
    book = ledger(spark, ledger_dir)
    return tl.balances_after_payments(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks)


def activity_sessions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return tl.activity_sessions(tl.address_moments(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks))


def rolling_active_addresses(spark: SparkSession, ledger_dir: str, summary_path: str | None = None) -> DataFrame:
    """Store the day sketches at a new path and answer the usual windows from them."""
    book = ledger(spark, ledger_dir)
    path = summary_path or new_path(spark, "daily_addresses")
    tl.daily_address_sketches(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks).write.parquet(path)
    return tl.rolling_active_addresses(spark.read.parquet(path), book.blocks, ROLLING_WINDOWS)
