"""Address statistics jobs: balances, activity, distribution and the address report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from ledgerlens.functions.columns import ratio
from ledgerlens.operators import blocks as bl
from ledgerlens.operators import distribution as di
from ledgerlens.operators import flows as fl
from ledgerlens.operators import sketches as sk
from ledgerlens.operators import transactions as tr
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path
from ledgerlens.sources.tsv import read_report, read_report_lines, write_report

TOP_K = 100


def project_flows(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return fl.project_flows(book.tx_inputs, book.tx_outputs)


def address_spent(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.address_spent(ledger(spark, ledger_dir).tx_inputs)


def address_received(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.address_received(ledger(spark, ledger_dir).tx_outputs)


def address_balances(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return fl.address_balances(book.tx_inputs, book.tx_outputs)


def address_balance_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return fl.address_balance_summary(book.tx_inputs, book.tx_outputs, book.addresses)


def richest_address(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.richest(address_balances(spark, ledger_dir), "addr_id")


def richest_known_address(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    known = fl.address_balances(book.tx_inputs, book.tx_outputs, include_unknown=False)
    return fl.richest(known, "addr_id")


def top_richest_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.top_balances(address_balances(spark, ledger_dir), "addr_id", TOP_K)


def address_tx_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.address_tx_inputs(ledger(spark, ledger_dir).tx_inputs)


def address_tx_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.address_tx_outputs(ledger(spark, ledger_dir).tx_outputs)


def address_activity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return fl.address_activity(book.tx_inputs, book.tx_outputs, book.addresses)


def address_tx_counts(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return fl.address_tx_counts(book.tx_inputs, book.tx_outputs)


def address_reuse(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.address_reuse(ledger(spark, ledger_dir).tx_outputs)


def address_first_last_seen(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return bl.address_first_last_seen(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks)


def address_balance_history(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return bl.address_balance_history(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks)


def balance_histogram(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return di.balance_histogram(address_balances(spark, ledger_dir))


def balance_concentration(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return di.balance_concentration(address_balances(spark, ledger_dir))


def approx_active_address_count(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return sk.approx_active_address_count(book.tx_inputs, book.tx_outputs)


def approx_tx_value_quantiles(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return sk.approx_value_quantiles(tr.transaction_values(ledger(spark, ledger_dir).tx_outputs))


def approx_top_receiving_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return sk.approx_top_receivers(ledger(spark, ledger_dir).tx_outputs)


ADDRESS_REPORT_SCHEMA = StructType(
    [
        StructField("richest_addr_id", LongType()),
        StructField("richest_balance", LongType()),
        StructField("total_balance", LongType()),
        StructField("n_addresses", LongType()),
        StructField("avg_balance", DoubleType()),
        StructField("n_input_pairs", LongType()),
        StructField("n_output_pairs", LongType()),
        StructField("avg_input_txs", DoubleType()),
        StructField("avg_output_txs", DoubleType()),
        StructField("n_tx_with_outputs", LongType()),
        StructField("total_output_value", LongType()),
    ]
)


def address_report_row(book) -> DataFrame:
    """Richest address, balance total and average, pairs per address, output value.

    Each flow table is read twice, once summed by address and once counted by
    transaction.  Nothing but one-row totals is kept between the two.
    """
    wealth = fl.wealth(fl.address_balances(book.tx_inputs, book.tx_outputs), "addr_id")
    totals = fl.pair_totals(fl.flow_pairs(book.tx_inputs, book.tx_outputs))
    row = wealth.crossJoin(totals).crossJoin(fl.row_count(book.addresses, "n_addresses"))
    return row.withColumnRenamed("richest", "richest_addr_id").select(
        *[field.name for field in ADDRESS_REPORT_SCHEMA.fields if not field.name.startswith("avg_")],
        ratio("total_balance", "n_addresses").alias("avg_balance"),
        ratio("n_input_pairs", "n_addresses").alias("avg_input_txs"),
        ratio("n_output_pairs", "n_addresses").alias("avg_output_txs"),
    ).select([field.name for field in ADDRESS_REPORT_SCHEMA.fields])


def address_report(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the address report, store it as metric lines and read it back."""
    path = output_path or new_path(spark, "address_report")
    write_report(address_report_row(ledger(spark, ledger_dir)), path)
    return read_report(spark, path, ADDRESS_REPORT_SCHEMA)


def write_report_lines(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Store the address report as metric lines and return the lines read back."""
    path = output_path or new_path(spark, "report")
    write_report(address_report_row(ledger(spark, ledger_dir)), path)
    return read_report_lines(spark, path)


ADDRESS_REPORT_SQL = f"""
SELECT r.addr_id AS richest_addr_id, r.balance AS richest_balance, s.total_balance, s.n_addresses,
       s.avg_balance, a.n_input_pairs, a.n_output_pairs, a.avg_input_txs, a.avg_output_txs,
       v.n_tx_with_outputs, v.total_output_value
FROM ({fl.ADDRESS_BALANCE_SUMMARY_SQL}) s CROSS JOIN ({fl.ADDRESS_ACTIVITY_SQL}) a
CROSS JOIN ({tr.TOTAL_OUTPUT_VALUE_SQL}) v LEFT JOIN ({fl.RICHEST_ADDRESS_SQL}) r ON true
"""
BALANCE_HISTOGRAM_SQL = di.BALANCE_HISTOGRAM_SQL_TEMPLATE.format(balances=fl.ADDRESS_BALANCES_SQL)
BALANCE_CONCENTRATION_SQL = di.BALANCE_CONCENTRATION_SQL_TEMPLATE.format(balances=fl.ADDRESS_BALANCES_SQL)

# The report stored as metric lines read back as numbers: one row per column.
WRITE_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{field.name}' AS metric, CAST({field.name} AS DOUBLE) AS value FROM ({ADDRESS_REPORT_SQL})"
    for field in ADDRESS_REPORT_SCHEMA.fields
)
