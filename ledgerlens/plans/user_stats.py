"""User statistics jobs over a stored address-to-user mapping, and the user report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from ledgerlens.operators import blocks as bl
from ledgerlens.operators import flows as fl
from ledgerlens.operators import users as us
from ledgerlens.plans.common import ledger, stored_address_users
from ledgerlens.session import new_path
from ledgerlens.sources.tsv import read_report, write_report

TOP_K = 100


def _book_and_users(spark: SparkSession, ledger_dir: str):
    return ledger(spark, ledger_dir), stored_address_users(spark, ledger_dir)


def user_count(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return us.user_count(stored_address_users(spark, ledger_dir))


def inputs_with_user(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.with_user(book.tx_inputs, users)


def outputs_with_user(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.with_user(book.tx_outputs, users)


def user_spent(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_spent(book.tx_inputs, users)


def user_received(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_received(book.tx_outputs, users)


def user_balances(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_balances(book.tx_inputs, book.tx_outputs, users)


def user_balance_summary(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_balance_summary(us.user_balances(book.tx_inputs, book.tx_outputs, users), users)


def richest_user(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.richest(user_balances(spark, ledger_dir), "user_id")


def top_richest_users(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return fl.top_balances(user_balances(spark, ledger_dir), "user_id", TOP_K)


def user_tx_inputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_tx_inputs(book.tx_inputs, users)


def user_tx_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_tx_outputs(book.tx_outputs, users)


def user_activity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_activity(
        us.user_tx_inputs(book.tx_inputs, users), us.user_tx_outputs(book.tx_outputs, users), users
    )


def largest_payment_to_richest_user(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    richest = fl.richest(us.user_balances(book.tx_inputs, book.tx_outputs, users), "user_id")
    # Only outputs to the richest user's own addresses are added up by transaction.
    own = users.join(F.broadcast(richest.select("user_id")), "user_id", "left_semi")
    return us.largest_payment_to_richest_user(richest, us.user_tx_outputs(book.tx_outputs, own), book.tx_hashes)


def user_flows(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.user_flows(book.tx_inputs, book.tx_outputs, users)


def top_senders_by_value(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return us.top_senders(book.tx_inputs, book.tx_outputs, users, TOP_K)


def user_first_last_seen(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book, users = _book_and_users(spark, ledger_dir)
    return bl.first_last_seen_by(book.tx_inputs, book.tx_outputs, book.tx_headers, book.blocks, users)


USER_REPORT_SCHEMA = StructType(
    [
        StructField("n_users", LongType()),
        StructField("richest_user_id", LongType()),
        StructField("richest_balance", LongType()),
        StructField("total_balance", LongType()),
        StructField("avg_balance", DoubleType()),
        StructField("n_input_pairs", LongType()),
        StructField("n_output_pairs", LongType()),
        StructField("avg_input_txs", DoubleType()),
        StructField("avg_output_txs", DoubleType()),
        StructField("total_output_value", LongType()),
        StructField("largest_payment_tx_id", LongType()),
        StructField("largest_payment", LongType()),
        StructField("largest_payment_hash", StringType()),
    ]
)


def user_report_row(book, users: DataFrame) -> DataFrame:
    """All user statistics in one row; parts without an answer are null.

    Each flow table is read twice: summed by address for the users' balances, then by
    transaction and user for the pairs and for the largest payment to the richest user,
    whom the first pass has found.  Only single rows pass from one job to the next.
    """
    balances = us.user_balances(book.tx_inputs, book.tx_outputs, users)
    wealth = fl.wealth(balances, "user_id").crossJoin(us.user_count(users)).first()
    sides = us.user_tx_sides(fl.sided_flows(book.tx_inputs, book.tx_outputs), users)
    activity = sides.agg(
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("side") == fl.SIDE_SPENT), 1)).alias("n_in"),
        F.count(F.when(F.col("user_id").isNotNull() & (F.col("side") == fl.SIDE_RECEIVED), 1)).alias("n_out"),
        fl.side_sum(fl.SIDE_RECEIVED).alias("value"),
        F.max(
            F.when(
                (F.col("side") == fl.SIDE_RECEIVED) & (F.col("user_id") == F.lit(wealth.richest)),
                F.struct("amount", (-F.col("tx_id")).alias("early"), "tx_id"),
            )
        ).alias("payment"),
    ).first()
    paid = activity.payment
    known_hash = book.tx_hashes.where(F.col("tx_id") == F.lit(paid.tx_id)).first() if paid else None
    n_users = wealth.n_users

    def per_user(total: int) -> float | None:
        return total / n_users if n_users else None

    row = (
        n_users,
        wealth.richest,
        wealth.richest_balance,
        wealth.total_balance,
        per_user(wealth.total_balance),
        activity.n_in,
        activity.n_out,
        per_user(activity.n_in),
        per_user(activity.n_out),
        activity.value,
        *((paid.tx_id, paid.amount, known_hash.tx_hash) if known_hash else (None, None, None)),
    )
    return users.sparkSession.createDataFrame([row], USER_REPORT_SCHEMA)


def user_report(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    """Compute the user report over the stored mapping, store it, read it back."""
    book, users = _book_and_users(spark, ledger_dir)
    path = output_path or new_path(spark, "user_report")
    write_report(user_report_row(book, users), path)
    return read_report(spark, path, USER_REPORT_SCHEMA)
