"""Chains of payments: the change of each pays the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero
from ledgerlens.functions.joins import in_own_shuffle
from ledgerlens.operators.coins import change_outputs
from ledgerlens.operators.quality import distinct_outputs
from ledgerlens.sources.rounds import RoundStore


def linked_payments(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Every payment with its change output, what it paid others, and the payment made from its change."""
    change = change_outputs(tx_inputs, tx_outputs).select(
        "tx_id", "output_seq", F.col("addr_id").alias("change_addr"), F.col("amount").alias("change_amount")
    )
    spent_by = (
        tx_inputs.where(F.col("tx_id") > F.col("prev_tx_id"))
        .groupBy(F.col("prev_tx_id").alias("tx_id"), F.col("prev_output_seq").alias("output_seq"))
        .agg(F.min("tx_id").alias("spender"))
    )
    payments = change.select(F.col("tx_id").alias("spender"), F.col("tx_id").alias("next"))
    paid = (
        distinct_outputs(tx_outputs)
        .join(change.select("tx_id", F.col("output_seq").alias("change_seq")), "tx_id")
        .groupBy("tx_id")
        .agg(sum_or_zero(F.when(F.col("output_seq") != F.col("change_seq"), F.col("amount"))).alias("paid_out"))
    )
    return (
        change.join(spent_by, ["tx_id", "output_seq"], "left")
        .join(payments, "spender", "left")
        .join(paid, "tx_id")
        .select("tx_id", "next", "paid_out", "change_addr", "change_amount")
    )


def payment_chains(tx_inputs: DataFrame, tx_outputs: DataFrame, state_dir: str) -> DataFrame:
    """Per chain of at least two payments: its ends, its length, what it paid, and where the rest went.

    Every payment first covers itself and points to the next.  A round joins to each what
    its pointer covers and takes over that pointer, which doubles the payments covered, so
    a chain of a million takes twenty rounds.  A stopped run goes on from its last stored round.
    """
    spark = tx_inputs.sparkSession
    payments = RoundStore(spark, f"{state_dir}/payments").step(0, lambda: linked_payments(tx_inputs, tx_outputs))
    rounds = RoundStore(spark, f"{state_dir}/pointers")

    def alone() -> DataFrame:
        return payments.select("tx_id", "next", F.lit(1).cast("bigint").alias("n"), "paid_out", F.col("tx_id").alias("last"))

    def doubled(covered: DataFrame) -> DataFrame:
        further = covered.select(
            F.col("tx_id").alias("next"),
            F.col("next").alias("then"),
            F.col("n").alias("more"),
            F.col("paid_out").alias("more_paid"),
            F.col("last").alias("end"),
        )
        zero = F.lit(0).cast("bigint")
        return covered.join(further, "next", "left").select(
            "tx_id",
            F.col("then").alias("next"),
            (F.col("n") + F.coalesce("more", zero)).alias("n"),
            (F.col("paid_out") + F.coalesce("more_paid", zero)).alias("paid_out"),
            F.coalesce("end", "last").alias("last"),
        )

    last = rounds.last_committed()
    k = last[0] if last else 0
    covered = rounds.step(k, alone)
    while not covered.where(F.col("next").isNotNull()).isEmpty():
        k, current = k + 1, covered
        covered = rounds.commit(k, doubled(current), {"round": k})
    followers = in_own_shuffle(payments.select(F.col("next").alias("tx_id")).distinct(), "tx_id")
    ends = payments.select(
        F.col("tx_id").alias("last"), F.col("change_addr").alias("last_addr_id"), F.col("change_amount").alias("last_amount")
    )
    return (
        covered.where(F.col("n") > 1)
        .join(followers, "tx_id", "left_anti")
        .join(ends, "last")
        .select(
            F.col("tx_id").alias("first_tx_id"),
            F.col("last").alias("last_tx_id"),
            F.col("n").alias("n_payments"),
            "paid_out",
            "last_addr_id",
            "last_amount",
        )
    )


PAYMENT_CHAINS_SQL_TEMPLATE = """
WITH RECURSIVE change AS ({change_outputs}),
spent AS (
  SELECT c.tx_id, min(i.tx_id) AS spender
  FROM change c JOIN tx_inputs i ON i.prev_tx_id = c.tx_id AND i.prev_output_seq = c.output_seq AND i.tx_id > c.tx_id
  GROUP BY c.tx_id),
links AS (SELECT tx_id, spender AS next FROM spent WHERE spender IN (SELECT tx_id FROM change)),
paid AS (
  SELECT o.tx_id, coalesce(sum(o.amount) FILTER (WHERE o.output_seq <> c.output_seq), 0) AS paid_out
  FROM (SELECT DISTINCT * FROM tx_outputs) o JOIN change c ON c.tx_id = o.tx_id GROUP BY o.tx_id),
chain(first_tx_id, tx_id, n, paid_out) AS (
  SELECT tx_id, tx_id, 1, paid_out FROM paid WHERE tx_id NOT IN (SELECT next FROM links)
  UNION ALL
  SELECT c.first_tx_id, l.next, c.n + 1, c.paid_out + p.paid_out
  FROM chain c JOIN links l ON l.tx_id = c.tx_id JOIN paid p ON p.tx_id = l.next)
SELECT c.first_tx_id, c.tx_id AS last_tx_id, CAST(c.n AS BIGINT) AS n_payments, CAST(c.paid_out AS BIGINT) AS paid_out,
       e.addr_id AS last_addr_id, e.amount AS last_amount
FROM chain c JOIN change e ON e.tx_id = c.tx_id
WHERE c.n > 1 AND c.tx_id NOT IN (SELECT tx_id FROM links)
"""
