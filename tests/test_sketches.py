"""Approximate statistics stay within their stated bounds."""

import os
import random

from pyspark.sql import functions as F

from ledgerlens.model import TX_OUTPUTS
from ledgerlens.operators import distribution as di
from ledgerlens.operators import sketches as sk
from ledgerlens.operators import transactions as tr
from ledgerlens.plans.common import ledger


def test_active_address_estimate_within_two_percent(spark, data_root):
    for scale in ("sf0.01", "odd"):
        book = ledger(spark, os.path.join(data_root, scale))
        ids = book.tx_inputs.select("addr_id").unionByName(book.tx_outputs.select("addr_id"))
        exact = ids.where(F.col("addr_id").isNotNull()).distinct().count()
        estimate = sk.approx_active_address_count(book.tx_inputs, book.tx_outputs).first()[0]
        assert abs(estimate - exact) <= 0.02 * exact


def test_value_quantiles_within_rank_error(spark, data_root):
    book = ledger(spark, os.path.join(data_root, "sf0.01"))
    values = sorted(r.output_value for r in tr.transaction_values(book.tx_outputs).collect())
    n = len(values)
    for row in sk.approx_value_quantiles(tr.transaction_values(book.tx_outputs)).collect():
        below = sum(1 for v in values if v < row.value)
        at_or_below = sum(1 for v in values if v <= row.value)
        assert row.value in values
        assert below <= (row.q + 0.01) * n and at_or_below >= (row.q - 0.01) * n


def test_heavy_receivers_found_with_bounded_error(spark):
    rng = random.Random(3)
    rows = []
    # Made-up skewed outputs: address 1 takes a fifth, 2 and 3 a few percent, a long tail the rest.
    for i in range(60_000):
        r = rng.random()
        addr = 1 if r < 0.2 else 2 if r < 0.23 else 3 if r < 0.242 else 4 if r < 0.246 else rng.randrange(10, 40_000)
        rows.append((i, 0, addr, 1))
    frame = spark.createDataFrame(rows, TX_OUTPUTS).repartition(6)
    counts = {}
    for _, _, addr, _ in rows:
        counts[addr] = counts.get(addr, 0) + 1
    n = len(rows)
    found = {r.addr_id: r.est_outputs for r in sk.approx_top_receivers(frame).collect()}
    must = {a for a, c in counts.items() if c >= 0.01 * n}
    never = {a for a, c in counts.items() if c < 0.005 * n}
    assert must <= set(found) and not (set(found) & never)
    for addr, est in found.items():
        assert abs(est - counts[addr]) <= 0.001 * n * 5


def test_concentration_matches_pairwise_definition(spark):
    rng = random.Random(9)
    # Balances with ties and one large holder; -1 and non-positive balances are excluded.
    balances = [(i, rng.choice([5, 5, 5, 17, 100, 2500, rng.randrange(1, 10**6)])) for i in range(1, 400)]
    balances += [(-1, 10**9), (999, 0), (1000, -40)]
    frame = spark.createDataFrame(balances, "addr_id bigint, balance bigint")
    row = di.balance_concentration(frame).first()
    xs = sorted(b for a, b in balances if b > 0 and a != -1)
    n = len(xs)
    mean = sum(xs) / n
    gini = sum(abs(a - b) for a in xs for b in xs) / (2 * n * n * mean)
    top = sum(sorted(xs, reverse=True)[: -(-n // 100)]) / sum(xs)
    assert row.n_positive == n and row.total_positive == sum(xs)
    assert abs(row.gini - gini) < 1e-9 and abs(row.top1pct_share - top) < 1e-12


def test_concentration_of_nothing(spark):
    frame = spark.createDataFrame([(1, 0), (-1, 50)], "addr_id bigint, balance bigint")
    row = di.balance_concentration(frame).first()
    assert (row.n_positive, row.total_positive, row.top1pct_share, row.gini) == (0, 0, None, None)


def test_heavy_receivers_on_ledger_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        outputs = ledger(spark, os.path.join(data_root, scale)).tx_outputs
        counts = {r.addr_id: r["count"] for r in outputs.where(F.col("addr_id").isNotNull()).groupBy("addr_id").count().collect()}
        n = sum(counts.values())
        found = {r.addr_id: r.est_outputs for r in sk.approx_top_receivers(outputs).collect()}
        assert {a for a, c in counts.items() if c >= 0.01 * n} <= set(found)
        assert not {a for a, c in counts.items() if c < 0.005 * n} & set(found)
        assert all(abs(est - counts[a]) <= 0.001 * n for a, est in found.items())
        assert 1 in found


def test_concentration_does_not_depend_on_exchange_reuse(spark, data_root):
    outputs = ledger(spark, os.path.join(data_root, "sf0.01")).tx_outputs
    balances = outputs.groupBy("addr_id").agg(F.sum("amount").alias("balance"))
    reused = di.balance_concentration(balances).first()
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert di.balance_concentration(balances).first() == reused
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
