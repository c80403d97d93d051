"""A ten-transaction ledger small enough to check by hand.

Value is conserved, amounts exceed 32 bits and the cases cover both
heuristics, the unknown address, repeated addresses and ties.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from helpers import bag, ledger_of
from ledgerlens.operators import flows as fl
from ledgerlens.operators import ownership as ow
from ledgerlens.operators import transactions as tr
from ledgerlens.operators import users as us

UNIT = 1_000_000_000
OUTPUTS = [
    (0, 0, 0, 5),
    (1, 0, 1, 3), (1, 1, 2, 2),
    (2, 0, 3, 6), (2, 1, 4, 2),
    (3, 0, 4, 1), (3, 1, 4, 1), (3, 2, 5, 3),
    (4, 0, 6, 2),
    (5, 0, 7, 5), (5, 1, -1, 1),
    (6, 0, -1, 2), (6, 1, 8, 3),
    (7, 0, 9, 6),
    (8, 0, 2, 4), (8, 1, 8, 3),
    (9, 0, 10, 5),
]
SPENDS = [
    (2, 0, 0, 0), (2, 1, 1, 0),
    (4, 0, 1, 1),
    (5, 0, 2, 1), (5, 1, 3, 0), (5, 2, 3, 2),
    (7, 0, 5, 1), (7, 1, 4, 0), (7, 2, 6, 1),
    (8, 0, 2, 0), (8, 1, 3, 1),
    (9, 0, 5, 0),
]
HEADERS = [(0, 0, 0, 1), (1, 1, 0, 2), (2, 1, 2, 2), (3, 2, 0, 3), (4, 2, 1, 1), (5, 2, 3, 2),
           (6, 3, 0, 2), (7, 3, 3, 1), (8, 3, 2, 2), (9, 3, 1, 1)]


@pytest.fixture(scope="module")
def golden(spark):
    outputs = [(t, s, a, u * UNIT) for t, s, a, u in OUTPUTS]
    by_outpoint = {(t, s): (a, v) for t, s, a, v in outputs}
    inputs = [(t, s, pt, ps, *by_outpoint[(pt, ps)]) for t, s, pt, ps in SPENDS]
    start = dt.datetime(2011, 1, 1, tzinfo=dt.timezone.utc)
    return ledger_of(
        spark,
        tx_outputs=outputs,
        tx_inputs=inputs,
        tx_headers=HEADERS,
        tx_hashes=[(t, f"h{t}") for t, *_ in HEADERS],
        addresses=[(a, f"addr{a}") for a in range(12)],
        blocks=[(b, "0" * 64, start + dt.timedelta(minutes=10 * b), 1) for b in range(4)],
    )


def test_single_outputs_include_first_and_last(golden):
    rows = ow.single_output_transactions(golden.tx_outputs).select("tx_id").collect()
    assert sorted(r.tx_id for r in rows) == [0, 4, 7, 9]


def test_edges(golden):
    edges = ow.build_ownership_edges(golden.tx_inputs, golden.tx_outputs)
    assert bag(edges.collect()) == bag(
        [(0, 1, 2), (2, 6, 4), (4, 5, 5), (6, 8, 7), (6, 9, 7), (8, 9, 7), (3, 4, 8), (7, 10, 9)]
    )


def test_users(golden):
    mapping = us.cluster_addresses(golden.tx_inputs, golden.tx_outputs, golden.addresses)
    users = {r.addr_id: r.user_id for r in mapping.collect()}
    expected = {0: 0, 1: 0, 2: 2, 6: 2, 8: 2, 9: 2, 3: 3, 4: 3, 5: 3, 7: 7, 10: 7, 11: 11}
    assert users == expected


def test_address_balances(golden):
    rows = fl.address_balances(golden.tx_inputs, golden.tx_outputs).collect()
    balances = {r.addr_id: r.balance // UNIT for r in rows}
    assert balances == {-1: 2, 0: 0, 1: 0, 2: 4, 3: 0, 4: 0, 5: 0, 6: 0, 7: 0, 8: 3, 9: 6, 10: 5}
    richest = fl.richest(fl.address_balances(golden.tx_inputs, golden.tx_outputs)).collect()
    assert [(r.addr_id, r.balance) for r in richest] == [(9, 6 * UNIT)]


def test_user_statistics(golden):
    mapping = us.cluster_addresses(golden.tx_inputs, golden.tx_outputs, golden.addresses)
    balances = us.user_balances(golden.tx_inputs, golden.tx_outputs, mapping)
    assert {r.user_id: r.balance // UNIT for r in balances.collect()} == {0: 0, 2: 13, 3: 0, 7: 5}
    summary = us.user_balance_summary(balances, mapping).first()
    assert summary.n_users == 5 and summary.avg_balance == pytest.approx(18 * UNIT / 5)
    activity = us.user_activity(
        us.user_tx_inputs(golden.tx_inputs, mapping), us.user_tx_outputs(golden.tx_outputs, mapping), mapping
    ).first()
    assert (activity.n_input_pairs, activity.n_output_pairs) == (6, 11)
    richest = fl.richest(balances, "user_id")
    payment = us.largest_payment_to_richest_user(
        richest, us.user_tx_outputs(golden.tx_outputs, mapping), golden.tx_hashes
    ).collect()
    assert [(r.tx_id, r.user_id, r.received, r.tx_hash) for r in payment] == [(8, 2, 7 * UNIT, "h8")]


def test_ratios_and_ties(golden):
    summary = fl.address_balance_summary(golden.tx_inputs, golden.tx_outputs, golden.addresses).first()
    assert summary.avg_balance == pytest.approx(20 * UNIT / 12)
    activity = fl.address_activity(golden.tx_inputs, golden.tx_outputs, golden.addresses).first()
    assert (activity.n_input_pairs, activity.n_output_pairs) == (11, 16)
    counts = tr.ledger_counts(golden.tx_headers, golden.addresses, golden.blocks)
    ratios = tr.ledger_ratios(counts, tr.output_value_total(golden.tx_outputs)).first()
    assert ratios.avg_tx_value == pytest.approx(54 * UNIT / 10)
    assert ratios.avg_txs_per_address == pytest.approx(10 / 12)
    assert ratios.avg_txs_per_block == pytest.approx(10 / 4)
    tied = tr.max_input_transactions(golden.tx_headers, golden.tx_hashes)
    assert sorted(r.tx_id for r in tied.collect()) == [5, 7]
    assert tr.coinbase_count(golden.tx_headers).first().n_coinbase == 4


def test_shuffled_rows_and_partitions_do_not_matter(golden):
    base = bag(ow.build_ownership_edges(golden.tx_inputs, golden.tx_outputs).collect())
    shuffled_inputs = golden.tx_inputs.orderBy(F.rand(7)).repartition(5)
    shuffled_outputs = golden.tx_outputs.orderBy(F.rand(3)).repartition(3)
    assert bag(ow.build_ownership_edges(shuffled_inputs, shuffled_outputs).collect()) == base
