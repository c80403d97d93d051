"""Empty tables, negative balances, ties and the unknown address."""

from helpers import bag, ledger_of
from ledgerlens.operators import flows as fl
from ledgerlens.operators import ownership as ow
from ledgerlens.operators import transactions as tr
from ledgerlens.operators import users as us


def test_empty_ledger_gives_zero_totals_null_ratios_and_empty_top_k(spark):
    book = ledger_of(spark)
    summary = fl.address_balance_summary(book.tx_inputs, book.tx_outputs, book.addresses).first()
    assert (summary.total_balance, summary.n_addresses, summary.avg_balance) == (0, 0, None)
    assert fl.richest(fl.address_balances(book.tx_inputs, book.tx_outputs)).count() == 0
    values = tr.total_output_value(book.tx_outputs).first()
    assert (values.n_tx_with_outputs, values.total_output_value) == (0, 0)
    assert tr.max_input_transactions(book.tx_headers, book.tx_hashes).count() == 0
    assert tr.coinbase_count(book.tx_headers).first().n_coinbase == 0
    assert us.user_count(us.cluster_addresses(book.tx_inputs, book.tx_outputs, book.addresses)).first().n_users == 0


def test_spend_only_address_has_negative_balance_and_ties_pick_lowest_id(spark):
    book = ledger_of(
        spark,
        tx_inputs=[(5, 0, 1, 0, 3, 10)],
        tx_outputs=[(5, 0, 8, 4), (5, 1, 7, 4)],
    )
    balances = {r.addr_id: r.balance for r in fl.address_balances(book.tx_inputs, book.tx_outputs).collect()}
    assert balances == {3: -10, 8: 4, 7: 4}
    richest = fl.richest(fl.address_balances(book.tx_inputs, book.tx_outputs)).first()
    assert (richest.addr_id, richest.balance) == (7, 4)


def test_two_outputs_to_one_address_is_not_a_single_output(spark):
    book = ledger_of(spark, tx_outputs=[(1, 0, 4, 1), (1, 1, 4, 1), (2, 0, 5, 1), (2, 0, 5, 1)])
    singles = ow.single_output_transactions(book.tx_outputs).collect()
    assert bag(singles) == bag([(2, 0, 5, 1)])


def test_transactions_sharing_only_the_unknown_address_stay_apart(spark):
    book = ledger_of(
        spark,
        tx_inputs=[(10, 0, 1, 0, -1, 1), (10, 1, 1, 1, 3, 1), (11, 0, 2, 0, -1, 1), (11, 1, 2, 1, 4, 1)],
        tx_outputs=[(10, 0, 9, 2), (10, 1, 8, 0), (11, 0, 9, 2), (11, 1, 7, 0)],
        addresses=[(a, None) for a in (3, 4, 7, 8, 9)],
    )
    users = {r.addr_id: r.user_id for r in us.cluster_addresses(book.tx_inputs, book.tx_outputs, book.addresses).collect()}
    assert users == {3: 3, 4: 4, 7: 7, 8: 8, 9: 9}


def test_first_transaction_members_do_not_link_to_address_zero(spark):
    book = ledger_of(
        spark,
        tx_inputs=[(0, 0, 9, 0, 5, 1), (0, 1, 9, 1, 6, 1)],
        tx_outputs=[(0, 0, 7, 1), (0, 1, 8, 1)],
        addresses=[(a, None) for a in (0, 5, 6, 7, 8)],
    )
    edges = ow.build_ownership_edges(book.tx_inputs, book.tx_outputs).collect()
    assert bag(edges) == bag([(5, 6, 0)])


def test_unlisted_member_does_not_split_or_join_users(spark):
    # Address 2**40 is not listed: it neither links nor splits 3 and 4.
    book = ledger_of(
        spark,
        tx_inputs=[(1, 0, 0, 0, 2**40, 1), (1, 1, 0, 1, 4, 1), (1, 2, 0, 2, 3, 1)],
        tx_outputs=[(1, 0, 6, 3)],
        addresses=[(a, None) for a in (3, 4, 6, 2**41)],
    )
    users = {r.addr_id: r.user_id for r in us.cluster_addresses(book.tx_inputs, book.tx_outputs, book.addresses).collect()}
    assert users == {3: 3, 4: 3, 6: 3, 2**41: 2**41}


def test_transaction_without_hash_drops_out(spark):
    book = ledger_of(spark, tx_headers=[(1, 0, 0, 1), (2, 0, 0, 1)], tx_hashes=[(1, "a")])
    assert bag(tr.transactions_with_hash(book.tx_headers, book.tx_hashes).collect()) == bag([(1, 0, 0, 1, "a")])


def brute_force_edges(members):
    """Per-position definition: position i >= 2 yields {(a1, ai), (a(i-1), ai)} minus self-loops."""
    by_tx = {}
    for tx, side, seq, addr in members:
        by_tx.setdefault(tx, []).append((side, seq, addr))
    out = []
    for tx, rows in by_tx.items():
        addrs = [a for _, _, a in sorted(rows)]
        for i in range(1, len(addrs)):
            out.extend((s, addrs[i], tx) for s in {addrs[0], addrs[i - 1]} if s != addrs[i])
    return out


def test_ownership_edges_with_repeated_members_match_the_definition(spark):
    import random

    rng = random.Random(4)
    members = []
    for tx in range(40):
        for seq in range(rng.randrange(1, 8)):
            addr = rng.choice([1, 2, 3, 4, 5])
            members.extend([(tx, 0, seq, addr)] * rng.choice([1, 1, 2, 5]))
        if rng.random() < 0.5:
            members.append((tx, 1, 0, rng.choice([1, 2, 6])))
    frame = spark.createDataFrame(members, "tx_id bigint, side int, seq int, addr_id bigint")
    assert bag(ow.ownership_edges(frame).collect()) == bag(brute_force_edges(members))
    assert bag(ow.edge_set(frame).collect()) == bag(set(brute_force_edges(members)))
    # Ranges of two positions: previous members cross range and side boundaries.
    assert bag(ow.ownership_edges(frame, width=2).collect()) == bag(brute_force_edges(members))
    assert bag(ow.edge_set(frame, width=2).collect()) == bag(set(brute_force_edges(members)))
