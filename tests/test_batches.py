"""Batch-maintained tables equal the whole-ledger results and survive reruns."""

import os

from pyspark.sql import functions as F

from helpers import bag, ledger_of, table
from ledgerlens.operators import flows as fl
from ledgerlens.operators import users as us
from ledgerlens.plans import batches as bt
from ledgerlens.plans.common import ledger
from ledgerlens.sources.versioned import VersionedTable


def test_merged_balances_equal_whole_ledger_and_reapplying_changes_nothing(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    book = ledger(spark, folder)
    table_dir = os.path.join(scratch, "balances")
    ranges = bt.tx_ranges(book.tx_inputs, book.tx_outputs, 5)
    balances = VersionedTable(spark, table_dir)
    for batch in ranges[:2]:
        bt.merge_balances_batch(balances, book.tx_inputs, book.tx_outputs, batch)
    # A restart applies every batch again; the two already recorded are skipped.
    result = bt.merge_address_balances(spark, folder, n_batches=5, table_dir=table_dir)
    expected = fl.address_balances(book.tx_inputs, book.tx_outputs)
    assert bag(result.collect()) == bag(expected.collect())
    assert len(VersionedTable(spark, table_dir).commits()) == len(ranges)


def test_batch_sizes_do_not_change_balances(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    one = bt.merge_address_balances(spark, folder, n_batches=1, table_dir=os.path.join(scratch, "a"))
    many = bt.merge_address_balances(spark, folder, n_batches=7, table_dir=os.path.join(scratch, "b"))
    assert bag(one.collect()) == bag(many.collect())


def test_incremental_clustering_equals_whole_ledger(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    book = ledger(spark, folder)
    table_dir = os.path.join(scratch, "users")
    first = bt.incremental_cluster_addresses(spark, folder, n_batches=3, table_dir=table_dir)
    again = bt.incremental_cluster_addresses(spark, folder, n_batches=3, table_dir=table_dir)
    whole = us.cluster_addresses(book.tx_inputs, book.tx_outputs, book.addresses)
    assert bag(first.collect()) == bag(whole.collect()) == bag(again.collect())
    merged_users = first.groupBy("user_id").count().where(F.col("count") > 1).count()
    assert merged_users > 0


def test_many_batches_cross_a_compaction(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    book = ledger(spark, folder)
    balances_dir = os.path.join(scratch, "balances")
    merged = bt.merge_address_balances(spark, folder, n_batches=12, table_dir=balances_dir)
    assert bag(merged.collect()) == bag(fl.address_balances(book.tx_inputs, book.tx_outputs).collect())
    kinds = [c["kind"] for c in VersionedTable(spark, balances_dir).commits()]
    assert kinds.count("base") >= 2
    users_dir = os.path.join(scratch, "users")
    mapping = bt.incremental_cluster_addresses(spark, folder, n_batches=12, table_dir=users_dir)
    whole = us.cluster_addresses(book.tx_inputs, book.tx_outputs, book.addresses)
    assert bag(mapping.collect()) == bag(whole.collect())


def test_restart_with_other_batch_sizes(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    book = ledger(spark, folder)
    stored = VersionedTable(spark, scratch)
    for batch in bt.tx_ranges(book.tx_inputs, book.tx_outputs, 5)[:2]:
        bt.merge_balances_batch(stored, book.tx_inputs, book.tx_outputs, batch)
    result = bt.merge_address_balances(spark, folder, n_batches=3, table_dir=scratch)
    assert bag(result.collect()) == bag(fl.address_balances(book.tx_inputs, book.tx_outputs).collect())


def test_addresses_listed_later_get_users_and_earlier_links(spark, scratch):
    inputs = [(1, 0, 0, 0, 2, 5), (1, 1, 0, 1, 3, 5), (2, 0, 0, 2, 1, 5), (2, 1, 0, 3, 2, 5)]
    outputs = [(1, 0, 9, 4), (1, 1, 9, 4), (2, 0, 4, 9)]
    book = ledger_of(spark, tx_inputs=inputs, tx_outputs=outputs)
    tables = VersionedTable(spark, scratch)
    few = table(spark, "addresses", [(1, "a"), (2, "b")])
    every = table(spark, "addresses", [(i, "x") for i in (1, 2, 3, 4, 9)])
    for addresses, batch in ((few, bt.TxRange(1, 2)), (every, bt.TxRange(1, 3)), (every, bt.TxRange(1, 3))):
        bt.merge_cluster_batch(tables, addresses, book.tx_inputs, book.tx_outputs, batch)
    whole = us.cluster_addresses(book.tx_inputs, book.tx_outputs, every)
    found = bag(bt.stored_mapping(tables).collect())
    assert found == bag(whole.collect()) == [(1, 1), (2, 1), (3, 1), (4, 1), (9, 9)]
