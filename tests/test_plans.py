"""Plan shapes: one exchange for balances, pushdown, no Python in the hot paths."""

import os

import pytest
from pyspark.sql import functions as F

from helpers import ledger_of
from ledgerlens.operators import flows as fl
from ledgerlens.operators import graph as gr
from ledgerlens.operators import ownership as ow
from ledgerlens.operators import quality as qa
from ledgerlens.operators import users as us
from ledgerlens.plans import address_stats, flow_table, transaction_stats, user_stats
from ledgerlens.plans.common import ledger


def executed(frame) -> str:
    frame.collect()
    return frame._jdf.queryExecution().executedPlan().toString()


def test_balances_use_one_exchange_and_partial_aggregation(spark, data_root):
    book = ledger(spark, os.path.join(data_root, "sf0.001"))
    plan = fl.address_balances(book.tx_inputs, book.tx_outputs)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_sum" in plan
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan


def test_filters_and_columns_reach_the_scan(spark, data_root):
    book = ledger(spark, os.path.join(data_root, "sf0.001"))
    plan = executed(fl.address_tx_inputs(book.tx_inputs))
    assert "PushedFilters: [IsNotNull(addr_id)]" in plan
    assert "ReadSchema: struct<tx_id:bigint,addr_id:bigint>" in plan


def test_edge_construction_has_no_python_and_no_global_window(spark, data_root):
    book = ledger(spark, os.path.join(data_root, "sf0.001"))
    plan = ow.build_ownership_edges(book.tx_inputs, book.tx_outputs)._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan
    assert "SinglePartition" not in plan


@pytest.fixture()
def small_skew_limits(spark):
    """Settings under which a test's few rows count as skewed; joins are never broadcast."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        "spark.sql.shuffle.partitions": "64",
    }
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def test_hot_address_join_is_split_by_adaptive_execution(spark, data_root, small_skew_limits):
    folder = os.path.join(data_root, "sf0.01")
    # Many map tasks, as on a cluster; the service address holds a tenth of all inputs.
    inputs = spark.read.parquet(f"{folder}/tx_inputs.parquet").repartition(16)
    mapping = spark.read.parquet(f"{folder}/addresses.parquet").selectExpr("addr_id", "addr_id AS user_id")
    assert "skew=true" in executed(us.with_user(inputs, mapping))


def test_edges_of_a_hub_are_split_between_tasks(spark, scratch, small_skew_limits):
    """Four fifths of all edges meet one vertex, the lowest in one table and the highest in the other."""
    n = 40_000

    def stored(name: str, **columns):
        spark.range(1, n, 1, 16).select(*[c.cast("bigint").alias(k) for k, c in columns.items()]).write.parquet(
            f"{scratch}/{name}"
        )
        return spark.read.parquet(f"{scratch}/{name}")

    i = F.col("id")
    low_hub = stored("low", hi=i, lo=F.when(i % 5 < 4, 0).otherwise(i - 1))
    high_hub = stored("high", hi=F.when(i % 5 < 4, 2 * n).otherwise(i + n), lo=i)
    members = stored("members", tx_id=F.when(i % 5 < 4, 1).otherwise(i), addr_id=i)
    ids = spark.range(n).withColumnRenamed("id", "v").distinct()
    edges = low_hub.withColumnsRenamed({"lo": "src", "hi": "dst"})
    assert "skew=true" in executed(gr.large_star(low_hub))
    assert "skew=true" in executed(gr.small_star(high_hub))
    assert "skew=true" in executed(ow.star_edges(members))
    assert "skew=true" in executed(gr.edges_between(edges, ids))


def test_linking_members_sorts_nothing(spark):
    members = spark.createDataFrame([(1, 5), (1, 3), (1, 9), (2, 4), (3, 6), (3, 6), (3, 2)], "tx_id long, addr_id long")
    edges = ow.star_edges(members)
    plan = executed(edges)
    assert sorted(map(tuple, edges.collect())) == [(2, 6), (3, 5), (3, 9)]
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_reports_read_each_flow_table_at_most_twice(spark, data_root):
    book = ledger(spark, os.path.join(data_root, "sf0.001"))
    report = address_stats.address_report_row(book)
    checks = qa.validate_ledger(book.tx_inputs, book.tx_outputs, book.tx_headers, book.tx_hashes, book.blocks)
    for frame in (report, checks):
        plan = frame._jdf.queryExecution().sparkPlan().toString()
        assert 1 <= plan.count("/tx_inputs.parquet") <= 2
        assert 1 <= plan.count("/tx_outputs.parquet") <= 2
        assert "InMemoryTableScan" not in plan


def test_statistics_are_sent_to_the_tied_transactions(spark):
    headers = [(tx, 1, 0, 1) for tx in range(50)]
    book = ledger_of(spark, tx_headers=headers, tx_hashes=[(tx, f"{tx:064x}") for tx in range(50)])
    rows = transaction_stats.transaction_report_rows(book)
    assert rows.count() == 50
    assert {row.n_transactions for row in rows.collect()} == {50}
    # Without any hash the statistics stand alone.
    alone = transaction_stats.transaction_report_rows(ledger_of(spark, tx_headers=headers)).collect()
    assert [(row.tx_id, row.n_transactions) for row in alone] == [(None, 50)]


def optimized(frame) -> str:
    return frame._jdf.queryExecution().optimizedPlan().toString()


def test_hashes_join_the_flow_table_after_the_users(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    book = ledger(spark, folder)
    users = book.addresses.select("addr_id", F.col("addr_id").alias("user_id"))
    joins = [line for line in optimized(flow_table.flow_rows(book, users)).splitlines() if "Join LeftOuter" in line]
    assert "tx_id" in joins[0] and "tx_id" in joins[1] and "addr_id" in joins[2]


def test_users_per_transaction_need_one_shuffle_before_and_after_the_join(spark, small_skew_limits):
    flows = spark.range(100).selectExpr("id AS tx_id", "id % 7 AS addr_id", "id AS amount")
    users = spark.range(7).selectExpr("id AS addr_id", "id % 3 AS user_id")
    plan = us.user_tx_sides(fl.sided_flows(flows, flows), users)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan
    assert plan.count("Exchange hashpartitioning") == 3


def test_only_outputs_to_the_richest_user_are_added_up(spark, data_root):
    plan = optimized(user_stats.largest_payment_to_richest_user(spark, os.path.join(data_root, "sf0.001")))
    per_payment = plan[plan.index("Aggregate [tx_id") :]
    assert "Join LeftSemi" in per_payment
