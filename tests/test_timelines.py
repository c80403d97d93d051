"""Histories of addresses, payment chains and the flow table against their statements."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from helpers import bag, ledger_of
from ledgerlens.operators import chains as ch
from ledgerlens.operators import timelines as tl
from ledgerlens.plans import flow_table, timeline_jobs


def test_rolling_estimates_are_close(spark, duck, data_root):
    folder = os.path.join(data_root, "sf0.01")
    exact = {(d, w): n for d, w, n in duck(folder).execute(tl.ROLLING_ACTIVE_ADDRESSES_SQL).fetchall()}
    found = timeline_jobs.rolling_active_addresses(spark, folder).collect()
    assert {(row.day, row.window_days) for row in found} == exact.keys() and len(found) == len(exact)
    for row in found:
        assert row.n_active_estimate == pytest.approx(exact[row.day, row.window_days], rel=0.03)


def test_any_address_can_be_asked_about_at_any_time(spark):
    def at(day: int) -> dt.datetime:
        return dt.datetime(2020, 1, day)

    rows = [(7, at(3), 1, 10, 0), (7, at(5), 1, 0, 4)]
    moments = spark.createDataFrame(rows, "addr_id long, block_time timestamp, n long, received long, spent long")
    asked = [(7, at(2)), (7, at(3)), (7, at(4)), (7, at(4)), (7, at(30)), (8, at(9))]
    answers = tl.balances_at(moments, spark.createDataFrame(asked, "addr_id long, asked_at timestamp"))
    want = [(7, at(2), 0), (7, at(3), 10), (7, at(4), 10), (7, at(30), 6), (8, at(9), 0)]
    assert bag(answers.collect()) == bag(want)


def test_a_long_chain_takes_few_rounds(spark, scratch):
    # Each payment gives 1 to address 1 and the rest to a fresh address, which pays next.
    n = 300
    outputs = [(0, 0, 1, 5)] + [row for i in range(1, n + 1) for row in ((i, 0, 1, 1), (i, 1, 100 + i, n - i))]
    inputs = [(1, 0, 0, 0, 50, n)] + [(i, 0, i - 1, 1, 99 + i, n - i) for i in range(2, n + 1)]
    book = ledger_of(spark, tx_inputs=inputs, tx_outputs=outputs)
    found = ch.payment_chains(book.tx_inputs, book.tx_outputs, f"{scratch}/chains").collect()
    assert bag(found) == [(1, n, n, n, 100 + n, 0)]
    rounds = [name for name in os.listdir(f"{scratch}/chains/pointers") if ".committed." in name and name[0] == "r"]
    assert len(rounds) == 10


def test_a_query_for_one_month_reads_only_that_month(spark, data_root, scratch):
    flow_table.build_flow_table(spark, os.path.join(data_root, "sf0.001"), f"{scratch}/flows")
    stored = flow_table.read_flow_table(spark, f"{scratch}/flows")
    some = stored.agg(F.max("month")).first()[0]
    month = stored.where(F.col("month") == some)
    assert 0 < month.count() < stored.count()
    files = {name.split("/")[-2] for name in month.select(F.input_file_name()).distinct().toPandas().iloc[:, 0]}
    assert files == {f"month={some}"}
    assert "PartitionFilters: [isnotnull(month" in month._jdf.queryExecution().executedPlan().toString()
    assert stored.where(F.col("month").isNull()).count() > 0
