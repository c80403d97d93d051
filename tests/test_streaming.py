"""Streaming jobs reach the batch results, across several files and a restart."""

import datetime as dt
import os

import pyarrow.parquet as pq

from helpers import bag, ledger_of, table
from ledgerlens.operators import flows as fl
from ledgerlens.operators import quality as qa
from ledgerlens.plans.common import ledger
from ledgerlens.streaming import ledger_streams as ls


def split_table(source: str, target: str, parts: int, first: int = 0, last: int | None = None) -> None:
    """Copy a Parquet table as several files, rows in reverse order so late rows come first."""
    table = pq.read_table(source)
    table = table.take(list(range(table.num_rows - 1, -1, -1)))
    os.makedirs(target, exist_ok=True)
    size = -(-table.num_rows // parts)
    for i in range(first, parts if last is None else last):
        pq.write_table(table.slice(i * size, size), os.path.join(target, f"part-{i:03d}.parquet"))


def test_stream_balances_and_unspent_survive_a_restart(spark, data_root, scratch):
    folder = os.path.join(data_root, "odd")
    ins, outs = os.path.join(scratch, "ins"), os.path.join(scratch, "outs")
    split_table(f"{folder}/tx_inputs.parquet", ins, 4, last=2)
    split_table(f"{folder}/tx_outputs.parquet", outs, 4, last=3)
    work = os.path.join(scratch, "balances")
    unspent_work = os.path.join(scratch, "unspent")
    ls.stream_address_balances(spark, ins, outs, work, max_files_per_trigger=1).count()
    ls.stream_unspent_outputs(spark, outs, ins, unspent_work, max_files_per_trigger=1).count()
    split_table(f"{folder}/tx_inputs.parquet", ins, 4, first=2)
    split_table(f"{folder}/tx_outputs.parquet", outs, 4, first=3)
    balances = ls.stream_address_balances(spark, ins, outs, work, max_files_per_trigger=1)
    unspent = ls.stream_unspent_outputs(spark, outs, ins, unspent_work, max_files_per_trigger=1)
    book = ledger(spark, folder)
    assert bag(balances.collect()) == bag(fl.address_balances(book.tx_inputs, book.tx_outputs).collect())
    assert bag(unspent.collect()) == bag(qa.unspent_outputs(book.tx_outputs, book.tx_inputs).collect())


def test_stream_daily_activity(spark, data_root, scratch, duck):
    folder = os.path.join(data_root, "sf0.01")
    outs = os.path.join(scratch, "outs")
    split_table(f"{folder}/tx_outputs.parquet", outs, 3)
    book = ledger(spark, folder)
    result = ls.stream_daily_activity(
        spark, outs, book.tx_headers, book.blocks, os.path.join(scratch, "daily"), max_files_per_trigger=1
    )
    assert bag(result.collect()) == bag(duck(folder).execute(ls.STREAMING_DAILY_ACTIVITY_SQL).fetchall())


def test_quick_spends_are_reported_once_whatever_comes_first(spark, data_root, scratch, duck):
    folder = os.path.join(data_root, "odd")
    ins, outs, work = (os.path.join(scratch, name) for name in ("ins", "outs", "work"))
    book = ledger(spark, folder)

    def run():
        return ls.stream_quick_spends(spark, outs, ins, book.tx_headers, book.blocks, work, max_files_per_trigger=1)

    # All inputs are there before the last outputs.
    split_table(f"{folder}/tx_inputs.parquet", ins, 2)
    split_table(f"{folder}/tx_outputs.parquet", outs, 4, last=2)
    early = run().count()
    split_table(f"{folder}/tx_outputs.parquet", outs, 4, first=2)
    found = bag(run().collect())
    assert 0 < early < len(found)
    assert found == bag(duck(folder).execute(ls.STREAMING_QUICK_SPENDS_SQL).fetchall())


def test_quick_spends_wait_only_for_outputs_that_they_can_still_meet(spark, scratch):
    day = dt.timedelta(days=1)
    times = [dt.datetime(2020, 1, 1) + day * k for k in (0, 1, 9)]
    book = ledger_of(
        spark,
        blocks=[(k, f"block {k}", time, 1) for k, time in enumerate(times)],
        tx_headers=[(10 + k, k, 1, 1) for k in range(3)],
    )
    ins, outs, work = (os.path.join(scratch, name) for name in ("ins", "outs", "work"))
    # Transaction 11 spends after a day, in time, and transaction 12 much later.
    table(spark, "tx_inputs", [(11, 0, 10, 0, 5, 70), (12, 0, 10, 1, 5, 30)]).write.parquet(ins)
    table(spark, "tx_outputs", [(10, 0, 5, 70), (10, 0, 5, 70), (10, 1, 5, 30)]).write.parquet(outs)
    found = ls.stream_quick_spends(spark, outs, ins, book.tx_headers, book.blocks, work).collect()
    assert bag(found) == bag([(10, 0, 11, 5, 70, times[0], times[1])])
    operators = spark.read.format("state-metadata").load(f"{work}/checkpoint").where("operatorName = 'symmetricHashJoin'")
    join = operators.select("operatorId").distinct().first()[0]
    waiting = spark.read.format("statestore").option("joinSide", "right").option("operatorId", join)
    assert waiting.load(f"{work}/checkpoint").count() == 1
