"""Jobs over headerless text exports, each table at its own path."""

import argparse
import os

import pytest

from helpers import bag
from ledgerlens.__main__ import table_argument
from ledgerlens.model import TABLE_SCHEMAS
from ledgerlens.plans import clustering, full_run
from ledgerlens.sources.ledger import load_ledger
from ledgerlens.sources.tsv import write_tsv


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_jobs_read_text_like_parquet(spark, duck, data_root, scratch, scale):
    folder = os.path.join(data_root, scale)
    book = load_ledger(spark, folder)
    paths = {name: f"{scratch}/dump-of-{name}" for name in TABLE_SCHEMAS}
    for name, path in paths.items():
        write_tsv(book.table(name), path)
    summary = full_run.run_summary(spark, paths, run_dir=f"{scratch}/run")
    assert bag(summary.collect()) == bag(duck(folder).execute(full_run.RUN_SUMMARY_SQL).fetchall())
    from_text = clustering.cluster_addresses(spark, paths)
    assert bag(from_text.collect()) == bag(clustering.cluster_addresses(spark, folder).collect())


def test_table_arguments():
    assert table_argument("blocks=/dump/b.tsv") == ("blocks", "/dump/b.tsv")
    assert table_argument("blocks:parquet=/warehouse/b") == ("blocks", ("/warehouse/b", "parquet"))
    with pytest.raises(argparse.ArgumentTypeError):
        table_argument("unknown=/x")


def test_missing_table_is_named(spark):
    with pytest.raises(KeyError, match="tx_outputs"):
        load_ledger(spark, {"tx_inputs": "/dump/in"}).tx_outputs
