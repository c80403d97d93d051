"""The whole workload runs in order and a rerun resumes after the last finished stage."""

import os

from ledgerlens.plans.full_run import ledger_full_run
from ledgerlens.sources.ledger import scan_address_users
from ledgerlens.sources.tsv import read_report_lines

STAGES = ["address_report", "transaction_report", "ownership_edge_build", "cluster_addresses", "user_report"]


def test_full_run_then_resume(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    run_dir = os.path.join(scratch, "run")
    first = ledger_full_run(spark, folder, run_dir=run_dir).collect()
    assert [r.stage for r in first] == STAGES and not any(r.resumed for r in first)
    users = scan_address_users(spark, first[3].output_path)
    assert users.count() == users.select("addr_id").distinct().count() > 0
    report = {r.metric: r.value for r in read_report_lines(spark, first[4].output_path).collect()}
    assert report["n_users"] == users.select("user_id").distinct().count()

    # A stop after clustering: the user-report record is missing and its output is partial.
    (record,) = [n for n in os.listdir(run_dir) if n.startswith("user_report.done.")]
    os.remove(os.path.join(run_dir, record))
    again = ledger_full_run(spark, folder, run_dir=run_dir).collect()
    assert [r.resumed for r in again] == [True, True, True, True, False]
    assert again[4].output_path != first[4].output_path
    rerun = {r.metric: r.value for r in read_report_lines(spark, again[4].output_path).collect()}
    assert rerun == report
