"""Command line: run one ledger job and store or show its result.

    spark-submit --py-files ledgerlens.zip -m ledgerlens address_report hdfs:///ledger
    python -m ledgerlens user_report /data/ledger --output /data/out/user_report
    python -m ledgerlens address_balances --table tx_inputs=/dump/in.tsv --table tx_outputs=/dump/out.tsv

Jobs that store their own output (reports, clustering, the full run) write it
under ``spark.checkpoint.dir``; ``--output`` additionally stores the returned
table as Parquet at a new path.  Without it, the first rows are printed.
"""

from __future__ import annotations

import argparse

from ledgerlens.model import TABLE_SCHEMAS
from ledgerlens.plans import (
    address_stats,
    batches,
    clustering,
    flow_table,
    full_run,
    monthly,
    network_jobs,
    quality_jobs,
    timeline_jobs,
    transaction_stats,
    user_stats,
)
from ledgerlens.session import build_session, shared_dir

JOBS = {
    "address_report": address_stats.address_report,
    "address_balances": address_stats.address_balances,
    "top_richest_addresses": address_stats.top_richest_addresses,
    "balance_concentration": address_stats.balance_concentration,
    "transaction_report": transaction_stats.transaction_report,
    "ledger_counts": transaction_stats.ledger_counts,
    "block_statistics": transaction_stats.block_statistics,
    "daily_activity": transaction_stats.daily_activity,
    "ownership_edge_build": clustering.ownership_edge_build,
    "cluster_addresses": clustering.cluster_addresses,
    "cluster_size_histogram": clustering.cluster_size_histogram,
    "user_report": user_stats.user_report,
    "user_balances": user_stats.user_balances,
    "user_flows": user_stats.user_flows,
    "validate_ledger": quality_jobs.validate_ledger,
    "unspent_outputs": quality_jobs.unspent_outputs,
    "merge_address_balances": batches.merge_address_balances,
    "incremental_cluster_addresses": batches.incremental_cluster_addresses,
    "full_run": full_run.ledger_full_run,
    "run_summary": full_run.run_summary,
    "change_outputs": transaction_stats.change_outputs,
    "unspent_value_by_age": transaction_stats.unspent_value_by_age,
    "trace_funds": network_jobs.trace_funds,
    "traced_value": network_jobs.traced_value,
    "payment_chains": network_jobs.payment_chains,
    "user_merge_history": network_jobs.user_merge_history,
    "user_pagerank": network_jobs.user_pagerank,
    "user_core_numbers": network_jobs.user_core_numbers,
    "build_flow_table": flow_table.build_flow_table,
    "balance_at_times": timeline_jobs.balance_at_times,
    "activity_sessions": timeline_jobs.activity_sessions,
    "rolling_active_addresses": timeline_jobs.rolling_active_addresses,
    "monthly_ledger_update": monthly.monthly_ledger_update,
}


def table_argument(text: str) -> tuple[str, str | tuple[str, str]]:
    """``NAME=PATH`` or ``NAME:FORMAT=PATH`` as an entry of a ledger's table paths."""
    name, found, path = text.partition("=")
    name, _, fmt = name.partition(":")
    if not found or name not in TABLE_SCHEMAS or fmt not in ("", "parquet", "tsv"):
        raise argparse.ArgumentTypeError(f"not a table and its path: {text!r}")
    return name, (path, fmt) if fmt else path


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="ledgerlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument(
        "ledger_dir", nargs="?", help="folder holding <table>.parquet for each ledger table"
    )
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=table_argument,
        metavar="NAME[:FORMAT]=PATH",
        help="path of one table, in place of the folder; FORMAT is parquet or tsv, else the path tells it",
    )
    parser.add_argument("--output", help="store the result as Parquet at this new path")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    args = parser.parse_args(argv)
    if bool(args.ledger_dir) == bool(args.table):
        parser.error("give either a ledger folder or a --table for each table that the job reads")

    spark = build_session()
    shared_dir(spark)
    result = JOBS[args.job](spark, args.ledger_dir or dict(args.table))
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
