"""The whole workload in order, resumable stage by stage.

Stages: address statistics, transaction statistics, edge construction,
clustering, user statistics.  Each stage writes its output under the run
folder and then a ``<stage>.done`` record naming it.  A run given the folder
of a stopped run skips every recorded stage and continues with the first
unfinished one; clustering also resumes inside its iteration, from its last
committed round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from ledgerlens.operators import transactions as tr
from ledgerlens.operators import users as us
from ledgerlens.plans import address_stats, clustering, transaction_stats, user_stats
from ledgerlens.plans.common import input_key, ledger, run_clustering
from ledgerlens.session import new_path, shared_dir
from ledgerlens.sources import storage
from ledgerlens.sources.ledger import LedgerSource, read_tsv
from ledgerlens.sources.tsv import read_report, write_report

LEDGER_TABLES = ("tx_inputs", "tx_outputs", "tx_headers", "tx_hashes", "addresses", "blocks")

RUN_LOG = StructType(
    [
        StructField("stage", StringType(), False),
        StructField("output_path", StringType(), False),
        StructField("resumed", BooleanType(), False),
    ]
)


def _stages(spark: SparkSession, ledger_dir: str, root: str, state_root: str):
    def address_report() -> str:
        path = f"{root}/address_report"
        address_stats.address_report(spark, ledger_dir, output_path=path)
        return path

    def transaction_report() -> str:
        path = f"{root}/transaction_report"
        transaction_stats.transaction_report(spark, ledger_dir, output_path=path)
        return path

    def edge_build() -> str:
        return clustering.write_edge_build(spark, ledger_dir, output_dir=f"{root}/ownership_edge_build")

    def clusters() -> str:
        return run_clustering(
            spark, ledger_dir, output_path=f"{root}/cluster_addresses", state_dir=f"{state_root}/cluster_rounds"
        )

    def user_report() -> str:
        path = f"{root}/user_report"
        user_stats.user_report(spark, ledger_dir, output_path=path)
        return path

    return [
        ("address_report", address_report),
        ("transaction_report", transaction_report),
        ("ownership_edge_build", edge_build),
        ("cluster_addresses", clusters),
        ("user_report", user_report),
    ]


def ledger_full_run(spark: SparkSession, ledger_dir: LedgerSource, run_dir: str | None = None) -> DataFrame:
    """Run every stage not yet recorded as done; returns the stage log."""
    root = run_dir or (
        f"{shared_dir(spark)}/ledgerlens/full-run/{input_key(spark, ledger_dir, LEDGER_TABLES)}"
    )
    log = []
    for name, stage in _stages(spark, ledger_dir, root, root):
        marker = f"{root}/{name}.done"
        record = storage.read_record(spark, marker)
        if record is not None:
            log.append((name, record["path"], True))
            continue
        target = f"{root}/{name}"
        if storage.exists(spark, target):
            # Output of an interrupted attempt; the stage is rerun beside it.
            root_attempt = f"{root}/retry-{len(storage.list_names(spark, root))}"
            stage = dict(_stages(spark, ledger_dir, root_attempt, root))[name]
        path = stage()
        storage.write_record(spark, marker, {"path": path})
        log.append((name, path, False))
    return spark.createDataFrame(log, RUN_LOG)


def run_summary(spark: SparkSession, ledger_dir: LedgerSource, run_dir: str | None = None) -> DataFrame:
    """Run every stage, then store and return the main figures of its reports in one row."""
    log = ledger_full_run(spark, ledger_dir, run_dir).collect()
    paths = {stage.stage: stage.output_path for stage in log}
    addresses = read_report(spark, paths["address_report"], address_stats.ADDRESS_REPORT_SCHEMA)
    users = read_report(spark, paths["user_report"], user_stats.USER_REPORT_SCHEMA)
    columns = transaction_stats.transaction_report_rows(ledger(spark, ledger_dir)).schema
    # The counts stand beside each transaction tied for the most inputs.
    counts = read_tsv(spark, paths["transaction_report"], columns).agg(
        *[F.max(name).alias(name) for name in ("n_transactions", "n_addresses", "n_blocks", "n_coinbase")]
    )
    summary = (
        counts.crossJoin(
            addresses.select("richest_addr_id", "richest_balance", "total_balance", "total_output_value")
        )
        .crossJoin(
            users.select(
                "n_users",
                "richest_user_id",
                F.col("richest_balance").alias("richest_user_balance"),
                "largest_payment_tx_id",
                "largest_payment",
                "largest_payment_hash",
            )
        )
    )
    path = new_path(spark, "run_summary")
    write_report(summary, path)
    return read_report(spark, path, summary.schema)


RUN_SUMMARY_SQL = f"""
SELECT c.n_transactions, c.n_addresses, c.n_blocks, k.n_coinbase, a.richest_addr_id, a.richest_balance,
       a.total_balance, a.total_output_value, u.n_users, u.richest_user_id, u.richest_balance AS richest_user_balance,
       u.largest_payment_tx_id, u.largest_payment, u.largest_payment_hash
FROM ({tr.LEDGER_COUNTS_SQL}) c CROSS JOIN ({tr.COINBASE_COUNT_SQL}) k
CROSS JOIN ({address_stats.ADDRESS_REPORT_SQL}) a CROSS JOIN ({us.USER_REPORT_SQL}) u
"""
