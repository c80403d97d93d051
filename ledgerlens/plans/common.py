"""Shared plumbing of the jobs: loading a ledger and clustering it once.

Clustering is the expensive stage, and every user-level job needs its result.
The clustering job registers each mapping it writes under a key derived from
the size and modification time of its input files; later jobs over unchanged
inputs read that mapping instead of clustering again.  The connected-components
rounds of a key live in one state folder, so a clustering run that stops
resumes from its last committed round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.model import Ledger
from ledgerlens.operators.graph import DEFAULT_MAX_ROUNDS
from ledgerlens.operators.users import cluster_addresses
from ledgerlens.session import new_path, shared_dir
from ledgerlens.sources import storage
from ledgerlens.sources.ledger import LedgerSource, load_ledger, scan_address_users, table_path
from ledgerlens.sources.tsv import write_tsv

CLUSTER_INPUTS = ("addresses", "tx_inputs", "tx_outputs")


def ledger(spark: SparkSession, ledger_dir: LedgerSource) -> Ledger:
    """The ledger that a job reads: a folder of Parquet tables, or one path per table."""
    return load_ledger(spark, ledger_dir)


# Part of every key of stored results.  Raise it when a job's results change, so that
# none are taken over from older code.
RESULTS_VERSION = 2


def input_key(spark: SparkSession, ledger_dir: LedgerSource, tables: tuple[str, ...]) -> str:
    """The key under which results that depend on these input files are stored."""
    files = storage.fingerprint(spark, [table_path(ledger_dir, name) for name in tables])
    return f"v{RESULTS_VERSION}-{files}"


def _cluster_home(spark: SparkSession, ledger_dir: str) -> str:
    key = input_key(spark, ledger_dir, CLUSTER_INPUTS)
    return f"{shared_dir(spark)}/ledgerlens/clusters/{key}"


def run_clustering(
    spark: SparkSession,
    ledger_dir: str,
    output_path: str | None = None,
    state_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> str:
    """Cluster the ledger's addresses and write the mapping as TSV at a new path.

    Returns the path.  The mapping is registered for reuse by later jobs.
    """
    home = _cluster_home(spark, ledger_dir)
    book = ledger(spark, ledger_dir)
    mapping = cluster_addresses(
        book.tx_inputs,
        book.tx_outputs,
        book.addresses,
        state_dir=state_dir or f"{home}/rounds",
        max_rounds=max_rounds,
    )
    path = output_path or new_path(spark, "address_users")
    write_tsv(mapping, path)
    storage.write_record(spark, f"{home}/mapping", {"path": path})
    return path


def stored_address_users(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger's address-to-user mapping, clustering only if none is stored."""
    stored = storage.read_record(spark, f"{_cluster_home(spark, ledger_dir)}/mapping")
    if stored and storage.exists(spark, stored["path"]):
        return scan_address_users(spark, stored["path"])
    return scan_address_users(spark, run_clustering(spark, ledger_dir))
