"""Edge-construction and clustering jobs.

``ownership_edge_build`` stores the three tables of the edge construction at new
paths: single-output transactions and members as Parquet, from which the work goes on,
and the edges as text.
``cluster_addresses`` links listed addresses by both heuristics, labels them
with connected components and stores the mapping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.model import EDGES
from ledgerlens.operators import graph as gr
from ledgerlens.operators import ownership as ow
from ledgerlens.operators import users as us
from ledgerlens.plans.common import input_key, ledger, run_clustering, stored_address_users
from ledgerlens.session import new_path, shared_dir
from ledgerlens.sources import storage
from ledgerlens.sources.ledger import read_tsv, scan_address_users, scan_edges
from ledgerlens.sources.tsv import write_tsv


def single_output_transactions(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return ow.single_output_transactions(ledger(spark, ledger_dir).tx_outputs)


def control_members(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return ow.control_members(book.tx_inputs, ow.single_output_transactions(book.tx_outputs))


def known_members(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return ow.known_members(control_members(spark, ledger_dir))


def ownership_edges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return ow.ownership_edges(known_members(spark, ledger_dir))


def distinct_edges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return ow.edge_set(known_members(spark, ledger_dir))


def known_edges(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Edges stored with -1 as an ordinary member, with the -1 edges then removed."""
    members = control_members(spark, ledger_dir).where(F.col("addr_id").isNotNull())
    return ow.known_edges(ow.edge_set(members))


def write_edge_build(spark: SparkSession, ledger_dir: str, output_dir: str | None = None) -> str:
    """Run the edge construction, storing its three tables; returns the edge path."""
    book = ledger(spark, ledger_dir)
    root = output_dir or new_path(spark, "edge_build")
    singles = ow.single_output_transactions(book.tx_outputs)
    singles.write.parquet(f"{root}/single_outputs")
    members = ow.control_members(book.tx_inputs, spark.read.parquet(f"{root}/single_outputs"))
    members.write.parquet(f"{root}/members")
    edges = ow.edge_set(ow.known_members(spark.read.parquet(f"{root}/members")))
    write_tsv(edges, f"{root}/edges")
    return f"{root}/edges"


def ownership_edge_build(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return scan_edges(spark, write_edge_build(spark, ledger_dir))


def scan_edges_job(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read back the edge list that the edge construction stored."""
    return read_tsv(spark, write_edge_build(spark, ledger_dir), EDGES)


def cluster_addresses(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Cluster the listed addresses, store the mapping, return it read back."""
    return scan_address_users(spark, run_clustering(spark, ledger_dir))


def scan_address_users_job(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read back a stored mapping (clustering first if none is stored)."""
    return stored_address_users(spark, ledger_dir)


def connected_components(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Components over the listed addresses and the stored ownership edge list.

    The edge list is built once for the same input files; so are finished rounds.
    """
    book = ledger(spark, ledger_dir)
    key = input_key(spark, ledger_dir, ("addresses", "tx_inputs", "tx_outputs"))
    state = f"{shared_dir(spark)}/ledgerlens/components/{key}"
    built = storage.read_record(spark, f"{state}/edges")
    if built is None:
        built = {"path": write_edge_build(spark, ledger_dir)}
        storage.write_record(spark, f"{state}/edges", built)
    edges = scan_edges(spark, built["path"])
    vertices = book.addresses.select(F.col("addr_id").alias("id"))
    return gr.connected_components(vertices, edges, state_dir=state)


def cluster_sizes(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return us.cluster_sizes(stored_address_users(spark, ledger_dir))


def cluster_size_histogram(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return us.cluster_size_histogram(stored_address_users(spark, ledger_dir))

