"""Batch-maintained tables: address balances and the address-to-user mapping.

Flows arrive as consecutive tx_id ranges, every transaction whole in one
batch.  Each batch writes only its delta to a stored table
(``VersionedTable``): per-address totals for balances, relabelled addresses
for the mapping.  Readers merge the base with the deltas, and every few
batches a compaction writes a new base.  The commit log records applied
transactions, so a restart neither skips nor applies one twice, even if the ledger
has grown or is cut into batches of another size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.joins import in_own_shuffle
from ledgerlens.operators import flows as fl
from ledgerlens.operators.graph import component_edges
from ledgerlens.operators.ownership import listed_members, star_edges
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path
from ledgerlens.sources.versioned import VersionedTable

DEFAULT_BATCHES = 4


@dataclass(frozen=True)
class TxRange:
    """Transactions with lo <= tx_id < hi."""

    lo: int
    hi: int

    def after(self, applied_below: int | None) -> TxRange:
        """What is left of the range when all lower transactions have been applied."""
        return self if applied_below is None else TxRange(max(self.lo, applied_below), self.hi)

    def select(self, flows: DataFrame) -> DataFrame:
        return flows.where((F.col("tx_id") >= self.lo) & (F.col("tx_id") < self.hi))


def tx_ranges(tx_inputs: DataFrame, tx_outputs: DataFrame, n_batches: int) -> list[TxRange]:
    """Split the tx_id span of the flows into ``n_batches`` consecutive ranges.

    Only the two bounds reach the driver.
    """
    ids = tx_inputs.select("tx_id").unionByName(tx_outputs.select("tx_id"))
    bounds = ids.agg(F.min("tx_id").alias("lo"), F.max("tx_id").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return []
    lo, hi = int(bounds["lo"]), int(bounds["hi"]) + 1
    step = max(1, -(-(hi - lo) // n_batches))
    return [TxRange(start, min(start + step, hi)) for start in range(lo, hi, step)]


def _sum_balances(base: DataFrame, deltas: list[tuple[int, DataFrame]]) -> DataFrame:
    """Stored balances plus the batch deltas after them, summed per address."""
    rows = base.select("addr_id", "received", "spent")
    for _, delta in deltas:
        rows = rows.unionByName(delta.select("addr_id", "received", "spent"))
    totals = rows.groupBy("addr_id").agg(F.sum("received").alias("received"), F.sum("spent").alias("spent"))
    return totals.select(
        "addr_id", "received", "spent", (F.col("received") - F.col("spent")).alias("balance")
    )


def stored_balances(table: VersionedTable) -> DataFrame | None:
    """The balance table as of its last applied batch."""
    return table.current(_sum_balances)


def merge_balances_batch(
    table: VersionedTable, tx_inputs: DataFrame, tx_outputs: DataFrame, batch: TxRange
) -> None:
    """Add one batch's received and spent per address to the stored balances.

    Only the batch's per-address totals are written; addresses not yet stored
    are inserted and stored ones updated when the deltas are merged.
    """
    batch = batch.after(table.applied_below())
    if batch.lo >= batch.hi:
        return
    delta = fl.address_balances(batch.select(tx_inputs), batch.select(tx_outputs))
    if table.current(_sum_balances) is None:
        table.commit_base(delta, batch.hi)
    else:
        table.commit_delta(delta, batch.hi, _sum_balances)


def merge_address_balances(
    spark: SparkSession,
    ledger_dir: str,
    n_batches: int = DEFAULT_BATCHES,
    table_dir: str | None = None,
) -> DataFrame:
    """Apply the ledger's flows batch by batch to a stored balance table."""
    book = ledger(spark, ledger_dir)
    table = VersionedTable(spark, table_dir or new_path(spark, "address_balances"))
    for batch in tx_ranges(book.tx_inputs, book.tx_outputs, n_batches):
        merge_balances_batch(table, book.tx_inputs, book.tx_outputs, batch)
    stored = stored_balances(table)
    if stored is None:
        return fl.address_balances(book.tx_inputs, book.tx_outputs).limit(0)
    return stored


def merge_cluster_batch(
    table: VersionedTable,
    addresses: DataFrame,
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    batch: TxRange,
) -> None:
    """Merge the users that one batch's links join, relabelling their addresses.

    The links are lifted to the users of their endpoints; components of that small
    user graph give each merged user its new label, the lowest user id (and so the
    lowest address) of the merged cluster.  Addresses listed since the last batch
    join as users of their own, and the earlier transactions that name them are
    looked at again.
    """
    applied = table.applied_below()
    batch = batch.after(applied)
    mapping = stored_mapping(table)
    if mapping is None:
        table.commit_base(singleton_users(addresses), None)
        mapping = stored_mapping(table)
    new = singleton_users(addresses).join(mapping.select("addr_id"), "addr_id", "left_anti")
    n_new = new.count()
    if batch.lo >= batch.hi and not n_new:
        return
    flows = [batch.select(tx_inputs), batch.select(tx_outputs)]
    if n_new and applied is not None:
        earlier = [f.where(F.col("tx_id") < batch.lo) for f in (tx_inputs, tx_outputs)]
        naming = [f.join(new, "addr_id", "left_semi").select("tx_id") for f in earlier]
        again = naming[0].unionByName(naming[1]).distinct()
        flows = [
            f.unionByName(old.join(again, "tx_id", "left_semi").select(f.columns))
            for f, old in zip(flows, earlier, strict=True)
        ]
    links = star_edges(listed_members(*flows, addresses))
    users = mapping.select("addr_id", "user_id", F.lit(False).alias("is_new")).unionByName(
        new.select("addr_id", "user_id", F.lit(True).alias("is_new"))
    )
    src_user = in_own_shuffle(users.select(F.col("addr_id").alias("src"), F.col("user_id").alias("su")), "src")
    dst_user = in_own_shuffle(users.select(F.col("addr_id").alias("dst"), F.col("user_id").alias("du")), "dst")
    user_links = (
        links.join(src_user, "src")
        .join(dst_user, "dst")
        .select(F.col("su").alias("src"), F.col("du").alias("dst"))
    )
    state = f"{len(table.commits()):05d}-{batch.lo}-{batch.hi}-{n_new}"
    merged = component_edges(user_links, state_dir=f"{table.root}/_components/{state}")
    relabel = merged.select(F.col("hi").alias("user_id"), F.col("lo").alias("new_user_id"))
    changed = (
        users.join(relabel, "user_id", "left")
        .where(F.col("is_new") | F.col("new_user_id").isNotNull())
        .select("addr_id", F.coalesce("new_user_id", "user_id").alias("user_id"))
    )
    table.commit_delta(changed, max(batch.lo, batch.hi), _latest_users)


def singleton_users(addresses: DataFrame) -> DataFrame:
    """Every listed address as its own user."""
    return (
        addresses.where(F.col("addr_id").isNotNull())
        .select("addr_id")
        .distinct()
        .select("addr_id", F.col("addr_id").alias("user_id"))
    )


def _latest_users(base: DataFrame, deltas: list[tuple[int, DataFrame]]) -> DataFrame:
    """The mapping with each address's latest relabelling applied."""
    rows = base.select("addr_id", "user_id", F.lit(-1).alias("version"))
    for version, delta in deltas:
        rows = rows.unionByName(delta.select("addr_id", "user_id", F.lit(version).alias("version")))
    return rows.groupBy("addr_id").agg(F.max_by("user_id", "version").alias("user_id"))


def stored_mapping(table: VersionedTable) -> DataFrame | None:
    """The address-to-user mapping as of its last applied batch."""
    return table.current(_latest_users)


def incremental_cluster_addresses(
    spark: SparkSession,
    ledger_dir: str,
    n_batches: int = DEFAULT_BATCHES,
    table_dir: str | None = None,
) -> DataFrame:
    """Keep the address-to-user mapping current over the ledger's batches."""
    book = ledger(spark, ledger_dir)
    table = VersionedTable(spark, table_dir or new_path(spark, "address_users"))
    for batch in tx_ranges(book.tx_inputs, book.tx_outputs, n_batches):
        merge_cluster_batch(table, book.addresses, book.tx_inputs, book.tx_outputs, batch)
    stored = stored_mapping(table)
    return stored if stored is not None else singleton_users(book.addresses)
