"""Ownership heuristics: which addresses belong to one owner.

* Joint control: all input addresses of a transaction have one owner.
* Serial control: the single output of a transaction with exactly one output
  belongs to the owner of its inputs.

A transaction's *members* are its inputs (side 0, by input position) and, for a
single-output transaction, that output (side 1).  The unknown address -1 and
null addresses never link.

Two edge shapes are offered.  ``ownership_edges`` links each member to the
first and the previous member of its transaction, which is the stored edge-list
format.  ``star_edges`` links each listed member to the lowest listed member of
its transaction: at most n-1 edges per transaction and the same components,
which is what clustering uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import known_address
from ledgerlens.functions.joins import in_own_shuffle
from ledgerlens.model import SIDE_INPUT, SIDE_OUTPUT


def single_output_transactions(tx_outputs: DataFrame) -> DataFrame:
    """The output of each transaction with exactly one distinct output_seq.

    One aggregate per transaction: copies of a row are identical, so the
    lowest and highest output_seq agree exactly when there is one output.
    """
    per_tx = tx_outputs.groupBy("tx_id").agg(
        F.min("output_seq").alias("lo"),
        F.max("output_seq").alias("hi"),
        F.min("addr_id").alias("addr_id"),
        F.min("amount").alias("amount"),
    )
    return per_tx.where(F.col("lo") == F.col("hi")).select(
        "tx_id", F.col("lo").alias("output_seq"), "addr_id", "amount"
    )


def control_members(tx_inputs: DataFrame, single_outputs: DataFrame) -> DataFrame:
    """Bag of inputs (side 0) and single outputs (side 1) as transaction members."""
    ins = tx_inputs.select(
        "tx_id",
        F.lit(SIDE_INPUT).alias("side"),
        F.col("input_seq").alias("seq"),
        "addr_id",
    )
    outs = single_outputs.select(
        "tx_id",
        F.lit(SIDE_OUTPUT).alias("side"),
        F.col("output_seq").alias("seq"),
        "addr_id",
    )
    return ins.unionByName(outs)


def known_members(members: DataFrame) -> DataFrame:
    """Members whose address is neither -1 nor null."""
    return members.where(known_address("addr_id"))


def _positions(members: DataFrame) -> DataFrame:
    """Members collapsed to one row per position with its number of copies.

    Copies of a row are identical, so a position is (tx_id, side, seq) with one
    address; counting them first keeps a heavily repeated row to one row.
    """
    return members.groupBy("tx_id", "side", "seq", "addr_id").agg(F.count(F.lit(1)).alias("copies"))


# Positions of one transaction are ordered within ranges of this many seq
# values, so no window holds more than one range even for a huge transaction.
POSITION_RANGE = 4096


def _linked_positions(positions: DataFrame, width: int = POSITION_RANGE) -> DataFrame:
    """Each position with its transaction's first address and the previous position's.

    The previous position is found within a (tx_id, side, seq range) window.
    One summary row per range holds its first and last position; a window over
    a transaction's summary rows gives every range the last address of the
    range before it and the transaction's first address.  Joining that back on
    the range keys reuses the window's partitioning, so the positions are
    shuffled once.
    """
    keys = ["tx_id", "side", "part"]
    ranged = positions.withColumn("part", F.floor(F.col("seq") / F.lit(width)))
    within = Window.partitionBy(*keys).orderBy("seq")
    local = ranged.select(
        *keys,
        "addr_id",
        "copies",
        F.lag("addr_id").over(within).alias("local_prev"),
        (F.row_number().over(within) == 1).alias("opens_range"),
    )
    summary = ranged.groupBy(*keys).agg(
        F.min(F.struct("seq", "addr_id")).alias("head"), F.max(F.struct("seq", "addr_id")).alias("last")
    )
    per_tx = Window.partitionBy("tx_id").orderBy("side", "part")
    carried = summary.select(
        *keys,
        F.lag(F.col("last.addr_id")).over(per_tx).alias("carry"),
        F.first(F.col("head.addr_id")).over(
            per_tx.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ).alias("first_addr"),
    )
    return local.join(carried, keys, "inner").select(
        "tx_id",
        F.col("addr_id").alias("dst"),
        "copies",
        "first_addr",
        F.when(F.col("opens_range"), F.col("carry")).otherwise(F.col("local_prev")).alias("prev_addr"),
    )


def ownership_edges(members: DataFrame, width: int = POSITION_RANGE) -> DataFrame:
    """Per transaction, link each member to the first and the previous member.

    Members are ordered by side, then seq.  Position i >= 2 yields the set
    {(a1, ai), (a(i-1), ai)} without self-loops; equal edges from different
    positions stay repeated.  With c copies of a member a (after the first
    position), the first copy yields both edges and each further copy, whose
    previous member is a itself, yields (a1, a) again; so (a1, a) appears c
    times and (prev, a) once unless it equals (a1, a).  Copies are counted
    first, and positions are ordered within bounded seq ranges, so neither a
    heavily copied row nor a huge transaction lands in one task.
    """
    linked = _linked_positions(_positions(members), width).where(F.col("prev_addr").isNotNull())
    first_edge = F.struct(
        F.col("first_addr").alias("src"),
        F.when(F.col("first_addr") != F.col("dst"), F.col("copies")).otherwise(F.lit(0)).alias("n"),
    )
    prev_edge = F.struct(
        F.col("prev_addr").alias("src"),
        F.when(
            (F.col("prev_addr") != F.col("dst")) & (F.col("prev_addr") != F.col("first_addr")), F.lit(1)
        )
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("n"),
    )
    edges = linked.select("tx_id", "dst", F.explode(F.array(first_edge, prev_edge)).alias("e")).where(
        F.col("e.n") > 0
    )
    return edges.select(
        F.col("e.src").alias("src"),
        "dst",
        "tx_id",
        F.explode(F.array_repeat(F.lit(True), F.col("e.n").cast("int"))).alias("_copy"),
    ).drop("_copy")


def edge_set(members: DataFrame, width: int = POSITION_RANGE) -> DataFrame:
    """The set of first/previous-member edges; copies of a member add nothing to a set."""
    positions = members.select("tx_id", "side", "seq", "addr_id").distinct().withColumn(
        "copies", F.lit(1).cast("bigint")
    )
    linked = _linked_positions(positions, width).where(F.col("prev_addr").isNotNull())
    pairs = F.array(F.col("first_addr"), F.col("prev_addr"))
    return (
        linked.select("tx_id", "dst", F.explode(pairs).alias("src"))
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst", "tx_id")
        .distinct()
    )


def distinct_edges(edges: DataFrame) -> DataFrame:
    return edges.select("src", "dst", "tx_id").distinct()


def known_edges(edges: DataFrame) -> DataFrame:
    """Stored edges where neither end is the unknown address."""
    return edges.where(known_address("src") & known_address("dst"))


def build_ownership_edges(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Distinct edge list of both heuristics, as the edge-construction job stores it."""
    members = known_members(control_members(tx_inputs, single_output_transactions(tx_outputs)))
    return edge_set(members)


def listed_members(tx_inputs: DataFrame, tx_outputs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Distinct (tx_id, addr_id) members whose address is listed.

    Members are made distinct per transaction before the semi join with the
    address table, so the hot address meets the join once per transaction.
    """
    members = known_members(control_members(tx_inputs, single_output_transactions(tx_outputs)))
    distinct = members.select("tx_id", "addr_id").distinct()
    listed = addresses.where(F.col("addr_id").isNotNull()).select("addr_id")
    return distinct.join(listed, "addr_id", "left_semi")


def star_edges(members: DataFrame) -> DataFrame:
    """Link every member of a transaction to its lowest member: (src=low, dst).

    The lowest member is a grouped minimum (partial aggregation), joined back
    with one row per transaction in a shuffle of its own, so even a transaction
    holding a large share of all members is split between tasks.  Transactions with
    one member link nothing and are left out there.
    """
    ends = members.groupBy("tx_id").agg(F.min("addr_id").alias("anchor"), F.max("addr_id").alias("highest"))
    anchors = in_own_shuffle(ends.where(F.col("anchor") < F.col("highest")).select("tx_id", "anchor"), "tx_id")
    return (
        members.join(anchors, "tx_id", "inner")
        .where(F.col("addr_id") != F.col("anchor"))
        .select(F.col("anchor").alias("src"), F.col("addr_id").alias("dst"))
        .distinct()
    )


SINGLE_OUTPUT_TRANSACTIONS_SQL = """
SELECT tx_id, min(output_seq) AS output_seq, min(addr_id) AS addr_id, min(amount) AS amount
FROM tx_outputs GROUP BY tx_id HAVING count(DISTINCT output_seq) = 1
"""
CONTROL_MEMBERS_SQL = f"""
SELECT tx_id, 0 AS side, input_seq AS seq, addr_id FROM tx_inputs
UNION ALL SELECT tx_id, 1, output_seq, addr_id FROM ({SINGLE_OUTPUT_TRANSACTIONS_SQL})
"""
KNOWN_MEMBERS_SQL = f"""
SELECT * FROM ({CONTROL_MEMBERS_SQL}) WHERE addr_id IS NOT NULL AND addr_id <> -1
"""


def _edges_sql(members_sql: str) -> str:
    """Bag of first/previous-member edges; k numbers positions so that two
    equal edges from one position collapse and those from different positions stay."""
    return f"""
WITH m AS (
  SELECT tx_id, addr_id, row_number() OVER () AS k,
         first(addr_id) OVER (PARTITION BY tx_id ORDER BY side, seq
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS a1,
         lag(addr_id) OVER (PARTITION BY tx_id ORDER BY side, seq) AS prev
  FROM ({members_sql})),
e AS (
  SELECT a1 AS src, addr_id AS dst, tx_id, k FROM m WHERE prev IS NOT NULL
  UNION
  SELECT prev, addr_id, tx_id, k FROM m WHERE prev IS NOT NULL)
SELECT src, dst, tx_id FROM e WHERE src <> dst
"""


# Edges before deduplication (a bag).
OWNERSHIP_EDGES_SQL = _edges_sql(KNOWN_MEMBERS_SQL)


# Distinct edges of both heuristics (the stored edge list).
DISTINCT_EDGES_SQL = f"""
SELECT DISTINCT src, dst, tx_id FROM ({_edges_sql(KNOWN_MEMBERS_SQL)})
"""
# Edges when -1 stays a member (only null members dropped), then the -1 edges removed.
KNOWN_EDGES_SQL = f"""
SELECT DISTINCT src, dst, tx_id FROM ({_edges_sql(
    f"SELECT * FROM ({CONTROL_MEMBERS_SQL}) WHERE addr_id IS NOT NULL")})
WHERE src <> -1 AND dst <> -1
"""
