"""Users: clusters of addresses under one owner, and their statistics.

``cluster_addresses`` labels every listed address with the lowest address of
its connected component under joint and serial control.  The user-level
statistics take that mapping (``addr_id, user_id``) as an argument, so a caller
clusters once and reuses the stored mapping.

User balances are aggregated from address balances (one row per address)
rather than from raw flows, so the join with the mapping sees each address
once.  Figures per transaction join the flows themselves: few transactions name
an address twice, so grouping by address first would only add a shuffle.  There
the users are looked up in a hash table, which leaves the flows unsorted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero
from ledgerlens.operators import flows as fl
from ledgerlens.operators.graph import DEFAULT_MAX_ROUNDS, component_edges, label_vertices
from ledgerlens.operators.ownership import (
    control_members,
    known_members,
    single_output_transactions,
    star_edges,
)
from ledgerlens.session import new_path
from ledgerlens.sources.rounds import RoundStore


def cluster_addresses(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    addresses: DataFrame,
    state_dir: str | None = None,
    max_rounds: int = DEFAULT_MAX_ROUNDS,
) -> DataFrame:
    """One row per listed address: addr_id and user_id (lowest address of its cluster)."""
    spark = addresses.sparkSession
    state_dir = state_dir or new_path(spark, "components")
    ids = addresses.where(F.col("addr_id").isNotNull()).select(F.col("addr_id").alias("v")).distinct()
    # Stored, since linking reads the members several times.  They keep the order of the flows,
    # where a transaction's rows lie together, so most of it is summed up before any shuffle.
    members = RoundStore(spark, f"{state_dir}/known-members").step(
        0,
        lambda: known_members(control_members(tx_inputs, single_output_transactions(tx_outputs))).select("tx_id", "addr_id"),
    )
    # Few addresses are not listed as a rule.  Their stored size tells Spark whether the members
    # can stay where they are when these are taken out.
    unlisted = RoundStore(spark, f"{state_dir}/unlisted").step(
        0,
        lambda: members.select("addr_id").distinct().join(ids.withColumnRenamed("v", "addr_id"), "addr_id", "left_anti"),
    )
    stars = component_edges(
        star_edges(members.join(unlisted, "addr_id", "left_anti")),
        state_dir=state_dir,
        max_rounds=max_rounds,
        oriented=True,
    )
    return label_vertices(ids, stars).select(
        F.col("id").alias("addr_id"), F.col("component").alias("user_id")
    )


def user_count(address_users: DataFrame) -> DataFrame:
    """Exact number of distinct users, inactive ones included."""
    return (
        address_users.select("user_id")
        .distinct()
        .agg(F.count(F.lit(1)).alias("n_users"))
    )


def with_user(flows: DataFrame, address_users: DataFrame) -> DataFrame:
    """Flow rows labelled with the user of their address; unmapped rows drop out."""
    return flows.join(address_users, "addr_id", "inner").select("addr_id", "tx_id", "amount", "user_id")


def user_spent(tx_inputs: DataFrame, address_users: DataFrame) -> DataFrame:
    per_address = fl.address_spent(tx_inputs)
    return (
        per_address.join(address_users, "addr_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("spent").alias("spent"))
    )


def user_received(tx_outputs: DataFrame, address_users: DataFrame) -> DataFrame:
    per_address = fl.address_received(tx_outputs)
    return (
        per_address.join(address_users, "addr_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("received").alias("received"))
    )


def user_balances(tx_inputs: DataFrame, tx_outputs: DataFrame, address_users: DataFrame) -> DataFrame:
    """received, spent and balance per user with at least one mapped flow."""
    per_address = fl.address_balances(tx_inputs, tx_outputs)
    return (
        per_address.join(address_users, "addr_id", "inner")
        .groupBy("user_id")
        .agg(F.sum("received").alias("received"), F.sum("spent").alias("spent"))
        .select("user_id", "received", "spent", (F.col("received") - F.col("spent")).alias("balance"))
    )


def user_balance_summary(balances: DataFrame, address_users: DataFrame) -> DataFrame:
    return fl.balance_summary(balances, user_count(address_users), "n_users")


def user_tx_inputs(tx_inputs: DataFrame, address_users: DataFrame) -> DataFrame:
    """Input rows per (tx_id, user_id)."""
    return (
        tx_inputs.join(address_users.hint("shuffle_hash"), "addr_id", "inner")
        .groupBy("tx_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_inputs"))
    )


def user_tx_outputs(tx_outputs: DataFrame, address_users: DataFrame) -> DataFrame:
    """Output rows and value received per (tx_id, user_id)."""
    return (
        tx_outputs.join(address_users.hint("shuffle_hash"), "addr_id", "inner")
        .groupBy("tx_id", "user_id")
        .agg(F.count(F.lit(1)).alias("n_outputs"), sum_or_zero("amount").alias("received"))
    )


def user_activity(input_pairs: DataFrame, output_pairs: DataFrame, address_users: DataFrame) -> DataFrame:
    return fl.activity(input_pairs, output_pairs, user_count(address_users), "n_users")


def largest_payment_to_richest_user(
    richest_user: DataFrame, tx_user_outputs: DataFrame, tx_hashes: DataFrame
) -> DataFrame:
    """The transaction paying the richest user most, lowest tx_id on ties, with its hash.

    The richest user is a one-row frame, so broadcasting it is size-safe.
    """
    target = F.broadcast(richest_user.select("user_id"))
    paid = tx_user_outputs.join(target, "user_id", "inner")
    best = paid.orderBy(F.desc("received"), F.asc("tx_id")).limit(1)
    return best.join(tx_hashes.select("tx_id", "tx_hash"), "tx_id", "inner").select(
        "tx_id", "user_id", "received", "tx_hash"
    )


def user_tx_sides(flows: DataFrame, address_users: DataFrame) -> DataFrame:
    """Amount per (tx_id, user_id, side), from ``flows.sided_flows``; no user where none is mapped."""
    return (
        flows.join(address_users.hint("shuffle_hash"), "addr_id", "left")
        .groupBy("tx_id", "user_id", "side")
        .agg(sum_or_zero("amount").alias("amount"))
    )


def cluster_sizes(address_users: DataFrame) -> DataFrame:
    return address_users.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_addresses"))


def cluster_size_histogram(address_users: DataFrame) -> DataFrame:
    return cluster_sizes(address_users).groupBy("n_addresses").agg(F.count(F.lit(1)).alias("n_users"))


def payments(tx_inputs: DataFrame, tx_outputs: DataFrame, address_users: DataFrame) -> DataFrame:
    """Per (transaction, receiving user): the sending user and the value received.

    A transaction's sender is the user of its mapped inputs (unique under joint
    control); transactions without mapped inputs have no sender.
    """
    senders = (
        tx_inputs.join(address_users.hint("shuffle_hash"), "addr_id", "inner")
        .groupBy("tx_id")
        .agg(F.min("user_id").alias("sender_user_id"))
    )
    paid = user_tx_outputs(tx_outputs, address_users).withColumnRenamed("user_id", "receiver_user_id")
    return paid.join(senders, "tx_id", "inner")


def user_flows(tx_inputs: DataFrame, tx_outputs: DataFrame, address_users: DataFrame) -> DataFrame:
    """Value paid from the sending user of each transaction to each receiving user."""
    return (
        payments(tx_inputs, tx_outputs, address_users)
        .groupBy("sender_user_id", "receiver_user_id")
        .agg(F.count(F.lit(1)).alias("n_transactions"), F.sum("received").alias("value"))
    )


def top_senders(
    tx_inputs: DataFrame, tx_outputs: DataFrame, address_users: DataFrame, k: int = 100
) -> DataFrame:
    """The ``k`` users paying the most value to other users, change excluded, ranked.

    Ranked by value descending, then user_id; n_transactions counts the
    distinct transactions in which the user paid someone else.
    """
    to_others = payments(tx_inputs, tx_outputs, address_users).where(
        F.col("receiver_user_id") != F.col("sender_user_id")
    )
    per_tx = to_others.groupBy("sender_user_id", "tx_id").agg(F.sum("received").alias("v"))
    totals = per_tx.groupBy(F.col("sender_user_id").alias("user_id")).agg(
        F.sum("v").alias("value"), F.count(F.lit(1)).alias("n_transactions")
    )
    top = totals.orderBy(F.desc("value"), F.asc("user_id")).limit(k)
    order = Window.orderBy(F.desc("value"), F.asc("user_id"))
    return top.select(
        F.row_number().over(order).cast("int").alias("rank"), "user_id", "value", "n_transactions"
    )


# DuckDB oracle of the clustering: all-pairs links followed by reachability.
ADDRESS_USERS_SQL_CTE = """
owners AS (
  SELECT tx_id, addr_id FROM tx_inputs WHERE addr_id <> -1
  UNION
  SELECT tx_id, min(addr_id) FROM tx_outputs GROUP BY tx_id
  HAVING count(DISTINCT output_seq) = 1 AND min(addr_id) <> -1),
links AS (
  SELECT DISTINCT a.addr_id AS src, b.addr_id AS dst
  FROM owners a JOIN owners b ON a.tx_id = b.tx_id AND a.addr_id <> b.addr_id
  WHERE a.addr_id IN (SELECT addr_id FROM addresses) AND b.addr_id IN (SELECT addr_id FROM addresses)),
reach(addr_id, root) AS (
  SELECT DISTINCT addr_id, addr_id FROM addresses WHERE addr_id IS NOT NULL
  UNION
  SELECT l.dst, r.root FROM reach r JOIN links l ON l.src = r.addr_id WHERE r.root < l.dst),
address_users AS (SELECT addr_id, min(root) AS user_id FROM reach GROUP BY addr_id)
"""


def with_users_sql(select: str) -> str:
    """A statement over the oracle mapping ``address_users``."""
    return f"WITH RECURSIVE {ADDRESS_USERS_SQL_CTE} {select}"


CLUSTER_ADDRESSES_SQL = with_users_sql("SELECT addr_id, user_id FROM address_users")
CONNECTED_COMPONENTS_SQL = with_users_sql(
    "SELECT addr_id AS id, user_id AS component FROM address_users"
)
USER_COUNT_SQL = with_users_sql("SELECT count(DISTINCT user_id) AS n_users FROM address_users")
INPUTS_WITH_USER_SQL = with_users_sql(
    "SELECT i.addr_id, i.tx_id, i.amount, u.user_id FROM tx_inputs i JOIN address_users u USING (addr_id)"
)
OUTPUTS_WITH_USER_SQL = with_users_sql(
    "SELECT o.addr_id, o.tx_id, o.amount, u.user_id FROM tx_outputs o JOIN address_users u USING (addr_id)"
)
_USER_BALANCES = """
SELECT user_id, CAST(sum(r) AS BIGINT) AS received, CAST(sum(s) AS BIGINT) AS spent,
       CAST(sum(r) - sum(s) AS BIGINT) AS balance
FROM (SELECT u.user_id, coalesce(o.amount, 0) AS r, 0 AS s FROM tx_outputs o JOIN address_users u USING (addr_id)
      UNION ALL
      SELECT u.user_id, 0, coalesce(i.amount, 0) FROM tx_inputs i JOIN address_users u USING (addr_id))
GROUP BY user_id
"""
USER_SPENT_SQL = with_users_sql(
    "SELECT u.user_id, CAST(coalesce(sum(i.amount), 0) AS BIGINT) AS spent "
    "FROM tx_inputs i JOIN address_users u USING (addr_id) GROUP BY u.user_id"
)
USER_RECEIVED_SQL = with_users_sql(
    "SELECT u.user_id, CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS received "
    "FROM tx_outputs o JOIN address_users u USING (addr_id) GROUP BY u.user_id"
)
USER_BALANCES_SQL = with_users_sql(_USER_BALANCES)
USER_BALANCE_SUMMARY_SQL = with_users_sql(
    f"""SELECT CAST(coalesce((SELECT sum(balance) FROM ({_USER_BALANCES})), 0) AS BIGINT) AS total_balance,
       (SELECT count(DISTINCT user_id) FROM address_users) AS n_users,
       coalesce((SELECT sum(balance) FROM ({_USER_BALANCES})), 0)
         / nullif((SELECT count(DISTINCT user_id) FROM address_users), 0) AS avg_balance"""
)
RICHEST_USER_SQL = with_users_sql(
    f"SELECT user_id, balance FROM ({_USER_BALANCES}) ORDER BY balance DESC, user_id LIMIT 1"
)
TOP_RICHEST_USERS_SQL = with_users_sql(
    f"""SELECT CAST(row_number() OVER (ORDER BY balance DESC, user_id) AS INTEGER) AS rank, user_id, balance
    FROM ({_USER_BALANCES}) ORDER BY balance DESC, user_id LIMIT 100"""
)
_USER_TX_INPUTS = """
SELECT i.tx_id, u.user_id, count(*) AS n_inputs FROM tx_inputs i JOIN address_users u USING (addr_id)
GROUP BY 1, 2
"""
_USER_TX_OUTPUTS = """
SELECT o.tx_id, u.user_id, count(*) AS n_outputs, CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS received
FROM tx_outputs o JOIN address_users u USING (addr_id) GROUP BY 1, 2
"""
USER_TX_INPUTS_SQL = with_users_sql(_USER_TX_INPUTS)
USER_TX_OUTPUTS_SQL = with_users_sql(_USER_TX_OUTPUTS)
USER_ACTIVITY_SQL = with_users_sql(
    f"""SELECT i.n AS n_input_pairs, o.n AS n_output_pairs,
       i.n / nullif(c.n, 0) AS avg_input_txs, o.n / nullif(c.n, 0) AS avg_output_txs
    FROM (SELECT count(*) AS n FROM ({_USER_TX_INPUTS})) i, (SELECT count(*) AS n FROM ({_USER_TX_OUTPUTS})) o,
         (SELECT count(DISTINCT user_id) AS n FROM address_users) c"""
)
_LARGEST_PAYMENT = f"""
SELECT p.tx_id, p.user_id, p.received, h.tx_hash FROM (
  SELECT t.tx_id, t.user_id, t.received FROM ({_USER_TX_OUTPUTS}) t
  WHERE t.user_id = (SELECT user_id FROM ({_USER_BALANCES}) ORDER BY balance DESC, user_id LIMIT 1)
  ORDER BY t.received DESC, t.tx_id LIMIT 1) p
JOIN tx_hashes h ON h.tx_id = p.tx_id
"""
LARGEST_PAYMENT_TO_RICHEST_USER_SQL = with_users_sql(_LARGEST_PAYMENT)
CLUSTER_SIZES_SQL = with_users_sql(
    "SELECT user_id, count(*) AS n_addresses FROM address_users GROUP BY user_id"
)
CLUSTER_SIZE_HISTOGRAM_SQL = with_users_sql(
    "SELECT n_addresses, count(*) AS n_users FROM "
    "(SELECT user_id, count(*) AS n_addresses FROM address_users GROUP BY user_id) GROUP BY n_addresses"
)
USER_FLOWS_SQL = with_users_sql(
    f"""SELECT s.sender_user_id, t.user_id AS receiver_user_id, count(*) AS n_transactions,
           CAST(sum(t.received) AS BIGINT) AS value
    FROM ({_USER_TX_OUTPUTS}) t
    JOIN (SELECT i.tx_id, min(u.user_id) AS sender_user_id FROM tx_inputs i JOIN address_users u USING (addr_id)
          GROUP BY i.tx_id) s ON s.tx_id = t.tx_id
    GROUP BY 1, 2"""
)
USER_FIRST_LAST_SEEN_SQL = with_users_sql(
    """SELECT u.user_id, min(b.block_time) AS first_seen, max(b.block_time) AS last_seen,
           count(DISTINCT b.block_id) AS n_blocks
    FROM (SELECT tx_id, addr_id FROM tx_inputs UNION ALL SELECT tx_id, addr_id FROM tx_outputs) f
    JOIN address_users u USING (addr_id)
    JOIN tx_headers h ON h.tx_id = f.tx_id JOIN blocks b ON b.block_id = h.block_id
    GROUP BY u.user_id"""
)
TOP_SENDERS_BY_VALUE_SQL = with_users_sql(
    f"""SELECT CAST(row_number() OVER (ORDER BY value DESC, user_id) AS INTEGER) AS rank, user_id, value,
           n_transactions
    FROM (SELECT s.sender_user_id AS user_id, CAST(sum(t.received) AS BIGINT) AS value,
                 count(DISTINCT t.tx_id) AS n_transactions
          FROM ({_USER_TX_OUTPUTS}) t
          JOIN (SELECT i.tx_id, min(u.user_id) AS sender_user_id FROM tx_inputs i
                JOIN address_users u USING (addr_id) GROUP BY i.tx_id) s ON s.tx_id = t.tx_id
          WHERE t.user_id <> s.sender_user_id
          GROUP BY 1)
    ORDER BY value DESC, user_id LIMIT 100"""
)
USER_REPORT_SQL = with_users_sql(
    f"""SELECT c.n AS n_users, r.user_id AS richest_user_id, r.balance AS richest_balance,
       b.total AS total_balance, b.total / nullif(c.n, 0) AS avg_balance,
       i.n AS n_input_pairs, o.n AS n_output_pairs, i.n / nullif(c.n, 0) AS avg_input_txs,
       o.n / nullif(c.n, 0) AS avg_output_txs, v.total AS total_output_value,
       p.tx_id AS largest_payment_tx_id, p.received AS largest_payment, p.tx_hash AS largest_payment_hash
    FROM (SELECT count(DISTINCT user_id) AS n FROM address_users) c
    CROSS JOIN (SELECT CAST(coalesce(sum(balance), 0) AS BIGINT) AS total FROM ({_USER_BALANCES})) b
    CROSS JOIN (SELECT count(*) AS n FROM ({_USER_TX_INPUTS})) i
    CROSS JOIN (SELECT count(*) AS n FROM ({_USER_TX_OUTPUTS})) o
    CROSS JOIN (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) AS total FROM tx_outputs) v
    LEFT JOIN (SELECT user_id, balance FROM ({_USER_BALANCES}) ORDER BY balance DESC, user_id LIMIT 1) r ON true
    LEFT JOIN ({_LARGEST_PAYMENT}) p ON true"""
)
