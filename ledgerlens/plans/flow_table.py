"""The table that analysts query: every input and output with all that is known about it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from ledgerlens.functions.columns import utc_date
from ledgerlens.operators.quality import distinct_inputs, distinct_outputs
from ledgerlens.operators.users import with_users_sql
from ledgerlens.plans.common import ledger, stored_address_users
from ledgerlens.session import new_path

FLOW_TABLE = StructType(
    [
        StructField("side", StringType()),
        StructField("tx_id", LongType()),
        StructField("seq", IntegerType()),
        StructField("addr_id", LongType()),
        StructField("user_id", LongType()),
        StructField("amount", LongType()),
        StructField("block_id", LongType()),
        StructField("block_time", TimestampType()),
        StructField("tx_hash", StringType()),
        StructField("month", DateType()),
    ]
)


def flow_rows(book, address_users: DataFrame) -> DataFrame:
    """One row per distinct input and output; what the other tables lack about it is null.

    Transactions join last, so their long hashes are not moved to the users' join, and a
    transaction's rows leave side by side, where its repeated hash takes hardly any space.
    """
    flows = [
        rows.select(F.lit(side).alias("side"), "tx_id", F.col(f"{side}_seq").alias("seq"), "addr_id", "amount")
        for side, rows in (("input", distinct_inputs(book.tx_inputs)), ("output", distinct_outputs(book.tx_outputs)))
    ]
    times = book.tx_headers.select("tx_id", "block_id").join(
        book.blocks.select("block_id", "block_time"), "block_id", "left"
    )
    return (
        flows[0]
        .unionByName(flows[1])
        .join(address_users.hint("shuffle_hash"), "addr_id", "left")
        .join(times.hint("merge"), "tx_id", "left")
        .join(book.tx_hashes.select("tx_id", "tx_hash").hint("merge"), "tx_id", "left")
        .withColumn("month", F.trunc(utc_date("block_time"), "month"))
        .select([field.name for field in FLOW_TABLE.fields])
    )


def write_flow_table(rows: DataFrame, path: str) -> None:
    """Store the rows at a new path, in one folder per month.

    Rebalancing brings a month's rows together, so that it has few files, and splits a
    month that is too large for one task.  Rows without a month have a folder too.
    """
    rows.hint("rebalance", "month").write.partitionBy("month").parquet(path)


def read_flow_table(spark: SparkSession, path: str) -> DataFrame:
    """The stored table; a condition on ``month`` decides which folders are read."""
    return spark.read.schema(FLOW_TABLE).parquet(path)


def build_flow_table(spark: SparkSession, ledger_dir: str, output_path: str | None = None) -> DataFrame:
    path = output_path or new_path(spark, "flow_table")
    write_flow_table(flow_rows(ledger(spark, ledger_dir), stored_address_users(spark, ledger_dir)), path)
    return read_flow_table(spark, path)


FLOW_TABLE_SQL = with_users_sql("""
SELECT f.side, f.tx_id, f.seq, f.addr_id, u.user_id, f.amount, h.block_id, b.block_time, x.tx_hash,
       CAST(date_trunc('month', b.block_time) AS DATE) AS month
FROM (SELECT DISTINCT 'input' AS side, tx_id, input_seq AS seq, addr_id, amount FROM tx_inputs
      UNION ALL SELECT DISTINCT 'output', tx_id, output_seq, addr_id, amount FROM tx_outputs) f
LEFT JOIN address_users u ON u.addr_id = f.addr_id LEFT JOIN tx_headers h ON h.tx_id = f.tx_id
LEFT JOIN blocks b ON b.block_id = h.block_id LEFT JOIN tx_hashes x ON x.tx_id = f.tx_id
""")
