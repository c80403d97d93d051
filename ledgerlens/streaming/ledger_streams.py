"""Structured Streaming jobs over inputs and outputs read as unbounded streams.

Each job keeps its running aggregates in Spark's state store under a
checkpoint location, so a restarted query resumes from saved offsets and
state without losing or double counting rows.  Changed aggregate rows are
emitted in update mode to a sink table through ``foreachBatch``: micro-batch n
is written to its own folder ``batch_id=n`` with overwrite, so a replayed batch
replaces its earlier attempt.  The current result is the latest row per key
over the sink, which readers compute with one grouped aggregate.

No watermark is set: late rows must still count, so state is never evicted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from ledgerlens.functions.columns import utc_date
from ledgerlens.model import TX_INPUTS, TX_OUTPUTS
from ledgerlens.operators.blocks import tx_times
from ledgerlens.operators.timelines import DAY_MICROS
from ledgerlens.plans.common import ledger
from ledgerlens.session import new_path
from ledgerlens.sources import storage
from ledgerlens.sources.ledger import table_path


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A Parquet folder (or a single Parquet file) read as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    source = path if storage.is_dir(spark, path) else f"{path}*"
    return reader.parquet(source)


def _batch_sink(sink_path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return write


def run_update_query(aggregated: DataFrame, sink_path: str, checkpoint: str) -> None:
    """Run a streaming aggregate until the available input is consumed."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(_batch_sink(sink_path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_rows(
    spark: SparkSession, sink_path: str, keys: list[str], values: list[str], schema: StructType
) -> DataFrame:
    """The last emitted value of every key over all micro-batches in the sink.

    ``schema`` is the aggregate's schema, used when no batch has been written.
    """
    if not storage.exists(spark, sink_path):
        return spark.createDataFrame([], schema).select(*keys, *values)
    rows = spark.read.parquet(sink_path)
    picked = rows.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    )
    return picked.select(*keys, *[F.col(f"v.{name}").alias(name) for name in values])


def stream_address_balances(
    spark: SparkSession, inputs_path: str, outputs_path: str, work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Running received, spent and balance per address from two flow streams."""
    zero = F.lit(0).cast("bigint")
    ins = read_stream(spark, inputs_path, TX_INPUTS, max_files_per_trigger)
    outs = read_stream(spark, outputs_path, TX_OUTPUTS, max_files_per_trigger)
    flows = outs.select("addr_id", F.col("amount").alias("r"), zero.alias("s")).unionByName(
        ins.select("addr_id", zero.alias("r"), F.col("amount").alias("s"))
    )
    totals = (
        flows.where(F.col("addr_id").isNotNull())
        .groupBy("addr_id")
        .agg(
            F.coalesce(F.sum("r"), zero).alias("received"),
            F.coalesce(F.sum("s"), zero).alias("spent"),
        )
    )
    run_update_query(totals, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    latest = latest_rows(spark, f"{work_dir}/sink", ["addr_id"], ["received", "spent"], totals.schema)
    return latest.select(
        "addr_id", "received", "spent", (F.col("received") - F.col("spent")).alias("balance")
    )


def stream_daily_activity(
    spark: SparkSession,
    outputs_path: str,
    tx_headers: DataFrame,
    blocks: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Transactions paying out and value paid per UTC day, outputs as a stream.

    Output rows meet the static header and block tables in a stream-static
    join; state is kept per (day, transaction), which is what makes the
    distinct transaction count exact when one transaction's outputs arrive in
    several micro-batches.
    """
    days = tx_times(tx_headers, blocks).select("tx_id", utc_date("block_time").alias("day"))
    outs = read_stream(spark, outputs_path, TX_OUTPUTS, max_files_per_trigger)
    per_tx = (
        outs.join(days, "tx_id", "inner")
        .groupBy("day", "tx_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0).cast("bigint")).alias("value"))
    )
    run_update_query(per_tx, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    latest = latest_rows(spark, f"{work_dir}/sink", ["day", "tx_id"], ["value"], per_tx.schema)
    return latest.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_transactions"), F.sum("value").alias("output_value")
    )


def stream_unspent_outputs(
    spark: SparkSession, outputs_path: str, inputs_path: str, work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The unspent output set from output and input streams in any order.

    Both streams are keyed by outpoint; the state per outpoint remembers
    whether its output and any spend have been seen, so a spend that arrives
    before its output still removes it.
    """
    outs = read_stream(spark, outputs_path, TX_OUTPUTS, max_files_per_trigger).select(
        "tx_id", "output_seq", "addr_id", "amount", F.lit(1).alias("has_output"), F.lit(0).alias("spent")
    )
    spends = read_stream(spark, inputs_path, TX_INPUTS, max_files_per_trigger).select(
        F.col("prev_tx_id").alias("tx_id"),
        F.col("prev_output_seq").alias("output_seq"),
        F.lit(None).cast("bigint").alias("addr_id"),
        F.lit(None).cast("bigint").alias("amount"),
        F.lit(0).alias("has_output"),
        F.lit(1).alias("spent"),
    )
    state = (
        outs.unionByName(spends)
        .groupBy("tx_id", "output_seq")
        .agg(
            F.max("has_output").alias("has_output"),
            F.max("spent").alias("spent"),
            F.max("addr_id").alias("addr_id"),
            F.max("amount").alias("amount"),
        )
    )
    run_update_query(state, f"{work_dir}/sink", f"{work_dir}/checkpoint")
    latest = latest_rows(
        spark,
        f"{work_dir}/sink",
        ["tx_id", "output_seq"],
        ["has_output", "spent", "addr_id", "amount"],
        state.schema,
    )
    return latest.where((F.col("has_output") == 1) & (F.col("spent") == 0)).select(
        "tx_id", "output_seq", "addr_id", "amount"
    )


QUICK_SPENDS = StructType(
    [
        StructField("tx_id", LongType()),
        StructField("output_seq", IntegerType()),
        StructField("spending_tx_id", LongType()),
        StructField("addr_id", LongType()),
        StructField("amount", LongType()),
        StructField("received_at", TimestampType()),
        StructField("spent_at", TimestampType()),
    ]
)


def stream_quick_spends(
    spark: SparkSession,
    outputs_path: str,
    inputs_path: str,
    tx_headers: DataFrame,
    blocks: DataFrame,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Outputs spent within a day of their arrival, each reported once both rows have come.

    State is kept without a watermark, so a row may be late by any time and an input may
    come before its output.  An input names the transaction that it spends from, so both
    times are known when it comes, and only inputs that spend in time are kept.  Copies of
    an output are kept, and the pairs they repeat are dropped.  The file sink records
    finished micro-batches, so a restart reports nothing twice.
    """
    times = tx_times(tx_headers, blocks)
    spent = times.select("tx_id", F.col("block_time").alias("spent_at"))
    received = times.select(F.col("tx_id").alias("prev_tx_id"), F.col("block_time").alias("received_at"))
    waited = F.unix_micros("spent_at") - F.unix_micros("received_at")
    spends = (
        read_stream(spark, inputs_path, TX_INPUTS, max_files_per_trigger)
        .select("tx_id", "prev_tx_id", "prev_output_seq")
        .join(spent, "tx_id")
        .join(received, "prev_tx_id")
        .where(waited.between(0, DAY_MICROS))
        .withColumnRenamed("tx_id", "spending_tx_id")
        .dropDuplicates(["spending_tx_id", "prev_tx_id", "prev_output_seq"])
    )
    outputs = read_stream(spark, outputs_path, TX_OUTPUTS, max_files_per_trigger)
    same_output = (F.col("tx_id") == F.col("prev_tx_id")) & (F.col("output_seq") == F.col("prev_output_seq"))
    pairs = (
        outputs.join(spends, same_output)
        .select(*QUICK_SPENDS.names)
        .dropDuplicates(["tx_id", "output_seq", "spending_tx_id"])
    )
    query = (
        pairs.writeStream.format("parquet")
        .option("path", f"{work_dir}/sink")
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(QUICK_SPENDS).parquet(f"{work_dir}/sink")


def streaming_address_balances(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stream_address_balances(
        spark,
        table_path(ledger_dir, "tx_inputs"),
        table_path(ledger_dir, "tx_outputs"),
        new_path(spark, "stream_balances"),
    )


def streaming_daily_activity(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return stream_daily_activity(
        spark,
        table_path(ledger_dir, "tx_outputs"),
        book.tx_headers,
        book.blocks,
        new_path(spark, "stream_daily"),
    )


def streaming_unspent_outputs(spark: SparkSession, ledger_dir: str) -> DataFrame:
    return stream_unspent_outputs(
        spark,
        table_path(ledger_dir, "tx_outputs"),
        table_path(ledger_dir, "tx_inputs"),
        new_path(spark, "stream_unspent"),
    )


def streaming_quick_spends(spark: SparkSession, ledger_dir: str) -> DataFrame:
    book = ledger(spark, ledger_dir)
    return stream_quick_spends(
        spark,
        table_path(ledger_dir, "tx_outputs"),
        table_path(ledger_dir, "tx_inputs"),
        book.tx_headers,
        book.blocks,
        new_path(spark, "stream_quick_spends"),
    )


STREAMING_QUICK_SPENDS_SQL = """
SELECT DISTINCT o.tx_id, o.output_seq, i.tx_id AS spending_tx_id, o.addr_id, o.amount,
       ob.block_time AS received_at, ib.block_time AS spent_at
FROM tx_outputs o JOIN tx_inputs i ON i.prev_tx_id = o.tx_id AND i.prev_output_seq = o.output_seq
JOIN tx_headers oh ON oh.tx_id = o.tx_id JOIN blocks ob ON ob.block_id = oh.block_id
JOIN tx_headers ih ON ih.tx_id = i.tx_id JOIN blocks ib ON ib.block_id = ih.block_id
WHERE ib.block_time BETWEEN ob.block_time AND ob.block_time + INTERVAL 24 HOURS
"""
# DuckDB statement of the final result of the daily stream, used as a test oracle.
STREAMING_DAILY_ACTIVITY_SQL = """
SELECT CAST(b.block_time AS DATE) AS day, count(DISTINCT o.tx_id) AS n_transactions,
       CAST(coalesce(sum(o.amount), 0) AS BIGINT) AS output_value
FROM tx_outputs o JOIN tx_headers h ON h.tx_id = o.tx_id JOIN blocks b ON b.block_id = h.block_id
GROUP BY 1
"""
