"""Data-quality checks of a raw ledger export.

Exports repeat rows, write rows late, leave unparsable fields null, point
inputs at outputs that do not exist and omit headers or hashes.  These
operators find and count each defect; ``clean_flows`` separates usable rows
from a quarantine.  Every check is a grouped aggregate or an anti/semi join on
the table keys, none of which is skewed (keys are transaction positions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero
from ledgerlens.operators.blocks import block_intervals
from ledgerlens.operators.flows import row_count

INPUT_KEY = ["tx_id", "input_seq"]
OUTPUT_KEY = ["tx_id", "output_seq"]


def _reason() -> F.Column:
    addr_null = F.col("addr_id").isNull()
    amount_null = F.col("amount").isNull()
    return (
        F.when(addr_null & amount_null, F.lit("null addr_id and amount"))
        .when(addr_null, F.lit("null addr_id"))
        .when(amount_null, F.lit("null amount"))
    )


def clean_flows(flows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """(cleaned, quarantine): one row per key with non-null addr_id and amount,
    and the rejected rows with their reason.  -1 is an ordinary address here."""
    usable = F.col("addr_id").isNotNull() & F.col("amount").isNotNull()
    cleaned = flows.where(usable).dropDuplicates(key)
    quarantine = flows.where(~usable).withColumn("reason", _reason())
    return cleaned, quarantine


def distinct_inputs(tx_inputs: DataFrame) -> DataFrame:
    return tx_inputs.dropDuplicates(INPUT_KEY)


def distinct_outputs(tx_outputs: DataFrame) -> DataFrame:
    return tx_outputs.dropDuplicates(OUTPUT_KEY)


def _outpoints(tx_outputs: DataFrame) -> DataFrame:
    return tx_outputs.select(
        F.col("tx_id").alias("prev_tx_id"), F.col("output_seq").alias("prev_output_seq")
    )


def dangling_inputs(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Inputs whose (prev_tx_id, prev_output_seq) names no stored output."""
    return distinct_inputs(tx_inputs).join(
        _outpoints(tx_outputs), ["prev_tx_id", "prev_output_seq"], "left_anti"
    ).select(*tx_inputs.columns)


def double_spent_outputs(tx_inputs: DataFrame) -> DataFrame:
    """Outpoints referenced by two or more distinct inputs."""
    spenders = tx_inputs.select("tx_id", "input_seq", "prev_tx_id", "prev_output_seq").dropDuplicates(
        INPUT_KEY
    )
    return (
        spenders.groupBy("prev_tx_id", "prev_output_seq")
        .agg(
            F.count(F.lit(1)).alias("n_spenders"),
            F.min("tx_id").alias("first_spender_tx"),
            F.max("tx_id").alias("last_spender_tx"),
        )
        .where(F.col("n_spenders") >= 2)
    )


def unspent_outputs(tx_outputs: DataFrame, tx_inputs: DataFrame) -> DataFrame:
    """Distinct outputs that no input references."""
    spent = tx_inputs.select(
        F.col("prev_tx_id").alias("tx_id"), F.col("prev_output_seq").alias("output_seq")
    )
    return distinct_outputs(tx_outputs).join(spent, OUTPUT_KEY, "left_anti").select(
        "tx_id", "output_seq", "addr_id", "amount"
    )


def _per_tx_value(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("tx_id").agg(
        F.sum("amount").alias(name),
        F.max(F.col("amount").isNull().cast("int")).alias(f"{name}_has_null"),
    )


def transaction_fees(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Input value, output value and fee per transaction with inputs."""
    ins = _per_tx_value(distinct_inputs(tx_inputs), "input_value")
    outs = _per_tx_value(distinct_outputs(tx_outputs), "output_value")
    zero = F.lit(0).cast("bigint")
    joined = ins.join(outs, "tx_id", "left")
    any_null = (F.col("input_value_has_null") == 1) | (F.coalesce("output_value_has_null", F.lit(0)) == 1)
    input_value = F.coalesce("input_value", zero)
    output_value = F.coalesce("output_value", zero)
    return joined.select(
        "tx_id",
        input_value.alias("input_value"),
        output_value.alias("output_value"),
        F.when(any_null, F.lit(None).cast("bigint")).otherwise(input_value - output_value).alias("fee"),
    )


def header_count_mismatches(
    tx_headers: DataFrame, tx_inputs: DataFrame, tx_outputs: DataFrame
) -> DataFrame:
    """Headers whose stated counts differ from the distinct rows found."""
    found_in = (
        tx_inputs.select(*INPUT_KEY).distinct().groupBy("tx_id").agg(F.count(F.lit(1)).alias("fi"))
    )
    found_out = (
        tx_outputs.select(*OUTPUT_KEY).distinct().groupBy("tx_id").agg(F.count(F.lit(1)).alias("fo"))
    )
    zero = F.lit(0).cast("bigint")
    joined = tx_headers.join(found_in, "tx_id", "left").join(found_out, "tx_id", "left")
    result = joined.select(
        "tx_id",
        "n_inputs",
        "n_outputs",
        F.coalesce("fi", zero).alias("found_inputs"),
        F.coalesce("fo", zero).alias("found_outputs"),
    )
    return result.where(
        (F.col("n_inputs") != F.col("found_inputs")) | (F.col("n_outputs") != F.col("found_outputs"))
    )


def normalized_hash(column: str = "tx_hash") -> F.Column:
    """Hash text with surrounding white space removed, lower-cased."""
    return F.lower(F.regexp_replace(F.col(column), r"^\s+|\s+$", ""))


def duplicate_tx_hashes(tx_hashes: DataFrame) -> DataFrame:
    """Normalised hashes carried by two or more distinct transactions.

    Hashes held once are filtered out by a partial aggregate before any ids
    are gathered, so only the duplicated hashes collect their id lists.
    """
    pairs = tx_hashes.where(F.col("tx_id").isNotNull()).select(
        normalized_hash().alias("tx_hash"), "tx_id"
    ).distinct()
    shared = pairs.groupBy("tx_hash").agg(F.count(F.lit(1)).alias("n_tx")).where(F.col("n_tx") >= 2)
    return (
        pairs.join(shared, "tx_hash", "left_semi")
        .groupBy("tx_hash")
        .agg(F.count(F.lit(1)).alias("n_tx"), F.sort_array(F.collect_list("tx_id")).alias("tx_ids"))
    )


def orphan_transactions(tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame) -> DataFrame:
    """Transactions with flow rows but no header, with their row counts."""
    rows = tx_inputs.select("tx_id", F.lit(1).alias("i"), F.lit(0).alias("o")).unionByName(
        tx_outputs.select("tx_id", F.lit(0).alias("i"), F.lit(1).alias("o"))
    )
    counts = rows.groupBy("tx_id").agg(
        F.sum("i").cast("bigint").alias("n_input_rows"), F.sum("o").cast("bigint").alias("n_output_rows")
    )
    return counts.join(tx_headers.select("tx_id"), "tx_id", "left_anti")


def _positions(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """One row per distinct input or output: its copies and how many of them lack a value."""
    sides = [
        rows.select("tx_id", F.lit(is_input).alias("is_input"), F.col(seq).alias("seq"), "addr_id", "amount")
        for rows, seq, is_input in ((tx_inputs, "input_seq", True), (tx_outputs, "output_seq", False))
    ]
    lacking = F.col("addr_id").isNull() | F.col("amount").isNull()
    return (
        sides[0]
        .unionByName(sides[1])
        .groupBy("tx_id", "is_input", "seq")
        .agg(F.count(F.lit(1)).alias("n"), F.count(F.when(lacking, 1)).alias("n_null"))
    )


def _defects_by_transaction(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, tx_hashes: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Repeated and incomplete rows, and what headers miss or misstate, in one pass over each table."""
    is_input = F.col("is_input")
    per_tx = (
        _positions(tx_inputs, tx_outputs)
        .groupBy("tx_id")
        .agg(
            F.count(F.when(is_input, 1)).alias("found_in"),
            F.count(F.when(~is_input, 1)).alias("found_out"),
            F.sum(F.when(is_input, F.col("n") - 1)).alias("dup_in"),
            F.sum(F.when(~is_input, F.col("n") - 1)).alias("dup_out"),
            F.sum(F.when(is_input, F.col("n_null"))).alias("null_in"),
            F.sum(F.when(~is_input, F.col("n_null"))).alias("null_out"),
        )
    )
    yes = F.lit(True)
    headers = (
        tx_headers.join(tx_hashes.select("tx_id").distinct().withColumn("has_hash", yes), "tx_id", "left")
        .join(blocks.select("block_id").distinct().withColumn("has_block", yes), "block_id", "left")
        .withColumn("headed", yes)
    )
    joined = headers.join(per_tx, "tx_id", "full")
    zero, headed = F.lit(0).cast("bigint"), F.col("headed").isNotNull()
    misstated = (F.col("n_inputs") != F.coalesce("found_in", zero)) | (
        F.col("n_outputs") != F.coalesce("found_out", zero)
    )
    return joined.agg(
        sum_or_zero("dup_in").alias("dup_input_rows"),
        sum_or_zero("dup_out").alias("dup_output_rows"),
        sum_or_zero("null_in").alias("null_input_rows"),
        sum_or_zero("null_out").alias("null_output_rows"),
        F.count(F.when(headed & misstated, 1)).alias("header_mismatches"),
        F.count(F.when(~headed, 1)).alias("orphan_transactions"),
        F.count(F.when(headed & F.col("has_hash").isNull(), 1)).alias("missing_hashes"),
        F.count(F.when(headed & F.col("has_block").isNull(), 1)).alias("headers_without_block"),
    )


def _defects_by_outpoint(tx_inputs: DataFrame, tx_outputs: DataFrame) -> DataFrame:
    """Inputs that spend no stored output, and outputs spent more than once."""
    outpoint = ["prev_tx_id", "prev_output_seq"]
    spends = distinct_inputs(tx_inputs).select(*outpoint, F.lit(1).alias("spends"))
    stored = _outpoints(tx_outputs).withColumn("spends", F.lit(0))
    per_outpoint = (
        spends.unionByName(stored)
        .groupBy(*outpoint)
        .agg(F.sum("spends").alias("n_spenders"), F.min("spends").alias("least"))
    )
    return per_outpoint.agg(
        sum_or_zero(F.when(F.col("least") == 1, F.col("n_spenders"))).alias("dangling_inputs"),
        F.count(F.when(F.col("n_spenders") >= 2, 1)).alias("double_spent_outputs"),
    )


def validate_ledger(
    tx_inputs: DataFrame,
    tx_outputs: DataFrame,
    tx_headers: DataFrame,
    tx_hashes: DataFrame,
    blocks: DataFrame,
) -> DataFrame:
    """One row counting each kind of defect; each flow table is read twice."""
    late = row_count(block_intervals(blocks).where(F.col("is_late")), "late_blocks")
    return (
        _defects_by_transaction(tx_inputs, tx_outputs, tx_headers, tx_hashes, blocks)
        .crossJoin(_defects_by_outpoint(tx_inputs, tx_outputs))
        .crossJoin(late)
        .select(
            "dup_input_rows",
            "dup_output_rows",
            "null_input_rows",
            "null_output_rows",
            "dangling_inputs",
            "double_spent_outputs",
            "header_mismatches",
            "orphan_transactions",
            "missing_hashes",
            "headers_without_block",
            "late_blocks",
        )
    )


CLEAN_TX_INPUTS_SQL = """
SELECT DISTINCT * FROM tx_inputs WHERE addr_id IS NOT NULL AND amount IS NOT NULL
"""
CLEAN_TX_OUTPUTS_SQL = """
SELECT DISTINCT * FROM tx_outputs WHERE addr_id IS NOT NULL AND amount IS NOT NULL
"""
DANGLING_INPUTS_SQL = """
SELECT DISTINCT i.* FROM tx_inputs i
WHERE NOT EXISTS (SELECT 1 FROM tx_outputs o WHERE o.tx_id = i.prev_tx_id AND o.output_seq = i.prev_output_seq)
"""
DOUBLE_SPENT_OUTPUTS_SQL = """
SELECT prev_tx_id, prev_output_seq, count(*) AS n_spenders, min(tx_id) AS first_spender_tx,
       max(tx_id) AS last_spender_tx
FROM (SELECT DISTINCT tx_id, input_seq, prev_tx_id, prev_output_seq FROM tx_inputs)
GROUP BY 1, 2 HAVING count(*) >= 2
"""
UNSPENT_OUTPUTS_SQL = """
SELECT DISTINCT o.tx_id, o.output_seq, o.addr_id, o.amount FROM tx_outputs o
WHERE NOT EXISTS (SELECT 1 FROM tx_inputs i WHERE i.prev_tx_id = o.tx_id AND i.prev_output_seq = o.output_seq)
"""
TRANSACTION_FEES_SQL = """
WITH i AS (SELECT tx_id, sum(amount) AS v, bool_or(amount IS NULL) AS n
           FROM (SELECT DISTINCT * FROM tx_inputs) GROUP BY tx_id),
o AS (SELECT tx_id, sum(amount) AS v, bool_or(amount IS NULL) AS n
      FROM (SELECT DISTINCT * FROM tx_outputs) GROUP BY tx_id)
SELECT i.tx_id, CAST(coalesce(i.v, 0) AS BIGINT) AS input_value, CAST(coalesce(o.v, 0) AS BIGINT) AS output_value,
       CAST(CASE WHEN i.n OR coalesce(o.n, false) THEN NULL ELSE coalesce(i.v, 0) - coalesce(o.v, 0) END AS BIGINT) AS fee
FROM i LEFT JOIN o ON o.tx_id = i.tx_id
"""
HEADER_COUNT_MISMATCHES_SQL = """
SELECT * FROM (
  SELECT h.tx_id, h.n_inputs, h.n_outputs,
    (SELECT count(DISTINCT input_seq) FROM tx_inputs i WHERE i.tx_id = h.tx_id) AS found_inputs,
    (SELECT count(DISTINCT output_seq) FROM tx_outputs o WHERE o.tx_id = h.tx_id) AS found_outputs
  FROM tx_headers h)
WHERE n_inputs <> found_inputs OR n_outputs <> found_outputs
"""
DUPLICATE_TX_HASHES_SQL = """
SELECT h AS tx_hash, count(DISTINCT tx_id) AS n_tx, list_sort(list(DISTINCT tx_id)) AS tx_ids
FROM (SELECT lower(regexp_replace(tx_hash, '^\\s+|\\s+$', '', 'g')) AS h, tx_id FROM tx_hashes)
GROUP BY h HAVING count(DISTINCT tx_id) >= 2
"""
ORPHAN_TRANSACTIONS_SQL = """
SELECT tx_id, CAST(sum(i) AS BIGINT) AS n_input_rows, CAST(sum(o) AS BIGINT) AS n_output_rows
FROM (SELECT tx_id, 1 AS i, 0 AS o FROM tx_inputs UNION ALL SELECT tx_id, 0, 1 FROM tx_outputs)
WHERE tx_id NOT IN (SELECT tx_id FROM tx_headers) GROUP BY tx_id
"""
VALIDATE_LEDGER_SQL = f"""
SELECT
  (SELECT count(*) - count(DISTINCT (tx_id, input_seq)) FROM tx_inputs) AS dup_input_rows,
  (SELECT count(*) - count(DISTINCT (tx_id, output_seq)) FROM tx_outputs) AS dup_output_rows,
  (SELECT count(*) FILTER (WHERE addr_id IS NULL OR amount IS NULL) FROM tx_inputs) AS null_input_rows,
  (SELECT count(*) FILTER (WHERE addr_id IS NULL OR amount IS NULL) FROM tx_outputs) AS null_output_rows,
  (SELECT count(*) FROM ({DANGLING_INPUTS_SQL})) AS dangling_inputs,
  (SELECT count(*) FROM ({DOUBLE_SPENT_OUTPUTS_SQL})) AS double_spent_outputs,
  (SELECT count(*) FROM ({HEADER_COUNT_MISMATCHES_SQL})) AS header_mismatches,
  (SELECT count(*) FROM ({ORPHAN_TRANSACTIONS_SQL})) AS orphan_transactions,
  (SELECT count(*) FROM tx_headers h WHERE h.tx_id NOT IN (SELECT tx_id FROM tx_hashes)) AS missing_hashes,
  (SELECT count(*) FROM tx_headers h WHERE h.block_id NOT IN (SELECT block_id FROM blocks)) AS headers_without_block,
  (SELECT count(*) FROM (SELECT block_time < lag(block_time) OVER (ORDER BY block_id) AS late FROM blocks)
   WHERE late) AS late_blocks
"""
