"""What addresses hold and do over time.

Everything starts from *moments*: what an address received and spent at one block time.
A busy address has one moment per block at most, however many transactions it takes part
in, so putting an address's moments in order stays a small task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.columns import sum_or_zero, utc_date
from ledgerlens.operators.blocks import flow_pairs, tx_times

DAY_MICROS = 86_400_000_000
SESSION_GAP_DAYS = 30
# Sketches of 2 ** 15 slots have a standard error of 0.6%.
SKETCH_BITS = 15


def address_moments(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Per address and block time: transactions, value received and value spent."""
    zero = F.lit(0).cast("bigint")
    flows = tx_outputs.select("tx_id", "addr_id", F.col("amount").alias("r"), zero.alias("s")).unionByName(
        tx_inputs.select("tx_id", "addr_id", zero.alias("r"), F.col("amount").alias("s"))
    )
    per_tx = (
        flows.where(F.col("addr_id").isNotNull())
        .groupBy("tx_id", "addr_id")
        .agg(sum_or_zero("r").alias("r"), sum_or_zero("s").alias("s"))
    )
    return (
        per_tx.join(tx_times(tx_headers, blocks).select("tx_id", "block_time"), "tx_id")
        .groupBy("addr_id", "block_time")
        .agg(
            F.count(F.lit(1)).alias("n_transactions"),
            F.sum("r").alias("received"),
            F.sum("s").alias("spent"),
        )
    )


def days_later(time: Column | str, days: int) -> Column:
    """The instant so many times 24 hours later."""
    return F.timestamp_micros(F.unix_micros(time) + F.lit(days * DAY_MICROS))


def balances_at(moments: DataFrame, questions: DataFrame) -> DataFrame:
    """What each address held at each time that ``questions`` (addr_id, asked_at) names.

    One row per distinct question.  Moments at the very time count; an address without
    any by then held 0.
    """
    asked = questions.select("addr_id", F.col("asked_at").alias("time")).distinct()
    changes = moments.select(
        "addr_id",
        F.col("block_time").alias("time"),
        F.lit(False).alias("asks"),
        (F.col("received") - F.col("spent")).alias("change"),
    )
    rows = changes.unionByName(asked.withColumns({"asks": F.lit(True), "change": F.lit(0).cast("bigint")}))
    so_far = Window.partitionBy("addr_id").orderBy("time", "asks").rowsBetween(Window.unboundedPreceding, 0)
    answered = rows.withColumn("balance", F.sum("change").over(so_far)).where("asks")
    return answered.select("addr_id", F.col("time").alias("asked_at"), "balance")


def balances_after_payments(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame, days: int = 30
) -> DataFrame:
    """What every paid address holds so many days after each payment."""
    paid = tx_outputs.where(F.col("addr_id").isNotNull()).select("tx_id", "addr_id").distinct()
    times = tx_times(tx_headers, blocks).select("tx_id", days_later("block_time", days).alias("asked_at"))
    questions = paid.join(times, "tx_id")
    answers = balances_at(address_moments(tx_inputs, tx_outputs, tx_headers, blocks), questions)
    return questions.join(answers, ["addr_id", "asked_at"]).select("tx_id", "addr_id", "asked_at", "balance")


def activity_sessions(moments: DataFrame, gap_days: int = SESSION_GAP_DAYS) -> DataFrame:
    """Periods of activity of each address, which end when it is silent for ``gap_days`` or longer."""
    in_time = Window.partitionBy("addr_id").orderBy("block_time")
    before = F.lag("block_time").over(in_time)
    starts = before.isNull() | (F.col("block_time") >= days_later(before, gap_days))
    numbered = (
        moments.withColumns({"before": before, "starts": starts})
        .withColumn("session", F.count(F.when(F.col("starts"), 1)).over(in_time))
    )
    return (
        numbered.groupBy("addr_id", "session")
        .agg(
            F.min("block_time").alias("started_at"),
            F.max("block_time").alias("ended_at"),
            F.sum("n_transactions").alias("n_transactions"),
            F.sum("received").alias("received"),
            F.sum("spent").alias("spent"),
            F.max(F.when(F.col("starts"), F.col("before"))).alias("previous_ended_at"),
        )
        .drop("session")
    )


def daily_address_sketches(
    tx_inputs: DataFrame, tx_outputs: DataFrame, tx_headers: DataFrame, blocks: DataFrame
) -> DataFrame:
    """Per day with activity, a sketch of its addresses; sketches of any days can be united."""
    days = tx_times(tx_headers, blocks).select("tx_id", utc_date("block_time").alias("day"))
    return (
        flow_pairs(tx_inputs, tx_outputs)
        .join(days, "tx_id")
        .groupBy("day")
        .agg(F.hll_sketch_agg("addr_id", F.lit(SKETCH_BITS)).alias("addresses"))
    )


def _also_later(sketches: DataFrame, days: int) -> DataFrame:
    """Each day's sketch united with the one from so many days before."""
    both = F.explode(F.array("day", F.date_add("day", days)))
    return sketches.select(both.alias("day"), "addresses").groupBy("day").agg(
        F.hll_union_agg("addresses").alias("addresses")
    )


def rolling_active_addresses(daily: DataFrame, blocks: DataFrame, windows: list[int]) -> DataFrame:
    """Estimated active addresses of the last days up to each calendar day, for each window length.

    ``daily`` holds the stored day sketches.  Uniting a table with itself some days later
    doubles the days that each row covers, and overlaps do no harm, so a year takes nine steps.
    """
    span = blocks.agg(F.min(utc_date("block_time")).alias("first"), F.max(utc_date("block_time")).alias("last"))
    calendar = span.where(F.col("first").isNotNull()).select(
        F.explode(F.sequence("first", "last")).alias("day")
    )
    found = None
    for window in windows:
        sketches, covered = daily, 1
        while covered < window:
            step = min(covered, window - covered)
            sketches, covered = _also_later(sketches, step), covered + step
        estimates = sketches.select(
            "day", F.lit(window).alias("window_days"), F.hll_sketch_estimate("addresses").cast("double").alias("n")
        )
        found = estimates if found is None else found.unionByName(estimates)
    every = calendar.select("day", F.explode(F.array(*[F.lit(w) for w in windows])).alias("window_days"))
    return every.join(found, ["day", "window_days"], "left").select(
        "day", "window_days", F.coalesce("n", F.lit(0.0)).alias("n_active_estimate")
    )


_TIMED_FLOWS_SQL = """
SELECT f.tx_id, f.addr_id, f.r, f.s, b.block_time
FROM (SELECT tx_id, addr_id, coalesce(amount, 0) AS r, 0 AS s FROM tx_outputs
      UNION ALL SELECT tx_id, addr_id, 0, coalesce(amount, 0) FROM tx_inputs) f
JOIN tx_headers h ON h.tx_id = f.tx_id JOIN blocks b ON b.block_id = h.block_id WHERE f.addr_id IS NOT NULL
"""
BALANCE_AT_TIMES_SQL = f"""
WITH flows AS ({_TIMED_FLOWS_SQL}),
questions AS (
  SELECT DISTINCT o.tx_id, o.addr_id, b.block_time + INTERVAL 720 HOURS AS asked_at
  FROM tx_outputs o JOIN tx_headers h ON h.tx_id = o.tx_id JOIN blocks b ON b.block_id = h.block_id
  WHERE o.addr_id IS NOT NULL),
balances AS (
  SELECT DISTINCT addr_id, block_time, sum(r - s) OVER (PARTITION BY addr_id ORDER BY block_time) AS balance
  FROM flows)
SELECT q.tx_id, q.addr_id, q.asked_at, CAST(b.balance AS BIGINT) AS balance
FROM questions q ASOF JOIN balances b ON b.addr_id = q.addr_id AND q.asked_at >= b.block_time
"""
ACTIVITY_SESSIONS_SQL = f"""
WITH ordered AS (
  SELECT *, lag(block_time) OVER (PARTITION BY addr_id ORDER BY block_time) AS before FROM ({_TIMED_FLOWS_SQL})),
numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR block_time - before >= INTERVAL 720 HOURS THEN 1 ELSE 0 END)
            OVER (PARTITION BY addr_id ORDER BY block_time) AS session FROM ordered),
sessions AS (
  SELECT addr_id, session, min(block_time) AS started_at, max(block_time) AS ended_at,
         count(DISTINCT tx_id) AS n_transactions, CAST(sum(r) AS BIGINT) AS received, CAST(sum(s) AS BIGINT) AS spent
  FROM numbered GROUP BY addr_id, session)
SELECT addr_id, started_at, ended_at, n_transactions, received, spent,
       lag(ended_at) OVER (PARTITION BY addr_id ORDER BY session) AS previous_ended_at
FROM sessions
"""
# The exact numbers that the estimates approach.
ROLLING_ACTIVE_ADDRESSES_SQL = f"""
WITH active AS (SELECT DISTINCT CAST(block_time AS DATE) AS day, addr_id FROM ({_TIMED_FLOWS_SQL})),
days AS (
  SELECT CAST(unnest(generate_series(min(CAST(block_time AS DATE)), max(CAST(block_time AS DATE)),
                                     INTERVAL 1 DAY)) AS DATE) AS day FROM blocks)
SELECT d.day, w.window_days, CAST(count(DISTINCT a.addr_id) AS DOUBLE) AS n_active
FROM days d CROSS JOIN (VALUES (7), (30), (365)) w(window_days)
LEFT JOIN active a ON a.day <= d.day AND a.day > d.day - w.window_days
GROUP BY d.day, w.window_days
"""
