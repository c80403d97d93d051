"""The payment network: users who pay one another, their rank and their dense core.

``payments`` tables hold one row (src, dst) per pair of different users of whom the
first ever paid the second.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.joins import in_own_shuffle
from ledgerlens.sources.rounds import RoundStore

DAMPING = 0.85
# Scores may differ from the exact solution by this share of themselves.
PRECISION = 1e-4
STEPS_PER_ROUND = 4


def payments_between(user_flows: DataFrame) -> DataFrame:
    """The distinct pairs of different users in ``users.user_flows``."""
    sender, receiver = F.col("sender_user_id"), F.col("receiver_user_id")
    return user_flows.where(sender != receiver).select(sender.alias("src"), receiver.alias("dst")).distinct()


def page_rank(
    users: DataFrame, payments: DataFrame, state_dir: str, precision: float = PRECISION
) -> DataFrame:
    """PageRank of every user (distinct ``user_id``), summing to 1.

    Users who pay nobody pass their score on to all users alike.  That only scales all
    scores, so the iteration leaves it out and the result is scaled in the end.  A
    step adds the base score and what each user receives from those who pay them.
    Between rounds, all scores are scaled so that their sum fits the equation.

    Stops when no score changes by more than a small share of itself.  If a step changes
    no score by more than the share r, the changes of all later steps add up to at most r
    times the score for each of the next m steps, and after m steps to less than r times
    the base score.  So the share must be ``precision`` / (2 (m + 1)), the 2 for the scaling.
    """
    spark = users.sparkSession
    rounds, setup = RoundStore(spark, f"{state_dir}/scores"), RoundStore(spark, f"{state_dir}/setup")

    def weights() -> DataFrame:
        receivers = payments.groupBy("src").agg(F.count(F.lit(1)).alias("n"))
        shares = in_own_shuffle(receivers.select("src", (F.lit(DAMPING) / F.col("n")).alias("weight")), "src")
        return payments.join(shares, "src")

    links = setup.step(0, weights)
    payers = links.select(F.col("src").alias("user_id"), F.lit(True).alias("pays")).distinct()
    everyone = setup.step(
        1, lambda: users.join(payers, "user_id", "left").select("user_id", F.coalesce("pays", F.lit(False)).alias("pays"))
    )
    n_users = everyone.count()
    base, none = F.lit(1.0), F.lit(0.0)

    # A row without weight leads from every user to itself, for the base score and the score
    # before.  So a step reads the scores once; reading them twice would compute all earlier
    # steps of the round twice.
    itself = everyone.select(F.col("user_id").alias("src"), F.col("user_id").alias("dst"))
    ways = links.select("src", "dst", "weight").unionByName(itself.withColumn("weight", F.lit(None).cast("double")))

    def step(scores: DataFrame) -> DataFrame:
        """The next score of every user, with the one before."""
        passed = ways.join(in_own_shuffle(scores.select(F.col("user_id").alias("src"), "score"), "src"), "src")
        return passed.groupBy(F.col("dst").alias("user_id")).agg(
            F.sum(F.coalesce(F.col("score") * F.col("weight"), base)).alias("score"),
            F.sum(F.when(F.col("weight").isNull(), F.col("score"))).alias("before"),
        )

    def next_round(scores: DataFrame, scale: float) -> DataFrame:
        scores = scores.select("user_id", (F.col("score") * scale).alias("score"))
        for _ in range(STEPS_PER_ROUND):
            scores = step(scores)
        return scores

    last = rounds.last_committed()
    k = last[0] if last else 0
    scores = rounds.step(k, lambda: everyone.select("user_id", base.alias("score"), none.alias("before")))
    steps_left = math.log(max(n_users, 1) / (1 - DAMPING) ** 2) / -math.log(DAMPING)
    enough = precision / (2 * (steps_left + 1))
    while n_users:
        change = F.max(F.abs(F.col("score") - F.col("before")) / F.col("score"))
        passed_on = F.sum(F.when(F.col("pays"), F.col("score")).otherwise(0.0))
        state = scores.join(everyone, "user_id").agg(change, F.sum("score"), passed_on).first()
        if state[0] <= enough:
            return scores.select("user_id", (F.col("score") / F.lit(state[1])).alias("score"))
        scale = n_users / (state[1] - DAMPING * state[2])
        k, current = k + 1, scores
        scores = rounds.commit(k, next_round(current, scale), {"round": k})
    return scores.select("user_id", "score")


def core_numbers(users: DataFrame, payments: DataFrame, state_dir: str) -> DataFrame:
    """Neighbours and core number of every user (distinct ``user_id``).

    A user's core number is at most the highest h such that h neighbours have a core
    number of h or more.  Starting from the number of neighbours, every round lowers all
    numbers to this bound; when none changes, they are the core numbers.  Neighbours are
    counted by their number before a user's counts are put in order, and numbers above the
    user's own count as its own, so a hub brings no more rows than it has different numbers.
    """
    spark = users.sparkSession
    rounds, setup = RoundStore(spark, f"{state_dir}/cores"), RoundStore(spark, f"{state_dir}/setup")
    both = payments.select("src", "dst").unionByName(payments.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = setup.step(0, both.distinct)

    def neighbours() -> DataFrame:
        counted = links.groupBy(F.col("src").alias("user_id")).agg(F.count(F.lit(1)).alias("core"))
        return counted.withColumn("changed", F.lit(True))

    def lowered(cores: DataFrame) -> DataFrame:
        # Never broadcasts, which would bring all users to the driver, twice a round.
        own = in_own_shuffle(cores.select(F.col("user_id").alias("src"), F.col("core").alias("own")), "src")
        theirs = in_own_shuffle(cores.select(F.col("user_id").alias("dst"), F.col("core").alias("theirs")), "dst")
        counts = (
            links.join(theirs, "dst")
            .join(own, "src")
            .groupBy("src", "own", F.least("own", "theirs").alias("theirs"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        highest_first = Window.partitionBy("src").orderBy(F.desc("theirs"))
        at_least = counts.withColumn("n", F.sum("n").over(highest_first))
        return (
            at_least.groupBy(F.col("src").alias("user_id"), "own")
            .agg(F.max(F.least("n", "theirs")).alias("core"))
            .select("user_id", "core", (F.col("core") < F.col("own")).alias("changed"))
        )

    last = rounds.last_committed()
    k = last[0] if last else 0
    cores = rounds.step(k, neighbours)
    while not cores.where("changed").isEmpty():
        k, current = k + 1, cores
        cores = rounds.commit(k, lowered(current), {"round": k})
    degrees = rounds.step(0, neighbours).select("user_id", F.col("core").alias("n_neighbours"))
    found = degrees.join(cores.select("user_id", "core"), "user_id")
    zero = F.lit(0).cast("bigint")
    return users.join(found, "user_id", "left").select(
        "user_id", F.coalesce("n_neighbours", zero).alias("n_neighbours"), F.coalesce("core", zero).alias("core")
    )
