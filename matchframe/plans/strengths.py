"""Strength of batters and bowlers, freed from the strength of the opponents they happened to meet."""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.cricket import is_noball, is_wide
from matchframe.plans.deliveries import unique_balls
from matchframe.sources import tables
from matchframe.storage import run_folder

HISTORY = 6


def mixing_weights(products: np.ndarray) -> np.ndarray:
    """Weights, adding up to 1, that make the weighted sum of some vectors shortest.

    The vectors are given by their inner products with each other.
    """
    last = len(products) - 1
    to_last = np.eye(last + 1)[:last] - np.eye(last + 1)[last]
    between = to_last @ products @ to_last.T
    scale = np.sqrt(np.maximum(np.diag(between), np.finfo(float).tiny))
    older = np.linalg.lstsq(between / np.outer(scale, scale), -(to_last @ products[last]) / scale,
                            rcond=1e-13)[0] / scale
    return np.append(older, 1.0 - older.sum())


def opponent_adjusted_strengths(raw_balls: DataFrame, caution: float = 30.0,
                                tolerance: float = 1e-9) -> DataFrame:
    """Factor by which each player raises the runs off a ball: role, player_id, balls, runs, factor.

    A ball is expected to bring the mean runs off the bat, times the batter's factor, times the bowler's.
    The factors are the likeliest ones if runs are Poisson counts and every player had also met `caution`
    balls' worth of average runs against average opponents, so players with few balls stay near 1. Wides
    are left out, and the penalty run of a no-ball isn't the batter's.

    Balls are first summed up per pair of batter and bowler. One role's best factors follow directly from
    the other's; the roles take turns, and each turn starts from the mixture of earlier turns that
    promises the smallest change. The bowlers' factors are stored after each turn, so a lost executor costs
    one turn at most. The driver only sees sums over all bowlers: factors are joined by merging, since
    broadcasting them would send them through the driver in every turn.
    """
    spark = raw_balls.sparkSession
    folder = run_folder(spark, "player_strengths")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    off_bat = F.greatest(F.col("runs") - F.when(is_noball(), 1).otherwise(0), F.lit(0))
    duels = stored(unique_balls(raw_balls.where(~is_wide())).groupBy(
        F.col("batsman1_id").alias("batter"), F.col("bowler1_id").alias("bowler")).agg(
        F.count("*").alias("balls"), F.sum(off_bat).alias("runs")), "duels")
    mean = duels.agg(F.sum("runs") / F.sum("balls")).first()[0] or 0.0

    def best_factors(role: str, other: str, others: DataFrame) -> DataFrame:
        expected = F.sum(mean * F.col("balls") * F.col("factor"))
        return duels.join(others.hint("merge"), other).groupBy(role).agg(
            F.sum("balls").alias("balls"), F.sum("runs").alias("runs"),
            ((F.sum("runs") + caution) / (expected + caution)).alias("factor"))

    bowlers = duels.select("bowler").distinct().withColumn("start", F.lit(0.0))
    turns, before = 0, np.inf
    for turn in count():
        batters = best_factors("batter", "bowler", bowlers.select("bowler", F.exp("start").alias("factor")))
        reached = best_factors("bowler", "batter", batters.select("batter", "factor")).select(
            "bowler", F.log("factor").alias("end"))
        kept = [f"{kind}_{n}" for n in range(turn - turns, turn) for kind in ("end", "change")]
        bowlers = stored(bowlers.join(reached.hint("merge"), "bowler").select(
            "bowler", *kept, F.col("end").alias(f"end_{turn}"),
            (F.col("end") - F.col("start")).alias(f"change_{turn}")), f"turn={turn}")
        changes = [F.col(f"change_{n}") for n in range(turn - turns, turn + 1)]
        largest, *products = bowlers.agg(F.max(F.abs(changes[-1])), *[
            F.sum(one * other) for one in changes for other in changes]).first()
        if largest is None or largest < tolerance:
            break
        # After a turn for the worse, the earlier ones are forgotten.
        used = 1 if largest > before else len(changes)
        weights = mixing_weights(np.reshape(products, (len(changes), -1))[-used:, -used:])
        start = sum(F.col(f"end_{turn - used + 1 + n}") * float(w) for n, w in enumerate(weights))
        bowlers = bowlers.withColumn("start", start)
        turns, before = min(used, HISTORY - 1), largest

    ended = bowlers.select("bowler", F.exp(f"end_{turn}").alias("factor"))
    batters = best_factors("batter", "bowler", ended)
    bowled = duels.groupBy("bowler").agg(F.sum("balls").alias("balls"), F.sum("runs").alias("runs"))
    return batters.select(F.lit("batter").alias("role"), F.col("batter").alias("player_id"), "balls", "runs",
                          "factor").unionAll(bowled.join(ended.hint("merge"), "bowler").select(
                              F.lit("bowler"), "bowler", "balls", "runs", "factor"))


def batter_bowler_strengths(spark: SparkSession, base_dir: str) -> DataFrame:
    return opponent_adjusted_strengths(tables.balls(spark, base_dir))
