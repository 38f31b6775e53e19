"""What usually happens from a given state of play: runs per over, and chances in a chase."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.cricket import is_noball, is_wide
from matchframe.plans.deliveries import unique_balls
from matchframe.sources import tables

LAST_OVER = 20
ALL_OUT = 10
NEEDED_BAND = 10


def runs_against_expectation(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Each batter's runs off the bat in a league season beside the runs that the league's
    batters averaged off balls of the same overs.

    Wides are left out, and the penalty run of a no-ball isn't the batter's.
    """
    off_bat = F.col("runs") - F.when(is_noball(), 1).otherwise(0)
    innings = unique_balls(raw_balls.where(~is_wide())).groupBy(
        "match_id", "over", F.col("batsman1_id").alias("batter_id")).agg(
        F.count("*").alias("balls"), F.sum(off_bat).alias("bat_runs"))
    leagues = matches.select(F.col("id").alias("match_id"), "league", "season")
    overs = (innings.join(leagues, "match_id").groupBy("league", "season", "over", "batter_id")
             .agg(F.sum("balls").alias("balls"), F.sum("bat_runs").alias("bat_runs")))
    # One row per batter of a league season, a few hundred at most.
    everyone = Window.partitionBy("league", "season", "over")
    mean = F.sum("bat_runs").over(everyone) / F.sum("balls").over(everyone)
    totals = (overs.withColumn("expected", F.col("balls") * mean)
              .groupBy("league", "season", "batter_id")
              .agg(F.sum("balls").alias("balls"), F.sum("bat_runs").alias("bat_runs"),
                   F.sum("expected").alias("expected_runs")))
    return totals.withColumn("run_ratio", F.when(
        F.col("expected_runs") != 0, F.col("bat_runs") / F.col("expected_runs")))


def _chase_overs(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Every over of every decided chase: who bowled it, the state at its end, and who won.

    Overs after which a chase is over have no state; its columns are NULL there.
    """
    overs = unique_balls(raw_balls).groupBy("match_id", "innings_id", "over").agg(
        F.sum("runs").alias("runs"), F.count("wicket_id").alias("wickets"),
        F.min("batting_team").alias("batting_team"),
        F.min_by("bowler1_id", "comment_id").alias("bowler_id"))
    match = Window.partitionBy("match_id")
    so_far = (Window.partitionBy("match_id", "innings_id").orderBy("over")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    first_innings = F.sum(F.when(F.col("innings_id") == 1, F.col("runs"))).over(match)
    states = overs.select(
        "match_id", "innings_id", "over", "batting_team", "bowler_id",
        (first_innings + 1 - F.sum("runs").over(so_far)).alias("needed"),
        F.sum("wickets").over(so_far).alias("wickets_lost"))
    live = (F.col("needed") > 0) & (F.col("wickets_lost") < ALL_OUT) & (F.col("over") < LAST_OVER)
    band = F.floor(F.col("needed") / NEEDED_BAND) * NEEDED_BAND
    decided = matches.where(F.col("winner").isNotNull()).select(F.col("id").alias("match_id"),
                                                                "winner")
    return (states.where((F.col("innings_id") == 2) & F.col("needed").isNotNull())
            .join(decided, "match_id")
            .select("match_id", "over", "bowler_id", F.when(live, F.col("wickets_lost")).alias("wickets_lost"),
                    F.when(live, band).alias("needed_band"),
                    F.coalesce(F.col("winner") == F.col("batting_team"), F.lit(False)).alias("won")))


def _state_chances(overs: DataFrame) -> DataFrame:
    return (overs.where(F.col("needed_band").isNotNull()).groupBy("over", "wickets_lost", "needed_band")
            .agg(F.count("*").alias("chases"), F.count_if("won").alias("won"))
            .withColumn("win_share", F.col("won") / F.col("chases")))


def chase_chances(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Share of chases won from each state at the end of an over: over, wickets lost and a band
    of runs still needed. Chases that are already over have no state."""
    return _state_chances(_chase_overs(raw_balls, matches))


def chase_impact(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """How far each bowler's overs lowered the batting side's chance of winning the chase.

    The chance after an over is the share of chases won from its state, or the result once the chase is
    over; before the first over it is the share of all chases won.
    """
    overs = _chase_overs(raw_balls, matches)
    after = overs.join(_state_chances(overs).drop("chases", "won"), ["over", "wickets_lost", "needed_band"],
                       "left").withColumn("after", F.coalesce("win_share", F.col("won").cast("double")))
    usual = overs.groupBy("match_id").agg(F.max("won").alias("won")).agg(
        F.avg(F.col("won").cast("double"))).scalar()
    chase = Window.partitionBy("match_id").orderBy("over")
    credited = after.withColumn("usual", usual).withColumn(
        "saved", F.coalesce(F.lag("after").over(chase), "usual") - F.col("after"))
    return (credited.groupBy("bowler_id")
            .agg(F.count("*").alias("overs"), F.sum("saved").alias("chance_saved"))
            .withColumn("saved_per_over", F.col("chance_saved") / F.col("overs")))


def batter_runs_expected(spark: SparkSession, base_dir: str) -> DataFrame:
    return runs_against_expectation(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def chase_win_chances(spark: SparkSession, base_dir: str) -> DataFrame:
    return chase_chances(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def bowler_chase_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return chase_impact(tables.balls(spark, base_dir), tables.matches(spark, base_dir))
