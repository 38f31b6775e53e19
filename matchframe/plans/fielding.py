"""Dismissal and fielding reports from the dismissals feed (one row per wicket)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.cricket import dismissed_id
from matchframe.operators.ranking import rank_desc
from matchframe.sources import tables
from matchframe.sources.schemas import BALL_KEY


def unique_dismissals(raw: DataFrame) -> DataFrame:
    """One row per wicket with its kind in lower case, blank kinds as NULL."""
    kind = F.lower(F.trim("kind"))
    return raw.select(*BALL_KEY, F.when(kind != "", kind).alias("kind"),
                      "fielder_id").dropDuplicates(BALL_KEY)


def dismissal_modes(raw_balls: DataFrame, raw_dismissals: DataFrame) -> DataFrame:
    """Dismissals of every batter by kind, with each kind's share of the batter's dismissals."""
    wickets = (raw_balls.where(F.col("wicket_id").isNotNull())
               .select(*BALL_KEY, dismissed_id().alias("batter_id")).dropDuplicates(BALL_KEY))
    kinds = unique_dismissals(raw_dismissals).drop("fielder_id")
    modes = (wickets.join(kinds, BALL_KEY, "left")
             .groupBy("batter_id", F.coalesce("kind", F.lit("unknown")).alias("kind"))
             .agg(F.count("*").alias("dismissals")))
    every = modes.groupBy("batter_id").agg(F.sum("dismissals").alias("every"))
    return modes.join(every, "batter_id").select(
        "batter_id", "kind", "dismissals", (F.col("dismissals") / F.col("every")).alias("share"))


def fielder_seasons(raw_dismissals: DataFrame, matches: DataFrame,
                    team_sheets: DataFrame) -> DataFrame:
    """Catches, stumpings and run-outs per fielder and season, ranked by their total."""
    seasons = matches.select(F.col("id").alias("match_id"), "season")
    count = lambda kind: F.count_if(F.col("kind") == kind)
    totals = (unique_dismissals(raw_dismissals)
              .where(F.col("fielder_id").isNotNull()
                     & F.col("kind").isin("caught", "stumped", "run out"))
              .join(seasons, "match_id").groupBy("season", "fielder_id")
              .agg(count("caught").alias("catches"), count("stumped").alias("stumpings"),
                   count("run out").alias("run_outs"), F.count("*").alias("total")))
    played = (team_sheets.where("is_playing")
              .select("match_id", F.col("player_id").alias("fielder_id")).distinct()
              .join(seasons, "match_id").groupBy("season", "fielder_id")
              .agg(F.count("*").alias("matches")))
    joined = totals.join(played, ["season", "fielder_id"], "left").withColumn(
        "matches", F.coalesce("matches", F.lit(0).cast("long")))
    per_match = F.when(F.col("matches") > 0, F.col("total") / F.col("matches"))
    return rank_desc(joined.withColumn("total_per_match", per_match), ["season"], "total").select(
        "season", "fielder_id", "catches", "stumpings", "run_outs", "total", "matches",
        "total_per_match", "rank")


def batter_dismissal_modes(spark: SparkSession, base_dir: str) -> DataFrame:
    return dismissal_modes(tables.balls(spark, base_dir),
                           tables.read_table(spark, base_dir, "dismissals"))


def fielding_leaders(spark: SparkSession, base_dir: str) -> DataFrame:
    return fielder_seasons(tables.read_table(spark, base_dir, "dismissals"),
                           tables.matches(spark, base_dir),
                           tables.read_table(spark, base_dir, "team_sheets"))
