"""Player reports from the team sheets (one row per match and player named for it)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators.cleaning import deduplicate
from matchframe.operators.ranking import top_per_group
from matchframe.plans.cards import batting_card
from matchframe.plans.fielding import unique_dismissals
from matchframe.sources import tables
from matchframe.sources.schemas import SCORECARD_KEY
from matchframe.storage import run_folder


def unique_sheets(team_sheets: DataFrame) -> DataFrame:
    """One row per match and player, hash-partitioned by match."""
    return deduplicate(team_sheets, ["match_id", "player_id"], ["match_id"])


def register_players(team_sheets: DataFrame, matches: DataFrame, path: str) -> DataFrame:
    """Store one row per player id at ``path``: latest names, career span, and counts of teams,
    matches, captaincies and awards. Returns the stored register.

    ``name_shared`` tells that another id has exactly the same short name. It needs all players,
    so the totals are stored first (at ``<path>_totals``) and the sheets are read only once.
    """
    seasons = matches.select(F.col("id").alias("match_id"), "season")
    latest = F.struct("season", "match_id", "short_name", "full_name")
    per_team = unique_sheets(team_sheets).join(seasons, "match_id").groupBy("player_id", "team").agg(
        F.max(latest).alias("latest"), F.min("season").alias("first_season"),
        F.count("*").alias("named"), F.count_if("is_playing").alias("played"),
        F.count_if("is_captain").alias("captained"),
        F.count_if("is_player_of_match").alias("awards"))
    totals = per_team.groupBy("player_id").agg(
        F.max("latest").alias("latest"), F.min("first_season").alias("first_season"),
        F.count("*").alias("teams"), F.sum("named").alias("matches_named"),
        F.sum("played").alias("matches_played"), F.sum("captained").alias("matches_captained"),
        F.sum("awards").alias("awards"))
    totals.select("player_id", "latest.short_name", "latest.full_name", "first_season",
                  F.col("latest.season").alias("last_season"), "teams", "matches_named",
                  "matches_played", "matches_captained", "awards").write.parquet(f"{path}_totals")
    spark = team_sheets.sparkSession
    players = spark.read.parquet(f"{path}_totals")
    names = players.groupBy("short_name").agg((F.count("*") > 1).alias("name_shared"))
    players.join(names, "short_name").select(*players.columns, "name_shared").write.parquet(path)
    return spark.read.parquet(path)


def presence_effect(team_sheets: DataFrame, matches: DataFrame) -> DataFrame:
    """A team's win rate with and without each player who played for it, over decided matches.

    Matches without the player count only in seasons in which the team named that player.
    """
    decided = matches.where(F.col("winner").isNotNull()).select(
        F.col("id").alias("match_id"), "season", "winner")
    # One row of every side stands for the side's match, so that the team's own matches can be
    # summed from the same rows as its players'.
    side = Window.partitionBy("match_id", "team").orderBy("player_id")
    rows = (unique_sheets(team_sheets).join(decided, "match_id")
            .withColumn("stands", F.row_number().over(side) == 1)
            .withColumn("won", F.col("winner") == F.col("team")))
    seasons = rows.groupBy("team", "season", "player_id").agg(
        F.count_if("is_playing").alias("matches_with"),
        F.count_if(F.col("is_playing") & F.col("won")).alias("wins_with"),
        F.count_if("stands").alias("matches"),
        F.count_if(F.col("stands") & F.col("won")).alias("wins"))
    squad = Window.partitionBy("team", "season")  # the players of one side in one season
    totals = (seasons.withColumns({"matches": F.sum("matches").over(squad),
                                   "wins": F.sum("wins").over(squad)})
              .groupBy("player_id", "team")
              .agg(*[F.sum(c).alias(c) for c in ("matches_with", "wins_with", "matches", "wins")])
              .where("matches_with > 0"))
    rate_with = F.col("wins_with") / F.col("matches_with")
    rate_without = F.when(F.col("matches_without") > 0,
                          F.col("wins_without") / F.col("matches_without"))
    return (totals.withColumns({"matches_without": F.col("matches") - F.col("matches_with"),
                                "wins_without": F.col("wins") - F.col("wins_with")})
            .select("player_id", "team", "matches_with", "wins_with", "matches_without",
                    "wins_without", rate_with.alias("win_rate_with"),
                    rate_without.alias("win_rate_without"),
                    (rate_with - rate_without).alias("difference")))


def honours_board(matches: DataFrame, raw_balls: DataFrame, scorecards: DataFrame,
                  raw_dismissals: DataFrame, team_sheets: DataFrame) -> DataFrame:
    """Holders of five honours in every league season, ties kept: champion, most runs, wickets,
    catches and player-of-the-match awards. ``holder`` is a team code or a player id as text."""
    def credits(rows: DataFrame, honour: str, holder: str, value: Column) -> DataFrame:
        return rows.select("match_id", F.lit(honour).alias("honour"),
                           F.col(holder).cast("string").alias("holder"),
                           value.cast("long").alias("value"))

    one = F.lit(1)
    finals = matches.where("stage = 'final'").withColumnRenamed("id", "match_id")
    wickets = deduplicate(scorecards.where("wickets > 0"), SCORECARD_KEY, ["match_id"])
    catches = unique_dismissals(raw_dismissals).where("kind = 'caught'")
    awards = unique_sheets(team_sheets.where("is_player_of_match"))
    by_match = (credits(finals, "champion", "winner", one)
                .unionAll(credits(wickets, "most_wickets", "bowler_id", F.col("wickets")))
                .unionAll(credits(catches, "most_catches", "fielder_id", one))
                .unionAll(credits(awards, "most_awards", "player_id", one)))
    info = matches.select(F.col("id").alias("match_id"), "league", "season")
    board = ["league", "season", "honour", "holder"]
    runs = batting_card(raw_balls, matches).where(F.col("league").isNotNull()).select(
        "league", "season", F.lit("most_runs").alias("honour"),
        F.col("batter_id").cast("string").alias("holder"), F.col("runs").cast("long").alias("value"))
    totals = (by_match.join(info, "match_id").select(*board, "value").unionAll(runs)
              .where(F.col("holder").isNotNull()).groupBy(*board).agg(F.sum("value").alias("value")))
    return top_per_group(totals.where("value > 0"), board[:3], "value")


# Jobs over a data set folder.

def player_register(spark: SparkSession, base_dir: str) -> DataFrame:
    return register_players(tables.read_table(spark, base_dir, "team_sheets"),
                            tables.matches(spark, base_dir), run_folder(spark, "player_register"))


def player_presence_effect(spark: SparkSession, base_dir: str) -> DataFrame:
    return presence_effect(tables.read_table(spark, base_dir, "team_sheets"),
                           tables.matches(spark, base_dir))


def season_honours(spark: SparkSession, base_dir: str) -> DataFrame:
    return honours_board(tables.matches(spark, base_dir), tables.balls(spark, base_dir),
                         tables.scorecards(spark, base_dir),
                         tables.read_table(spark, base_dir, "dismissals"),
                         tables.read_table(spark, base_dir, "team_sheets"))
