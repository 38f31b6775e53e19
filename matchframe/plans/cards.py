"""Reports derived from the ball feed: batting card, bowling figures, innings progress,
phases, partnerships, match-ups, extras and the check of match totals against balls.

Balls are de-duplicated with their rows hash-partitioned by match (:func:`unique_balls`),
so the per-match and per-innings aggregates and windows that follow reuse that partitioning
instead of shuffling again. A match holds a few hundred balls at most, whatever the size of
the feed. Reports that need a match's season aggregate the balls first and join the much
smaller result to the match table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.cricket import (balls_to_overs, dismissed_id, is_four, is_legal,
                                          is_noball, is_six, is_wide, phase_of_over)
from matchframe.operators.ranking import rank_desc
from matchframe.plans.deliveries import unique_balls
from matchframe.sources import tables
from matchframe.storage import run_folder


def _count(condition: Column) -> Column:
    return F.count_if(condition)


def batting_card(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """One row per batter innings: peak running runs and balls, fours and sixes as striker,
    with the match's season and league."""
    balls = unique_balls(raw_balls)
    card = balls.groupBy("match_id", "innings_id", F.col("batsman1_id").alias("batter_id")).agg(
        F.min("batting_team").alias("batting_team"),
        F.min("batsman1_name").alias("batter_name"),
        F.max("batsman1_runs").alias("runs"),
        F.max("batsman1_balls").alias("balls"),
        _count(is_four()).alias("fours"),
        _count(is_six()).alias("sixes"))
    info = matches.select(F.col("id").alias("match_id"), "season", "league")
    return card.join(info, "match_id", "left").select(
        "season", "league", "match_id", "innings_id", "batting_team", "batter_id",
        "batter_name", "runs", "balls", "fours", "sixes")


def dismissals(raw_balls: DataFrame) -> DataFrame:
    """(match_id, innings_id, batter_id) of every dismissal in the feed."""
    return (raw_balls.where(F.col("wicket_id").isNotNull())
            .select("match_id", "innings_id", dismissed_id().alias("batter_id"))
            .where(F.col("batter_id").isNotNull()).distinct())


def bowling_figures(raw_balls: DataFrame) -> DataFrame:
    """Figures per bowler innings: legal balls, overs, runs conceded, wickets, dots, extras."""
    balls = unique_balls(raw_balls)
    legal = is_legal()
    agg = balls.groupBy("match_id", "innings_id", F.col("bowler1_id").alias("bowler_id")).agg(
        _count(legal).alias("legal_balls"),
        F.sum("runs").cast("bigint").alias("conceded"),
        F.count("wicket_id").alias("wickets"),
        _count(legal & (F.col("runs") == 0)).alias("dots"),
        _count(is_wide()).alias("wides"),
        _count(is_noball()).alias("noballs"))
    return agg.select("match_id", "innings_id", "bowler_id", "legal_balls",
                      balls_to_overs("legal_balls").alias("overs"), "conceded", "wickets",
                      "dots", "wides", "noballs")


def innings_progression(raw_balls: DataFrame) -> DataFrame:
    """Runs and wickets in each over, with running totals at the end of the over."""
    balls = unique_balls(raw_balls)
    overs = balls.groupBy("match_id", "innings_id", "over").agg(
        F.sum("runs").cast("bigint").alias("over_runs"),
        F.count("wicket_id").alias("over_wickets"))
    upto = (Window.partitionBy("match_id", "innings_id").orderBy("over")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return overs.select("match_id", "innings_id", "over", "over_runs", "over_wickets",
                        F.sum("over_runs").over(upto).cast("bigint").alias("cumulative_runs"),
                        F.sum("over_wickets").over(upto).cast("bigint")
                        .alias("cumulative_wickets"))


def _with_season(per_match: DataFrame, matches: DataFrame) -> DataFrame:
    """Attach each match's season to rows already aggregated per match."""
    info = matches.select(F.col("id").alias("match_id"), "season")
    return per_match.join(info, "match_id", "left")


def phase_rates(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per season, batting team and phase."""
    balls = unique_balls(raw_balls).withColumn("phase", phase_of_over())
    per_match = (balls.where(F.col("phase").isNotNull())
                 .groupBy("match_id", "batting_team", "phase")
                 .agg(F.sum("runs").alias("runs"), _count(is_legal()).alias("legal_balls"),
                      F.count("wicket_id").alias("wickets")))
    agg = _with_season(per_match, matches).groupBy("season", "batting_team", "phase").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("legal_balls").cast("bigint").alias("legal_balls"),
        F.sum("wickets").cast("bigint").alias("wickets"))
    return agg.withColumn("run_rate", F.when(F.col("legal_balls") != 0,
                                             F.lit(6.0) * F.col("runs") / F.col("legal_balls")))


def partnerships(raw_balls: DataFrame) -> DataFrame:
    """Runs and legal balls of each partnership, numbered by the wicket that ended it."""
    balls = unique_balls(raw_balls)
    fell = F.col("wicket_id").isNotNull()
    earlier = (Window.partitionBy("match_id", "innings_id").orderBy("comment_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    numbered = balls.withColumn(
        "partnership",
        (F.lit(1) + F.coalesce(F.sum(fell.cast("int")).over(earlier), F.lit(0))).cast("int"))
    return numbered.groupBy("match_id", "innings_id", "partnership").agg(
        F.sum("runs").cast("bigint").alias("runs"),
        _count(is_legal()).alias("legal_balls"),
        F.max_by(fell, F.col("comment_id")).alias("ended_by_wicket"))


def matchups(raw_balls: DataFrame) -> DataFrame:
    """Balls, runs off the bat and dismissals of every striker against every bowler."""
    balls = unique_balls(raw_balls.where(~is_wide()))
    out = dismissed_id() == F.col("batsman1_id")
    agg = balls.groupBy(F.col("batsman1_id").alias("batter_id"),
                        F.col("bowler1_id").alias("bowler_id")).agg(
        F.count(F.lit(1)).alias("balls"),
        (F.sum("runs") - _count(is_noball())).cast("bigint").alias("bat_runs"),
        _count(F.coalesce(out, F.lit(False))).alias("dismissals"))
    return agg.withColumn("strike_rate", F.lit(100.0) * F.col("bat_runs") / F.col("balls"))


def extras(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Wides, no-balls and balls bowled per season and bowling team."""
    balls = unique_balls(raw_balls)
    bowling = (F.when(F.col("batting_team") == F.col("home_team"), F.col("away_team"))
               .when(F.col("batting_team") == F.col("away_team"), F.col("home_team")))
    per_match = balls.groupBy("match_id", bowling.alias("bowling_team")).agg(
        _count(is_wide()).alias("wides"), _count(is_noball()).alias("noballs"),
        F.count(F.lit(1)).alias("balls"))
    return _with_season(per_match, matches).groupBy("season", "bowling_team").agg(
        F.sum("wides").cast("bigint").alias("wides"),
        F.sum("noballs").cast("bigint").alias("noballs"),
        F.sum("balls").cast("bigint").alias("balls"))


def reconciliation(raw_balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Each side's runs and wickets in the match table next to the totals of its balls."""
    balls = unique_balls(raw_balls)
    totals = balls.groupBy("match_id", F.col("batting_team").alias("team")).agg(
        F.sum("runs").cast("bigint").alias("ball_runs"),
        F.count("wicket_id").alias("ball_wickets"))
    sides = matches.select(F.col("id").alias("match_id"), F.inline(F.array(*[
        F.struct(F.col(f"{s}_team").alias("team"), F.col(f"{s}_runs").alias("summary_runs"),
                 F.col(f"{s}_wickets").alias("summary_wickets")) for s in ("home", "away")])))
    sides = sides.where(F.col("team").isNotNull() & F.col("summary_runs").isNotNull())
    joined = sides.join(totals, ["match_id", "team"], "left").withColumns({
        "ball_runs": F.coalesce(F.col("ball_runs"), F.lit(0).cast("bigint")),
        "ball_wickets": F.coalesce(F.col("ball_wickets"), F.lit(0).cast("bigint"))})
    agrees = F.coalesce((F.col("summary_runs") == F.col("ball_runs"))
                        & (F.col("summary_wickets") == F.col("ball_wickets")), F.lit(False))
    return joined.select("match_id", "team", "summary_runs", "ball_runs", "summary_wickets",
                         "ball_wickets", agrees.alias("agrees"))


def patterns_before_wickets(raw_balls: DataFrame, longest: int = 4) -> DataFrame:
    """How often a wicket follows each sequence of up to `longest` balls of the same innings.

    `lift` compares a pattern's wicket rate with that of all balls.
    """
    symbol = (F.when(F.col("wicket_id").isNotNull(), "W").when(is_wide(), "wd").when(is_noball(), "nb")
              .otherwise(F.col("runs").cast("string")))
    balls = unique_balls(raw_balls).select("match_id", "innings_id", "comment_id", symbol.alias("symbol"))
    innings = Window.partitionBy("match_id", "innings_id").orderBy("comment_id")
    before = F.collect_list("symbol").over(innings.rowsBetween(-longest, -1))
    lengths = F.filter(F.sequence(F.lit(0), F.lit(longest)), lambda n: n <= F.size("before"))
    counts = (balls.withColumn("before", before)
              .select((F.col("symbol") == "W").alias("out"), "before", F.explode(lengths).alias("length"))
              .groupBy(F.array_join(F.slice("before", F.size("before") - F.col("length") + 1, F.col("length")),
                                    "-").alias("pattern"), "length")
              .agg(F.count("*").alias("balls"), F.count_if("out").alias("wickets"))
              .withColumn("wicket_rate", F.col("wickets") / F.col("balls")))
    # The empty pattern comes before every ball, so its rate is that of the whole feed.
    usual = F.max(F.when(F.col("length") == 0, F.col("wicket_rate"))).over(Window.partitionBy())
    return (counts.withColumn("usual", usual).where(F.col("length") > 0)
            .select("pattern", "length", "balls", "wickets", "wicket_rate",
                    F.when(F.col("usual") > 0, F.col("wicket_rate") / F.col("usual")).alias("lift")))


DEATH_OVERS = (16, 20)
MIN_DEATH_BALLS = 30


def death_overs_bowling(raw_balls: DataFrame, matches: DataFrame,
                        min_balls: int = MIN_DEATH_BALLS) -> DataFrame:
    """Bowlers' legal balls, runs conceded, wickets and economy in overs 16-20 per season,
    ranked by economy (lowest first) among bowlers with at least ``min_balls`` legal balls."""
    first, last = DEATH_OVERS
    balls = unique_balls(raw_balls.where(F.col("over").between(first, last)))
    per_match = balls.groupBy("match_id", F.col("bowler1_id").alias("bowler_id")).agg(
        _count(is_legal()).alias("legal_balls"), F.sum("runs").alias("conceded"),
        F.count("wicket_id").alias("wickets"))
    totals = _with_season(per_match, matches).where(F.col("season").isNotNull()).groupBy(
        "season", "bowler_id").agg(
        F.sum("legal_balls").cast("bigint").alias("legal_balls"),
        F.sum("conceded").cast("bigint").alias("conceded"),
        F.sum("wickets").cast("bigint").alias("wickets"))
    qualified = totals.where(F.col("legal_balls") >= min_balls).withColumn(
        "economy", F.lit(6.0) * F.col("conceded") / F.col("legal_balls"))
    ranked = rank_desc(qualified, ["season"], "economy", ascending=True)
    return ranked.select("season", "bowler_id", "legal_balls", "conceded", "wickets", "economy",
                         "rank")


# Jobs over a data set folder.

def batting_card_table(spark: SparkSession, base_dir: str) -> DataFrame:
    card = batting_card(tables.balls(spark, base_dir), tables.matches(spark, base_dir))
    path = run_folder(spark, "batting_card")
    card.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def bowling_figures_from_balls(spark: SparkSession, base_dir: str) -> DataFrame:
    return bowling_figures(tables.balls(spark, base_dir))


def innings_progression_by_over(spark: SparkSession, base_dir: str) -> DataFrame:
    return innings_progression(tables.balls(spark, base_dir))


def phase_run_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return phase_rates(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def partnership_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return partnerships(tables.balls(spark, base_dir))


def batter_vs_bowler_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    return matchups(tables.balls(spark, base_dir))


def extras_by_team_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return extras(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def scorecard_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    return reconciliation(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def death_overs_specialists(spark: SparkSession, base_dir: str) -> DataFrame:
    return death_overs_bowling(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def wicket_ball_patterns(spark: SparkSession, base_dir: str) -> DataFrame:
    return patterns_before_wickets(tables.balls(spark, base_dir))
