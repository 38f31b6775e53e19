"""Batter reports built on the batting card: season leaders, boundaries, careers, awards and
the link between a batter's runs and the side's result.

Per-batter aggregates combine map-side, so a batter who appears in a large share of all
innings (an opener who plays nearly every match) costs one partial row per partition, not a
hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.ranking import rank_desc, top_per_group
from matchframe.plans.cards import batting_card, dismissals
from matchframe.plans.teams import team_rows
from matchframe.sources import tables

MIN_BALLS = 10


def _season_totals(card: DataFrame) -> DataFrame:
    return (card.where(F.col("season").isNotNull()).groupBy("season", "batter_id")
            .agg(F.min("batter_name").alias("batter_name"),
                 F.sum("runs").cast("bigint").alias("runs"),
                 F.sum("balls").cast("bigint").alias("balls")))


def top_run_scorers(card: DataFrame) -> DataFrame:
    """Each season's highest run scorers, ties kept."""
    leaders = top_per_group(_season_totals(card), ["season"], "runs")
    return leaders.select("season", "batter_id", "batter_name", "runs")


def best_strike_rates(card: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Each season's best strike rates among batters with at least ``min_balls`` balls."""
    totals = _season_totals(card).where(F.col("balls") >= min_balls).withColumn(
        "strike_rate", F.lit(100.0) * F.col("runs") / F.col("balls"))
    leaders = top_per_group(totals, ["season"], "strike_rate")
    return leaders.select("season", "batter_id", "batter_name", "runs", "balls", "strike_rate")


def boundary_leaders(card: DataFrame) -> DataFrame:
    """Fours, sixes and boundaries per batter, in total and per match, ranked by season and
    over all seasons."""
    measures = [F.min("batter_name").alias("batter_name"),
                F.sum("fours").cast("bigint").alias("fours"),
                F.sum("sixes").cast("bigint").alias("sixes"),
                F.count_distinct("match_id").alias("matches")]
    by_season = (card.where(F.col("season").isNotNull()).groupBy("season", "batter_id")
                 .agg(*measures).withColumn("scope", F.lit("season")))
    overall = (card.groupBy("batter_id").agg(*measures)
               .withColumn("scope", F.lit("all"))
               .withColumn("season", F.lit(None).cast("int")))
    both = by_season.unionByName(overall).withColumn(
        "boundaries", F.col("fours") + F.col("sixes"))
    both = both.withColumn("boundaries_per_match", F.col("boundaries") / F.col("matches"))
    ranked = rank_desc(both, ["scope", "season"], "boundaries")
    return ranked.select("scope", "season", "batter_id", "batter_name", "fours", "sixes",
                         "boundaries", "matches", "boundaries_per_match", "rank")


def pearson(n: Column, sx: Column, sy: Column, sxx: Column, syy: Column, sxy: Column) -> Column:
    """Pearson correlation from exact integer sums (decimal arithmetic, so a constant side is
    detected exactly); NULL with fewer than two rows or a constant side."""
    d = "decimal(38,0)"
    n, sx, sy, sxx, syy, sxy = (c.cast(d) for c in (n, sx, sy, sxx, syy, sxy))
    cov = n * sxy - sx * sy
    vx = n * sxx - sx * sx
    vy = n * syy - sy * sy
    return F.when((n >= 2) & (vx > 0) & (vy > 0),
                  cov.cast("double") / F.sqrt(vx.cast("double") * vy.cast("double")))


def team_success_correlation(card: DataFrame, rows: DataFrame) -> DataFrame:
    """Per batter: innings with a result, mean runs, share won and the Pearson correlation of
    innings runs with the batting side winning."""
    results = rows.where(F.col("won").isNotNull()).select(
        "match_id", F.col("team").alias("batting_team"), F.col("won").cast("int").alias("w"))
    joined = card.join(results, ["match_id", "batting_team"])
    x, y = F.col("runs").cast("long"), F.col("w").cast("long")
    agg = joined.groupBy("batter_id").agg(
        F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("mean_runs"),
        F.avg(y.cast("double")).alias("win_share"),
        F.count("runs").alias("__n"), F.sum(x).alias("__sx"),
        F.sum(F.when(x.isNotNull(), y)).alias("__sy"), F.sum(x * x).alias("__sxx"),
        F.sum(F.when(x.isNotNull(), y * y)).alias("__syy"), F.sum(x * y).alias("__sxy"))
    return agg.select("batter_id", "innings", "mean_runs", "win_share",
                      pearson(*[F.col(c) for c in ("__n", "__sx", "__sy", "__sxx", "__syy",
                                                   "__sxy")]).alias("r"))


def award_impact(matches: DataFrame, card: DataFrame) -> DataFrame:
    """Player-of-the-match awards per player, with runs and the side's win rate in the award
    matches where the player batted."""
    awards = matches.where(F.col("pom").isNotNull()).select(
        F.col("id").alias("match_id"), F.col("pom").alias("player_of_match"), "winner")
    batted = card.select("match_id", F.col("batter_name").alias("player_of_match"), "runs",
                         "batting_team")
    per_match = awards.join(batted, ["match_id", "player_of_match"]).groupBy(
        "match_id", "player_of_match", "winner").agg(
        F.sum("runs").alias("runs"),
        F.max(F.coalesce(F.col("batting_team") == F.col("winner"), F.lit(False)))
        .alias("side_won"))
    impact = per_match.groupBy("player_of_match").agg(
        F.count(F.lit(1)).alias("batted"), F.avg("runs").alias("mean_runs"),
        F.avg(F.when(F.col("winner").isNotNull(), F.col("side_won").cast("double")))
        .alias("team_win_rate"))
    counts = awards.groupBy("player_of_match").agg(F.count(F.lit(1)).alias("awards"))
    out = counts.join(impact, "player_of_match", "left")
    return out.select("player_of_match", "awards",
                      F.coalesce(F.col("batted"), F.lit(0)).cast("bigint").alias("batted"),
                      "mean_runs", "team_win_rate")


def career_batting(card: DataFrame, outs: DataFrame) -> DataFrame:
    """Career batting record per batter from the batting card and the dismissals."""
    flagged = card.join(outs.withColumn("__out", F.lit(1)),
                        ["match_id", "innings_id", "batter_id"], "left")
    agg = flagged.groupBy("batter_id").agg(
        F.count(F.lit(1)).alias("innings"),
        F.count("__out").alias("__dismissals"),
        F.sum("runs").cast("bigint").alias("runs"),
        F.sum("balls").cast("bigint").alias("balls"),
        F.max("runs").alias("highest"),
        F.count_if(F.col("runs").between(50, 99)).alias("fifties"),
        F.count_if(F.col("runs") >= 100).alias("hundreds"),
        F.sum("fours").cast("bigint").alias("fours"),
        F.sum("sixes").cast("bigint").alias("sixes"))
    return agg.select(
        "batter_id", "innings", (F.col("innings") - F.col("__dismissals")).alias("not_outs"),
        "runs", "balls", F.col("highest").cast("int").alias("highest"),
        F.when(F.col("__dismissals") > 0, F.col("runs") / F.col("__dismissals")).alias("average"),
        F.when(F.col("balls") != 0, F.lit(100.0) * F.col("runs") / F.col("balls"))
        .alias("strike_rate"),
        "fifties", "hundreds", "fours", "sixes")


# Jobs over a data set folder.

def _card(spark: SparkSession, base_dir: str) -> DataFrame:
    return batting_card(tables.balls(spark, base_dir), tables.matches(spark, base_dir))


def top_run_scorer_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_run_scorers(_card(spark, base_dir))


def best_strike_rate_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return best_strike_rates(_card(spark, base_dir))


def boundary_leaders_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return boundary_leaders(_card(spark, base_dir))


def player_team_success_correlation(spark: SparkSession, base_dir: str) -> DataFrame:
    return team_success_correlation(_card(spark, base_dir),
                                    team_rows(tables.matches(spark, base_dir)))


def player_of_match_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return award_impact(tables.matches(spark, base_dir), _card(spark, base_dir))


def player_career_batting(spark: SparkSession, base_dir: str) -> DataFrame:
    balls = tables.balls(spark, base_dir)
    return career_batting(batting_card(balls, tables.matches(spark, base_dir)),
                          dismissals(balls))
