"""Joined base tables: every ball in its match, every player in every match, and the feeds' integrity.

Balls, dismissals, sheets and scorecards are all partitioned by match once; the windows, sums and joins
on a match that follow reuse that. A match has a few hundred balls, so no partition is hot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.cricket import dismissed_id, is_legal
from matchframe.operators.cleaning import cluster_rows, deduplicate
from matchframe.plans.cards import batting_card, bowling_figures
from matchframe.plans.deliveries import unique_balls
from matchframe.plans.fielding import unique_dismissals
from matchframe.plans.squads import unique_sheets
from matchframe.sources import tables
from matchframe.sources.schemas import BALL_KEY, SCORECARD_KEY
from matchframe.storage import run_folder


def ball_facts(raw_balls: DataFrame, matches: DataFrame, raw_dismissals: DataFrame) -> DataFrame:
    """One row per ball with its match, the score before it, the target and how a wicket fell.

    Balls of unknown matches stay, without league, season, stage and winner.
    """
    earlier = (Window.partitionBy("match_id", "innings_id").orderBy("comment_id")
               .rowsBetween(Window.unboundedPreceding, -1))
    match = Window.partitionBy("match_id")
    home, away, batting = (F.col(c) for c in ("home_team", "away_team", "batting_team"))

    def before(value: Column, name: str) -> Column:
        return F.coalesce(F.sum(value).over(earlier), F.lit(0)).cast("long").alias(name)

    first_innings = F.sum(F.when(F.col("innings_id") == 1, F.col("runs"))).over(match)
    balls = unique_balls(raw_balls).select(
        *BALL_KEY, "over", "batting_team",
        F.when(batting == home, away).when(batting == away, home).alias("bowling_team"),
        F.col("batsman1_id").alias("batter_id"), F.col("bowler1_id").alias("bowler_id"), "runs",
        is_legal().alias("legal"), F.col("wicket_id").isNotNull().alias("wicket"),
        before(F.col("runs"), "runs_before"), before(F.col("wicket_id").isNotNull().cast("int"), "wickets_before"),
        before(is_legal().cast("int"), "legal_before"),
        F.when(F.col("innings_id") == 2, first_innings + 1).cast("long").alias("target"))
    # Each match's few dismissals travel together, so that the balls stay partitioned by match. A join on the
    # whole key would shuffle them into few large tasks.
    ball = F.struct("innings_id", "comment_id")
    fell = unique_dismissals(raw_dismissals).dropna(subset=BALL_KEY).groupBy("match_id").agg(
        F.map_from_entries(F.collect_list(F.struct(ball, F.struct("kind", "fielder_id")))).alias("fell"))
    how = F.when(F.col("wicket"), F.col("fell")[ball])
    info = matches.select(F.col("id").alias("match_id"), "league", "season", "stage", "winner")
    return (balls.join(fell, "match_id", "left").join(info, "match_id", "left")
            .select(*BALL_KEY, "league", "season", "stage", "winner", "over", "batting_team",
                    "bowling_team", "batter_id", "bowler_id", "runs", "legal", "wicket", how["kind"].alias("kind"),
                    how["fielder_id"].alias("fielder_id"), "runs_before", "wickets_before", "legal_before", "target"))


def player_matches(team_sheets: DataFrame, matches: DataFrame, raw_balls: DataFrame,
                   raw_dismissals: DataFrame) -> DataFrame:
    """Batting, bowling and fielding of every player named for a match, playing or not.

    Players are known by id. The figures of each kind come as rows of one table, so a single sum per
    match and player puts them side by side.
    """
    measures = ["runs", "balls", "legal_balls", "conceded", "wickets", "dismissed", "catches",
                "stumpings", "run_outs"]

    def figures(rows: DataFrame, player: str, **own: Column) -> DataFrame:
        return rows.select("match_id", F.col(player).alias("player_id"), *[
            own.get(name, F.lit(None)).cast("long").alias(name) for name in measures])

    def of_kind(kind: str) -> Column:
        return (F.col("kind") == kind).cast("int")

    one = F.lit(1)
    parts = [
        figures(batting_card(raw_balls, matches), "batter_id", runs=F.col("runs"), balls=F.col("balls")),
        figures(bowling_figures(raw_balls), "bowler_id", legal_balls=F.col("legal_balls"),
                conceded=F.col("conceded"), wickets=F.col("wickets")),
        figures(raw_balls.where(F.col("wicket_id").isNotNull()).withColumn("out_id", dismissed_id()),
                "out_id", dismissed=one),
        figures(unique_dismissals(raw_dismissals), "fielder_id", catches=of_kind("caught"),
                stumpings=of_kind("stumped"), run_outs=of_kind("run out")),
    ]
    totals = (reduce(DataFrame.unionAll, parts).where(F.col("player_id").isNotNull())
              .groupBy("match_id", "player_id").agg(*[F.sum(name).alias(name) for name in measures]))
    info = matches.select(F.col("id").alias("match_id"), "season", "winner")
    none = F.lit(0).cast("long")
    return (unique_sheets(team_sheets).join(totals, ["match_id", "player_id"], "left")
            .join(info, "match_id", "left")
            .select("match_id", "player_id", "season", "team", "is_playing", "is_captain",
                    "is_player_of_match", (F.col("winner") == F.col("team")).alias("team_won"), "runs",
                    "balls", F.col("dismissed").isNotNull().alias("dismissed"), "legal_balls", "conceded",
                    "wickets", *[F.coalesce(name, none).alias(name) for name in measures[-3:]]))


SHEET_KEY = ["match_id", "player_id"]


def check_feeds(matches: DataFrame, raw_balls: DataFrame, scorecards: DataFrame,
                raw_dismissals: DataFrame, team_sheets: DataFrame, path: str) -> DataFrame:
    """Check that the five feeds fit together; returns rows checked and failed per table and rule.

    The keys of failing rows are stored at ``path`` with their table and rule, and the counts are taken
    from there. A key column that a table lacks is NULL. Repeated rows are one key with their number of
    surplus rows in `surplus`; all other rules look at each key once.
    """
    key_columns = [*BALL_KEY, "bowler_id", "player_id"]
    known = matches.select(F.col("id").alias("match_id"), F.lit(True).alias("known")).distinct()
    feeds = {"ball_by_ball": (raw_balls, BALL_KEY), "bowling_scorecard": (scorecards, SCORECARD_KEY),
             "dismissals": (raw_dismissals, BALL_KEY), "team_sheets": (team_sheets, SHEET_KEY)}

    def outcome(rows: DataFrame, table: str, rule: str, failed: Column, checked: Column = F.lit(1)) -> DataFrame:
        """Every checked row with how much of it was checked and failed."""
        return rows.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), *[
            F.col(c).cast("long").alias(c) if c in rows.columns else F.lit(None).cast("long").alias(c)
            for c in key_columns], checked.cast("long").alias("checked"),
            F.coalesce(failed.cast("long"), F.lit(0)).alias("surplus"))

    parts = []
    for table, (rows, key) in feeds.items():
        counted = cluster_rows(rows, ["match_id"]).groupBy(*key).agg(F.count("*").alias("n")).join(
            known, "match_id", "left")
        parts += [outcome(counted, table, "repeated_row", F.col("n") - 1, F.col("n")),
                  outcome(counted, table, "unknown_match", F.col("known").isNull())]

    balls = unique_balls(raw_balls)
    playing = (team_sheets.where("is_playing").select("match_id", "player_id").distinct()
               .groupBy("match_id").agg(F.collect_set("player_id").alias("playing")))
    named = [F.coalesce(F.array_contains("playing", F.col(c)), F.lit(False)) for c in ("batsman1_id", "bowler1_id")]
    parts.append(outcome(balls.join(playing, "match_id", "left"), "ball_by_ball", "player_not_playing",
                         ~(named[0] & named[1])))
    wickets = balls.where(F.col("wicket_id").isNotNull()).select(*BALL_KEY, F.lit(True).alias("fell"))
    records = unique_dismissals(raw_dismissals).select(*BALL_KEY, F.lit(True).alias("recorded"))
    both = wickets.join(records, BALL_KEY, "full")
    parts.append(outcome(both.where("fell"), "ball_by_ball", "wicket_without_record",
                         F.col("recorded").isNull()))
    parts.append(outcome(both.where("recorded"), "dismissals", "record_without_wicket",
                         F.col("fell").isNull()))
    figures = bowling_figures(raw_balls).select(*SCORECARD_KEY, F.col("conceded").alias("by_ball"),
                                                F.col("wickets").alias("wickets_by_ball"))
    cards = deduplicate(scorecards, SCORECARD_KEY, ["match_id"]).join(figures, SCORECARD_KEY, "left")
    agree = (F.col("conceded") == F.col("by_ball")) & (
        F.col("wickets").isNull() | (F.col("wickets") == F.col("wickets_by_ball")))
    parts.append(outcome(cards, "bowling_scorecard", "figures_differ", ~F.coalesce(agree, F.lit(False))))

    checks = [(table, rule) for table in feeds for rule in ("repeated_row", "unknown_match")] + [
        ("ball_by_ball", "player_not_playing"), ("ball_by_ball", "wicket_without_record"),
        ("dismissals", "record_without_wicket"), ("bowling_scorecard", "figures_differ")]
    spark = matches.sparkSession
    outcomes = reduce(DataFrame.unionAll, parts)
    outcomes.where("surplus > 0").drop("checked").write.parquet(path)
    failed = spark.read.parquet(path).groupBy("table_name", "rule").agg(F.sum("surplus").alias("failed"))
    checked = outcomes.groupBy("table_name", "rule").agg(F.sum("checked").alias("checked"))
    rules = spark.createDataFrame(checks, "table_name string, rule string")
    return (rules.join(checked, ["table_name", "rule"], "left").join(failed, ["table_name", "rule"], "left")
            .na.fill(0, ["checked", "failed"]).select("table_name", "rule", "checked", "failed"))


# Jobs over a data set folder.

def ball_fact_table(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_folder(spark, "ball_facts")
    ball_facts(tables.balls(spark, base_dir), tables.matches(spark, base_dir),
               tables.read_table(spark, base_dir, "dismissals")).write.parquet(path)
    return spark.read.parquet(path)


def player_match_records(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_folder(spark, "player_matches")
    player_matches(tables.read_table(spark, base_dir, "team_sheets"), tables.matches(spark, base_dir),
                   tables.balls(spark, base_dir),
                   tables.read_table(spark, base_dir, "dismissals")).write.parquet(path)
    return spark.read.parquet(path)


def feed_integrity_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return check_feeds(tables.matches(spark, base_dir), tables.balls(spark, base_dir),
                       tables.scorecards(spark, base_dir), tables.read_table(spark, base_dir, "dismissals"),
                       tables.read_table(spark, base_dir, "team_sheets"), run_folder(spark, "feed_integrity"))
