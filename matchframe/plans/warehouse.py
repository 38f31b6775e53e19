"""The stored tables that reports read, built together from the raw feeds.

A refresh writes all tables into a folder of its own and lists them as its last step. Readers take the
tables of the latest refresh that got that far, so they never see half of one, and a refresh that stops
or is repeated leaves no doubled rows. Older refreshes stay until someone deletes them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.plans.bowling import wickets_per_match
from matchframe.plans.cards import batting_card, bowling_figures
from matchframe.plans.deliveries import quarantine_balls
from matchframe.plans.facts import ball_facts, player_matches
from matchframe.plans.matches import clean_matches, match_features, quarantine_matches
from matchframe.plans.squads import register_players
from matchframe.plans.teams import standings, team_rows
from matchframe.sources import tables
from matchframe.storage import run_folder, store_root

#: The column that names a table's matches; the other tables have none.
MATCH_COLUMNS = {"matches": "id", "match_features": "id", "match_quarantine": "match_id", "balls": "match_id",
                 "ball_quarantine": "match_id", "batting": "match_id", "bowling": "match_id",
                 "player_matches": "match_id"}


def _refreshes(spark: SparkSession, path: str) -> DataFrame:
    schema = "table_name string, row_count long, match_count long, refresh long, folder string"
    spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/refreshes")
    return spark.read.schema(schema).parquet(f"{path}/refreshes")


def refresh(spark: SparkSession, base_dir: str, path: str) -> DataFrame:
    """Build the eleven tables of the warehouse at ``path``; returns their rows and matches.

    One refresh of a warehouse runs at a time.
    """
    raw_matches, raw_balls = tables.matches(spark, base_dir), tables.balls(spark, base_dir)
    sheets, dismissals = (tables.read_table(spark, base_dir, name) for name in ("team_sheets", "dismissals"))
    folder = run_folder(spark, "warehouse_tables")

    def stored(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.schema(table.schema).parquet(f"{folder}/{name}")

    matches = stored("matches", clean_matches(raw_matches))
    built = {
        "matches": matches,
        "match_features": stored("match_features", match_features(matches)),
        "match_quarantine": stored("match_quarantine", quarantine_matches(
            raw_matches, run_folder(spark, "match_validation"))),
        "balls": stored("balls", ball_facts(raw_balls, raw_matches, dismissals)),
        "ball_quarantine": stored("ball_quarantine", quarantine_balls(
            raw_balls, raw_matches, run_folder(spark, "ball_validation"))),
        "batting": stored("batting", batting_card(raw_balls, raw_matches)),
        "bowling": stored("bowling", bowling_figures(raw_balls)),
        "bowling_leaders": stored("bowling_leaders", wickets_per_match(tables.scorecards(spark, base_dir))),
        "standings": stored("standings", standings(team_rows(raw_matches))),
        "players": stored("players", register_players(sheets, raw_matches,
                                                      run_folder(spark, "player_register"))),
        "player_matches": stored("player_matches", player_matches(sheets, raw_matches, raw_balls, dismissals)),
    }
    number = _refreshes(spark, path).agg(F.coalesce(F.max("refresh"), F.lit(0))).first()[0] + 1

    def size(name: str, table: DataFrame) -> DataFrame:
        column = MATCH_COLUMNS.get(name)
        matches = F.count_distinct(column) if column else F.lit(None).cast("long")
        return table.agg(F.count("*").alias("row_count"), matches.alias("match_count")).select(
            F.lit(name).alias("table_name"), "row_count", "match_count", F.lit(number).alias("refresh"),
            F.lit(folder).alias("folder"))

    reduce(DataFrame.unionAll, [size(*item) for item in built.items()]).coalesce(1).write.mode(
        "append").parquet(f"{path}/refreshes")
    return latest_refresh(spark, path).select("table_name", "row_count", "match_count")


def latest_refresh(spark: SparkSession, path: str) -> DataFrame:
    """The tables of the latest finished refresh: name, rows, matches, refresh number and folder."""
    every = _refreshes(spark, path)
    return every.withColumn("latest", every.agg(F.max("refresh")).scalar()).where(
        "refresh = latest").drop("latest")


def read_stored(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table as the latest finished refresh left it."""
    row = latest_refresh(spark, path).where(F.col("table_name") == name).first()
    if row is None:
        raise ValueError(f"no refresh at {path} has stored a table named {name}")
    return spark.read.parquet(f"{row.folder}/{name}")


def warehouse_refresh(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refresh the warehouse in the session's shared folder."""
    return refresh(spark, base_dir, f"{store_root(spark)}/warehouse")
