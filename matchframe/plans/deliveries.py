"""Ball-by-ball feed: typing, de-duplication, validation and the batter queries.

The raw feed repeats about one row in a hundred and carries its season as loose text. Counting
reports work on :func:`unique_balls`; distinct-value reports skip that shuffle because copies
cannot change a set of distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.parsing import truncated_int
from matchframe.operators.cleaning import (MOST_BROADCAST, cast_columns, deduplicate,
                                            deduplicate_in_place, filter_contains)
from matchframe.operators.sketches import add_to_sketches, distinct_so_far
from matchframe.storage import run_folder, write_partitioned
from matchframe.sources import tables
from matchframe.sources.schemas import BALL_KEY, DELIVERY_TYPES

# Default parameters of the batter queries: a name fragment and one season.
BATTER_NAME_FRAGMENT = "Vantermoor"
SEASON = 2023

SKETCHED = ["batsman1_id", "bowler1_id", "match_id"]

FLAG_COLUMNS = ["isBoundary", "isWide", "isNoball", "isRetiredHurt"]


def season_number() -> Column:
    """Season of a raw ball as an integer (``2023`` and ``2023.0`` give 2023), else NULL."""
    return truncated_int("season")


def unique_balls(balls: DataFrame) -> DataFrame:
    """One row per ball (``match_id``, ``innings_id``, ``comment_id``).

    Rows are hash-partitioned by match (a few hundred balls per match, so no hot partition);
    a later per-match or per-innings aggregate, window or join on ``match_id`` reuses that
    partitioning instead of shuffling again.
    """
    return deduplicate(balls, BALL_KEY, ["match_id"])


def typed_balls(raw: DataFrame) -> DataFrame:
    """Cast the thirty typed columns of the feed (one projection, column order kept)."""
    return cast_columns(raw, DELIVERY_TYPES)


def balls_with_season(raw: DataFrame) -> DataFrame:
    """Raw balls with ``season`` replaced by its number; balls without one are dropped."""
    return raw.withColumn("season", season_number()).where(F.col("season").isNotNull())


def ingest_deliveries(raw: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Type the raw feed, drop balls without a numeric season and store the rows at ``path``.

    Rows are stored partitioned by season, so season filters in later jobs prune files. The
    counts of raw rows (copies included) and of dropped rows are stored beside the table at
    ``<path>_counts``; that aggregate reads only the season column. Returns the stored table
    and the stored counts.
    """
    typed = typed_balls(raw)
    write_partitioned(typed.where(F.col("season").isNotNull()), path, "season")
    counts = typed.agg(F.count(F.lit(1)).alias("raw_rows"),
                       F.count_if(F.col("season").isNull()).alias("dropped_rows"))
    counts.write.mode("overwrite").parquet(f"{path}_counts")
    spark = raw.sparkSession
    stored = spark.read.schema(typed.schema).parquet(path).select(*typed.columns)
    return stored, spark.read.parquet(f"{path}_counts")


def row_count(df: DataFrame) -> DataFrame:
    """Number of rows as one-row table ``row_count``."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def batter_deliveries(raw: DataFrame, name_fragment: str = BATTER_NAME_FRAGMENT,
                      season: int = SEASON) -> DataFrame:
    """Striker balls with a run counter per season, match name and batter, for batters whose
    name contains ``name_fragment`` in seasons whose digits contain ``season``."""
    rows = filter_contains(balls_with_season(raw), "batsman1_name", name_fragment)
    rows = filter_contains(rows, "season", season)
    rows = unique_balls(rows)
    return (rows.groupBy("season", "match_name", "batsman1_name")
            .agg(F.count("batsman1_runs").alias("batsman1_runs_count"))
            .orderBy(F.col("season").desc(), F.col("match_name").desc(), "batsman1_name"))


def distinct_batters(raw: DataFrame) -> DataFrame:
    """Distinct striker and non-striker names per season."""
    return (balls_with_season(raw).groupBy("season")
            .agg(F.count_distinct("batsman1_name").alias("batsman1_name_count"),
                 F.count_distinct("batsman2_name").alias("batsman2_name_count"))
            .orderBy("season"))


def approx_distinct_batters(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of the distinct striker and non-striker names per season."""
    return (balls_with_season(raw).groupBy("season")
            .agg(F.approx_count_distinct("batsman1_name", rsd).cast("double")
                 .alias("approx_batsman1_names"),
                 F.approx_count_distinct("batsman2_name", rsd).cast("double")
                 .alias("approx_batsman2_names")))


def add_season_sketches(raw: DataFrame, path: str) -> None:
    """Add newly delivered balls to the stored sketches of each season's players and matches."""
    add_to_sketches(balls_with_season(raw), ["season"], SKETCHED, path)


def season_sketch_counts(spark: SparkSession, path: str) -> DataFrame:
    """About how many batters, bowlers and matches the balls so far hold, per season and in all seasons
    together (season NULL)."""
    return distinct_so_far(spark, path, ["season"], SKETCHED).toDF("season", "batters", "bowlers", "matches")


def _by_slot(raw: DataFrame, season: int, with_runs: bool) -> DataFrame:
    rows = balls_with_season(raw).where(F.col("season") == season)
    fields = []
    for slot in (1, 2):
        parts = [F.lit(slot).alias("slot"), F.col(f"batsman{slot}_name").alias("batter_name")]
        if with_runs:
            parts.append(F.col(f"batsman{slot}_runs").alias("runs"))
        fields.append(F.struct(*parts))
    return rows.select("season", F.inline(F.array(*fields)))


def season_roster(raw: DataFrame, season: int = SEASON) -> DataFrame:
    """Distinct batter names of one season, per batter slot (NULL is a value)."""
    return _by_slot(raw, season, with_runs=False).distinct()


def score_states(raw: DataFrame, season: int = SEASON) -> DataFrame:
    """Distinct (name, running score) of one season, per batter slot."""
    return _by_slot(raw, season, with_runs=True).distinct()


def pair_score_states(raw: DataFrame, season: int = SEASON) -> DataFrame:
    """Distinct striker and non-striker pairs with their running scores in one season."""
    keys = ["season", "batsman1_name", "batsman1_runs", "batsman2_name", "batsman2_runs"]
    return (balls_with_season(raw).where(F.col("season") == season).groupBy(*keys)
            .agg(F.max("batsman1_runs").alias("max_batsman1_runs"),
                 F.max("batsman2_runs").alias("max_batsman2_runs")))


# Validation rules in the order they are checked; a ball is reported with the first it breaks.
def _rules(known_match: Column) -> list[tuple[str, Column]]:
    flags_bad = None
    for name in FLAG_COLUMNS:
        c = F.col(name)
        bad = c.isNotNull() & ~c.isin("True", "False")
        flags_bad = bad if flags_bad is None else flags_bad | bad
    in_match = (F.col("batting_team") == F.col("home_team")) | (
        F.col("batting_team") == F.col("away_team"))
    return [
        ("season_not_numeric", F.trim("season").try_cast("decimal(38,10)").isNull()),
        ("unknown_match", ~known_match),
        ("batting_team_not_in_match", ~F.coalesce(in_match, F.lit(False))),
        ("bad_flag", flags_bad),
        ("over_out_of_range", ~F.coalesce(F.col("over").between(1, 20), F.lit(False))),
    ]


def checked_balls(raw: DataFrame, matches: DataFrame) -> DataFrame:
    """Unique balls with ``reason``: the first broken rule, NULL for a passing ball."""
    ids = matches.select(F.col("id").alias("__known_id")).distinct()
    if ids.count() <= MOST_BROADCAST:
        ids = F.broadcast(ids)  # else every wide row would be shuffled and sorted by match
    balls = deduplicate_in_place(raw, BALL_KEY).join(ids, F.col("match_id") == F.col("__known_id"), "left")
    reason = None
    for name, broken in _rules(F.col("__known_id").isNotNull()):
        reason = (F.when(broken, F.lit(name)) if reason is None
                  else reason.when(broken, F.lit(name)))
    return balls.withColumn("reason", reason).drop("__known_id")


def quarantine_balls(raw: DataFrame, matches: DataFrame, path: str) -> DataFrame:
    """Store checked balls at ``path`` in one pass, partitioned by outcome: passing balls in
    ``outcome=clean`` (the clean table), failing ones in one partition per rule (the
    quarantine). The number of failing balls per rule is stored at ``<path>_report``; it
    reads only the quarantine partitions. Returns the stored quarantine rows with their
    reason."""
    checked = checked_balls(raw, matches).withColumn(
        "outcome", F.coalesce(F.col("reason"), F.lit("clean")))
    write_partitioned(checked, path, "outcome")
    stored = raw.sparkSession.read.parquet(path)
    quarantine = (stored.where(F.col("outcome") != "clean")
                  .select("match_id", "innings_id", "comment_id", "reason"))
    quarantine_report(quarantine).write.mode("overwrite").parquet(f"{path}_report")
    return quarantine


def quarantine_report(quarantine: DataFrame) -> DataFrame:
    """Number of failing balls per rule."""
    return quarantine.groupBy("reason").agg(F.count(F.lit(1)).alias("balls"))


def frequent_strikers(raw: DataFrame, share: float = 0.01) -> DataFrame:
    """Batters on strike for at least ``share`` of all balls, with their ball counts.

    The per-batter count is an exact grouped count: map-side combining keeps the shuffle to
    one partial count per batter and partition, cheaper than a sketch at this cardinality,
    and it never misses or invents a batter.
    """
    per_batter = (unique_balls(raw).groupBy("batsman1_id")
                  .agg(F.count(F.lit(1)).alias("approx_balls")))
    total = per_batter.agg(F.sum("approx_balls")).scalar()
    return (per_batter.withColumn("__balls", total)
            .where(F.col("approx_balls") >= F.lit(share) * F.col("__balls"))
            .select(F.col("batsman1_id").alias("batter_id"), "approx_balls"))


# Jobs over a data set folder.

def delivery_bronze_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    stored, _ = ingest_deliveries(tables.balls(spark, base_dir),
                                  run_folder(spark, "delivery_bronze"))
    return stored


def ball_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    return row_count(tables.balls(spark, base_dir))


def batter_deliveries_per_match(spark: SparkSession, base_dir: str) -> DataFrame:
    return batter_deliveries(tables.balls(spark, base_dir))


def distinct_batters_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return distinct_batters(tables.balls(spark, base_dir))


def approx_distinct_batters_per_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_batters(tables.balls(spark, base_dir))


def season_sketches(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start stored sketches with the whole feed and read the counts off them."""
    path = run_folder(spark, "season_sketches")
    add_season_sketches(tables.balls(spark, base_dir), path)
    return season_sketch_counts(spark, path)


def season_batter_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return season_roster(tables.balls(spark, base_dir))


def batter_score_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return score_states(tables.balls(spark, base_dir))


def batter_pair_score_states(spark: SparkSession, base_dir: str) -> DataFrame:
    return pair_score_states(tables.balls(spark, base_dir))


def ball_feed_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    path = run_folder(spark, "ball_dedup")
    deduplicate_in_place(tables.balls(spark, base_dir), BALL_KEY).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def ball_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_balls(tables.balls(spark, base_dir), tables.matches(spark, base_dir),
                            run_folder(spark, "ball_validation"))


def approx_frequent_strikers(spark: SparkSession, base_dir: str) -> DataFrame:
    return frequent_strikers(tables.balls(spark, base_dir))
