"""Match table: cleaning, per-match features and previews.

Cleaning and features are narrow, row-local projections; the only shuffles are the two
per-team means, which aggregate first and join back (adaptive execution broadcasts the
per-team table, whose size is the number of teams).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.parsing import (minutes_between, month_utc, number_or_null, score_part,
                                          strict_int, strict_timestamp, utc_timestamp, weekday_utc)
from matchframe.operators.cleaning import drop_missing
from matchframe.operators.ranking import with_group_stat
from matchframe.sources import tables
from matchframe.sources.schemas import MATCH_RENAMES
from matchframe.storage import run_folder

SCORE_PATTERN = r"\A[0-9]+(/[0-9]+)?\z"
DATE_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2})?Z\z"
INNINGS = {"1st": "first_inning_score", "2nd": "second_inning_score"}

# The four match measures shown in distribution charts.
MEASURES = ["total_score", "score_difference", "total_boundaries", "boundaries_difference"]

FEATURES = ["total_score", "score_difference", "total_wickets", "wickets_difference",
            "match_duration", "toss_advantage", "home_advantage", "total_boundaries",
            "boundaries_difference", "run_rate", "wicket_rate", "match_day", "match_month",
            "home_team_performance", "away_team_performance"]


def clean_matches(raw: DataFrame) -> DataFrame:
    """Drop matches without a first-innings score, split both scores into runs and wickets,
    parse the dates and points, drop the score texts and rename columns.

    A score part that is not an integer, or a date that cannot be read, fails the job.
    """
    rows = drop_missing(raw, ["first_inning_score"])
    parts: dict[str, Column] = {}
    for nth, column in INNINGS.items():
        parts[f"runs_scored_{nth}_inning"] = strict_int(score_part(column, 0),
                                                        f"{column} runs")
        parts[f"wickets_lost_{nth}_inning"] = strict_int(score_part(column, 1),
                                                         f"{column} wickets")
    rows = rows.withColumns(parts).drop(*INNINGS.values())
    rows = rows.withColumns({"start_date": strict_timestamp("start_date", "start_date"),
                             "end_date": strict_timestamp("end_date", "end_date"),
                             "points": number_or_null("points")})
    return rows.withColumnsRenamed(MATCH_RENAMES)


def _stated_time(column: str, strict: bool) -> Column:
    """The instant that a date text names. Other text gives NULL, or fails the job if ``strict``."""
    text = F.col(column)
    instant = F.when(text.rlike(DATE_PATTERN), utc_timestamp(text))
    if not strict:
        return instant
    message = F.concat(F.lit(f"{column} is not a date and time: '"), text, F.lit("'"))
    return F.when(text.isNotNull() & instant.isNull(), F.raise_error(message)).otherwise(instant)


def checked_matches(raw: DataFrame, strict: bool = False) -> DataFrame:
    """The raw matches with ``rules``, the names of all rules that a match breaks.

    With ``strict``, a date that cannot be read fails the job instead.
    """
    c = F.col
    timed = raw.withColumns({"__start": _stated_time("start_date", strict),
                             "__end": _stated_time("end_date", strict)})
    broken = {
        "missing_team": c("home_team").isNull() | c("away_team").isNull(),
        "missing_first_score": c("first_inning_score").isNull(),
        "bad_score": (~F.coalesce(c("first_inning_score").rlike(SCORE_PATTERN), F.lit(True))
                      | ~F.coalesce(c("second_inning_score").rlike(SCORE_PATTERN), F.lit(True))),
        "bad_date": c("__start").isNull() | (c("end_date").isNotNull() & c("__end").isNull()),
        "ends_before_start": c("__end") < c("__start"),
        "winner_not_in_match": (c("winner") != c("home_team")) & (c("winner") != c("away_team")),
    }
    rules = F.array_compact(F.array(*[F.when(test, rule) for rule, test in broken.items()]))
    return timed.withColumn("rules", rules).drop("__start", "__end")


def quarantine_matches(raw: DataFrame, path: str, strict: bool = False) -> DataFrame:
    """Store the checked matches at ``path`` in one pass: those that break no rule in
    ``outcome=clean`` (the clean table), the others with their rules in ``outcome=failing`` (the
    quarantine). Returns one row per quarantined match and rule."""
    checked = checked_matches(raw, strict).withColumn(
        "outcome", F.when(F.size("rules") == 0, "clean").otherwise("failing"))
    checked.write.partitionBy("outcome").parquet(path)
    stored = raw.sparkSession.read.schema(checked.schema).parquet(path)
    return stored.where("outcome = 'failing'").select(F.col("id").alias("match_id"),
                                                 F.explode("rules").alias("rule"))


def featured_matches(clean: DataFrame) -> DataFrame:
    """The cleaned matches with the fifteen features appended."""
    c = F.col
    overs = c("home_team_overs") + c("away_team_overs")
    rows = clean.withColumns({
        "total_score": c("home_team_runs") + c("away_team_runs"),
        "score_difference": c("home_team_runs") - c("away_team_runs"),
        "total_wickets": c("home_team_wickets_lost") + c("away_team_wickets_lost"),
        "wickets_difference": c("home_team_wickets_lost") - c("away_team_wickets_lost"),
        "match_duration": minutes_between("start_date", "end_date"),
        "toss_advantage": F.when(c("toss_won") == c("winner"), 1).otherwise(0),
        "home_advantage": F.when(c("home_team") == c("winner"), 1).otherwise(0),
        "total_boundaries": c("home_team_boundaries") + c("away_team_boundaries"),
        "boundaries_difference": c("home_team_boundaries") - c("away_team_boundaries"),
    })
    rows = rows.withColumns({
        "run_rate": F.when(overs != 0, c("total_score") / overs),
        "wicket_rate": F.when(overs != 0, c("total_wickets") / overs),
        "match_day": weekday_utc("start_date"),
        "match_month": month_utc("start_date"),
    })
    rows = with_group_stat(rows, ["home_team"], F.avg("home_team_runs"),
                           "home_team_performance", null_keys=False)
    rows = with_group_stat(rows, ["away_team"], F.avg("away_team_runs"),
                           "away_team_performance", null_keys=False)
    return rows.select(*clean.columns, *FEATURES)


def match_features(clean: DataFrame) -> DataFrame:
    """``id`` and the fifteen features of each cleaned match."""
    return featured_matches(clean).select("id", *FEATURES)


def preview(df: DataFrame, order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the stated order."""
    return df.orderBy(*order_by).limit(n)


def featured(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned and featured matches of a data set."""
    return featured_matches(clean_matches(tables.matches(spark, base_dir)))


# Jobs over a data set folder.

def match_summary_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    clean = clean_matches(tables.matches(spark, base_dir))
    path = run_folder(spark, "match_clean")
    clean.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def match_feature_table(spark: SparkSession, base_dir: str) -> DataFrame:
    features = match_features(clean_matches(tables.matches(spark, base_dir)))
    path = run_folder(spark, "match_features")
    features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def preview_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return preview(tables.matches(spark, base_dir), ["id"], 5)


def match_validation_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return quarantine_matches(tables.matches(spark, base_dir), run_folder(spark, "match_validation"))
