"""Predictive models trained with Spark ML and scored on held-out seasons.

* Match outcome: logistic regression of "the home side wins" on pre-match form (smoothed
  prior win probability and wins in the last five matches of both sides), the toss and the
  ground. Every feature uses only matches that started earlier.
* Innings total: linear regression of an innings' final runs on its state after each over.

Training and scoring run as distributed Spark ML jobs; the returned tables compare each
model with a simple baseline on every held-out season.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.plans.cards import innings_progression
from matchframe.plans.teams import (BAT_FIRST, prior_win_probability, recent_form,
                                    team_rows)
from matchframe.sources import tables

# Seasons from this one on are held out for scoring.
HOLDOUT_FROM = 2022
MAX_OVERS = 20


def _clip(p):
    return F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))


def match_outcome_features(matches: DataFrame) -> DataFrame:
    """One row per decided match between two known teams: pre-match features and the label
    ``home_won``."""
    rows = team_rows(matches)
    prior = prior_win_probability(rows)
    form = recent_form(rows)
    side = prior.join(form, ["match_id", "team"])
    home = side.select("match_id", F.col("team").alias("home_team"),
                       F.col("win_probability").alias("home_prior"),
                       F.col("previous_wins").alias("home_form"))
    away = side.select("match_id", F.col("team").alias("away_team"),
                       F.col("win_probability").alias("away_prior"),
                       F.col("previous_wins").alias("away_form"))
    decided = matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                            & F.col("winner").isin(F.col("home_team"), F.col("away_team")))
    base = decided.select(
        F.col("id").alias("match_id"), "season", "home_team", "away_team",
        F.coalesce(F.trim("venue_name"), F.lit("unknown")).alias("venue"),
        (F.col("toss_won") == F.col("home_team")).cast("double").alias("home_won_toss"),
        F.coalesce((F.col("decision") == BAT_FIRST).cast("double"), F.lit(0.5))
        .alias("toss_chose_bat"),
        (F.col("winner") == F.col("home_team")).cast("double").alias("home_won"))
    return (base.join(home, ["match_id", "home_team"]).join(away, ["match_id", "away_team"])
            .fillna({"home_won_toss": 0.5}))


def match_outcome_model(matches: DataFrame, holdout_from: int = HOLDOUT_FROM) -> DataFrame:
    """Train on seasons before ``holdout_from`` and score each later season: matches,
    accuracy, log loss and Brier score, next to the log loss of always predicting the
    training home-win rate."""
    data = match_outcome_features(matches)
    train = data.where(F.col("season") < holdout_from)
    test = data.where(F.col("season") >= holdout_from)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="venue", outputCol="venue_index", handleInvalid="keep"),
        OneHotEncoder(inputCols=["venue_index"], outputCols=["venue_vector"],
                      handleInvalid="keep"),
        VectorAssembler(inputCols=["home_prior", "away_prior", "home_form", "away_form",
                                   "home_won_toss", "toss_chose_bat", "venue_vector"],
                        outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="home_won", regParam=0.01,
                           maxIter=100),
    ])
    model = pipeline.fit(train)
    # The training home-win rate is one number; it is fetched once and used as a literal.
    base_rate = train.agg(F.avg("home_won")).first()[0]
    scored = model.transform(test).withColumn(
        "p", _clip(vector_to_array("probability")[1]))
    y, p, b = F.col("home_won"), F.col("p"), _clip(F.lit(base_rate))
    return scored.groupBy("season").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg(((p >= 0.5).cast("double") == y).cast("double")).alias("accuracy"),
        F.avg(-(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
        F.avg((p - y) * (p - y)).alias("brier"),
        F.avg(-(y * F.log(b) + (1 - y) * F.log(1 - b))).alias("baseline_log_loss"))


def innings_states(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """The state of every innings at the end of each over with its final runs."""
    # A window keeps the rows partitioned by match; a join on two keys would shuffle them into few large tasks.
    innings = Window.partitionBy("match_id", "innings_id")
    overs = innings_progression(balls).where(F.col("innings_id").isNotNull()).withColumn(
        "final_runs", F.max("cumulative_runs").over(innings))
    info = matches.select(F.col("id").alias("match_id"), "season")
    states = overs.join(info, "match_id")
    rate = F.col("cumulative_runs") / F.col("over")
    left = F.lit(MAX_OVERS) - F.col("over")
    return states.select(
        "match_id", "innings_id", "season", "over", "cumulative_runs", "cumulative_wickets",
        F.col("final_runs").cast("double").alias("final_runs"),
        F.col("over").cast("double").alias("f_over"),
        F.col("cumulative_runs").cast("double").alias("f_runs"),
        F.col("cumulative_wickets").cast("double").alias("f_wickets"),
        rate.alias("f_rate"), (rate * left).alias("f_projection"),
        (F.col("cumulative_wickets") * left).cast("double").alias("f_wickets_left"),
        (F.col("innings_id") == 2).cast("double").alias("f_second"))


def innings_total_model(balls: DataFrame, matches: DataFrame,
                        holdout_from: int = HOLDOUT_FROM) -> DataFrame:
    """Train on seasons before ``holdout_from``; per held-out season and over, the mean
    absolute and root mean squared error of the forecast final runs, next to the error of
    projecting the current run rate over twenty overs."""
    states = innings_states(balls, matches).where(F.col("season").isNotNull())
    features = ["f_over", "f_runs", "f_wickets", "f_rate", "f_projection", "f_wickets_left",
                "f_second"]
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    regression = LinearRegression(featuresCol="features", labelCol="final_runs",
                                  regParam=0.1, elasticNetParam=0.0)
    model = Pipeline(stages=[assembler, regression]).fit(
        states.where(F.col("season") < holdout_from))
    scored = model.transform(states.where(F.col("season") >= holdout_from))
    error = F.col("prediction") - F.col("final_runs")
    projection = F.col("f_runs") + F.col("f_projection")
    return scored.groupBy("season", "over").agg(
        F.count(F.lit(1)).alias("states"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(projection - F.col("final_runs"))).alias("projection_mae"))


# Jobs over a data set folder.

def match_outcome(spark: SparkSession, base_dir: str) -> DataFrame:
    return match_outcome_model(tables.matches(spark, base_dir))


def innings_total(spark: SparkSession, base_dir: str) -> DataFrame:
    return innings_total_model(tables.balls(spark, base_dir), tables.matches(spark, base_dir))
