"""Players' effect on their team's winning margin, freed from that of team-mates and opponents."""

from __future__ import annotations

from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import SparseVector, VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.plans.squads import unique_sheets
from matchframe.sources import tables


def adjusted_impact(team_sheets: DataFrame, matches: DataFrame, caution: float = 100.0) -> DataFrame:
    """Runs that each player adds to the winning margin: player_id, matches, effect.

    A match's margin is explained by a common home advantage plus the effects of the home side's players
    minus those of the away side's. Effects are kept small by `caution` times their squares, so players
    with few matches, or who always play together, get modest ones. The fit's gradients are summed over
    the matches on the executors; what the driver holds is one number per player.
    """
    margins = matches.where("home_team is not null and away_team is not null").select(
        F.col("id").alias("match_id"), "home_team", "away_team",
        (F.col("home_runs") - F.col("away_runs")).cast("double").alias("margin")).where("margin is not null")
    team = F.col("team")
    side = F.when(team == F.col("home_team"), 1.0).when(team == F.col("away_team"), -1.0)
    players = (unique_sheets(team_sheets.where("is_playing")).join(margins, "match_id")
               .select("match_id", "margin", F.col("player_id").cast("string").alias("player"),
                       side.alias("side")).where("side is not null"))
    played = players.groupBy("player").agg(F.count("*").alias("matches"))
    if played.isEmpty():
        return played.select(F.col("player").cast("long").alias("player_id"), "matches",
                             F.lit(0.0).alias("effect"))
    numbers = StringIndexer(inputCol="player", outputCol="number").fit(players)
    size = len(numbers.labels)

    @F.udf(VectorUDT())
    def lineup(sides):
        return SparseVector(size, {int(player.number): player.side for player in sides})

    rows = (numbers.transform(players).groupBy("match_id", "margin")
            .agg(F.collect_list(F.struct("number", "side")).alias("sides"))
            .select("margin", lineup("sides").alias("players")).persist())
    # The library measures errors per row and in standard deviations of the margin.
    count, spread = rows.agg(F.count("*"), F.stddev("margin")).first()
    model = LinearRegression(featuresCol="players", labelCol="margin", solver="l-bfgs", standardization=False,
                             regParam=caution / count * (spread or 1.0), tol=1e-12, maxIter=1000).fit(rows)
    rows.unpersist()
    effects = team_sheets.sparkSession.createDataFrame(
        list(zip(numbers.labels, model.coefficients.tolist())), "player string, effect double")
    return played.join(effects, "player").select(F.col("player").cast("long").alias("player_id"), "matches",
                                                 "effect")


def player_adjusted_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    return adjusted_impact(tables.read_table(spark, base_dir, "team_sheets"), tables.matches(spark, base_dir))
