"""Team strength ratings: Elo updated match by match, Bradley-Terry maximum likelihood, and Glicko
ratings with an uncertainty, updated season by season.

Teams only meet teams of their own league, so the first two ratings decompose by league and run as
one grouped Pandas function per league. For Elo each league task receives that league's
decided matches (six narrow columns); for Bradley-Terry it receives only the pairwise win
counts, aggregated by Spark beforehand (at most one row per ordered pair of teams).
"""

from __future__ import annotations

from math import log, pi

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.parsing import utc_timestamp
from matchframe.sources import tables
from matchframe.storage import run_folder

ELO_START = 1500.0
ELO_K = 20.0
ELO_SCALE = 400.0

NEW_DEVIATION = 350.0
SEASON_DRIFT = 60.0


def elo_sequence(games: pd.DataFrame, start: float = ELO_START, k: float = ELO_K,
                 scale: float = ELO_SCALE) -> pd.DataFrame:
    """Apply Elo updates to ``games`` (columns start, id, home_team, away_team, winner) in
    (start, id) order; returns team, rating and rated_matches."""
    games = games.sort_values(["start", "id"], na_position="first", kind="mergesort")
    rating: dict[str, float] = {}
    played: dict[str, int] = {}
    for home, away, winner in zip(games["home_team"], games["away_team"], games["winner"]):
        rh, ra = rating.get(home, start), rating.get(away, start)
        expected = 1.0 / (1.0 + 10.0 ** ((ra - rh) / scale))
        delta = k * ((1.0 if winner == home else 0.0) - expected)
        rating[home], rating[away] = rh + delta, ra - delta
        played[home] = played.get(home, 0) + 1
        played[away] = played.get(away, 0) + 1
    teams = sorted(rating)
    return pd.DataFrame({"team": teams, "rating": [rating[t] for t in teams],
                         "rated_matches": [played[t] for t in teams]})


def elo_ratings(matches: DataFrame) -> DataFrame:
    """Final Elo rating of every team named in the match table (1500 if never rated)."""
    decided = (matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                             & F.col("winner").isNotNull())
               .select("league", utc_timestamp("start_date").alias("start"), "id",
                       "home_team", "away_team", "winner"))

    def per_league(games: pd.DataFrame) -> pd.DataFrame:
        return elo_sequence(games)

    rated = decided.groupBy("league").applyInPandas(
        per_league, "team string, rating double, rated_matches long")
    teams = (matches.select(F.explode(F.array("home_team", "away_team")).alias("team"))
             .where(F.col("team").isNotNull()).distinct())
    out = teams.join(rated, "team", "left")
    return out.select("team", F.coalesce("rating", F.lit(ELO_START)).alias("rating"),
                      F.coalesce("rated_matches", F.lit(0).cast("long")).alias("rated_matches"))


def bradley_terry_fit(pairs: pd.DataFrame, tol: float = 1e-13,
                      max_iter: int = 100_000) -> pd.DataFrame:
    """Maximum-likelihood strengths from win counts ``pairs`` (winner, loser, wins), with one
    virtual win and one virtual loss per team against an opponent of strength 1.

    Uses the minorise-maximise update s_t <- W_t / sum_j n_tj / (s_t + s_j), which increases
    the likelihood at every step and converges to its unique maximum.
    """
    teams = sorted(set(pairs["winner"]) | set(pairs["loser"]))
    index = {t: i for i, t in enumerate(teams)}
    size = len(teams)
    wins = np.zeros((size, size))
    for w, l, n in zip(pairs["winner"], pairs["loser"], pairs["wins"]):
        wins[index[w], index[l]] += n
    games = wins + wins.T
    won = wins.sum(axis=1) + 1.0
    strength = np.ones(size)
    for _ in range(max_iter):
        denom = (games / (strength[:, None] + strength[None, :])).sum(axis=1)
        denom += 2.0 / (strength + 1.0)
        updated = won / denom
        done = np.max(np.abs(np.log(updated) - np.log(strength))) < tol
        strength = updated
        if done:
            break
    return pd.DataFrame({"team": teams, "log_strength": np.log(strength),
                         "decided_matches": games.sum(axis=1).astype("int64")})


def bradley_terry(matches: DataFrame) -> DataFrame:
    """Bradley-Terry log-strengths of every team that played a decided match."""
    decided = matches.where(F.col("home_team").isNotNull() & F.col("away_team").isNotNull()
                            & F.col("winner").isin(F.col("home_team"), F.col("away_team")))
    loser = F.when(F.col("winner") == F.col("home_team"), F.col("away_team")).otherwise(
        F.col("home_team"))
    pairs = decided.groupBy("league", "winner", loser.alias("loser")).agg(
        F.count(F.lit(1)).cast("double").alias("wins"))

    def per_league(rows: pd.DataFrame) -> pd.DataFrame:
        return bradley_terry_fit(rows)

    return pairs.groupBy("league").applyInPandas(
        per_league, "team string, log_strength double, decided_matches long")


def next_ratings(ratings: DataFrame, matches: DataFrame, drift: float = SEASON_DRIFT) -> DataFrame:
    """Glicko ratings after a season from those before it: team, rating, deviation, matches.

    All of a season's matches are judged by the ratings before it, so each team's change is a plain sum
    over its matches. `drift` is how far a team's strength may move between two seasons; it widens the
    deviation, which matches narrow again. Teams without a rating start at 1500 with a deviation of 350.
    Matches without a winner or with an unnamed team don't count; `matches` are those of this season.
    """
    decided = matches.where("home_team is not null and away_team is not null and winner is not null")
    sides = [decided.select(F.col(own).alias("team"), F.col(other).alias("opponent"),
                            (F.col("winner") == F.col(own)).cast("double").alias("won"))
             for own, other in (("home_team", "away_team"), ("away_team", "home_team"))]
    played = sides[0].unionAll(sides[1])
    before = ratings.select("team", "rating", F.least(
        F.sqrt(F.col("deviation") ** 2 + drift ** 2), F.lit(NEW_DEVIATION)).alias("deviation"))
    before = before.join(played.select("team").distinct(), "team", "full").select(
        "team", F.coalesce("rating", F.lit(ELO_START)).alias("rating"),
        F.coalesce("deviation", F.lit(NEW_DEVIATION)).alias("deviation"))
    rate = log(10.0) / ELO_SCALE
    weight = 1.0 / F.sqrt(1.0 + 3.0 * (rate * F.col("opponent_deviation") / pi) ** 2)
    chance = 1.0 / (1.0 + F.exp(-rate * F.col("weight") * (F.col("rating") - F.col("opponent_rating"))))
    sums = (played.join(before, "team").join(before.toDF("opponent", "opponent_rating", "opponent_deviation"),
                                             "opponent")
            .withColumn("weight", weight).withColumn("chance", chance).groupBy("team")
            .agg(F.count("*").alias("matches"),
                 F.sum(F.col("weight") * (F.col("won") - F.col("chance"))).alias("surprise"),
                 F.sum(F.col("weight") ** 2 * F.col("chance") * (1.0 - F.col("chance"))).alias("known")))
    variance = 1.0 / (1.0 / F.col("deviation") ** 2 + rate ** 2 * F.coalesce("known", F.lit(0.0)))
    return before.join(sums, "team", "left").select(
        "team", (F.col("rating") + rate * variance * F.coalesce("surprise", F.lit(0.0))).alias("rating"),
        F.sqrt(variance).alias("deviation"), F.coalesce("matches", F.lit(0)).alias("matches"))


def rate_season(matches: DataFrame, season: int, path: str, previous: int | None = None) -> None:
    """Store a season's ratings at `path`, starting from the stored ones of the `previous` season.

    Earlier matches aren't read. A season that is already stored there is refused.
    """
    spark = matches.sparkSession
    ratings = (spark.createDataFrame([], "team string, rating double, deviation double") if previous is None
               else spark.read.parquet(f"{path}/season={previous}"))
    next_ratings(ratings, matches.where(F.col("season") == season)).write.parquet(f"{path}/season={season}")


# Jobs over a data set folder.

def team_elo_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    return elo_ratings(tables.matches(spark, base_dir))


def team_strength_bradley_terry(spark: SparkSession, base_dir: str) -> DataFrame:
    return bradley_terry(tables.matches(spark, base_dir))


def team_rating_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every team's rating and its uncertainty after each season since its first."""
    matches, path = tables.matches(spark, base_dir), run_folder(spark, "team_ratings")
    seasons = sorted(row.season for row in matches.select("season").distinct().collect())
    for previous, season in zip([None, *seasons], seasons):
        rate_season(matches, season, path, previous)
    if not seasons:
        return next_ratings(spark.createDataFrame([], "team string, rating double, deviation double"),
                            matches).withColumn("season", F.lit(None).cast("int"))
    return spark.read.parquet(path)
