"""Forecasts of league tables from the results so far."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.parsing import utc_date, utc_timestamp
from matchframe.plans.teams import PLAYOFF_PLACES, daily_tables, team_rows
from matchframe.sources import tables

#: Seasons played out per match day. A chance is then off by more than 0.02 about once in 15,000 times.
TRIALS = 10_000


def top_chances(points: np.ndarray, order: np.ndarray, strength: np.ndarray, home: np.ndarray,
                away: np.ndarray, places: int, rng: np.random.Generator) -> np.ndarray:
    """Each team's chance to end in the top places when the matches left are played out many times.

    `home` and `away` number the teams of those matches. `order` decides between equal points.
    """
    wins = rng.random((TRIALS, len(home))) < strength[home] / (strength[home] + strength[away])
    sides = np.eye(len(points), dtype=np.float32)
    won = wins.astype(np.float32) @ (sides[home] - sides[away]) + sides[away].sum(0)
    final = (points + 2 * np.rint(won)) * (len(points) + 1) - order
    if len(points) <= places:
        return np.ones(len(points))
    return (final >= np.partition(final, -places, axis=1)[:, [-places]]).mean(0)


def _season_chances(table: pd.DataFrame, left: pd.DataFrame, places: int) -> pd.DataFrame:
    """Chances on every match day of one league season."""
    teams = np.array(sorted(set(table["team"])))
    home, away = (np.searchsorted(teams, left[side].to_numpy(str)) for side in ("home_team", "away_team"))
    days = []
    for day, rows in table.groupby("match_date"):
        rows = rows.set_index("team").reindex(teams)
        won, lost, points = (rows[name].fillna(0).to_numpy() for name in ("won", "lost", "points"))
        order = np.lexsort((teams, rows["position"].fillna(len(teams) + 1))).argsort()
        later = (left["match_date"] > day).to_numpy()
        seed = zlib.crc32(f"{table['league'].iat[0]} {day}".encode())
        chances = top_chances(points, order, (won + 1) / (won + lost + 2), home[later], away[later],
                              places, np.random.default_rng(seed))
        days.append(pd.DataFrame({"match_date": day, "team": teams, "points": points.astype(int),
                                  "top_four_chance": chances}))
    return pd.concat(days).assign(league=table["league"].iat[0], season=table["season"].iat[0])


def top_four_chances(matches: DataFrame, places: int = PLAYOFF_PLACES) -> DataFrame:
    """After every match day, each team's chance to end the league stage among the first four.

    The matches left are won by chance, by the teams' smoothed win rates so far. A task holds one league
    season: some ten teams, and some dozens of matches and match days.
    """
    season = ["league", "season"]
    table = daily_tables(team_rows(matches)).select(*season, "match_date", "team", "won", "lost", "points",
                                                    "position")
    fixtures = matches.where("stage = 'league' and home_team is not null and away_team is not null").select(
        *season, utc_date(utc_timestamp("start_date")).alias("match_date"), "home_team", "away_team")

    def forecast(table: pd.DataFrame, left: pd.DataFrame) -> pd.DataFrame:
        columns = [*season, "match_date", "team", "points", "top_four_chance"]
        return _season_chances(table, left, places)[columns] if len(table) else pd.DataFrame(columns=columns)

    return table.groupBy(*season).cogroup(fixtures.groupBy(*season)).applyInPandas(
        forecast, "league string, season int, match_date date, team string, points long, "
                  "top_four_chance double")


def playoff_chances(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_four_chances(tables.matches(spark, base_dir))
