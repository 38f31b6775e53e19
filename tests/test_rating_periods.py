"""Team ratings with an uncertainty, updated season by season."""

from __future__ import annotations

import pytest

from matchframe.plans import ratings

MATCH = "home_team string, away_team string, winner string"


def test_a_season_gives_the_published_example(spark):
    before = spark.createDataFrame([("A", 1500.0, 200.0), ("B", 1400.0, 30.0), ("C", 1550.0, 100.0),
                                    ("D", 1700.0, 300.0), ("idle", 1600.0, 50.0)],
                                   "team string, rating double, deviation double")
    matches = spark.createDataFrame([("A", "B", "A"), ("C", "A", "C"), ("A", "D", "D"), ("A", "B", None),
                                     (None, "A", "A"), ("new", "newer", "new")], MATCH)
    after = {row.team: row for row in ratings.next_ratings(before, matches, drift=0.0).collect()}
    assert after["A"].rating == pytest.approx(1464.1, abs=0.1)
    assert after["A"].deviation == pytest.approx(151.4, abs=0.1) and after["A"].matches == 3
    assert tuple(after["idle"]) == ("idle", 1600.0, pytest.approx(50.0), 0)
    assert after["new"].rating - 1500 == pytest.approx(1500 - after["newer"].rating) and len(after) == 7


def test_each_season_starts_from_the_one_before(spark, data_root):
    rows = ratings.team_rating_periods(spark, f"{data_root}/sf0.001").collect()
    matches = spark.read.parquet(f"{data_root}/sf0.001/match_summary.parquet")
    decided = matches.where("home_team is not null and winner is not null").count()
    assert sum(row.matches for row in rows) == 2 * decided
    assert len({(row.team, row.season) for row in rows}) == len(rows)
    assert all(0 < row.deviation <= 350 and row.rating > 0 for row in rows)
