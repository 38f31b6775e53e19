"""Reports without exact SQL: density cells, discovered pivots, eras, forecasts, impact, warehouse."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators.distributions import density_cells
from matchframe.operators.summaries import pivot
from matchframe.plans import facts, forecasts, impact, matches, teams, warehouse
from matchframe.sources import tables
from tests.conftest import spark_rows


def split_cells(points, share, levels):
    """Cells by splitting one at a time."""
    xs, ys = zip(*points)
    queue, done = [(0, 0, 0, min(xs), max(xs), min(ys), max(ys), points)], []
    while queue:
        level, x, y, x0, x1, y0, y1, own = queue.pop()
        if level == levels or len(own) <= share * len(points):
            done += [(level, x, y, x0, x1, y0, y1, len(own))] if own else []
            continue
        xm, ym = (x0 + x1) / 2, (y0 + y1) / 2
        for right, up in itertools.product((0, 1), repeat=2):
            queue.append((level + 1, 2 * x + right, 2 * y + up, *((xm, x1) if right else (x0, xm)),
                          *((ym, y1) if up else (y0, ym)),
                          [p for p in own if (p[0] >= xm) == right and (p[1] >= ym) == up]))
    return sorted(done)


@pytest.mark.parametrize("kind", ["clustered", "one point", "one row"])
def test_density_cells_equal_splitting_one_by_one(spark, kind):
    rng = random.Random(4)
    points = {"clustered": [(rng.gauss(0, 1) ** 3, float(rng.randint(0, 16))) for _ in range(3000)],
              "one point": [(1.0, 2.0)] * 300, "one row": [(1.0, 2.0)]}[kind]
    rows = [*points, (None, 1.0), (1.0, None), (float("nan"), 1.0)]
    got = density_cells(spark.createDataFrame(rows, "a double, b double"), "a", "b", 0.01, 5).collect()
    assert sorted(map(tuple, got)) == split_cells(points, 0.01, 5)


def test_pivot_finds_its_columns(spark):
    rows = ([("r", "a", 1)] * 5 + [("r", "b", 2)] * 4 + [("s", "b", 3)] + [("s", "other", 4)] * 3
            + [("s", "rare", 5), ("r", "rarer", 6), ("s", None, 7), (None, "a", 8)])
    table = spark.createDataFrame(rows, "row string, col string, v int")
    counts = pivot(table, "row", "col", F.count(F.lit(1)), limit=3)
    assert counts.columns == ["row", "a", "b", "other", "other_", "missing"]
    got = {r[0]: tuple(r)[1:] for r in counts.collect()}
    assert got == {"r": (5, 4, None, 1, None), "s": (None, 1, 3, 1, 1), None: (1, None, None, None, None)}
    assert pivot(table, "row", "v", F.sum("v")).columns[1:] == ["1", "2", "4", "3", "5", "6", "7", "8"]
    assert pivot(table.limit(0), "row", "col", F.count(F.lit(1))).collect() == []


def test_cheapest_split_equals_trying_all():
    rng = random.Random(6)
    for _ in range(60):
        values = [round(rng.choice([7, 8, 9]) + rng.random(), 2) for _ in range(rng.randint(1, 9))]

        def cost(starts):
            eras = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)])]
            return round(sum(float(np.var(era)) * len(era) + 0.2 for era in eras), 9)

        splits = [[0, *breaks] for size in range(len(values))
                  for breaks in itertools.combinations(range(1, len(values)), size)]
        assert teams.cheapest_split(values, 0.2) == min(splits, key=lambda s: (cost(s), len(s), s))
    assert teams.cheapest_split([8.0] * 5, 0.2) == [0]


def test_eras_cover_each_history_once(spark, data_root):
    base = os.path.join(data_root, "odd")
    rates = teams.season_run_rates(teams.team_rows(tables.matches(spark, base))).groupBy("team").count()
    eras = teams.team_scoring_eras(spark, base)
    assert dict(map(tuple, rates.collect())) == dict(map(tuple, eras.groupBy("team").agg(
        F.sum("seasons")).collect()))
    assert eras.where("(era = 1) != (change is null)").isEmpty()


def test_batting_first_is_told_from_the_toss_alone(spark):
    # The home team's code is missing in every row; the toss winner is always B.
    rows = [(n, None, "B", "B", decision, winner, "Oval", "100/3", "90/9") for n, (decision, winner) in
            enumerate(itertools.product(("BAT FIRST", "BOWL FIRST"), ("A", "B")))]
    table = spark.createDataFrame(rows, "id long, home_team string, away_team string, toss_won string, decision "
                                        "string, winner string, venue_name string, first_inning_score string, "
                                        "second_inning_score string")
    for part, won in ((table.where("id in (1, 2)"), 1.0), (table.where("id in (0, 3)"), 0.0)):
        assert teams.venue_profile(part).first().bat_first_win_rate == won
        assert teams.chase_outcomes(part).first().success_rate == 1 - won


def test_top_chances_near_exact_ones():
    home, away = np.array([0, 1, 2, 3, 0]), np.array([1, 2, 3, 4, 4])
    points, order = np.array([4, 4, 2, 2, 2]), np.array([0, 1, 2, 3, 4])
    strength = np.array([0.7, 0.5, 0.4, 0.3, 0.6])
    exact = np.zeros(5)
    for wins in itertools.product((0, 1), repeat=5):
        chance, final = 1.0, points.copy()
        for won, a, b in zip(wins, home, away):
            share = strength[a] / (strength[a] + strength[b])
            chance *= share if won else 1 - share
            final[a if won else b] += 2
        exact[np.lexsort((order, -final))[:2]] += chance
    got = forecasts.top_chances(points, order, strength, home, away, 2, np.random.default_rng(1))
    assert np.abs(got - exact).max() < 0.03


def test_last_day_forecast_is_the_final_table(spark, data_root):
    base = os.path.join(data_root, "odd")
    chances = forecasts.playoff_chances(spark, base)
    last = chances.groupBy("league", "season").agg(F.max("match_date").alias("match_date"))
    final = chances.join(last, ["league", "season", "match_date"]).join(
        teams.league_standings(spark, base), ["league", "season", "team"])
    assert final.where("(top_four_chance = 1) != (position <= 4)").isEmpty() and final.count() > 0
    whole = chances.groupBy("league", "season", "match_date").agg(
        F.sum("top_four_chance").alias("places"), F.count("*").alias("teams"))
    assert whole.where("abs(places - least(teams, 4)) > 1e-6").isEmpty()


def test_adjusted_impact_equals_a_direct_solution(spark):
    rng = random.Random(8)
    sheets, games, rows, margins = [], [], [], []
    for match in range(60):
        squad = rng.sample(range(12), 6)
        home, away = rng.randint(100, 200), rng.randint(100, 200)
        games.append((match, "H", "A", home, away))
        row = [0.0] * 12 + [1.0]
        for place, player in enumerate(squad):
            row[player] = 1.0 if place < 3 else -1.0
            sheets.append((match, player, "H" if place < 3 else "A", True))
        rows.append(row)
        margins.append(home - away)
    games += [(60, None, "A", 1, 2), (61, "H", "A", None, 2)]
    sheets += [sheets[0], (60, 1, "A", True), (61, 99, "A", True), (5, 98, "H", False), (5, 97, "X", True)]
    got = impact.adjusted_impact(
        spark.createDataFrame(sheets, "match_id long, player_id long, team string, is_playing boolean"),
        spark.createDataFrame(games, "id long, home_team string, away_team string, home_runs int, away_runs int"))
    x = np.array(rows)
    expected = np.linalg.solve(x.T @ x + np.diag([100.0] * 12 + [0.0]), x.T @ np.array(margins))
    effects = {r.player_id: r.effect for r in got.collect()}
    assert effects == {player: pytest.approx(expected[player], abs=1e-5) for player in range(12)}


def test_refresh_replaces_tables(spark, data_root, tmp_path):
    base, path = os.path.join(data_root, "odd"), str(tmp_path / "warehouse")
    first = spark_rows(warehouse.refresh(spark, base, path))
    assert spark_rows(warehouse.refresh(spark, base, path)) == first
    assert len(first[1]) == 11
    rows = {name: count for name, count, _ in first[1]}
    assert warehouse.read_stored(spark, path, "balls").count() == rows["balls"]
    assert rows["matches"] == matches.match_summary_clean(spark, base).count()
    with pytest.raises(ValueError):
        warehouse.read_stored(spark, path, "nothing")


def test_failing_keys_are_stored(spark, data_root, tmp_path):
    base, path = os.path.join(data_root, "odd"), str(tmp_path / "failing")
    report = facts.check_feeds(*(tables.read_table(spark, base, name) for name in (
        "match_summary", "ball_by_ball", "bowling_scorecard", "dismissals", "team_sheets")), path)
    failed = {(r.table_name, r.rule): r.failed for r in report.collect() if r.failed}
    stored = spark.read.parquet(path)
    assert failed == {(r[0], r[1]): r[2] for r in stored.groupBy("table_name", "rule").agg(
        F.sum("surplus")).collect()}
    assert stored.where("match_id is null").isEmpty()
