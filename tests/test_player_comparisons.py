"""Players compared with each other: strengths freed from opponents, and batters who score alike."""

from __future__ import annotations

import random
from functools import reduce
from operator import add

import numpy as np
import pytest

from matchframe.plans import similarity, strengths
from matchframe.plans.similarity import SHARES

BALL = ("match_id long, innings_id int, comment_id int, batsman1_id long, bowler1_id long, runs int, "
        "isWide string, isNoball string")


def dense_factors(balls, caution):
    """Factors by setting every player in turn to the best value, many times over."""
    batters, bowlers = ({player: 1.0 for player in {ball[n] for ball in balls}} for n in (0, 1))
    mean = sum(runs for *_, runs in balls) / len(balls)
    for _ in range(3000):
        for own, others, one, other in ((batters, bowlers, 0, 1), (bowlers, batters, 1, 0)):
            runs, expected = dict.fromkeys(own, caution), dict.fromkeys(own, caution)
            for ball in balls:
                runs[ball[one]] += ball[2]
                expected[ball[one]] += mean * others[ball[other]]
            own.update({player: runs[player] / expected[player] for player in own})
    return batters, bowlers


def test_strengths_equal_a_dense_solution(spark):
    rng = random.Random(5)
    # Invented balls: batters 0 to 4 only meet bowlers 0 to 4, but for batter 9, who meets all.
    balls = [(batter, bowler, rng.choice([0, 0, 1, 1, 2, 4, 6][:3 + batter % 5])) for batter, bowler in
             [(rng.choice([*range(5 * side, 5 * side + 4), 9]), rng.randint(5 * side, 5 * side + 4))
              for side in (0, 1) for _ in range(150)]]
    rows = [(1, 1, n, *ball, None, "False") for n, ball in enumerate(balls)]
    rows += rows[:20]
    rows.append((1, 1, 1000, 77, 78, 5, "True", None))
    out = strengths.opponent_adjusted_strengths(spark.createDataFrame(rows, BALL)).collect()
    batters, bowlers = dense_factors(balls, 30.0)
    found = {(row.role, row.player_id): row for row in out}
    assert set(found) == {("batter", one) for one in batters} | {("bowler", one) for one in bowlers}
    for (role, player), row in found.items():
        own = [ball for ball in balls if ball[role == "bowler"] == player]
        assert (row.balls, row.runs) == (len(own), sum(ball[2] for ball in own))
        assert row.factor == pytest.approx({"batter": batters, "bowler": bowlers}[role][player], abs=1e-7)


def test_strengths_see_through_weak_opponents(spark):
    # Invented balls: batters 1 and 2 score alike, but 2 only meets the bowler whom batter 3 can't score off.
    balls = [(1, 1, 1)] * 400 + [(2, 2, 1)] * 400 + [(3, 1, 2)] * 400 + [(3, 2, 0)] * 400 + [(4, 1, 6)] * 2
    rows = [(1, 1, n, *ball, "False", "False") for n, ball in enumerate(balls)]
    out = strengths.opponent_adjusted_strengths(spark.createDataFrame(rows, BALL)).collect()
    factor = {row.player_id: row.factor for row in out if row.role == "batter"}
    assert factor[2] > 1.5 * factor[1]
    assert 1.0 < factor[4] < 1.5  # two lucky balls prove little


def test_strengths_are_not_broadcast(spark):
    balls = spark.createDataFrame([(1, 1, n, n % 3, n % 2, n % 5, None, None) for n in range(60)], BALL)
    found = strengths.opponent_adjusted_strengths(balls)
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


def test_strengths_without_balls_or_runs(spark):
    assert strengths.opponent_adjusted_strengths(spark.createDataFrame([], BALL)).count() == 0
    idle = spark.createDataFrame([(1, 1, 1, 5, 6, 0, None, None)], BALL)
    assert [tuple(row) for row in strengths.opponent_adjusted_strengths(idle).collect()] == [
        ("batter", 5, 1, 0, 1.0), ("bowler", 6, 1, 0, 1.0)]


@pytest.mark.parametrize("rows, block_size", [(0, 8), (1, 8), (7, 2), (400, 16), (400, 2048)])
def test_nearest_profiles_equal_comparing_all_pairs(spark, rows, block_size):
    rng = np.random.default_rng(rows)
    places = rng.dirichlet([1, 8, 8, 2, 2, 1], rows).round(2)
    places[rows // 2:rows // 2 + 60] = places[:1]  # many equal profiles
    profiles = [(int(7 * n), *map(float, place)) for n, place in enumerate(places)]
    schema = ", ".join(["batter_id long", *[f"{name} double" for name in SHARES]])
    found = similarity.nearest_profiles(spark.createDataFrame(profiles, schema), 10, block_size).collect()
    expected = {}
    for own in profiles:
        gaps = [(other[0], [(a - b) * (a - b) for a, b in zip(own[1:], other[1:])])
                for other in profiles if other[0] != own[0]]
        ranked = sorted((float(np.sqrt(reduce(add, squares))), other) for other, squares in gaps)[:10]
        expected.update({(own[0], rank): (other, distance) for rank, (distance, other) in enumerate(ranked, 1)})
    assert {(row.batter_id, row.rank): (row.similar_id, row.distance) for row in found} == expected
