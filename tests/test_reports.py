"""Reports without exact SQL, checked against brute force, round trips or stated bounds."""

from __future__ import annotations

import os
import random
import tempfile
from datetime import datetime, timedelta

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators.merge import merge_into, read_keyed_table
from matchframe.plans import deliveries, exploration, matches, models, ratings, teams
from matchframe.sources.csv import read_csv_with_missing_tokens
from matchframe.sources.schemas import BALL_BY_BALL_SCHEMA, DISMISSALS_SCHEMA
from matchframe.streaming import live


def _duck(sql: str, base_dir: str):
    con = duckdb.connect()
    for name in ("match_summary", "ball_by_ball", "bowling_scorecard"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base_dir}/{name}.parquet')")
    return con.execute(sql).fetchall()


def test_team_history_counts_with_one_hot_team(spark):
    # One team plays most matches, across many years and several per day.
    rng = random.Random(1)
    rows, start = [], datetime(2008, 1, 1)
    for m in range(1500):
        when = start + timedelta(days=rng.randint(0, 16 * 365), hours=rng.choice([10, 14]))
        team = "HOT" if m % 3 else rng.choice(["A", "B"])
        won = rng.choice([True, False, None])
        rows.append((m, team, when, won))
    df = spark.createDataFrame(rows, "match_id long, team string, start_date timestamp, won boolean")
    prior = {(r["match_id"], r["team"]): r for r in teams.prior_win_probability(df).collect()}
    form = {(r["match_id"], r["team"]): r for r in teams.recent_form(df).collect()}
    for team in ("HOT", "A", "B"):
        history = sorted((r for r in rows if r[1] == team), key=lambda r: (r[2], r[0]))
        for i, (m, _, _, _) in enumerate(history):
            earlier = [r[3] for r in history[:i]]
            wins, decided = sum(1 for w in earlier if w), sum(1 for w in earlier if w is not None)
            got = prior[(m, team)]
            assert (got["prior_wins"], got["prior_decided"]) == (wins, decided)
            assert got["win_probability"] == pytest.approx((wins + 1) / (decided + 2))
            last = earlier[-5:]
            f = form[(m, team)]
            assert (f["previous_matches"], f["previous_wins"], f["previous_no_result"]) == (
                len(last), sum(1 for w in last if w), sum(1 for w in last if w is None))


def test_elo_matches_a_replay(spark, data_root):
    base = os.path.join(data_root, "odd")
    got = {r["team"]: r for r in ratings.team_elo_ratings(spark, base).collect()}
    games = _duck("SELECT home_team, away_team, winner FROM match_summary WHERE home_team IS NOT "
                  "NULL AND away_team IS NOT NULL AND winner IS NOT NULL ORDER BY start_date, id",
                  base)
    rating: dict[str, float] = {}
    for home, away, winner in games:
        rh, ra = rating.get(home, 1500.0), rating.get(away, 1500.0)
        delta = 20 * ((winner == home) - 1 / (1 + 10 ** ((ra - rh) / 400)))
        rating[home], rating[away] = rh + delta, ra - delta
    assert set(got) >= set(rating)
    for team, value in rating.items():
        assert got[team]["rating"] == pytest.approx(value, abs=1e-9)


def test_bradley_terry_is_a_stationary_point(spark, data_root):
    base = os.path.join(data_root, "odd")
    strengths = {r["team"]: np.exp(r["log_strength"])
                 for r in ratings.team_strength_bradley_terry(spark, base).collect()}
    games = _duck("SELECT winner, CASE WHEN winner = home_team THEN away_team ELSE home_team END "
                  "FROM match_summary WHERE home_team IS NOT NULL AND away_team IS NOT NULL "
                  "AND winner IN (home_team, away_team)", base)
    grad = {t: 1 - 2 * s / (1 + s) for t, s in strengths.items()}
    for w, l in games:
        sw, sl = strengths[w], strengths[l]
        grad[w] += sl / (sw + sl)
        grad[l] -= sl / (sw + sl)
    assert max(abs(g) for g in grad.values()) < 1e-8


def test_approximate_reports_stay_within_bounds(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    exact = {r["season"]: r for r in deliveries.distinct_batters_per_season(spark, base).collect()}
    for r in deliveries.approx_distinct_batters_per_season(spark, base).collect():
        e = exact[r["season"]]
        assert abs(r["approx_batsman1_names"] - e["batsman1_name_count"]) <= 0.05 * e["batsman1_name_count"]
        assert abs(r["approx_batsman2_names"] - e["batsman2_name_count"]) <= 0.05 * e["batsman2_name_count"]
    counts = dict(_duck("SELECT batsman1_id, count(*) FROM (SELECT DISTINCT * FROM ball_by_ball) "
                        "GROUP BY batsman1_id", base))
    total = sum(counts.values())
    got = {r["batter_id"]: r["approx_balls"]
           for r in deliveries.approx_frequent_strikers(spark, base).collect()}
    assert {b for b, n in counts.items() if n >= 0.01 * total} <= set(got)
    for b, n in got.items():
        assert counts[b] >= 0.009 * total and abs(n - counts[b]) <= 0.001 * total
    box = exploration.approx_box_stats(spark, base).collect()
    assert {r["column_name"] for r in box} == {"total_score", "score_difference",
                                               "total_boundaries", "boundaries_difference"}
    featured = {c: [] for c in ("total_score", "total_boundaries")}
    for row in matches.featured(spark, base).select(*featured).collect():
        for c in featured:
            if row[c] is not None:
                featured[c].append(row[c])
    for r in box:
        if r["column_name"] not in featured:
            continue
        values = sorted(featured[r["column_name"]])
        n = len(values)
        assert r["count"] == n
        for p, q in ((0.25, r["q1"]), (0.5, r["median"]), (0.75, r["q3"])):
            ranks = [i for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(i - (n - 1) * p) for i in ranks) <= 0.01 * n


def test_models_score_held_out_seasons(spark, data_root):
    base = os.path.join(data_root, "sf0.01")
    outcome = models.match_outcome(spark, base).collect()
    assert outcome and all(r["season"] >= models.HOLDOUT_FROM for r in outcome)
    assert all(0 <= r["accuracy"] <= 1 and r["log_loss"] > 0 for r in outcome)
    totals = models.innings_total(spark, base).collect()
    assert totals and all(r["season"] >= models.HOLDOUT_FROM for r in totals)
    late = [r for r in totals if r["over"] >= 15]
    early = [r for r in totals if r["over"] <= 5]
    assert np.mean([r["mae"] for r in late]) < np.mean([r["mae"] for r in early])


def test_csv_reader_handles_quotes_line_breaks_and_tokens(spark):
    folder = tempfile.mkdtemp(prefix="csv-test-")
    # Made-up rows for the test: a quoted line break, doubled quotes, padded text and
    # several spellings of a missing value.
    text = ('id,season,note,points\n'
            '1,2021,"two\nlines",NA\n'
            '2,#N/A,"say ""hi""",3.5\n'
            '3,2022, padded ,n/a\n'
            '4,,null,\n')
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as f:
        f.write(text)
    from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType
    schema = StructType([StructField("id", LongType()), StructField("season", IntegerType()),
                         StructField("note", StringType()), StructField("points", DoubleType())])
    rows = read_csv_with_missing_tokens(spark, folder, schema).orderBy("id").collect()
    assert [tuple(r) for r in rows] == [(1, 2021, "two\nlines", None), (2, None, 'say "hi"', 3.5),
                                        (3, 2022, " padded ", None), (4, None, None, None)]


def test_keyed_merge_replaces_inserts_and_is_idempotent(spark):
    path = f"{tempfile.mkdtemp(prefix='merge-test-')}/table"
    stored = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], "id long, v string")
    merge_into(stored, path, 0)
    batch = spark.createDataFrame([(2, "B"), (4, "d"), (4, "d")], "id long, v string")
    for change in (1, 1, 2):
        merge_into(batch, path, change)
        got = sorted(tuple(r) for r in read_keyed_table(spark, path, ["id"]).collect())
        assert got == [(1, "a"), (2, "B"), (3, "c"), (4, "d")]


def test_keyed_merge_survives_a_stop_while_writing(spark):
    path = f"{tempfile.mkdtemp(prefix='merge-test-')}/table"
    first = spark.createDataFrame([(n, "old") for n in range(20)], "id long, v string")
    second = first.where("id >= 10").withColumn("v", F.lit("new"))
    broken = F.when(F.col("id") == 15, F.raise_error(F.lit("stopped"))).otherwise(F.col("v"))
    for change, batch in enumerate([first, second]):
        with pytest.raises(Exception, match="stopped"):
            merge_into(batch.withColumn("v", broken), path, change)
        # Part of the batch had reached the table before the stop.
        merge_into(batch.where("id % 3 = 0"), path, change)
        merge_into(batch, path, change)
    got = sorted(tuple(r) for r in read_keyed_table(spark, path, ["id"]).collect())
    assert got == [(n, "old" if n < 10 else "new") for n in range(20)]


def _ball(match, innings, comment, runs, wicket=None, wide="False", batter=7, bowler=9):
    row = {f.name: None for f in BALL_BY_BALL_SCHEMA.fields}
    row.update(match_id=match, innings_id=innings, comment_id=comment, runs=runs,
               wicket_id=wicket, isWide=wide, isNoball="False", isBoundary="False",
               batsman1_id=batter, batsman1_runs=comment, batsman1_balls=comment,
               bowler1_id=bowler, season="2023", over=1, ball=comment, home_team="H",
               away_team="A", batting_team="H")
    return tuple(row[f.name] for f in BALL_BY_BALL_SCHEMA.fields)


@pytest.mark.parametrize("aggregate, key, expected", [
    (live.innings_scores, live.INNINGS_SCORE_KEY,
     [(1, 1, 11, 1, 3, 0.3), (2, 1, 2, 0, 1, 0.1)]),
    (live.batting_cards, live.BATTING_CARD_KEY,
     [(1, 1, 7, 4, 4, 0, 0), (2, 1, 7, 1, 1, 0, 0)]),
    (live.bowler_figures, live.BOWLER_FIGURES_KEY,
     [(1, 1, 9, 3, 0.3, 11, 1, 1, 1, 0), (2, 1, 9, 1, 0.1, 2, 0, 0, 0, 0)])])
def test_stream_counts_late_copies_once_across_a_restart(spark, aggregate, key, expected):
    folder = tempfile.mkdtemp(prefix="stream-test-")
    landing, table, checkpoint = f"{folder}/landing", f"{folder}/table", f"{folder}/ck"
    first = [_ball(1, 1, 1, 4), _ball(1, 1, 2, 1, wide="True"), _ball(1, 1, 3, 0, "7.0")]
    late = [_ball(1, 1, 1, 4), _ball(1, 1, 4, 6), _ball(2, 1, 1, 2), _ball(1, 1, 3, 0, "7.0")]
    for name, balls in (("a", first), ("b", late)):
        spark.createDataFrame(balls, BALL_BY_BALL_SCHEMA).write.parquet(f"{landing}/{name}")
        stream = live.read_ball_stream(spark, f"{landing}/*")
        live.start_state_table(aggregate(stream), table, checkpoint,
                               available_now=True).awaitTermination()
    got = sorted(tuple(r) for r in read_keyed_table(spark, table, key).collect())
    assert got == expected


def test_core_reports_stay_in_the_jvm_and_prune_columns(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    for job in (teams.league_standings, deliveries.batter_deliveries_per_match,
                exploration.describe_numeric):
        plan = job(spark, base)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    plan = deliveries.distinct_batters_per_season(spark, base)._jdf.queryExecution() \
        .executedPlan().toString()
    assert "ReadSchema: struct<season:string,batsman1_name:string,batsman2_name:string>" in plan \
        or "season:string,batsman1_name:string,batsman2_name:string" in plan
    # De-duplication keyed by innings feeds the per-innings aggregate without a second shuffle.
    from matchframe.plans.cards import batting_card
    from matchframe.sources import tables
    card = batting_card(tables.balls(spark, base), tables.matches(spark, base)).where(
        F.col("runs") > 0)
    text = card._jdf.queryExecution().executedPlan().toString()
    ball_side = text.split("Scan parquet")[0]
    assert ball_side.count("Exchange hashpartitioning(match_id") >= 1


def test_ingest_stores_typed_rows_and_counts(spark, data_root):
    base = os.path.join(data_root, "odd")
    folder = tempfile.mkdtemp(prefix="ingest-test-")
    stored, counts = deliveries.ingest_deliveries(
        spark.read.parquet(f"{base}/ball_by_ball.parquet"), f"{folder}/balls")
    raw_rows, dropped = _duck(
        "SELECT count(*), count(*) FILTER (WHERE TRY_CAST(trim(season) AS DECIMAL(38,10)) IS NULL) "
        "FROM ball_by_ball", base)[0]
    row = counts.collect()[0]
    assert (row["raw_rows"], row["dropped_rows"]) == (raw_rows, dropped)
    assert stored.count() == raw_rows - dropped
    assert dict(stored.dtypes)["season"] == "int" and dict(stored.dtypes)["isWide"] == "boolean"


def test_quarantine_stores_clean_rows_and_a_report(spark):
    folder = tempfile.mkdtemp(prefix="quarantine-test-")
    rows = [_ball(1, 1, 1, 4), _ball(1, 1, 1, 4), _ball(1, 1, 2, 0), _ball(9, 1, 1, 1)]
    raw = spark.createDataFrame(rows, BALL_BY_BALL_SCHEMA)
    # Made-up bad rows for the test: a flag that is neither True nor False, an over out of
    # range and a season that is not a number.
    raw = raw.withColumn("isWide", F.when(F.col("comment_id") == 2, F.lit("maybe"))
                         .otherwise(F.col("isWide")))
    raw = raw.unionByName(spark.createDataFrame([_ball(1, 2, 5, 0)], BALL_BY_BALL_SCHEMA)
                          .withColumn("over", F.lit(21)))
    raw = raw.unionByName(spark.createDataFrame([_ball(1, 2, 6, 0)], BALL_BY_BALL_SCHEMA)
                          .withColumn("season", F.lit("NA")))
    matches = spark.createDataFrame([(1,)], "id long")
    got = deliveries.quarantine_balls(raw, matches, f"{folder}/checked")
    reasons = {(r["match_id"], r["innings_id"], r["comment_id"]): r["reason"] for r in got.collect()}
    assert reasons == {(1, 1, 2): "bad_flag", (9, 1, 1): "unknown_match",
                       (1, 2, 5): "over_out_of_range", (1, 2, 6): "season_not_numeric"}
    report = {r["reason"]: r["balls"] for r in spark.read.parquet(f"{folder}/checked_report").collect()}
    assert report == {"bad_flag": 1, "unknown_match": 1, "over_out_of_range": 1,
                      "season_not_numeric": 1}
    clean = spark.read.parquet(f"{folder}/checked").where("outcome = 'clean'")
    assert clean.count() == 1


def test_exploration_report_repeats_its_sections_results(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    report = exploration.match_exploration_report(spark, base).cache()
    sections = {r["section"] for r in report.select("section").distinct().collect()}
    assert sections >= {"schema", "missing", "distinct", "numeric", "categorical", "temporal",
                        "value_counts", "histogram", "box", "correlation", "crosstab",
                        "pivot_mean", "mean_by_winner", "box_by_winner", "points_by_winner",
                        "pair_grid"}
    winners = dict(_duck("SELECT winner, count(*) FROM match_summary WHERE winner IS NOT NULL "
                         "AND first_inning_score IS NOT NULL GROUP BY winner", base))
    rows = report.where("section = 'value_counts' and column_name = 'winner'").collect()
    assert {r["item"]: int(r["value"]) for r in rows} == winners
    means = dict(_duck("SELECT winner, avg(home_runs + away_runs) FROM match_summary WHERE winner "
                       "IS NOT NULL AND first_inning_score IS NOT NULL GROUP BY winner", base))
    rows = report.where("section = 'mean_by_winner'").collect()
    assert {r["item"]: float(r["value"]) for r in rows} == pytest.approx(means)
    outliers = exploration.iqr_outliers(spark, base).count()
    assert report.where("section = 'outliers'").count() == outliers
    report.unpersist()


def test_match_validation_names_every_broken_rule(spark, tmp_path):
    # Matches made up for the test, each with its own faults.
    good = ("HOM", "AWY", "150/3", "149", "2021-04-09T14:00Z", "2021-04-09T17:30:00Z", "HOM")
    rows = {1: (good, set()),
            2: ((None, *good[1:]), {"missing_team"}),
            3: (("HOM", "AWY", None, "12/", *good[4:]), {"missing_first_score", "bad_score"}),
            4: ((*good[:4], "2021-02-30T14:00Z", None, None), {"bad_date"}),
            5: ((*good[:5], "2021-04-09T13:59Z", "OTH"), {"ends_before_start", "winner_not_in_match"}),
            6: ((*good[:4], "2021-04-09 14:00", "soon", "AWY"), {"bad_date"}),
            7: ((*good[:2], "150/3\n", None, good[4], None, None), {"bad_score"})}
    raw = spark.createDataFrame(
        [(i, *values) for i, (values, _) in rows.items()],
        "id long, home_team string, away_team string, first_inning_score string,"
        " second_inning_score string, start_date string, end_date string, winner string")
    path = str(tmp_path / "checked")
    broken = matches.quarantine_matches(raw, path).collect()
    assert len(broken) == len({tuple(r) for r in broken})
    assert {tuple(r) for r in broken} == {(i, r) for i, (_, rules) in rows.items() for r in rules}
    clean = spark.read.parquet(path).where("outcome = 'clean'")
    assert [r["id"] for r in clean.collect()] == [1]
    with pytest.raises(Exception, match="is not a date and time"):
        matches.checked_matches(raw, strict=True).collect()


def test_wicket_log_waits_for_both_records(spark, tmp_path):
    # Wickets made up for the test: one whose records arrive in either order, with late copies.
    def deliver(feed, name, rows, schema):
        (spark.createDataFrame([{f.name: r.get(f.name) for f in schema} for r in rows], schema)
         .coalesce(1).write.parquet(f"{tmp_path}/{feed}/{name}"))

    def run():
        balls = live.read_ball_stream(spark, f"{tmp_path}/balls/*")
        fallen = live.read_ball_stream(spark, f"{tmp_path}/dismissals/*", schema=DISMISSALS_SCHEMA)
        live.start_log(live.wicket_log(balls, fallen), f"{tmp_path}/log", f"{tmp_path}/progress",
                       available_now=True).awaitTermination()
        return sorted(r["comment_id"] for r in spark.read.parquet(f"{tmp_path}/log").collect())

    ball = lambda n, wicket="7.0": {"match_id": 1, "innings_id": 1, "comment_id": n, "wicket_id": wicket}
    how = lambda n: {"match_id": 1, "innings_id": 1, "comment_id": n, "batter_id": 7, "kind": "lbw"}
    deliver("balls", "a", [ball(1), ball(2), ball(3, None)], BALL_BY_BALL_SCHEMA)
    deliver("dismissals", "a", [how(2), how(3), how(4)], DISMISSALS_SCHEMA)
    assert run() == [2]
    deliver("balls", "b", [ball(2), ball(4)], BALL_BY_BALL_SCHEMA)
    deliver("dismissals", "b", [how(1), how(2)], DISMISSALS_SCHEMA)
    assert run() == [1, 2, 4]
