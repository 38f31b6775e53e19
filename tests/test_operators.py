"""Generic operators against brute-force results on small generated tables."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchframe.operators import cleaning
from matchframe.operators.distributions import box_stats, histogram, pair_grid
from matchframe.operators.profiling import (correlation, describe_categorical, describe_numeric,
                                             describe_temporal, distinct_counts)
from matchframe.operators.quantiles import approx_quantiles, exact_quantiles
from matchframe.operators.ranking import rank_desc, top_per_group


def _groups(seed: int = 7):
    rng = random.Random(seed)
    rows = []
    # A hot group holding most rows, a group with one value, a constant group, and a
    # continuous group; NULL values are mixed in.
    for _ in range(3000):
        rows.append(("hot", float(rng.randint(0, 400))))
    rows.append(("single", 42.0))
    rows += [("constant", 5.0)] * 17
    rows += [("wide", rng.uniform(-1e6, 1e6)) for _ in range(500)]
    rows += [("hot", None), ("wide", None), ("nulls", None)]
    return rows


@pytest.mark.parametrize("chunks", [1024, 3])
def test_exact_quantiles_match_numpy(spark, chunks):
    rows = _groups()
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, chunks=chunks).collect()}
    assert set(got) == {"hot", "single", "constant", "wide"}
    for g in got:
        values = np.array([v for k, v in rows if k == g and v is not None])
        assert got[g]["n"] == len(values)
        for p in probs:
            expected = np.percentile(values, p * 100, method="linear")
            assert got[g][f"q{round(p * 1000):04d}"] == pytest.approx(expected, rel=1e-9, abs=1e-9)


def test_approx_quantiles_rank_error(spark):
    rows = [("hot", float(v)) for v in range(10_000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = approx_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], accuracy=1000).collect()[0]
    for p, name in [(0.25, "q0250"), (0.5, "q0500"), (0.75, "q0750")]:
        assert abs(got[name] - (len(rows) - 1) * p) <= 0.01 * len(rows)


def test_histogram_matches_edges(spark):
    rng = random.Random(3)
    vals = [rng.randint(-37, 211) for _ in range(999)] + [None]
    df = spark.createDataFrame([(v, 7) for v in vals], "x int, c int")
    got = {(r["column_name"], r["bin"]): r for r in histogram(df, ["x", "c"], 30).collect()}
    assert len(got) == 60
    present = [v for v in vals if v is not None]
    lo, hi = min(present), max(present)
    width = (hi - lo) / 30
    for i in range(30):
        start, end = lo + i * width, lo + (i + 1) * width
        expected = sum(1 for v in present if start <= v < end or (i == 29 and v == hi))
        assert got[("x", i)]["count"] == expected
    # A constant column spans [value - 0.5, value + 0.5].
    assert got[("c", 0)]["bin_start"] == 6.5 and got[("c", 29)]["bin_end"] == pytest.approx(7.5)
    assert sum(got[("c", i)]["count"] for i in range(30)) == len(vals)


def test_pair_grid_diagonal_equals_histogram(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), rng.choice([None, rng.randint(-9, 9)])) for _ in range(400)]
    df = spark.createDataFrame(rows, "a int, b int")
    grid = pair_grid(df, ["a", "b"], 30)
    hist = histogram(df, ["a", "b"], 30).where("count > 0")
    diag = grid.where("col_x = col_y").select(F.col("col_x").alias("column_name"),
                                             F.col("bin_x").alias("bin"), "count")
    assert sorted(diag.collect()) == sorted(hist.select("column_name", "bin", "count").collect())
    both = sum(1 for a, b in rows if a is not None and b is not None)
    assert grid.where("col_x = 'a' AND col_y = 'b'").agg(F.sum("count")).first()[0] == both


def test_box_stats_whiskers_and_outliers(spark):
    values = [1, 2, 3, 4, 5, 6, 7, 8, 100, -50, None]
    df = spark.createDataFrame([(v,) for v in values], "x int")
    row = box_stats(df, ["x"]).collect()[0]
    present = np.array([v for v in values if v is not None], dtype=float)
    q1, q3 = np.percentile(present, 25), np.percentile(present, 75)
    low, high = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    assert row["lower_whisker"] == present[present >= low].min()
    assert row["upper_whisker"] == present[present <= high].max()
    assert row["outliers"] == int(((present < low) | (present > high)).sum())


def test_correlation_and_describe_handle_large_and_constant_columns(spark):
    rng = random.Random(11)
    rows = [(5_000_000_000_000 + i, float(rng.gauss(0, 1)), 3, rng.choice([None, i % 7]))
            for i in range(300)]
    df = spark.createDataFrame(rows, "id bigint, g double, k int, m int")
    r = {(x["col_x"], x["col_y"]): x["r"] for x in correlation(df).collect()}
    ids = np.array([row[0] for row in rows], dtype=float)
    g = np.array([row[1] for row in rows])
    assert r[("id", "g")] == pytest.approx(np.corrcoef(ids, g)[0, 1], abs=1e-12)
    assert r[("id", "k")] is None and r[("k", "k")] is None
    assert r[("g", "g")] == pytest.approx(1.0)
    pairs = [(row[0], row[3]) for row in rows if row[3] is not None]
    expected = np.corrcoef([p[0] for p in pairs], [p[1] for p in pairs])[0, 1]
    assert r[("m", "id")] == pytest.approx(expected, abs=1e-12)
    std = {x["column_name"]: x["std"] for x in describe_numeric(df).collect()}
    assert std["id"] == pytest.approx(np.std(ids, ddof=1), rel=1e-12)
    assert std["k"] == 0.0


def test_correlation_judges_each_column_by_its_own_scale(spark):
    rng = np.random.default_rng(8)
    ids, rates = rng.integers(0, 10**8, 1000), rng.random(1000) / 100
    df = spark.createDataFrame([(int(i), float(r), 7.5) for i, r in zip(ids, rates)],
                               "id long, rate double, same double")
    r = {(x["col_x"], x["col_y"]): x["r"] for x in correlation(df).collect()}
    assert abs(r["id", "rate"] - np.corrcoef(ids, rates)[0, 1]) < 1e-9
    assert r["id", "same"] is None and r["same", "rate"] is None


def test_leaders_keep_ties_and_skip_null_groups(spark):
    rows = [(1, "a", 5), (1, "b", 5), (1, "c", 2), (2, "d", None), (None, "e", 9), (3, "f", 0)]
    df = spark.createDataFrame(rows, "season int, who string, v int")
    top = {(r["season"], r["who"]) for r in top_per_group(df, ["season"], "v").collect()}
    assert top == {(1, "a"), (1, "b"), (3, "f"), (None, "e")}
    ranked = {r["who"]: r["rank"] for r in rank_desc(df, ["season"], "v").collect()}
    assert ranked == {"a": 1, "b": 1, "c": 3, "d": None, "e": 1, "f": 1}


def test_profiles_of_an_empty_table_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], "a int, b string, t timestamp")
    assert {tuple(r) for r in distinct_counts(empty).collect()} == {("a", 0), ("b", 0), ("t", 0)}
    assert describe_numeric(empty).select("column_name", "count", "q50").collect() \
        == [("a", 0, None)]
    assert [tuple(r) for r in describe_categorical(empty).collect()] == [("b", 0, 0, None, None)]
    assert [tuple(r) for r in describe_temporal(empty, ["t"]).collect()] \
        == [("t", 0, 0, None, None, None, None)]


def test_a_task_de_duplicates_a_bounded_number_of_rows(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 10)
    rows = spark.range(1000).selectExpr("id % 500 AS match_id", "'x' AS name")
    unique = cleaning.deduplicate(rows, ["match_id"])
    assert unique.rdd.getNumPartitions() == 100
    assert unique.count() == 500


def test_feeds_just_over_a_task_are_not_gathered_in_one(spark, monkeypatch):
    monkeypatch.setattr(cleaning, "PARTITION_ROWS", 600)
    rows = spark.range(1000).withColumnRenamed("id", "match_id")
    counted = cleaning.cluster_rows(rows, ["match_id"]).groupBy("match_id").count()
    assert counted.rdd.getNumPartitions() == max(2, spark.sparkContext.defaultParallelism)


@pytest.mark.parametrize("most_broadcast", [100, 1])
def test_only_rows_of_repeated_keys_are_shuffled(spark, monkeypatch, most_broadcast):
    monkeypatch.setattr(cleaning, "MOST_BROADCAST", most_broadcast)
    rows = spark.range(0, 1000, 1, 4).selectExpr("nullif(id % 990, 5) AS a", "1 AS b", "'x' AS name")
    unique = cleaning.deduplicate_in_place(rows, ["a", "b"])
    assert unique.columns == rows.columns
    assert sorted(map(str, unique.collect())) == sorted(map(str, rows.distinct().collect()))
    stay = unique.rdd.getNumPartitions() > 4  # the partitions as read, besides those of the copies
    assert stay == (most_broadcast == 100)
