"""Distinct counts from stored sketches."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchframe.operators.sketches import add_to_sketches, distinct_so_far
from matchframe.plans import deliveries
from matchframe.sources import tables


def test_batches_add_up_and_repeated_ones_change_nothing(spark, tmp_path):
    path = str(tmp_path / "sketches")
    rows = spark.range(60_000).select((F.col("id") % 2).alias("half"), (F.col("id") / 3).cast("long").alias("value"),
                                      F.lit(None).cast("string").alias("nothing"))
    seen = []
    for low, high in ((0, 12_000), (8_000, 20_000), (0, 12_000)):
        add_to_sketches(rows.where(F.col("value").between(low, high - 1)), ["half"], ["value", "nothing"], path)
        seen.append({row.half: (row.value, row.nothing)
                     for row in distinct_so_far(spark, path, ["half"], ["value", "nothing"]).collect()})
    assert set(seen[0]) == {0, 1, None} and seen[1] == seen[2]
    for counts, exact in zip(seen, (12_000, 20_000)):
        assert all(abs(value - exact) < 0.03 * exact and nothing == 0 for value, nothing in counts.values())


def test_season_sketches_are_near_the_exact_counts(spark, data_root):
    base_dir = f"{data_root}/sf0.001"
    balls = deliveries.balls_with_season(tables.balls(spark, base_dir))
    exact = {row[0]: row[1:] for row in balls.rollup("season").agg(
        *[F.count_distinct(name) for name in deliveries.SKETCHED]).collect()}
    found = {row[0]: row[1:] for row in deliveries.season_sketches(spark, base_dir).collect()}
    assert set(found) == set(exact)
    assert all(abs(a - b) <= 0.03 * b for season in exact for a, b in zip(found[season], exact[season]))
