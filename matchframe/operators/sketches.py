"""Distinct counts that grow with a feed: stored sketches per group, merged when they are read."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Sketches of 2 ** 14 registers are off by about 0.8 % (standard error).
REGISTER_BITS = 14


def add_to_sketches(batch: DataFrame, by: Sequence[str], columns: Sequence[str], path: str) -> None:
    """Sum up one batch as a sketch per group and column, and append these to the table at `path`.

    Earlier batches aren't read. Adding a batch twice changes no count, so a stopped run can be repeated.
    """
    batch.groupBy(*by).agg(*[F.hll_sketch_agg(name, REGISTER_BITS).alias(name) for name in columns]).coalesce(
        1).write.mode("append").parquet(path)


def distinct_so_far(spark: SparkSession, path: str, by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Estimated distinct values of each column over all batches: per group, and in total.

    `by` may name some of the columns that the sketches were grouped by. The total has a null in all of
    them, as have totals over the later ones. Null values aren't counted.
    """
    return spark.read.parquet(path).rollup(*by).agg(
        *[F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name) for name in columns])
