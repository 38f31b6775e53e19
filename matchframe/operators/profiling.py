"""Column profiles: schema, missing and distinct counts, summaries and correlations.

Each profile reads the table once. Wide tables are profiled with one aggregate whose single
result row is unpivoted, or by unpivoting to ``(column_name, value)`` and aggregating with
map-side combining, never with one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, IntegerType, LongType, StringType

from matchframe.operators.quantiles import exact_quantiles, quantile_column
from matchframe.operators.summaries import long_values

QUARTILES = (0.25, 0.5, 0.75)


def _rows_from_aggregate(agg_row: DataFrame, fields: list[Column]) -> DataFrame:
    """Turn the single row of a wide aggregate into one row per struct in ``fields``."""
    return agg_row.select(F.inline(F.array(*fields)))


def numeric_columns(df: DataFrame) -> list[str]:
    """Columns of type int, bigint or double (in table order)."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, (IntegerType, LongType, DoubleType))]


def string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _for_each_column(summary: DataFrame, cols: Sequence[str], counts: Sequence[str]) -> DataFrame:
    """``summary`` with a row for every one of ``cols``: columns it lacks, as those of an empty
    table, get 0 in ``counts`` and NULL elsewhere."""
    names = summary.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(c) for c in cols])).alias("column_name"))
    return names.join(summary, "column_name", "left").fillna(0, list(counts))


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def schema_profile(df: DataFrame) -> DataFrame:
    """Position (from 1), name, Spark SQL type name and non-null count of every column."""
    fields = df.schema.fields
    agg = df.agg(*[F.count(F.col(f.name)).alias(f"c{i}") for i, f in enumerate(fields)])
    return _rows_from_aggregate(agg, [
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"c{i}").alias("non_null_count"))
        for i, f in enumerate(fields)])


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column: NULL, and also NaN in floating-point columns."""
    names = df.columns
    agg = df.agg(*[F.count_if(_missing(df, n)).alias(f"c{i}") for i, n in enumerate(names)])
    return _rows_from_aggregate(agg, [
        F.struct(F.lit(n).alias("column_name"), F.col(f"c{i}").alias("missing_values"))
        for i, n in enumerate(names)])


def _comparable_text(df: DataFrame, name: str) -> Column:
    """Text form of a value that is equal exactly when the values are equal."""
    c = F.col(name)
    data_type = df.schema[name].dataType
    if isinstance(data_type, (DoubleType, FloatType)):
        c = F.when(F.isnan(c), F.lit(None)).when(c == 0, F.lit(0.0)).otherwise(c)
    return c.cast("string")


def distinct_counts(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Exact number of distinct non-null values per column."""
    cols = list(cols or df.columns)
    fields = [F.struct(F.lit(c).alias("column_name"), _comparable_text(df, c).alias("value"))
              for c in cols]
    pairs = df.select(F.inline(F.array(*fields))).distinct()
    counts = pairs.groupBy("column_name").agg(F.count("value").alias("unique_values"))
    return _for_each_column(counts, cols, ["unique_values"])


def describe_numeric(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample standard deviation, min, quartiles and max per numeric column.

    All statistics come from one pass that counts each column's distinct values; a column
    without values gets count 0 and NULL elsewhere."""
    cols = list(cols or numeric_columns(df))
    summary = exact_quantiles(long_values(df, cols, as_string=False), ["column_name"],
                              "value", QUARTILES)
    return _for_each_column(summary, cols, ["n"]).select(
        "column_name", F.col("n").alias("count"), "mean", "std", "min",
        *[F.col(quantile_column(p)).alias(name)
          for p, name in zip(QUARTILES, ("q25", "q50", "q75"))], "max")


def _top_values(long: DataFrame) -> DataFrame:
    """Per column: count, distinct count, most frequent value (ties to the smallest) and its
    frequency, plus the smallest and largest value."""
    freq = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("__n"))
    present = F.col("value").isNotNull()
    best = F.min(F.when(present, F.struct((-F.col("__n")).alias("neg"), F.col("value"))))
    return freq.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(present, F.col("__n"))), F.lit(0)).cast("bigint").alias("count"),
        F.count("value").alias("unique"),
        best.alias("__best"), F.min("value").alias("first"), F.max("value").alias("last"))


def describe_categorical(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, distinct count, top value (ties to the smallest) and its frequency per column."""
    cols = list(cols or string_columns(df))
    tops = _for_each_column(_top_values(long_values(df, cols)), cols, ["count", "unique"])
    return tops.select("column_name", "count", "unique", F.col("__best.value").alias("top"),
                       (-F.col("__best.neg")).alias("freq"))


def describe_temporal(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """As :func:`describe_categorical` for timestamps, plus the first and last value."""
    fields = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols]
    tops = _for_each_column(_top_values(df.select(F.inline(F.array(*fields)))), cols,
                            ["count", "unique"])
    return tops.select("column_name", "count", "unique", F.col("__best.value").alias("top"),
                       (-F.col("__best.neg")).alias("freq"), "first", "last")


def _pair_moments(ncols: int):
    """Per-partition sums for every column pair (i <= j) over rows where both are present:
    count, sum of x_i, sum of x_j, sums of squares and the cross product, from masked matrix
    products in NumPy. One output row per pair and partition."""
    import numpy as np
    import pandas as pd

    upper = np.triu_indices(ncols)

    def moments(batches):
        n = sx = sxx = sxy = None
        for batch in batches:
            x = batch.to_numpy(dtype="float64", na_value=np.nan)
            present = ~np.isnan(x)
            x0 = np.where(present, x, 0.0)
            m = present.astype("float64")
            parts = (m.T @ m, x0.T @ m, (x0 * x0).T @ m, x0.T @ x0)
            if n is None:
                n, sx, sxx, sxy = parts
            else:
                n, sx, sxx, sxy = (a + b for a, b in zip((n, sx, sxx, sxy), parts))
        if n is None:
            return
        i, j = upper
        yield pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"),
                            "n": n[i, j], "a": sx[i, j], "b": sx.T[i, j],
                            "aa": sxx[i, j], "bb": sxx.T[i, j], "ab": sxy[i, j]})

    return moments


def correlation(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of columns, diagonal included, over the rows
    where both are non-null; NULL with fewer than two such rows or a constant column.

    Values are first centred on their column mean (a scalar subquery), which keeps the sums
    of squares free of cancellation for large values such as ids. Each partition then reduces
    its rows to pairwise sums with matrix products, and a grouped sum over those small
    partial tables gives the totals; no row is ever paired with another row.
    """
    cols = list(cols or numeric_columns(df))
    x = {c: F.col(c).cast("double") for c in cols}
    means = df.agg(F.struct(*[F.avg(x[c]).alias(f"m{i}") for i, c in enumerate(cols)])
                   .alias("m")).scalar()
    # The subquery is bound to one struct column, so the plan holds a single copy of it.
    bound = df.select(*[x[c].alias(f"x{i}") for i, c in enumerate(cols)], means.alias("__m"))
    shifted = bound.select(*[(F.col(f"x{i}") - F.col("__m").getField(f"m{i}")).alias(f"d{i}")
                             for i in range(len(cols))])
    schema = "i int, j int, n double, a double, b double, aa double, bb double, ab double"
    partial = shifted.mapInPandas(_pair_moments(len(cols)), schema)
    totals = partial.groupBy("i", "j").agg(*[F.sum(c).alias(c) for c in
                                               ["n", "a", "b", "aa", "bb", "ab"]])
    n = F.col("n")
    sxx = F.col("aa") - F.col("a") * F.col("a") / n
    syy = F.col("bb") - F.col("b") * F.col("b") / n
    sxy = F.col("ab") - F.col("a") * F.col("b") / n
    # A column is constant on the pair's rows when its centred sum of squares is zero up to
    # rounding of its own shifted sums, whatever the scale of the other column.
    varies = (sxx > F.lit(1e-12) * F.col("aa")) & (syy > F.lit(1e-12) * F.col("bb"))
    r = F.when((n >= 2) & varies,
               F.greatest(F.lit(-1.0), F.least(F.lit(1.0), sxy / (F.sqrt(sxx) * F.sqrt(syy)))))
    names = F.array(*[F.lit(c) for c in cols])
    pairs = totals.select("i", "j", r.alias("r"))
    both = pairs.select(F.explode(F.array(
        F.struct(F.col("i").alias("x"), F.col("j").alias("y"), F.col("r")),
        F.struct(F.col("j").alias("x"), F.col("i").alias("y"), F.col("r")))).alias("p"))
    both = both.select("p.*").dropDuplicates(["x", "y"])
    # Pairs no row reaches (an empty table) still get a NULL correlation.
    last = F.lit(len(cols) - 1)
    grid = (df.sparkSession.range(1)
            .select(F.explode(F.sequence(F.lit(0), last)).alias("x"))
            .select("x", F.explode(F.sequence(F.lit(0), last)).alias("y")))
    out = grid.join(both, ["x", "y"], "left")
    return out.select(names[F.col("x")].alias("col_x"), names[F.col("y")].alias("col_y"), "r")
