"""Frequency tables, cross-tabulations, pivots and grouped means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def long_values(df: DataFrame, cols: Sequence[str], ids: Sequence[str] = (),
                as_string: bool = True) -> DataFrame:
    """Unpivot ``cols`` into ``(ids..., column_name, value)``; NULL values are kept."""
    values = [F.col(c).cast("string") if as_string else F.col(c).cast("double") for c in cols]
    fields = [F.struct(F.lit(c).alias("column_name"), v.alias("value"))
              for c, v in zip(cols, values)]
    return df.select(*ids, F.inline(F.array(*fields)))


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """``(column_name, value, count)`` for every distinct non-null value of each column."""
    return (long_values(df, cols).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def crosstab_counts(df: DataFrame, row: str, col: str, cells: Mapping[str, str]) -> DataFrame:
    """Count rows per ``row`` value for each ``col`` value in ``cells`` (output name -> value);
    empty cells are 0. Rows with a NULL ``row`` or ``col`` are left out."""
    rows = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return rows.groupBy(row).agg(*[F.count_if(F.col(col) == v).alias(name)
                                   for name, v in cells.items()])


def pivot_mean(df: DataFrame, index: str, col: str, value: str,
               cells: Mapping[str, str]) -> DataFrame:
    """Mean of ``value`` per ``index`` for each ``col`` value in ``cells``; empty cells NULL.
    Rows with a NULL index, column or value are left out."""
    rows = df.where(F.col(index).isNotNull() & F.col(col).isNotNull()
                    & F.col(value).isNotNull())
    return rows.groupBy(index).agg(*[F.avg(F.when(F.col(col) == v, F.col(value))).alias(name)
                                     for name, v in cells.items()])


def pivot(df: DataFrame, index: str, column: str, measure: Column, limit: int = 20,
          rest: str = "other", missing: str = "missing") -> DataFrame:
    """`measure` per ``index`` value, with one output column per value found in ``column``.

    `measure` is any aggregate, such as a count for a cross-tabulation. The `limit` most frequent values
    (ties: smaller first) get columns of their own, named as they read; all others share the column
    `rest`, and rows without a value go to `missing`. The two appear only where needed, and take more
    underscores if a value reads the same. Rows without an index value form a row of their own. Empty
    cells are NULL, also for counts.
    """
    value = F.col(column).cast("string")
    counted = df.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.count("*").alias("n"))
    found = [row.value for row in
             counted.orderBy(F.col("n").desc(), "value").limit(limit + 1).select("value").collect()]
    own, more = found[:limit], len(found) > limit
    taken = {index.lower(), *(name.lower() for name in own)}
    while rest.lower() in taken:
        rest += "_"
    while missing.lower() in {*taken, rest.lower()}:
        missing += "_"
    gaps = not df.where(value.isNull()).isEmpty()
    label = F.when(value.isNull(), missing).when(value.isin(own), value).otherwise(rest)
    columns = own + [rest] * more + [missing] * gaps
    return df.withColumn("__column", label).groupBy(index).pivot("__column", columns).agg(measure)


def group_mean(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
    """Mean of ``value`` per non-null ``key``."""
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(F.avg(value).alias(out))


def win_rate(wins: Column, decided: Column) -> Column:
    """Share of decided matches won; NULL when none was decided."""
    return F.when(decided > 0, wins / decided)
