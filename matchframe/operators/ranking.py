"""Leaders, ranks and group statistics that stay safe when one group is huge.

A window over a whole group puts every row of that group in one task. These operators avoid
that: leaders come from a rank of which only the first place is kept, which Spark applies before
the shuffle, and ranks from a histogram of distinct values per group, so no window runs over rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; keeps one copy of each key column."""
    renamed = right.select(*[F.col(k).alias(f"__r_{k}") for k in keys],
                           *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def top_per_group(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Rows whose ``value`` equals the highest non-null ``value`` of their group; ties kept.

    A group whose values are all NULL yields no row. Spark drops all but the leaders of every
    task before it shuffles, so the input is read once and no task holds a whole group.
    """
    place = F.rank().over(Window.partitionBy(*keys).orderBy(F.col(value).desc()))
    return (df.where(F.col(value).isNotNull()).withColumn("__place", place)
            .where("__place = 1").drop("__place"))


def rank_desc(df: DataFrame, keys: Sequence[str], value: str, out: str = "rank",
              ascending: bool = False) -> DataFrame:
    """Add ``out`` = 1 + number of rows of the same group with a strictly better non-null
    ``value`` (higher, or lower when ``ascending``); NULL values get a NULL rank."""
    v = F.col(value)
    hist = (df.where(v.isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("__n")))
    order = F.col(value).asc() if ascending else F.col(value).desc()
    before = (Window.partitionBy(*keys).orderBy(order)
              .rowsBetween(Window.unboundedPreceding, -1))
    hist = hist.select(*keys, value,
                       (F.lit(1) + F.coalesce(F.sum("__n").over(before), F.lit(0)))
                       .cast("int").alias(out))
    return null_safe_join(df, hist, [*keys, value], how="left")


def with_group_stat(df: DataFrame, keys: Sequence[str], agg: Column, out: str,
                    null_keys: bool = True) -> DataFrame:
    """Attach a per-group aggregate to every row, as a grouped aggregate joined back.

    With ``null_keys=False`` a row whose key is NULL gets NULL instead of the statistic of
    the NULL group.
    """
    stats = df.groupBy(*keys).agg(agg.alias(out))
    if not null_keys:
        return df.join(stats, on=list(keys), how="left")
    return null_safe_join(df, stats, keys, how="left")


def leaderboard(df: DataFrame, by: str, n: int | None = None,
                tie_break: Sequence[str] = ()) -> DataFrame:
    """Rows sorted by ``by`` descending (then ``tie_break``); optional top ``n``."""
    ordered = df.orderBy(F.col(by).desc_nulls_last(), *[F.col(c).asc() for c in tie_break])
    return ordered.limit(n) if n is not None else ordered
