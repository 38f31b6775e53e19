"""Exact and approximate quantiles per group, without holding a group in one task.

Exact quantiles (linear interpolation at position ``(n - 1) p``, the usual definition) are
found by distributed selection instead of the ``percentile`` aggregate, whose final merge keeps
every distinct value of a group in one task:

1. count each distinct value per group (map-side combined);
2. cut each group's value range into equal-width chunks and total the counts per chunk;
3. prefix-sum the chunk totals (a window over at most ``chunks`` rows per group);
4. locate the chunk holding each wanted rank, then rank values inside that chunk only.

No step sorts more than one chunk of distinct values in a task, and hot values cost nothing
because values are counted before they are ranked.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F



def _name(p: float) -> str:
    return f"q{round(p * 1000):04d}"


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    chunks: int = 1024) -> DataFrame:
    """Per group of ``keys``: ``n`` (non-null values), ``mean``, ``std`` (sample deviation,
    NULL below two values), ``min``, ``max`` and one double column per probability, named
    ``q0250`` for 0.25 and so on. Groups without a value, and rows whose key is NULL, give no
    row. The moments come from the same value counts, and the deviation sums squared
    distances from the mean, so it keeps full precision for large values such as ids."""
    keys = list(keys)
    v = F.col(value).cast("double")
    base = df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    for k in keys:
        base = base.where(F.col(k).isNotNull())
    counts = base.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    stats = counts.groupBy(*keys).agg(
        F.sum("__c").alias("__n"), F.min("__v").alias("__lo"), F.max("__v").alias("__hi"),
        (F.sum(F.col("__v") * F.col("__c")) / F.sum("__c")).alias("__mean"))
    span = F.col("__hi") - F.col("__lo")
    chunk = F.when(span > 0, F.least(F.floor((F.col("__v") - F.col("__lo")) / span * chunks),
                                     F.lit(chunks - 1))).otherwise(F.lit(0)).cast("int")
    spread = F.col("__c") * (F.col("__v") - F.col("__mean")) * (F.col("__v") - F.col("__mean"))
    valued = counts.join(stats.select(*keys, "__lo", "__hi", "__mean"), keys).select(
        *keys, "__v", "__c", chunk.alias("__k"), spread.alias("__sq"))

    # Prefix sums of the chunk totals: at most ``chunks`` rows per group in the window.
    totals = valued.groupBy(*keys, "__k").agg(F.sum("__c").alias("__ct"),
                                              F.sum("__sq").alias("__sq"))
    earlier = Window.partitionBy(*keys).orderBy("__k").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*keys, "__k", "__ct",
                           F.coalesce(F.sum("__ct").over(earlier), F.lit(0)).alias("__cs"),
                           F.sum("__sq").over(Window.partitionBy(*keys)).alias("__m2"))

    # Wanted ranks: floor and ceiling of (n - 1) p, per probability, and the chunk of each.
    wanted = stats.select(*keys, "__n", "__lo", "__hi", "__mean", F.inline(F.array(*[
        F.struct(F.lit(i).alias("__i"), F.lit(float(p)).alias("__p")) for i, p in enumerate(probs)
    ])))
    pos = (F.col("__n") - 1) * F.col("__p")
    wanted = wanted.select(*keys, "__n", "__lo", "__hi", "__mean", "__i", pos.alias("__pos"),
                           F.explode(F.array(F.lit(0), F.lit(1))).alias("__side"))
    wanted = wanted.withColumn("__r", F.when(F.col("__side") == 0, F.floor("__pos"))
                               .otherwise(F.ceil("__pos")).cast("long"))
    located = wanted.join(totals, keys).where(
        (F.col("__cs") <= F.col("__r")) & (F.col("__r") < F.col("__cs") + F.col("__ct")))

    # Rank values inside each chunk (a window bounded by the chunk's distinct values) and
    # pick the value at each wanted rank with an equi-join on (group, chunk).
    inside = (Window.partitionBy(*keys, "__k").orderBy("__v")
              .rowsBetween(Window.unboundedPreceding, -1))
    ranked = valued.withColumn("__before", F.coalesce(F.sum("__c").over(inside), F.lit(0)))
    picked = located.join(ranked, [*keys, "__k"]).where(
        (F.col("__cs") + F.col("__before") <= F.col("__r"))
        & (F.col("__r") < F.col("__cs") + F.col("__before") + F.col("__c")))

    n = F.first("__n")
    parts = [n.alias("n"), F.first("__mean").alias("mean"),
             F.when(n >= 2, F.sqrt(F.first("__m2") / (n - 1))).alias("std"),
             F.first("__lo").alias("min"), F.first("__hi").alias("max")]
    for i, p in enumerate(probs):
        low = F.max(F.when((F.col("__i") == i) & (F.col("__side") == 0), F.col("__v")))
        high = F.max(F.when((F.col("__i") == i) & (F.col("__side") == 1), F.col("__v")))
        frac = F.max(F.when(F.col("__i") == i, F.col("__pos") - F.floor("__pos")))
        parts.append((low + (high - low) * frac).alias(_name(p)))
    return picked.groupBy(*keys).agg(*parts)


def approx_quantiles(df: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                     accuracy: int = 10000) -> DataFrame:
    """Per group: exact ``n`` and observed values whose rank is within ``n / accuracy`` of the
    wanted rank (Greenwald-Khanna sketches, merged map-side)."""
    v = F.col(value).cast("double")
    rows = df.select(*keys, v.alias("__v")).where(F.col("__v").isNotNull() & ~F.isnan("__v"))
    q = F.percentile_approx("__v", [float(p) for p in probs], accuracy)
    agg = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select(*keys, "n", *[F.col("__q")[i].alias(_name(p)) for i, p in enumerate(probs)])


quantile_column = _name
