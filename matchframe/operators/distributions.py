"""The numbers behind distribution charts: histograms, box plots, outliers, scatter points.

Per-column bin edges and box fences are tiny (one row per column or group); they reach the
rows either as a scalar subquery or through a join that adaptive execution broadcasts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchframe.operators.quantiles import exact_quantiles, quantile_column
from matchframe.operators.ranking import null_safe_join
from matchframe.operators.summaries import long_values

BOX_PROBS = (0.25, 0.5, 0.75)


def _edges(lo: Column, hi: Column, bins: int) -> tuple[Column, Column]:
    """Range used for binning: [lo, hi], widened to [lo - 0.5, hi + 0.5] when lo == hi."""
    same = lo == hi
    return (F.when(same, lo - 0.5).otherwise(lo), F.when(same, hi + 0.5).otherwise(hi))


def _edge(lo: Column, width: Column, i: Column) -> Column:
    return lo + i.cast("double") * width


def bin_index(x: Column, lo: Column, hi: Column, bins: int) -> Column:
    """Bin of ``x`` among ``bins`` equal-width bins with edges ``lo + i * ((hi - lo) / bins)``:
    bin i holds edge(i) <= x < edge(i + 1), and the last bin also holds ``hi``.

    The first guess from division is moved by one where rounding put ``x`` on the wrong side
    of an edge, so the result agrees with the edges themselves.
    """
    width = (hi - lo) / bins
    guess = F.least(F.greatest(F.floor((x - lo) / width), F.lit(0)), F.lit(bins - 1)).cast("int")
    down = x < _edge(lo, width, guess)
    up = (guess < bins - 1) & (x >= _edge(lo, width, guess + 1))
    moved = F.when(down, guess - 1).when(up, guess + 1).otherwise(guess)
    # least/greatest skip NULLs, so a NULL value is kept NULL explicitly.
    return F.when(x.isNotNull(),
                  F.least(F.greatest(moved, F.lit(0)), F.lit(bins - 1)).cast("int"))


def _range_row(df: DataFrame, cols: Sequence[str], bins: int) -> Column:
    """Scalar subquery: a struct with the binning range of each column."""
    parts = []
    for i, c in enumerate(cols):
        lo, hi = _edges(F.min(F.col(c).cast("double")), F.max(F.col(c).cast("double")), bins)
        parts += [lo.alias(f"lo{i}"), hi.alias(f"hi{i}")]
    return df.agg(F.struct(*parts).alias("r")).scalar()


def with_bins(df: DataFrame, cols: Sequence[str], bins: int = 30,
              suffix: str = "_bin") -> DataFrame:
    """Add ``<col>_bin`` per column (NULL for NULL values), binned over the column's range."""
    # Bind the subquery to one struct column, then each range value to its own column, so
    # the plan holds a single copy of the subquery and the bin expression reads plain columns.
    ranged = df.withColumn("__range", _range_row(df, cols, bins))
    ranged = ranged.withColumns({f"__{k}{i}": F.col("__range").getField(f"{k}{i}")
                                 for i in range(len(cols)) for k in ("lo", "hi")})
    return ranged.withColumns({
        f"{c}{suffix}": bin_index(F.col(c).cast("double"), F.col(f"__lo{i}"),
                                  F.col(f"__hi{i}"), bins)
        for i, c in enumerate(cols)}).drop("__range", *[f"__{k}{i}" for i in range(len(cols))
                                                        for k in ("lo", "hi")])


def histogram(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """``(column_name, bin, bin_start, bin_end, count)`` for every bin of every column that has
    a value, empty bins included."""
    binned = with_bins(df, cols, bins)
    counts = (binned.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}_bin").alias("bin"))
        for c in cols]))).where(F.col("bin").isNotNull())
        .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    ranges = df.agg(*[e for i, c in enumerate(cols) for e in
                      (F.min(F.col(c).cast("double")).alias(f"lo{i}"),
                       F.max(F.col(c).cast("double")).alias(f"hi{i}"))])
    per_col = ranges.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"lo{i}").alias("lo"),
                 F.col(f"hi{i}").alias("hi")) for i, c in enumerate(cols)])))
    lo, hi = _edges(F.col("lo"), F.col("hi"), bins)
    grid = (per_col.where(F.col("lo").isNotNull())
            .select("column_name", lo.alias("lo"), hi.alias("hi"),
                    F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin")))
    width = (F.col("hi") - F.col("lo")) / bins
    grid = grid.select("column_name", "bin",
                       _edge(F.col("lo"), width, F.col("bin")).alias("bin_start"),
                       _edge(F.col("lo"), width, F.col("bin") + 1).alias("bin_end"))
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", F.col("bin").cast("int").alias("bin"), "bin_start", "bin_end",
                    F.coalesce(F.col("count"), F.lit(0)).alias("count")))


def pair_grid(df: DataFrame, cols: Sequence[str], bins: int = 30) -> DataFrame:
    """Joint bin counts for every ordered pair of columns (diagonal included), over rows where
    both values are present; each column is binned over its own range."""
    binned = with_bins(df, cols, bins)
    cells = [F.struct(F.lit(a).alias("col_x"), F.lit(b).alias("col_y"),
                      F.col(f"{a}_bin").alias("bin_x"), F.col(f"{b}_bin").alias("bin_y"))
             for a in cols for b in cols]
    return (binned.select(F.inline(F.array(*cells)))
            .where(F.col("bin_x").isNotNull() & F.col("bin_y").isNotNull())
            .groupBy("col_x", "col_y", "bin_x", "bin_y").agg(F.count(F.lit(1)).alias("count")))


def _measures_long(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                   ids: Sequence[str] = ()) -> DataFrame:
    rows = df
    for key in by:
        rows = rows.where(F.col(key).isNotNull())
    long = long_values(rows, cols, ids=[*ids, *by], as_string=False)
    return long.where(F.col("value").isNotNull() & ~F.isnan("value"))


def fences(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), whis: float = 1.5,
           approx_accuracy: int | None = None) -> DataFrame:
    """Quartiles and ``whis``-IQR fences per column (and per ``by`` group)."""
    from matchframe.operators.quantiles import approx_quantiles

    long = _measures_long(df, cols, by)
    keys = [*by, "column_name"]
    if approx_accuracy:
        q = approx_quantiles(long, keys, "value", BOX_PROBS, approx_accuracy)
    else:
        q = exact_quantiles(long, keys, "value", BOX_PROBS)
    q1, med, q3 = (F.col(quantile_column(p)) for p in BOX_PROBS)
    iqr = q3 - q1
    return q.select(*keys, F.col("n").alias("count"), q1.alias("q1"), med.alias("median"),
                    q3.alias("q3"), iqr.alias("iqr"), (q1 - whis * iqr).alias("lower_fence"),
                    (q3 + whis * iqr).alias("upper_fence"))


def box_stats(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (),
              whis: float = 1.5) -> DataFrame:
    """Box-plot statistics per column (and ``by`` group): count, quartiles, IQR, fences,
    whiskers (furthest values inside the fences) and the number of values outside them."""
    keys = [*by, "column_name"]
    f = fences(df, cols, by, whis)
    long = _measures_long(df, cols, by)
    v = F.col("value")
    inside_low = v >= F.col("lower_fence")
    inside_high = v <= F.col("upper_fence")
    extremes = (null_safe_join(long, f.select(*keys, "lower_fence", "upper_fence"), keys)
                .groupBy(*keys)
                .agg(F.min(F.when(inside_low, v)).alias("lower_whisker"),
                     F.max(F.when(inside_high, v)).alias("upper_whisker"),
                     F.count_if(~inside_low | ~inside_high).alias("outliers")))
    out = null_safe_join(f, extremes, keys)
    return out.select(*by, "column_name", "count", "q1", "median", "q3", "iqr", "lower_fence",
                      "upper_fence", "lower_whisker", "upper_whisker", "outliers")


def iqr_outliers(df: DataFrame, cols: Sequence[str], ids: Sequence[str],
                 by: Sequence[str] = (), whis: float = 1.5) -> DataFrame:
    """Rows whose value lies strictly outside its column's fences, with the side."""
    keys = [*by, "column_name"]
    f = fences(df, cols, by, whis).select(*keys, "lower_fence", "upper_fence")
    long = _measures_long(df, cols, by, ids=ids)
    v = F.col("value")
    side = F.when(v < F.col("lower_fence"), F.lit("low")).when(v > F.col("upper_fence"),
                                                                F.lit("high"))
    return (null_safe_join(long, f, keys).withColumn("side", side)
            .where(F.col("side").isNotNull())
            .select(*ids, *by, "column_name", "value", "side"))


def scatter_points(df: DataFrame, x: str, y: str, hue: str | None = None) -> DataFrame:
    """Distinct ``(hue, x, y)`` points with the number of rows at each; NULLs left out."""
    keys = [hue, x, y] if hue else [x, y]
    rows = df
    for k in keys:
        rows = rows.where(F.col(k).isNotNull())
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def _halvings(levels: int, low: Column, high: Column, upper_half) -> Column:
    """Halve a range so many times: (low, high, cell), `upper_half(level, middle)` picks the half."""
    def halve(part: Column, level: Column) -> Column:
        middle = (part.low + part.high) / 2
        up = upper_half(level, middle)
        return F.struct(F.when(up, middle).otherwise(part.low).alias("low"),
                        F.when(up, part.high).otherwise(middle).alias("high"),
                        (2 * part.cell + up.cast("int")).alias("cell"))

    steps = F.when(levels > 0, F.sequence(F.lit(1), levels)).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, F.struct(low.alias("low"), high.alias("high"), F.lit(0).alias("cell")), halve)


def density_cells(df: DataFrame, x: str, y: str, share: float = 0.01, levels: int = 8) -> DataFrame:
    """Joint distribution of two measures as a limited number of cells, finer where rows are dense.

    The whole range is one cell of level 0. Down to level `levels`, a cell with more than `share` of
    all rows is split into four at the middle of both its ranges; a value in the middle belongs to the
    upper half. Returns the unsplit cells that hold rows, with their place among the 2^level parts of
    each range, bounds and rows. Rows without one of the values are left out.

    Rows are counted once, by the finest cells; the coarser ones are sums of those few counts.
    """
    points = df.select(F.col(x).cast("double").alias("x"), F.col(y).cast("double").alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull() & ~F.isnan("x") & ~F.isnan("y"))
    extent = points.agg(F.struct(F.min("x").alias("x_low"), F.max("x").alias("x_high"), F.min("y").alias("y_low"),
                                 F.max("y").alias("y_high"), F.count("*").alias("rows"))).scalar()
    edges = {name: F.col(f"range.{name}") for name in ("x_low", "x_high", "y_low", "y_high")}

    def finest(axis: str) -> Column:
        return _halvings(F.lit(levels), edges[f"{axis}_low"], edges[f"{axis}_high"],
                         lambda _, middle: F.col(axis) >= middle).cell

    counts = points.withColumn("range", extent).groupBy(
        finest("x").alias("x"), finest("y").alias("y"), "range").agg(F.count("*").alias("count"))
    cells = counts.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(levels)))).groupBy(
        "range", "level", *[F.call_function("shiftright", F.col(axis), levels - F.col("level"))
                            .alias(f"{axis}_cell") for axis in "xy"]).agg(F.sum("count").alias("count"))
    siblings = Window.partitionBy("level", F.shiftright("x_cell", 1), F.shiftright("y_cell", 1))
    dense = share * F.col("range.rows")
    unsplit = cells.withColumn("above", F.sum("count").over(siblings)).where(
        ((F.col("level") == 0) | (F.col("above") > dense))
        & ((F.col("level") == levels) | (F.col("count") <= dense)))

    def bounds(axis: str) -> Column:
        return _halvings(F.col("level"), edges[f"{axis}_low"], edges[f"{axis}_high"], lambda level, _: (
            F.call_function("shiftright", F.col(f"{axis}_cell"), F.col("level") - level) % 2) == 1)

    return unsplit.select("level", "x_cell", "y_cell", bounds("x").alias("x"), bounds("y").alias("y"),
                          "count").select("level", "x_cell", "y_cell", F.col("x.low").alias("x_low"),
                                          F.col("x.high").alias("x_high"), F.col("y.low").alias("y_low"),
                                          F.col("y.high").alias("y_high"), "count")
