"""Exploratory reports over the match table: profiles, summaries, distributions, correlations.

The raw-table profiles (schema, nulls, distinct values) describe ``match_summary`` as
delivered; the rest describe the cleaned matches with their features.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators import distributions, profiling, summaries
from matchframe.plans.matches import MEASURES, clean_matches, featured, featured_matches
from matchframe.sources import tables
from matchframe.storage import store_root

# Categorical columns whose value frequencies the exploration reports.
CATEGORICAL = ["home_team", "away_team", "toss_won", "toss_decision", "winner", "venue_name",
               "home_captain", "away_captain", "umpire1", "umpire2", "tv_umpire", "referee",
               "reserve_umpire"]
# Toss decisions as output column -> value in the data.
DECISIONS = {"bat_first": "BAT FIRST", "bowl_first": "BOWL FIRST"}
TEMPORAL = ["start_date", "end_date"]


def _clean(spark: SparkSession, base_dir: str) -> DataFrame:
    return clean_matches(tables.matches(spark, base_dir))


def mean_score_by_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.group_mean(featured(spark, base_dir), "winner", "total_score",
                                "mean_total_score")


def match_value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.value_counts(_clean(spark, base_dir), CATEGORICAL)


def crosstab_winner_toss(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.crosstab_counts(_clean(spark, base_dir), "winner", "toss_decision",
                                     DECISIONS)


def pivot_mean_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return summaries.pivot_mean(featured(spark, base_dir), "winner", "toss_decision",
                                "total_score", DECISIONS)


def schema_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.schema_profile(tables.matches(spark, base_dir))


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.null_counts(tables.matches(spark, base_dir))


def distinct_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.distinct_counts(tables.matches(spark, base_dir))


def describe_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_numeric(featured(spark, base_dir))


def describe_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_categorical(_clean(spark, base_dir))


def describe_temporal(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.describe_temporal(_clean(spark, base_dir), TEMPORAL)


def correlation_pair(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = featured(spark, base_dir).where(F.col("total_score").isNotNull()
                                           & F.col("total_boundaries").isNotNull())
    return profiling.correlation(rows, ["total_score", "total_boundaries"])


def correlation_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return profiling.correlation(featured(spark, base_dir))


def measure_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.histogram(featured(spark, base_dir), MEASURES, bins=30)


def box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(featured(spark, base_dir), MEASURES)


def approx_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.fences(featured(spark, base_dir), MEASURES,
                                approx_accuracy=10000).drop("iqr")


def iqr_outliers(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.iqr_outliers(featured(spark, base_dir), MEASURES, ids=["id"])


def box_stats_by_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(featured(spark, base_dir), ["total_score"],
                                   by=["winner"]).drop("column_name")


def box_stats_by_winner_toss(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.box_stats(featured(spark, base_dir), ["total_score"],
                                   by=["winner", "toss_decision"]).drop("column_name")


def scatter_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.scatter_points(featured(spark, base_dir), "total_score",
                                        "total_boundaries")


def scatter_points_by_winner(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.scatter_points(featured(spark, base_dir), "total_score",
                                        "total_boundaries", hue="winner")


def pair_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    return distributions.pair_grid(featured(spark, base_dir), MEASURES, bins=30)


def scatter_density_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Match duration in seconds against run rate, for a scatter chart of any number of matches."""
    rows = featured(spark, base_dir).withColumn("seconds", F.col("match_duration") * 60)
    return distributions.density_cells(rows, "seconds", "run_rate")


def pivot_discovered_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matches won by each team at each of the twenty grounds used most, and at all others."""
    matches = tables.matches(spark, base_dir).withColumn("venue_name", F.trim("venue_name"))
    return summaries.pivot(matches.where(F.col("winner").isNotNull()), "winner", "venue_name",
                           F.count(F.lit(1)))


def exploration_report(raw: DataFrame) -> DataFrame:
    """The whole exploratory run as one long table ``(section, column_name, item, value)``.

    The cleaned, featured matches are checkpointed once into the shared checkpoint folder,
    so every section reads that stored copy instead of re-deriving it.
    """
    store_root(raw.sparkSession)
    clean = clean_matches(raw)
    feat = featured_matches(clean).checkpoint()
    text = F.col

    def rows(df: DataFrame, section: str, column: str, items: dict[str, str]) -> DataFrame:
        return df.select(F.lit(section).alias("section"), text(column).alias("column_name"),
                         F.inline(F.array(*[
                             F.struct(F.lit(name).alias("item"),
                                      text(source).cast("string").alias("value"))
                             for name, source in items.items()])))

    def cells(df: DataFrame, section: str, column: str, item: str, value: str) -> DataFrame:
        return df.select(F.lit(section).alias("section"), text(column).alias("column_name"),
                         text(item).cast("string").alias("item"),
                         text(value).cast("string").alias("value"))

    box = {k: k for k in ["count", "q1", "median", "q3", "lower_whisker", "upper_whisker",
                          "outliers"]}
    parts = [
        rows(profiling.schema_profile(raw), "schema", "column_name",
             {"position": "position", "data_type": "data_type",
              "non_null_count": "non_null_count"}),
        rows(profiling.null_counts(raw), "missing", "column_name",
             {"missing_values": "missing_values"}),
        rows(profiling.distinct_counts(raw), "distinct", "column_name",
             {"unique_values": "unique_values"}),
        rows(profiling.describe_numeric(feat), "numeric", "column_name",
             {k: k for k in ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]}),
        rows(profiling.describe_categorical(feat.select(*clean.columns)), "categorical",
             "column_name", {k: k for k in ["count", "unique", "top", "freq"]}),
        rows(profiling.describe_temporal(feat, TEMPORAL), "temporal", "column_name",
             {k: k for k in ["count", "unique", "top", "freq", "first", "last"]}),
        cells(summaries.value_counts(feat, CATEGORICAL), "value_counts", "column_name",
              "value", "count"),
        cells(distributions.histogram(feat, MEASURES), "histogram", "column_name", "bin_start",
              "count"),
        rows(distributions.box_stats(feat, MEASURES), "box", "column_name",
             box),
        cells(distributions.iqr_outliers(feat, MEASURES, ids=["id"]), "outliers", "column_name",
              "id", "value"),
        cells(profiling.correlation(feat), "correlation", "col_x", "col_y", "r"),
        rows(summaries.crosstab_counts(feat, "winner", "toss_decision", DECISIONS),
             "crosstab", "winner", {k: k for k in DECISIONS}),
        rows(summaries.pivot_mean(feat, "winner", "toss_decision", "total_score", DECISIONS),
             "pivot_mean", "winner", {k: k for k in DECISIONS}),
        cells(summaries.group_mean(feat, "winner", "total_score", "mean")
              .withColumn("measure", F.lit("total_score")), "mean_by_winner", "measure", "winner",
              "mean"),
        rows(distributions.box_stats(feat, ["total_score"], by=["winner"]), "box_by_winner",
             "winner", box),
        cells(distributions.scatter_points(feat, "total_score", "total_boundaries", hue="winner")
              .withColumn("point", F.concat_ws(", ", "total_score", "total_boundaries")),
              "points_by_winner", "winner", "point", "count"),
        cells(distributions.pair_grid(feat, MEASURES)
              .withColumn("pair", F.concat_ws(" ~ ", "col_x", "col_y"))
              .withColumn("bins", F.concat_ws(", ", "bin_x", "bin_y")), "pair_grid", "pair",
              "bins", "count"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report


def match_exploration_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return exploration_report(tables.matches(spark, base_dir))
