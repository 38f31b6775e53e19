"""The history of each league's records: highest totals, scores and wickets in an innings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.parsing import utc_date, utc_timestamp
from matchframe.plans.cards import batting_card, bowling_figures
from matchframe.plans.deliveries import unique_balls
from matchframe.sources import tables


def record_progression(matches: DataFrame, raw_balls: DataFrame) -> DataFrame:
    """Every time a league's record was beaten, by whom, and how long it then stood.

    Ties within the match share the record; equalling one later doesn't count. A league's best so far is
    known within each year first and then carried over the years, so no task reads a whole league.
    """
    def values(rows: DataFrame, record: str, holder: str, value: Column) -> DataFrame:
        return rows.select("match_id", F.lit(record).alias("record"),
                           F.col(holder).cast("string").alias("holder"), value.cast("long").alias("value"))

    totals = unique_balls(raw_balls).groupBy("match_id", "innings_id", "batting_team").agg(
        F.sum("runs").alias("runs"))
    every = (values(totals, "team_total", "batting_team", F.col("runs"))
             .unionAll(values(batting_card(raw_balls, matches), "batter_runs", "batter_id", F.col("runs")))
             .unionAll(values(bowling_figures(raw_balls), "bowler_wickets", "bowler_id", F.col("wickets"))))
    start = utc_timestamp("start_date")
    info = matches.select(F.col("id").alias("match_id"), "league", start.alias("start"))
    table = ["league", "record"]
    best = every.groupBy("match_id", "record").agg(F.max("value").alias("best")).join(
        info, "match_id").withColumn("year", F.year(utc_date("start")))

    in_time = Window.partitionBy(*table, "year").orderBy("start", "match_id").rowsBetween(
        Window.unboundedPreceding, -1)
    years = Window.partitionBy(*table).orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    carried = best.groupBy(*table, "year").agg(F.max("best").alias("carried")).withColumn(
        "carried", F.max("carried").over(years))
    beaten = (best.withColumn("before", F.max("best").over(in_time)).join(carried, [*table, "year"])
              .where(F.col("best") > F.coalesce(F.greatest("before", "carried"), F.lit(0))))
    following = F.lead("set_on").over(Window.partitionBy(*table).orderBy("start", "match_id"))
    beaten = beaten.withColumn("set_on", utc_date("start")).withColumn(
        "days_stood", F.datediff(following, "set_on"))
    return (every.withColumnRenamed("value", "best").distinct().join(beaten, ["match_id", "record", "best"])
            .select("league", "record", "match_id", "holder", F.col("best").alias("value"), "set_on",
                    "days_stood"))


def league_record_progression(spark: SparkSession, base_dir: str) -> DataFrame:
    return record_progression(tables.matches(spark, base_dir), tables.balls(spark, base_dir))
