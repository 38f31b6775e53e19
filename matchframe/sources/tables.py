"""Readers for the stored feeds.

A data set is a folder holding one Parquet table per feed (``match_summary.parquet``,
``ball_by_ball.parquet``, ``bowling_scorecard.parquet``). Reads are lazy; callers select the
columns they need and Catalyst prunes the scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

MATCH_SUMMARY = "match_summary"
BALL_BY_BALL = "ball_by_ball"
BOWLING_SCORECARD = "bowling_scorecard"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from the data set folder ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def matches(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, MATCH_SUMMARY)


def balls(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BALL_BY_BALL)


def scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, BOWLING_SCORECARD)
