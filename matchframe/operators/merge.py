"""Keyed tables stored as Parquet that accept merges (insert or replace by key).

A keyed table is a folder of numbered changes. A merge appends its batch as one change, and a
reader takes each key's row from the latest change that has it. Nothing stored is ever rewritten or
deleted, so a merge costs as much as its batch, and a job that stops half-way loses nothing: it
runs the same change again, and rows written twice count once.

Reading costs one shuffle by key over all changes. When many have gathered, write the table that
:func:`read_keyed_table` returns as the first change of a new folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CHANGE = "__change"


def merge_into(batch: DataFrame, path: str, change: int) -> None:
    """Insert or replace the rows of ``batch`` in the keyed table at ``path``, creating it if new.

    Higher ``change`` numbers win. Use a number again only to repeat the same batch; rows of one
    change that share a key are expected to be copies.
    """
    (batch.withColumn(CHANGE, F.lit(change).cast("long")).write.mode("append")
     .partitionBy(CHANGE).parquet(path))


def read_keyed_table(spark: SparkSession, path: str, key: Sequence[str]) -> DataFrame:
    """The current row of every key."""
    latest = Window.partitionBy(*key).orderBy(F.col(CHANGE).desc())
    return (spark.read.parquet(path).withColumn("__age", F.row_number().over(latest))
            .where("__age = 1").drop("__age", CHANGE))
