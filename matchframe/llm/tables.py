"""Reading corpus tables, storing intermediate results, and the fixed train/held-out split."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.storage import run_folder


def corpus_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


@contextmanager
def short_batches(spark: SparkSession, rows: int = 1000) -> Iterator[None]:
    """Run jobs whose rows travel to Python in smaller batches, as texts are much longer than numbers."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(rows if int(usual) <= 0 else min(rows, int(usual))))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write a result below the shared checkpoint folder and read it back.

    The written copy ends the lineage, so a lost executor costs a re-read, not a re-run.
    """
    path = run_folder(df.sparkSession, job)
    with short_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(key: str) -> Column:
    """True for the quarter of the keys that no model may learn from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def bounded_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """About `rows` rows, chosen by a hash of the key; all rows if there are no more.

    The size is bounded in expectation with a margin of well under a percent for large bounds.
    """
    total = df.count()
    if total <= rows:
        return df
    share = int(rows / total * (1 << 30))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1 << 30)) < share)


def numbered(df: DataFrame, order: list[str], job: str) -> DataFrame:
    """Store the rows sorted by these columns and add `position`, each row's place from 0.

    Rows are range-partitioned, so no task holds more than its share however many rows agree in the
    first columns; only the partitions' sizes are summed up in one place.
    """
    placed = stored(df.repartitionByRange(*order).sortWithinPartitions(*order)
                    .withColumn("position", F.monotonically_increasing_id()), job)
    part = F.shiftright("position", 33)  # the id holds the partition above 33 bits of its row
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n")).select(
        "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.shiftleft("part", 33)).alias("shift"))
    return (placed.join(shifts, part == F.col("part"))
            .withColumn("position", F.col("position") + F.col("shift")).drop("part", "shift"))
