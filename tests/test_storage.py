"""Stored tables and the state of streams."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchframe.sources.schemas import BALL_BY_BALL_SCHEMA, BALL_KEY
from matchframe.storage import run_folder, write_partitioned
from matchframe.streaming import live


def test_partitioned_tables_are_written_without_sorting(spark):
    path = run_folder(spark, "partitioned")
    open_files = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    rows = spark.range(0, 100, 1, 1).selectExpr("id", "id % 4 AS part")
    write_partitioned(rows, path, "part")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == open_files
    stored = spark.read.parquet(path)
    assert sorted(map(tuple, stored.collect())) == [(n, n % 4) for n in range(100)]
    assert len(stored.inputFiles()) == 4


def test_streams_keep_no_more_state_partitions_than_cores(spark):
    landing, table, checkpoint = (run_folder(spark, name) for name in ("landing", "log", "log_checkpoint"))
    balls = spark.range(50).select(*[
        (F.col("id") if field.name in BALL_KEY else F.lit(None)).cast(field.dataType).alias(field.name)
        for field in BALL_BY_BALL_SCHEMA])
    balls.unionAll(balls).write.parquet(landing)
    usual = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "500")
    try:
        query = live.start_unique_feed(live.read_ball_stream(spark, landing, 100), table, checkpoint, True)
        query.awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "500"
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", usual)
    state = query.recentProgress[0]["stateOperators"][0]
    assert state["numShufflePartitions"] <= spark.sparkContext.defaultParallelism
    assert spark.read.parquet(table).count() == 50
