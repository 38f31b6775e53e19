"""Structured Streaming jobs over the live ball feed.

The feed repeats some balls, and a copy may arrive many micro-batches after the original;
late balls must still count. Aggregates and the wicket log therefore remember what they have seen,
without a watermark, in the state store (RocksDB, see ``STATE_CONF``), which is spread over the shuffle
partitions and restored from the checkpoint after a restart. Scores and figures gather the balls of
an innings, or of a player's innings, in one state row, so that a micro-batch reads and writes one
row for each innings it touches instead of one for each ball. The state grows with the number of
distinct balls, which is the price of dropping nothing for lateness.

Aggregates run in update mode and are merged into keyed Parquet tables
(:mod:`matchframe.operators.merge`) from ``foreachBatch``; a replayed micro-batch merges the
same values again, so the stored table stays exact across restarts. The wicket log goes to the
Parquet file sink, whose commit log makes it exactly-once. The de-duplicated feed needs no state of
its balls: its stored table tells which ones it has.
"""

from __future__ import annotations

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from matchframe.functions.cricket import (balls_to_overs, is_four, is_legal, is_noball, is_six,
                                          is_wide)
from matchframe.operators.cleaning import deduplicate_in_place
from matchframe.operators.merge import merge_into
from matchframe.session import settings
from matchframe.sources.schemas import BALL_BY_BALL_SCHEMA, BALL_KEY

INNINGS_SCORE_KEY = ["match_id", "innings_id"]
BATTING_CARD_KEY = ["match_id", "innings_id", "batter_id"]
BOWLER_FIGURES_KEY = ["match_id", "innings_id", "bowler_id"]

# State on disk with bounded memory. A micro-batch saves the files of the state that are new; a log of
# its changes would have to be replayed, ball by ball, after a restart.
_ROCKSDB = "spark.sql.streaming.stateStore.rocksdb"
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_ROCKSDB}.changelogCheckpointing.enabled": "false",
    f"{_ROCKSDB}.boundedMemoryUsage": "true",
    f"{_ROCKSDB}.trackTotalNumberOfRows": "false",
}


def read_ball_stream(spark: SparkSession, source_dir: str, files_per_batch: int = 1,
                     schema: StructType = BALL_BY_BALL_SCHEMA) -> DataFrame:
    """The ball feed as a stream of Parquet files arriving in ``source_dir``."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(source_dir))


def _gathered(stream: DataFrame, key: list[str | Column], **kept: Column) -> DataFrame:
    """One row per ``key`` whose ``seen`` holds each of its balls once, with the ``kept`` values."""
    ball = F.struct("comment_id", *[value.alias(name) for name, value in kept.items()])
    balls = stream.groupBy(*key).agg(F.array_sort(F.collect_set(ball)).alias("seen"))
    return balls.withColumn("seen", F.filter("seen", lambda b, i: (i == 0) | ~b["comment_id"].eqNullSafe(
        F.get("seen", i - 1)["comment_id"])))


def _seen(condition: Callable[[Column], Column]) -> Column:
    """How many of the gathered balls meet a condition."""
    return F.size(F.filter("seen", condition)).cast("bigint")


def _seen_runs() -> Column:
    known = F.filter("seen", lambda ball: ball["runs"].isNotNull())
    return F.when(F.size(known) > 0, F.aggregate(
        known, F.lit(0).cast("bigint"), lambda total, ball: total + ball["runs"]))


def innings_scores(stream: DataFrame) -> DataFrame:
    """Running runs, wickets, legal balls and overs of every innings."""
    innings = _gathered(stream, INNINGS_SCORE_KEY, runs=F.col("runs"), legal=is_legal(),
                        wicket=F.col("wicket_id").isNotNull())
    return innings.select(*INNINGS_SCORE_KEY, _seen_runs().alias("runs"),
                          _seen(lambda b: b["wicket"]).alias("wickets"),
                          _seen(lambda b: b["legal"]).alias("legal_balls")).withColumn(
        "overs", balls_to_overs("legal_balls"))


def batting_cards(stream: DataFrame) -> DataFrame:
    """Every batter's innings runs and balls (peak running counters), fours and sixes."""
    ball = F.struct("comment_id")  # copies don't change a peak, so only boundaries are gathered
    return stream.groupBy("match_id", "innings_id", F.col("batsman1_id").alias("batter_id")).agg(
        F.max("batsman1_runs").alias("runs"), F.max("batsman1_balls").alias("balls"),
        F.size(F.collect_set(F.when(is_four(), ball))).cast("bigint").alias("fours"),
        F.size(F.collect_set(F.when(is_six(), ball))).cast("bigint").alias("sixes"))


def bowler_figures(stream: DataFrame) -> DataFrame:
    """Every bowler's figures per innings."""
    figures = _gathered(stream, ["match_id", "innings_id", F.col("bowler1_id").alias("bowler_id")],
                        runs=F.col("runs"), wide=is_wide(), noball=is_noball(), legal=is_legal(),
                        wicket=F.col("wicket_id").isNotNull())
    return figures.select(
        *BOWLER_FIGURES_KEY, _seen(lambda b: b["legal"]).alias("legal_balls"),
        _seen_runs().alias("conceded"), _seen(lambda b: b["wicket"]).alias("wickets"),
        _seen(lambda b: b["legal"] & (b["runs"] == 0)).alias("dots"),
        _seen(lambda b: b["wide"]).alias("wides"),
        _seen(lambda b: b["noball"]).alias("noballs")).select(
        *BOWLER_FIGURES_KEY, "legal_balls", balls_to_overs("legal_balls").alias("overs"),
        "conceded", "wickets", "dots", "wides", "noballs")


def wicket_log(balls: DataFrame, dismissals: DataFrame) -> DataFrame:
    """One row per wicket once both its ball and its dismissal record have arrived.

    Either record may come first, by any distance, so both streams' wickets stay in the state
    store: about one ball in twenty, with the few columns of the log.
    """
    fallen = balls.where(F.col("wicket_id").isNotNull()).select(
        *BALL_KEY, "over", F.col("bowler1_id").alias("bowler_id"),
        F.col("wkt_batsman_name").alias("batter_name")).dropDuplicates(BALL_KEY)
    return fallen.join(dismissals.dropDuplicates(BALL_KEY), BALL_KEY).select(
        *BALL_KEY, "over", "bowler_id", "batter_id", "batter_name", "kind", "fielder_id")


def start_state_table(aggregate: DataFrame, table_path: str, checkpoint: str,
                      files_per_batch: int = 8, available_now: bool = False,
                      trigger_seconds: int | None = None) -> StreamingQuery:
    """Run a streaming aggregate, merging each micro-batch's updated rows into the keyed
    table at ``table_path``.

    The number of a micro-batch is that of its change, so the table belongs to this checkpoint:
    a stream with a new checkpoint needs a new table. Each change is written as
    ``files_per_batch`` files; its size is bounded by what a micro-batch reads.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_into(batch.repartition(files_per_batch), table_path, batch_id)

    writer = (aggregate.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(merge))
    return _start(aggregate.sparkSession, writer, available_now, trigger_seconds)


def start_log(rows: DataFrame, table_path: str, checkpoint: str, available_now: bool = False,
              trigger_seconds: int | None = None) -> StreamingQuery:
    """Append the rows of a stream to Parquet at ``table_path``, each exactly once."""
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("checkpointLocation", checkpoint).option("path", table_path))
    return _start(rows.sparkSession, writer, available_now, trigger_seconds)


def start_unique_feed(stream: DataFrame, table_path: str, checkpoint: str,
                      available_now: bool = False,
                      trigger_seconds: int | None = None) -> StreamingQuery:
    """Add every ball of the feed to the Parquet table at ``table_path`` once, however late copies arrive.

    ``stream`` is the feed as :func:`read_ball_stream` gives it. The stream itself only tells which
    files have arrived. Their balls are compared with the stored ones by key, and whole rows are written
    where they are read. A micro-batch that runs again after a stop adds only the balls that are missing.
    One stream writes to a table at a time.
    """
    spark, schema = stream.sparkSession, stream.schema
    spark.createDataFrame([], schema).write.mode("append").parquet(table_path)

    def add(files: DataFrame, _: int) -> None:
        paths = [unquote(row.file_path) for row in files.collect()]  # given as URIs
        if not paths:
            return
        arrived = spark.read.schema(schema).parquet(*paths)
        # Files without any of these matches are skipped by their statistics, so old seasons cost nothing.
        first, last = arrived.agg(F.min("match_id"), F.max("match_id")).first()
        stored = spark.read.schema(schema).parquet(table_path).where(
            F.col("match_id").between(first, last) | F.col("match_id").isNull())
        deduplicate_in_place(arrived, BALL_KEY, stored).write.mode("append").parquet(table_path)

    writer = (stream.groupBy("_metadata.file_path").count().writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(add))
    return _start(spark, writer, available_now, trigger_seconds)


def _start(spark: SparkSession, writer, available_now: bool,
           trigger_seconds: int | None) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    # Every micro-batch opens and saves the state of each partition, however few rows it has.
    partitions = min(int(spark.conf.get("spark.sql.shuffle.partitions")),
                     spark.sparkContext.defaultParallelism)
    with settings(spark, {**STATE_CONF, "spark.sql.shuffle.partitions": str(partitions)}):
        return writer.start()
