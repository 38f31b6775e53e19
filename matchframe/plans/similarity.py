"""Batters who score alike."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.functions.cricket import is_noball, is_wide
from matchframe.plans.deliveries import unique_balls
from matchframe.sources import tables
from matchframe.storage import run_folder

MIN_BALLS = 60
SHARES = ["outs", "dots", "ones", "twos", "fours", "sixes"]
_PAIR = "batter_id long, similar_id long, distance double"


def scoring_profiles(raw_balls: DataFrame, min_balls: int = MIN_BALLS) -> DataFrame:
    """Shares of a batter's balls by outcome: a wicket, or else the runs off the bat.

    Batters with fewer than `min_balls` balls have no profile. Wides are left out; two and three runs are
    one outcome, as are four and five, and all above.
    """
    off_bat = F.col("runs") - F.when(is_noball(), 1).otherwise(0)
    outcome = (F.when(F.col("wicket_id").isNotNull(), 0).when(off_bat < 1, 1).when(off_bat == 1, 2)
               .when(off_bat <= 3, 3).when(off_bat <= 5, 4).otherwise(5))
    return (unique_balls(raw_balls.where(~is_wide())).groupBy(F.col("batsman1_id").alias("batter_id"))
            .agg(F.count("*").alias("balls"),
                 *[F.count_if(outcome == n).alias(name) for n, name in enumerate(SHARES)])
            .where(F.col("balls") >= min_balls)
            .select("batter_id", *[(F.col(name) / F.col("balls")).alias(name) for name in SHARES]))


def _nearest(seekers: pd.DataFrame, others: pd.DataFrame, most: int) -> pd.DataFrame:
    """The `most` nearest others of every seeker, ties to the smaller id, a few seekers at a time."""
    others = others.sort_values("batter_id")
    ids, places = others["batter_id"].to_numpy(), others[SHARES].to_numpy()
    found = [pd.DataFrame({"batter_id": [], "similar_id": [], "distance": []})]
    for first in range(0, len(seekers), 256):
        some = seekers.iloc[first:first + 256]
        own = some["batter_id"].to_numpy()
        distances = np.sqrt(sum((some[name].to_numpy()[:, None] - places[:, n]) ** 2
                                for n, name in enumerate(SHARES)))
        distances[own[:, None] == ids] = np.inf
        order = np.argsort(distances, axis=1, kind="stable")[:, :most]
        pairs = pd.DataFrame({"batter_id": np.repeat(own, order.shape[1]), "similar_id": ids[order].ravel(),
                              "distance": np.take_along_axis(distances, order, axis=1).ravel()})
        found.append(pairs[np.isfinite(pairs["distance"])])
    return pd.concat(found).astype({"batter_id": "int64", "similar_id": "int64", "distance": "float64"})


def nearest_profiles(profiles: DataFrame, most: int = 10, block_size: int = 2048) -> DataFrame:
    """The `most` nearest other profiles of each: batter_id, rank, similar_id, distance.

    Exact, without comparing all pairs. Profiles are laid out along a curve that keeps alike ones together,
    and cut into blocks of about `block_size`. The nearest within the own block bound the distance of the
    true ones; only blocks whose range of shares comes that near are searched besides. The driver holds
    the ranges, one row per block.
    """
    spark = profiles.sparkSession
    folder = run_folder(spark, "similar_batters")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    # The curve's position takes turns with the bits of all shares, the highest bits first.
    steps = [F.least(F.floor(F.col(name) * 32), F.lit(31)) for name in SHARES]
    curve = reduce(lambda so_far, bit: F.shiftleft(so_far, 1) + bit,
                   [F.shiftright(step, level).bitwiseAND(1) for level in range(4, -1, -1) for step in steps])
    profiles = stored(profiles, "profiles")
    blocks = stored(profiles.repartitionByRange(profiles.count() // block_size + 1, curve, "batter_id")
                    .withColumn("block", F.spark_partition_id()), "blocks")
    ranges = blocks.groupBy("block").agg(*[F.min(name).alias(f"low_{name}") for name in SHARES],
                                         *[F.max(name).alias(f"high_{name}") for name in SHARES]).toPandas()
    low, high = (ranges[[f"{end}_{name}" for name in SHARES]].to_numpy() for end in ("low", "high"))
    numbers = ranges["block"].to_numpy()

    def within(block: pd.DataFrame) -> pd.DataFrame:
        return _nearest(block, block, most)

    def blocks_in_reach(batches):
        for batch in batches:
            for row, own, reach in zip(batch[SHARES].to_numpy(), batch.itertuples(), batch["reach"]):
                gaps = np.maximum(np.maximum(low - row, row - high), 0.0)
                # A little more than the reach, as the two distances are rounded differently.
                near = numbers[(np.sqrt((gaps ** 2).sum(1)) <= reach + 1e-9) & (numbers != own.block)]
                yield pd.DataFrame({"batter_id": own.batter_id, **dict(zip(SHARES, row)), "block": near})

    def across(seekers: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        return _nearest(seekers, block, most)

    near = stored(blocks.groupBy("block").applyInPandas(within, _PAIR), "within")
    reach = near.groupBy("batter_id").agg(F.when(F.count("*") == most, F.max("distance")).alias("reach"))
    seekers = blocks.join(reach, "batter_id", "left").withColumn(
        "reach", F.coalesce("reach", F.lit(float("inf"))))
    visits = seekers.mapInPandas(blocks_in_reach, blocks.schema)
    far = visits.groupBy("block").cogroup(blocks.groupBy("block")).applyInPandas(across, _PAIR)
    rank = F.row_number().over(Window.partitionBy("batter_id").orderBy("distance", "similar_id"))
    return near.unionAll(far).withColumn("rank", rank).where(F.col("rank") <= most).select(
        "batter_id", "rank", "similar_id", "distance")


def similar_batters(spark: SparkSession, base_dir: str) -> DataFrame:
    return nearest_profiles(scoring_profiles(tables.balls(spark, base_dir)))
