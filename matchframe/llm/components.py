"""Connected components of a link table, computed by shuffles only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tables import stored


def _with_root(edges: DataFrame) -> DataFrame:
    """Add the smallest of each `a` and its neighbours, without gathering a neighbourhood."""
    roots = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))
    return edges.join(roots, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable node of every node that has a link: (node, component).

    `links` has the columns `a` and `b`, in any order and direction, repeats allowed. Every step
    ties each node's neighbours to the smallest of them, first the larger, then the smaller ones,
    until only stars are left. A step moves narrow rows; no neighbourhood is ever collected.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")) \
        .where("a != b").distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_root(both).where("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        small = _with_root(large)
        edges = stored(
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b"))
            .where("a != b").distinct(), "components")
        size, first, second = edges.agg(
            F.count("*"), F.bit_xor(F.xxhash64("a", "b")),
            F.bit_xor(F.xxhash64("b", "a"))).first()
        if before == (size, first, second):
            break
        before = size, first, second
    own = edges.select(F.col("b").alias("a"), "b").distinct()
    return edges.unionAll(own).select(F.col("a").alias("node"), F.col("b").alias("component"))
