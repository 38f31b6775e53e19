"""URL rules answered by a cascade of Bloom filters instead of a join.

A rule names a host and the start of a path and fits that host, its subdomains and every path
that begins with the rule's. A page can only be fitted by a few keys: the ends of its host with as
many labels as some rule, joined to the starts of its path as long as some rule's. The filter
cascade tells exactly which of those keys are listed: its first level encodes the listed keys, the
next one the unlisted keys of the whole corpus that the first lets through, the next the listed
keys that the second lets through, and so on until nothing slips through. For every key of the
corpus the answer is therefore exact, and testing needs only the bits.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.bloom import BloomFilter, encode, may_contain, passes
from matchframe.llm.tables import corpus_table, stored


class Rule(NamedTuple):
    host: str
    path: str
    verdict: str


RULES = (Rule("net", "/", "block"), Rule("example.net", "/en/", "allow"),
         Rule("example.com", "/de/", "block"), Rule("org", "/fr/", "allow"))


def _member(levels: Sequence[BloomFilter], keys: np.ndarray) -> np.ndarray:
    """A key is listed if the number of levels it passes before one rejects it is odd."""
    passed = np.zeros(len(keys), dtype=np.int64)
    alive = np.arange(len(keys))
    for level in levels:
        alive = alive[passes(level, keys[alive])]
        passed[alive] += 1
    return passed % 2 == 1


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[BloomFilter]:
    """Encode which keys of `universe` are in `listed`; both hold one string column, `key`.

    The answers are exact for every key of either table. Null keys are ignored; an empty list
    gives an empty cascade, which contains nothing.
    """
    hashed = F.xxhash64("key").alias("key")
    inside = listed.where("key is not null").select(hashed).distinct()
    count = inside.count()
    if not count:
        return []
    outside = stored(universe.where("key is not null").select(hashed).distinct()
                     .join(inside, "key", "left_anti"), "filter_universe")
    others = outside.count()
    share = min(0.5, max(2.0 ** -20, count / max(1, others)))
    levels: list[BloomFilter] = []
    current, opposite = inside, outside
    while count:
        levels.append(encode(current, count, share if not levels else 0.5, len(levels)))
        slipped = stored(opposite.where(may_contain(levels[-1])("key")), "filter_level")
        current, opposite = slipped, current
        count = current.count()
    return levels


def contains(spark: SparkSession, levels: Sequence[BloomFilter]):
    """A function from a string column to whether the cascade lists it (null: false)."""
    shared = spark.sparkContext.broadcast(list(levels))

    @F.pandas_udf("boolean")
    def member(keys: pd.Series) -> pd.Series:
        return pd.Series(_member(shared.value, keys.to_numpy(np.int64).view(np.uint64)))

    return lambda key: key.isNotNull() & member(F.xxhash64(key))


def url_host(url: Column) -> Column:
    """Host after the first `://`, ASCII letters lower-cased; empty without one."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """Path between the host and the query or fragment; empty without a host part."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES, url: str = "url",
               default: str = "allow") -> DataFrame:
    """Add host, path, rule and verdict to every row; the longest fitting rule wins.

    Rows without a fitting rule, null urls included, get a null rule and the default verdict.
    Existing columns of those four names are replaced; repeated rows are judged alike.
    """
    spark = pages.sparkSession
    parsed = pages.withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    shapes = sorted({(rule.host.count(".") + 1, len(rule.path)) for rule in rules})
    keys = [F.concat(F.substring_index("host", ".", -labels), F.substring("path", 1, length))
            for labels, length in shapes]
    if not keys:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})
    universe = parsed.select(F.explode(F.array_distinct(F.array(*keys))).alias("key"))
    found = []
    for verdict in sorted({rule.verdict for rule in rules}):
        listed = spark.createDataFrame(
            [(rule.host + rule.path,) for rule in rules if rule.verdict == verdict], "key string")
        member = contains(spark, build_cascade(listed, universe))
        found += [F.when(member(key), F.struct(F.length(key).alias("size"), key.alias("rule"),
                                               F.lit(verdict).alias("verdict"))) for key in keys]
    best = reduce(lambda a, b: F.greatest(a, b), found) if len(found) > 1 else found[0]
    return (parsed.withColumn("__best", best)
            .withColumns({"rule": F.col("__best.rule"),
                          "verdict": F.coalesce("__best.verdict", F.lit(default))})
            .drop("__best"))


def page_url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge the url of every crawled page by the block and allow rules."""
    pages = corpus_table(spark, base_dir, "pages").select("page_id", "url")
    return judge_urls(pages).select("page_id", "host", "path", "rule", "verdict")
