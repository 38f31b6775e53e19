"""Mix a corpus to target shares of sources, languages and topics.

Token counts per source, language and topic are raked: each margin in turn is scaled to its target
until all three fit, which changes the cells as little as the targets allow. The ratio of a cell's
raked to its real tokens, scaled to the share of tokens to keep, is the probability with which its
documents are sampled. Groups too small for their target are kept whole and the others fill up, so
a tiny group doesn't shrink the sample. Everything is plain DataFrame work on a small table of cells.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table, stored

#: Topic of a text: the first of these whose pattern it contains, else `general`.
TOPICS = {"licensing": "(?i)licen[sc]e|copyright|all rights reserved",
          "contact": r"@\w+\.|\+\d+ \(\d+\)", "tabular": r"\S \| \S"}
#: Targets are the corpus' own shares to these powers: below 1, large shares shrink.
FLATTENING = {"source": 0.7, "lang": 0.7, "topic": 1.0}
#: Share of the tokens that a mixture keeps.
KEPT = 0.65
NONE = "(none)"


def topic_of(text: Column, topics: Mapping[str, str] = TOPICS) -> Column:
    found = F.lit("general")
    for name, pattern in reversed(topics.items()):
        found = F.when(text.rlike(pattern), name).otherwise(found)
    return found


def _level(groups: DataFrame) -> float:
    """The factor on every `share` with which the groups, none beyond its `room`, add up to 1."""
    level = 1.0
    while True:
        full = F.col("share") * level >= F.col("room")
        taken, left = groups.agg(F.sum(F.when(full, F.col("room")).otherwise(0.0)),
                                 F.sum(F.when(full, 0.0).otherwise(F.col("share")))).first()
        if not left or (1 - taken) / left <= level * (1 + 1e-9):
            return level
        level = (1 - taken) / left


def rake(cells: DataFrame, targets: Mapping[str, float | Mapping[str, float]],
         weight: str = "tokens", sweeps: int = 5, tolerance: float = 0.001,
         max_rounds: int = 6, most: float | None = None) -> DataFrame:
    """Add `raked`, the cells' weights fitted to the target share of every margin.

    A target is either a mapping of the margin's values to shares (absent values get none) or a
    power to which the margin's own shares are raised. Sweeps stop when no margin value is off by
    more than `tolerance` of the total. Where empty cells make targets unreachable together, the
    last margin is met and the others as nearly as `max_rounds` rounds bring them. With `most`, no
    cell grows to more than so many times its weight; what a group can't take goes to the others in
    proportion to their targets.
    """
    number = lambda frame, column: float(frame.agg(column).first()[0] or 0.0)
    whole = number(cells, F.sum(weight))
    fitted = cells.withColumn("raked", F.col(weight).cast("double"))
    shares = {margin: f"__{margin}" for margin in targets}
    for margin, target in targets.items():
        if isinstance(target, Mapping):
            pairs = [F.lit(x) for value in target
                     for x in (value, target[value] / sum(target.values()))]
            share = F.coalesce(F.create_map(*pairs)[F.col(margin)], F.lit(0.0))
        else:
            own = F.pow(F.sum(weight).cast("double"), F.lit(float(target)))
            parts = number(cells.groupBy(margin).agg(own.alias("part")), F.sum("part"))
            share = F.pow(F.sum(weight).over(Window.partitionBy(margin)).cast("double"),
                          F.lit(float(target))) / F.lit(parts or 1.0)
        fitted = fitted.withColumn(shares[margin], share)
        if most and whole:
            room = F.sum(weight).over(Window.partitionBy(margin)) * F.lit(most / whole)
            fitted = fitted.withColumn("__room", room)
            level = _level(fitted.groupBy(margin).agg(F.first(shares[margin]).alias("share"),
                                                      F.first("__room").alias("room")))
            fitted = fitted.withColumn(shares[margin], F.least(
                F.col(shares[margin]) * level, F.col("__room"))).drop("__room")
    for _ in range(max_rounds):
        for margin in list(targets) * sweeps:
            own = F.sum("raked").over(Window.partitionBy(margin))
            scaled = F.when(own > 0, F.col("raked") * F.col(shares[margin]) * whole / own).otherwise(0.0)
            fitted = fitted.withColumn(
                "raked", F.least(scaled, F.col(weight) * F.lit(most)) if most else scaled)
        fitted = stored(fitted, "raking")
        gaps = reduce(DataFrame.unionAll, (
            fitted.groupBy(margin).agg(F.abs(F.sum("raked") - F.first(share) * whole).alias("gap"))
            .select("gap") for margin, share in shares.items()))
        if number(gaps, F.max("gap")) <= tolerance * whole:
            break
    return fitted.drop(*shares.values())


def mix_corpus(documents: DataFrame,
               targets: Mapping[str, float | Mapping[str, float]] = FLATTENING,
               key: str = "doc_id", text: str = "text", seed: str = "mix",
               keep: float | None = None) -> DataFrame:
    """Sample documents so that tokens meet the targets: all columns plus topic, n_tokens and
    probability.

    Tokens are runs without white space. Null sources and languages form groups of their own; null
    and empty texts have no tokens and are left out. A document is kept if a hash of its key falls
    below its probability, so repeated rows share their fate and every run gives the same sample.
    An existing column of a new name is replaced.

    `keep` is the share of all tokens to sample; groups that hold less than their target then are
    kept whole. Without it, the sample is the largest that meets every target, however small the
    scarcest group makes it.
    """
    margins = list(targets)
    known = documents.drop("topic", "n_tokens", "probability")
    counted = known.withColumns({
        "topic": topic_of(F.coalesce(F.col(text), F.lit(""))),
        "n_tokens": F.coalesce(F.regexp_count(F.col(text), F.lit(r"\S+")), F.lit(0))
    }).where("n_tokens > 0")
    named = {f"__of_{margin}": F.coalesce(F.col(margin), F.lit(NONE)) for margin in margins}
    counted = counted.withColumns(named)
    cells = stored(counted.groupBy(*[F.col(name).alias(margin)
                                     for name, margin in zip(named, margins)])
                   .agg(F.sum("n_tokens").alias("tokens")), "raking")
    rates = rake(cells, targets, most=1 / keep if keep else None).withColumn(
        "rate", F.col("raked") / F.col("tokens"))
    highest = 1 / keep if keep else rates.agg(F.max("rate")).first()[0] or 1.0
    rates = rates.select(*[F.col(margin).alias(name) for name, margin in zip(named, margins)],
                         (F.col("rate") / highest).alias("probability"))
    chance = F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return (counted.join(rates, list(named)).where(chance < F.col("probability"))
            .select(*known.columns, "topic", "n_tokens", "probability"))


def document_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sample the corpus to flattened source and language shares and its own topic shares."""
    return mix_corpus(corpus_table(spark, base_dir, "documents"), keep=KEPT).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability")
