"""The largest inner products of query vectors with all vectors, exactly.

An inner product is the cosine times both lengths. Vectors are sorted by length and cut into buckets.
Each query first meets the bucket with the longest vectors, which gives it a score to beat. That score
and a bucket's greatest length make a local threshold for the cosine: above one, the bucket is never
visited. Inside a bucket a query looks either at the vectors that are long enough, or at those whose
share in the query's strongest direction is large enough for that cosine, whichever are fewer, and
computes their products.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table, numbered, stored

_JOB = "inner_products"
_FOUND = "query_id long, vec_id long, score long"
#: Bounds are widened by this much, more than lengths and cosines can be off by rounding.
_SLACK = 1e-9
#: Products up to here are exact in floating point, which multiplies matrices much faster.
_EXACT = 2.0 ** 53


def whole_numbers(vector: Column, scale: int) -> Column:
    """Each component times `scale`, rounded down; NULL if any is missing or not finite."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def _matrix(table: pa.Table) -> np.ndarray:
    column = table["vector"].combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


class Bucket:
    """Vectors of similar length, the longest first."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(np.float64) ** 2).sum(1))
        order = np.lexsort((ids, -lengths))
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        self._shares: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def long_enough(self, length: float, floor: float) -> int:
        """How many vectors, from the longest, can reach the score `floor` by their length."""
        needed = floor / length * (1 - _SLACK)
        return int(np.searchsorted(-self.lengths, -needed, side="right"))

    def well_directed(self, query: np.ndarray, length: float, floor: float) -> np.ndarray:
        """The vectors whose share in the query's strongest direction allows the local cosine."""
        cosine = floor / (length * self.lengths[0])
        axis = int(np.abs(query).argmax())
        own = query[axis] / length
        if axis not in self._shares:
            shares = self.vectors[:, axis] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(shares, kind="stable")
            self._shares[axis] = shares[order], order
        shares, order = self._shares[axis]
        spread = math.sqrt(max(1 - cosine * cosine, 0) * max(1 - own * own, 0)) + _SLACK
        low = -1 - _SLACK if cosine <= -own else own * cosine - spread
        high = 1 + _SLACK if cosine <= own else own * cosine + spread
        return order[np.searchsorted(shares, low):np.searchsorted(shares, high, side="right")]

    def products(self, queries: np.ndarray, lengths: np.ndarray, some) -> np.ndarray:
        """Exact products of the queries with the vectors that `some` selects."""
        fast = lengths.max(initial=0) * self.lengths[0] < _EXACT
        kind = np.float64 if fast else np.int64
        return (queries.astype(kind) @ self.vectors[some].astype(kind).T).astype(np.int64)

    def best(self, own: int, scores: np.ndarray, some, floor: float, count: int,
             ) -> list[tuple[int, int, int]]:
        """The highest scores as (query, vector, score), without the query's own vector."""
        ids = self.ids[some]
        other = ids != own
        ids, scores = ids[other], scores[other]
        if len(scores) > count:
            floor = max(floor, np.partition(scores, -count)[-count])
        good = np.flatnonzero(scores >= floor)
        order = good[np.lexsort((ids[good], -scores[good]))][:count]
        return [(own, int(ids[n]), int(scores[n])) for n in order]


def _search(count: int):
    def search(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        found: list[tuple[int, int, int]] = []
        if len(queries) and len(vectors):
            bucket = Bucket(vectors["id"].to_numpy(), _matrix(vectors))
            points, ids = _matrix(queries), queries["id"].to_numpy()
            lengths = np.sqrt((points.astype(np.float64) ** 2).sum(1))
            floors = queries["floor"].to_numpy(zero_copy_only=False).astype(float)
            floors = np.where(np.isnan(floors), -np.inf, floors)
            reach = np.full(len(ids), len(bucket.ids))
            for n in np.flatnonzero(floors > 0):
                reach[n] = bucket.long_enough(lengths[n], floors[n])
                directed = bucket.well_directed(points[n], lengths[n], floors[n]) if reach[n] else ()
                if len(directed) < reach[n] // 8:  # fewer, by more than a single search costs
                    reach[n] = 0
                    if len(directed):
                        scores = bucket.products(points[n:n + 1], lengths, directed)[0]
                        found += bucket.best(int(ids[n]), scores, directed, floors[n], count)
            together = np.flatnonzero(reach)
            for start in range(0, len(together), 256):
                some = together[start:start + 256]
                long = slice(0, int(reach[some].max()))
                for n, scores in zip(some, bucket.products(points[some], lengths, long)):
                    found += bucket.best(int(ids[n]), scores, long, floors[n], count)
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(column, pa.int64())
                         for name, column in zip(("query_id", "vec_id", "score"), columns)})

    return search


def _best(found: DataFrame, count: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def largest_products(vectors: DataFrame, queries: DataFrame, key: str, vector: str, count: int = 5,
                     bucket_rows: int = 4096, block_rows: int = 4096) -> DataFrame:
    """The `count` largest inner products of every query: query_id, rank, vec_id, score.

    Both tables hold whole-number vectors (array<long>) whose products fit into 64 bits. Ties go to the
    smaller key, a query never finds its own key, and with too few vectors all are returned. Vectors of
    another width than the query's take no part, nor do null ones and null keys; zero vectors do. Rows
    that repeat a key count once, by their smallest vector. Other columns are ignored.

    Buckets hold `bucket_rows` vectors and queries come in blocks of about `block_rows`, so a task's
    memory is bounded however many vectors have the same length.
    """
    def clean(table: DataFrame) -> DataFrame:
        rows = table.where(F.col(vector).isNotNull() & F.col(key).isNotNull()).groupBy(
            F.col(key).cast("long").alias("id")).agg(F.min(vector).alias("vector"))
        length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
        return rows.select("id", "vector", F.size("vector").alias("width"), length.alias("length"))

    placed = numbered(clean(vectors).withColumn("shortness", -F.col("length")),
                      ["width", "shortness", "id"], _JOB).withColumn(
        "bucket", F.floor(F.col("position") / bucket_rows)).drop("position", "shortness")
    buckets = stored(placed.groupBy("width", "bucket").agg(F.max("length").alias("longest")), _JOB)
    firsts = buckets.groupBy("width").agg(F.min("bucket").alias("bucket"))
    asked = stored(clean(queries), _JOB)
    blocks = math.ceil(asked.count() / block_rows) or 1
    asked = asked.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)))

    def met(pairs: DataFrame) -> DataFrame:
        """Search each query in the bucket it is paired with."""
        place = ["width", "bucket", "block"]
        visited = placed.join(pairs.select(*place).distinct().toDF(*place), ["width", "bucket"])
        return pairs.groupBy(*place).cogroup(visited.groupBy(*place)).applyInArrow(
            _search(count), _FOUND)

    first = stored(met(asked.join(firsts, "width").withColumn("floor", F.lit(None).cast("long"))), _JOB)
    floors = first.groupBy("query_id").agg(F.min("score").alias("floor"), F.count("*").alias("n"))
    floor = F.when(F.col("n") == count, F.col("floor"))
    later = (asked.join(floors, F.col("id") == F.col("query_id"), "left").withColumn("floor", floor)
             .drop("n", "query_id").join(buckets, "width")
             .join(firsts.withColumnRenamed("bucket", "first"), "width")
             .where((F.col("bucket") != F.col("first"))
                    & (F.col("floor").isNull()
                       | (F.col("length") * F.col("longest") * (1 + _SLACK) >= F.col("floor"))))
             .drop("longest", "first"))
    return _best(first.unionAll(met(later)), count).select("query_id", "rank", "vec_id", "score")


def embedding_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five largest inner products of every fiftieth embedding with all others, in 256ths."""
    numbers = corpus_table(spark, base_dir, "embeddings").select(
        "vec_id", whole_numbers(F.col("embedding"), 256).alias("embedding"))
    return largest_products(numbers, numbers.where("vec_id % 50 = 0"), "vec_id", "embedding")
