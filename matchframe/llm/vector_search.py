"""Approximate nearest neighbours from one navigable small-world graph per shard.

Vectors are dealt to shards of some thousands by a hash of their id. Each shard's equal vectors
become one node, nodes get a random highest layer, and every layer links each node to near nodes
that lie in different directions. Layers are flat arrays of neighbour numbers. A search enters at
the sparse top layer and follows links downwards with a beam of candidates. The shards' best
results are merged, so the index grows by shards and no graph has to fit more than one task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table, stored
from matchframe.llm.textarrays import mix

LINKS = 16
_INDEX = "width int, shard int, ids binary, starts binary, vectors binary, layers array<binary>"
_BLOCK = "width int, block int, ids binary, vectors binary"
_FOUND = "query_id long, vec_id long, score double"


def usable(vector: Column) -> Column:
    """Whether a vector can be searched: not null, not zero, every component finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x)
                      & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return ((left * left).sum(1)[:, None] + (right * right).sum(1)[None]
            - 2 * left @ right.T).clip(0)


def _link(vectors: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Neighbour numbers of one layer, a row of 2 * LINKS per member, padded with -1.

    Of a node's nearest candidates, one is linked only if no linked one is nearer to it than the
    node is. Links lead both ways; a node in demand keeps its nearest ones.
    """
    points = vectors[members]
    near = min(len(members) - 1, 3 * LINKS)
    table = np.full((len(members), 2 * LINKS), -1, dtype=np.int32)
    if near < 1:
        return table
    sources, targets, lengths = [], [], []
    for begin in range(0, len(members), 512):
        part = np.arange(begin, min(begin + 512, len(members)))
        gaps = _distances(points[part], points)
        gaps[np.arange(len(part)), part] = np.inf
        nearest = np.argpartition(gaps, near - 1, axis=1)[:, :near]
        gaps = np.take_along_axis(gaps, nearest, 1)
        order = np.argsort(gaps, axis=1, kind="stable")
        nearest, gaps = np.take_along_axis(nearest, order, 1), np.take_along_axis(gaps, order, 1)
        found = points[nearest]
        squares = (found * found).sum(2)
        between = squares[:, :, None] + squares[:, None] - 2 * found @ found.transpose(0, 2, 1)
        linked = np.zeros(nearest.shape, dtype=bool)
        for rank in range(near):
            hidden = (linked[:, :rank] & (between[:, rank, :rank] < gaps[:, rank, None])).any(1)
            linked[:, rank] = ~hidden & (linked[:, :rank].sum(1) < LINKS)
        at, rank = np.nonzero(linked)
        sources += [part[at], nearest[at, rank]]
        targets += [nearest[at, rank], part[at]]
        lengths += [gaps[at, rank]] * 2
    source, target, length = map(np.concatenate, (sources, targets, lengths))
    order = np.lexsort((target, length, source))
    source, target = source[order], target[order]
    _, once = np.unique(source.astype(np.int64) * len(members) + target, return_index=True)
    once.sort()
    source, target = source[once], target[once]
    place = np.arange(len(source)) - np.searchsorted(source, source)
    kept = place < 2 * LINKS
    table[source[kept], place[kept]] = members[target[kept]]
    return table


def build_shard(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """Index one shard; equal vectors share a node that lists their ids in order."""
    order = np.lexsort((ids, *vectors.T[::-1]))
    ids, vectors = ids[order], vectors[order]
    fresh = np.ones(len(ids), dtype=bool)
    fresh[1:] = (vectors[1:] != vectors[:-1]).any(1)
    starts = np.append(np.flatnonzero(fresh), len(ids)).astype(np.int64)
    nodes = np.ascontiguousarray(vectors[fresh], dtype=np.float32)
    chance = (mix(ids[fresh].astype(np.uint64)) >> np.uint64(11)) / float(1 << 53)
    height = np.floor(-np.log(np.maximum(chance, 1e-18)) / math.log(LINKS)).astype(int)
    layers, level = [], 0
    while True:
        members = np.flatnonzero(height >= level) if level else np.arange(len(nodes))
        if level and len(members) < 2:
            break
        links = np.full((len(nodes), 2 * LINKS), -1, np.int32) if not level else None
        table = _link(nodes, members)
        packed = table if links is not None else np.column_stack([members.astype(np.int32), table])
        layers.append(np.ascontiguousarray(packed).tobytes())
        if len(members) <= 2 * LINKS:
            break
        level += 1
    return {"ids": ids.astype(np.int64).tobytes(), "starts": starts.tobytes(),
            "vectors": nodes.tobytes(), "layers": layers}


class ShardSearch:
    """The search over one stored shard."""

    def __init__(self, width: int, ids: bytes, starts: bytes, vectors: bytes, layers: list[bytes]):
        self.ids, self.starts = np.frombuffer(ids, np.int64), np.frombuffer(starts, np.int64)
        self.vectors = np.frombuffer(vectors, np.float32).reshape(-1, width)
        self.base = np.frombuffer(layers[0], np.int32).reshape(-1, 2 * LINKS)
        self.upper = [np.frombuffer(layer, np.int32).reshape(-1, 2 * LINKS + 1)
                      for layer in layers[1:]]

    def _beam(self, query: np.ndarray, links, entries: np.ndarray, width: int) -> np.ndarray:
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[entries] = True
        best, gaps = entries, ((self.vectors[entries] - query) ** 2).sum(1)
        fresh = entries
        while len(fresh):
            reached = links(fresh).ravel()
            reached = np.unique(reached[reached >= 0])
            reached = reached[~seen[reached]]
            seen[reached] = True
            best = np.concatenate([best, reached])
            gaps = np.concatenate([gaps, ((self.vectors[reached] - query) ** 2).sum(1)])
            if len(best) > width:
                kept = np.argpartition(gaps, width - 1)[:width]
                best, gaps = best[kept], gaps[kept]
            fresh = np.intersect1d(best, reached, assume_unique=True)
        return best

    def nearest(self, query: np.ndarray, own: int, count: int, beam: int,
                ) -> list[tuple[float, int]]:
        """The `count` nearest found, as (distance, id), without the query's own row."""
        entries = self.upper[-1][:, 0] if self.upper else np.arange(len(self.vectors))[:beam]
        for layer in reversed(self.upper):
            links = lambda nodes, layer=layer: layer[np.searchsorted(layer[:, 0], nodes), 1:]
            entries = self._beam(query, links, entries, beam)
        best = self._beam(query, lambda nodes: self.base[nodes], entries, beam)
        gaps = np.sqrt(((self.vectors[best].astype(np.float64) - query) ** 2).sum(1))
        found = []
        for node in np.argsort(gaps, kind="stable")[:count + 1]:
            ids = self.ids[self.starts[best[node]]:self.starts[best[node] + 1]]
            found += [(float(gaps[node]), int(i)) for i in ids[:count + 1] if i != own]
        return sorted(found)[:count]


def build_index(vectors: DataFrame, key: str, vector: str, shard_rows: int = 16384) -> DataFrame:
    """One row per shard with its graph; vectors of different widths never share a shard.

    Null, zero and non-finite vectors are left out; repeated rows are all indexed.
    """
    rows = vectors.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.size(vector).alias("width"), F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<float>").alias("vector"))
    shards = max(1, math.ceil(rows.count() / shard_rows))
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))

    def build(key: tuple, table: pa.Table) -> pa.Table:
        built = build_shard(table["id"].to_numpy(), _matrix(table["vector"]))
        return pa.table({"width": pa.array([key[0].as_py()], pa.int32()),
                         "shard": pa.array([key[1].as_py()], pa.int32()),
                         **{name: pa.array([value], pa.list_(pa.binary()) if name == "layers"
                                           else pa.binary()) for name, value in built.items()}})

    return rows.groupBy("width", "shard").applyInArrow(build, _INDEX)


def search_index(index: DataFrame, queries: DataFrame, key: str, vector: str, count: int = 10,
                 beam: int = 128, block_rows: int = 16384) -> DataFrame:
    """The `count` nearest indexed vectors of every query: query_id, rank, vec_id, score.

    Nearness is Euclidean distance, ties go to the smaller id, and a query never finds its own id.
    Queries are packed into blocks, and each block meets each shard once, where the shard is: shards
    are moved once, and no side is broadcast, since every shard needs its own copy of all blocks.
    Unusable query vectors, and those of a width that is not indexed, get no rows; with too few
    vectors, all are returned.
    """
    rows = queries.where(usable(F.col(vector)) & F.col(key).isNotNull()).select(
        F.size(vector).alias("width"), F.col(key).cast("long").alias("id"),
        F.col(vector).cast("array<float>").alias("vector"))
    blocks = max(1, math.ceil(rows.count() / block_rows))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))

    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"width": pa.array([key[0].as_py()], pa.int32()),
                         "block": pa.array([key[1].as_py()], pa.int32()),
                         "ids": pa.array([table["id"].to_numpy().tobytes()], pa.binary()),
                         "vectors": pa.array([_matrix(table["vector"]).tobytes()], pa.binary())})

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = ShardSearch(row["width"], row["ids"], row["starts"], row["vectors"],
                                    row["layers"])
                own = np.frombuffer(row["query_ids"], np.int64)
                points = np.frombuffer(row["query_vectors"], np.float32).reshape(len(own), -1)
                found = [(int(i), near, gap) for i, point in zip(own, points)
                         for gap, near in shard.nearest(point, i, count, beam)]
                columns = list(zip(*found)) or [(), (), ()]
                yield pa.record_batch([pa.array(columns[0], pa.int64()),
                                       pa.array(columns[1], pa.int64()),
                                       pa.array(columns[2], pa.float64())],
                                      ["query_id", "vec_id", "score"])

    shards = index.agg(F.coalesce(F.max("shard"), F.lit(0))).first()[0] + 1
    packed = (rows.groupBy("width", "block").applyInArrow(pack, _BLOCK)
              .select("width", "block", F.col("ids").alias("query_ids"),
                      F.col("vectors").alias("query_vectors"),
                      F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")))
    place = (shards, "width", "shard")
    pairs = index.repartition(*place).join(packed.repartition(*place).hint("merge"), ["width", "shard"])
    found = pairs.mapInArrow(search, _FOUND).distinct()
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched among all."""
    embeddings = corpus_table(spark, base_dir, "embeddings")
    index = stored(build_index(embeddings, "vec_id", "embedding"), "vector_index")
    return search_index(index, embeddings.where("vec_id % 100 = 0"), "vec_id", "embedding")
