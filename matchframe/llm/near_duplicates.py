"""Exact set-similarity join of documents by parity sketches.

A document is the set of its word shingles. Each shingle's hash falls into one piece of the
document's sketch and is XOR-ed into it, so two sketches differ in at most as many pieces as the
sets differ in shingles. Documents of one size band use the same number of pieces, more than the
shingles that linked documents may differ in; some pieces of two linked documents are therefore
equal. Each document lists its fullest pieces, just as many as guarantee that one equal piece is
listed by both, and equal listed pieces make candidates.

Groups of copies are never expanded into pairs. Equal sets count as one document. Of the documents
that list a piece, each is first compared with the smallest id among them; only documents that stay
in different components after that are compared with each other, by a finer sketch of single parity
bits inside the join and then exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.bloom import BloomFilter, encode, passes
from matchframe.llm.components import connected_components
from matchframe.llm.tables import corpus_table, stored
from matchframe.llm.textarrays import WHITE_SPACE, mix, shingles, slices, words

#: 64-bit words of the parity-bit sketch.
BIT_WORDS = 16


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids and distinct shingle hashes, sorted, for a bounded amount of text at a time."""
    for row, data, offsets in slices(batch.column("text")):
        hashes, _, _, rows = words(data, offsets, WHITE_SPACE)
        hashes, rows = shingles(hashes, rows, size)
        ends = np.searchsorted(rows, np.arange(len(offsets)))
        yield (batch.column("id").slice(row, len(offsets) - 1),
               [np.unique(hashes[begin:end]) for begin, end in zip(ends[:-1], ends[1:])])


def _differences(size: int, percent: int) -> int:
    """Shingles by which a set of this size can differ from a linked one, at most."""
    return size * (100 - percent) // percent


def _listed_pieces(hashes: np.ndarray, percent: int) -> list[np.ndarray]:
    """Keys of the pieces a set lists, for its own size band and the next one if it may link there."""
    size, found = len(hashes), []
    spare = _differences(size, percent)
    if not spare:
        return found  # a set this small links with equal sets only
    band = size.bit_length()
    for top in (band, band + 1)[:1 + (size + spare >= 1 << band)]:
        pieces = _differences(1 << top, percent) * 5 // 4 + 2
        piece = (hashes % np.uint64(pieces)).astype(np.int64)
        order = np.argsort(piece, kind="stable")
        filled, start, count = np.unique(piece[order], return_index=True, return_counts=True)
        parity, fill = np.zeros(pieces, np.uint64), np.zeros(pieces, np.uint64)
        parity[filled] = np.bitwise_xor.reduceat(hashes[order], start)
        fill[filled] = count
        keys = mix(parity ^ mix(np.arange(pieces, dtype=np.uint64) + np.uint64(top << 40)))
        rank = np.minimum(fill, np.uint64(0xFFFF)) << np.uint64(48) | keys >> np.uint64(16)
        found.append(keys[np.argpartition(rank, pieces - spare - 1)[pieces - spare - 1:]])
    return found


def _signatures(size: int, percent: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in (part for batch in batches for part in _shingle_sets(batch, size)):
            listed = [_listed_pieces(hashes, percent) for hashes in sets]
            counts = np.cumsum([0] + [sum(map(len, keys)) for keys in listed])
            flat = np.concatenate([np.zeros(0, np.uint64), *(part for keys in listed for part in keys)])
            bits = [np.packbits((np.bincount((hashes & np.uint64(64 * BIT_WORDS - 1)).astype(np.int64),
                                             minlength=64 * BIT_WORDS) & 1).astype(np.uint8))
                    for hashes in sets]
            first = np.array([np.bitwise_xor.reduce(hashes) for hashes in sets], np.uint64)
            second = np.array([hashes.sum(dtype=np.uint64) for hashes in sets], np.uint64)
            columns = {"id": ids, "size": pa.array([len(hashes) for hashes in sets], pa.int32()),
                       "first": pa.array(first.view(np.int64)),
                       "second": pa.array(second.view(np.int64)),
                       "keys": pa.ListArray.from_arrays(pa.array(counts, pa.int32()),
                                                        pa.array(flat.view(np.int64))),
                       "bits": pa.ListArray.from_arrays(
                           pa.array(np.arange(len(sets) + 1) * BIT_WORDS, pa.int32()),
                           pa.array(np.concatenate(bits).view(np.int64)))}
            yield pa.record_batch(list(columns.values()), list(columns))

    return sign


def _with_sets(size: int, wanted: BloomFilter):
    """Sets of the texts whose key the filter may contain."""
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = (batch.filter(pa.array(passes(wanted, batch.column("key").to_numpy().view(np.uint64))))
                  for batch in batches)
        for ids, sets in (part for batch in listed for part in _shingle_sets(batch, size)):
            yield pa.record_batch([ids, pa.array([hashes.view(np.int64) for hashes in sets],
                                                 pa.list_(pa.int64()))], ["id", "shingles"])

    return expand


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are similar enough, by exact intersection."""
    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("right"))
    common = F.size(F.array_intersect("left", "right"))
    return (pairs.join(left, "a").join(right, "b").withColumn("common", common)
            .where(100 * F.col("common")
                   >= percent * (F.size("left") + F.size("right") - F.col("common")))
            .select("a", "b"))


def _close(a: Column, b: Column, percent: int) -> Column:
    """Whether two set sizes allow a link at all."""
    return 100 * F.least(a, b) >= percent * F.greatest(a, b)


def _unlinked_neighbours(shared: DataFrame, grouped: DataFrame, signed: DataFrame,
                         percent: int) -> DataFrame:
    """Pairs that share a piece, lie in different components and may still link.

    The parity bits of two linked sets differ in no more places than the sets in shingles; pairs
    that differ more are dropped inside the join.
    """
    labelled = (shared.select("piece", "id", "size")
                .join(grouped.withColumnRenamed("node", "id"), "id", "left")
                .select("piece", "id", "size", F.coalesce("component", "id").alias("component")))
    mixed = stored(labelled.groupBy("piece").agg(F.min("component").alias("low"),
                                                 F.max("component").alias("high"))
                   .where("low != high").select("piece"), "near_duplicates")
    open_pieces = (labelled.join(mixed, "piece", "left_semi")
                   .join(signed.select("id", "bits"), "id"))
    a, b = open_pieces.alias("a"), open_pieces.alias("b")
    apart = sum((F.bit_count(F.col("a.bits")[n].bitwiseXOR(F.col("b.bits")[n]))
                 for n in range(BIT_WORDS)), F.lit(0))
    return a.join(b, (F.col("a.piece") == F.col("b.piece")) & (F.col("a.id") > F.col("b.id"))
                  & (F.col("a.component") != F.col("b.component"))
                  & _close(F.col("a.size"), F.col("b.size"), percent)
                  & (apart * (100 + percent)
                     <= (F.col("a.size") + F.col("b.size")) * (100 - percent))
                  ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = 5, percent: int = 80,
                    key: str = "doc_id", text: str = "text",
                    filter_bytes: int = 128 << 20) -> DataFrame:
    """Group documents whose shingle sets overlap: key, n_shingles, component_id.

    Words are runs without white space, A-Z lower-cased. Two documents link when their common
    shingles are at least `percent` percent of all their shingles; the component is the smallest key
    reachable by links, the document's own included. A text with fewer words than a shingle is one
    shingle; null and wordless texts have none and link with nothing. Keys are integers; rows
    repeated with their text are copies of each other. Every input row gives one output row; other
    columns are ignored. A filter of at most `filter_bytes` spares most texts without a candidate the
    exact comparison; a smaller one only spares fewer.
    """
    rows = documents.select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    signed = stored(rows.mapInArrow(
        _signatures(shingle_words, percent),
        "id long, size int, first long, second long, keys array<long>, bits array<long>"),
        "near_duplicates")
    same = ["size", "first", "second"]
    classes = stored(
        signed.where("size > 0 and id is not null").groupBy(*same)
        .agg(F.min(F.struct("id", "keys")).alias("one")).select("one.*", "size"), "near_duplicates")
    pieces = classes.select("id", "size", F.explode("keys").alias("piece"))
    centers = stored(
        pieces.groupBy("piece").agg(F.min(F.struct("id", "size")).alias("center"),
                                    F.max("id").alias("last"))
        .where("last != center.id").drop("last"), "near_duplicates")
    shared = stored(pieces.join(centers, "piece"), "near_duplicates")
    members = shared.select(F.xxhash64("id").alias("key")).distinct()
    wanted = encode(members, members.count(), 0.02, max_bytes=filter_bytes)
    sets = stored(
        rows.where("id is not null").withColumn("key", F.xxhash64("id"))
        .mapInArrow(_with_sets(shingle_words, wanted), "id long, shingles array<long>"),
        "near_duplicates")

    stars = (shared.where((F.col("id") != F.col("center.id"))
                          & _close(F.col("size"), F.col("center.size"), percent))
             .select(F.col("id").alias("a"), F.col("center.id").alias("b")).distinct())
    links = stored(_linked(stars, sets, percent), "near_duplicates")
    grouped = connected_components(links)
    more = stored(_linked(_unlinked_neighbours(shared, grouped, signed, percent), sets, percent),
                  "near_duplicates")
    if not more.isEmpty():
        grouped = connected_components(links.unionAll(more))

    nodes = (signed.where("size > 0").groupBy(*same).agg(F.min("id").alias("node"))
             .join(grouped, "node", "left")
             .select(*same, F.coalesce("component", "node").alias("component")))
    return (signed.select("id", *same).join(nodes, same, "left")
            .select(F.col("id").alias(key), F.col("size").cast("long").alias("n_shingles"),
                    F.coalesce("component", "id").alias("component_id")))


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group all documents that share 85 percent of their four-word shingles."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), 4, 85)
