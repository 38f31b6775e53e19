"""Find documents that contain benchmark items, reworded ones included.

Passages and items are TF-IDF vectors over the benchmark's words. A randomised singular value
decomposition, its sums formed on the executors, gives the directions that matter; in their space
passages of several lengths in every document are compared with all items by cosine. Near ones are
then read word by word, if they share enough words with the item at all: it counts as leaked if most of
its words appear in order, or a good part of them together with its answer, the last words of the item.
Unchanged items are also found exactly, by the shingle of their first words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table, short_batches
from matchframe.llm.textarrays import NOT_LETTER, SLICE_BYTES, shingles, slices, words

#: Items are cut into parts of two neighbouring runs of so many words.
STRIDE = 16
#: Passages of documents start at every so many words and are up to so many such steps long, two at
#: least: short ones aren't diluted by the text around a short item.
STEP, MOST_STEPS = 8, 4
#: Items are compared in blocks of at most about so many.
BLOCK_ITEMS = 10_000
#: Compared are the words found in at most this share of the documents, and each passage's rarest.
RARE, LEAST_TERMS = 0.03, 6
#: Terms whose sums travel together.
_CHUNK = 256


class Limits(NamedTuple):
    """When a passage is read word by word, and when an item counts as leaked."""
    cosine: float = 0.45
    ordered_words: float = 0.65
    with_answer: float = 0.45
    answer_words: int = 6


class Space(NamedTuple):
    terms: np.ndarray       # sorted word hashes
    directions: np.ndarray  # term x dimension, term weights included


class Item(NamedTuple):
    key: int
    places: dict[int, int]  # word -> bits of its places in the item
    size: int
    answer: tuple[int, ...]
    words: np.ndarray


def _known(terms: np.ndarray, found: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where sorted terms were found, and which ones."""
    listed = np.zeros(1 << 16, dtype=bool)  # by the last bits, which rules out most words at once
    listed[terms & np.uint64(0xFFFF)] = True
    maybe = np.flatnonzero(listed[found & np.uint64(0xFFFF)])
    at = np.searchsorted(terms, found[maybe]).clip(0, len(terms) - 1)
    same = terms[at] == found[maybe]
    return maybe[same], at[same]


def _passages(rows: np.ndarray, size: int = STRIDE) -> tuple[np.ndarray, np.ndarray]:
    """Split each text's words into runs of `size`: run of every word, text of every run."""
    texts, first = np.unique(rows, return_index=True)
    place = np.arange(len(rows)) - np.repeat(first, np.diff(np.append(first, len(rows))))
    begins = place % size == 0
    return np.cumsum(begins) - 1, rows[begins]


def _document_counts(terms: np.ndarray):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(terms), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                found, _, _, rows = words(data, offsets, NOT_LETTER)
                known, at = _known(terms, found)
                cells = np.unique(rows[known] * len(terms) + at)
                total += np.bincount(cells % len(terms), minlength=len(terms))
        seen = np.flatnonzero(total)
        yield pa.record_batch([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    return count


def _spread(terms: np.ndarray, idf: np.ndarray, basis: np.ndarray):
    """Per task, the sum over all passages p of p (p . basis), in chunks of terms."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text"), SLICE_BYTES // 4):
                found, _, _, rows = words(data, offsets, NOT_LETTER)
                run, _ = _passages(rows)
                known, at = _known(terms, found)
                if not len(known):
                    continue
                run = run[known]
                weights = idf[at]
                _, first, run = np.unique(run, return_index=True, return_inverse=True)
                norm = np.sqrt(np.add.reduceat(weights * weights, first)).clip(1e-9)
                weights = weights / norm[run]
                seen = np.add.reduceat(basis[at] * weights[:, None], first)
                order = np.argsort(at, kind="stable")
                term, start = np.unique(at[order], return_index=True)
                total[term] += np.add.reduceat((seen[run] * weights[:, None])[order], start)
        for chunk in range(0, len(terms), _CHUNK):
            part = total[chunk:chunk + _CHUNK]
            if part.any():
                yield pa.record_batch([pa.array([chunk], pa.int64()),
                                       pa.array([part.tobytes()], pa.binary())], ["chunk", "sums"])

    return add


def _sum_chunks(table: pa.Table) -> pa.Table:
    total = sum(np.frombuffer(part, float) for part in table["sums"].to_pylist())
    return pa.table({"chunk": table["chunk"].slice(0, 1),
                     "sums": pa.array([total.tobytes()], pa.binary())})


def fit_space(passages: DataFrame, terms: np.ndarray, idf: np.ndarray,
              dimensions: int = 96, extra: int = 16) -> Space:
    """The leading directions of the passages' TF-IDF matrix by randomised decomposition.

    The tasks' sums are added up in two levels, so that no task gathers those of all others.
    """
    width = min(dimensions + extra, len(terms))
    sums = "chunk long, sums binary"

    def spread(basis: np.ndarray) -> np.ndarray:
        parts = (passages.select("text").mapInArrow(_spread(terms, idf, basis), sums)
                 .withColumn("some", F.spark_partition_id() % 512)
                 .groupBy("chunk", "some").applyInArrow(_sum_chunks, sums)
                 .groupBy("chunk").applyInArrow(_sum_chunks, sums).toPandas())
        total = np.zeros((len(terms), width))
        for chunk, part in zip(parts["chunk"], parts["sums"]):
            total[chunk:chunk + _CHUNK] = np.frombuffer(part, float).reshape(-1, width)
        return total

    # One pass is enough: the sums with random directions give the matrix of common occurrences up to
    # its weak directions (Nystrom's method), kept stable by a tiny multiple of the identity.
    start, _ = np.linalg.qr(np.random.default_rng(7).standard_normal((len(terms), width)))
    image = spread(start)
    image += start * (1e-9 * np.linalg.norm(image) + 1e-12)
    core = np.linalg.cholesky((start.T @ image + image.T @ start) / 2)
    basis, _, _ = np.linalg.svd(np.linalg.solve(core, image.T).T, full_matrices=False)
    return Space(terms, (basis[:, :dimensions] * idf[:, None]).astype(np.float32))


def common_subsequence(item: Item, text: list[int]) -> int:
    """Length of the longest common subsequence, a machine word of item places at a time."""
    full = (1 << item.size) - 1
    open_places = full
    for word in text:
        hit = open_places & item.places.get(word, 0)
        if hit:
            open_places = (open_places + hit | open_places - hit) & full
    return item.size - open_places.bit_count()


def _has_answer(answer: tuple[int, ...], text: list[int]) -> bool:
    if answer[0] not in text:
        return False
    return any(tuple(text[at:at + len(answer)]) == answer for at in range(len(text)))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors * vectors).sum(1, keepdims=True)).clip(1e-9)


def _project(space: Space, found: np.ndarray, run: np.ndarray, runs: int,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Each run's place in the space and its number of compared words."""
    known, at = _known(space.terms, found)
    sums = np.zeros((runs, space.directions.shape[1]), np.float32)
    if len(known):
        own, first = np.unique(run[known], return_index=True)
        sums[own] = np.add.reduceat(space.directions[at], first)
    return sums, np.bincount(run[known], minlength=runs)


class Items:
    """The items of one block, their words in one array."""

    def __init__(self, items: list[Item], opening_words: int):
        self.items = items
        self.sizes = np.array([item.size for item in items])
        self.names, self.words = np.unique(np.concatenate([item.words for item in items]),
                                           return_inverse=True)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.openings = []  # size, sorted shingles of so many first words, their items
        lengths = np.minimum(self.sizes, opening_words)
        for size in np.unique(lengths).tolist():
            own = np.flatnonzero(lengths == size)
            first = np.array([shingles(items[n].words[:size], np.zeros(size, int), size)[0][0]
                              for n in own])
            order = np.argsort(first, kind="stable")
            self.openings.append((size, first[order], own[order]))

    def whole(self, found: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, Item]]:
        """Text and item wherever all words of an item stand unchanged."""
        own, first = np.unique(rows, return_index=True)
        for size, openings, order in self.openings:
            hashes, texts = shingles(found, rows, size)
            hits, _ = _known(openings, hashes)
            begins = np.searchsorted(texts, own)
            text = np.searchsorted(own, texts[hits])
            for hit, place in zip(hits, first[text] + hits - begins[text]):
                low, high = (np.searchsorted(openings, hashes[hit], side)
                             for side in ("left", "right"))
                for item in (self.items[number] for number in order[low:high]):
                    end = place + item.size
                    if (end <= len(rows) and rows[end - 1] == rows[place]
                            and np.array_equal(found[place:end], item.words)):
                        yield int(rows[place]), item

    def shared_words(self, found: np.ndarray, numbers: np.ndarray, low: np.ndarray,
                     high: np.ndarray) -> np.ndarray:
        """How many words of each numbered item stand anywhere from `low` to `high`.

        No common subsequence is longer, so most regions need not be read in order.
        """
        total = len(found)
        known, at = _known(self.names, found)
        spots = np.append(np.sort(at * total + known), np.iinfo(np.int64).max)
        shared = np.zeros(len(numbers), np.int64)
        for start in range(0, len(numbers), 8192):
            some = slice(start, start + 8192)
            sizes = self.sizes[numbers[some]]
            begins = np.cumsum(sizes) - sizes
            place = np.arange(sizes.sum()) + np.repeat(self.starts[numbers[some]] - begins, sizes)
            base = self.words[place] * total
            following = spots[np.searchsorted(spots, base + np.repeat(low[some], sizes))]
            present = following < base + np.repeat(high[some], sizes)
            shared[some] = np.add.reduceat(present.astype(np.int64), begins)
        return shared


def _near_parts(space: Space, vectors: np.ndarray, cosine: float, found: np.ndarray, run: np.ndarray,
                text_of: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Passages and item parts whose cosine reaches the limit, with the cosine."""
    sums, compared = _project(space, found, run, len(text_of))
    for begin in range(0, len(text_of), 1024):
        # A passage's product with a part is the sum of those of its runs.
        runs, telling, texts = (column[begin:begin + 1023 + MOST_STEPS]
                                for column in (sums, compared, text_of))
        products = np.zeros((len(runs), len(vectors)), np.float32)
        filled = np.flatnonzero(telling)
        products[filled] = runs[filled] @ vectors.T
        size = min(len(texts), 1024)
        total, vector, terms = (column[:size].copy() for column in (products, runs, telling))
        for step in range(1, MOST_STEPS):
            more = max(min(size, len(texts) - step), 0)
            same = np.zeros(size, bool)
            same[:more] = texts[step:step + more] == texts[:more]
            for column, single in ((total, products), (vector, runs), (terms, telling)):
                column[:more] += single[step:step + more]
                if step == 1:  # the last run of a text stands alone
                    column[~same] = single[:size][~same]
            busy = (same | (step == 1)) & (terms > 1)  # one shared word proves nothing
            length = np.where(busy, np.sqrt(np.einsum("ij,ij->i", vector, vector)), np.inf)
            at, part = np.divmod(np.flatnonzero(total >= cosine * length.clip(1e-9)[:, None]),
                                 len(vectors))
            yield begin + at, part, total[at, part] / length[at].clip(1e-9)


def _search(shared, limits: Limits):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        space, items, vectors, owner = shared.value
        for batch in batches:
            leaks = []
            for row, data, offsets in slices(batch.column("text")):
                found, _, _, rows = words(data, offsets, NOT_LETTER)
                if not len(found):
                    continue
                best: dict[tuple[int, int], tuple] = {
                    (row + text, item.key): (1.0, 1.0, True) for text, item in items.whole(found, rows)}
                if space:
                    run, text_of = _passages(rows, STEP)
                    passage, part, cosine = map(np.concatenate, zip(*_near_parts(
                        space, vectors, limits.cosine, found, run, text_of),
                        (np.zeros(0, int), np.zeros(0, int), np.zeros(0))))
                    # An item with several near parts is read once, for the nearest.
                    number = owner[part]
                    order = np.lexsort((-cosine, passage, number))
                    passage, number, cosine = passage[order], number[order], cosine[order]
                    first = np.ones(len(order), bool)
                    first[1:] = (np.diff(passage) != 0) | (np.diff(number) != 0)
                    passage, number, cosine = passage[first], number[first], cosine[first]
                    begins = np.searchsorted(run, passage)
                    ends = np.searchsorted(rows, np.arange(len(offsets)))
                    text, size = text_of[passage], items.sizes[number]
                    low = np.maximum(begins - size // 2, ends[text])
                    high = np.minimum(begins + 2 * STRIDE + size, ends[text + 1])
                    enough = (items.shared_words(found, number, low, high)
                              >= limits.with_answer * size)
                    for at in np.flatnonzero(enough):
                        item = items.items[number[at]]
                        region = found[low[at]:high[at]].tolist()
                        share = common_subsequence(item, region) / item.size
                        if share < limits.with_answer:
                            continue
                        answer = _has_answer(item.answer, region)
                        if share >= limits.ordered_words or answer:
                            name = (row + int(text[at]), item.key)
                            best[name] = max(best.get(name, (0.0,)),
                                             (share, float(cosine[at]), answer))
                leaks += [(*name, *value) for name, value in best.items()]
            columns = list(zip(*leaks)) or [()] * 5
            yield pa.record_batch(
                [batch.column("id").take(pa.array(columns[0], pa.int64())),
                 pa.array(columns[1], pa.int64()), pa.array(columns[3], pa.float64()),
                 pa.array(columns[2], pa.float64()), pa.array(columns[4], pa.bool_())],
                ["id", "item_id", "cosine", "ordered_words", "has_answer"])

    return search


def find_leaks(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id",
               text: str = "text", limits: Limits = Limits(), least_words: int = 8,
               fewest_words: int = 3) -> DataFrame:
    """Documents that contain items: key, item_id, cosine, ordered_words, has_answer.

    One row per document and leaked item; clean documents get none. `benchmark` has item_id and
    text. Items under `least_words` words count only where they stand unchanged; those under
    `fewest_words`, null ones included, can't be told from chance and are left out. Term weights and
    directions are fitted on all items and documents. Null and empty texts contain nothing; repeated
    rows are reported alike; other columns are ignored. Large benchmarks are compared in blocks.
    """
    spark = documents.sparkSession
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    total = rows.count()
    schema = (f"id {kind}, item_id long, cosine double, ordered_words double, has_answer boolean")
    leaks = spark.createDataFrame([], schema)
    asked = benchmark.where("item_id is not null and text is not null").select("item_id", "text")
    blocks = asked.count() // BLOCK_ITEMS + 1
    for block in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block)
        local = part.toPandas()
        items, parts, owner = [], [], []
        for number, name in enumerate(local["item_id"]):
            own = np.concatenate([words(data, offsets, NOT_LETTER)[0] for _, data, offsets in
                                  slices(pa.array([local["text"][number]]))] or [np.zeros(0)])
            if len(own) < fewest_words:
                continue
            places: dict[int, int] = {}
            for at, word in enumerate(own.tolist()):
                places[word] = places.get(word, 0) | 1 << at
            if len(own) >= least_words:
                for begin in range(0, max(len(own) - STRIDE, 1), STRIDE):
                    parts.append(own[begin:begin + 2 * STRIDE])
                    owner.append(len(items))
            items.append(Item(int(name), places, len(own),
                              tuple(own[-limits.answer_words:].tolist()), own))
        if not items:
            continue
        space = vectors = None
        if parts:
            with short_batches(spark):
                space = _common_space(rows.select("text"), part.select("text"), parts, total)
            vectors = _unit(np.vstack([_project(space, own, np.zeros(len(own), int), 1)[0]
                                       for own in parts]))
        shared = spark.sparkContext.broadcast((space, Items(items, least_words), vectors,
                                               np.array(owner, int)))
        leaks = leaks.unionAll(rows.mapInArrow(_search(shared, limits), schema))
    return leaks.withColumnRenamed("id", key)


def _common_space(texts: DataFrame, items: DataFrame, parts: list[np.ndarray], total: int) -> Space:
    """Weigh the items' words over all texts and find the directions of all passages."""
    terms = np.unique(np.concatenate(parts))
    seen = (texts.mapInArrow(_document_counts(terms), "term long, n long")
            .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    often = np.zeros(len(terms))
    often[seen["term"]] = seen["n"]
    idf = np.log((2 + total) / (1 + often))
    telling = idf >= np.log(1 / RARE)
    for own in parts:
        at = np.searchsorted(terms, own)
        telling[at[np.argsort(-idf[at], kind="stable")[:LEAST_TERMS]]] = True
    return fit_space(texts.unionAll(items), terms[telling], idf[telling])


def document_benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents that contain an item of the benchmark, with the evidence."""
    return find_leaks(corpus_table(spark, base_dir, "documents"),
                      corpus_table(spark, base_dir, "benchmark"))
