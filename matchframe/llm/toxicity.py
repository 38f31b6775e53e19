"""Toxicity scores from the nearest labelled examples, with the examples as evidence.

Texts are TF-IDF vectors over words and word beginnings whose presence depends on the label in the
examples. The nearest examples by exact cosine come from an inverted index: a term's postings lie in
blocks of neighbouring examples, each with its highest weight. The blocks that could hold the highest
cosines are searched first, then all others that can still improve on the examples found. Votes are
weighted by nearness and turned into probabilities by a monotone fit on the examples themselves, each
judged without its own vote.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import bounded_sample, corpus_table, held_out
from matchframe.llm.textarrays import NOT_LETTER, slices, words

#: Besides whole words, their first so many bytes are terms, which covers inflected forms.
BEGINNINGS = (4, 5, 6)
BLOCK = 64
#: So many of the most promising blocks are searched before the bound for the others is set.
FIRST_BLOCKS = 8


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every term: the words, then their beginnings by length."""
    found, starts, ends, rows = words(data, offsets, NOT_LETTER)
    terms, places = [found], [rows]
    for size in BEGINNINGS:
        longer = ends - starts > size
        begun = words(data, offsets, NOT_LETTER, size)[0][longer]
        terms.append(begun ^ np.uint64(size << 8 | 1))
        places.append(rows[longer])
    return np.concatenate(terms), np.concatenate(places)


def _label_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        labels = batch.column("label").to_numpy()
        for row, data, offsets in slices(batch.column("text")):
            terms, rows = _terms(data, offsets)
            order = np.lexsort((rows, terms))
            terms, rows = terms[order], rows[order]
            once = np.append(True, (terms[1:] != terms[:-1]) | (rows[1:] != rows[:-1]))[:len(terms)]
            terms, rows = terms[once], rows[once]
            term, start, count = np.unique(terms, return_index=True, return_counts=True)
            positive = (np.add.reduceat(labels[row + rows].astype(np.int64), start)
                        if len(term) else count)
            yield pa.record_batch([term.view(np.int64), pa.array(count), pa.array(positive)],
                                  ["term", "n", "positive"])


class Vocabulary:
    """Selected terms, sorted, with a small table that rules out most other hashes quickly."""

    def __init__(self, terms: np.ndarray):
        self.terms = np.sort(terms)
        self.likely = np.zeros(1 << 16, dtype=bool)
        self.likely[self.terms >> np.uint64(48)] = True

    def counts(self, data: np.ndarray, offsets: np.ndarray,
               ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, term number and count of every selected term in each text, ordered by row."""
        found, rows = _terms(data, offsets)
        likely = self.likely[found >> np.uint64(48)]
        found, rows = found[likely], rows[likely]
        at = np.searchsorted(self.terms, found).clip(0, max(len(self.terms) - 1, 0))
        known = self.terms[at] == found if len(self.terms) else np.zeros(0, dtype=bool)
        width = max(len(self.terms), 1)
        cell, count = np.unique(rows[known] * width + at[known], return_counts=True)
        return cell // width, cell % width, count


class Index(NamedTuple):
    """Labelled examples by term. Posting t of block b lies at starts[t, b] to starts[t, b + 1]."""
    vocabulary: Vocabulary
    idf: np.ndarray
    starts: np.ndarray
    examples: np.ndarray
    weights: np.ndarray
    highest: np.ndarray  # term x block
    labels: np.ndarray
    keys: np.ndarray
    base_rate: float     # of examples without any selected term


def _vector(terms: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weights = (1 + np.log(counts)) * idf[terms]
    return weights / np.sqrt((weights * weights).sum())


def _cosines(index: Index, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray,
             ) -> tuple[np.ndarray, np.ndarray]:
    """The examples in these blocks that share a term, with their cosines, in one sparse product."""
    begins = index.starts[terms[:, None], blocks]
    sizes = index.starts[terms[:, None], blocks + 1] - begins
    weights = np.repeat(weights, sizes.sum(1))
    begins, sizes = begins.ravel(), sizes.ravel()
    at = np.arange(len(weights)) + np.repeat(begins - np.cumsum(sizes) + sizes, sizes)
    cosines = np.bincount(index.examples[at], weights * index.weights[at])
    hits = np.flatnonzero(cosines > 0)
    return hits, cosines[hits]


def nearest(index: Index, terms: np.ndarray, weights: np.ndarray, count: int,
            without: int = -1) -> tuple[np.ndarray, np.ndarray]:
    """The examples of highest cosine, best first, ties to the lower number."""
    bounds = weights @ index.highest[terms]
    order = np.argsort(-bounds, kind="stable")
    order = order[bounds[order] > 0]
    best, scores = np.zeros(0, dtype=np.int64), np.zeros(0)
    for blocks in (order[:FIRST_BLOCKS], order[FIRST_BLOCKS:]):
        if len(best) == count:
            blocks = blocks[bounds[blocks] >= scores[-1] - 1e-12]
        hits, cosines = _cosines(index, terms, weights, blocks)
        other = hits != without
        best, scores = np.append(best, hits[other]), np.append(scores, cosines[other])
        if len(best) > count:
            near = scores >= np.partition(scores, -count)[-count] - 1e-11
            best, scores = best[near], scores[near]
        ranked = np.lexsort((best, -scores.round(12)))[:count]
        best, scores = best[ranked], scores[ranked]
    return best, scores


def _vote(index: Index, best: np.ndarray, cosines: np.ndarray) -> float:
    """Share of toxic examples, nearer ones counting more; the base rate counts as one far vote."""
    nearness = 1 / (1.05 - cosines)
    return float((nearness @ index.labels[best] + index.base_rate) / (nearness.sum() + 1))


def _monotone(votes: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Increasing steps from votes to label shares: pool neighbours that are out of order."""
    pools: list[list[float]] = []
    for vote, label in sorted(zip(votes.tolist(), labels.tolist())):
        pools.append([vote, vote, float(label), 1.0])
        while len(pools) > 1 and (pools[-2][2] / pools[-2][3] >= pools[-1][2] / pools[-1][3]
                                  or pools[-2][1] == pools[-1][0]):
            low, high = pools[-2], pools.pop()
            pools[-1] = [low[0], high[1], low[2] + high[2], low[3] + high[3]]
    return (np.array([(pool[0] + pool[1]) / 2 for pool in pools]),
            np.array([(pool[2] + 0.5) / (pool[3] + 1) for pool in pools]))


def _example_terms(vocabulary: Vocabulary):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                rows, terms, counts = vocabulary.counts(data, offsets)
                yield pa.record_batch([batch.column("key").take(pa.array(row + rows)),
                                       batch.column("label").take(pa.array(row + rows)),
                                       pa.array(terms), pa.array(counts)],
                                      ["key", "label", "term", "n"])

    return find


def _document_counts(vocabulary: Vocabulary):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary.terms), dtype=np.int64)
        for batch in batches:
            for _, data, offsets in slices(batch.column("text")):
                total += np.bincount(vocabulary.counts(data, offsets)[1], minlength=len(total))
        yield pa.record_batch([pa.array(np.arange(len(total))), pa.array(total)], ["term", "n"])

    return count


def fit_index(documents: DataFrame, examples: DataFrame, neighbours: int = 15,
              least_strength: float = 30.0,
              ) -> tuple[Index, tuple[np.ndarray, np.ndarray]]:
    """Index the examples (key, text, label) and fit the calibration; term weights are counted
    over the `text` of all documents. The examples must be a bounded set.

    Terms are kept if toxic examples hold them more often and their chi-square against the label is
    over `least_strength`, which chance alone reaches for about one term in ten million. Equal texts
    count once, so a much-copied example can't make terms of its harmless words. Rows that repeat a key
    are one example.
    """
    examples = (examples.groupBy("key").agg(F.min(F.struct("text", "label")).alias("one"))
                .select("key", "one.*"))
    totals = F.count("*"), F.coalesce(F.sum("label"), F.lit(0))
    distinct = examples.groupBy("text").agg(F.max("label").alias("label"))
    size, positive = distinct.agg(*totals).first()
    n, p = F.col("n").cast("double"), F.col("positive").cast("double")
    surplus = p * size - n * positive
    chosen = (distinct.select("label", "text")
              .mapInArrow(_label_counts, "term long, n long, positive long").groupBy("term")
              .agg(F.sum("n").alias("n"), F.sum("positive").alias("positive"))
              .where((F.col("n") >= 3) & (n < size) & (surplus > 0))
              .withColumn("strength", surplus * surplus / (n * (size - n)))
              .where(F.col("strength") * size > least_strength * positive * (size - positive))
              .select("term").toPandas())
    vocabulary = Vocabulary(chosen["term"].to_numpy(np.int64).view(np.uint64))
    spread = (documents.select("text").mapInArrow(_document_counts(vocabulary), "term long, n long")
              .groupBy("term").agg(F.sum("n").alias("n")).toPandas())
    seen = np.zeros(len(vocabulary.terms))
    seen[spread["term"]] = spread["n"]
    idf = 1 + np.log((1 + documents.count()) / (1 + seen))

    cells = (examples.mapInArrow(_example_terms(vocabulary),
                                 "key long, label int, term long, n long")
             .toPandas().sort_values(["key", "term"], kind="stable"))
    keys, first = np.unique(cells["key"].to_numpy(), return_index=True)
    labels = cells["label"].to_numpy()[first].astype(float)
    number = np.searchsorted(keys, cells["key"].to_numpy())
    terms, raw = cells["term"].to_numpy(), (1 + np.log(cells["n"].to_numpy()))
    raw = raw * idf[terms] if len(terms) else raw
    norm = np.sqrt(np.bincount(number, raw * raw, len(keys)))
    weights = raw / norm[number]
    blocks = len(keys) // BLOCK + 1
    order = np.lexsort((number, terms))
    place = terms[order].astype(np.int64) * blocks + number[order] // BLOCK
    bounds = np.searchsorted(place, np.arange(len(idf) * blocks + 1))
    starts = np.column_stack([bounds[:-1].reshape(len(idf), blocks),
                              bounds[blocks::blocks].reshape(len(idf), 1)])
    highest = np.zeros(len(idf) * blocks)
    np.maximum.at(highest, place, weights[order])
    size, positive = examples.agg(*totals).first()
    silent = max(size - len(keys), 0)
    index = Index(vocabulary, idf, starts, number[order], weights[order],
                  highest.reshape(len(idf), blocks), labels, keys,
                  (positive - labels.sum() + 0.5) / (silent + 1))
    ends = np.append(first, len(cells))
    votes = np.array([_vote(index, *nearest(index, terms[a:b], weights[a:b], neighbours, i))
                      for i, (a, b) in enumerate(zip(ends[:-1], ends[1:]))])
    return index, _monotone(votes, labels)


def _score(shared, neighbours: int, evidence: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, (steps, shares) = shared.value
        known: dict[bytes, tuple[float, list]] = {}
        for batch in batches:
            scores = np.full(len(batch), index.base_rate)
            proofs: list[list] = [[] for _ in range(len(batch))]
            for row, data, offsets in slices(batch.column("text")):
                rows, terms, counts = index.vocabulary.counts(data, offsets)
                texts, first = np.unique(rows, return_index=True)
                for text, begin, end in zip(texts, first, np.append(first[1:], len(rows))):
                    own, often = terms[begin:end], counts[begin:end]
                    name = own.tobytes() + often.tobytes()
                    if name not in known:
                        best, cosines = nearest(index, own, _vector(own, often, index.idf),
                                                neighbours)
                        share = float(np.interp(_vote(index, best, cosines), steps, shares))
                        if len(known) > 50_000:
                            known.clear()
                        known[name] = share, [
                            {"example": int(index.keys[i]), "cosine": min(float(c), 1.0),
                             "label": int(index.labels[i])}
                            for i, c in zip(best[:evidence], cosines)]
                    scores[row + text], proofs[row + text] = known[name]
            kind = pa.list_(pa.struct([("example", pa.int64()), ("cosine", pa.float64()),
                                       ("label", pa.int32())]))
            yield pa.record_batch([batch.column("key"), pa.array(scores), pa.array(proofs, kind)],
                                  ["key", "score", "evidence"])

    return score


def score_toxicity(documents: DataFrame, examples: DataFrame, key: str = "doc_id",
                   text: str = "text", neighbours: int = 15, evidence: int = 3) -> DataFrame:
    """Score every text: key, score (0 to 1) and the nearest examples as evidence.

    `examples` has the columns key, text and label (0 or 1) and must be bounded; null labels are
    ignored. Texts without any telling term, null and empty ones included, get the rate of toxic
    examples without such a term, and no evidence. Every row gets one row, repeated rows the same;
    other columns are ignored. Without examples all scores are 0.5.
    """
    examples = examples.where("label is not null and key is not null").select(
        F.col("key").cast("long").alias("key"), "text", F.col("label").cast("int").alias("label"))
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    shared = documents.sparkSession.sparkContext.broadcast(fit_index(rows, examples, neighbours))
    kind = documents.schema[key].dataType.simpleString()
    return rows.mapInArrow(_score(shared, neighbours, evidence), (
        f"key {kind}, score double, evidence array<struct<example: bigint, cosine: double, "
        "label: int>>")).withColumnRenamed("key", key)


def labelled_examples(documents: DataFrame, labels: DataFrame, label: str,
                      max_examples: int) -> DataFrame:
    """A bounded sample of the labelled documents that may be learnt from: key, text, label."""
    chosen = bounded_sample(labels.where(F.col(label).isNotNull() & ~held_out("doc_id"))
                            .select("doc_id", F.col(label).alias("label")), "doc_id", max_examples)
    return (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .withColumnRenamed("doc_id", "key"))


def document_toxicity(spark: SparkSession, base_dir: str, max_examples: int = 20_000,
                      threshold: float = 0.3) -> DataFrame:
    """Score all documents, having learnt from labelled documents that are not held out."""
    documents = corpus_table(spark, base_dir, "documents")
    examples = labelled_examples(documents, corpus_table(spark, base_dir, "labels"), "toxic",
                                 max_examples)
    return score_toxicity(documents, examples).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"), "evidence")
