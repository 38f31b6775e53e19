"""Document quality from two classifiers that teach each other.

One classifier sees only the content: frequencies of byte pairs, kinds of characters and repeated
words. The other sees only what surrounds it: source, language, length and lines. Both start from the
labelled documents. In every round both judge all other documents, and each passes on to the other a
bounded draw of distinct texts among those that it is sure of. At the end a third fit on the labelled
documents calibrates and combines both views, and all documents are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import bounded_sample, corpus_table, held_out, stored
from matchframe.llm.textarrays import WHITE_SPACE, slices, words

PAIRS, NAMES = 256, 32
_KINDS = {"upper": range(65, 91), "lower": range(97, 123), "digit": range(48, 58), "stop": (33, 44, 46, 63),
          "symbol": (*range(35, 44), 45, 47, *range(58, 63), 64, *range(91, 97), *range(123, 127))}
_KIND_OF = np.zeros(256, dtype=np.int64)
for _number, _bytes in enumerate(_KINDS.values(), 1):
    _KIND_OF[list(_bytes)] = _number
WIDTHS = (PAIRS + len(_KINDS) + 2, 2 + 2 * NAMES)


def _content(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Square roots of the shares of hashed byte pairs and of kinds of characters, then word figures."""
    rows = len(offsets) - 1
    size = np.diff(offsets)
    of = np.repeat(np.arange(rows), size)
    code = data[:-1].astype(np.uint32) * np.uint32(0x9E3779B1) ^ data[1:] * np.uint32(0x85EBCA77)
    bucket = (code * np.uint32(0xC2B2AE3D)) >> np.uint32(24)
    same = of[:-1] == of[1:]
    counts = np.bincount(of[:-1][same] * PAIRS + bucket[same], minlength=rows * PAIRS)
    counts = counts.reshape(rows, PAIRS)
    groups = len(_KINDS) + 1
    kinds = np.bincount(of * groups + _KIND_OF[data], minlength=rows * groups).reshape(rows, groups)
    hashes, starts, ends, own = words(data, offsets, WHITE_SPACE)
    count = np.maximum(np.bincount(own, minlength=rows), 1)
    again = (hashes[1:] == hashes[:-1]) & (own[1:] == own[:-1])
    repeats = np.bincount(own[1:][again], minlength=rows) / count
    long = np.bincount(own, ends - starts, rows) / count
    return np.column_stack([np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)),
                            np.sqrt(kinds[:, 1:] / np.maximum(size, 1)[:, None]), repeats,
                            np.log1p(long)])


def _surroundings(data: np.ndarray, offsets: np.ndarray, names: np.ndarray) -> np.ndarray:
    """Length and number of lines, then one-hot hashes of source and language."""
    rows = len(offsets) - 1
    lines = np.bincount(np.searchsorted(offsets, np.flatnonzero(data == 10), "right") - 1,
                        minlength=rows)
    hot = np.zeros((rows, 2 * NAMES))
    for side in (0, 1):
        hot[np.arange(rows), side * NAMES + names[:, side] % NAMES] = 1
    return np.column_stack([np.log1p(np.diff(offsets)) / 10, np.log1p(lines), hot])


def _features(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    names = np.column_stack([batch.column(name).to_numpy(zero_copy_only=False)
                             for name in ("source", "lang")])
    for row, data, offsets in slices(batch.column("text")):
        yield row, _content(data, offsets), _surroundings(
            data, offsets, names[row:row + len(offsets) - 1])


def _collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, *views in _features(batch):
            packed = [[v.tobytes() for v in view.astype(np.float32)] for view in views]
            yield pa.record_batch([batch.column("teacher").slice(row, len(packed[0])),
                                   batch.column("label").slice(row, len(packed[0])),
                                   *(pa.array(view, pa.binary()) for view in packed)],
                                  ["teacher", "label", "content", "surroundings"])


def _fit(x: np.ndarray, y: np.ndarray, start: np.ndarray | None = None,
         decay: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps, with a constant and a ridge penalty."""
    x = np.column_stack([x, np.ones(len(x))])
    weights = np.zeros(x.shape[1]) if start is None else start
    for _ in range(12):
        chance = 1 / (1 + np.exp(-(x @ weights).clip(-30, 30)))
        slope = x.T @ (chance - y) + decay * weights
        curve = (x * (chance * (1 - chance) + 1e-6)[:, None]).T @ x + decay * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights = weights - step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def _logit(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return x @ weights[:-1] + weights[-1]


class QualityModel(NamedTuple):
    content: np.ndarray
    surroundings: np.ndarray
    combined: np.ndarray

    def score(self, content: np.ndarray, surroundings: np.ndarray) -> np.ndarray:
        both = np.column_stack([_logit(content, self.content),
                                _logit(surroundings, self.surroundings)]).clip(-12, 12)
        return 1 / (1 + np.exp(-_logit(both, self.combined)))


def _inputs(documents: DataFrame, *more) -> DataFrame:
    """The columns the classifiers read; names become hashes, absent ones a hash of their own."""
    def name(column: str):
        value = F.col(column).cast("string") if column in documents.columns else F.lit(None)
        return F.pmod(F.xxhash64(F.lit(column), value), F.lit(1 << 30)).alias(column)

    return documents.select(*more, "text", name("source"), name("lang"))


class Lessons(NamedTuple):
    """Documents to learn from: both views' features, the label, and the view that gave it."""
    views: tuple[np.ndarray, np.ndarray]
    labels: np.ndarray
    teachers: np.ndarray  # -1: labelled by people


def _lessons(rows: DataFrame) -> Lessons:
    """Bring a bounded set of documents with teacher and label to where the classifiers are fitted."""
    found = _inputs(rows, "teacher", "label").mapInArrow(
        _collect_features, "teacher int, label int, content binary, surroundings binary").toPandas()
    return Lessons(tuple(np.frombuffer(b"".join(found[name]), np.float32)
                         .reshape(len(found), width).astype(float)
                         for name, width in zip(("content", "surroundings"), WIDTHS)),
                   found["label"].to_numpy(float), found["teacher"].to_numpy())


def _judge(documents: DataFrame, weights: list[np.ndarray]) -> DataFrame:
    """Both views' log odds for every document: doc_id, words (a hash of the text), and the odds."""
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *views in _features(batch):
                yield pa.record_batch([batch.column("doc_id").slice(row, len(views[0])),
                                       batch.column("words").slice(row, len(views[0])),
                                       *(pa.array(_logit(x, w)) for x, w in zip(views, weights))],
                                      ["doc_id", "words", "content", "surroundings"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return stored(_inputs(documents, "doc_id", F.xxhash64("text").alias("words")).mapInArrow(
        judge, f"doc_id {kind}, words long, content double, surroundings double"), "quality_odds")


def _draw_sure(judged: DataFrame, turn: int, sure: float, most: int) -> DataFrame:
    """About `most` distinct texts per view and class whose log odds are beyond `sure`.

    Each is named by one document: doc_id, words, teacher (the view) and label. A hash draws them, so
    that every sure text has the same chance, however often it is copied.
    """
    views = F.array(*(F.struct(F.lit(n).alias("teacher"), F.col(name).alias("odds"))
                      for n, name in enumerate(("content", "surroundings"))))
    found = (judged.select("doc_id", "words", F.explode(views).alias("view"))
             .where(F.abs("view.odds") > sure)
             .select("doc_id", "words", "view.teacher", (F.col("view.odds") > 0).cast("int").alias("label")))
    sizes = found.groupBy("teacher", "label").agg(
        F.approx_count_distinct("words", 0.02).alias("size"))
    place = F.pmod(F.xxhash64(F.lit(turn), "words"), F.lit(1 << 30))
    return (found.join(F.broadcast(sizes), ["teacher", "label"])  # one row per view and class
            .where(place < F.lit(float(most << 30)) / F.col("size"))
            .groupBy("teacher", "label", "words").agg(F.min("doc_id").alias("doc_id")))


def fit_quality(documents: DataFrame, labels: DataFrame, max_examples: int = 8000, rounds: int = 4,
                sure: float = 3.0, most: int = 400) -> QualityModel:
    """Co-train on at most about `max_examples` labelled documents and on all others.

    `labels` holds doc_id and label (1: good). Held-out labels must not be in it. In each round each
    view teaches the other about `most` texts per class whose log odds are beyond `sure`. Documents
    without an id teach nothing; repeated rows count once.
    """
    chosen = (bounded_sample(labels.where("label is not null and doc_id is not null"), "doc_id",
                             max_examples)
              .groupBy("doc_id").agg(F.max(F.col("label").cast("int")).alias("label")))
    read = documents.select([name for name in ("doc_id", "text", "source", "lang")
                             if name in documents.columns])
    lessons = [_lessons(read.join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id", "text"])
                        .withColumn("teacher", F.lit(-1)))]
    others = (read.where("doc_id is not null")
              .join(F.broadcast(chosen.select("doc_id")), "doc_id", "left_anti"))
    weights: list[np.ndarray | None] = [None, None]
    for turn in range(rounds + 1):
        for view in (0, 1):
            heard = [lesson.teachers != view for lesson in lessons]
            weights[view] = _fit(
                np.concatenate([lesson.views[view][own] for lesson, own in zip(lessons, heard)]),
                np.concatenate([lesson.labels[own] for lesson, own in zip(lessons, heard)]),
                weights[view])
        if turn < rounds and len(lessons[0].labels):
            drawn = _draw_sure(_judge(others, weights), turn, sure, most)
            lessons.append(_lessons(
                others.join(F.broadcast(drawn), "doc_id").where(F.xxhash64("text") == F.col("words"))
                .dropDuplicates(["teacher", "label", "words"])))
    odds = np.column_stack([_logit(x, w) for x, w in zip(lessons[0].views, weights)]).clip(-12, 12)
    return QualityModel(*weights, _fit(odds, lessons[0].labels))


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Score every document: doc_id and score (0 to 1, higher: better).

    Reads doc_id, text and, where present, source and lang. Null and empty texts are scored by their
    surroundings; every row gets one row, repeated rows the same; other columns are ignored.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, *views in _features(batch):
                yield pa.record_batch([batch.column("doc_id").slice(row, len(views[0])),
                                       pa.array(model.score(*views))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return _inputs(documents, "doc_id").mapInArrow(score, f"doc_id {kind}, score double")


def learnable_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality labels that may be learnt from."""
    return (corpus_table(spark, base_dir, "labels").where(~held_out("doc_id"))
            .select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, base_dir: str, threshold: float = 0.5) -> DataFrame:
    """Score all documents and mark the good ones."""
    documents = corpus_table(spark, base_dir, "documents")
    model = fit_quality(documents, learnable_quality(spark, base_dir))
    return score_quality(documents, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"))
