"""Language of whole texts and of the spans inside them.

Every word gets a score per language from its letter trigrams. The script of the word's first letter
narrows the languages that may claim it. A Viterbi pass over the words finds the labelling with the
best total score, where every change of language costs a penalty, so single odd words don't break a
span but longer passages in another language do. How usual a text's trigrams are in the learnt
languages together tells texts in languages that were never learnt.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import bounded_sample, corpus_table, held_out
from matchframe.llm.textarrays import FOLD_ASCII, NOT_LETTER, slices, words

#: First code points of the ranges that hold a script or a family of scripts.
SCRIPT_RANGES = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
                 (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
                 (0x0F00, "tibetan"), (0x1000, "burmese"), (0x10C0, "georgian"), (0x1100, "hangul"),
                 (0x1200, "ethiopic"), (0x13C0, "other"), (0x1780, "khmer"), (0x1800, "other"),
                 (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "symbols"), (0x3040, "kana"),
                 (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"), (0xD7C0, "other")]
SCRIPTS = sorted({name for _, name in SCRIPT_RANGES})


def _scripts_by_bytes() -> np.ndarray:
    """The script of a letter by its first two UTF-8 bytes, which tell its code point to within 64."""
    first, second = np.divmod(np.arange(1 << 16), 256)
    points = np.select([first < 0x80, first < 0xE0, first < 0xF0],
                       [first, (first & 0x1F) << 6 | second & 0x3F, (first & 0x0F) << 12 | (second & 0x3F) << 6],
                       0xFFFF)
    starts, names = zip(*SCRIPT_RANGES)
    return np.searchsorted(SCRIPTS, names)[np.searchsorted(starts, points, side="right") - 1]


_SCRIPT_OF = _scripts_by_bytes()

BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
#: Texts below this familiarity are in no learnt language.
LEAST_FAMILIARITY = 0.2
_SLICE = 1 << 21


class LanguageModel(NamedTuple):
    names: list[str]
    scores: np.ndarray   # trigram bucket x language, log odds against the mean language
    scripts: np.ndarray  # script x language, whether the language uses the script
    usual: np.ndarray    # of each bucket, 1 on average in learnt texts and 0 or less in random letters


class _Letters(NamedTuple):
    buckets: np.ndarray  # of every letter of every word
    first: np.ndarray    # of each word: its first letter's place in buckets
    sizes: np.ndarray
    scripts: np.ndarray
    rows: np.ndarray


def _letters(data: np.ndarray, offsets: np.ndarray) -> _Letters:
    _, starts, ends, rows = words(data, offsets, NOT_LETTER)
    inside = ~NOT_LETTER[data]
    folded = np.where(inside, FOLD_ASCII[data], 32).astype(np.uint32)
    before, after = np.roll(folded, 1), np.roll(folded, -1)
    filled = offsets[:-1] < offsets[1:]
    before[offsets[:-1][filled]] = after[offsets[1:][filled] - 1] = 32
    mixed = (before * np.uint32(0x9E3779B1) ^ folded * np.uint32(0x85EBCA77)
             ^ after * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F)
    sizes = ends - starts
    script = _SCRIPT_OF[data[starts].astype(np.int64) << 8 | data[np.minimum(starts + 1, len(data) - 1)]]
    return _Letters((mixed[inside] >> np.uint32(16)).astype(np.int64), np.cumsum(sizes) - sizes,
                    sizes, script, rows)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        languages = np.array(batch.column("lang").to_pylist(), dtype=object)
        for row, data, offsets in slices(batch.column("text")):
            found = _letters(data, offsets)
            of_word = languages[row + found.rows]
            for language in set(of_word):
                own = of_word == language
                total = totals.setdefault(language, np.zeros(BUCKETS + len(SCRIPTS), np.int64))
                total[:BUCKETS] += np.bincount(found.buckets[np.repeat(own, found.sizes)],
                                               minlength=BUCKETS)
                total[BUCKETS:] += np.bincount(found.scripts[own], minlength=len(SCRIPTS))
    for language, total in totals.items():
        at = np.flatnonzero(total)
        yield pa.record_batch([pa.array([language] * len(at), pa.string()), pa.array(at),
                               pa.array(total[at])], ["lang", "bucket", "n"])


def fit_languages(examples: DataFrame) -> LanguageModel:
    """Learn trigram scores from rows of text and lang; rows with a null in either are ignored."""
    counts = (examples.where("lang is not null and text is not null").select("lang", "text")
              .mapInArrow(_count, "lang string, bucket long, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n"))).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.zeros((BUCKETS + len(SCRIPTS), len(names)))
    table[counts["bucket"], np.searchsorted(names, counts["lang"])] = counts["n"]
    letters, scripts = table[:BUCKETS], table[BUCKETS:]
    shares = (letters + 0.5) / (letters.sum(0) + 0.5 * BUCKETS)
    usual = np.log(shares.sum(1) * BUCKETS / max(len(names), 1)) if names else np.zeros(BUCKETS)
    usual /= min(usual @ shares, default=1.0)
    scores = np.log(shares)
    scores -= scores.sum(1, keepdims=True) / max(len(names), 1)
    return LanguageModel(names, scores.astype(np.float32), scripts > 1e-3 * scripts.sum(0), usual)


def best_path(scores: np.ndarray, first: np.ndarray, sizes: np.ndarray,
              penalty: float) -> np.ndarray:
    """The best label of every word, for many texts at once.

    Text i has the words first[i] to first[i] + sizes[i]; scores has a row per word and a column
    per label. Of equal paths, the one that changes label last wins.
    """
    order = np.argsort(-sizes, kind="stable")
    first, sizes = first[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(1, sizes[0] + 1), side="right")
    stayed = np.ones(scores.shape, dtype=bool)
    leader = np.zeros(len(scores), dtype=np.int8 if scores.shape[1] < 128 else np.int32)
    total = scores[first[:active[0]]].copy()
    finals = np.zeros(len(first), dtype=np.int64)
    for step in range(1, len(active)):
        ended = slice(active[step], len(total))
        finals[ended] = total[ended].argmax(1)
        total = total[:active[step]]
        at = first[:active[step]] + step
        best = total.argmax(1)
        change = total[np.arange(len(best)), best][:, None] - penalty
        leader[at], stayed[at] = best, total >= change
        total = np.maximum(total, change) + scores[at]
    finals[:len(total)] = total.argmax(1)
    labels = np.zeros(len(scores), dtype=np.int64)
    current = finals[:0]
    for step in range(len(active) - 1, -1, -1):
        current = np.concatenate([current, finals[len(current):active[step]]])
        at = first[:active[step]] + step
        labels[at] = current
        current = np.where(stayed[at, current], current, leader[at])
    return labels


def _label(model: LanguageModel, penalty: float):
    names = np.array([*model.names, "und"], dtype=object)
    width = len(model.names)

    def spans_of(data: np.ndarray, offsets: np.ndarray):
        found, rows = _letters(data, offsets), len(offsets) - 1
        if not len(found.rows) or not width:
            none = np.zeros(0, dtype=np.int64)
            return np.full(rows, width), np.zeros(rows), none, none, none, none, np.zeros(rows)
        scores = np.add.reduceat(model.scores[found.buckets], found.first)
        allowed = model.scripts[found.scripts]
        scores = np.where(allowed | ~allowed.any(1, keepdims=True), scores, -50.0)
        texts, first, sizes = np.unique(found.rows, return_index=True, return_counts=True)
        labels = best_path(scores, first, sizes, penalty)
        letters = np.bincount(found.rows * width + labels, found.sizes, rows * width)
        letters = letters.reshape(rows, width)
        total = np.zeros((rows, width))
        total[texts] = np.add.reduceat(scores.astype(np.float64), first)
        count = np.maximum(letters.sum(1), 1)
        spread = total / np.sqrt(count)[:, None]
        chance = np.exp(spread - spread.max(1, keepdims=True))
        usual = np.bincount(found.rows, np.add.reduceat(model.usual[found.buckets], found.first), rows)
        best = letters.argmax(1)
        at = np.arange(rows)
        score = letters[at, best] / count * chance[at, best] / chance.sum(1)
        begins = np.flatnonzero(np.append(True, (np.diff(labels) != 0) | (np.diff(found.rows) != 0)))
        size = np.diff(np.append(begins, len(labels)))
        return (np.where(letters.sum(1) > 0, best, width), score, found.rows[begins],
                labels[begins], begins - first[np.searchsorted(texts, found.rows[begins])], size,
                usual / count)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            parts = [(row, *spans_of(data, offsets))
                     for row, data, offsets in slices(batch.column("text"), _SLICE)]
            best, score, usual = (np.concatenate([part[n] for part in parts]) for n in (1, 2, 7))
            rows = np.concatenate([row + of for row, _, _, of, *_ in parts])
            language, start, size = (np.concatenate([part[n] for part in parts]) for n in (4, 5, 6))
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(names[language], pa.string()),
                                            pa.array(start), pa.array(size)],
                                           ["lang", "first_word", "words"]))
            yield pa.record_batch([batch.column("id"), pa.array(names[best], pa.string()),
                                   pa.array(score), pa.array(usual), spans],
                                  ["id", "lang_pred", "score", "familiarity", "spans"])

    return label


def identify_languages(documents: DataFrame, model: LanguageModel, key: str = "doc_id",
                       text: str = "text", penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The main language of every text and its spans: key, lang_pred, score, familiarity, spans.

    `lang_pred` is the language of most letters, `und` for texts that are null or have no letter;
    `score` joins that language's share of the letters with the certainty of the whole text.
    `familiarity` is about 1 for texts like the learnt ones, and near 0 or below for texts in other
    languages or scripts, whatever their `lang_pred`; 0 without letters. Spans
    give a language, the number of their first word and of their words. Every row gets one row,
    repeated rows the same; other columns are ignored. A model without languages finds `und`.
    """
    kind = documents.schema[key].dataType.simpleString()
    letters = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    rows = documents.select(F.col(key).alias("id"), F.when(letters, F.col(text)).alias("text"))
    schema = (f"id {kind}, lang_pred string, score double, familiarity double, "
              "spans array<struct<lang: string, first_word: bigint, words: bigint>>")
    return rows.mapInArrow(_label(model, penalty), schema).withColumnRenamed("id", key)


def learn_and_identify(documents: DataFrame, max_examples: int = 20_000) -> DataFrame:
    """Learn from a bounded sample of the learnable documents, then label all of them."""
    learnable = documents.select("doc_id", "lang", "text").where("lang is not null").where(
        ~held_out("doc_id"))
    return identify_languages(documents,
                              fit_languages(bounded_sample(learnable, "doc_id", max_examples)))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict every document's language, having learnt from the documents not held out."""
    return learn_and_identify(corpus_table(spark, base_dir, "documents")).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "familiarity", "spans")
