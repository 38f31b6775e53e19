"""Find stretches of text that repeat themselves, such as a phrase printed over and over.

A run is a longest stretch of words that repeats with some smallest period, at least a few times in
full. Every word of a run therefore occurs that often within it. Texts are first split at words that
occur less often; within the pieces more words become too rare, so splitting goes on until nothing
changes. Most texts are gone by then. What is left is compared with itself at every lag.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.textarrays import WHITE_SPACE, slices, words

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def frequent_segments(found: np.ndarray, texts: np.ndarray, least_words: int, repeats: int,
                      ) -> Iterator[tuple[int, np.ndarray]]:
    """First place and words of every stretch in which each word occurs `repeats` times.

    `found` holds one number per word and `texts` the text of each; stretches never span two texts.
    """
    names, word = np.unique(found, return_inverse=True)
    place, segment = np.arange(len(found)), texts
    while len(place):
        _, cell, count = np.unique(segment * len(names) + word, return_inverse=True,
                                   return_counts=True)
        kept = count[cell] >= repeats
        place, word, segment = place[kept], word[kept], segment[kept]
        begins = np.ones(len(place), dtype=bool)
        begins[1:] = (np.diff(place) != 1) | (np.diff(segment) != 0)
        segment = np.cumsum(begins) - 1
        long_enough = np.bincount(segment, minlength=1)[segment] >= least_words
        stable = kept.all() and long_enough.all()
        place, word, segment = place[long_enough], word[long_enough], segment[long_enough]
        if stable:
            break
    starts = np.flatnonzero(np.diff(segment, prepend=-1))
    for start, end in zip(starts, np.append(starts[1:], len(place))):
        yield int(place[start]), word[start:end]


def _stretch(segment: np.ndarray, at: int, lag: int) -> tuple[int, int]:
    """Begin and end of the longest stretch around `at` that repeats after `lag` words."""
    ahead, behind = segment[lag:], segment[:-lag]
    begin, end, step = at, at + 1, 64
    while end < len(ahead):
        differs = ahead[end:end + step] != behind[end:end + step]
        if differs.any():
            end += int(differs.argmax())
            break
        end, step = min(end + step, len(ahead)), 4 * step
    step = 64
    while begin:
        low = max(begin - step, 0)
        differs = (ahead[low:begin] != behind[low:begin])[::-1]
        if differs.any():
            begin -= int(differs.argmax())
            break
        begin, step = low, 4 * step
    return begin, end + lag


def lag_scan(segment: np.ndarray, least_words: int, repeats: int) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of one segment.

    A run of period p that holds `repeats` periods has equal words at so many neighbouring multiples
    of p. Only those places are compared, for a range of lags at a time, so a segment of n words takes
    about n log n comparisons. Places inside a run whose period divides the lag are settled.
    """
    size, found = len(segment), {}
    period_at, end_at = np.zeros(size, np.int64), np.zeros(size, np.int64)
    low = 1
    while low * repeats <= size:
        lags = np.arange(low, min(2 * low, size // repeats + 1))
        steps = np.arange(-(-size // low))
        at = lags[:, None] * steps
        seen = np.where(at < size, segment[np.minimum(at, size - 1)], -1 - steps)
        equal = seen[:, 1:] == seen[:, :-1]
        last = equal.shape[1] - repeats + 2
        hits = np.logical_and.reduce([equal[:, n:last + n] for n in range(repeats - 1)])
        row, step = np.nonzero(hits)
        lag, place = lags[row], lags[row] * step
        known = period_at[place]
        settled = ((known > 0) & (lag % np.maximum(known, 1) == 0)
                   & (place + (repeats - 1) * lag < end_at[place]))
        done = (0, 0)
        for period, start in zip(lag[~settled].tolist(), place[~settled].tolist()):
            if done[0] == period and start + period < done[1]:
                continue  # inside the stretch just read
            begin, end = _stretch(segment, start, period)
            done = period, end
            if end - begin >= max(least_words, repeats * period):
                found.setdefault((begin, end), period)
                period_at[begin:end], end_at[begin:end] = found[begin, end], end
        low *= 2
    return [(begin, end - begin, period) for (begin, end), period in found.items()]


def _runs_of(least_words: int, repeats: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in slices(batch.column("text")):
                found, _, _, texts = words(data, offsets, WHITE_SPACE, fold=False)
                size = len(offsets) - 1
                first = np.searchsorted(texts, np.arange(size + 1))
                repeated = np.zeros(len(found), dtype=bool)
                runs: list[tuple[int, int, int, int]] = []
                for place, segment in frequent_segments(found, texts, least_words, repeats):
                    text = int(texts[place])
                    for start, length, period in lag_scan(segment, least_words, repeats):
                        start += place
                        repeated[start + period:start + length] = True
                        runs.append((text, start - int(first[text]), length, period))
                runs.sort()
                owner, *columns = np.array(runs, np.int64).reshape(-1, 4).T
                collapsed = []
                for text in range(size):
                    own = data[offsets[text]:offsets[text + 1]].tobytes().split()
                    gone = repeated[first[text]:first[text + 1]]
                    if gone.any():
                        own = [own[n] for n in np.flatnonzero(~gone)]
                    collapsed.append(b" ".join(own).decode())
                yield pa.record_batch([
                    batch.column("id").slice(row, size),
                    pa.ListArray.from_arrays(
                        pa.array(np.searchsorted(owner, np.arange(size + 1)), pa.int32()),
                        pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUN))),
                    pa.array(collapsed, pa.string())], ["id", "runs", "collapsed"])

    return search


def find_runs(documents: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = 6,
              repeats: int = 4) -> DataFrame:
    """Runs and collapsed text of every document: key, runs (start, length, period), collapsed.

    Words are divided by white space and compared as they stand. A run has at least `least_words`
    words and `repeats` (3 or more) whole periods; its first word is number 0. Runs come by start, then
    period, and may overlap. The collapsed text keeps each run's first period only, its words joined by
    single spaces. Null and empty texts have no runs and collapse to an empty text. Every row, repeated
    ones too, gives one row; other columns are ignored. A text is read whole by one task.
    """
    kind = documents.schema[key].dataType.simpleString()
    rows = documents.select(F.col(key).alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(
        _runs_of(least_words, repeats),
        f"id {kind}, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    ).withColumnRenamed("id", key)


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One narrow row per document: the number of runs, the longest, and digests of both results.

    The longest run is the first of those with the greatest length, and of these the one with the
    smallest period. `exponent_milli` is how many thousandths of its period it is long.
    """
    longest = F.array_max(F.transform("runs", lambda run: F.struct(
        run.length.alias("length"), (-run.start).alias("before"), (-run.period).alias("short"))))
    lines = F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))

    def digest(text: Column) -> Column:
        return F.sha2(text.cast("binary"), 256)

    rows = found.select(key, F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                        digest(F.array_join(lines, "")).alias("runs_sha256"),
                        digest(F.col("collapsed")).alias("collapsed_sha256"))
    length, period = F.col("longest.length"), -F.col("longest.short")
    return rows.select(key, "n_runs", (-F.col("longest.before")).alias("start"),
                       length.alias("length"), period.alias("period"),
                       F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256",
                       "collapsed_sha256")
