"""Bloom filters whose bits Spark sets on the executors and whose size is always bounded."""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.textarrays import mix

#: Largest filter that is collected and sent to the executors.
MAX_FILTER_BYTES = 256 << 20


class BloomFilter(NamedTuple):
    words: np.ndarray
    hashes: int
    seed: int


def _positions(keys: np.ndarray, hashes: int, seed: int, bits: int) -> Iterator[np.ndarray]:
    for number in range(hashes):
        salt = np.uint64((seed * 64 + number + 1) * 0x9E3779B97F4A7C15 & (1 << 64) - 1)
        yield mix(keys + salt) % np.uint64(bits)


def passes(bloom: BloomFilter, keys: np.ndarray) -> np.ndarray:
    found = np.ones(len(keys), dtype=bool)
    for at in _positions(keys, bloom.hashes, bloom.seed, len(bloom.words) * 64):
        found &= (bloom.words[at >> np.uint64(6)] >> (at & np.uint64(63)) & np.uint64(1)) > 0
    return found


def encode(keys: DataFrame, count: int, false_share: float, seed: int = 0,
           max_bytes: int | None = None) -> BloomFilter:
    """One Bloom filter of the keys' hashes, its bits set and merged on the executors.

    With `max_bytes`, a filter that would be larger is cut to that size: it still passes every
    listed key, but more of the others. Without it, such a filter is an error.
    """
    hashes = max(1, round(-math.log2(false_share)))
    size = max(1, math.ceil(count * hashes / math.log(2) / 64))
    if max_bytes and size * 8 > max_bytes:
        size = max(1, max_bytes // 8)
        hashes = max(1, round(size * 64 / count * math.log(2)))
    if size * 8 > MAX_FILTER_BYTES:
        raise ValueError(f"a filter of {count} keys needs {size * 8} bytes; list fewer keys")

    def set_bits(batches):
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            at = np.unique(np.concatenate(list(_positions(values, hashes, seed, size * 64))))
            word, start = np.unique(at >> np.uint64(6), return_index=True)
            bits = np.uint64(1) << (at & np.uint64(63))
            merged = np.bitwise_or.reduceat(bits, start) if len(at) else bits
            yield pa.record_batch([word.astype(np.int64), merged.view(np.int64)], ["word", "bits"])

    rows = (keys.select("key").mapInArrow(set_bits, "word long, bits long")
            .groupBy("word").agg(F.bit_or("bits").alias("bits"))).toPandas()
    words = np.zeros(size, dtype=np.uint64)
    words[rows["word"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return BloomFilter(words, hashes, seed)


def may_contain(bloom: BloomFilter):
    """A boolean column function for the keys' 64-bit hashes; false only for unlisted keys."""

    @F.pandas_udf("boolean")
    def test(keys: pd.Series) -> pd.Series:
        return pd.Series(passes(bloom, keys.to_numpy(np.int64).view(np.uint64)))

    return test
