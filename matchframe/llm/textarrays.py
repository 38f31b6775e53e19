"""Vectorised word and shingle hashing over whole Arrow text columns.

Texts are handled as one UTF-8 byte array with document offsets, so a batch of documents costs
a few NumPy passes instead of a Python loop over words. Hashes are 64-bit and the same in every
process. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Texts are processed in slices of about this many bytes, which bounds the working memory.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_powers: dict[str, np.ndarray] = {}

FOLD_ASCII = np.arange(256, dtype=np.uint8)
FOLD_ASCII[65:91] += 32

#: Separators for words made of anything but space, tab, line feeds and form feeds.
WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: Separators for words made of letters: every ASCII byte that is not a letter.
NOT_LETTER = np.ones(256, dtype=bool)
NOT_LETTER[[*range(65, 91), *range(97, 123)]] = False
NOT_LETTER[128:] = False


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64 and of its inverse, grown on demand."""
    if "up" not in _powers or len(_powers["up"]) < size:
        size = max(size, SLICE_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base & _MASK, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"], _powers["down"]


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into (first row, bytes, offsets) slices of bounded size.

    A text longer than the bound forms a slice of its own; no text is ever cut.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if len(texts) == 0:
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row]
        row = end


def words(data: np.ndarray, offsets: np.ndarray, separators: np.ndarray, first_bytes: int = 0,
          fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash every word of a slice: (hash, start byte, end byte, row) per word, in text order.

    ASCII letters are lower-cased first, unless `fold` is off. Words never span two texts. With
    `first_bytes`, words are hashed by so many of their first bytes only.
    """
    if len(data) == 0:
        none = np.zeros(0, dtype=np.int64)
        return none.astype(np.uint64), none, none, none
    inside = ~separators[data]
    first = np.zeros(len(data) + 1, dtype=bool)
    first[offsets] = True
    before = np.empty(len(data), dtype=bool)
    before[0] = False
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | first[:-1]))
    after = np.empty(len(data), dtype=bool)
    after[-1] = False
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | first[1:])) + 1
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[FOLD_ASCII[data] if fold else data] * up[:len(data)], out=sums[1:])
    hashed = np.minimum(ends, starts + first_bytes) if first_bytes else ends
    hashes = mix((sums[hashed] - sums[starts]) * down[starts])
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return hashes, starts, ends, rows


def shingles(hashes: np.ndarray, rows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of `size` words inside one text: (hash, row), in text order.

    A text with fewer words than `size` gives one shingle of all its words.
    """
    if len(hashes) == 0:
        return hashes, rows
    padded = np.concatenate([hashes, np.zeros(size - 1, dtype=np.uint64)])
    inside = np.concatenate([rows, np.full(size - 1, -1, dtype=rows.dtype)])
    total = hashes.copy()
    whole = np.ones(len(hashes), dtype=bool)
    for step in range(1, size):
        here = inside[step:step + len(rows)] == rows
        factor = np.uint64((_BASE * (2 * step + 1)) & _MASK | 1)
        total = total * np.uint64(3) + np.where(here, padded[step:step + len(rows)], 0) * factor
        whole &= here
    begins = np.empty(len(rows), dtype=bool)
    begins[0] = True
    begins[1:] = rows[1:] != rows[:-1]
    kept = whole | begins
    return mix(total[kept]), rows[kept]


def hash_word(word: str) -> int:
    """The hash that `words` gives this single word."""
    data = np.frombuffer(word.encode(), dtype=np.uint8)
    nowhere = np.zeros(256, dtype=bool)
    return int(words(data, np.array([0, len(data)]), nowhere)[0][0])
