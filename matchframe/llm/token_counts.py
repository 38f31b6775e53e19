"""Token counts from a byte-pair vocabulary compiled to a counting transducer.

A byte-level pair encoding is right exactly when every two neighbouring tokens encode to
themselves, so the last token of every prefix decides how the text goes on. The transducer's state
keeps, for each place where a longer token could still have begun, the vocabulary prefix read
since, the token that ended there and the tokens counted up to there. A byte leads to one next state
and one change of the count; transitions are compiled when first taken and kept.

A chunk of a text is summarised by its state map: the bytes before its first certain word break,
whose effect depends on the state the chunk is entered in, the tokens between its first and last
certain break, and the bytes that lead into the next chunk. Maps of neighbouring chunks compose to
the map of both, in any grouping, so long texts are counted in parallel.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from pathlib import Path
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.tables import corpus_table

#: How the vocabulary's texts are cut into words before pairs are merged.
WORD = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A certain word break: white space after something else begins a new word in any context.
BREAK = regex.compile(r"(?<=\S)\s")
LAST_BREAK = regex.compile(r"(?r)(?<=\S)\s")
#: Compiled transitions and word counts are dropped and built anew beyond these sizes.
MAX_STATES, MAX_WORDS = 300_000, 400_000


def _printable_bytes() -> dict[str, int]:
    """The characters that stand for the 256 byte values in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, the others follow from U+0100 on.
    """
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(rest)}


class CountingTransducer:
    """Counts the tokens of single words, byte by byte."""

    def __init__(self, definition: str):
        model = json.loads(definition)
        symbols = _printable_bytes()
        self.specials = [token["content"] for token in model["added_tokens"]]
        decode = lambda token: bytes(symbols[c] for c in token)
        pairs = [tuple(p.split(" ")) if isinstance(p, str) else tuple(p)
                 for p in model["model"]["merges"]]
        self.ranks = {(decode(a), decode(b)): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = {decode(token) for token in model["model"]["vocab"]
                       if token not in self.specials}
        self.prefixes = {token[:n] for token in self.tokens for n in range(1, len(token))}
        self.neighbours: dict[tuple[bytes, bytes], bool] = {}
        self._forget()

    def _forget(self) -> None:
        # A state is a tuple of (bytes read since, token ending there, count relative to now).
        self.numbers = {((b"", b"", 0),): 0}
        self.states = [((b"", b"", 0),)]
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def _merge(self, data: bytes) -> list[bytes]:
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            rank, at = min((self.ranks.get(pair, len(self.ranks)), i)
                           for i, pair in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _follows(self, left: bytes, right: bytes) -> bool:
        """Whether `right` may follow `left`; anything may begin a word."""
        if not left:
            return True
        known = self.neighbours.get((left, right))
        if known is None:
            if len(self.neighbours) > MAX_STATES:
                self.neighbours.clear()
            known = self.neighbours[left, right] = self._merge(left + right) == [left, right]
        return known

    def _compile(self, state: int, byte: int) -> tuple[int, int]:
        grown, last, count = [], b"", 0
        for since, before, counted in self.states[state]:
            since += bytes((byte,))
            if not last and since in self.tokens and self._follows(before, since):
                last, count = since, counted + 1
            if since in self.prefixes:
                grown.append((since, before, counted))
        target = (*((since, before, counted - count) for since, before, counted in grown),
                  (b"", last, 0))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
            self.steps.append({})
        self.steps[state][byte] = (number, count)
        return number, count

    def count(self, word: bytes) -> int:
        if len(self.states) > MAX_STATES:
            self._forget()
        state = total = 0
        for byte in word:
            step = self.steps[state].get(byte) or self._compile(state, byte)
            state = step[0]
            total += step[1]
        return total


class StateMap(NamedTuple):
    """What a chunk does to the count, whatever comes before it.

    Without a certain break the whole chunk is `head`, and `broken` is false.
    """
    head: str
    count: int
    tail: str
    broken: bool


@lru_cache(maxsize=1)
def text_counter(definition: str) -> Callable[[str], int]:
    """Token count of a text, special strings inside it being one token each.

    The counter is kept for the life of the process, with all that it has compiled.
    """
    transducer = CountingTransducer(definition)
    word = regex.compile(WORD)
    special = (regex.compile("|".join(map(regex.escape, transducer.specials)))
               if transducer.specials else None)
    known: dict[str, int] = {}

    def count(text: str) -> int:
        if special is not None and special.search(text):
            pieces = special.split(text)
            return len(pieces) - 1 + sum(map(count, pieces))
        total = 0
        for found in word.findall(text):
            tokens = known.get(found)
            if tokens is None:
                if len(known) > MAX_WORDS:
                    known.clear()
                tokens = transducer.count(found.encode())
                if len(found) < 64:
                    known[found] = tokens
            total += tokens
        return total

    return count


def chunk_map(text: str, count: Callable[[str], int]) -> StateMap:
    first = BREAK.search(text)
    if first is None:
        return StateMap(text, 0, "", False)
    start, end = first.start(), LAST_BREAK.search(text).start()
    return StateMap(text[:start], count(text[start:end]), text[end:], True)


def compose(left: StateMap, right: StateMap, count: Callable[[str], int]) -> StateMap:
    """The state map of two neighbouring chunks; associative."""
    joint = (left.tail if left.broken else left.head) + right.head
    if left.broken and right.broken:
        return StateMap(left.head, left.count + count(joint) + right.count, right.tail, True)
    inner = chunk_map(joint, count)  # where the chunks meet, a break may have become certain
    if not inner.broken:
        if left.broken:
            return left._replace(tail=joint)
        return right._replace(head=joint)
    if left.broken:
        return StateMap(left.head, left.count + count(inner.head) + inner.count, inner.tail, True)
    if right.broken:
        return StateMap(inner.head, inner.count + count(inner.tail) + right.count, right.tail, True)
    return inner


def total_tokens(maps: list[StateMap], count: Callable[[str], int]) -> int:
    """Compose the maps of a text's chunks pairwise, level by level, and close the text."""
    while len(maps) > 1:
        maps = [compose(*maps[i:i + 2], count) if i + 1 < len(maps) else maps[i]
                for i in range(0, len(maps), 2)]
    return count(maps[0].head) + maps[0].count + count(maps[0].tail) if maps else 0


def count_tokens(documents: DataFrame, tokenizer_json: str, text: str = "text",
                 chunk_chars: int = 1 << 15) -> DataFrame:
    """Add n_bytes and n_tokens to every row.

    `tokenizer_json` is the content of a byte-level pair-encoding definition. Counts are those of
    encoding the whole text without begin or end tokens. A null text counts as empty; existing
    columns of the two names are replaced; repeated rows are counted alike.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        count = text_counter(definition.value)
        for texts in batches:
            yield texts.map(lambda whole: total_tokens(
                [chunk_map(whole[at:at + chunk_chars], count)
                 for at in range(0, len(whole), chunk_chars)], count)).astype("int64")

    whole = F.coalesce(F.col(text), F.lit(""))
    return documents.withColumns({"n_bytes": F.octet_length(whole).cast("long"),
                                  "n_tokens": tokens(whole)})


def document_token_counts(spark: SparkSession, base_dir: str, tokenizer: str | None = None,
                          limit: int = 512) -> DataFrame:
    """Count every document's tokens and mark those over a model's limit.

    `tokenizer` is the path of the definition, by default the byte-level vocabulary in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    documents = corpus_table(spark, base_dir, "documents").select("doc_id", "text")
    counted = count_tokens(documents, Path(path).read_text(encoding="utf-8"))
    return counted.select("doc_id", "n_bytes", "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))
