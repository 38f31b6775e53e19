"""Repeated stretches of words against a comparison at every lag."""

from __future__ import annotations

import random

import pytest

from matchframe.llm.word_runs import find_runs, run_digests


def brute(text: str | None, least: int = 6, repeats: int = 4):
    """All runs by period after period, and the text without their repetitions."""
    words, found = (text or "").split(), {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > start and end + period - start >= max(least, repeats * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    gone = {n for (start, end), period in found.items() for n in range(start + period, end)}
    runs = sorted((start, end - start, period) for (start, end), period in found.items())
    return runs, " ".join(word for n, word in enumerate(words) if n not in gone)


def search(spark, texts):
    # Made-up texts; the second column's name clashes with one of the result.
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr(
        "doc_id", "doc_id as runs", "text")
    found = find_runs(table)
    rows = {r.doc_id: r for r in found.collect()}
    return [([tuple(run) for run in rows[n].runs], rows[n].collapsed) for n in range(len(texts))], found


def test_equals_comparison_at_every_lag(spark):
    rng = random.Random(2)
    texts = []
    for _ in range(400):
        words = [rng.choice("abcdefgh"[:rng.choice([2, 4, 8])]) for _ in range(rng.randint(0, 70))]
        for _ in range(rng.randint(0, 3)):
            begin, period = rng.randint(0, 60), rng.randint(1, 9)
            for n in range(begin + period, min(len(words), begin + period * rng.randint(3, 7))):
                words[n] = words[n - period]
        texts.append(" ".join(words))
    assert search(spark, texts)[0] == [brute(text) for text in texts]


def test_odd_texts(spark):
    texts = [None, "", " \t\n", "a a a a a", "a a a a a a", "A a A a A a A a", "a a " * 4,
             "  buy now\tbuy now\r\nbuy now buy now buy", "é ü é ü é ü é ü", "x " * 4 + "y " * 6]
    got = search(spark, texts)[0]
    assert got[3] == ([], "a a a a a")
    assert got[4] == ([(0, 6, 1)], "a")
    assert got[5] == ([(0, 8, 2)], "A a")  # words differ by case
    assert got[6] == ([], "a a a a a a a a")  # four words, a no-break space inside
    assert got[7] == ([(0, 9, 2)], "buy now")
    assert got[9] == ([(4, 6, 1)], "x x x x y")


@pytest.mark.parametrize("period", [1, 977])
def test_very_long_text(spark, period):
    words = [f"w{n % period}" for n in range(300_000)]
    got = search(spark, [" ".join(words)])[0]
    assert got == [([(0, 300_000, period)], " ".join(words[:period]))]


def test_digests_name_the_longest_run(spark):
    _, found = search(spark, ["a b " * 4 + "z " + "c d " * 4, "plain words", None])
    rows = sorted(run_digests(found).collect())
    assert tuple(rows[0])[1:6] == (2, 0, 8, 2, 4000)
    assert tuple(rows[1])[1:6] == (0, None, None, None, None)
    assert all(row.runs_sha256 and row.collapsed_sha256 for row in rows)


def test_empty_table(spark):
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
