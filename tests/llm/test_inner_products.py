"""The largest inner products against all products of small tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from matchframe.llm.inner_products import largest_products, whole_numbers

SCHEMA = "id long, v array<long>, score string"


def brute(rows, queries, count):
    vectors = {}
    for key, vector, _ in rows:
        if key is not None and vector is not None:
            vectors[key] = min(vectors.get(key, vector), vector)
    found = []
    for key in {key for key, vector, _ in queries if key in vectors}:
        scores = sorted((-sum(a * b for a, b in zip(vectors[key], other)), name)
                        for name, other in vectors.items()
                        if name != key and len(other) == len(vectors[key]))
        found += [(key, rank, name, -score) for rank, (score, name) in enumerate(scores[:count], 1)]
    return sorted(found)


def search(spark, rows, asked, **sizes):
    table = spark.createDataFrame(rows, SCHEMA)
    found = largest_products(table, table.where(asked), "id", "v", **sizes)
    return sorted(map(tuple, found.collect()))


@pytest.mark.parametrize("spread", [1, 1000])
def test_equals_all_products(spark, spread):
    rng = random.Random(spread)
    rows = []
    for key in range(400):  # lengths differ widely, so most buckets are pruned for most queries
        size = 1 if spread == 1 else rng.choice([1, 10, spread])
        rows.append((key, [rng.randint(-9, 9) * size for _ in range(6)], "x"))
    rows += [(400 + n, rows[7][1], None) for n in range(60)]  # many equal vectors: ties
    rows += [(500, [0] * 6, None), (501, None, None), (None, [1] * 6, None), (502, [5, 5], None),
             (503, [5, -5], None), (504, [], None), rows[3]]
    got = search(spark, rows, "id % 7 = 0 or id > 490", bucket_rows=50, block_rows=30)
    assert got == brute(rows, [r for r in rows if r[0] is not None and (r[0] % 7 == 0 or r[0] > 490)], 5)


def test_products_beyond_floating_point(spark):
    big = 2 ** 30 + 1
    rows = [(1, [big, 1], None), (2, [big, 1], None), (3, [big, 0], None), (4, [-big, 7], None)]
    assert search(spark, rows, "id = 1") == brute(rows, rows[:1], 5)


def test_direction_prunes_exactly(spark):
    rng = random.Random(5)
    rows = [(n, [rng.randint(-3, 3) + (900 if n % 40 == axis else 0) for axis in range(40)], None)
            for n in range(600)]  # each vector points clearly along one of forty directions
    assert search(spark, rows, "id < 80", bucket_rows=200) == brute(rows, rows[:80], 5)


def test_whole_numbers(spark):
    rows = [([0.5, -0.001],), ([1.0, None],), ([float("nan")],), ([float("inf")],), (None,), ([],)]
    table = spark.createDataFrame(rows, "v array<float>")
    got = [r[0] for r in table.select(whole_numbers(F.col("v"), 256)).collect()]
    assert got == [[128, -1], None, None, None, None, []]


def test_empty_table(spark):
    assert search(spark, [], "id = 1") == []
