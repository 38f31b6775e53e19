"""Dropping documents by key: each way keeps the same rows."""

from __future__ import annotations

import pytest

from matchframe.llm.removal import drop_documents


@pytest.mark.parametrize("most_broadcast, filter_bytes", [(100, 64), (0, 1 << 20), (0, 8)])
def test_rejected_and_repeated_keys(spark, most_broadcast, filter_bytes):
    rows = [(n, f"text {n}") for n in range(50)] + [(7, "text 7"), (8, "text 8"), (8, "text 8"), (None, "x"),
                                                    (None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    rejected = spark.createDataFrame([(n,) for n in (1, 7, 7, 30, 99, None)], "doc_id long")
    repeated = spark.createDataFrame([(7,), (8,)], "doc_id long")
    kept = drop_documents(docs, rejected, repeated, most_broadcast=most_broadcast, filter_bytes=filter_bytes)
    expected = [(n, f"text {n}") for n in range(50) if n not in (1, 7, 30)] + [(None, "x")] * 2
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(expected, key=str)
    assert drop_documents(docs, rejected.limit(0)).count() == len(rows)
