"""The Merkle manifest against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from matchframe.llm import manifest


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def top_of(digests: list[str]) -> str:
    while len(digests) > 1:
        digests = [sha("".join(digests[n:n + 2])) for n in range(0, len(digests), 2)]
    return digests[0]


def build(spark, rows, levels=12):
    # The column names clash with those the operator uses itself.
    table = spark.createDataFrame(rows, "node long, tree string, digest string, root string")
    return manifest.build_manifest(table, "tree", "node", "digest", levels).toDF(
        "node", "tree", "digest", "note", "subroot", "top", "proof")


@pytest.mark.parametrize("levels", [12, 2])
def test_roots_and_proofs(spark, levels):
    # Subtrees of the usual size, and tiny ones, so that a small table needs several passes.
    groups = {None: 3, "": 1, "a": 13, "b": 32, "é": 33}
    rows = [(n, name, sha(f"{name}{n}"), None) for name, size in groups.items() for n in range(size)]
    rows += [rows[5], (None, "b", sha("without id"), "x")]  # a repeated row and one without an id
    got = build(spark, rows[::-1], levels).withColumn(
        "folded", manifest.fold_proof(F.col("digest"), F.col("proof"))).collect()
    assert len(got) == len(rows)
    tops = []
    for name in groups:
        own = sorted((n is not None, n or 0, digest) for n, group, digest, _ in rows if group == name)
        tops.append(top_of([digest for _, _, digest in own]))
        assert {r.subroot for r in got if r.tree == name} == {tops[-1]}
    assert {r.top for r in got} == {top_of(tops)} == {r.folded for r in got}


def test_changed_rows_are_found(spark):
    rows = [(n, "a", sha(str(n)), None) for n in range(9)]
    present = F.when(F.col("node") == 8, sha("changed")).otherwise(F.col("digest"))
    checked = manifest.check_rows(
        build(spark, rows).withColumnRenamed("top", "root").withColumn("present", present), "present")
    assert {r.node for r in checked.collect() if not r.verified} == {8}


def test_row_digest_tells_values_apart(spark):
    rows = [("a", "b"), ("ab", ""), ("ab", None), (None, "ab"), ("é", "-"), ("-", "é")]
    table = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in table.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    assert len(set(got)) == len(rows)
    assert got[2] == sha("2:ab-") and got[4] == sha("2:é1:-")


def test_empty_table_and_single_row(spark):
    assert build(spark, []).collect() == []
    one = build(spark, [(1, None, sha("x"), None)]).first()
    assert (one.top, one.proof) == (sha("x"), [])
