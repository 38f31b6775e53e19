"""A Merkle manifest of a dataset: one digest that stands for all rows, and a short proof for each.

The rows of a group, such as a language, are the leaves of one binary tree; the groups' top digests
are the leaves of a last tree, whose top is the manifest. Trees are built by time-forward processing.
Nodes are labelled by level and place, so children come before their parents, and a priority queue
ordered by label hands every parent the digests of its children. The queue is external: a task works
through one subtree of bounded size, and digests addressed to nodes beyond it wait in stored tables
until a shuffle delivers them. A second sweep runs through the labels in reverse and hands every
node the part of its proof that lies above it, until the leaves have theirs.
"""

from __future__ import annotations

import hashlib
import heapq

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.tables import numbered, stored

_JOB = "manifest"
_NODES = "tree long, height int, node long, digest string"
_PROVEN = "proof array<string>, subroot string, root string"


def row_digest(*columns: Column) -> Column:
    """SHA-256 of a row's values, each with its length in bytes, so that no two rows look alike."""
    texts = [column.cast("string") for column in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))
        for text in texts]).cast("binary"), 256)


def _sweep(nodes: list[int], digests: list[str], levels: int) -> dict[tuple[int, int], str]:
    """The digest of every node of a subtree, by label (level, place)."""
    known = {(0, node): digest for node, digest in zip(nodes, digests)}
    queue = [(1, node // 2, node, digest) for node, digest in zip(nodes, digests)] if levels else []
    heapq.heapify(queue)
    while queue:
        level, parent = queue[0][:2]
        text = ""
        while queue and queue[0][:2] == (level, parent):
            text += heapq.heappop(queue)[3]
        known[level, parent] = digest = hashlib.sha256(text.encode()).hexdigest()
        if level < levels:
            heapq.heappush(queue, (level + 1, parent // 2, parent, digest))
    return known


def _subtree(table: pa.Table, levels: int) -> dict[tuple[int, int], str]:
    height = table["height"][0].as_py()
    return _sweep(table["node"].to_pylist(), table["digest"].to_pylist(), min(levels, height))


def _top(table: pa.Table, levels: int) -> pa.Table:
    """The top node of one subtree, a leaf of the subtree above it."""
    known = _subtree(table, levels)
    top = max(known)
    return pa.table({"tree": table["tree"].slice(0, 1),
                     "height": pa.array([table["height"][0].as_py() - top[0]], pa.int32()),
                     "node": pa.array([top[1]], pa.int64()), "digest": [known[top]]})


def _deliver(table: pa.Table, above: pa.Table, levels: int) -> pa.Table:
    """Add its proof to every leaf of one subtree, given the proof of the subtree's top."""
    known = _subtree(table, levels)
    proofs = {max(known): above["proof"][0].as_py()}
    for level, node in sorted(known, reverse=True):
        if not level:
            break
        left, right = (known.get((level - 1, 2 * node + side)) for side in (0, 1))
        proof = proofs.pop((level, node))
        proofs[level - 1, 2 * node] = [f">{right}" if right else "=", *proof]
        if right:
            proofs[level - 1, 2 * node + 1] = [f"<{left}", *proof]
    size = len(table)
    table = table.append_column("proof", pa.array(
        [proofs[0, node] for node in table["node"].to_pylist()], pa.list_(pa.string())))
    for name in ("subroot", "root"):
        table = table.append_column(name, pa.array([above[name][0].as_py()] * size, pa.string()))
    return table


def _climb(leaves: DataFrame, levels: int) -> list[DataFrame]:
    """The nodes of every so many levels, from the leaves up to one node per tree."""
    height = leaves.agg(F.max("height")).first()[0] or 0
    tables = [leaves]
    while height > 0:
        tables.append(stored(tables[-1].select("tree", "height", "node", "digest")
                             .groupBy("tree", F.shiftright("node", levels).alias("top"))
                             .applyInArrow(lambda table: _top(table, levels), _NODES), _JOB))
        height -= levels
    return tables


def _descend(tables: list[DataFrame], tops: DataFrame, levels: int) -> DataFrame:
    """The leaves with their proofs, given those of the trees' tops (tree, node, and proof columns)."""
    above = tops.toDF(*tops.columns)  # new columns, as both tables may stem from the same one
    for nodes in reversed(tables):
        own = ", ".join(f"{name} {kind}" for name, kind in nodes.dtypes)
        above = (nodes.groupBy("tree", F.shiftright("node", levels).alias("top"))
                 .cogroup(above.groupBy("tree", F.col("node").alias("top")))
                 .applyInArrow(lambda table, top: _deliver(table, top, levels), f"{own}, {_PROVEN}"))
    return above


def _height(leaves: str) -> Column:
    return F.when(F.col(leaves) > 1, F.length(F.bin(F.col(leaves) - 1))).otherwise(0).cast("int")


def build_manifest(rows: DataFrame, group: str, key: str, digest: str,
                   levels: int = 12) -> DataFrame:
    """Add the columns subroot, root and proof to every row.

    `digest` holds each row's own digest as hex text, see `row_digest`. A group's rows are its tree's
    leaves in the order of `key`, then digest; groups are ordered by name; nulls come first in both.
    A node's digest is that of its children's joined hex text; a node left over at the end of a level
    is an only child. `subroot` is the top of the group's tree, `root` of all. The proof lists one step
    per level from the row up: `>` or `<` and the digest to its right or left, or `=` for an only
    child. Repeated rows are leaves of their own. Other columns are kept, whatever their names; an
    empty table gives an empty manifest. A task works on `levels` levels at a time, so on at most 2 to
    this power rows.
    """
    names = {f"c{n}": name for n, name in enumerate(rows.columns)}
    own = {name: short for short, name in names.items()}
    leaves = numbered(rows.toDF(*names), [own[group], own[key], own[digest]], _JOB)
    groups = numbered(leaves.groupBy(F.col(own[group]).alias("name")).agg(
        F.min("position").alias("first"), F.count("*").alias("size")), ["name"], _JOB)
    groups = stored(groups.select("name", "first", F.col("position").alias("tree"),
                                  _height("size").alias("height")), _JOB)
    trees = _climb(leaves.join(groups, F.col(own[group]).eqNullSafe(F.col("name"))).select(
        *names, "tree", "height", (F.col("position") - F.col("first")).alias("node"),
        F.col(own[digest]).alias("digest")), levels)

    count = groups.count()
    last = _climb(trees[-1].select(
        F.lit(0).cast("long").alias("tree"), F.lit(max(count - 1, 0).bit_length()).alias("height"),
        F.col("tree").alias("node"), "digest"), levels)
    tops = last[-1].select("tree", F.lit(0).cast("long").alias("node"),
                           F.array().cast("array<string>").alias("proof"),
                           F.lit("").alias("subroot"), F.col("digest").alias("root"))
    subroots = stored(_descend(last, tops, levels), _JOB).select(
        F.col("node").alias("tree"), F.lit(0).cast("long").alias("node"), "proof",
        F.col("digest").alias("subroot"), "root")
    return _descend(trees, subroots, levels).select(
        *[F.col(short).alias(name) for short, name in names.items()], "subroot", "root", "proof")


def fold_proof(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    def climb(node: Column, step: Column) -> Column:
        other = F.substr(step, F.lit(2))
        return F.sha2(F.when(step.startswith("<"), F.concat(other, node))
                      .otherwise(F.concat(node, other)).cast("binary"), 256)

    return F.aggregate(proof, digest, climb)


def check_rows(manifest: DataFrame, digest: str) -> DataFrame:
    """Check the rows' present digests against the manifest: folded_root and verified are added.

    `proof_sha256` stands for the whole proof: it is the digest of the joined neighbours' digests.
    """
    neighbours = F.array_join(F.transform("proof", lambda step: F.substr(step, F.lit(2))), "")
    return (manifest.withColumn("proof_sha256", F.sha2(neighbours.cast("binary"), 256))
            .withColumn("folded_root", fold_proof(F.col(digest), F.col("proof")))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
