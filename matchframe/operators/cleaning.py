"""Typing, filtering and de-duplication operators."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from matchframe.functions.parsing import flag, truncated_int
from matchframe.operators.ranking import null_safe_join
from matchframe.storage import run_folder

_INTEGRAL = {"int", "bigint", "smallint", "tinyint"}

# Rows of a large feed that one task holds, on average.
PARTITION_ROWS = 500_000

# Up to so many keys are sent to all executors, some 250 MB there.
MOST_BROADCAST = 4_000_000


def typed_from_text(c: Column, type_name: str) -> Column:
    """Type a text column leniently: integers are truncated from decimal text, booleans read
    ``True``/``False``, other types use ``try_cast``; text that does not fit gives NULL."""
    if type_name in _INTEGRAL:
        return truncated_int(c, type_name)
    if type_name == "boolean":
        return flag(c)
    return c.try_cast(type_name)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns in place, in one projection; other columns are untouched.

    Text sources go through :func:`typed_from_text`; a column that already has the target
    type is left as it is; other sources use ``try_cast``.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    new_cols = {}
    for name, type_name in types.items():
        source = fields[name]
        if source.simpleString() == type_name:
            continue
        c = F.col(name)
        new_cols[name] = (typed_from_text(c, type_name) if isinstance(source, StringType)
                          else c.try_cast(type_name))
    return df.withColumns(new_cols) if new_cols else df


def drop_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Keep rows where every column of ``subset`` is not NULL (and not NaN for doubles)."""
    return df.na.drop(how="any", subset=list(subset))


def filter_contains(df: DataFrame, column: str, value: str | int) -> DataFrame:
    """Case-sensitive literal substring match; numbers are matched on their decimal digits."""
    c = F.col(column)
    if not isinstance(value, str):
        c = c.cast("string")
    return df.where(c.contains(str(value)))


def cluster_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Hash-partition rows by ``columns``; a later aggregate, window or join on them reuses that.

    Keys compress so well that partitions of a usual size in bytes would hold many millions of
    rows. Large feeds are therefore cut by their number of rows, which bounds a task's memory.
    """
    partitions = math.ceil(df.count() / PARTITION_ROWS)
    if partitions <= 1:
        return df.repartition(*columns)
    return df.repartition(max(partitions, df.sparkSession.sparkContext.defaultParallelism), *columns)


def deduplicate(df: DataFrame, key: Sequence[str],
                cluster_by: Sequence[str] | None = None) -> DataFrame:
    """One row per ``key`` for feeds whose rows sharing a key are exact copies.

    Rows are hash-partitioned by ``cluster_by`` (a prefix of the key; the whole key when
    omitted) before copies are dropped, see :func:`cluster_rows`. Copies are rare, so combining
    them map-side would build a hash table of nearly every row for little gain; a plain shuffle
    is cheaper.
    """
    return cluster_rows(df, cluster_by or key).dropDuplicates(list(key))


def deduplicate_in_place(df: DataFrame, key: Sequence[str], stored: DataFrame | None = None) -> DataFrame:
    """One row per ``key``, like :func:`deduplicate`, for wide rows that are stored right away.

    Rows whose key is among the ``stored`` ones are dropped too. Only the rows of repeated keys are
    shuffled and sorted; all others stay where they were read. Repeated keys are known by a hash. A row
    that shares a hash by chance is merely compared too. ``df`` is read several times. If more than
    ``MOST_BROADCAST`` keys repeat, all rows are shuffled.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, "repeated_keys")
    row_hash = F.xxhash64(*key).alias("__hash")
    hashes = df.select(row_hash)
    if stored is not None:
        stored = stored.select(*key, row_hash)
        hashes = hashes.unionAll(stored.select("__hash"))
    hashes = cluster_rows(hashes, ["__hash"])
    hashes.groupBy("__hash").count().where("count > 1").select("__hash").write.parquet(path)
    repeated = spark.read.schema("__hash long").parquet(path)

    def unseen(rows: DataFrame, known: DataFrame | None) -> DataFrame:
        return rows if known is None else null_safe_join(rows, known.select(*key), key, "left_anti")

    if repeated.count() > MOST_BROADCAST:
        return deduplicate(unseen(df, stored), key)
    marked, repeated = df.select("*", row_hash), F.broadcast(repeated)
    known = None if stored is None else stored.join(repeated, "__hash", "left_semi")
    copies = unseen(marked.join(repeated, "__hash", "left_semi"), known).dropDuplicates(list(key))
    return marked.join(repeated, "__hash", "left_anti").unionByName(copies).drop("__hash")
