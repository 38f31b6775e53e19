"""Where jobs keep the tables they write.

Jobs that store a table (typed ball feed, cleaned matches, streaming sinks) write below the
shared folder the cluster names in ``spark.checkpoint.dir``. When the session has none, the
folder is set once below the SQL warehouse; a cluster whose warehouse is a local folder is refused.
Each run writes to a fresh sub-folder, so concurrent runs never share files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from matchframe.session import settings

# Partition values that one task may write side by side.
OPEN_FILES = 64


def store_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session, setting one only if it is unset."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        if warehouse.startswith("file:") and not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        conf_dir = f"{warehouse.rstrip('/')}/_matchframe_store/{sc.applicationId}"
    sc.setCheckpointDir(conf_dir)
    return (sc.getCheckpointDir() or conf_dir).rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` below the store root."""
    return f"{store_root(spark)}/{job}/{uuid.uuid4().hex}"


def write_partitioned(df: DataFrame, path: str, column: str, mode: str = "overwrite") -> None:
    """Write a table in one folder per value of a column with few values.

    A task keeps a file open for each value instead of sorting its rows by the column, so it never
    holds all its rows. Rows are sorted only if a task meets more than `OPEN_FILES` values.
    """
    with settings(df.sparkSession, {"spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES)}):
        df.write.mode(mode).partitionBy(column).parquet(path)
