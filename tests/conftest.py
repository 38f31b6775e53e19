from __future__ import annotations

import math
import os
import tempfile
from datetime import date, datetime
from decimal import Decimal

import pytest

from matchframe.session import build_session


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchframe-test-")
    session = build_session(
        "matchframe-tests", master="local[*]",
        conf={"spark.sql.shuffle.partitions": "8",
              "spark.sql.warehouse.dir": f"{scratch}/warehouse",
              "spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")
    yield session
    session.stop()


def normalise(value):
    """Comparable form of one cell: floats rounded, NaN as None, decimals as floats."""
    if value is None:
        return None
    if isinstance(value, Decimal):
        value = float(value)
    if isinstance(value, float):
        if math.isnan(value) or math.isinf(value):
            return None
        return round(value, 6) + 0.0
    if hasattr(value, "item") and not isinstance(value, (datetime, date)):
        return normalise(value.item())
    if isinstance(value, datetime):
        return value.replace(tzinfo=None)
    return value


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def rows_of(records) -> list[tuple]:
    rows = [tuple(normalise(v) for v in r) for r in records]
    return sorted(rows, key=_sort_key)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, rows_of(tuple(r) for r in df.collect())


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in os.listdir(base_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{base_dir}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, rows_of(cur.fetchall())


def assert_same_rows(actual, expected, tol: float = 1e-6):
    a_cols, a_rows = actual
    e_cols, e_rows = expected
    assert a_cols == e_cols
    assert len(a_rows) == len(e_rows)
    for a, e in zip(a_rows, e_rows):
        for x, y in zip(a, e):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (a, e)
            else:
                assert x == y, (a, e)
