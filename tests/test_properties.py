"""Property tests: Spark expressions and operators against plain Python on generated input."""

from __future__ import annotations

from decimal import Decimal, InvalidOperation

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from matchframe.functions.cricket import balls_to_overs, overs_to_balls
from matchframe.functions.parsing import truncated_int
from matchframe.operators.quantiles import exact_quantiles

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _python_truncated_int(text):
    if text is None:
        return None
    try:
        value = Decimal(text.strip(" "))
    except InvalidOperation:
        return None
    if not value.is_finite() or abs(value) >= Decimal(10) ** 28:
        return None
    whole = int(value)
    return whole if -2**31 <= whole < 2**31 else None


season_text = st.one_of(
    st.none(), st.integers(1990, 2030).map(str), st.integers(1990, 2030).map(lambda y: f"{y}.0"),
    st.sampled_from(["NA", "", " 2021 ", "-0.5", "abc", "20 21", "2021.99"]))


@SETTINGS
@given(st.lists(season_text, min_size=1, max_size=30))
def test_truncated_int_agrees_with_decimal_parsing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(truncated_int("s")).collect()]
    assert got == [_python_truncated_int(t) for t in texts]


@SETTINGS
@given(st.lists(st.tuples(st.integers(0, 25), st.integers(0, 5)), min_size=1, max_size=40))
def test_overs_round_trip(spark, parts):
    balls = [6 * o + b for o, b in parts]
    df = spark.createDataFrame([(b,) for b in balls], "b int")
    back = df.select(balls_to_overs("b").alias("o")).select(overs_to_balls("o")).collect()
    assert [r[0] for r in back] == balls


@SETTINGS
@given(st.dictionaries(st.sampled_from(["a", "b", "c"]),
                       st.lists(st.one_of(st.integers(-50, 50).map(float),
                                          st.floats(-1e9, 1e9, allow_nan=False)),
                                min_size=1, max_size=60),
                       min_size=1),
       st.sampled_from([2, 7, 1024]))
def test_exact_quantiles_agree_with_numpy(spark, groups, chunks):
    rows = [(g, v) for g, values in groups.items() for v in values]
    df = spark.createDataFrame(rows, "g string, v double")
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", probs, chunks=chunks).collect()}
    assert set(got) == set(groups)
    for g, values in groups.items():
        arr = np.array(values)
        for p in probs:
            expected = np.percentile(arr, p * 100, method="linear")
            assert got[g][f"q{round(p * 1000):04d}"] == pytest.approx(expected, rel=1e-9, abs=1e-6)
        assert got[g]["mean"] == pytest.approx(arr.mean(), rel=1e-9, abs=1e-6)
        if len(arr) > 1:
            assert got[g]["std"] == pytest.approx(arr.std(ddof=1), rel=1e-7, abs=1e-6)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["x", "y", None]),
                          st.one_of(st.none(), st.integers(-5, 5))), min_size=1, max_size=40),
       st.booleans())
def test_rank_matches_counting_better_rows(spark, rows, ascending):
    from matchframe.operators.ranking import rank_desc

    data = [(i, g, v) for i, (g, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id int, g string, v int")
    got = {r["id"]: r["rank"] for r in rank_desc(df, ["g"], "v", ascending=ascending).collect()}
    for i, g, v in data:
        if v is None:
            assert got[i] is None
            continue
        better = sum(1 for _, h, w in data
                     if h == g and w is not None and (w < v if ascending else w > v))
        assert got[i] == 1 + better
