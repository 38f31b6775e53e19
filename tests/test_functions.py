"""Column expressions on small hand-built rows, including awkward ones."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from matchframe.functions.cricket import (balls_to_overs, dismissed_id, first_innings_runs,
                                          is_four, is_legal, is_six, overs_to_balls,
                                          phase_of_over)
from matchframe.functions.parsing import (flag, minutes_between, month_utc, number_or_null,
                                          score_part, strict_int, strict_timestamp,
                                          truncated_int, utc_timestamp,
                                          weekday_utc)


def test_truncated_int(spark):
    texts = ["2023", "2023.0", " 2021 ", "-3.9", "NA", "", None, "20x3", "1e3"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(truncated_int("s")).collect()]
    assert got == [2023, 2023, 2021, -3, None, None, None, None, 1000]


def test_flag_reads_only_true_and_false(spark):
    df = spark.createDataFrame([("True",), ("False",), (None,), ("true",), ("1",)], "s string")
    assert [r[0] for r in df.select(flag("s")).collect()] == [True, False, None, None, None]


def test_strict_int_fails_on_junk(spark):
    ok = spark.createDataFrame([("12",), (None,), (" 7 ",)], "s string")
    assert [r[0] for r in ok.select(strict_int("s", "score")).collect()] == [12, None, 7]
    bad = spark.createDataFrame([("12",), ("1x",)], "s string")
    with pytest.raises(Exception, match="not an integer"):
        bad.select(strict_int("s", "score")).collect()


def test_number_or_null(spark):
    texts = ["2", "-", "TEAM 2", None, "1.5", "NaN", " 3", "1e2"]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r[0] for r in df.select(number_or_null("s")).collect()]
    assert got == [2.0, None, None, None, 1.5, None, None, 100.0]


def test_score_parts(spark):
    df = spark.createDataFrame([("187/5",), ("98",), (None,)], "s string")
    rows = df.select(score_part("s", 0), score_part("s", 1), first_innings_runs("s")).collect()
    assert [tuple(r) for r in rows] == [("187", "5", 187), ("98", None, 98), (None, None, None)]


def test_timestamps_are_utc_whatever_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        df = spark.createDataFrame([("2021-04-09T14:00Z", "2021-04-09T17:19:43Z"),
                                    ("2021-04-10T23:30Z", None), ("junk", "2021-04-10T23:30Z")],
                                   "s string, e string")
        rows = df.select(F.unix_seconds(utc_timestamp("s")),
                         weekday_utc(utc_timestamp("s")), month_utc(utc_timestamp("s")),
                         minutes_between(utc_timestamp("s"), utc_timestamp("e"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    first = int(datetime(2021, 4, 9, 14, 0).timestamp() - datetime(1970, 1, 1).timestamp())
    assert rows[0][0] == first and rows[0][1] == 4 and rows[0][2] == 4
    assert abs(rows[0][3] - (3 * 60 + 19 + 43 / 60)) < 1e-9
    assert rows[1][1] == 5 and rows[1][3] is None
    assert rows[2][0] is None


def test_overs_and_balls(spark):
    df = spark.createDataFrame([(19.4,), (20.0,), (0.0,), (None,), (3.1,)], "o double")
    rows = df.select(overs_to_balls("o").alias("b")).select(
        "b", balls_to_overs("b")).collect()
    assert [tuple(r) for r in rows] == [(118, 19.4), (120, 20.0), (0, 0.0), (None, None),
                                        (19, 3.1)]


def test_ball_flags(spark):
    rows = [("True", "False", "True", 4, "9000000000104.0", 1),
            ("False", None, None, 6, None, 7),
            (None, "True", "False", 7, "x", 16),
            ("True", "False", "False", 6, None, 21)]
    df = spark.createDataFrame(rows, "isBoundary string, isWide string, isNoball string, "
                                     "runs int, wicket_id string, over int")
    got = df.select(is_legal(), is_four(), is_six(), dismissed_id(), phase_of_over()).collect()
    assert [tuple(r) for r in got] == [
        (False, True, False, 9000000000104, "powerplay"),
        (True, False, False, None, "middle"),
        (False, False, False, None, "death"),
        (True, False, True, None, None)]


def test_strict_timestamp_fails_on_text_that_is_no_date(spark):
    good = spark.createDataFrame([("2021-04-09T14:00Z",), (None,)], "s string")
    seconds = good.select(F.unix_seconds(strict_timestamp("s", "start")).alias("x")).collect()
    assert [r["x"] for r in seconds] == [1617976800, None]
    bad = spark.createDataFrame([("next Friday",)], "s string")
    with pytest.raises(Exception, match="start is not a date and time: 'next Friday'"):
        bad.select(strict_timestamp("s", "start")).collect()
