"""Cricket arithmetic as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchframe.functions.parsing import is_true, truncated_int


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def overs_to_balls(overs: Column | str) -> Column:
    """Overs in notation (19.4 = 19 overs and 4 balls) to a ball count; NULL stays NULL."""
    o = _col(overs)
    whole = F.floor(o)
    return (F.lit(6) * whole + F.round(F.lit(10) * (o - whole))).cast("int")


def balls_to_overs(balls: Column | str) -> Column:
    """Ball count to overs notation: 118 -> 19.4."""
    b = _col(balls)
    return F.floor(b / 6).cast("double") + (b % 6) / F.lit(10.0)


def is_wide(flag_text: Column | str = "isWide") -> Column:
    return is_true(flag_text)


def is_noball(flag_text: Column | str = "isNoball") -> Column:
    return is_true(flag_text)


def is_legal(wide: Column | str = "isWide", noball: Column | str = "isNoball") -> Column:
    """A ball that counts toward the over: neither a wide nor a no-ball (unknown flags count)."""
    return ~is_true(wide) & ~is_true(noball)


def is_four(boundary: Column | str = "isBoundary", runs: Column | str = "runs") -> Column:
    return is_true(boundary) & _col(runs).isin(4, 5)


def is_six(boundary: Column | str = "isBoundary", runs: Column | str = "runs") -> Column:
    return is_true(boundary) & _col(runs).isin(6, 7)


def dismissed_id(wicket_id: Column | str = "wicket_id") -> Column:
    """Player id of the dismissed batter from its decimal text (``9000000012345.0``)."""
    return truncated_int(wicket_id, "bigint")


def first_innings_runs(score: Column | str) -> Column:
    """Runs of a ``runs/wickets`` or bare ``runs`` score, as an integer."""
    return truncated_int(F.split(_col(score), "/").getItem(0))


def phase_of_over(over: Column | str = "over") -> Column:
    """Powerplay (overs 1-6), middle (7-15) or death (16-20)."""
    o = _col(over)
    return (F.when(o.between(1, 6), F.lit("powerplay"))
            .when(o.between(7, 15), F.lit("middle"))
            .when(o.between(16, 20), F.lit("death")))
