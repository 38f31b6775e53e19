"""Column expressions that turn loosely typed text into typed values.

All of them give the same answer whether or not the session runs in ANSI mode: they use
``try_cast`` and explicit patterns instead of relying on a lenient ``cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole text that is a plain decimal integer, optionally signed and padded with spaces.
INTEGER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# A whole text that is a decimal number (no NaN or infinity words).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# Timestamp layouts of the match feed: ISO date and time with minutes, optional seconds and
# fraction, and a zone offset such as Z or +05:30.
TIMESTAMP_FORMATS = ("yyyy-MM-dd'T'HH:mm[:ss][.SSS]XXX", "yyyy-MM-dd'T'HH:mm[:ss][.SSS]X",
                     "yyyy-MM-dd HH:mm[:ss][.SSS]")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def truncated_int(c: Column | str, type_name: str = "int") -> Column:
    """Number text (``2023``, `` 2023.0 ``) truncated toward zero; anything else gives NULL."""
    return F.trim(_col(c)).try_cast("decimal(38,10)").try_cast(type_name)


def flag(c: Column | str) -> Column:
    """``True`` -> true, ``False`` -> false, anything else (NULL included) -> NULL."""
    c = _col(c)
    return F.when(c == "True", F.lit(True)).when(c == "False", F.lit(False))


def is_true(c: Column | str) -> Column:
    """Null-safe test that a text flag reads ``True``."""
    return F.coalesce(_col(c) == "True", F.lit(False))


def strict_int(c: Column | str, label: str) -> Column:
    """Integer text to int; NULL passes, any other text fails the job with ``label`` in the error."""
    c = _col(c)
    parsed = F.when(c.rlike(INTEGER_PATTERN), F.trim(c).try_cast("int"))
    message = F.concat(F.lit(f"{label} is not an integer: '"), c, F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def number_or_null(c: Column | str) -> Column:
    """Double when the whole text is a decimal number, else NULL."""
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def utc_timestamp(c: Column | str) -> Column:
    """Parse ISO text such as ``2021-04-09T14:00Z`` into a timestamp; unparseable text is NULL.

    The zone offset in the text fixes the instant, so the result does not depend on the
    session time zone. Text without an offset is read as UTC.
    """
    c = _col(c)
    with_offset = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMATS[:2]]
    naive = F.try_to_timestamp(F.concat(c, F.lit("Z")),
                               F.lit(TIMESTAMP_FORMATS[2] + "X"))
    return F.coalesce(*with_offset, naive)


def strict_timestamp(c: Column | str, label: str) -> Column:
    """As :func:`utc_timestamp`, but text that is no date fails the job with ``label`` in the
    error; NULL passes."""
    c = _col(c)
    parsed = utc_timestamp(c)
    message = F.concat(F.lit(f"{label} is not a date and time: '"), c, F.lit("'"))
    return F.when(c.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def weekday_utc(ts: Column | str) -> Column:
    """Day of the week in UTC, Monday 0 to Sunday 6."""
    return F.weekday(utc_date(ts))


def month_utc(ts: Column | str) -> Column:
    """Month 1 to 12 in UTC."""
    return F.month(utc_date(ts))


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Fractional minutes from ``start`` to ``end``."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)


def score_part(score: Column | str, index: int) -> Column:
    """Text before (index 0) or after (index 1) the ``/`` of a ``runs/wickets`` score.

    A score without ``/`` has no second part and gives NULL for index 1.
    """
    return F.get(F.split(_col(score), "/"), index)
