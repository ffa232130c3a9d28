"""Column expressions shared by the jobs.

Rounding follows exact decimal semantics: a ratio is rounded half up to two
places with integer arithmetic, so results do not depend on floating-point
representation of the quotient.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

UTC = dt.timezone.utc


def as_utc(value: str | dt.datetime | dt.date) -> dt.datetime:
    """A timezone-aware UTC datetime from text, a date or a datetime.

    Naive values are taken as UTC. Text may be ``YYYY-MM-DD`` or
    ``YYYY-MM-DD HH:MM:SS``.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        return value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.lit(as_utc(value))


def col_or(value: str | Column) -> Column:
    return F.col(value) if isinstance(value, str) else value


def half_up_ratio(numerator: str | Column, denominator: str | Column, scale: int = 100) -> Column:
    """``numerator / denominator`` rounded half up to 1/scale, as a double.

    Both inputs are non-negative integers. The quotient is formed exactly as
    ``(2*scale*n + d) div (2*d)`` and divided by ``scale`` once, so the value
    is the double nearest the exactly rounded decimal. NULL when the
    denominator is 0 or NULL.
    """
    n = col_or(numerator).cast("long")
    d = F.nullif(col_or(denominator).cast("long"), F.lit(0))
    q = F.call_function("div", n * (2 * scale) + d, d * 2)
    return (q / F.lit(scale)).cast("double")


def pct(part: str | Column, whole: str | Column) -> Column:
    """Percentage ``100*part/whole`` rounded half up to 2 places; NULL when whole is 0."""
    return half_up_ratio(col_or(part).cast("long") * 100, whole)


def seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end (negative when end precedes start)."""
    return F.unix_seconds(col_or(end)) - F.unix_seconds(col_or(start))


def hours_half_up(seconds: str | Column) -> Column:
    """Seconds as hours rounded half up (away from zero) to 2 places, as a double.

    The division by 3600 is exact in decimal arithmetic, so rounding the
    6-place quotient to 2 places never suffers double rounding.
    """
    exact = col_or(seconds).cast("decimal(38,0)") / F.lit(3600).cast("decimal(38,0)")
    return F.round(exact, 2).cast("double")


def within(column: str | Column, start: Column, end: Column) -> Column:
    """Inclusive range test, written as two comparisons so it reaches the Parquet scan."""
    c = col_or(column)
    return (c >= start) & (c <= end)


def null_if_empty(column: str | Column) -> Column:
    """Empty text becomes NULL; other values stay as they are."""
    c = col_or(column)
    return F.nullif(c, F.lit(""))


def is_value(column: str | Column, value: str) -> Column:
    """Exact, case-sensitive equality that is False (not NULL) for NULL input."""
    return F.coalesce(col_or(column) == F.lit(value), F.lit(False))


def level_rank(column: str | Column, levels: tuple[str, ...]) -> Column:
    """1-based rank of an access level in ``levels``; 0 for NULL or unknown levels."""
    ranks = F.array(*[F.lit(v) for v in levels])
    return F.coalesce(F.array_position(ranks, col_or(column)), F.lit(0)).cast("int")


# Time columns of the fact tables and the UTC day columns a published table is partitioned by.
DAY_OF = {"start_time": "start_date", "access_time": "access_date", "timestamp": "log_date"}


def time_range(df, column: str, start=None, end=None, end_inclusive: bool = True):
    """Rows of ``df`` with ``column`` from ``start`` (inclusive) to ``end``.

    When ``df`` carries the day partition column of ``column``, the same range
    is also applied to the day, which lets Spark skip whole partitions.
    """
    c = F.col(column)
    cond = None
    day = DAY_OF.get(column)
    has_day = day is not None and day in df.columns
    parts = []
    if start is not None:
        s = as_utc(start)
        parts.append(c >= F.lit(s))
        if has_day:
            parts.append(F.col(day) >= F.lit(s.date()))
    if end is not None:
        e = as_utc(end)
        parts.append(c <= F.lit(e) if end_inclusive else c < F.lit(e))
        if has_day:
            parts.append(F.col(day) <= F.lit(e.date()))
    for p in parts:
        cond = p if cond is None else cond & p
    return df if cond is None else df.where(cond)
