"""Date and time expressions that are independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.schema import MONTH


def month_start(col: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return F.trunc(col, "month")


def in_months(months: Iterable[date | None]) -> Column:
    """Check whether a row's month is in ``months``. Supports partition pruning by month."""
    months = set(months)
    in_list = F.col(MONTH).isin(
        [F.lit(m.isoformat()).cast("date") for m in months - {None}]
    )
    return in_list | F.isnull(MONTH) if None in months else in_list


def month_index(col: Column | str) -> Column:
    """Return an index that increases by one per calendar month."""
    return F.year(col) * 12 + F.month(col)


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the difference in calendar months, ignoring the day of the month."""
    return month_index(end) - month_index(start)


def microseconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two ``timestamp_ntz`` values in microseconds."""
    return ((end - start).cast("decimal(19,6)") * 1_000_000).cast("bigint")


def timestamp_ntz_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal, avoiding the time zone conversion that ``lit`` applies."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")
