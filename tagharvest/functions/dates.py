"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, TimestampNTZType

SECONDS_PER_DAY = 86400


def utc_date(ts: Column, dtype: DataType | None = None) -> Column:
    """Calendar date of an instant in UTC.

    A plain ``to_date`` on a TIMESTAMP uses the session time zone; counting whole days since
    the epoch does not.  A TIMESTAMP_NTZ is a wall-clock time taken as UTC already.
    """
    if isinstance(dtype, TimestampNTZType):
        return F.to_date(ts)
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int"))


def utc_month(ts: Column, dtype: DataType | None = None) -> Column:
    """First day of the UTC month of an instant."""
    return F.trunc(utc_date(ts, dtype), "month")


def utc_midnight(day: _dt.date | str, dtype: DataType | None = None) -> Column:
    """Literal for 00:00:00 UTC of ``day``, in the compared column's own timestamp type.

    Comparing the bare column with a literal of its own type keeps the predicate pushable to
    the Parquet scan.
    """
    if isinstance(day, str):
        day = _dt.date.fromisoformat(day)
    if isinstance(dtype, TimestampNTZType):
        return F.lit(f"{day.isoformat()} 00:00:00").cast("timestamp_ntz")
    return F.lit(_dt.datetime(day.year, day.month, day.day, tzinfo=_dt.timezone.utc))


def midnight_utc_of(date_col: Column) -> Column:
    """00:00:00 UTC of a DATE column, as a TIMESTAMP."""
    return F.timestamp_seconds(F.unix_date(date_col).cast("bigint") * SECONDS_PER_DAY)


def date_parts(date_col: Column) -> dict[str, Column]:
    """Integer year, month and day of month of a date; nulls for a null date."""
    return {
        "post_year": F.year(date_col).cast("int"),
        "post_month": F.month(date_col).cast("int"),
        "post_day": F.dayofmonth(date_col).cast("int"),
    }


def month_starts(start: _dt.date | str, end: _dt.date | str) -> list[_dt.date]:
    """Firsts of the months from ``start`` to ``end``, both included; other days round down."""
    if isinstance(start, str):
        start = _dt.date.fromisoformat(start)
    if isinstance(end, str):
        end = _dt.date.fromisoformat(end)
    y, m = start.year, start.month
    out = []
    while (y, m) <= (end.year, end.month):
        out.append(_dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out
