"""Calendar periods of contacts.

Days and months are taken from ``created_at`` as stored (a zone-less timestamp),
so results do not depend on the session time zone.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_start(month: datetime.date | str) -> datetime.date:
    if isinstance(month, str):
        month = datetime.date.fromisoformat(month)
    return month.replace(day=1)


def next_month(month: datetime.date) -> datetime.date:
    return (month.replace(day=28) + datetime.timedelta(days=4)).replace(day=1)


def date_lit(day: datetime.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def with_periods(df: DataFrame, ts: str = "created_at") -> DataFrame:
    """Add ``created_day`` (calendar date) and ``month`` (its first day)."""
    day = F.to_date(F.col(ts))
    return df.withColumns({"created_day": day, "month": F.trunc(day, "month")})


def day_range(df: DataFrame, start: datetime.date, end_exclusive: datetime.date) -> DataFrame:
    """Keep contacts whose ``created_day`` lies in ``[start, end_exclusive)``."""
    d = F.col("created_day")
    return df.where((d >= date_lit(start)) & (d < date_lit(end_exclusive)))


def month_slice(df: DataFrame, month: datetime.date | str | None, lookahead_days: int = 0) -> DataFrame:
    """Keep one calendar month (all rows when ``month`` is None).

    ``lookahead_days`` also keeps that many days after the month end, so threads
    can see follow-ups of late-month contacts; callers cut anchors back to the
    month themselves.
    """
    if month is None:
        return df
    start = month_start(month)
    end = next_month(start) + datetime.timedelta(days=lookahead_days)
    return day_range(df, start, end)
