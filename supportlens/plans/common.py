"""Inputs shared by the reports: current contacts, month slices and threads."""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from supportlens.operators.periods import month_slice, month_start, next_month
from supportlens.operators.recontact import resolving_anchors
from supportlens.operators.threads import THREAD_KEYS, with_thread_gaps
from supportlens.sources.tables import read_current_interactions

Month = datetime.date | str | None


def current_contacts(
    spark: SparkSession,
    tables_dir: str,
    columns: Sequence[str] | None = None,
    months: tuple[datetime.date, datetime.date] | None = None,
) -> DataFrame:
    """Current version of every contact, with ``created_day`` and ``month``.

    ``months`` (first and last, inclusive) is a pruning hint for a materialised
    current table; it never replaces the caller's own day filter.
    """
    return read_current_interactions(spark, tables_dir, columns, months)


def months_spanned(month: Month, lookahead_days: int = 0) -> tuple[datetime.date, datetime.date] | None:
    """First and last calendar month touched by a month slice with look-ahead."""
    if month is None:
        return None
    start = month_start(month)
    last_day = next_month(start) + datetime.timedelta(days=lookahead_days) - datetime.timedelta(days=1)
    return start, last_day.replace(day=1)


def month_contacts(spark: SparkSession, tables_dir: str, month: Month, columns: Sequence[str] | None = None) -> DataFrame:
    """Current contacts whose day lies in ``month`` (all history when None)."""
    return month_slice(current_contacts(spark, tables_dir, columns, months_spanned(month)), month)


def sequenced_contacts(
    spark: SparkSession,
    tables_dir: str,
    month: Month,
    columns: Sequence[str] = (),
    lookahead_days: int = 0,
) -> DataFrame:
    """Contacts of the month (or all history) with their thread gap.

    Threads are built only from the contacts read, so a month's threads end at the
    month end unless ``lookahead_days`` extends them.
    """
    cols = list(dict.fromkeys([*THREAD_KEYS, "is_resolving_interaction", *columns]))
    contacts = month_slice(
        current_contacts(spark, tables_dir, cols, months_spanned(month, lookahead_days)), month, lookahead_days
    )
    return with_thread_gaps(contacts)


def month_anchors(
    spark: SparkSession,
    tables_dir: str,
    month: Month,
    columns: Sequence[str] = (),
    lookahead_days: int = 0,
) -> DataFrame:
    """Resolving contacts of the month with their gap; with a lookahead the
    follow-ups after the month end are seen but anchors stay inside the month."""
    seq = sequenced_contacts(spark, tables_dir, month, columns, lookahead_days)
    if lookahead_days:
        seq = month_slice(seq, month)
    return resolving_anchors(seq)
