"""Ordered sequences per key without a window over the whole key.

Merchant codes can be collapsed (one code standing in for many merchants), so a
single key may hold a large share of all contacts. A window partitioned by the
key alone would send all of them to one task. These stages bucket each key's
sequence by calendar day or hour: aggregates per key and bucket combine map-side,
ordered windows then run over a key's buckets (bounded by the calendar) or inside
one bucket, and results join back on key and bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sessions(
    df: DataFrame,
    key: str,
    ts: str,
    max_gap_hours: float,
    extra_distinct: str | None = None,
) -> DataFrame:
    """Split each key's events into sessions separated by more than ``max_gap_hours``.

    Requires ``max_gap_hours >= 24``: two events on the same calendar day are then
    never in different sessions, so a session can only start at the first event
    of a (key, day) bucket. Returns one row per session with ``session_start``,
    ``session_end``, ``events`` and, when ``extra_distinct`` is given, the number
    of its distinct non-null values as ``distinct_values``.
    """
    if max_gap_hours < 24:
        raise ValueError("day buckets need a session gap of at least 24 hours")
    gap_micros = int(max_gap_hours * 3_600_000_000)
    day = F.to_date(F.col(ts))
    buckets = df.groupBy(key, day.alias("_day")).agg(
        F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")
    )
    by_key = Window.partitionBy(key).orderBy("_day")
    prev_last = F.lag("_last").over(by_key)
    starts = F.when(
        prev_last.isNull() | (F.expr(f"timestampdiff(MICROSECOND, _prev_last, _first)") > F.lit(gap_micros)), 1
    ).otherwise(0)
    numbered = (
        buckets.withColumn("_prev_last", prev_last)
        .withColumn("_start", starts)
        .withColumn("_session", F.sum("_start").over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    )
    out = numbered.groupBy(key, "_session").agg(
        F.min("_first").alias("session_start"),
        F.max("_last").alias("session_end"),
        F.sum("_n").alias("events"),
    )
    if extra_distinct is not None:
        values = df.where(F.col(extra_distinct).isNotNull()).select(key, day.alias("_day"), extra_distinct).distinct()
        per_session = (
            values.join(numbered.select(key, "_day", "_session"), [key, "_day"])
            .groupBy(key, "_session")
            .agg(F.count_distinct(extra_distinct).alias("distinct_values"))
        )
        out = out.join(per_session, [key, "_session"], "left").withColumn(
            "distinct_values", F.coalesce("distinct_values", F.lit(0)).cast("long")
        )
    return out.drop("_session")


def value_runs(df: DataFrame, key: str, ts: str, order: str, value: str) -> DataFrame:
    """Maximal runs of equal ``value`` in each key's sequence ordered by (ts, order).

    One row per run: key, value, ``valid_from`` (ts of its first event),
    ``valid_to`` (ts of the next run's first event, null for the last run) and
    ``events``. Rows must have non-null key and value.
    """
    # Hours, not days: the busiest merchant's day may hold millions of contacts.
    hour = F.unix_date(F.to_date(F.col(ts))) * 24 + F.hour(F.col(ts))
    rows = df.select(key, ts, order, value, hour.alias("_hour"))
    packed = F.struct(F.col(ts), F.col(order), F.col(value))
    by_key = Window.partitionBy(key).orderBy("_hour")
    buckets = (
        rows.groupBy(key, "_hour")
        .agg(F.max(packed).alias("_last"))
        .withColumn("_prev_bucket_value", F.lag(F.col(f"_last.{value}")).over(by_key))
    )
    in_hour = Window.partitionBy(key, "_hour").orderBy(ts, order)
    prev = F.coalesce(F.lag(value).over(in_hour), F.col("_prev_bucket_value"))
    marked = (
        rows.join(buckets.select(key, "_hour", "_prev_bucket_value"), [key, "_hour"])
        .withColumn("_start", F.when(prev.isNull() | (prev != F.col(value)), 1).otherwise(0))
    )
    hour_starts = marked.groupBy(key, "_hour").agg(F.sum("_start").alias("_hour_starts"))
    before = by_key.rowsBetween(Window.unboundedPreceding, -1)
    hour_offsets = hour_starts.withColumn("_offset", F.coalesce(F.sum("_hour_starts").over(before), F.lit(0)))
    numbered = marked.join(hour_offsets.select(key, "_hour", "_offset"), [key, "_hour"]).withColumn(
        "_run",
        F.col("_offset") + F.sum("_start").over(in_hour.rowsBetween(Window.unboundedPreceding, Window.currentRow)),
    )
    runs = numbered.groupBy(key, "_run").agg(
        F.max(value).alias(value),
        F.min(F.struct(F.col(ts), F.col(order))).alias("_from"),
        F.count(F.lit(1)).alias("events"),
    )
    nxt = runs.select(F.col(key).alias("_nk"), (F.col("_run") - 1).alias("_nr"), F.col("_from.*")).select(
        "_nk", "_nr", F.col(ts).alias("valid_to")
    )
    out = runs.join(nxt, (runs[key] == nxt["_nk"]) & (runs["_run"] == nxt["_nr"]), "left")
    return out.select(key, value, F.col(f"_from.{ts}").alias("valid_from"), "valid_to", "events")
