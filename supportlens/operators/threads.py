"""Issue threads and the gap to the next contact.

A thread is every contact of one merchant about one product (a null merchant or
product is one value), ordered by calendar day and then by contact id. A
contact's gap is the number of whole days to the next contact of its thread.

A plain ``lead`` over ``Window.partitionBy(merchant, product)`` would put a whole
thread into one task, and collapsed merchant codes make some threads hold a large
share of all contacts. These stages work in two levels instead:

1. aggregate the thread to one row per (thread, day), which Spark combines
   map-side, so a hot thread shrinks to at most one row per calendar day;
2. run the ordered window over those thread-days (bounded by the calendar);
3. join the result back to the contacts on (thread, day), an equi-join whose
   skewed keys adaptive execution can split.

Inside a day the next contact is simply the next larger id, so only the last
contact of a day needs the following day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from supportlens.workspace import checkpoint_root

THREAD_KEYS = ("merchant_code", "classification_product")


def _fill_value(dtype: T.DataType) -> Column:
    """A non-null stand-in of the key's type (only ever paired with its null flag)."""
    if isinstance(dtype, T.StringType):
        return F.lit("")
    if isinstance(dtype, T.BooleanType):
        return F.lit(False)
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.lit("1970-01-01").cast(dtype)
    return F.lit(0).cast(dtype)


def null_safe_keys(df: DataFrame, keys: Sequence[str], prefix: str = "_k") -> dict[str, Column]:
    """Join-friendly key columns: a null flag and a filled value per key.

    Equality on both columns equals null-safe equality on the key, but keeps the
    join a plain equi-join.
    """
    out: dict[str, Column] = {}
    for i, k in enumerate(keys):
        default = _fill_value(df.schema[k].dataType)
        out[f"{prefix}n{i}"] = F.col(k).isNull()
        out[f"{prefix}v{i}"] = F.coalesce(F.col(k), default)
    return out


def with_thread_gaps(
    df: DataFrame,
    keys: Sequence[str] = THREAD_KEYS,
    day: str = "created_day",
    order: str = "interaction_id",
) -> DataFrame:
    """Add ``next_created_date`` and ``days_to_next`` (bigint) to every contact.

    Both are null for the last contact of a thread. ``order`` must be unique.
    """
    kc = null_safe_keys(df, keys)
    names = list(kc)
    base = df.withColumns(kc)
    by_thread = Window.partitionBy(*names).orderBy(day)
    thread_days = (
        base.groupBy(*names, day)
        .agg(F.max(order).alias("_last_on_day"))
        .withColumn("_next_day", F.lead(day).over(by_thread))
    )
    next_day = F.when(F.col(order) < F.col("_last_on_day"), F.col(day)).otherwise(F.col("_next_day"))
    return (
        base.join(thread_days, on=[*names, day], how="inner")
        .withColumn("next_created_date", next_day)
        .withColumn("days_to_next", F.datediff("next_created_date", day).cast("long"))
        .select(*df.columns, "next_created_date", "days_to_next")
    )


# A thread-day with more contacts than this is split into ordered parts for the
# same-day step of ``with_next_contact``.
HOT_DAY_ROWS = 1_000_000
# Number of parts a hot thread-day is split into, and the accuracy of the sketch
# that places the split points (parts stay within about rows / accuracy of even).
DAY_PARTS = 1024
PART_ACCURACY = 100_000
# Split-point tables up to this many thread-days are broadcast; larger ones join
# by a shuffle.
MAX_BROADCAST_SPLIT_ROWS = 4096


def _day_split_points(
    base: DataFrame, names: Sequence[str], day: str, order: str, hot_rows: int, parts: int
) -> DataFrame | None:
    """Split points of ``order`` for thread-days holding more than ``hot_rows``
    contacts, or None when there are none.

    Counting per thread-day combines map-side; only the hot thread-days feed the
    sketch, whose memory is bounded however large they are. The points are
    checkpointed so every later use sees the same values. Without hot thread-days the
    contacts themselves are not shuffled.
    """
    checkpoint_root(base.sparkSession)
    counts = base.groupBy(*names, day).agg(F.count(F.lit(1)).alias("_rows"))
    hot = counts.where(F.col("_rows") > F.lit(hot_rows)).select(*names, day).checkpoint()
    if hot.isEmpty():
        return None
    probs = [i / parts for i in range(1, parts)]
    points = (
        base.join(hot, [*names, day], "left_semi")
        .groupBy(*names, day)
        .agg(F.percentile_approx(F.col(order), probs, PART_ACCURACY).alias("_points"))
    )
    points = points.checkpoint()
    size = points.count()
    return F.broadcast(points) if size <= MAX_BROADCAST_SPLIT_ROWS else points


def with_next_contact(
    df: DataFrame,
    carry: Sequence[str],
    keys: Sequence[str] = THREAD_KEYS,
    day: str = "created_day",
    order: str = "interaction_id",
    hot_rows: int = HOT_DAY_ROWS,
    parts: int = DAY_PARTS,
) -> DataFrame:
    """Like ``with_thread_gaps`` and also carry columns of the next contact.

    Adds ``next_<order>`` and ``next_<c>`` for each ``c`` in ``carry``. ``order``
    must be unique and numeric.

    The next contact on the same day comes from a window over (thread, day,
    part). A part is the whole thread-day unless the thread-day holds more than
    ``hot_rows`` contacts; then it is cut into about ``parts`` ranges of
    ``order`` so no task has to order the whole hot day. The last contact of a
    part takes the first contact of the next part, and the last contact of a
    day the first contact of the thread's next day, both from small tables with
    one row per (thread, day, part) and per (thread, day).
    """
    kc = null_safe_keys(df, keys)
    names = list(kc)
    base = df.withColumns(kc)
    points = _day_split_points(base, names, day, order, hot_rows, parts)
    packed = F.struct(F.col(order), *[F.col(c) for c in carry])
    by_thread = Window.partitionBy(*names).orderBy(day)

    def linked_days(firsts: DataFrame, first: Column) -> DataFrame:
        days = firsts.groupBy(*names, day).agg(F.min(first).alias("_day_first"))
        following = {"_next_first": F.lead("_day_first").over(by_thread), "_next_day": F.lead(day).over(by_thread)}
        return days.withColumns(following).drop("_day_first")

    if points is None:
        # Every part is a whole day, so the days' links are all there is to join.
        within_day = Window.partitionBy(*names, day).orderBy(order)
        seq = base.withColumn("_within", F.lead(packed).over(within_day)).join(linked_days(base, packed), [*names, day])
        same_day = F.col("_within")
    else:
        below = F.size(F.filter(F.col("_points"), lambda p: p < F.col(order)))
        rows = (
            base.join(points, [*names, day], "left")
            .withColumn("_part", F.when(F.col("_points").isNull(), F.lit(0)).otherwise(below))
            .drop("_points")
        )
        within_part = Window.partitionBy(*names, day, "_part").orderBy(order)
        by_day = Window.partitionBy(*names, day).orderBy("_part")
        part_firsts = rows.groupBy(*names, day, "_part").agg(F.min(packed).alias("_part_first"))
        part_links = (
            part_firsts.withColumn("_next_part_first", F.lead("_part_first").over(by_day))
            .drop("_part_first")
            .join(linked_days(part_firsts, F.col("_part_first")), [*names, day], "inner")
        )
        seq = rows.withColumn("_within", F.lead(packed).over(within_part)).join(
            part_links, on=[*names, day, "_part"], how="inner"
        )
        same_day = F.coalesce(F.col("_within"), F.col("_next_part_first"))
    nxt = F.coalesce(same_day, F.col("_next_first"))
    next_day = F.when(same_day.isNotNull(), F.col(day)).otherwise(F.col("_next_day"))
    return (
        seq.withColumn("_next", nxt)
        .withColumn("next_created_date", next_day)
        .withColumn("days_to_next", F.datediff("next_created_date", day).cast("long"))
        .select(
            *df.columns,
            "next_created_date",
            "days_to_next",
            F.col(f"_next.{order}").alias(f"next_{order}"),
            *[F.col(f"_next.{c}").alias(f"next_{c}") for c in carry],
        )
    )


def thread_days(
    df: DataFrame,
    keys: Sequence[str] = THREAD_KEYS,
    day: str = "created_day",
    order: str = "interaction_id",
) -> DataFrame:
    """One row per thread and day with what came before that day and what follows.

    ``prior_contacts`` counts the thread's contacts on earlier days and ``prior_day`` is the
    latest of these days; ``merchant_prior_contacts`` and ``merchant_prior_day`` are the same over
    all threads with this value of the first key. They only look backwards, so they are
    safe features for scoring. ``next_day`` is the thread's next day and ``last_on_day`` the
    largest ``order`` of this one. Rows without a day are left out.
    """
    by_merchant = Window.partitionBy(keys[0]).orderBy(F.unix_date(day)).rangeBetween(Window.unboundedPreceding, -1)
    by_thread = Window.partitionBy(*keys).orderBy(day)
    before = by_thread.rowsBetween(Window.unboundedPreceding, -1)
    none = F.lit(0).cast("long")
    return (
        df.where(F.col(day).isNotNull())
        .groupBy(*keys, day)
        .agg(F.count(F.lit(1)).alias("_on_day"), F.max(order).alias("last_on_day"))
        .repartition(keys[0])  # serves the windows of threads and merchants alike
        .withColumn("prior_contacts", F.coalesce(F.sum("_on_day").over(before), none))
        .withColumn("prior_day", F.lag(day).over(by_thread))
        .withColumn("next_day", F.lead(day).over(by_thread))
        .withColumn("merchant_prior_contacts", F.coalesce(F.sum("_on_day").over(by_merchant), none))
        .withColumn("merchant_prior_day", F.max(day).over(by_merchant))
        .drop("_on_day")
    )


def with_thread_days(df: DataFrame, days: DataFrame, keys: Sequence[str] = THREAD_KEYS, day: str = "created_day") -> DataFrame:
    """Add to every contact the other columns of its row of :func:`thread_days`."""
    kc = null_safe_keys(df, keys)
    added = [c for c in days.columns if c not in (*keys, day)]
    return df.withColumns(kc).join(days.select(*[c.alias(n) for n, c in null_safe_keys(days, keys).items()], day, *added), [*kc, day]).select(*df.columns, *added)
