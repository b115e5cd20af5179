"""Recontact reports: how often and how soon "resolved" issues come back.

A resolving contact (an anchor) counts as recontacted within N days when the
same merchant contacts support again about the same product within N calendar
days. Recontacts on any channel or with any provider are charged to the anchor's
channel and provider.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.config import CURVE_THRESHOLDS, DEFAULT_MONTH, RECONTACT_WINDOW_DAYS
from supportlens.functions.ratios import is_true, ratio, wilson_bounds
from supportlens.operators.periods import month_slice
from supportlens.operators.recontact import (
    cumulative_curve,
    dense_rank_by,
    recontact_rates,
    resolving_anchors,
)
from supportlens.operators.threads import THREAD_KEYS, with_next_contact
from supportlens.plans.common import Month, current_contacts, month_anchors, months_spanned, sequenced_contacts
from supportlens.sources.tables import read_table

COUNTRY = "merchant_country"
CHANNEL = "interaction_channel"
COMPANY = "agent_company"
PRODUCT = "classification_product"


def _ranking_rates(anchors: DataFrame, by: Sequence[str], window_days: int) -> DataFrame:
    return recontact_rates(
        anchors,
        by,
        (window_days,),
        anchors_name="resolving_interactions",
        recontacted_name="resolving_with_recontact_{w}d",
        rate_name="recontact_rate_{w}d",
    )


def resolution_window_curve(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    thresholds: Sequence[int] = CURVE_THRESHOLDS,
) -> DataFrame:
    """Cumulative share of recontacted anchors that came back within each threshold.

    A month whose contacts resolve nothing has counts of 0 and null shares.
    """
    contacts = sequenced_contacts(spark, tables_dir, month)
    return cumulative_curve(contacts, ["month"], thresholds).orderBy("month")


def resolution_window_by_channel(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    thresholds: Sequence[int] = CURVE_THRESHOLDS,
) -> DataFrame:
    """The cumulative recontact curve split by the anchor's channel."""
    anchors = month_anchors(spark, tables_dir, month, [CHANNEL])
    return cumulative_curve(anchors, ["month", CHANNEL], thresholds).orderBy("month", CHANNEL)


def channel_performance_by_country(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    lookahead_days: int = 0,
) -> DataFrame:
    """Recontact rate per country and channel, dense-ranked inside each country
    (rank 1 is the lowest rate)."""
    anchors = month_anchors(spark, tables_dir, month, [COUNTRY, CHANNEL], lookahead_days)
    rates = _ranking_rates(anchors, [COUNTRY, CHANNEL], window_days)
    ranked = dense_rank_by(rates, f"recontact_rate_{window_days}d", within=[COUNTRY])
    return ranked.orderBy(COUNTRY, "rank", CHANNEL)


def recontact_with_lookahead(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    lookahead_days: int = 30,
) -> DataFrame:
    """The country and channel ranking with follow-ups after the month end seen,
    so late-month anchors are not taken as resolved for lack of data."""
    return channel_performance_by_country(spark, tables_dir, month, window_days, lookahead_days)


def agent_company_performance(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Recontact rate per support provider, dense-ranked over all providers."""
    anchors = month_anchors(spark, tables_dir, month, [COMPANY])
    rates = _ranking_rates(anchors, [COMPANY], window_days)
    return dense_rank_by(rates, f"recontact_rate_{window_days}d").orderBy("rank", COMPANY)


def home_channel_recontact(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    max_broadcast_rows: int = 1_000_000,
) -> DataFrame:
    """Recontact rate per support provider, split by whether the resolving agent
    was working one of their home channels on the roster.

    ``channel_fit`` is ``home`` when the contact's channel (exact spelling) is a
    home channel of any roster row of its agent, ``off_home`` when the agent is on
    the roster but not for that channel (a null channel included), and
    ``unrostered`` when the agent id is null or absent from the roster. The roster
    is reduced to distinct (agent, home channel) pairs and distinct agents, so a
    repeated roster row never duplicates a contact; each is broadcast after a
    row-count check and joined by a shuffle when larger.
    """
    anchors = month_anchors(spark, tables_dir, month, ["agent_id", COMPANY, CHANNEL])
    roster = read_table(spark, tables_dir, "agents", ["agent_id", "home_channel"]).where(F.col("agent_id").isNotNull())
    homes = (
        roster.where(F.col("home_channel").isNotNull())
        .select("agent_id", F.col("home_channel").alias(CHANNEL), F.lit(True).alias("_home"))
        .distinct()
    )
    rostered = roster.select("agent_id", F.lit(True).alias("_rostered")).distinct()
    if roster.count() <= max_broadcast_rows:
        homes, rostered = F.broadcast(homes), F.broadcast(rostered)
    joined = anchors.join(homes, ["agent_id", CHANNEL], "left").join(rostered, "agent_id", "left")
    fit = (
        F.when(F.col("_rostered").isNull(), F.lit("unrostered"))
        .when(F.col("_home").isNotNull(), F.lit("home"))
        .otherwise(F.lit("off_home"))
    )
    rates = _ranking_rates(joined.withColumn("channel_fit", fit), [COMPANY, "channel_fit"], window_days)
    return rates.orderBy(COMPANY, "channel_fit")


def first_contact_resolution_by_product(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Per product: merchant threads with a contact in the month, and the share
    whose first contact of the month settled the issue: flagged resolving, and
    no further contact of the thread within ``window_days`` days.

    Threads end at the month end, as in the other monthly recontact reports. The
    first contact is the smallest (day, contact id) of the thread, found by a
    minimum aggregate that combines map-side, so a thread holding a large share
    of the month (a collapsed merchant code) is reduced before the shuffle.
    """
    seq = sequenced_contacts(spark, tables_dir, month)
    first = seq.groupBy(*THREAD_KEYS).agg(
        F.min(
            F.struct("created_day", "interaction_id", "is_resolving_interaction", "days_to_next")
        ).alias("_first")
    )
    gap = F.col("_first.days_to_next")
    settled = is_true("_first.is_resolving_interaction") & (gap.isNull() | (gap > F.lit(window_days)))
    out = first.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("threads"),
        F.count_if(settled).alias("settled_first_contact"),
    )
    return out.withColumn("first_contact_resolution_rate", ratio("settled_first_contact", "threads")).orderBy(PRODUCT)


def _best_worst(rates: DataFrame, metric: str, within: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*within) if within else Window.partitionBy()
    marked = rates.withColumns(
        {
            "is_best": F.col(metric) == F.min(metric).over(w),
            "is_worst": F.col(metric) == F.max(metric).over(w),
        }
    )
    return marked.where(F.col("is_best") | F.col("is_worst"))


def channel_best_worst(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Lowest-rate and highest-rate channel in each country, keeping ties."""
    anchors = month_anchors(spark, tables_dir, month, [COUNTRY, CHANNEL])
    metric = f"recontact_rate_{window_days}d"
    rates = _ranking_rates(anchors, [COUNTRY, CHANNEL], window_days)
    out = _best_worst(rates, metric, [COUNTRY])
    return out.select(COUNTRY, CHANNEL, metric, "is_best", "is_worst").orderBy(COUNTRY, CHANNEL)


def provider_best_worst(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Lowest-rate and highest-rate support provider, keeping ties."""
    anchors = month_anchors(spark, tables_dir, month, [COMPANY])
    metric = f"recontact_rate_{window_days}d"
    rates = _ranking_rates(anchors, [COMPANY], window_days)
    return _best_worst(rates, metric, []).select(COMPANY, metric, "is_best", "is_worst").orderBy(COMPANY)


def recontact_rate_confidence(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    z: float = 1.96,
) -> DataFrame:
    """Recontact rate per country and channel with a Wilson score interval."""
    anchors = month_anchors(spark, tables_dir, month, [COUNTRY, CHANNEL])
    rates = recontact_rates(anchors, [COUNTRY, CHANNEL], (window_days,))
    low, high = wilson_bounds(F.col(f"recontacted_{window_days}d"), F.col("anchors"), z)
    return rates.withColumns({"ci_low": low, "ci_high": high}).orderBy(COUNTRY, CHANNEL)


def recontact_by_dimension(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    dimensions: Sequence[str] = (CHANNEL, PRODUCT, COMPANY, COUNTRY),
    windows: Sequence[int] = (7, 10),
) -> DataFrame:
    """Recontact rates by each dimension on its own, as one long table.

    One grouping-sets aggregate computes every dimension in a single pass and a
    single shuffle.
    """
    anchors = month_anchors(spark, tables_dir, month, list(dimensions))
    gap = F.col("days_to_next")
    aggs = [F.grouping(d).alias(f"_g{i}") for i, d in enumerate(dimensions)]
    aggs += [F.count(F.lit(1)).alias("anchors")]
    aggs += [F.count_if(gap <= F.lit(w)).alias(f"recontacted_{w}d") for w in windows]
    grouped = anchors.groupingSets([[d] for d in dimensions], *dimensions).agg(*aggs)
    dim_name = F.coalesce(*[F.when(F.col(f"_g{i}") == 0, F.lit(d)) for i, d in enumerate(dimensions)])
    dim_value = F.coalesce(
        *[F.when(F.col(f"_g{i}") == 0, F.col(d).cast("string")) for i, d in enumerate(dimensions)]
    )
    cols = [dim_name.alias("dimension"), dim_value.alias("value"), "anchors"]
    for w in windows:
        cols += [f"recontacted_{w}d", ratio(f"recontacted_{w}d", "anchors").alias(f"rate_{w}d")]
    return grouped.select(*cols).orderBy("dimension", "value")


def recontact_cube(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Recontact rate for every combination of country, channel and provider,
    with subtotals and the grand total marked by ``*_total`` flags."""
    anchors = month_anchors(spark, tables_dir, month, [COUNTRY, CHANNEL, COMPANY])
    out = anchors.cube(COUNTRY, CHANNEL, COMPANY).agg(
        (F.grouping(COUNTRY) == 1).alias("country_total"),
        (F.grouping(CHANNEL) == 1).alias("channel_total"),
        (F.grouping(COMPANY) == 1).alias("provider_total"),
        F.count(F.lit(1)).alias("anchors"),
        F.count_if(F.col("days_to_next") <= F.lit(window_days)).alias(f"recontacted_{window_days}d"),
    )
    return out.withColumn(f"rate_{window_days}d", ratio(f"recontacted_{window_days}d", "anchors")).orderBy(
        "country_total", "channel_total", "provider_total", COUNTRY, CHANNEL, COMPANY
    )


def monthly_recontact_trend(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Recontact rate per month and channel over all history; threads run on
    across month ends."""
    anchors = month_anchors(spark, tables_dir, None, [CHANNEL])
    return recontact_rates(anchors, ["month", CHANNEL], (window_days,)).orderBy("month", CHANNEL)


def rolling_recontact_rate(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = RECONTACT_WINDOW_DAYS,
    trailing_days: int = 7,
) -> DataFrame:
    """Trailing recontact rate per channel and anchor day over all history.

    Anchors are first reduced to daily counts per channel; the trailing sum then
    runs over days, so the window touches one row per channel and day.
    """
    anchors = month_anchors(spark, tables_dir, None, [CHANNEL])
    daily = anchors.groupBy(CHANNEL, F.col("created_day").alias("day")).agg(
        F.count(F.lit(1)).alias("_a"),
        F.count_if(F.col("days_to_next") <= F.lit(window_days)).alias("_r"),
    )
    trailing = (
        Window.partitionBy(CHANNEL)
        .orderBy(F.unix_date("day"))
        .rangeBetween(-(trailing_days - 1), Window.currentRow)
    )
    out = daily.select(
        CHANNEL,
        "day",
        F.sum("_a").over(trailing).cast("long").alias("anchors"),
        F.sum("_r").over(trailing).cast("long").alias(f"recontacted_{window_days}d"),
    )
    return out.withColumn(f"rate_{window_days}d", ratio(f"recontacted_{window_days}d", "anchors")).orderBy(
        CHANNEL, "day"
    )


def analytical_resolution(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Per contact: analytically resolved when flagged resolving and not followed
    by a same-thread contact within the window."""
    seq = sequenced_contacts(spark, tables_dir, month)
    gap = F.col("days_to_next")
    resolved = is_true("is_resolving_interaction") & (gap.isNull() | (gap > F.lit(window_days)))
    return seq.select(
        "interaction_id",
        "is_resolving_interaction",
        "days_to_next",
        F.coalesce(resolved, F.lit(False)).alias("is_analytically_resolved"),
    )


def analytical_resolution_rate(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Per country and channel: share of contacts analytically resolved, and the
    share of flagged resolutions that hold for the window."""
    seq = sequenced_contacts(spark, tables_dir, month, [COUNTRY, CHANNEL])
    gap = F.col("days_to_next")
    flagged = is_true("is_resolving_interaction")
    resolved = flagged & (gap.isNull() | (gap > F.lit(window_days)))
    out = seq.groupBy(COUNTRY, CHANNEL).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(flagged).alias("flagged_resolving"),
        F.count_if(resolved).alias("analytically_resolved"),
    )
    return out.withColumns(
        {
            "analytical_resolution_rate": ratio("analytically_resolved", "contacts"),
            "flag_hold_rate": ratio("analytically_resolved", "flagged_resolving"),
        }
    ).orderBy(COUNTRY, CHANNEL)


def channel_switching_matrix(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """For anchors recontacted within the window, the channel of the contact that
    brought the issue back, with its share of the anchor channel's recontacts."""
    cols = ["merchant_code", PRODUCT, "is_resolving_interaction", CHANNEL]
    contacts = month_slice(current_contacts(spark, tables_dir, cols), month)
    seq = with_next_contact(contacts, [CHANNEL])
    back = resolving_anchors(seq).where(F.col("days_to_next") <= F.lit(window_days))
    pairs = back.groupBy(F.col(CHANNEL).alias("from_channel"), F.col(f"next_{CHANNEL}").alias("to_channel")).agg(
        F.count(F.lit(1)).alias("recontacts")
    )
    total = F.sum("recontacts").over(Window.partitionBy("from_channel"))
    return pairs.withColumn("share_of_from", ratio(F.col("recontacts"), total)).orderBy("from_channel", "to_channel")


def merchant_journey_paths(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """The most common three-contact channel paths inside issue threads.

    A path is a contact of the month followed by the next two contacts of its
    thread (same merchant and product, ordered by day then id), each coming
    back within ``window_days`` of the one before: the channels a merchant
    moved through while the issue stayed open. Every contact of the month that
    starts such a run counts once, so a longer run contributes each of its
    three-contact windows. Follow-ups up to two windows after the month end are
    read so late-month paths can complete.

    Per path: ``paths`` (runs), ``threads`` (distinct threads showing it), the
    share of all runs of the month, and a dense ``rank`` by ``paths``
    (1 = most common). The second step comes from the thread-ordered next
    contact; the third from joining that contact's own next step on the unique
    contact id, so no thread is ever gathered into one task.
    """
    lookahead = 2 * window_days
    cols = ["merchant_code", PRODUCT, CHANNEL]
    contacts = month_slice(current_contacts(spark, tables_dir, cols, months_spanned(month, lookahead)), month, lookahead)
    steps = with_next_contact(contacts, [CHANNEL]).select(
        "interaction_id", "merchant_code", PRODUCT, "created_day", "month", CHANNEL,
        "days_to_next", "next_interaction_id", f"next_{CHANNEL}",
    )
    onward = steps.select(
        F.col("interaction_id").alias("next_interaction_id"),
        F.col("days_to_next").alias("_gap_2"),
        F.col(f"next_{CHANNEL}").alias("third_channel"),
    ).where(F.col("_gap_2") <= F.lit(window_days))
    starts = month_slice(steps, month).where(F.col("days_to_next") <= F.lit(window_days))
    runs = starts.join(onward, "next_interaction_id", "inner").select(
        "month", "merchant_code", PRODUCT,
        F.col(CHANNEL).alias("first_channel"),
        F.col(f"next_{CHANNEL}").alias("second_channel"),
        "third_channel",
    )
    path = ["first_channel", "second_channel", "third_channel"]
    per_path = runs.groupBy("month", *path).agg(
        F.count(F.lit(1)).alias("paths"),
        F.count_distinct(F.struct("merchant_code", PRODUCT)).alias("threads"),
    )
    total = F.sum("paths").over(Window.partitionBy("month"))
    rank = F.dense_rank().over(Window.partitionBy("month").orderBy(F.desc("paths"))).cast("long")
    return (
        per_path.withColumn("share_of_paths", ratio(F.col("paths"), total))
        .withColumn("rank", rank)
        .orderBy("month", "rank", *path)
    )


def merchant_thread_summary(
    spark: SparkSession,
    tables_dir: str,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """One row per merchant and product thread over all history."""
    seq = sequenced_contacts(spark, tables_dir, None, [CHANNEL])
    flagged = is_true("is_resolving_interaction")
    return seq.groupBy("merchant_code", PRODUCT).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.min("created_day").alias("first_day"),
        F.max("created_day").alias("last_day"),
        F.count_if(flagged).alias("anchors"),
        F.count_if(flagged & (F.col("days_to_next") <= F.lit(window_days))).alias(f"recontacted_{window_days}d"),
        F.count_distinct(CHANNEL).alias("channels_used"),
    )


def priority_products(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Products at or above the median product in both volume and recontact rate.

    Medians interpolate (an even count averages the middle two) and are taken
    over the per-product rows, one row per product.
    """
    seq = sequenced_contacts(spark, tables_dir, month)
    flagged = is_true("is_resolving_interaction")
    metric = f"recontact_rate_{window_days}d"
    per_product = seq.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_if(flagged).alias("anchors"),
        F.count_if(flagged & (F.col("days_to_next") <= F.lit(window_days))).alias("_recontacted"),
    )
    per_product = per_product.withColumn(metric, ratio("_recontacted", "anchors"))
    everyone = Window.partitionBy()
    flagged_priority = (F.col("contacts") >= F.median("contacts").over(everyone)) & (
        F.col(metric) >= F.median(metric).over(everyone)
    )
    return per_product.select(
        PRODUCT, "contacts", "anchors", metric, F.coalesce(flagged_priority, F.lit(False)).alias("is_priority")
    ).orderBy(F.desc("contacts"), PRODUCT)


def agent_kpis(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Per agent for the month: contacts, mean handling time, and the recontact
    rate of the contacts the agent resolved."""
    seq = sequenced_contacts(spark, tables_dir, month, ["agent_id", "interaction_handling_time"])
    flagged = is_true("is_resolving_interaction")
    out = seq.groupBy("agent_id").agg(
        F.count(F.lit(1)).alias("contacts"),
        F.avg("interaction_handling_time").alias("mean_handling_sec"),
        F.count_if(flagged).alias("anchors"),
        F.count_if(flagged & (F.col("days_to_next") <= F.lit(window_days))).alias(f"recontacted_{window_days}d"),
    )
    return out.withColumn(f"rate_{window_days}d", ratio(f"recontacted_{window_days}d", "anchors")).orderBy("agent_id")


def agent_resolution_quality(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
    z: float = 1.96,
) -> DataFrame:
    """Per agent: resolutions flagged in the month, how many held (no contact of
    the same merchant on the same product within the window), the hold rate with
    a Wilson score interval, and a dense rank within the agent's provider by the
    interval's lower bound, so an agent with few resolutions is not ranked on
    luck. Rank 1 is the most reliable resolver."""
    anchors = month_anchors(spark, tables_dir, month, ["agent_id", COMPANY])
    gap = F.col("days_to_next")
    held_col = f"held_{window_days}d"
    per_agent = anchors.groupBy(COMPANY, "agent_id").agg(
        F.count(F.lit(1)).alias("resolutions"),
        F.count_if(gap.isNull() | (gap > F.lit(window_days))).alias(held_col),
    )
    low, high = wilson_bounds(F.col(held_col), F.col("resolutions"), z)
    out = per_agent.withColumns({"hold_rate": ratio(held_col, "resolutions"), "ci_low": low, "ci_high": high})
    rank = F.dense_rank().over(Window.partitionBy(COMPANY).orderBy(F.desc("ci_low"))).cast("long")
    return out.withColumn("rank", rank).orderBy(COMPANY, "rank", "agent_id")


def recommend_resolution_window(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    thresholds: Sequence[int] = CURVE_THRESHOLDS,
    min_daily_gain: float = 0.02,
) -> DataFrame:
    """The cumulative recontact curve in long form with the share gained per day
    up to the next threshold; the first threshold whose daily gain falls below
    ``min_daily_gain`` is recommended (the last threshold when none does)."""
    curve = cumulative_curve(sequenced_contacts(spark, tables_dir, month), ["month"], thresholds)
    long = curve.unpivot(
        ["month"], [f"pct_recontact_within_{t}d" for t in thresholds], "_name", "pct_recontact_within"
    ).withColumn("threshold_days", F.regexp_extract("_name", r"(\d+)", 1).cast("int"))
    by_threshold = Window.partitionBy("month").orderBy("threshold_days")
    gain = (F.lead("pct_recontact_within").over(by_threshold) - F.col("pct_recontact_within")) / (
        F.lead("threshold_days").over(by_threshold) - F.col("threshold_days")
    )
    with_gain = long.withColumn("daily_gain", gain)
    whole_month = Window.partitionBy("month")
    recommended = F.coalesce(
        F.min(F.when(F.col("daily_gain") < F.lit(min_daily_gain), F.col("threshold_days"))).over(whole_month),
        F.lit(max(thresholds)),
    )
    return with_gain.select(
        "month",
        "threshold_days",
        "pct_recontact_within",
        "daily_gain",
        (F.col("threshold_days") == recommended).alias("is_recommended"),
    ).orderBy("month", "threshold_days")


def provider_mix_adjusted_recontact(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Each provider's recontacts against what its own mix of countries, channels and products leads one to expect.

    Indirect standardisation: every anchor is expected to come back as often as those of
    all providers with its country, channel and product do. A ratio below 1 is better
    than expected.
    """
    mix = [COUNTRY, CHANNEL, PRODUCT]
    anchors = month_anchors(spark, tables_dir, month, [COMPANY, *mix])
    cells = anchors.groupBy(COMPANY, *mix).agg(F.count(F.lit(1)).alias("anchors"), F.count_if(F.col("days_to_next") <= window_days).alias("recontacted_7d"))
    alike = Window.partitionBy(*mix)  # a row per provider
    share = F.sum("recontacted_7d").over(alike) / F.sum("anchors").over(alike)
    return (
        cells.withColumn("_expected", F.col("anchors") * share)
        .groupBy(COMPANY)
        .agg(F.sum("anchors").alias("anchors"), F.sum("recontacted_7d").alias("recontacted_7d"), F.sum("_expected").alias("expected_7d"))
        .withColumn("ratio", ratio("recontacted_7d", "expected_7d"))
        .orderBy("ratio", COMPANY)
    )
