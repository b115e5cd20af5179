"""Demand and merchant reports: who contacts support, how often, when and where."""

from __future__ import annotations

import datetime
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.config import CHANNEL_CONCURRENCY, DEFAULT_MONTH, REPEAT_TIERS, RESPONSE_TARGET_SECONDS
from supportlens.functions.ratios import is_true, ratio
from supportlens.operators.periods import month_start, next_month
from supportlens.operators.sequences import sessions, value_runs
from supportlens.plans.common import Month, current_contacts, month_contacts

CHANNEL = "interaction_channel"
COUNTRY = "merchant_country"
COMPANY = "agent_company"
PRODUCT = "classification_product"
MERCHANT = "merchant_code"


def product_repeat_contacts(
    spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH, min_contacts: int = 2
) -> DataFrame:
    """Per product and business category: merchants, merchants with repeat
    contacts, and their ratio. Flags and day gaps play no part."""
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT, PRODUCT, "mcc_group"])
    per_merchant = contacts.groupBy(MERCHANT, PRODUCT, "mcc_group").agg(F.count(F.lit(1)).alias("_n"))
    out = per_merchant.groupBy(PRODUCT, "mcc_group").agg(
        F.count(F.lit(1)).alias("merchants_on_product"),
        F.count_if(F.col("_n") >= min_contacts).alias("merchants_with_2plus_contacts"),
    )
    return out.withColumn(
        "recontact_rate", ratio("merchants_with_2plus_contacts", "merchants_on_product")
    ).orderBy(F.desc("merchants_with_2plus_contacts"), PRODUCT, "mcc_group")


def product_repeat_share(
    spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH, min_contacts: int = 2
) -> DataFrame:
    """Share of a product's merchants that contacted support about it repeatedly."""
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT, PRODUCT])
    per_merchant = contacts.groupBy(MERCHANT, PRODUCT).agg(F.count(F.lit(1)).alias("_n"))
    out = per_merchant.groupBy(PRODUCT).agg(
        F.count(F.lit(1)).alias("merchants_on_product"),
        F.count_if(F.col("_n") >= min_contacts).alias("merchants_with_2plus_contacts"),
    )
    return out.withColumn(
        "repeat_share", ratio("merchants_with_2plus_contacts", "merchants_on_product")
    ).orderBy(F.desc("repeat_share"), PRODUCT)


def merchant_contact_distribution(
    spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH, tiers: Sequence[int] = REPEAT_TIERS
) -> DataFrame:
    """Merchants with at least 2, 5 and 10 contacts in the month, and their shares."""
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT])
    per_merchant = contacts.groupBy("month", MERCHANT).agg(F.count(F.lit(1)).alias("_n"))
    out = per_merchant.groupBy("month").agg(
        F.count(F.lit(1)).alias("merchants"),
        *[F.count_if(F.col("_n") >= t).alias(f"merchants_{t}plus") for t in tiers],
    )
    return out.select(
        "month", "merchants", *[f"merchants_{t}plus" for t in tiers],
        *[ratio(f"merchants_{t}plus", "merchants").alias(f"share_{t}plus") for t in tiers],
    ).orderBy("month")


def repeat_tiers_by_country(
    spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH, tiers: Sequence[int] = REPEAT_TIERS
) -> DataFrame:
    """Per country: merchants with at least 2, 5 and 10 contacts in the month."""
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT, COUNTRY])
    per_merchant = contacts.groupBy(COUNTRY, MERCHANT).agg(F.count(F.lit(1)).alias("_n"))
    return per_merchant.groupBy(COUNTRY).agg(
        F.count(F.lit(1)).alias("merchants"),
        *[F.count_if(F.col("_n") >= t).alias(f"merchants_{t}plus") for t in tiers],
    ).orderBy(COUNTRY)


def demand_volumes(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    dimensions: Sequence[str] = (CHANNEL, COUNTRY, COMPANY, PRODUCT),
) -> DataFrame:
    """Contacts, merchants and contacts per merchant by each dimension, as one
    long table computed with a single grouping-sets aggregate."""
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT, *dimensions])
    aggs = [F.grouping(d).alias(f"_g{i}") for i, d in enumerate(dimensions)]
    aggs += [F.count(F.lit(1)).alias("contacts"), F.count_distinct(MERCHANT).alias("merchants")]
    grouped = contacts.groupingSets([[d] for d in dimensions], *dimensions).agg(*aggs)
    dim_name = F.coalesce(*[F.when(F.col(f"_g{i}") == 0, F.lit(d)) for i, d in enumerate(dimensions)])
    dim_value = F.coalesce(*[F.when(F.col(f"_g{i}") == 0, F.col(d).cast("string")) for i, d in enumerate(dimensions)])
    return grouped.select(
        dim_name.alias("dimension"),
        dim_value.alias("value"),
        "contacts",
        "merchants",
        ratio("contacts", "merchants").alias("contacts_per_merchant"),
    ).orderBy("dimension", "value")


def provider_channel_mix(spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH) -> DataFrame:
    """How each provider's contacts split over channels, with mean handling time."""
    contacts = month_contacts(spark, tables_dir, month, [COMPANY, CHANNEL, "interaction_handling_time"])
    out = contacts.groupBy(COMPANY, CHANNEL).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.avg("interaction_handling_time").alias("mean_handling_sec"),
    )
    share = ratio(F.col("contacts"), F.sum("contacts").over(Window.partitionBy(COMPANY)))
    return out.select(COMPANY, CHANNEL, "contacts", share.alias("share_of_provider"), "mean_handling_sec").orderBy(
        COMPANY, CHANNEL
    )


def weekday_hour_load(spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH) -> DataFrame:
    """Contacts by channel, weekday (1 = Monday) and hour of creation."""
    contacts = month_contacts(spark, tables_dir, month, [CHANNEL])
    out = contacts.groupBy(
        CHANNEL,
        (F.weekday("created_at") + 1).alias("weekday"),
        F.hour("created_at").alias("hour"),
    ).agg(F.count(F.lit(1)).alias("contacts"))
    share = ratio(F.col("contacts"), F.sum("contacts").over(Window.partitionBy(CHANNEL)))
    return out.withColumn("share_of_channel", share).orderBy(CHANNEL, "weekday", "hour")


def daily_channel_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily contacts, merchants, resolving contacts and mean handling time per channel."""
    cols = [CHANNEL, MERCHANT, "is_resolving_interaction", "interaction_handling_time"]
    contacts = current_contacts(spark, tables_dir, cols)
    return contacts.groupBy(F.col("created_day").alias("day"), CHANNEL).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.count_distinct(MERCHANT).alias("merchants"),
        F.count_if(is_true("is_resolving_interaction")).alias("resolving"),
        F.avg("interaction_handling_time").alias("mean_handling_sec"),
    ).orderBy("day", CHANNEL)


def top_repeat_merchants(
    spark: SparkSession, tables_dir: str, month: Month = DEFAULT_MONTH, top: int = 100
) -> DataFrame:
    """The merchants with the most contacts in the month, ties at the cut kept.

    Rank is 1 + the number of merchants with more contacts. It is computed from
    the histogram of contact counts (one row per distinct count), never by
    sorting all merchants in one partition; at most ``top`` distinct counts can
    rank within the cut, so the cut table is small by construction.
    """
    contacts = month_contacts(spark, tables_dir, month, [MERCHANT, PRODUCT]).where(F.col(MERCHANT).isNotNull())
    per_merchant = contacts.groupBy(MERCHANT).agg(
        F.count(F.lit(1)).alias("contacts"), F.count_distinct(PRODUCT).alias("products")
    )
    histogram = per_merchant.groupBy("contacts").agg(F.count(F.lit(1)).alias("_merchants"))
    above = Window.orderBy(F.desc("contacts")).rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        histogram.withColumn("rank", (F.coalesce(F.sum("_merchants").over(above), F.lit(0)) + 1).cast("long"))
        .where(F.col("rank") <= top)
        .select("contacts", "rank")
    )
    return per_merchant.join(F.broadcast(cut), "contacts").select(MERCHANT, "contacts", "products", "rank").orderBy(
        "rank", MERCHANT
    )


def _most_frequent(contacts: DataFrame, key: str, col: str, name: str) -> DataFrame:
    counts = contacts.where(F.col(col).isNotNull()).groupBy(key, col).agg(F.count(F.lit(1)).alias("_n"))
    return counts.groupBy(key).agg(
        F.min(F.struct(-F.col("_n"), F.col(col))).getField(col).alias(name),
        F.count(F.lit(1)).alias(f"{name}_seen"),
    )


def merchant_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per merchant over all history: volume, active span, and its most
    common country and business category (ties go to the smallest value)."""
    contacts = current_contacts(spark, tables_dir, [MERCHANT, COUNTRY, "mcc_group"]).where(
        F.col(MERCHANT).isNotNull()
    )
    base = contacts.groupBy(MERCHANT).agg(
        F.count(F.lit(1)).alias("contacts"),
        F.min("created_day").alias("first_day"),
        F.max("created_day").alias("last_day"),
    )
    country = _most_frequent(contacts, MERCHANT, COUNTRY, "main_country")
    mcc = _most_frequent(contacts, MERCHANT, "mcc_group", "main_mcc")
    out = base.join(country, MERCHANT, "left").join(mcc, MERCHANT, "left")
    return out.select(
        MERCHANT, "contacts", "first_day", "last_day", "main_country", "main_mcc",
        F.coalesce("main_country_seen", F.lit(0)).cast("long").alias("countries_seen"),
        F.coalesce("main_mcc_seen", F.lit(0)).cast("long").alias("mcc_seen"),
    )


def merchant_mcc_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of each merchant's business category, derived from the
    order of its contacts."""
    contacts = current_contacts(spark, tables_dir, [MERCHANT, "mcc_group"]).where(
        F.col(MERCHANT).isNotNull() & F.col("mcc_group").isNotNull()
    )
    runs = value_runs(contacts, MERCHANT, "created_at", "interaction_id", "mcc_group")
    return runs.select(
        MERCHANT, "mcc_group", "valid_from", "valid_to", F.col("events").alias("contacts")
    )


def merchant_contact_sessions(spark: SparkSession, tables_dir: str, max_gap_hours: float = 72.0) -> DataFrame:
    """Each merchant's contacts grouped into sessions split by long silences."""
    contacts = current_contacts(spark, tables_dir, [MERCHANT, PRODUCT]).where(F.col(MERCHANT).isNotNull())
    out = sessions(contacts, MERCHANT, "created_at", max_gap_hours, extra_distinct=PRODUCT)
    return out.select(
        MERCHANT, "session_start", "session_end", F.col("events").alias("contacts"),
        F.col("distinct_values").alias("products"),
    )


def approx_distinct_merchants(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct merchant codes per month and channel (HyperLogLog++),
    with the exact row count."""
    contacts = current_contacts(spark, tables_dir, [MERCHANT, CHANNEL])
    return contacts.groupBy("month", CHANNEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct(MERCHANT, rsd).cast("double").alias("distinct_merchants_estimate"),
    ).orderBy("month", CHANNEL)


def heavy_hitter_merchants(spark: SparkSession, tables_dir: str, min_share: float = 0.01) -> DataFrame:
    """Merchant codes holding more than ``min_share`` of a month's contacts.

    Counts per (month, merchant) combine map-side, so even a code holding a large
    share of all rows is reduced before the shuffle; the counts reported are exact.
    """
    contacts = current_contacts(spark, tables_dir, [MERCHANT])
    month_rows = contacts.groupBy("month").agg(F.count(F.lit(1)).alias("month_rows"))
    per_code = (
        contacts.where(F.col(MERCHANT).isNotNull())
        .groupBy("month", MERCHANT)
        .agg(F.count(F.lit(1)).alias("contacts_estimate"))
    )
    return (
        per_code.join(month_rows, "month")
        .where(F.col("contacts_estimate") > F.lit(min_share) * F.col("month_rows"))
        .select("month", MERCHANT, "contacts_estimate", "month_rows")
        .orderBy("month", F.desc("contacts_estimate"))
    )


def contact_volume_forecast(
    spark: SparkSession,
    tables_dir: str,
    forecast_month: datetime.date | str | None = None,
    history_months: int | None = None,
) -> DataFrame:
    """Next month's contacts per channel and country from the monthly history.

    Each series is fitted with a least-squares line over all its earlier months, or over
    those within ``history_months`` before the forecast month (Spark's ``regr_slope`` and
    ``regr_intercept`` aggregates) and extrapolated one month ahead, floored at
    zero. The forecast month defaults to the month after the default analysis
    month; only earlier months are used.
    """
    target = month_start(forecast_month) if forecast_month else next_month(DEFAULT_MONTH)
    contacts = current_contacts(spark, tables_dir, [CHANNEL, COUNTRY])
    monthly = (
        contacts.where(F.col("month") < F.lit(target.isoformat()).cast("date"))
        .groupBy(CHANNEL, COUNTRY, "month")
        .agg(F.count(F.lit(1)).alias("contacts"))
        .withColumn("_x", F.months_between("month", F.lit(target.isoformat()).cast("date")).cast("double"))
    )
    if history_months is not None:
        monthly = monthly.where(F.col("_x") >= F.lit(-float(history_months)))
    y = F.col("contacts").cast("double")
    fit = monthly.groupBy(CHANNEL, COUNTRY).agg(
        F.count(F.lit(1)).alias("history_months"),
        F.max_by("contacts", "month").alias("last_month_contacts"),
        F.avg(F.when(F.col("_x") >= -3.0, y)).alias("trailing_3m_mean"),
        F.regr_slope(y, F.col("_x")).alias("_slope"),
        F.regr_intercept(y, F.col("_x")).alias("_intercept"),
    )
    trend = F.coalesce(F.col("_intercept"), F.col("last_month_contacts").cast("double"))
    return fit.select(
        CHANNEL,
        COUNTRY,
        F.lit(target.isoformat()).cast("date").alias("forecast_month"),
        "history_months",
        "last_month_contacts",
        "trailing_3m_mean",
        F.coalesce("_slope", F.lit(0.0)).alias("monthly_trend"),
        F.greatest(trend, F.lit(0.0)).alias("forecast_contacts"),
    ).orderBy(CHANNEL, COUNTRY)


def agents_needed(load: Column, handling_sec: Column, answer_sec: float, answered: float) -> Column:
    """The least number of agents above ``load`` who answer the share ``answered`` within ``answer_sec``.

    Erlang C: calls arrive at random and wait for a free agent. The chance that all are busy is
    carried from one number of agents to the next. So many are tried that even if every
    call had to wait, enough of them would be answered in time.
    """
    wait = answer_sec / handling_sec
    most = F.floor(load - math.log(1 - answered) / wait).cast("int") + 2
    start = F.struct(F.lit(1.0).alias("busy"), F.lit(None).cast("long").alias("agents"))

    def one_more(state: Column, n: Column) -> Column:
        blocked = load * state["busy"] / (n + load * state["busy"])
        waits = n * blocked / (n - load * (1 - blocked))
        enough = (n > load) & (waits * F.exp((load - n) * wait) <= 1 - answered)
        return F.struct(blocked.alias("busy"), F.coalesce(state["agents"], F.when(enough, n.cast("long"))).alias("agents"))

    return F.aggregate(F.sequence(F.lit(1), most), start, one_more)["agents"]


def staffing_requirement(
    spark: SparkSession,
    tables_dir: str,
    month: Month = DEFAULT_MONTH,
    answer_sec: float = RESPONSE_TARGET_SECONDS,
    answered: float = 0.8,
) -> DataFrame:
    """Agents that calls and chats need in each hour of the week to be answered in time.

    ``load`` is the work that arrives in an hour, in agents; ``lines`` are the conversations
    that must be possible at once, of which an agent handles several in chats.
    """
    start = month_start(month)
    days = [start + datetime.timedelta(days=i) for i in range((next_month(start) - start).days)]
    often = F.lit(None).cast("int")
    for weekday in range(1, 8):
        often = F.when(F.col("weekday") == weekday, sum(d.isoweekday() == weekday for d in days)).otherwise(often)
    channel = F.trim(F.lower("interaction_channel"))
    contacts = month_contacts(spark, tables_dir, month, ["interaction_channel", "interaction_handling_time"]).withColumn("interaction_channel", channel)
    live = contacts.where(F.col("interaction_channel").isin("call", "chat"))
    means = live.groupBy("interaction_channel").agg(F.avg("interaction_handling_time").alias("avg_handling_sec"))
    hours = live.groupBy("interaction_channel", (F.weekday("created_at") + 1).alias("weekday"), F.hour("created_at").alias("hour")).agg(F.count(F.lit(1)).alias("_n"))
    mean = F.when(F.col("avg_handling_sec") > 0, F.col("avg_handling_sec"))
    at_once = F.when(F.col("interaction_channel") == "chat", CHANNEL_CONCURRENCY["chat"]).otherwise(1.0)
    return (
        hours.join(means, "interaction_channel")
        .withColumn("contacts_per_hour", F.col("_n") / often)
        .withColumn("load", F.col("contacts_per_hour") * mean / 3600)
        .withColumn("lines", F.when(F.col("load").isNotNull(), agents_needed(F.col("load"), mean, answer_sec, answered)))
        .select("interaction_channel", "weekday", "hour", "contacts_per_hour", "avg_handling_sec", "load", "lines", F.ceil(F.col("lines") / at_once).alias("agents"))
        .orderBy("interaction_channel", "weekday", "hour")
    )
