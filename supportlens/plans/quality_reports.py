"""Data-quality reports: which months, countries and channels can be trusted.

Contact extracts have collapsed merchant ids, missing times and categories,
drifting resolution flags and off-domain spellings. These reports measure each of
those so an analyst can pick the months fit for detailed analysis.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from supportlens.config import (
    COLLAPSE_MAX_MERCHANTS,
    COLLAPSE_MIN_ROWS,
    DOCUMENTED_CHANNELS,
    DOCUMENTED_COMPANIES,
    DOCUMENTED_COUNTRIES,
    MAX_USABLE_NULL_SHARE,
    RECONTACT_WINDOW_DAYS,
    RESTATEMENT_DAYS,
)
from supportlens.functions.ratios import is_true, ratio, share_null, share_true
from supportlens.operators.quality import PROFILE_COLUMNS, quality_profile
from supportlens.operators.threads import THREAD_KEYS
from supportlens.plans.common import current_contacts
from supportlens.sources.schemas import CONTACT_ATTRIBUTES
from supportlens.sources.tables import read_table

KEYS = ("month", "merchant_country", "interaction_channel")
CHANNEL = "interaction_channel"

DOMAINS = {
    "interaction_channel": DOCUMENTED_CHANNELS,
    "merchant_country": DOCUMENTED_COUNTRIES,
    "agent_company": DOCUMENTED_COMPANIES,
}


def monthly_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality profile per month, country and channel over all history, no group hidden."""
    contacts = current_contacts(spark, tables_dir, PROFILE_COLUMNS)
    return quality_profile(contacts, KEYS).orderBy(*KEYS)


def monthly_data_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The monthly quality report, hiding groups that have no handling time at all."""
    contacts = current_contacts(spark, tables_dir, PROFILE_COLUMNS)
    profile = quality_profile(contacts, KEYS)
    return profile.where(F.col("handle_time_null_share") != F.lit(1.0)).orderBy(*KEYS)


def channel_data_checks(spark: SparkSession, tables_dir: str, channel: str = "chat") -> DataFrame:
    """The monthly quality report for one channel (exact spelling)."""
    contacts = current_contacts(spark, tables_dir, PROFILE_COLUMNS).where(F.col(CHANNEL) == F.lit(channel))
    profile = quality_profile(contacts, KEYS)
    return profile.where(F.col("handle_time_null_share") != F.lit(1.0)).orderBy(*KEYS)


def collapse_flags(contacts: DataFrame, min_rows: int, max_merchants: int) -> DataFrame:
    per_group = contacts.groupBy("month", CHANNEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("merchant_code").alias("distinct_merchants"),
    )
    collapsed = (F.col("rows") >= F.lit(min_rows)) & (F.col("distinct_merchants") <= F.lit(max_merchants))
    return per_group.withColumn("is_collapsed", collapsed)


def merchant_id_collapse(
    spark: SparkSession,
    tables_dir: str,
    min_rows: int = COLLAPSE_MIN_ROWS,
    max_merchants: int = COLLAPSE_MAX_MERCHANTS,
) -> DataFrame:
    """Month and channel groups with many contacts but almost no merchant codes."""
    contacts = current_contacts(spark, tables_dir, ["merchant_code", CHANNEL])
    return collapse_flags(contacts, min_rows, max_merchants).orderBy("month", CHANNEL)


def completeness_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null share per month, channel and field, with the change from the channel's
    previous observed month."""
    fields = ["mcc_group", "interaction_response_time", "interaction_handling_time"]
    contacts = current_contacts(spark, tables_dir, [CHANNEL, *fields])
    shares = contacts.groupBy("month", CHANNEL).agg(*[share_null(f).alias(f) for f in fields])
    long = shares.unpivot(["month", CHANNEL], fields, "field", "null_share")
    prev = Window.partitionBy(CHANNEL, "field").orderBy("month")
    return long.withColumn(
        "change_from_prev", F.col("null_share") - F.lag("null_share").over(prev)
    ).orderBy("month", CHANNEL, "field")


def resolving_flag_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolving share per month and channel, with its change from the channel's
    previous and first observed months."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, "is_resolving_interaction"])
    shares = contacts.groupBy("month", CHANNEL).agg(
        share_true(is_true("is_resolving_interaction")).alias("resolving_share")
    )
    by_month = Window.partitionBy(CHANNEL).orderBy("month")
    first = F.first("resolving_share").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shares.withColumns(
        {
            "change_from_prev": F.col("resolving_share") - F.lag("resolving_share").over(by_month),
            "change_from_first": F.col("resolving_share") - first,
        }
    ).orderBy("month", CHANNEL)


def clean_months(
    spark: SparkSession,
    tables_dir: str,
    max_null_share: float = MAX_USABLE_NULL_SHARE,
    min_rows: int = COLLAPSE_MIN_ROWS,
    max_merchants: int = COLLAPSE_MAX_MERCHANTS,
) -> DataFrame:
    """Which months are fit for detailed analysis: no collapsed merchant ids, low
    null shares, and every documented channel, country and provider present."""
    cols = ["merchant_code", CHANNEL, "merchant_country", "agent_company", "mcc_group",
            "interaction_response_time", "interaction_handling_time"]
    contacts = current_contacts(spark, tables_dir, cols)
    presence = [
        F.max(F.when(F.col(col) == F.lit(v), 1).otherwise(0))
        for col, values in DOMAINS.items()
        for v in values
    ]
    monthly = contacts.groupBy("month").agg(
        F.count(F.lit(1)).alias("rows"),
        share_null("mcc_group").alias("mcc_null_share"),
        share_null("interaction_response_time").alias("resp_time_null_share"),
        share_null("interaction_handling_time").alias("handle_time_null_share"),
        (F.least(*presence) == 1).alias("all_present"),
    )
    collapsed = (
        collapse_flags(contacts, min_rows, max_merchants)
        .groupBy("month")
        .agg(F.count_if("is_collapsed").alias("collapsed_channels"))
    )
    out = monthly.join(collapsed, "month", "left").withColumn(
        "collapsed_channels", F.coalesce("collapsed_channels", F.lit(0)).cast("long")
    )
    usable = (
        (F.col("collapsed_channels") == 0)
        & (F.col("mcc_null_share") <= max_null_share)
        & (F.col("resp_time_null_share") <= max_null_share)
        & (F.col("handle_time_null_share") <= max_null_share)
        & F.col("all_present")
    )
    return out.select(
        "month", "rows", "collapsed_channels", "mcc_null_share", "resp_time_null_share",
        "handle_time_null_share", "all_present", usable.alias("is_usable"),
    ).orderBy("month")


def normalized_text(col) -> F.Column:
    """Value with surrounding white space (Unicode included) removed, lower-cased."""
    return F.lower(F.regexp_replace(col, r"^[\s\p{Z}]+|[\s\p{Z}]+$", ""))


def value_domain_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored spelling of the categorical columns with its row count, its
    normalised form and whether it is a documented value.

    The five columns are stacked with one ``explode`` so the table is scanned
    and shuffled once.
    """
    columns = [CHANNEL, "merchant_country", "agent_company", "classification_product", "mcc_group"]
    contacts = current_contacts(spark, tables_dir, columns)
    stacked = contacts.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        ).alias("_cv")
    ).select("_cv.column_name", "_cv.value")
    counts = stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    documented = F.lit(None).cast("boolean")
    for col, values in DOMAINS.items():
        documented = F.when(
            F.col("column_name") == F.lit(col), F.coalesce(F.col("value").isin(*values), F.lit(False))
        ).otherwise(documented)
    return counts.select(
        "column_name", "value", "rows", normalized_text(F.col("value")).alias("normalized"),
        documented.alias("is_documented"),
    ).orderBy("column_name", "value")


def contract_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count raw rows breaking each documented rule of the contact table."""
    raw = read_table(spark, tables_dir, "interactions")
    off_domain = {
        "channel_out_of_domain": CHANNEL,
        "country_out_of_domain": "merchant_country",
        "company_out_of_domain": "agent_company",
    }
    aggs = [
        F.count_if(F.col("interaction_id").isNull()).alias("null_interaction_id"),
        (F.count("interaction_id") - F.count_distinct("interaction_id")).alias("duplicate_interaction_id"),
    ]
    aggs += [
        F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(*DOMAINS[col])).alias(rule)
        for rule, col in off_domain.items()
    ]
    aggs += [
        F.count_if(F.col("interaction_handling_time") < 0).alias("negative_handling_time"),
        F.count_if(F.col("interaction_response_time") < 0).alias("negative_response_time"),
    ]
    rules = [
        "null_interaction_id", "duplicate_interaction_id", *off_domain,
        "negative_handling_time", "negative_response_time",
    ]
    wide = raw.agg(*aggs)
    return wide.unpivot([], rules, "rule", "violations").withColumn(
        "violations", F.col("violations").cast("long")
    )


def _distinct_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "interactions").distinct()


def _micros_between(start: str, end: str) -> F.Column:
    return F.expr(f"timestampdiff(MICROSECOND, {start}, {end})")


def late_arrival_report(spark: SparkSession, tables_dir: str, late_hours: int = 48) -> DataFrame:
    """Per month and channel: rows that reached the warehouse more than
    ``late_hours`` after creation, and the longest delay in whole days."""
    rows = read_table(spark, tables_dir, "interactions").distinct()
    lag = _micros_between("created_at", "loaded_at")
    out = rows.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"), CHANNEL).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(lag > F.lit(late_hours * 3_600_000_000)).alias("late_rows"),
        F.max(F.floor(lag / F.lit(86_400_000_000))).cast("long").alias("max_lag_days"),
    )
    return out.select(
        "month", CHANNEL, "rows", "late_rows", ratio("late_rows", "rows").alias("late_share"), "max_lag_days"
    ).orderBy("month", CHANNEL)


def duplicate_delivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows received, surplus exact copies, and re-deliveries of
    contacts first loaded on an earlier day or time."""
    raw = read_table(spark, tables_dir, "interactions")
    received = raw.groupBy(F.to_date("loaded_at").alias("load_day")).agg(F.count(F.lit(1)).alias("rows"))
    distinct_rows = raw.distinct()
    first_load = distinct_rows.groupBy("interaction_id").agg(F.min("loaded_at").alias("_first_loaded"))
    versions = distinct_rows.join(first_load, "interaction_id").groupBy(
        F.to_date("loaded_at").alias("load_day")
    ).agg(
        F.count(F.lit(1)).alias("_distinct"),
        F.count_if(F.col("loaded_at") > F.col("_first_loaded")).alias("corrections"),
    )
    return received.join(versions, "load_day").select(
        "load_day", "rows", (F.col("rows") - F.col("_distinct")).alias("extra_copies"), "corrections"
    ).orderBy("load_day")


def interaction_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contacts delivered in more than one differing version, with the fields that
    changed between the first and the latest version (ascending by name)."""
    rows = read_table(spark, tables_dir, "interactions").distinct()
    attrs = sorted(CONTACT_ATTRIBUTES)
    packed = F.struct(F.col("loaded_at"), *[F.col(c) for c in attrs])
    grouped = rows.groupBy("interaction_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min(packed).alias("_first"),
        F.max(packed).alias("_last"),
    ).where(F.col("versions") >= 2)
    changed = F.array_compact(
        F.array(*[F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in attrs])
    )
    return grouped.select(
        "interaction_id",
        "versions",
        F.col("_first.loaded_at").alias("first_loaded_at"),
        F.col("_last.loaded_at").alias("last_loaded_at"),
        changed.alias("changed_fields"),
    )


def handling_time_outliers(spark: SparkSession, tables_dir: str, min_seconds: float = 86_400.0) -> DataFrame:
    """Contacts whose handling time exceeds one day, the tickets that distort cost."""
    contacts = current_contacts(spark, tables_dir, [CHANNEL, "interaction_handling_time"])
    h = F.col("interaction_handling_time")
    return contacts.where(h > F.lit(min_seconds)).select(
        "interaction_id", "month", CHANNEL, h.alias("handling_time"), (h / F.lit(86_400.0)).alias("handling_days")
    )


def agent_roster_check(spark: SparkSession, tables_dir: str, max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Contacts whose agent is not on the roster, works for another provider
    there, or was not active on the contact day (first issue that applies).

    The roster is a dimension table; it is broadcast after checking its row
    count, and joined by a shuffle when it is larger than ``max_broadcast_rows``.
    """
    contacts = current_contacts(spark, tables_dir, ["agent_id", "agent_company"]).where(F.col("agent_id").isNotNull())
    roster = read_table(spark, tables_dir, "agents", ["agent_id", "agent_company", "active_from", "active_to"]).select(
        F.col("agent_id"),
        F.col("agent_company").alias("_roster_company"),
        "active_from",
        "active_to",
        F.lit(True).alias("_on_roster"),
    )
    if roster.count() <= max_broadcast_rows:
        roster = F.broadcast(roster)
    joined = contacts.join(roster, "agent_id", "left")
    day = F.col("created_day")
    issue = (
        F.when(F.col("_on_roster").isNull(), F.lit("unknown_agent"))
        .when(~F.coalesce(F.col("agent_company") == F.col("_roster_company"), F.lit(False)), F.lit("company_mismatch"))
        .when(
            (day < F.col("active_from")) | F.coalesce(day > F.col("active_to"), F.lit(False)),
            F.lit("inactive_agent"),
        )
    )
    return joined.select("interaction_id", "agent_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def versions_known(raw: DataFrame, days_after: Sequence[int]) -> DataFrame:
    """The versions of every contact that were known some of ``days_after`` days after the end of their month.

    Returns the columns of ``raw`` but loaded_at, with created_day, month and known_after, the list
    of those days; a null in it stands for what is known today. A version counts from its load until the
    next one's, so all points in time come from one pass over the versions. Only the last
    version of a day is kept, which bounds what one contact can bring together.
    """
    rows = [c for c in raw.columns if c not in ("interaction_id", "loaded_at")]
    by_day = raw.groupBy("interaction_id", F.to_date("loaded_at").alias("_day")).agg(F.max(F.struct("loaded_at", *rows)).alias("_v"))
    until = F.lead("_day").over(Window.partitionBy("interaction_id").orderBy("_day"))
    created = F.to_date("_v.created_at")
    versions = by_day.withColumn("_until", until).select(
        "interaction_id", *[F.col(f"_v.{c}").alias(c) for c in rows], "_day", "_until", created.alias("created_day"), F.trunc(created, "month").alias("month"),
    )

    def holds(days: Column) -> Column:
        cut = F.date_add(F.add_months("month", 1), days.cast("int"))
        then = (F.col("_day") < cut) & (F.col("_until").isNull() | (F.col("_until") >= cut))
        return F.when(days.isNull(), F.col("_until").isNull()).otherwise(then)

    points = F.array(*[F.lit(d).cast("long") for d in (*days_after, None)])
    return versions.withColumn("known_after", F.filter(points, holds)).where(F.size("known_after") > 0).drop("_day", "_until")


def figures_known(known: DataFrame, window_days: int) -> DataFrame:
    """Volume and recontacts per month and days_after of the :func:`versions_known`.

    All but the last contact of a thread's day are followed on that day, so counts and the last
    contact of each day are enough. Versions known at the same points are counted together and told
    apart by point only then, so what is shuffled does not grow with the number of points.
    """
    thread, resolving = ["month", *THREAD_KEYS], is_true("is_resolving_interaction")
    counted = known.where("created_day is not null").groupBy(*thread, "created_day", "known_after").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(resolving).alias("n_resolving"),
        F.max("interaction_id").alias("last"), F.max_by(resolving, "interaction_id").alias("last_resolving"),
    )
    # A month of a thread has few rows by now, however many contacts it had.
    told = counted.repartition(*thread).withColumn("days_after", F.explode("known_after"))
    days = told.groupBy(*thread, "days_after", "created_day").agg(
        F.sum("n").alias("n"), F.sum("n_resolving").alias("n_resolving"), F.max_by("last_resolving", "last").alias("last_resolving")
    )
    next_day = F.lead("created_day").over(Window.partitionBy(*thread, "days_after").orderBy("created_day"))
    days = days.withColumn("late", is_true("last_resolving") & ~F.coalesce(F.datediff(next_day, "created_day") <= window_days, F.lit(False)))
    return days.groupBy("month", "days_after").agg(
        F.sum("n").alias("contacts"), F.sum("n_resolving").alias("resolving_contacts"), (F.sum("n_resolving") - F.count_if("late")).alias("recontacted_7d")
    )


def monthly_restatement(
    spark: SparkSession,
    tables_dir: str,
    days_after: Sequence[int] = RESTATEMENT_DAYS,
    window_days: int = RECONTACT_WINDOW_DAYS,
) -> DataFrame:
    """Each month's volume and recontact rate as known some days after its end, beside today's.

    Late and corrected rows keep changing a month; it is safe to report once these
    figures have settled.
    """
    raw = read_table(
        spark, tables_dir, "interactions", ["interaction_id", "loaded_at", *THREAD_KEYS, "created_at", "is_resolving_interaction"]
    )
    figures = figures_known(versions_known(raw, days_after), window_days)
    names = ["contacts", "resolving_contacts", "recontacted_7d"]
    by_point = F.when(F.col("days_after").isNotNull(), F.struct("days_after", F.struct(*names)))
    months = figures.groupBy("month").agg(
        F.max(F.when(F.col("days_after").isNull(), F.struct(*names))).alias("final"), F.map_from_entries(F.collect_list(by_point)).alias("known")
    )
    points = months.where("final is not null").select(
        "month", "final", "known", F.explode(F.array(*[F.lit(d).cast("long") for d in days_after])).alias("days_after")
    )
    then = points.withColumn("then", F.try_element_at("known", "days_after"))
    return then.select(
        "month", "days_after", *[F.coalesce(f"then.{c}", F.lit(0).cast("long")).alias(c) for c in names],
        ratio("then.recontacted_7d", "then.resolving_contacts").alias("recontact_rate_7d"),
        F.col("final.contacts").alias("final_contacts"), ratio("final.recontacted_7d", "final.resolving_contacts").alias("final_rate_7d"),
    ).orderBy("month", "days_after")
