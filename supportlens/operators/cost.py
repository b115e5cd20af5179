"""Handling-time caps and budget allocation.

Handling times have a heavy upper tail (tickets open for days). Each value is
capped at its channel's exact 95th percentile (the value at rank ceil(0.95 n)),
converted to agent hours, divided by the channel's concurrency, and the monthly
budget is split in proportion to those hours.

Caps are applied to value counts rather than to individual contacts: contacts
are first counted per (group, value), which Spark combines map-side; the caps
(one row per group, from the two-pass exact quantile) are joined to those
counts, and totals of capped time are ``sum(least(value, cap) * count)``. No
join back to the contact rows is needed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.config import CAP_QUANTILE, CHANNEL_CONCURRENCY, MONTHLY_BUDGET_EUR
from supportlens.functions.ratios import ratio
from supportlens.operators.quantiles import exact_quantiles

HANDLING = "interaction_handling_time"
CHANNEL = "interaction_channel"


def concurrency_of(channel: Column, concurrency: Mapping[str, float] = CHANNEL_CONCURRENCY) -> Column:
    """Contacts handled at once for the channel (exact spelling; others 1)."""
    out = F.lit(1.0)
    for name, n in concurrency.items():
        out = F.when(channel == F.lit(name), F.lit(float(n))).otherwise(out)
    return out


def measured_contacts(df: DataFrame, value: str = HANDLING, channel: str = CHANNEL) -> DataFrame:
    """Contacts with a handling time and a channel; zero and negative times stay."""
    return df.where(F.col(value).isNotNull() & F.col(channel).isNotNull())


def value_counts(df: DataFrame, by: Sequence[str], value: str = HANDLING) -> DataFrame:
    """Non-null values counted per group and value (column ``_n``)."""
    return df.where(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("_n"))


def exact_caps(
    measured: DataFrame,
    cap_by: Sequence[str],
    value: str = HANDLING,
    quantile: float = CAP_QUANTILE,
    name: str = "_cap",
) -> DataFrame:
    """Exact quantile cap per group (one row per group)."""
    q = exact_quantiles(measured.where(F.col(value).isNotNull()), cap_by, value, {name: quantile}, extras=False)
    return q.select(*cap_by, name)


def approx_caps(
    measured: DataFrame,
    cap_by: Sequence[str],
    value: str = HANDLING,
    quantile: float = CAP_QUANTILE,
    accuracy: int = 10_000,
    name: str = "_cap",
) -> DataFrame:
    """Approximate quantile cap per group from Spark's mergeable sketch.

    Sketches merge map-side, so memory stays bounded however large a group is;
    the rank error is within about n / ``accuracy``.
    """
    return measured.where(F.col(value).isNotNull()).groupBy(*cap_by).agg(
        F.percentile_approx(F.col(value), quantile, accuracy).alias(name)
    )


def with_caps(counts: DataFrame, caps: DataFrame, cap_by: Sequence[str], name: str = "_cap") -> DataFrame:
    """Attach per-group caps to value counts (both sides are aggregates)."""
    cond = [counts[k].eqNullSafe(caps[k]) for k in cap_by]
    return counts.join(caps, cond, "inner").select(counts["*"], caps[name])


def allocate(
    hours: DataFrame,
    period: str = "month",
    hours_col: str = "eff_agent_hours",
    contacts_col: str = "interactions",
    budget: float = MONTHLY_BUDGET_EUR,
) -> DataFrame:
    """Split each period's budget over rows by their share of effective hours.

    A period whose hours total zero gets null shares and costs.
    """
    total = F.sum(hours_col).over(Window.partitionBy(period))
    share = ratio(F.col(hours_col), total)
    return hours.withColumn("share_of_eff_hours", share).withColumns(
        {
            "allocated_cost": F.col("share_of_eff_hours") * F.lit(float(budget)),
        }
    ).withColumn("cost_per_interaction", ratio("allocated_cost", contacts_col))


def capped_channel_totals(
    measured: DataFrame,
    period: str = "month",
    quantile: float = CAP_QUANTILE,
    exact: bool = True,
) -> DataFrame:
    """Per period and channel: measured contacts (``interactions``) and their
    handling seconds capped at the channel's quantile (``total_handling_sec``)."""
    counts = value_counts(measured, [period, CHANNEL])
    caps_of = exact_caps if exact else approx_caps
    capped = with_caps(counts, caps_of(measured, [period, CHANNEL], HANDLING, quantile), [period, CHANNEL])
    return capped.groupBy(period, CHANNEL).agg(
        F.sum("_n").alias("interactions"),
        F.sum(F.least(F.col(HANDLING), F.col("_cap")) * F.col("_n")).alias("total_handling_sec"),
    )


def channel_allocation(
    measured: DataFrame,
    period: str = "month",
    quantile: float = CAP_QUANTILE,
    budget: float = MONTHLY_BUDGET_EUR,
    concurrency: Mapping[str, float] = CHANNEL_CONCURRENCY,
    exact: bool = True,
) -> DataFrame:
    """Budget allocation per period and channel from capped handling times."""
    per_channel = capped_channel_totals(measured, period, quantile, exact)
    hours = per_channel.withColumns(
        {
            "avg_handling_sec": ratio("total_handling_sec", "interactions"),
            "eff_agent_hours": F.col("total_handling_sec") / F.lit(3600.0) / concurrency_of(F.col(CHANNEL), concurrency),
        }
    )
    out = allocate(hours, period, budget=budget)
    return out.select(
        period, CHANNEL, "interactions", "total_handling_sec", "avg_handling_sec", "eff_agent_hours",
        "share_of_eff_hours", "allocated_cost", "cost_per_interaction",
    )


def provider_allocation(
    measured: DataFrame,
    period: str = "month",
    provider: str = "agent_company",
    quantile: float = CAP_QUANTILE,
    budget: float = MONTHLY_BUDGET_EUR,
    concurrency: Mapping[str, float] = CHANNEL_CONCURRENCY,
) -> DataFrame:
    """Budget allocation per period and provider: each contact is capped at its
    channel's cap and weighted by its channel's concurrency, then regrouped."""
    counts = value_counts(measured, [period, CHANNEL, provider])
    capped = with_caps(counts, exact_caps(measured, [period, CHANNEL], HANDLING, quantile), [period, CHANNEL])
    hours_each = F.least(F.col(HANDLING), F.col("_cap")) / F.lit(3600.0) / concurrency_of(F.col(CHANNEL), concurrency)
    per_provider = capped.groupBy(period, provider).agg(
        F.sum("_n").alias("interactions"),
        F.sum(hours_each * F.col("_n")).alias("eff_agent_hours"),
    )
    out = allocate(per_provider, period, budget=budget)
    return out.select(
        period, provider, "interactions", "eff_agent_hours", "share_of_eff_hours", "allocated_cost",
        "cost_per_interaction",
    )
