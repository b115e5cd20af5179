"""Anchors (resolving contacts) and their recontact rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.functions.ratios import is_true, ratio


def resolving_anchors(sequenced: DataFrame, flag: str = "is_resolving_interaction") -> DataFrame:
    """Contacts flagged as resolving (a null flag is not resolving)."""
    return sequenced.where(is_true(flag))


def recontacted_within(days: int, gap: str = "days_to_next") -> Column:
    """Count of rows whose gap is at most ``days`` (a null gap never counts)."""
    return F.count_if(F.col(gap) <= F.lit(days))


def recontact_rates(
    anchors: DataFrame,
    by: Sequence[str],
    windows: Sequence[int] = (7,),
    anchors_name: str = "anchors",
    recontacted_name: str = "recontacted_{w}d",
    rate_name: str = "rate_{w}d",
) -> DataFrame:
    """Per group: anchors, anchors recontacted within each window, and the rates."""
    aggs = [F.count(F.lit(1)).alias(anchors_name)]
    aggs += [recontacted_within(w).alias(recontacted_name.format(w=w)) for w in windows]
    out = anchors.groupBy(*by).agg(*aggs)
    cols = [*by, anchors_name]
    for w in windows:
        rec = recontacted_name.format(w=w)
        out = out.withColumn(rate_name.format(w=w), ratio(rec, anchors_name))
        cols += [rec, rate_name.format(w=w)]
    return out.select(*cols)


def dense_rank_by(df: DataFrame, metric: str, within: Sequence[str] = (), name: str = "rank", descending: bool = False) -> DataFrame:
    """Add a dense rank of ``metric`` (ties share a rank, no gaps).

    Meant for aggregated rows; with no ``within`` keys the ranking window runs in
    a single partition.
    """
    order = F.col(metric).desc() if descending else F.col(metric).asc()
    w = Window.partitionBy(*within).orderBy(order) if within else Window.orderBy(order)
    return df.withColumn(name, F.dense_rank().over(w).cast("long"))


def cumulative_curve(sequenced: DataFrame, by: Sequence[str], thresholds: Sequence[int], flag: str = "is_resolving_interaction") -> DataFrame:
    """Per group: anchors, anchors with any follow-up, and the cumulative shares.

    Contacts that are no anchors only make sure that their group gets a row.

    Each ``pct_recontact_within_<N>d`` divides anchors with a gap of at most N days
    by the anchors that have a gap at all, so the curve ends at 1.
    """
    gap = F.when(is_true(flag), F.col("days_to_next"))
    aggs = [
        F.count_if(is_true(flag)).alias("total_resolving_interactions"),
        F.count(gap).alias("resolving_with_recontact"),
    ]
    aggs += [F.count_if(gap <= F.lit(t)).alias(f"_within_{t}") for t in thresholds]
    out = sequenced.groupBy(*by).agg(*aggs)
    shares = [
        ratio(f"_within_{t}", "resolving_with_recontact").alias(f"pct_recontact_within_{t}d")
        for t in thresholds
    ]
    return out.select(*by, "total_resolving_interactions", "resolving_with_recontact", *shares)
