"""Data-quality profiles of contact groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.functions.ratios import is_true, share_null, share_true

PROFILE_DISTINCT = (
    ("distinct_merchants", "merchant_code"),
    ("distinct_products", "classification_product"),
    ("distinct_countries", "merchant_country"),
    ("distinct_channels", "interaction_channel"),
    ("distinct_agent_companies", "agent_company"),
)

PROFILE_NULLS = (
    ("mcc_null_share", "mcc_group"),
    ("resp_time_null_share", "interaction_response_time"),
    ("handle_time_null_share", "interaction_handling_time"),
)

PROFILE_COLUMNS = tuple(c for _, c in PROFILE_DISTINCT) + tuple(c for _, c in PROFILE_NULLS) + (
    "is_resolving_interaction",
)


def distinct_non_null(col: str, by: Sequence[str]) -> Column:
    """Exact count of distinct non-null values of ``col`` in the group.

    For a grouping key the answer is 1 or 0, computed without a distinct
    aggregate so that Spark expands rows only for the other distinct columns.
    """
    if col in by:
        return F.max(F.when(F.col(col).isNotNull(), 1).otherwise(0)).cast("long")
    return F.count_distinct(F.col(col))


def quality_profile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per group: rows, five distinct counts, resolving share and three null shares."""
    aggs = [F.count(F.lit(1)).alias("total_interactions")]
    aggs += [distinct_non_null(c, by).alias(name) for name, c in PROFILE_DISTINCT]
    aggs += [share_true(is_true("is_resolving_interaction")).alias("resolving_share")]
    aggs += [share_null(c).alias(name) for name, c in PROFILE_NULLS]
    return df.groupBy(*by).agg(*aggs)
