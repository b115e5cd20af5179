"""Current version of each contact.

A contact can be delivered several times: exact repeats, and corrected versions
loaded later. The current version is the one with the latest load time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "interaction_id", version: str = "loaded_at") -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version`` value.

    Written as one aggregate of ``max(struct(version, ...))`` rather than a
    ranking window: the aggregate combines map-side, so a key delivered very
    often is reduced before the shuffle and never lands whole in one task.
    Rows tied on ``version`` resolve to the greatest remaining values, so the
    choice is deterministic. Column order is preserved.
    """
    others = [c for c in df.columns if c not in (key, version)]
    packed = F.max(F.struct(F.col(version), *[F.col(c) for c in others])).alias("_latest")
    return (
        df.groupBy(key)
        .agg(packed)
        .select(F.col(key), *[F.col(f"_latest.{c}").alias(c) for c in [version, *others]])
        .select(*df.columns)
    )
