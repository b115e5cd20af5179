"""Running totals along ordered groups of any size.

A window over a whole group would order it in one task. Here the table is cut into
ranges of (group, order), so a group that fills several ranges is ordered by several
tasks; each range then starts from the total of the group's earlier ranges.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.workspace import checkpoint_root


def in_ranges(rows: DataFrame, group: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with the columns _range and _tie added, written once.

    Ranges follow each other in the order of (group, order). Equal rows are told apart by
    a random number, so they can be cut as well. Nulls come first.
    """
    checkpoint_root(rows.sparkSession)
    tied = rows.withColumn("_tie", F.rand(seed=11))
    return tied.repartitionByRange(group, *order, "_tie").withColumn("_range", F.spark_partition_id()).checkpoint()


def with_running(
    ranged: DataFrame,
    group: str,
    order: Sequence[str],
    values: dict[str, Column],
    total: Callable[[str], Column] = F.sum,
    joined: Callable[[Column, Column], Column] = lambda before, inside: before + inside,
) -> DataFrame:
    """Add the running total of each of the ``values``, its own row included.

    ``ranged`` comes from :func:`in_ranges` with the same group and order. ``total`` is an
    aggregate and ``joined`` puts two totals together; sums are the default.
    """
    names = list(values)
    rows = ranged.withColumns({f"_v_{n}": v for n, v in values.items()})
    so_far = Window.partitionBy("_range", group).orderBy(*order, "_tie").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = rows.withColumns({n: total(f"_v_{n}").over(so_far) for n in names})
    # Only a group that a range begins with can have come from earlier ranges: at most one for each range.
    first = rows.groupBy("_range").agg(F.min(group).alias(group)).select(group).distinct()
    parts = rows.join(F.broadcast(first), group).groupBy(group, "_range").agg(*[total(f"_v_{n}").alias(f"_b_{n}") for n in names])
    earlier = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = parts.select(group, "_range", *[total(f"_b_{n}").over(earlier).alias(f"_b_{n}") for n in names]).where(F.col(f"_b_{names[0]}").isNotNull())
    return inside.join(F.broadcast(before), [group, "_range"], "left").select(
        *ranged.columns, *[F.when(F.col(f"_b_{n}").isNull(), F.col(n)).otherwise(joined(F.col(f"_b_{n}"), F.col(n))).alias(n) for n in names]
    )
