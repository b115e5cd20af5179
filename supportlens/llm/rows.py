"""Keeping chosen rows of a table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def same(left: DataFrame, right: DataFrame, pairs: Sequence[tuple[str, str]]):
    """Join condition: the named columns are equal, nulls included."""
    out = F.lit(True)
    for a, b in pairs:
        out = out & left[a].eqNullSafe(right[b])
    return out


def one_row_each(docs: DataFrame, chosen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows of ``docs`` whose ``keys`` are in ``chosen``, one for each of its rows.

    ``chosen`` holds each combination of keys once. Where ``docs`` repeats one, any
    single row of the repeats stays; only those rows are gathered again by key, so a
    table without repeats is shuffled once.
    """
    wanted = chosen.select(*[F.col(k).alias(f"_want_{i}") for i, k in enumerate(keys)])
    pairs = [(k, f"_want_{i}") for i, k in enumerate(keys)]
    repeated = docs.groupBy(*keys).count().where("count > 1").select(*[F.col(k).alias(f"_rep_{i}") for i, k in enumerate(keys)])
    repeated = repeated.checkpoint()
    matched = docs.join(wanted, same(docs, wanted, pairs), "left_semi")
    if repeated.isEmpty():
        return matched
    again = [(k, f"_rep_{i}") for i, k in enumerate(keys)]
    single = matched.join(repeated, same(matched, repeated, again), "left_anti")
    several = matched.join(repeated, same(matched, repeated, again), "left_semi")
    return single.unionByName(several.dropDuplicates(list(keys)))
