"""Exact and approximate quantiles per group.

The exact quantile of n sorted values at probability p is the value at rank
ceil(p * n), a value that really occurs in the data (no interpolation).

It is computed in two passes so that no task ever has to order a whole group:

1. a mergeable quantile sketch (combined map-side) gives, per group, values
   ``lo`` and ``hi`` at probabilities p - d and p + d. The sketch's rank error
   is at most n / accuracy, and d is larger than that, so the exact answer lies
   in ``[lo, hi]``;
2. values below ``lo`` are only counted, and the few distinct values inside the
   bracket (about 2 d n rows at most, usually far fewer distinct values) are
   ranked exactly with a running count.

A bracket cannot miss within the sketch's error bound; if it ever did, the job
fails instead of returning a wrong value.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.operators.threads import null_safe_keys

SKETCH_ACCURACY = 10_000
BRACKET = 3.0 / SKETCH_ACCURACY


def _rank_expr(total: str, p: float) -> Column:
    """ceil(p * total) in exact integer arithmetic, for a count column ``total``."""
    frac = Fraction(str(p)).limit_denominator(1_000_000)
    num, den = frac.numerator, frac.denominator
    return F.expr(f"(`{total}` * {num} + {den - 1}) div {den}")


def _group_keys(df: DataFrame, by: Sequence[str]) -> tuple[DataFrame, list[str]]:
    keys = null_safe_keys(df, by, prefix="_g")
    return df.withColumns(keys), list(keys)


def exact_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    extras: bool = True,
) -> DataFrame:
    """One row per group of ``by`` with the requested exact quantiles of ``value``.

    Null values are ignored; a group whose values are all null still gets a row,
    with null quantiles. With ``extras`` the row also carries ``measured`` (count
    of values), ``value_min``, ``value_max`` and ``value_sum``.
    """
    names = list(probabilities)
    v = F.col(value)
    data, keys = _group_keys(df.select(*by, value), by)
    bounds = []
    for name in names:
        p = float(probabilities[name])
        bounds += [max(p - BRACKET, 0.0), min(p + BRACKET, 1.0)]
    stats = data.groupBy(*keys).agg(
        F.first(F.struct(*[F.col(b) for b in by])).alias("_by"),
        F.count(v).alias("measured"),
        F.min(v).alias("value_min"),
        F.max(v).alias("value_max"),
        F.sum(v).alias("value_sum"),
        F.percentile_approx(v, bounds, SKETCH_ACCURACY).alias("_b"),
    )
    brackets = stats.select(*keys, "measured", "_b")
    # Each value becomes, per quantile, either a "below the bracket" mark (null
    # value) or itself when inside the bracket; values above are dropped.
    marks = F.array(
        *[
            F.when(v < F.col("_b")[2 * i], F.struct(F.lit(i).alias("_q"), F.lit(None).cast("double").alias("_v")))
            .when(v <= F.col("_b")[2 * i + 1], F.struct(F.lit(i).alias("_q"), v.cast("double").alias("_v")))
            for i in range(len(names))
        ]
    )
    counted = (
        data.where(v.isNotNull())
        .join(brackets, keys, "inner")
        .select(*keys, "measured", F.explode(marks).alias("_m"))
        .where(F.col("_m").isNotNull())
        .groupBy(*keys, "measured", "_m._q", "_m._v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    rank = F.lit(None).cast("long")
    for i, name in enumerate(names):
        rank = F.when(F.col("_q") == i, _rank_expr("measured", probabilities[name])).otherwise(rank)
    running = Window.partitionBy(*keys, "_q").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    ranked = counted.withColumns({"_cum": F.sum("_n").over(running), "_rank": rank})
    reached = F.col("_cum") >= F.col("_rank")
    picked = ranked.groupBy(*keys).agg(
        *[F.min(F.when((F.col("_q") == i) & reached & F.col("_v").isNotNull(), F.col("_v"))).alias(names[i])
          for i in range(len(names))],
        F.max(F.when(reached & F.col("_v").isNull(), F.lit(1))).alias("_below_hit"),
    )
    out = stats.join(picked, keys, "left")
    missed = F.lit(False)
    for n in names:
        missed = missed | F.col(n).isNull()
    missed = (F.col("measured") > 0) & (missed | F.col("_below_hit").isNotNull())
    # The sketch's rank error is below the bracket half-width, so a miss would
    # mean a broken guarantee; fail loudly rather than return a wrong value.
    guard = F.when(missed, F.raise_error(F.lit("exact quantile bracket missed"))).otherwise(F.lit(None))
    cols = [F.col(f"_by.{b}").alias(b) for b in by]
    cols += [F.coalesce(F.col(n).cast(df.schema[value].dataType), guard.cast(df.schema[value].dataType)).alias(n) for n in names]
    if extras:
        cols += ["measured", "value_min", "value_max", "value_sum"]
    return out.select(*cols)


def approx_quantiles(
    df: DataFrame,
    by: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Approximate quantiles from Spark's mergeable quantile sketch.

    The rank error is at most about n / ``accuracy``; sketches merge map-side, so
    memory per group stays bounded whatever the group size.
    """
    names = list(probabilities)
    probs = [float(probabilities[n]) for n in names]
    sketch = F.percentile_approx(F.col(value), probs, accuracy).alias("_q")
    out = df.groupBy(*by).agg(sketch, F.count(F.col(value)).alias("measured"))
    return out.select(*by, "measured", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
