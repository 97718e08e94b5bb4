"""Exact quantiles per group without holding a group in one task.

"The q-quantile" here is the smallest value v such that at least q of the
group's values are at most v (a discrete quantile: always one of the values).

Sorting each group in a window would put a whole group, and one hot group may
hold a third of all rows, through one task. Instead:

1. One aggregation (map-side combined) gives each group's size and a
   Greenwald-Khanna sketch (``percentile_approx``) of bounded size. The sketch
   brackets each quantile between two values ``lo`` and ``hi`` whose ranks are
   guaranteed to lie just below and just above the target rank.
2. One pass counts, per group and quantile, the values below ``lo`` and the
   occurrences of each distinct value inside ``[lo, hi]``. The band holds about
   4/accuracy of the group, so its per-value counts are small.
3. A running count over the band's distinct values finds the exact answer.

If a bracket ever misses the target rank, that group and quantile is redone
over its whole range, so the result is exact in every case.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dabba.operators.joins import join_small_side

ACCURACY = 10_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating null as a key value of its own (``<=>``)."""
    renamed = right.select(
        *[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_rk_{k}"]) for k in keys])
    out = left.join(renamed, cond, how)
    return out if how in ("left_anti", "left_semi") else out.drop(*[f"_rk_{k}" for k in keys])


def _target_rank(n_name: str, q: float):
    """ceil(q * n) in exact integer arithmetic (q is taken to 1e-6)."""
    scale = 1_000_000
    qi = int(round(q * scale))
    return F.expr(f"({n_name} * {qi} + {scale - 1}) div {scale}")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    quantiles: dict[str, float],
    accuracy: int = ACCURACY,
    aggregates: dict[str, Column] | None = None,
) -> DataFrame:
    """Per group of ``keys``: one column per name in ``quantiles`` holding the
    exact discrete quantile of ``value`` (null values are ignored). Groups
    are keyed null-safely: a null key is a group of its own.

    ``aggregates`` adds ordinary aggregate columns (over the rows with a
    non-null value), computed in the same first pass as the sketch.
    """
    aggregates = aggregates or {}
    keys = list(keys)
    names = list(quantiles)
    # The values are read by the sketch pass and the bracket pass: keep the
    # rows (callers pass only the keys, the value and what the aggregates
    # read) on disk rather than recomputing their input.
    base = df.where(F.col(value).isNotNull()).withColumn("_v", F.col(value).cast("double"))
    base = base.persist(StorageLevel.DISK_ONLY)
    eps = 2.0 / accuracy
    probes = []
    for n in names:
        q = quantiles[n]
        probes += [max(0.0, q - eps), min(1.0, q + eps)]

    sketch = base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", probes, accuracy).alias("_b"),
        *[agg.alias(name) for name, agg in aggregates.items()],
    )
    per_q = F.array(
        *[
            F.struct(
                F.lit(n).alias("_q"),
                _target_rank("_n", quantiles[n]).alias("_t"),
                F.col("_b")[2 * i].alias("_lo"),
                F.col("_b")[2 * i + 1].alias("_hi"),
            )
            for i, n in enumerate(names)
        ]
    )
    # One row per group and quantile: counted, then broadcast when small.
    sketch = sketch.cache()
    bounds = sketch.select(*keys, F.inline(per_q))
    safe = [f"_k{i}" for i in range(len(keys))]

    def band_answer(bounds_df: DataFrame) -> DataFrame:
        left = base.select(*[F.col(k).alias(s) for k, s in zip(keys, safe)], "_v")
        right = bounds_df.select(*[F.col(k).alias(f"_b{s}") for k, s in zip(keys, safe)], "_q", "_t", "_lo", "_hi")
        cond = reduce(lambda a, b: a & b, [F.col(s).eqNullSafe(F.col(f"_b{s}")) for s in safe])
        j = join_small_side(left, right, cond)
        lo_ok = F.col("_lo").isNull() | (F.col("_v") >= F.col("_lo"))
        hi_ok = F.col("_hi").isNull() | (F.col("_v") <= F.col("_hi"))
        in_band = lo_ok & hi_ok
        below = F.col("_lo").isNotNull() & (F.col("_v") < F.col("_lo"))
        agg = j.groupBy(*safe, "_q", "_t", F.when(in_band, F.col("_v")).alias("_bv")).agg(
            F.count(F.lit(1)).alias("_c"), F.count_if(below).alias("_below")
        )
        band_count = F.when(F.col("_bv").isNotNull(), F.col("_c")).otherwise(0)
        w_all = Window.partitionBy(*safe, "_q")
        w_run = w_all.orderBy(F.col("_bv").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ranked = agg.select(
            *safe,
            "_q",
            "_t",
            "_bv",
            F.sum("_below").over(w_all).alias("_below_all"),
            F.sum(band_count).over(w_run).alias("_cum"),
        )
        hit = ranked.where(
            F.col("_bv").isNotNull()
            & (F.col("_below_all") < F.col("_t"))
            & (F.col("_below_all") + F.col("_cum") >= F.col("_t"))
        )
        return hit.groupBy(*safe, "_q").agg(F.min("_bv").alias("_ans")).select(
            *[F.col(s).alias(k) for k, s in zip(keys, safe)], "_q", "_ans"
        )

    first = band_answer(bounds).cache()
    # Brackets that missed the target rank: redo those groups over their whole range.
    missed = null_safe_join(bounds, first, keys + ["_q"], "left_anti").select(
        *keys, "_q", "_t", F.lit(None).cast("double").alias("_lo"), F.lit(None).cast("double").alias("_hi")
    )
    answers = first.unionByName(band_answer(missed)) if missed.take(1) else first
    pivot = answers.groupBy(*keys).agg(*[F.max(F.when(F.col("_q") == n, F.col("_ans"))).alias(n) for n in names])
    out = null_safe_join(sketch.select(*keys, "_n", *aggregates), pivot, keys, "left")
    return out.withColumnRenamed("_n", "n")
