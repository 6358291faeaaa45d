"""Exact quantiles without gathering a column into one task.

Spark's exact ``percentile``/``median`` merges every distinct value of a
column in a single task.  Here the values at given ranks are found by
narrowing instead:

1. an approximate-quantile sketch (bounded per task) brackets each target
   rank between two values, and one pass counts the values below the bracket;
2. the values inside a bracket are counted in buckets of equal width, each
   with its least and greatest value; the bucket holding the target rank
   becomes the new bracket;
3. this goes on until a bracket holds a single distinct value.

The two ends of a bracket never share a bucket, so every pass shrinks it.  Only
counts reach the driver, as many as there are buckets, whatever the input.  The
result equals the exact quantile (linear interpolation between the two nearest
order statistics).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.functions.numeric import finite_or_null

BUCKETS = 4096
GROUP_BUCKETS = 256

# Half-width of the sketch bracket around each target probability.
_SKETCH_ACCURACY = 10000
_HALF_WIDTH = 3.0 / _SKETCH_ACCURACY


def _bucket(v: Column, lo: float, hi: float) -> Column:
    """The bucket of a value between ``lo`` and ``hi``."""
    if math.isfinite(hi - lo):
        return F.least(F.floor((v - F.lit(lo)) / F.lit(hi - lo) * BUCKETS), F.lit(BUCKETS - 1)).cast("int")
    # Too wide to divide: split by sign, with infinities and NaN apart.
    top = F.lit(math.inf)
    return F.when(v == F.lit(-math.inf), 0).when(v < 0, 1).when(v < top, 2).when(v == top, 3).otherwise(4)


def _search(vals: DataFrame, brackets: dict[tuple[int, int], tuple[float, float]]) -> dict[tuple[int, int], float]:
    """The value at each (column, rank), given a likely bracket for each."""
    if not brackets:
        return {}
    tallies = []
    for i, ((c, _), (lo, hi)) in enumerate(brackets.items()):
        tallies += [F.count_if(F.col(f"x{c}") < F.lit(lo)).alias(f"b{i}"),
                    F.count_if(F.col(f"x{c}") <= F.lit(hi)).alias(f"u{i}")]
    tally = vals.agg(*tallies).first()
    left: dict[tuple[int, int], tuple[float, float, int]] = {}
    result: dict[tuple[int, int], float] = {}
    for i, (key, (lo, hi)) in enumerate(brackets.items()):
        if not tally[f"b{i}"] <= key[1] < tally[f"u{i}"]:
            # The sketch missed: search the whole column; NaN is the greatest value.
            left[key] = -math.inf, math.nan, 0
        elif lo == hi:
            result[key] = lo
        else:
            left[key] = lo, hi, tally[f"b{i}"]
    while left:
        cells = []
        for i, ((c, _), (lo, hi, _)) in enumerate(left.items()):
            v = F.col(f"x{c}")
            cell = F.struct(F.lit(i).alias("t"), _bucket(v, lo, hi).alias("k"), v.alias("v"))
            cells.append(F.when((v >= F.lit(lo)) & (v <= F.lit(hi)), cell))
        inside = vals.select(F.explode(F.filter(F.array(*cells), lambda x: x.isNotNull())).alias("x"))
        counts = inside.groupBy("x.t", "x.k").agg(
            F.count(F.lit(1)).alias("n"), F.min("x.v").alias("least"), F.max("x.v").alias("most")
        )
        by_target: dict[int, list] = {}
        for row in sorted(counts.collect(), key=lambda row: (row.t, row.k)):
            by_target.setdefault(row.t, []).append(row)
        narrower = {}
        for i, (key, (_, _, below)) in enumerate(left.items()):
            for row in by_target[i]:
                if below + row.n > key[1]:
                    break
                below += row.n
            if row.least < row.most or (math.isnan(row.most) and not math.isnan(row.least)):
                narrower[key] = row.least, row.most, below
            else:
                result[key] = row.least
        left = narrower
    return result


def exact_quantiles(
    df: DataFrame, cols: Sequence[str], probs: Sequence[float], finite_only: bool = True
) -> dict[str, list[float | None]]:
    """Exact quantiles (linear interpolation at p * (n - 1)) of each column; None for a column without values."""
    cols = list(cols)
    vals = df.select(
        *[(finite_or_null(c) if finite_only else F.col(c)).cast("double").alias(f"x{i}") for i, c in enumerate(cols)]
    ).persist()
    try:
        edges = sorted({min(1.0, max(0.0, p + d)) for p in probs for d in (-_HALF_WIDTH, _HALF_WIDTH)})
        row = vals.agg(
            *[F.count(f"x{i}").alias(f"n{i}") for i in range(len(cols))],
            *[F.percentile_approx(f"x{i}", edges, _SKETCH_ACCURACY).alias(f"q{i}") for i in range(len(cols))],
        ).first()
        sketch = {i: (row[f"n{i}"], dict(zip(edges, row[f"q{i}"]))) for i in range(len(cols)) if row[f"n{i}"]}
        brackets: dict[tuple[int, int], tuple[float, float]] = {}
        for i, (n, q) in sketch.items():
            for p in probs:
                lo, hi = q[min(1.0, max(0.0, p - _HALF_WIDTH))], q[min(1.0, max(0.0, p + _HALF_WIDTH))]
                for r in {math.floor(p * (n - 1)), math.ceil(p * (n - 1))}:
                    known = brackets.get((i, r), (lo, hi))
                    brackets[i, r] = min(known[0], lo), max(known[1], hi)
        found = _search(vals, brackets)
    finally:
        vals.unpersist()
    out: dict[str, list[float | None]] = {}
    for i, c in enumerate(cols):
        row = []
        for p in probs:
            if i not in sketch:
                row.append(None)
                continue
            n = sketch[i][0]
            pos = p * (n - 1)
            lo, hi = found[(i, math.floor(pos))], found[(i, math.ceil(pos))]
            row.append(lo + (hi - lo) * (pos - math.floor(pos)))
        out[c] = row
    return out


def exact_medians(df: DataFrame, cols: Sequence[str], finite_only: bool = True) -> dict[str, float | None]:
    """Exact median (mean of the two middle values) of each column."""
    return {c: v[0] for c, v in exact_quantiles(df, cols, [0.5], finite_only).items()}


def medians_by_group(values: DataFrame, keys: Sequence[str], value: str = "value") -> dict[tuple, float]:
    """Exact median of the non-NULL, finite ``value`` of each group of ``keys``.

    For few groups, such as years: the driver keeps one bracket for each and
    narrows it by counts in :data:`GROUP_BUCKETS` buckets.
    """
    keys = list(keys)
    spark = values.sparkSession
    v = F.col("_v")
    vals = values.select(*keys, finite_or_null(value).cast("double").alias("_v")).filter(v.isNotNull()).persist()
    try:
        edges = [0.5 - _HALF_WIDTH, 0.5 + _HALF_WIDTH]
        sketch = vals.groupBy(*keys).agg(
            F.count("_v").alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most"),
            F.percentile_approx("_v", edges, _SKETCH_ACCURACY).alias("q"),
        ).collect()
        groups = {tuple(row[k] for k in keys): row for row in sketch}
        left, result = {key: tuple(row.q) for key, row in groups.items()}, {}
        schema = T.StructType([vals.schema[k] for k in keys] + [T.StructField(c, T.DoubleType()) for c in ("_lo", "_hi")])
        while left:
            brackets = spark.createDataFrame([(*key, *ends) for key, ends in left.items()], schema)
            # Halves keep the width finite; a bracket without width has one bucket.
            lo, hi = F.col("_lo") / 2, F.col("_hi") / 2
            share = F.coalesce((v / 2 - lo) / F.nullif(hi - lo, F.lit(0.0)), F.lit(0.0))
            bucket = F.when(v < F.col("_lo"), -1).otherwise(
                F.least(F.floor(share * GROUP_BUCKETS), F.lit(GROUP_BUCKETS - 1))
            )
            counts = vals.join(F.broadcast(brackets), keys).filter(v <= F.col("_hi")).groupBy(
                *keys, bucket.cast("int").alias("k")
            ).agg(F.count("_v").alias("n"), F.min("_v").alias("least"), F.max("_v").alias("most"))
            buckets: dict[tuple, list] = {key: [] for key in left}
            for row in sorted(counts.collect(), key=lambda row: row.k):
                buckets[tuple(row[k] for k in keys)].append(row)
            narrower = {}
            for key, rows in buckets.items():
                n, upto, middle = groups[key].n, 0, []
                for row in rows:
                    # The bucket holds the ranks from upto on; the median lies between these two ranks.
                    middle += [row] * sum(upto <= r < upto + row.n for r in ((n - 1) // 2, n // 2))
                    upto += row.n
                if len(middle) < 2 or middle[0].k < 0:
                    narrower[key] = groups[key].least, groups[key].most  # the sketch missed
                elif middle[0].k != middle[1].k:
                    result[key] = (middle[0].most + middle[1].least) / 2
                elif middle[0].least == middle[0].most:
                    result[key] = middle[0].least
                else:
                    narrower[key] = middle[0].least, middle[0].most
            left = narrower
    finally:
        vals.unpersist()
    return result
