"""Filling gaps with medians.

Exact medians are the mean of the two middle values.  A series median is a
window over (region, crop), whose size is bounded by the number of years.
A column median is found by ``exact_medians`` (distributed narrowing, never
one task holding the column) and attached as a literal.  ``approx_fill``
uses ``percentile_approx`` instead, one cheap pass with a bounded sketch
per task, for panels where an approximate fill value is acceptable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsentinel.functions.numeric import finite_or_null
from cropsentinel.operators.quantiles import exact_medians


def group_median_fill(df: DataFrame, col: str, keys: Sequence[str]) -> DataFrame:
    """NULL ``col`` takes the exact median of the non-NULL values of its group."""
    w = Window.partitionBy(*keys)
    return df.withColumn(col, F.coalesce(F.col(col), F.median(col).over(w)))


def column_medians(df: DataFrame, cols: Sequence[str], finite_only: bool = True) -> DataFrame:
    """One row holding the exact median of each column, named ``_median_<col>``."""
    meds = exact_medians(df, cols, finite_only)
    return df.sparkSession.range(1).select(
        *[F.lit(meds[c]).cast("double").alias(f"_median_{c}") for c in cols]
    )


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row DataFrame to every row."""
    return df.crossJoin(F.broadcast(one_row))


def median_fill(
    df: DataFrame, cols: Sequence[str], replace_non_finite: bool = True
) -> DataFrame:
    """Fill NULL (and, by default, non-finite) values with the column's exact median.

    The median is taken over the finite non-NULL values of each column.
    """
    cols = list(cols)
    joined = attach_one_row(df, column_medians(df, cols))
    out = []
    for c in df.columns:
        if c in cols:
            present = finite_or_null(c) if replace_non_finite else F.col(c)
            out.append(F.coalesce(present, F.col(f"_median_{c}")).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out)


def approx_fill(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Fill NULLs with an approximate median: one actual value per column.

    ``percentile_approx`` returns a value of the column whose rank is within
    ``1/accuracy`` of the count from the middle; each task keeps a bounded
    sketch, so the cost does not grow with the number of distinct values.
    """
    cols = list(cols)
    stats = df.agg(
        *[F.percentile_approx(c, 0.5, accuracy).alias(f"_median_{c}") for c in cols]
    )
    joined = attach_one_row(df, stats)
    return joined.select(
        *[
            F.coalesce(F.col(c), F.col(f"_median_{c}")).alias(c) if c in cols else F.col(c)
            for c in df.columns
        ]
    )
