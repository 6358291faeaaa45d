"""Profiling aggregates: sizes, summaries, missing values, domains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_counts(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: ``stage``, field, rows and missing (NULL) values."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns],
    )
    stack = ", ".join(f"'{c}', `{c}`" for c in df.columns)
    return counts.selectExpr(
        f"'{stage}' AS stage", "_rows AS rows", f"stack({len(df.columns)}, {stack}) AS (field, missing)"
    )
