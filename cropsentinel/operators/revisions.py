"""Workbook revisions: latest release per key, as-of views and conflicts.

A later workbook (greater ``reported_at``; ties broken by the greater
``source_file`` and then ``sheet_row``) revises an earlier one for the same
(region, crop, year).  The winner is taken whole, NULLs included.  Choosing
the winner with ``max_by`` over a struct runs as a hash aggregate with
map-side partial aggregation, so a hot key never gathers its rows in one
task and the result does not depend on input order or batch split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsentinel.sources.panel import KEY, RELEASE_ORDER


def latest_per_key(
    df: DataFrame, keys: Sequence[str] = KEY, order: Sequence[str] = RELEASE_ORDER
) -> DataFrame:
    """One row per key: the whole row with the greatest ``order`` tuple."""
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    picked = df.groupBy(*keys).agg(
        F.max_by(F.struct(*others), F.struct(*order)).alias("_row")
    )
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in others]).select(
        *df.columns
    )


def as_of(df: DataFrame, cutoff: str, keys: Sequence[str] = KEY) -> DataFrame:
    """The latest row per key among rows released at or before ``cutoff``."""
    released = df.filter(F.col("reported_at") <= F.lit(cutoff).cast("timestamp_ntz"))
    return latest_per_key(released, keys)


def conflicting_revisions(typed: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Keys whose releases disagree on (area, production, yield), NULL equal to NULL.

    Reports the number of distinct release times and the first and latest
    release's time, area and production.
    """
    keys = list(keys)
    order = F.struct(*RELEASE_ORDER)
    triple = F.struct("area_ha", "production_kg", "yield_kg_ha")
    figures = F.struct("reported_at", "area_ha", "production_kg")
    per_key = typed.groupBy(*keys).agg(
        F.count_distinct(triple).alias("_versions"),
        F.count_distinct("reported_at").alias("releases"),
        F.min_by(figures, order).alias("_first"),
        F.max_by(figures, order).alias("_last"),
    )
    return per_key.filter(F.col("_versions") >= 2).select(
        *keys,
        F.col("releases").cast("bigint"),
        F.col("_first.reported_at").alias("first_reported_at"),
        F.col("_last.reported_at").alias("last_reported_at"),
        F.col("_first.area_ha").alias("first_area_ha"),
        F.col("_last.area_ha").alias("last_area_ha"),
        F.col("_first.production_kg").alias("first_production_kg"),
        F.col("_last.production_kg").alias("last_production_kg"),
    )
