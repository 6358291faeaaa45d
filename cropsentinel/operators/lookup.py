"""Nearest-year donor lookups with fallback tiers.

A request (region, crop, year) is answered from a history row.  Tiers: the
same series (region, crop); else the same region; else the whole table.
Within a tier the donor has the least |year - requested year|, ties to the
earlier year, then region, then crop in code-point order.

The work runs on *distinct request keys*, not on requests, so a hot key
(many requests for one region) costs no more than a cold one.  The nearest
year is found without a fan-out join: history years and requested years are
put in one ordering per tier key, and the closest history year before and
after each requested year come from ``last``/``first`` with ``ignorenulls``
over that ordering.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_year(keys: DataFrame, history_years: DataFrame, part: Sequence[str]) -> DataFrame:
    """For each distinct (part, year) of ``keys``, the nearest year in ``history_years``.

    ``history_years`` holds (part..., year).  Keys whose part has no history
    are dropped.  Output: part..., year, donor_year.
    """
    part = list(part)
    hist = history_years.select(*part, F.col("year").alias("_y"), F.lit(0).alias("_kind")).distinct()
    asked = keys.select(*part, F.col("year").alias("_y"), F.lit(1).alias("_kind")).distinct()
    both = hist.unionByName(asked).withColumn(
        "_hist_y", F.when(F.col("_kind") == 0, F.col("_y"))
    )
    order = Window.partitionBy(*part).orderBy("_y", "_kind")
    before = F.last("_hist_y", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    after = F.first("_hist_y", ignorenulls=True).over(
        order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    found = both.select(*part, "_y", "_kind", before.alias("_before"), after.alias("_after"))
    found = found.filter(F.col("_kind") == 1).filter(
        F.col("_before").isNotNull() | F.col("_after").isNotNull()
    )
    donor = (
        F.when(F.col("_after").isNull(), F.col("_before"))
        .when(F.col("_before").isNull(), F.col("_after"))
        .when(F.col("_y") - F.col("_before") <= F.col("_after") - F.col("_y"), F.col("_before"))
        .otherwise(F.col("_after"))
    )
    return found.select(*part, F.col("_y").alias("year"), donor.cast("int").alias("donor_year"))


def fallback_donors(keys: DataFrame, history: DataFrame) -> DataFrame:
    """Donor (tier, region, crop, year) for each distinct request key (region, crop, year).

    ``keys`` holds non-NULL region, crop and year; ``history`` the rows that
    may donate (region, crop, year).
    """
    keys = keys.select("region", "crop", "year").distinct()
    hist = history.select("region", "crop", "year")
    series_hist = hist.select("region", "crop").distinct()
    region_hist = hist.select("region").distinct()

    series_keys = keys.join(series_hist, ["region", "crop"], "left_semi")
    series = nearest_year(series_keys, hist, ["region", "crop"]).select(
        "region",
        "crop",
        "year",
        F.lit("series").alias("match_tier"),
        F.col("region").alias("donor_region"),
        F.col("crop").alias("donor_crop"),
        "donor_year",
    )

    rest = keys.join(series_hist, ["region", "crop"], "left_anti")
    region_keys = rest.join(region_hist, ["region"], "left_semi")
    region_years = hist.groupBy("region", "year").agg(F.min("crop").alias("_first_crop"))
    near_region = nearest_year(region_keys.select("region", "year"), hist, ["region"])
    region = (
        region_keys.join(near_region, ["region", "year"])
        .join(
            region_years.withColumnRenamed("year", "donor_year"), ["region", "donor_year"]
        )
        .select(
            "region",
            "crop",
            "year",
            F.lit("region").alias("match_tier"),
            F.col("region").alias("donor_region"),
            F.col("_first_crop").alias("donor_crop"),
            "donor_year",
        )
    )

    table_keys = rest.join(region_hist, ["region"], "left_anti")
    year_first = hist.groupBy("year").agg(F.min(F.struct("region", "crop")).alias("_first"))
    # Distinct years only (bounded by the calendar), so one ordering suffices.
    near_table = nearest_year(
        table_keys.select("year").withColumn("_all", F.lit(0)),
        hist.select("year").withColumn("_all", F.lit(0)),
        ["_all"],
    ).drop("_all")
    table = (
        table_keys.join(near_table, ["year"])
        .join(year_first.withColumnRenamed("year", "donor_year"), ["donor_year"])
        .select(
            "region",
            "crop",
            "year",
            F.lit("table").alias("match_tier"),
            F.col("_first.region").alias("donor_region"),
            F.col("_first.crop").alias("donor_crop"),
            "donor_year",
        )
    )
    return series.unionByName(region).unionByName(table)
