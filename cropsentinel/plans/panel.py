"""Panel jobs: typing workbook rows, merging revisions, and panel audits.

``typed_rows`` applies the ingest rules; ``current_panel`` keeps the latest
release of every (region, crop, year) and is the input of most other jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.functions.numeric import parse_number
from cropsentinel.operators import revisions
from cropsentinel.session import job_dir, materialize, table_path
from cropsentinel.sources.batches import read_batches, write_batch
from cropsentinel.sources.panel import (
    MEASURES,
    PANEL_SCHEMA,
    missing_key_reason,
    read_raw_panel,
    split_usable,
)


def raw_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw_panel(spark, table_path(data_dir, "crop_panel"))


def typed_rows(spark: SparkSession, data_dir: str, collapse_repeats: bool = False) -> DataFrame:
    """Typed workbook rows with a usable key.

    Exact repeats are kept unless ``collapse_repeats``: the revision jobs
    built on these rows are not changed by identical copies.
    """
    usable, _ = split_usable(raw_panel(spark, data_dir), collapse_repeats)
    return usable


def current_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (region, crop, year): the latest release, materialized."""
    return materialize(revisions.latest_per_key(typed_rows(spark, data_dir)))


def ingest_panel_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type and validate raw rows; write the typed table and the quarantine.

    Rows without a usable key go to ``quarantine`` with a reason
    (missing_year, missing_region or missing_crop).  Returns the typed table
    as written.
    """
    out = job_dir(spark, "ingest_panel_workbooks")
    usable, rejected = split_usable(raw_panel(spark, data_dir))
    usable.write.parquet(f"{out}/typed")
    rejected.write.parquet(f"{out}/quarantine")
    return spark.read.schema(PANEL_SCHEMA).parquet(f"{out}/typed")


def upsert_panel_revisions(
    spark: SparkSession, data_dir: str, table: str | None = None, batch_id: str | None = None
) -> DataFrame:
    """Merge the typed workbook rows into a persistent keyed panel table.

    The rows are written as one batch of the table; reading it keeps the latest
    release of every (region, crop, year), so an older release never replaces a
    newer one.  A batch written again under its id replaces itself, so a job
    restarted after a stop neither loses nor repeats rows.  Without a batch id
    every run adds what it finds, which changes nothing either.  Returns the
    table after the merge.
    """
    path = table or f"{job_dir(spark, 'upsert_panel_revisions')}/panel"
    write_batch(typed_rows(spark, data_dir), path, batch_id or uuid.uuid4().hex)
    return read_panel(spark, path)


def read_panel(spark: SparkSession, path: str) -> DataFrame:
    """The latest release per key of a panel table that is kept in batches."""
    return revisions.latest_per_key(read_batches(spark, path, PANEL_SCHEMA).drop("batch_id"))


def panel_as_of(
    spark: SparkSession, data_dir: str, cutoff: str = "2010-01-01 00:00:00"
) -> DataFrame:
    """The current panel as it stood at ``cutoff``: only releases up to then count."""
    return revisions.as_of(typed_rows(spark, data_dir), cutoff)


def conflicting_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys whose releases disagree, with their first and latest figures."""
    return revisions.conflicting_revisions(typed_rows(spark, data_dir))


def panel_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data faults per workbook file, over all raw rows (repeats included)."""
    raw = raw_panel(spark, data_dir)

    def count_if(cond):
        return F.count_if(cond).cast("bigint")

    parsed = {m: parse_number(m) for m in MEASURES}
    yield_any = parse_number("yield_kg_ha", keep_non_finite=True)
    return raw.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        count_if(missing_key_reason().isNotNull()).alias("rows_missing_key"),
        count_if(parsed["area_ha"].isNull()).alias("area_missing"),
        count_if(parsed["production_kg"].isNull()).alias("production_missing"),
        count_if(parsed["yield_kg_ha"].isNull()).alias("yield_missing"),
        count_if(parsed["area_ha"] == 0).alias("zero_area"),
        count_if(parsed["production_kg"] == 0).alias("zero_production"),
        count_if(F.abs(yield_any) == F.lit(float("inf"))).alias("infinite_yield"),
        (F.count(F.lit(1)) - F.count_distinct("sheet_row")).alias("repeated_rows"),
    )


def series_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Years missing strictly inside each (region, crop) series of the current panel."""
    panel = revisions.latest_per_key(typed_rows(spark, data_dir))
    per = panel.groupBy("region", "crop").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").alias("years_present"),
        F.collect_set("year").alias("_years"),
    )
    inner = F.when(
        F.col("last_year") - F.col("first_year") >= 2,
        F.sequence(F.col("first_year") + 1, F.col("last_year") - 1),
    ).otherwise(F.array().cast("array<int>"))
    return per.select(
        "region",
        "crop",
        "first_year",
        "last_year",
        F.col("years_present").cast("bigint"),
        F.array_except(inner, F.col("_years")).cast("array<int>").alias("missing_years"),
    )
