"""Feature-table jobs for the full (30-feature) and compact (15-feature) profiles.

The compact table ("CT") is what both risk models train on and what serving
reads as history; ``compact_table`` builds and materializes it together with
its category dictionary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.operators import features as feat
from cropsentinel.operators.encoding import category_dictionary as build_dictionary
from cropsentinel.operators.encoding import encode
from cropsentinel.operators.impute import approx_fill
from cropsentinel.operators.profile import missing_counts
from cropsentinel.plans.panel import current_panel
from cropsentinel.session import job_dir, materialize
from cropsentinel.sources.text import write_headered_csv

CLEAN_COLUMNS = (
    "region",
    "crop",
    "year",
    "area_ha",
    "production_kg",
    "yield_kg_ha",
    "area_missing_flag",
    "year_since_start",
    "decade",
    "is_recent",
    "post_policy",
)


def cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full-profile cleaned panel, materialized."""
    return materialize(feat.full_clean(current_panel(spark, data_dir)))


def full_cleaned_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-filled current panel with time features (full profile)."""
    return cleaned(spark, data_dir).select(*CLEAN_COLUMNS)


def yield_baselines_and_anomaly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region, crop and series yield baselines, the anomaly, ratio and label."""
    df = feat.full_baselines(cleaned(spark, data_dir))
    return df.select(
        "region",
        "crop",
        "year",
        "regional_avg_yield",
        "crop_avg_yield",
        "region_crop_avg_yield",
        "yield_anomaly",
        "yield_deviation_from_crop",
        "yield_ratio",
        "risk_label",
    )


def series_window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Growth, rolling, stability and running-count features per series."""
    df = feat.full_windows(cleaned(spark, data_dir))
    return df.select(
        "region",
        "crop",
        "year",
        "yield_growth_rate",
        "production_growth_rate",
        "area_growth_rate",
        "yield_trend_direction",
        "rolling_yield_3yr",
        "rolling_yield_5yr",
        "rolling_production_3yr",
        "yield_stability",
        "productive_years",
    )


def efficiency_and_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land efficiency and production shares of every cleaned row."""
    df = feat.full_efficiency(feat.full_baselines(cleaned(spark, data_dir)))
    return df.select(
        "region",
        "crop",
        "year",
        "area_efficiency",
        "production_area_ratio",
        "relative_efficiency",
        "region_production_share",
        "crop_share_in_region",
    )


def full_features_table(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """Every full-profile feature of every cleaned row (before coding), materialized."""
    clean = cleaned(spark, data_dir) if clean is None else clean
    # The score reads its terms twice: for their extremes, then for itself.
    return materialize(feat.bounded_warning_score(materialize(feat.full_measures(clean))))


def full_warning_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bounded early warning score of every cleaned row."""
    return full_features_table(spark, data_dir).select(
        "region", "crop", "year", "early_warning_score"
    )


def full_labeled_table(spark: SparkSession, data_dir: str, clean: DataFrame | None = None) -> DataFrame:
    """The labeled 30-feature table: codes added, then only productive rows kept."""
    features = full_features_table(spark, data_dir, clean)
    dictionary = build_dictionary(features)
    coded = encode(features, dictionary, how="inner")
    kept = coded.filter(F.col("production_kg") > 0)
    return kept.select(*feat.FULL_FEATURES, "risk_label", "region", "crop")


def build_full_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and save the full labeled table as headered CSV, with a missing-value report.

    The report (``report``) holds rows and missing values per column before
    (the current panel, its gaps not yet filled) and after (the labeled table).
    """
    out = job_dir(spark, "build_full_feature_table")
    before = materialize(current_panel(spark, data_dir))
    table = materialize(full_labeled_table(spark, data_dir, materialize(feat.full_clean(before))))
    write_headered_csv(table, f"{out}/labeled")
    report = missing_counts(before, "before").unionByName(missing_counts(table, "after"))
    report.write.parquet(f"{out}/report")
    return table


def compact_table(spark: SparkSession, data_dir: str, saved: str | None = None) -> tuple[DataFrame, DataFrame]:
    """The compact labeled table and its category dictionary, both materialized.

    ``saved`` names a folder in which an earlier job left both; they are then
    read instead of built from the panel.
    """
    if saved:
        return spark.read.parquet(f"{saved}/labeled"), spark.read.parquet(f"{saved}/dictionary")
    return compact_from_panel(current_panel(spark, data_dir))


def panel_dictionary(panel: DataFrame) -> DataFrame:
    """The category dictionary that the compact table of ``panel`` has."""
    return build_dictionary(feat.compact_prepare(panel))


def compact_from_panel(panel: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The compact table and dictionary of any panel with one row per region, crop and year."""
    prepared = materialize(feat.compact_prepare(panel))
    dictionary = materialize(build_dictionary(prepared))
    derived = materialize(feat.compact_derive(prepared))
    return materialize(feat.compact_finish(derived, dictionary)), dictionary


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Just the compact labeled table."""
    return compact_table(spark, data_dir)[0]


def build_compact_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the compact labeled table; write it and its category dictionary."""
    out = job_dir(spark, "build_compact_feature_table")
    table, dictionary = compact_table(spark, data_dir)
    table.write.parquet(f"{out}/labeled")
    dictionary.write.parquet(f"{out}/dictionary")
    return table


def category_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Region and crop codes of the compact table (code-point order, 0-based).

    The compact build ranks the names of its kept rows, which are exactly the
    table's names, so its dictionary is returned as is.
    """
    _, dictionary = compact_table(spark, data_dir)
    return dictionary


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill measure gaps with approximate column medians (bounded memory per task)."""
    panel = current_panel(spark, data_dir).select(
        "region", "crop", "year", "area_ha", "production_kg", "yield_kg_ha"
    )
    return approx_fill(panel, ["area_ha", "production_kg", "yield_kg_ha"])
