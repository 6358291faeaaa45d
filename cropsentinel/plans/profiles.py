"""Profiling and history-analysis jobs over the panel and the compact table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from cropsentinel.functions.labels import CATEGORY_CUTS, RISK_NAMES, risk_category, risk_label
from cropsentinel.functions.numeric import safe_div
from cropsentinel.operators.drift import yearly_drift
from cropsentinel.operators.features import COMPACT_FEATURES, COMPACT_MEASURES, FULL_FEATURES, group_stats, series_window
from cropsentinel.operators.ordering import rank_within, seeded_hash, top_k
from cropsentinel.operators.quantiles import exact_quantiles
from cropsentinel.plans.features import (
    build_full_feature_table,
    compact_history,
    full_labeled_table,
    full_warning_score,
)
from cropsentinel.plans.panel import current_panel, raw_panel
from cropsentinel.session import materialize
from cropsentinel.sources.panel import PANEL_COLUMNS

CT_COLUMNS = COMPACT_FEATURES + ("risk_label", "region", "crop")


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size and coverage of the current panel in one row."""
    panel = current_panel(spark, data_dir)
    return panel.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.lit(len(panel.columns)).cast("int").alias("columns"),
        F.count_distinct("region").cast("bigint").alias("regions"),
        F.count_distinct("crop").cast("bigint").alias("crops"),
        F.count_distinct("year").cast("bigint").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
    )


DESCRIBED = ("year", "area_ha", "production_kg", "yield_kg_ha")


def describe(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max of each numeric column.

    Nulls are ignored; a column without values has count 0 and nulls.  ``df``
    is read several times, so it should be stored or cheap to compute.
    """
    stacked = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("field"), F.col(c).cast("double").alias("v")) for c in columns])
        ).alias("_c")
    ).select("_c.field", "_c.v")
    stats = stacked.groupBy("field").agg(
        F.count("v").cast("bigint").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    quartiles = exact_quantiles(df, columns, [0.25, 0.5, 0.75], finite_only=False)
    qrows = df.sparkSession.createDataFrame(
        [(f, *quartiles[f]) for f in columns], "field string, q25 double, q50 double, q75 double"
    )
    return stats.join(F.broadcast(qrows), "field", "left").select(
        "field", "count", "mean", "std", "min", "q25", "q50", "q75", "max"
    )


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of each measure of the current panel."""
    return describe(current_panel(spark, data_dir), DESCRIBED)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the full feature table."""
    table = materialize(build_full_feature_table(spark, data_dir))
    return describe(table, [f.name for f in table.schema if isinstance(f.dataType, NumericType)])


def describe_feature_table(
    spark: SparkSession, data_dir: str, table: DataFrame | None = None, columns: Sequence[str] = FULL_FEATURES
) -> DataFrame:
    """Mean, deviation and range of each feature, to two decimals, to spot broken features before training.

    Without a ``table`` that of the full profile is built.
    """
    table = full_labeled_table(spark, data_dir) if table is None else table
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    values = table.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, value)")
    stats = {"mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    return values.groupBy("feature").agg(*[F.round(f("value"), 2).alias(name) for name, f in stats.items()])


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-NULL and NULL counts of every raw panel column, in table order."""
    raw = raw_panel(spark, data_dir)
    counts = raw.agg(*[F.count(F.col(c)).alias(c) for c in raw.columns], F.count(F.lit(1)).alias("_rows"))
    entries = ", ".join(
        f"'{f.name}', {i}, '{f.dataType.simpleString()}', `{f.name}`"
        for i, f in enumerate(raw.schema.fields)
    )
    stacked = counts.selectExpr(
        "_rows", f"stack({len(raw.columns)}, {entries}) AS (field, position, type, non_null)"
    )
    return stacked.select(
        "field",
        F.col("position").cast("int"),
        "type",
        F.col("non_null").cast("bigint"),
        (F.col("_rows") - F.col("non_null")).cast("bigint").alias("missing"),
    )


def distinct_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Picker order: years newest first, regions and crops in code-point order."""
    panel = current_panel(spark, data_dir)
    years = panel.select(
        F.lit("year").alias("field"),
        F.col("year").cast("string").alias("value"),
        (-F.col("year")).alias("_num"),
    )
    names = [
        panel.select(F.lit(c).alias("field"), F.col(c).alias("value"), F.lit(0).alias("_num"))
        for c in ("region", "crop")
    ]
    values = years.unionByName(names[0]).unionByName(names[1]).filter(F.col("value").isNotNull()).distinct()
    ranked = rank_within(values, ["field"], [F.col("_num"), F.col("value")], "position", "int")
    return ranked.select("field", "value", "position")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and share of each risk class 0, 1, 2 (absent classes count 0)."""
    history = compact_history(spark, data_dir)
    counts = history.groupBy("risk_label").agg(F.count(F.lit(1)).alias("rows"))
    classes = spark.createDataFrame(
        [(i, name) for i, name in enumerate(RISK_NAMES)], "risk_label int, name string"
    )
    total = history.agg(F.count(F.lit(1)).alias("_total"))
    out = classes.join(counts, "risk_label", "left").crossJoin(F.broadcast(total))
    return out.select(
        F.col("risk_label").cast("int"),
        "name",
        F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"),
        (F.coalesce("rows", F.lit(0)) / F.col("_total")).alias("share"),
    )


def training_data_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each year's model inputs depart from those of all earlier years, to tell when to retrain."""
    return yearly_drift(compact_history(spark, data_dir), COMPACT_MEASURES)


def preview_panel(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` current-panel rows by region, crop, year."""
    panel = current_panel(spark, data_dir)
    return top_k(panel, n, ["region", "crop", "year"]).select(*PANEL_COLUMNS)


def row_at_position(spark: SparkSession, data_dir: str, i: int = 0) -> DataFrame:
    """The compact-table row at 0-based position ``i`` by region, crop, year (or none)."""
    history = compact_history(spark, data_dir)
    ranked = rank_within(history, [], ["region", "crop", "year"], "_pos")
    return ranked.filter(F.col("_pos") == i + 1).select(*CT_COLUMNS)


def sample_rows(df: DataFrame, n: int, seed: int, key=("region", "crop", "year")) -> DataFrame:
    """Exactly min(n, rows) rows without replacement, fixed by the seed.

    Rows are ordered by a hash of the seed and their key, which is a
    pseudo-random permutation independent of partitioning and input order;
    the first ``n`` form the sample (a distributed top-k).
    """
    hashed = df.withColumn("_h", seeded_hash(seed, *key))
    return top_k(hashed, n, ["_h", *key], "_pos").drop("_h", "_pos")


def sample_rows_for_explanation(
    spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 42
) -> DataFrame:
    """A reproducible uniform sample of compact-table rows."""
    return sample_rows(compact_history(spark, data_dir), n, seed).select(*CT_COLUMNS)


def national_production_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production, area, producing regions and weighted yield per (year, crop)."""
    panel = current_panel(spark, data_dir)
    p, a = F.col("production_kg"), F.col("area_ha")
    both = p.isNotNull() & a.isNotNull() & (a > 0)
    return panel.groupBy("year", "crop").agg(
        F.sum(p).alias("total_production_kg"),
        F.sum(a).alias("total_area_ha"),
        F.count_distinct(F.when(p.isNotNull(), F.col("region"))).cast("bigint").alias("regions"),
        safe_div(F.sum(F.when(both, p)), F.sum(F.when(both, a))).alias("weighted_yield"),
    )


def zero_production_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal stretches of consecutive series rows with production exactly 0."""
    panel = current_panel(spark, data_dir).select("region", "crop", "year", "production_kg")
    zero = F.coalesce(F.col("production_kg") == 0, F.lit(False))
    w = series_window()
    starts = panel.withColumn("_z", zero).withColumn(
        "_start", (F.col("_z") & ~F.coalesce(F.lag("_z").over(w), F.lit(False))).cast("int")
    )
    runs = starts.withColumn(
        "_run", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, 0))
    ).filter(F.col("_z"))
    return runs.groupBy("region", "crop", "_run").agg(
        F.min("year").alias("start_year"),
        F.max("year").alias("end_year"),
        F.count(F.lit(1)).cast("bigint").alias("rows"),
    ).drop("_run")


def approx_yield_quantiles_by_crop(
    spark: SparkSession, data_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Approximate yield deciles and median per crop (bounded sketch per task)."""
    panel = current_panel(spark, data_dir).filter(F.col("yield_kg_ha").isNotNull())
    q = F.percentile_approx("yield_kg_ha", [0.1, 0.5, 0.9], accuracy)
    return panel.groupBy("crop").agg(F.count(F.lit(1)).cast("bigint").alias("n"), q.alias("_q")).select(
        "crop", "n", F.col("_q")[0].alias("q10"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q90")
    )


def minimal_regional_risk(spark: SparkSession, data_dir: str, cuts=CATEGORY_CUTS) -> DataFrame:
    """Regions ranked by their mean yield-anomaly class, without any model."""
    panel = current_panel(spark, data_dir).select(
        "region", F.coalesce("yield_kg_ha", F.lit(0.0)).alias("y")
    )
    df = group_stats(panel, ["region"], _mean=F.avg("y"), _sd=F.stddev_samp("y"))
    anomaly = F.coalesce(safe_div(F.col("y") - F.col("_mean"), F.col("_sd")), F.lit(0.0))
    labeled = df.withColumn("label", risk_label(anomaly))
    per = labeled.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"), F.avg("label").alias("mean_label")
    ).withColumn("risk_category", risk_category("mean_label", cuts))
    return rank_within(per, [], [F.col("mean_label").desc(), F.col("region").asc()], "position", "int")


def risk_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of class moves between consecutive reported years, per region."""
    history = compact_history(spark, data_dir)
    pairs = history.select(
        "region",
        F.lag("risk_label").over(series_window()).alias("from_label"),
        F.col("risk_label").alias("to_label"),
    ).filter(F.col("from_label").isNotNull())
    return pairs.groupBy("region", "from_label", "to_label").agg(
        F.count(F.lit(1)).cast("bigint").alias("transitions")
    )


def top_warning_series(spark: SparkSession, data_dir: str, year: int = 2022, k: int = 5) -> DataFrame:
    """Per region, the ``k`` crops with the highest bounded warning score in ``year``."""
    scores = full_warning_score(spark, data_dir).filter(F.col("year") == year)
    # One region has at most one row per crop in a year, so this group is small.
    w = Window.partitionBy("region").orderBy(F.col("early_warning_score").desc(), F.col("crop").asc())
    ranked = scores.withColumn("position", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("position") <= k)


def series_yield_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yield trend of each (region, crop) series of the current panel.

    ``slope`` is the yearly change in yield (kg/ha per year), ``r2`` how well
    a straight line fits; both come from regression aggregates with partial
    aggregation, over rows with a yield.  A negative slope with a high r2
    marks a series in long-run decline.
    """
    panel = current_panel(spark, data_dir).filter(F.col("yield_kg_ha").isNotNull())
    y, x = F.col("yield_kg_ha"), F.col("year").cast("double")
    return panel.groupBy("region", "crop").agg(
        F.count(F.lit(1)).cast("bigint").alias("years"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r2"),
    )
