"""Panel features for the two profiles.

*full* profile (30 features): area is filled from its series median and
then the column median, other gaps become 0, undefined ratios take fixed
defaults, and the warning score is a bounded blend of min-max scaled terms.

*compact* profile (15 features, the ones the models use): every measure is
filled from its column median, idle rows (zero yield and production) are
dropped first, undefined features stay NULL until a final median fill, and
the warning score is an unscaled linear blend.

A series is the rows of one (region, crop) ordered by year; frames count
rows, not years, so 2004 follows 2002 when 2003 is absent.  All series
windows share one partitioning, so the exchange and sort happen once.
Group statistics over regions, crops or years are aggregated (with partial
aggregation) and joined back; adaptive execution broadcasts those small
aggregates at run time once their actual size is known.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cropsentinel.functions.labels import risk_label
from cropsentinel.functions.numeric import clip, safe_div
from cropsentinel.operators.impute import (
    attach_one_row,
    column_medians,
    group_median_fill,
    median_fill,
)

SERIES = ("region", "crop")

FULL_FEATURES = (
    "region_code",
    "crop_code",
    "year",
    "area_ha",
    "production_kg",
    "year_since_start",
    "is_recent",
    "post_policy",
    "yield_anomaly",
    "yield_ratio",
    "yield_deviation_from_crop",
    "regional_avg_yield",
    "crop_avg_yield",
    "region_crop_avg_yield",
    "yield_growth_rate",
    "production_growth_rate",
    "area_growth_rate",
    "yield_trend_direction",
    "rolling_yield_3yr",
    "rolling_yield_5yr",
    "yield_stability",
    "rolling_production_3yr",
    "area_efficiency",
    "production_area_ratio",
    "relative_efficiency",
    "region_production_share",
    "crop_share_in_region",
    "productive_years",
    "early_warning_score",
    "area_missing_flag",
)

COMPACT_FEATURES = (
    "region_code",
    "crop_code",
    "year",
    "area_ha",
    "production_kg",
    "yield_growth_rate",
    "production_growth_rate",
    "area_efficiency",
    "regional_avg_yield",
    "crop_avg_yield",
    "yield_anomaly",
    "rolling_yield_trend",
    "yield_stability",
    "production_area_ratio",
    "early_warning_score",
)

# The 12 compact features that are not keys (codes and year).
COMPACT_MEASURES = COMPACT_FEATURES[3:]

# Weights of the bounded (full) warning score: anomaly, growth, 3-row mean, stability.
FULL_SCORE_WEIGHTS = (0.35, 0.25, 0.25, 0.15)
# Weights of the linear (compact) warning score: anomaly, growth, 3-row mean.
COMPACT_SCORE_WEIGHTS = (-0.4, -0.3, -0.3)


def series_window(keys=SERIES) -> Window:
    return Window.partitionBy(*keys).orderBy("year")


def trailing(n: int, keys=SERIES) -> Window:
    return series_window(keys).rowsBetween(1 - n, 0)


def group_stats(df: DataFrame, keys, **aggs) -> DataFrame:
    """Join the aggregates ``aggs`` (name -> Column) over ``keys`` back to every row."""
    keys = list(keys)
    stats = df.groupBy(*keys).agg(*[c.alias(n) for n, c in aggs.items()])
    return df.join(stats, keys, "left")


# --------------------------------------------------------------- full


def full_clean(panel: DataFrame, recent: int = 2010, policy: int = 2005) -> DataFrame:
    """Gap filling and time features of the full profile (one row per panel row)."""
    df = panel.select("region", "crop", "year", "area_ha", "production_kg", "yield_kg_ha")
    df = group_median_fill(df, "area_ha", SERIES)
    df = df.withColumn("area_missing_flag", F.col("area_ha").isNull().cast("int"))
    area_median = column_medians(df, ["area_ha"], finite_only=False)
    df = attach_one_row(df, df.agg(F.min("year").alias("_first_year")).crossJoin(area_median))
    return df.select(
        "region",
        "crop",
        "year",
        F.coalesce("area_ha", "_median_area_ha").alias("area_ha"),
        F.coalesce("production_kg", F.lit(0.0)).alias("production_kg"),
        F.coalesce("yield_kg_ha", F.lit(0.0)).alias("yield_kg_ha"),
        "area_missing_flag",
        (F.col("year") - F.col("_first_year")).cast("int").alias("year_since_start"),
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
        (F.col("year") >= recent).cast("int").alias("is_recent"),
        (F.col("year") >= policy).cast("int").alias("post_policy"),
    )


def full_baselines(clean: DataFrame) -> DataFrame:
    """Region, crop and series mean yields, the anomaly, ratio and label."""
    y = F.col("yield_kg_ha")
    df = group_stats(
        clean, ["region"], regional_avg_yield=F.avg(y), _region_sd=F.stddev_samp(y)
    )
    df = group_stats(df, ["crop"], crop_avg_yield=F.avg(y))
    df = df.withColumn("region_crop_avg_yield", F.avg(y).over(Window.partitionBy(*SERIES)))
    anomaly = F.coalesce(
        safe_div(y - F.col("regional_avg_yield"), F.col("_region_sd")), F.lit(0.0)
    )
    return (
        df.withColumn("yield_anomaly", anomaly)
        .withColumn("yield_deviation_from_crop", y - F.col("crop_avg_yield"))
        .withColumn("yield_ratio", safe_div(y, F.col("regional_avg_yield"), default=1.0))
        .withColumn("risk_label", risk_label("yield_anomaly"))
        .drop("_region_sd")
    )


def _growth_or_zero(col: str) -> F.Column:
    prev = F.lag(col).over(series_window())
    return F.when(prev.isNull() | (prev == 0), F.lit(0.0)).otherwise(F.col(col) / prev - 1)


def full_windows(df: DataFrame) -> DataFrame:
    """Growth, rolling, stability and running-count features along each series."""
    y = F.col("yield_kg_ha")
    return (
        df.withColumn("yield_growth_rate", _growth_or_zero("yield_kg_ha"))
        .withColumn("production_growth_rate", _growth_or_zero("production_kg"))
        .withColumn("area_growth_rate", _growth_or_zero("area_ha"))
        .withColumn("yield_trend_direction", F.signum("yield_growth_rate").cast("int"))
        .withColumn("rolling_yield_3yr", F.avg(y).over(trailing(3)))
        .withColumn("rolling_yield_5yr", F.avg(y).over(trailing(5)))
        .withColumn("rolling_production_3yr", F.avg("production_kg").over(trailing(3)))
        .withColumn(
            "yield_stability", F.coalesce(F.stddev_samp(y).over(trailing(3)), F.lit(0.0))
        )
        .withColumn(
            "productive_years",
            F.sum((y > 0).cast("bigint")).over(
                series_window().rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
    )


def full_efficiency(df: DataFrame) -> DataFrame:
    """Land efficiency and production shares (needs ``regional_avg_yield``)."""
    p, a = F.col("production_kg"), F.col("area_ha")
    df = df.withColumn("area_efficiency", safe_div(p, a, default=0.0)).withColumn(
        "production_area_ratio", safe_div(p, a * F.col("regional_avg_yield"), default=0.0)
    )
    df = group_stats(df, ["region"], _region_eff=F.avg("area_efficiency"))
    # One row per calendar year: small enough to send to every row, whose number per year isn't.
    totals = df.groupBy("year").agg(F.sum(p).alias("_year_total"))
    df = df.join(F.broadcast(totals), "year", "left")
    df = group_stats(df, ["region", "year"], _region_year_total=F.sum(p))
    return (
        df.withColumn(
            "relative_efficiency",
            safe_div(F.col("area_efficiency"), F.col("_region_eff"), default=1.0),
        )
        .withColumn("region_production_share", safe_div(p, F.col("_year_total"), default=0.0))
        .withColumn(
            "crop_share_in_region", safe_div(p, F.col("_region_year_total"), default=0.0)
        )
        .drop("_region_eff", "_year_total", "_region_year_total")
    )


def bounded_warning_score(df: DataFrame, weights=FULL_SCORE_WEIGHTS) -> DataFrame:
    """``early_warning_score`` in [0, 1] from four min-max scaled terms.

    Terms: minus the anomaly clipped to [-3, 3], minus the yield growth
    clipped to [-2, 2], minus the 3-row mean yield, and the stability.  Each
    is scaled by its observed range over all rows (0.5 when constant).
    """
    terms = {
        "_t_a": -clip("yield_anomaly", -3.0, 3.0),
        "_t_g": -clip("yield_growth_rate", -2.0, 2.0),
        "_t_r": -F.col("rolling_yield_3yr"),
        "_t_s": F.col("yield_stability"),
    }
    df = df.select("*", *[c.alias(n) for n, c in terms.items()])
    extremes = df.agg(
        *[F.min(n).alias(f"{n}_lo") for n in terms] + [F.max(n).alias(f"{n}_hi") for n in terms]
    )
    df = attach_one_row(df, extremes)

    def mm(n):
        lo, hi = F.col(f"{n}_lo"), F.col(f"{n}_hi")
        return F.when(hi == lo, F.lit(0.5)).otherwise((F.col(n) - lo) / (hi - lo))

    score = None
    for w, n in zip(weights, terms):
        term = F.lit(float(w)) * mm(n)
        score = term if score is None else score + term
    drop = list(terms) + [f"{n}_lo" for n in terms] + [f"{n}_hi" for n in terms]
    return df.withColumn("early_warning_score", score).drop(*drop)


def full_measures(clean: DataFrame) -> DataFrame:
    """All full-profile features but codes and the warning score, for every cleaned row."""
    return full_efficiency(full_windows(full_baselines(clean)))


def full_features(clean: DataFrame) -> DataFrame:
    """All full-profile features (without codes) for every cleaned row."""
    return bounded_warning_score(full_measures(clean))


# ------------------------------------------------------------ compact


def growth(cur: F.Column, prev: F.Column) -> F.Column:
    """value / previous - 1: NULL without a previous value and for 0/0, +-inf after a zero."""
    return (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when((prev == 0) & (cur == 0), F.lit(None).cast("double"))
        .when((prev == 0) & (cur > 0), F.lit(float("inf")))
        .when(prev == 0, F.lit(float("-inf")))
        .otherwise(cur / prev - 1)
    )


def linear_warning_score(weights=COMPACT_SCORE_WEIGHTS) -> F.Column:
    """The unbounded warning score; missing terms count as 0."""
    terms = ("yield_anomaly", "yield_growth_rate", "rolling_yield_trend")
    return reduce(add, [F.lit(float(w)) * F.coalesce(t, F.lit(0.0)) for w, t in zip(weights, terms)])


def compact_prepare(panel: DataFrame) -> DataFrame:
    """Steps 1-2 of the compact profile: median-fill the measures, drop idle rows."""
    df = panel.select("region", "crop", "year", "area_ha", "production_kg", "yield_kg_ha")
    df = median_fill(df, ["area_ha", "production_kg", "yield_kg_ha"])
    idle = F.col("yield_kg_ha").eqNullSafe(0.0) & F.col("production_kg").eqNullSafe(0.0)
    return df.filter(~idle)


def compact_derive(prepared: DataFrame, weights=COMPACT_SCORE_WEIGHTS) -> DataFrame:
    """Steps 3-4: series and group features, and the linear warning score."""
    y = F.col("yield_kg_ha")
    previous = {c: F.lag(c).over(series_window()) for c in ("yield_kg_ha", "production_kg")}
    df = prepared.withColumn("yield_growth_rate", growth(y, previous["yield_kg_ha"]))
    df = df.withColumn("production_growth_rate", growth(F.col("production_kg"), previous["production_kg"]))
    df = df.withColumn("rolling_yield_trend", F.avg(y).over(trailing(3)))
    df = df.withColumn("yield_stability", F.stddev_samp(y).over(trailing(3)))
    eff = safe_div(F.col("production_kg"), F.col("area_ha"))
    df = df.withColumn("area_efficiency", eff).withColumn("production_area_ratio", eff)
    df = group_stats(df, ["region"], regional_avg_yield=F.avg(y), _region_sd=F.stddev_samp(y))
    df = group_stats(df, ["crop"], crop_avg_yield=F.avg(y))
    df = df.withColumn(
        "yield_anomaly", safe_div(y - F.col("regional_avg_yield"), F.col("_region_sd"))
    )
    return df.withColumn("early_warning_score", linear_warning_score(weights)).drop("_region_sd", "yield_kg_ha")


def compact_finish(derived: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Step 5 and coding: median-fill every feature, add codes and the label."""
    filled = median_fill(derived, list(COMPACT_MEASURES))
    codes_region = dictionary.filter(F.col("field") == "region").select(
        F.col("value").alias("region"), F.col("code").alias("region_code")
    )
    codes_crop = dictionary.filter(F.col("field") == "crop").select(
        F.col("value").alias("crop"), F.col("code").alias("crop_code")
    )
    out = filled.join(codes_region, "region", "inner").join(codes_crop, "crop", "inner")
    out = out.withColumn("risk_label", risk_label("yield_anomaly"))
    return out.select(*COMPACT_FEATURES, "risk_label", "region", "crop")
