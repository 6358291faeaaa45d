"""Yield statistics over revised figures: alerts per release, and baselines that take changes.

A key (region, crop, year) holds one figure at a time: that of its latest
release.  A new release therefore changes the sums of its region by adding one
figure and taking another away, so statistics as of every release follow from
running sums of such changes, without building the panel as of each date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.functions.numeric import safe_div
from cropsentinel.operators.revisions import latest_per_key
from cropsentinel.sources.panel import KEY, PANEL_SCHEMA

RELEASE_SCHEMA = T.StructType([
    PANEL_SCHEMA[c] for c in (*KEY, "reported_at", "source_file", "sheet_row", "yield_kg_ha")
])

#: An alert needs a yield this many standard deviations away from its region's mean, or further.
ALERT_BELOW = -1.5


def yield_alerts(releases: DataFrame, below: float = ALERT_BELOW) -> DataFrame:
    """Released yields in the high-risk range of what was known of their region on that date.

    For each release date of a region, the figures released then are compared
    with mean and sample deviation of all its current non-NULL figures as of that
    date.  ``releases`` may hold repeated rows, in any order.
    """
    at_release = [*KEY, "reported_at"]
    figures = latest_per_key(releases.select(*RELEASE_SCHEMA.fieldNames()), keys=at_release).select(
        *at_release, "yield_kg_ha"
    )
    # Distances from a fixed centre keep the squares small, so that their sums stay exact enough.
    centres = figures.groupBy("region").agg(F.avg("yield_kg_ha").alias("_centre"))
    now = F.col("_distance")
    before = F.lag(now).over(Window.partitionBy(*KEY).orderBy("reported_at"))
    placed = figures.join(centres, "region").withColumn("_distance", F.col("yield_kg_ha") - F.col("_centre"))
    placed = placed.withColumn("_before", before)

    def change(of) -> F.Column:
        return F.sum(F.coalesce(of(now), F.lit(0.0)) - F.coalesce(of(F.col("_before")), F.lit(0.0)))

    changes = placed.groupBy("region", "reported_at").agg(
        change(lambda x: F.when(x.isNotNull(), 1.0)).alias("_n"),
        change(lambda x: x).alias("_sum"),
        change(lambda x: x * x).alias("_squares"),
    )
    until = Window.partitionBy("region").orderBy("reported_at").rowsBetween(Window.unboundedPreceding, 0)
    known = changes.select("region", "reported_at", *[F.sum(c).over(until).alias(c) for c in ("_n", "_sum", "_squares")])
    mean = safe_div("_sum", "_n")
    variance = safe_div(F.col("_squares") - mean * F.col("_sum"), F.col("_n") - 1)
    judged = placed.join(known, ["region", "reported_at"]).withColumn(
        "yield_anomaly", safe_div(now - mean, F.sqrt(F.greatest(variance, F.lit(0.0))))
    )
    return judged.filter(F.col("yield_anomaly") < below).select(*at_release, "yield_kg_ha", "yield_anomaly")


#: Sums of yields and of their squares are decimals: what is taken away again leaves no rounding behind.
BASELINE_SUMS = T.StructType([
    T.StructField("level", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("crop", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("total", T.DecimalType(38, 6)),
    T.StructField("squares", T.DecimalType(38, 9)),
])


def baseline_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """What the baselines' sums gain when the figures ``before`` are replaced by those ``after``.

    Both hold one row per key; a NULL yield counts as 0.
    """
    rows = after.select(*KEY, "yield_kg_ha", F.lit(1).alias("_sign")).unionByName(
        before.select(*KEY, "yield_kg_ha", F.lit(-1).alias("_sign"))
    )
    none = F.lit("")
    groups = F.explode(F.array(
        F.struct(F.lit("region").alias("level"), F.col("region"), none.alias("crop")),
        F.struct(F.lit("crop").alias("level"), none.alias("region"), F.col("crop")),
        F.struct(F.lit("series").alias("level"), F.col("region"), F.col("crop")),
    )).alias("_group")
    figure = F.coalesce("yield_kg_ha", F.lit(0.0)).cast(T.DecimalType(20, 6))
    sums = (
        rows.select(groups, "_sign", figure.alias("_y"))
        .groupBy("_group.level", "_group.region", "_group.crop")
        .agg(
            F.sum("_sign").alias("rows"),
            F.sum(F.col("_y") * F.col("_sign")).alias("total"),
            F.sum(F.col("_y") * F.col("_y") * F.col("_sign")).alias("squares"),
        )
    )
    return sums.select(*[F.col(f.name).cast(f.dataType) for f in BASELINE_SUMS])


def baselines(changes: DataFrame) -> DataFrame:
    """Rows, mean and sample deviation of the yields of each group, from all changes to its sums."""
    sums = changes.groupBy("level", "region", "crop").agg(
        *[F.sum(c).alias(c) for c in ("rows", "total", "squares")]
    ).filter(F.col("rows") > 0)
    n, total = F.col("rows").cast("double"), F.col("total").cast("double")
    spread = F.greatest(F.col("squares").cast("double") - total * total / n, F.lit(0.0))
    return sums.select(
        "level", "region", "crop", "rows", (total / n).alias("mean_yield"), F.sqrt(safe_div(spread, n - 1)).alias("yield_std")
    )
