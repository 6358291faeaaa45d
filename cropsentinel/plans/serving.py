"""Serving risk predictions: donor lookups, model inputs, answers and grids.

Requests name a (year, region, crop).  A request is accepted when all three
are set and the names are known to the compact history (exact,
case-sensitive).  Its model input takes the codes and year of the request
and the other 12 features from a donor history row chosen by the fallback
lookup.  Rejected requests are quarantined with their reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.functions.labels import alert_color, risk_name
from cropsentinel.functions.numeric import finite_or_null
from cropsentinel.operators.features import COMPACT_FEATURES, COMPACT_MEASURES
from cropsentinel.operators.impute import attach_one_row, column_medians
from cropsentinel.operators.lookup import fallback_donors, nearest_year
from cropsentinel.operators.nearest_change import nearest_lower_class
from cropsentinel.operators.neighbours import neighbours
from cropsentinel.operators.trees import score_wide
from cropsentinel.plans.features import compact_table
from cropsentinel.plans.models import stored_models
from cropsentinel.session import job_dir, materialize, table_path
from cropsentinel.sources.boundaries import read_outlines
from cropsentinel.sources.requests import (
    SCENARIO_INPUTS,
    clean_requests,
    read_requests,
    read_scenarios,
    trim_names,
)



def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated requests with trimmed names."""
    return clean_requests(read_requests(spark, table_path(data_dir, "risk_requests")))


def _complete(df: DataFrame) -> DataFrame:
    return df.filter(
        F.col("year").isNotNull() & F.col("region").isNotNull() & F.col("crop").isNotNull()
    )


def nearest_year_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each request, the nearest history year of its own series (no distance limit)."""
    history, _ = compact_table(spark, data_dir)
    reqs = _complete(requests(spark, data_dir))
    keys = reqs.select("region", "crop", "year").distinct()
    near = nearest_year(keys, history.select("region", "crop", "year"), ["region", "crop"])
    return reqs.join(near, ["region", "crop", "year"]).select(
        "request_id",
        "region",
        "crop",
        "year",
        "donor_year",
        F.abs(F.col("donor_year") - F.col("year")).cast("int").alias("distance"),
    )


def fallback_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donor row of each complete request: its series, else its region, else any row."""
    history, _ = compact_table(spark, data_dir)
    reqs = _complete(requests(spark, data_dir))
    donors = fallback_donors(reqs, history)
    return reqs.join(donors, ["region", "crop", "year"]).select(
        "request_id", "match_tier", "donor_region", "donor_crop", "donor_year"
    )


def classify(reqs: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add region and crop codes and ``reject_reason`` (NULL when accepted)."""
    regions = dictionary.filter(F.col("field") == "region").select(
        F.col("value").alias("region"), F.col("code").alias("region_code")
    )
    crops = dictionary.filter(F.col("field") == "crop").select(
        F.col("value").alias("crop"), F.col("code").alias("crop_code")
    )
    coded = reqs.join(regions, "region", "left").join(crops, "crop", "left")
    reason = (
        F.when(
            F.col("year").isNull() | F.col("region").isNull() | F.col("crop").isNull(),
            F.lit("missing_field"),
        )
        .when(F.col("region_code").isNull(), F.lit("unknown_region"))
        .when(F.col("crop_code").isNull(), F.lit("unknown_crop"))
    )
    return coded.withColumn("reject_reason", reason)


def donor_inputs(keys: DataFrame, history: DataFrame, donors: DataFrame | None = None) -> DataFrame:
    """Model inputs per distinct request key: donor features, NULL or non-finite values filled.

    The donors are those of the fallback lookup unless others are given.
    Output: region, crop, year, match_tier and the 12 non-key features.
    """
    donors = fallback_donors(keys, history) if donors is None else donors
    features = history.select(
        F.col("region").alias("donor_region"),
        F.col("crop").alias("donor_crop"),
        F.col("year").alias("donor_year"),
        *COMPACT_MEASURES,
    )
    joined = donors.join(features, ["donor_region", "donor_crop", "donor_year"])
    # Donor values come from history rows, so fill values are needed only if
    # the history itself has a missing or non-finite feature.
    missing = reduce(lambda a, b: a | b, [finite_or_null(c).isNull() for c in COMPACT_MEASURES])
    gaps = history.agg(F.count_if(missing)).first()[0]
    if not gaps:
        return joined.select("region", "crop", "year", "match_tier", *COMPACT_MEASURES)
    joined = attach_one_row(joined, column_medians(history, COMPACT_MEASURES))
    return joined.select(
        "region",
        "crop",
        "year",
        "match_tier",
        *[F.coalesce(finite_or_null(c), F.col(f"_median_{c}")).alias(c) for c in COMPACT_MEASURES],
    )


def autofill(reqs: DataFrame, history: DataFrame, dictionary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted requests with their 15-feature model input, and the rejected requests."""
    # Keys, answers and rejects all come from here: read and deduplicate the log once.
    classified = materialize(classify(reqs, dictionary))
    accepted = classified.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = classified.filter(F.col("reject_reason").isNotNull())
    keys = materialize(accepted.select("region", "crop", "year").distinct())
    inputs = donor_inputs(keys, history)
    filled = accepted.join(inputs, ["region", "crop", "year"])
    return filled, rejected


def autofill_model_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 15-feature model input of each accepted request; rejections are quarantined."""
    history, dictionary = compact_table(spark, data_dir)
    filled, rejected = autofill(requests(spark, data_dir), history, dictionary)
    out = job_dir(spark, "autofill_model_inputs")
    rejected.write.parquet(f"{out}/quarantine")
    return filled.select(
        "request_id", "region", "crop", "region_code", "crop_code", "year", *COMPACT_MEASURES
    )


def feature_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted request's model input as (position, feature, value) rows."""
    inputs = autofill_model_inputs(spark, data_dir)
    pairs = ", ".join(
        f"{i + 1}, '{f}', CAST(`{f}` AS DOUBLE)" for i, f in enumerate(COMPACT_FEATURES)
    )
    return inputs.selectExpr(
        "request_id",
        f"stack({len(COMPACT_FEATURES)}, {pairs}) AS (position, feature, value)",
    ).select("request_id", F.col("position").cast("int"), "feature", "value")


def _answer(filled: DataFrame, models, keep: Sequence[str]) -> DataFrame:
    scored = score_wide(filled, models, COMPACT_FEATURES, keep)
    return scored.withColumnRenamed("boosted_prediction", "boosted_risk").withColumnRenamed(
        "forest_prediction", "forest_risk"
    ).withColumn("risk_category", risk_name("boosted_risk"))


ANSWER_COLUMNS = (
    "request_id",
    "session_id",
    "requested_at",
    "region",
    "crop",
    "year",
    "match_tier",
    "boosted_risk",
    "forest_risk",
    "risk_category",
)


def answer_requests(reqs: DataFrame, history: DataFrame, dictionary: DataFrame, models) -> tuple[DataFrame, DataFrame]:
    """Answers for accepted requests (both models) and the rejected requests.

    A model input depends only on the request's (region, crop, year), so each
    distinct key is scored once and the answers are joined back to the
    requests; a key asked about many times costs one scoring.
    """
    # Keys, answers and rejects all come from here: read and deduplicate the log once.
    classified = materialize(classify(reqs, dictionary))
    accepted = classified.filter(F.col("reject_reason").isNull()).drop("reject_reason")
    rejected = classified.filter(F.col("reject_reason").isNotNull())
    # Distinct request keys are bounded by series x requested years.
    keys = materialize(accepted.select("region", "crop", "year", "region_code", "crop_code").distinct())
    inputs = keys.join(donor_inputs(keys.select("region", "crop", "year"), history), ["region", "crop", "year"])
    per_key = _answer(inputs, models, ["region", "crop", "year", "match_tier"])
    answers = accepted.join(per_key, ["region", "crop", "year"]).select(*ANSWER_COLUMNS)
    return answers, rejected


def serve_risk_requests(
    spark: SparkSession, data_dir: str, models_path: str | None = None, saved: str | None = None
) -> DataFrame:
    """Answer every logged request with both models; write answers and quarantine.

    ``models_path`` names a node table that training saved, to use instead of the
    given one.  ``saved`` names the folder of a whole training run: its labeled
    table, dictionary and models are then read, and nothing is rebuilt.
    """
    history, dictionary = compact_table(spark, data_dir, saved)
    models_path = models_path or (f"{saved}/model_nodes" if saved else None)
    answers, rejected = answer_requests(
        requests(spark, data_dir), history, dictionary, stored_models(spark, data_dir, models_path=models_path)
    )
    out = job_dir(spark, "serve_risk_requests")
    rejected.write.parquet(f"{out}/quarantine")
    answers.write.parquet(f"{out}/answers")
    return spark.read.parquet(f"{out}/answers")


def request_outcomes_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel, how many requests were answered by each tier or rejected and why."""
    history, dictionary = compact_table(spark, data_dir)
    key = ["region", "crop", "year"]
    # Equal requests of a channel end alike, so they are counted before anything is looked up.
    asked = classify(requests(spark, data_dir), dictionary).groupBy("channel", *key, "reject_reason")
    asked = materialize(asked.agg(F.count(F.lit(1)).alias("requests")))
    accepted = asked.filter(F.col("reject_reason").isNull())
    donors = fallback_donors(accepted.select(*key).distinct(), history)
    tiers = accepted.join(donors.select(*key, "match_tier"), key)
    outcomes = tiers.select("channel", F.col("match_tier").alias("outcome"), "requests").unionByName(
        asked.filter(F.col("reject_reason").isNotNull()).select("channel", F.col("reject_reason").alias("outcome"), "requests")
    )
    counts = outcomes.groupBy("channel", "outcome").agg(F.sum("requests").alias("requests"))
    totals = counts.groupBy("channel").agg(F.sum("requests").alias("_total"))
    return counts.join(totals, "channel").select(
        "channel",
        "outcome",
        F.col("requests").cast("bigint"),
        (F.col("requests") / F.col("_total")).alias("share"),
    )


def answer_from_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer requests about crops their region never grew from neighbouring regions that grow them.

    The donor is the neighbours' row of the crop with the nearest year (ties: the
    earlier year, then the first region).  Without one, another crop of the own
    region stands in, as in the usual lookup.
    """
    history, dictionary = compact_table(spark, data_dir)
    classified = materialize(classify(requests(spark, data_dir), dictionary))
    accepted = classified.filter(F.col("reject_reason").isNull())
    key = ["region", "crop", "year"]
    keys = materialize(accepted.select(*key, "region_code", "crop_code").distinct())
    own = materialize(fallback_donors(keys, history).filter(F.col("match_tier") == "region"))
    borders = neighbours(read_outlines(spark, table_path(data_dir, "region_outlines")))
    growers = history.select(F.col("region").alias("neighbour"), "crop", F.col("year").alias("_year"))
    distance = F.struct(F.abs(F.col("_year") - F.col("year")), F.col("_year").alias("year"), F.col("neighbour").alias("region"))
    near = own.select(*key).join(borders, "region").join(growers, ["neighbour", "crop"]).groupBy(*key).agg(F.min(distance).alias("_near"))
    found = F.col("_near").isNotNull()
    donors = materialize(own.join(near, key, "left").select(
        *key,
        F.when(found, "neighbour").otherwise(F.col("match_tier")).alias("match_tier"),
        F.when(found, F.col("_near.region")).otherwise(F.col("donor_region")).alias("donor_region"),
        F.when(found, F.col("crop")).otherwise(F.col("donor_crop")).alias("donor_crop"),
        F.when(found, F.col("_near.year")).otherwise(F.col("donor_year")).alias("donor_year"),
    ))
    inputs = keys.join(donor_inputs(keys, history, donors), key)
    scored = _answer(inputs, stored_models(spark, data_dir), key)
    return accepted.select("request_id", *key).join(donors, key).join(scored, key).select(
        "request_id", *key, "match_tier", "donor_region", "donor_crop", "donor_year", "boosted_risk", "forest_risk", "risk_category"
    )


# ----------------------------------------------------------------- grids


def grid_cells(spark: SparkSession, history: DataFrame, years: Sequence[int]) -> DataFrame:
    """Every distinct region x every distinct crop of the history x each year."""
    year_df = spark.createDataFrame([(int(y),) for y in sorted(set(years))], "year int")
    regions = history.select("region").distinct()
    crops = history.select("crop").distinct()
    # The output is by definition every region-crop pair; the year list is an argument.
    return regions.crossJoin(F.broadcast(year_df)).crossJoin(crops).select("region", "crop", "year")


def request_grid(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023,)) -> DataFrame:
    """Every region and crop combination of the history for the requested years."""
    history, _ = compact_table(spark, data_dir)
    return grid_cells(spark, history, years)


def risk_grid(
    spark: SparkSession, data_dir: str, years: Sequence[int] = (2023,), region: str | None = None
) -> DataFrame:
    """Both models' predictions for every grid cell, or those of one region, materialized."""
    history, dictionary = compact_table(spark, data_dir)
    cells = grid_cells(spark, history, years)
    if region is not None:
        cells = cells.filter(F.col("region") == region)
    filled, _ = autofill(cells, history, dictionary)
    scored = _answer(filled, stored_models(spark, data_dir), ["region", "crop", "year"])
    return materialize(
        scored.select(
            "region",
            "crop",
            "year",
            "boosted_risk",
            "forest_risk",
            F.col("boosted_risk").alias("risk_level"),
            "risk_category",
        )
    )


def predict_risk_grid(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023,)) -> DataFrame:
    """Predict every region x crop cell for the chosen years; write the grid per year."""
    grid = risk_grid(spark, data_dir, years)
    grid.write.partitionBy("year").parquet(f"{job_dir(spark, 'predict_risk_grid')}/grid")
    return grid


def nearest_lower_risk(spark: SparkSession, data_dir: str, years: Sequence[int] = (2023,)) -> DataFrame:
    """For every cell predicted at risk, the smallest change of each single input that lowers the class."""
    history, dictionary = compact_table(spark, data_dir)
    filled, _ = autofill(grid_cells(spark, history, years), history, dictionary)
    (model,) = stored_models(spark, data_dir, ("boosted",))
    return nearest_lower_class(
        filled, model, ["region", "crop", "year"], COMPACT_MEASURES, not_negative=("area_ha", "production_kg")
    )


# -------------------------------------------------------------- scenarios


def scenario_defaults_row(history: DataFrame) -> DataFrame:
    """Year bounds, the default year and the exact median of each of the 12 inputs."""
    meds = column_medians(history, SCENARIO_INPUTS)
    years = history.agg(
        F.min("year").cast("int").alias("year_min"),
        F.max("year").cast("int").alias("year_max"),
        F.max("year").cast("int").alias("default_year"),
    )
    return years.crossJoin(meds).select(
        "year_min", "year_max", "default_year", *[F.col(f"_median_{c}").alias(c) for c in SCENARIO_INPUTS]
    )


def scenario_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """The values a what-if form starts from."""
    history, _ = compact_table(spark, data_dir)
    return scenario_defaults_row(history)


def score_scenarios(spark: SparkSession, data_dir: str, models_path: str | None = None) -> DataFrame:
    """Score what-if scenarios with the primary model; unset inputs take the defaults.

    Derived features are used as entered, not recomputed.  Scenarios with an
    unknown name, a year outside the history or a negative area or
    production are quarantined with the reason.
    """
    history, dictionary = compact_table(spark, data_dir)
    defaults = scenario_defaults_row(history).select(
        "year_min", "year_max", "default_year", *[F.col(c).alias(f"_d_{c}") for c in SCENARIO_INPUTS]
    )
    raw = trim_names(read_scenarios(spark, table_path(data_dir, "scenarios")))
    filled = attach_one_row(raw, defaults).select(
        "scenario_id",
        "region",
        "crop",
        F.coalesce("year", "default_year").alias("year"),
        "year_min",
        "year_max",
        *[F.coalesce(c, f"_d_{c}").alias(c) for c in SCENARIO_INPUTS],
    )
    regions = dictionary.filter(F.col("field") == "region").select(
        F.col("value").alias("region"), F.col("code").alias("region_code")
    )
    crops = dictionary.filter(F.col("field") == "crop").select(
        F.col("value").alias("crop"), F.col("code").alias("crop_code")
    )
    coded = filled.join(regions, "region", "left").join(crops, "crop", "left")
    reason = (
        F.when(F.col("region_code").isNull(), F.lit("unknown_region"))
        .when(F.col("crop_code").isNull(), F.lit("unknown_crop"))
        .when(
            (F.col("year") < F.col("year_min")) | (F.col("year") > F.col("year_max")),
            F.lit("year_out_of_range"),
        )
        .when(F.col("area_ha") < 0, F.lit("negative_area"))
        .when(F.col("production_kg") < 0, F.lit("negative_production"))
    )
    coded = coded.withColumn("reject_reason", reason)
    out = job_dir(spark, "score_scenarios")
    coded.filter(F.col("reject_reason").isNotNull()).write.parquet(f"{out}/quarantine")
    accepted = coded.filter(F.col("reject_reason").isNull())
    models = stored_models(spark, data_dir, ("boosted",), models_path)
    scored = score_wide(accepted, models, COMPACT_FEATURES, ["scenario_id"])
    return scored.select(
        "scenario_id",
        F.col("boosted_prediction").alias("risk_level"),
        risk_name("boosted_prediction").alias("risk_name"),
        alert_color("boosted_prediction").alias("alert_color"),
    )
