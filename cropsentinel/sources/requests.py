"""The prediction request log and the what-if scenario submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.functions.numeric import strip_ws

REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("channel", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("crop", T.StringType()),
    ]
)

SCENARIO_INPUTS = (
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

SCENARIO_SCHEMA = T.StructType(
    [
        T.StructField("scenario_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("submitted_at", T.TimestampNTZType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("region", T.StringType()),
        T.StructField("crop", T.StringType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in SCENARIO_INPUTS]
)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REQUEST_SCHEMA).parquet(path)


def clean_requests(raw: DataFrame) -> DataFrame:
    """One row per request_id, names trimmed.

    Redeliveries are identical rows, so a hash ``distinct`` removes them with
    map-side partial aggregation.
    """
    return (
        raw.distinct()
        .withColumn("region", strip_ws("region"))
        .withColumn("crop", strip_ws("crop"))
    )


def read_scenarios(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SCENARIO_SCHEMA).parquet(path)


def trim_names(df: DataFrame) -> DataFrame:
    return df.withColumn("region", strip_ws("region")).withColumn("crop", strip_ws("crop"))
