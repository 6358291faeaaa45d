"""The crop production panel: raw workbook rows and their typed form.

Raw rows carry numbers as text.  ``type_rows`` applies the ingest rules:
names lose edge white space (space, tab, no-break space) but keep inner
text and case; numeric cells are parsed by ``parse_number``; non-finite
values, also in the two precomputed publisher columns, become NULL.  A row
has a usable key when its year is set and its trimmed region and crop are
non-empty; other rows are quarantined with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.functions.numeric import finite_or_null, parse_number, strip_ws

RAW_PANEL_SCHEMA = T.StructType(
    [
        T.StructField("region", T.StringType()),
        T.StructField("crop", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("area_ha", T.StringType()),
        T.StructField("production_kg", T.StringType()),
        T.StructField("yield_kg_ha", T.StringType()),
        T.StructField("region_growth_rate", T.DoubleType()),
        T.StructField("crop_trend", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("sheet_row", T.IntegerType()),
        T.StructField("reported_at", T.TimestampNTZType()),
        T.StructField("notes", T.StringType()),
    ]
)

MEASURES = ("area_ha", "production_kg", "yield_kg_ha")
PUBLISHER_COLUMNS = ("region_growth_rate", "crop_trend")
KEY = ("region", "crop", "year")
RELEASE_ORDER = ("reported_at", "source_file", "sheet_row")

PANEL_COLUMNS = (
    "region",
    "crop",
    "year",
    "area_ha",
    "production_kg",
    "yield_kg_ha",
    "region_growth_rate",
    "crop_trend",
    "source_file",
    "sheet_row",
    "reported_at",
    "notes",
)

PANEL_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.DoubleType() if f.name in MEASURES else f.dataType)
        for f in RAW_PANEL_SCHEMA.fields
    ]
)


def read_raw_panel(spark: SparkSession, path: str) -> DataFrame:
    """Read raw workbook rows under the declared raw schema."""
    return spark.read.schema(RAW_PANEL_SCHEMA).parquet(path)


def missing_key_reason() -> Column:
    """Why a raw row has no usable key, or NULL when the key is usable."""
    region, crop = strip_ws("region"), strip_ws("crop")
    return (
        F.when(F.col("year").isNull(), F.lit("missing_year"))
        .when(F.col("region").isNull() | (region == ""), F.lit("missing_region"))
        .when(F.col("crop").isNull() | (crop == ""), F.lit("missing_crop"))
    )


def type_rows(raw: DataFrame) -> DataFrame:
    """Apply the ingest rules to raw rows (no rows are removed)."""
    exprs = []
    for name in PANEL_COLUMNS:
        if name in ("region", "crop"):
            exprs.append(strip_ws(name).alias(name))
        elif name in MEASURES:
            exprs.append(parse_number(name).alias(name))
        elif name in PUBLISHER_COLUMNS:
            exprs.append(finite_or_null(name).alias(name))
        else:
            exprs.append(F.col(name))
    return raw.select(*exprs)


def split_usable(raw: DataFrame, collapse_repeats: bool = True) -> tuple[DataFrame, DataFrame]:
    """Typed rows with a usable key, and the quarantined raw rows with a reason.

    With ``collapse_repeats`` exact repeats (a workbook loaded twice) collapse
    to one row with a hash ``distinct``.  Jobs that keep only the latest
    release per key can skip it: identical repeats tie and collapse there.
    """
    flagged = raw.withColumn("quarantine_reason", missing_key_reason())
    usable = type_rows(flagged.filter(F.col("quarantine_reason").isNull()))
    if collapse_repeats:
        usable = usable.distinct()
    rejected = flagged.filter(F.col("quarantine_reason").isNotNull())
    return usable, rejected
