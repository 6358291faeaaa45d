"""Category dictionaries: names to 0-based codes in code-point order.

Spark compares strings by their UTF-8 bytes, which is Unicode code-point
order, so 'B' sorts before 'a'.  Codes are positions among the distinct
names, computed with ``rank_within`` so that a large name domain is ranked
across many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cropsentinel.operators.ordering import rank_within


def category_dictionary(df: DataFrame, fields: Sequence[str] = ("region", "crop")) -> DataFrame:
    """One row per (field, value, code) over the distinct non-NULL values of each field."""
    values = None
    for f in fields:
        part = df.select(F.lit(f).alias("field"), F.col(f).cast("string").alias("value")).filter(
            F.col("value").isNotNull()
        )
        values = part if values is None else values.unionByName(part)
    distinct = values.distinct()
    ranked = rank_within(distinct, ["field"], [F.col("value")], name="_pos")
    return ranked.select("field", "value", (F.col("_pos") - 1).cast("int").alias("code"))


def encode(
    df: DataFrame,
    dictionary: DataFrame,
    fields: Sequence[str] = ("region", "crop"),
    how: str = "left",
) -> DataFrame:
    """Add ``<field>_code`` columns by joining the dictionary (NULL when unseen)."""
    out = df
    for f in fields:
        codes = dictionary.filter(F.col("field") == f).select(
            F.col("value").alias(f), F.col("code").alias(f"{f}_code")
        )
        out = out.join(codes, f, how)
    return out
