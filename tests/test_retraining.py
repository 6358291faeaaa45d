"""Forecasts, revised classes and serving from saved files; small models keep the tests short."""

import datetime as dt

from pyspark.sql import functions as F

from cropsentinel.operators.features import FULL_FEATURES
from cropsentinel.plans import profiles, serving


def test_feature_summary_by_hand(spark):
    table = spark.createDataFrame([(1, 1.004), (2, 2.0), (None, 4.0)], "a int, b double").withColumn("c", F.lit(None).cast("double"))
    got = {r.feature: tuple(r)[1:] for r in profiles.describe_feature_table(spark, "", table, ["a", "b", "c"]).collect()}
    assert got == {"a": (1.5, 0.71, 1.0, 2.0), "b": (2.33, 1.53, 1.0, 4.0), "c": (None,) * 4}


def test_feature_summary_covers_every_feature(spark, sf_dir):
    assert {r.feature for r in profiles.describe_feature_table(spark, sf_dir).collect()} == set(FULL_FEATURES)
