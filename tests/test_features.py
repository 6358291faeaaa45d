"""The full-profile worked example: six rows with hand-computed features."""

import math

import pytest
from pyspark.sql import functions as F

from cropsentinel.operators import features as feat
from cropsentinel.operators.impute import median_fill

# A made-up six-row panel for the test.
PANEL = [
    ("A", "X", 2001, 10.0, 1000.0, 100.0),
    ("A", "X", 2002, None, 6000.0, 200.0),
    ("A", "X", 2004, 40.0, 0.0, 0.0),
    ("A", "X", 2005, 30.0, 9000.0, 300.0),
    ("A", "Y", 2002, None, 500.0, 150.0),
    ("B", "X", 2002, 0.0, 100.0, None),  # an infinite yield arrives as NULL after ingest
]
SCHEMA = "region string, crop string, year int, area_ha double, production_kg double, yield_kg_ha double"

# region, crop, year: area, flag, anomaly, growth, rolling 3, stability, productive, score, label
EXPECTED = {
    ("A", "X", 2001): (10, 0, -0.4472, 0, 100, 0, 1, 0.4583, 0),
    ("A", "X", 2002): (30, 0, 0.4472, 1, 150, 70.7107, 2, 0.2111, 0),
    ("A", "X", 2004): (40, 0, -1.3416, -1, 100, 100, 2, 0.7982, 1),
    ("A", "X", 2005): (30, 0, 1.3416, 0, 166.6667, 152.7525, 3, 0.275, 0),
    ("A", "Y", 2002): (30, 1, 0, 0, 150, 0, 1, 0.325, 0),
    ("B", "X", 2002): (0, 0, 0, 0, 0, 0, 0, 0.55, 0),
}


def test_full_profile_worked_example(spark):
    panel = spark.createDataFrame(PANEL, SCHEMA)
    rows = feat.full_features(feat.full_clean(panel)).collect()
    assert len(rows) == 6
    for r in rows:
        exp = EXPECTED[(r.region, r.crop, r.year)]
        got = (r.area_ha, r.area_missing_flag, r.yield_anomaly, r.yield_growth_rate, r.rolling_yield_3yr,
               r.yield_stability, r.productive_years, r.early_warning_score, r.risk_label)
        for g, e in zip(got, exp):
            assert g == pytest.approx(e, abs=1e-4), (r.region, r.crop, r.year, got, exp)


def test_shares_sum_to_one_and_score_is_bounded(spark):
    panel = spark.createDataFrame(PANEL, SCHEMA)
    df = feat.full_features(feat.full_clean(panel))
    per_year = df.groupBy("year").agg(F.sum("region_production_share").alias("s"), F.sum("production_kg").alias("p"))
    for r in per_year.collect():
        if r.p > 0:
            assert r.s == pytest.approx(1.0)
    lo, hi = df.agg(F.min("early_warning_score"), F.max("early_warning_score")).first()
    assert 0.0 <= lo <= hi <= 1.0


def test_median_fill_is_exact(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    assert sorted(r.x for r in median_fill(df, ["x"]).collect()) == [1.0, 2.0, 2.5, 3.0, 10.0]


def test_compact_growth_after_zero_is_replaced_by_median(spark):
    panel = spark.createDataFrame(
        [("A", "X", 2001, 10.0, 0.0, 5.0), ("A", "X", 2002, 10.0, 50.0, 5.0), ("A", "X", 2004, 10.0, 100.0, 10.0)],
        SCHEMA,
    )
    derived = feat.compact_derive(feat.compact_prepare(panel)).orderBy("year").collect()
    assert derived[0].production_growth_rate is None
    assert math.isinf(derived[1].production_growth_rate)
    assert derived[2].production_growth_rate == pytest.approx(1.0)
