import pytest

from cropsentinel.plans import profiles


def test_describe_by_hand(spark):
    rows = spark.createDataFrame([(1, 2.0), (2, None), (3, 4.0), (4, None)], "a int, b double").selectExpr("*", "cast(null as double) c")
    got = {r.field: tuple(r)[1:] for r in profiles.describe(rows, ["a", "b", "c"]).collect()}
    assert got["a"] == pytest.approx((4, 2.5, (5 / 3) ** 0.5, 1, 1.75, 2.5, 3.25, 4))
    assert got["b"] == pytest.approx((2, 3, 2**0.5, 2, 2.5, 3, 3.5, 4))
    assert got["c"] == (0, *[None] * 7)


def test_every_numeric_feature_is_described(spark, sf_dir):
    got = {r["field"]: r for r in profiles.describe_features(spark, sf_dir).collect()}
    assert {"year", "area_ha", "production_kg"} <= set(got)
    filled = [r for r in got.values() if r["count"]]
    assert filled and all(r["min"] <= r["q25"] <= r["q50"] <= r["q75"] <= r["max"] for r in filled)
