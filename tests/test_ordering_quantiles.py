import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cropsentinel.operators import quantiles
from cropsentinel.operators.ordering import rank_within, top_k


def test_rank_within_matches_a_window_under_skew(spark):
    # Made-up keys for the test: group "hot" holds most rows.
    rows = [("hot" if i % 10 else f"g{i % 7}", i % 97, i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    got = rank_within(df, ["g"], [F.col("v").desc(), F.col("id")], "pos")
    exp = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy(F.col("v").desc(), "id")))
    assert got.select("g", "id", "pos").exceptAll(exp.select("g", "id", "pos")).count() == 0
    assert top_k(df, 5, [F.col("v").desc(), "id"]).count() == 5


def test_exact_quantiles_match_numpy_with_ties(spark, monkeypatch):
    rng = np.random.default_rng(11)
    values = np.concatenate([rng.integers(0, 50, 4000).astype(float), rng.normal(size=1001)])
    df = spark.createDataFrame([(float(v),) for v in values], "x double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    expected = np.percentile(values, [p * 100 for p in probs])
    assert quantiles.exact_quantiles(df, ["x"], probs)["x"] == pytest.approx(list(expected), abs=0)
    # Few buckets need many passes.
    monkeypatch.setattr(quantiles, "BUCKETS", 3)
    assert quantiles.exact_quantiles(df, ["x"], probs)["x"] == pytest.approx(list(expected), abs=0)


def test_exact_quantiles_of_heavy_tails_and_empty_columns(spark):
    rng = np.random.default_rng(5)
    wide = np.concatenate([10.0 ** rng.uniform(-300, 300, 2000), -(10.0 ** rng.uniform(-300, 300, 1999)), [1.7e308, -1.7e308]])
    df = spark.createDataFrame([(float(v), None, float("inf")) for v in wide], "x double, none double, inf double")
    got = quantiles.exact_quantiles(df, ["x", "none", "inf"], [0.0, 0.25, 0.5, 1.0], finite_only=False)
    assert got["x"] == [float(np.sort(wide)[int(p * 4000)]) for p in (0.0, 0.25, 0.5, 1.0)]
    assert got["none"] == [None] * 4
    whole = quantiles._search(df.select(F.col("x").alias("x0")), {(0, 1234): (0.0, 0.0)})
    assert whole == {(0, 1234): np.sort(wide)[1234]}
