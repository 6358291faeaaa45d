from pyspark.sql import functions as F

from cropsentinel.functions import clip, parse_number, risk_category, risk_label, strip_ws


def test_parse_number_rules(spark):
    # Made-up cell texts for the test, including deliberately malformed numbers.
    cells = [" 12 ", "1,200", "1d", "", "-", "n/a", "..", "1.222e+04", "INF", "-inf", "NaN", " 7.5\t", ".5", "1."]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [12.0, None, None, None, None, None, None, 12220.0, None, None, None, 7.5, 0.5, 1.0]
    kept = [r[0] for r in df.select(parse_number("c", keep_non_finite=True)).collect()]
    assert kept[8] == float("inf") and kept[9] == float("-inf") and kept[10] != kept[10]


def test_strip_ws_keeps_inner_text_and_case(spark):
    df = spark.createDataFrame([("\t Tulema-Town ",), ("N.W.K.R ",)], "c string")
    assert [r[0] for r in df.select(strip_ws("c")).collect()] == ["Tulema-Town", "N.W.K.R"]


def test_label_and_category_cutoffs(spark):
    df = spark.createDataFrame([(-0.5,), (-1.5,), (-1.5001,), (None,)], "a double")
    assert [r[0] for r in df.select(risk_label("a")).collect()] == [0, 1, 2, 2]
    m = spark.createDataFrame([(0.4999,), (0.5,), (1.5,)], "m double")
    assert [r[0] for r in m.select(risk_category("m")).collect()] == ["Low Risk", "Medium Risk", "High Risk"]


def test_clip_keeps_null(spark):
    df = spark.createDataFrame([(None,), (5.0,), (-5.0,)], "x double")
    assert [r[0] for r in df.select(clip(F.col("x"), -3.0, 3.0)).collect()] == [None, 3.0, -3.0]
