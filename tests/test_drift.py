"""Yearly drift of made-up figures worked out by hand."""

import pyarrow as pa

from cropsentinel.operators.drift import value_counts, yearly_drift


def test_shares_and_missing_sides(spark):
    rows = [(2000, 1.0, None), (2000, 2.0, None), (2001, 2.0, 5.0), (2001, 3.0, None), (2003, 0.0, 5.0), (2003, 0.0, 6.0), (None, 9.0, 9.0)]
    table = spark.createDataFrame(rows, "year int, a double, b double")
    got = {(r.feature, r.year): (r["rows"], r.earlier_rows, r.distance, r.outside_share) for r in yearly_drift(table, ["a", "b"]).collect()}
    assert got == {
        ("a", 2001): (2, 2, 0.5, 0.5), ("a", 2003): (2, 4, 1.0, 1.0),
        ("b", 2001): (1, 0, None, None), ("b", 2003): (2, 1, 0.5, 0.5),
    }
    assert yearly_drift(table.limit(0), ["a", "b"]).count() == 0


def test_years_of_a_value_stay_together_across_batches():
    rows = [(0, 1.5, 2000, 2, 7), (0, 1.5, 2001, 1, 7), (0, 2.5, 2001, 4, 7), (1, 2.5, 2000, 3, 7), (1, float("nan"), 2000, 1, 7), (1, float("nan"), 2001, 5, 7)]
    table = pa.table(dict(zip(("at", "value", "year", "n", "part"), map(list, zip(*rows)))))
    for size in range(1, 7):
        got = {}
        for part, at, counts in value_counts(iter(table.to_batches(size)), [2000, 2001]):
            got.setdefault((part, at), []).extend(counts.tolist())
        assert got == {(7, 0): [[2, 1], [0, 4]], (7, 1): [[3, 0], [1, 5]]}
