"""The least change that lowers a class, against trying every threshold and the next number above it."""

import numpy as np
import pytest

from cropsentinel.operators.nearest_change import LeafBoxes, nearest_lower_class
from cropsentinel.operators.trees import margins, predict_from_margins
from tests.test_trees_shap import FEATURES, _random_ensemble, ensemble


def tried(model, x, place, label, least):
    """(distance, limit, class) of the best number among all thresholds, those just above them, and ``least``."""
    cuts = model.threshold[model.feature == place]
    cuts = cuts[np.isfinite(cuts)]
    ways = [(c, c) for c in cuts] + [(np.nextafter(c, np.inf), c) for c in cuts]
    ways += [(least, least)] if np.isfinite(least) else []
    best = None
    for number, limit in ways:
        if number >= least:
            row = x.copy()
            row[place] = number
            found = predict_from_margins(margins(model, row[None]))[0]
            if found < label:
                best = min(best or (np.inf,), (abs(max(limit, least) - x[place]), max(limit, least), found))
    return best


@pytest.mark.parametrize("seed", range(6))
def test_equals_trying_all_thresholds(seed):
    rng = np.random.default_rng(seed)
    model = _random_ensemble(rng)
    boxes, lowered = LeafBoxes(model), 0
    for x in rng.normal(size=(60, len(model.features))):
        label = predict_from_margins(margins(model, x[None]))[0]
        missed = boxes.missed(x)
        for place in range(len(x)):
            for least in (-np.inf, 0.0):
                got = boxes.lower(x, missed, missed.sum(axis=1), place, label, least)
                want = tried(model, x, place, label, least) if label else None
                assert got == (want[1:] if want else (None, None))
                lowered += want is not None
    assert lowered > 10


def test_rows_at_risk_with_a_missing_input(spark):
    """Figures made up for the test; the first row is of class 0, the second of class 2 and the third lacks an input."""
    rows = [("a", 0.0, 0.1, 0.0), ("b", -2.0, 0.1, 0.0), ("c", -2.0, None, 0.0)]
    table = spark.createDataFrame(rows, "name string, yield_anomaly double, yield_growth_rate double, yield_stability double")
    got = {(r.name, r.feature): r[2:] for r in nearest_lower_class(table, ensemble(), ["name"], FEATURES).collect()}
    assert got == {
        (name, feature): (2, value, *((-1.5, 1) if feature == "yield_anomaly" else (None, None)))
        for name, *values in rows[1:] for feature, value in zip(FEATURES, values)
    }
    assert nearest_lower_class(table.limit(0), ensemble(), ["name"], FEATURES).count() == 0
