"""Features as known in each year, against the compact table built from a panel cut off there."""

import math
import random

import pytest
from cropsentinel.operators.quantiles import medians_by_group
from cropsentinel.plans.panel import current_panel

PANEL = "region string, crop string, year int, area_ha double, production_kg double, yield_kg_ha double"


def test_medians_by_group_are_exact(spark):
    draw = random.Random(1)
    groups = {
        "even": [draw.uniform(-1e6, 1e6) for _ in range(500)], "odd": [draw.gauss(0, 1) for _ in range(777)],
        "ties": [1.0, 2.0, 2.0, 2.0], "one": [7.0], "wide": [-1e308, 1e308, 3.0], "pair": [1.0, 4.0],
    }
    rows = [(name, v) for name, values in groups.items() for v in values] + [("none", None), ("one", math.inf)]
    got = medians_by_group(spark.createDataFrame(rows, "name string, value double"), ["name"])
    middle = lambda v: (sorted(v)[(len(v) - 1) // 2] + sorted(v)[len(v) // 2]) / 2
    assert got == {(name,): pytest.approx(middle(v)) for name, v in groups.items()}
