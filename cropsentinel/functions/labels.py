"""Risk classes and their names.

Classes: 0 = Low Risk, 1 = Medium Risk, 2 = High Risk.  The label comes from
the yield anomaly: at least -0.5 is Low, at least -1.5 is Medium, anything
else (a missing anomaly included) is High.  A mean class is bucketed with
the cutoffs 0.5 and 1.5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Class names and alert colours, in class order 0, 1, 2.
RISK_NAMES = ("Low Risk", "Medium Risk", "High Risk")
ALERT_COLORS = ("Green", "Yellow", "Red")

LABEL_CUTS = (-0.5, -1.5)
CATEGORY_CUTS = (0.5, 1.5)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def risk_label(anomaly, cuts=LABEL_CUTS) -> Column:
    """0 if anomaly >= cuts[0], 1 if >= cuts[1], else 2 (NULL included)."""
    a = _col(anomaly)
    return (
        F.when(a >= F.lit(float(cuts[0])), F.lit(0))
        .when(a >= F.lit(float(cuts[1])), F.lit(1))
        .otherwise(F.lit(2))
        .cast("int")
    )


def risk_name(cls, unknown: str | None = "Unknown Risk") -> Column:
    """0/1/2 to Low/Medium/High Risk; anything else to ``unknown``."""
    c = _col(cls)
    expr = F.when(c == 0, F.lit(RISK_NAMES[0])).when(c == 1, F.lit(RISK_NAMES[1]))
    expr = expr.when(c == 2, F.lit(RISK_NAMES[2]))
    return expr.otherwise(F.lit(unknown))


def alert_color(cls) -> Column:
    """0/1 to Green/Yellow; anything else to Red."""
    c = _col(cls)
    return F.when(c == 0, F.lit(ALERT_COLORS[0])).when(c == 1, F.lit(ALERT_COLORS[1])).otherwise(
        F.lit(ALERT_COLORS[2])
    )


def risk_category(mean_class, cuts=CATEGORY_CUTS) -> Column:
    """Bucket a mean class: >= cuts[1] High, >= cuts[0] Medium, else Low."""
    m = _col(mean_class)
    return (
        F.when(m >= F.lit(float(cuts[1])), F.lit(RISK_NAMES[2]))
        .when(m >= F.lit(float(cuts[0])), F.lit(RISK_NAMES[1]))
        .otherwise(F.lit(RISK_NAMES[0]))
    )
