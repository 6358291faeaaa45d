"""The smallest change of one input that lowers the class a tree ensemble predicts.

Each leaf of a tree covers a box of inputs.  With all inputs but one held, the
leaves that a row can still reach split the line of that input into stretches
of constant margins, so all numbers are judged at once and none is tried out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from cropsentinel.operators.trees import PackedEnsemble, feature_matrix, margins, predict_from_margins
from cropsentinel.session import ship_package, spread


class LeafBoxes:
    """Leaves with their class, value and box: feature f lies in (low[:, f], high[:, f]]."""

    def __init__(self, model: PackedEnsemble):
        node, tree = model.roots.astype(np.int64), np.arange(len(model.roots))
        low = np.full((len(node), len(model.features)), -np.inf)
        high, found = -low, []
        while len(node):
            leaf = model.feature[node] < 0
            found.append((model.tree_class[tree[leaf]], model.value[node[leaf]], low[leaf], high[leaf]))
            node, tree, low, high = node[~leaf], tree[~leaf], low[~leaf], high[~leaf]
            row, feature, threshold = np.arange(len(node)), model.feature[node], model.threshold[node]
            left_high, right_low = high.copy(), low.copy()
            # Without a threshold all rows go right.
            left_high[row, feature] = np.fmin(high[row, feature], np.where(np.isnan(threshold), -np.inf, threshold))
            right_low[row, feature] = np.fmax(low[row, feature], threshold)
            node = np.concatenate([model.left[node], model.right[node]]).astype(np.int64)
            tree = np.concatenate([tree, tree])
            low, high = np.concatenate([low, right_low]), np.concatenate([left_high, high])
        self.label, self.value, self.low, self.high = (np.concatenate(x) for x in zip(*found))
        some = (self.low < self.high).all(axis=1) & (self.value != 0)
        self.label, self.value, self.low, self.high = self.label[some], self.value[some], self.low[some], self.high[some]
        self.classes = model.n_classes
        self.cuts = [np.unique(np.concatenate([lo, hi])) for lo, hi in zip(self.low.T, self.high.T)]
        self.cuts = [c[np.isfinite(c)] for c in self.cuts]
        # Stretch k of a feature ends with cut k; the last one has no end.
        self.first = np.stack([np.searchsorted(c, lo, side="right") for c, lo in zip(self.cuts, self.low.T)], 1)
        self.last = np.stack([np.searchsorted(c, hi, side="left") for c, hi in zip(self.cuts, self.high.T)], 1)

    def missed(self, x: np.ndarray) -> np.ndarray:
        """Which sides of each leaf's box a row lies outside of; a missing value counts as endless."""
        x = np.where(np.isnan(x), np.inf, x)
        return (x <= self.low) | (x > self.high)

    def lower(self, x: np.ndarray, missed: np.ndarray, times: np.ndarray, feature: int, label: int,
              least: float) -> tuple[float | None, int | None]:
        """The number nearest to ``x[feature]`` with a class below ``label``, and that class.

        ``times`` is how many sides of each leaf are missed.  Numbers below
        ``least`` are not allowed.  Where such numbers approach a limit from
        above, the result is the limit.
        """
        reached = np.flatnonzero(times == missed[:, feature])
        cuts, value = self.cuts[feature], x[feature]
        width = len(cuts) + 2
        at = self.label[reached] * width
        steps = np.bincount(at + self.first[reached, feature], self.value[reached], self.classes * width)
        steps -= np.bincount(at + self.last[reached, feature] + 1, self.value[reached], self.classes * width)
        found = steps.reshape(self.classes, width).cumsum(axis=1)[:, :-1].argmax(axis=0)
        low, high = np.append(-np.inf, cuts), np.append(cuts, np.inf)
        fits = np.flatnonzero((found < label) & (high >= least) & ~((low < value) & (value <= high)))
        if not len(fits) or np.isnan(value):
            return None, None
        nearest = np.where(high[fits] < value, high[fits], np.maximum(low[fits], least))
        best = np.lexsort((nearest, np.abs(nearest - value)))[0]
        return float(nearest[best]), int(found[fits[best]])


def nearest_lower_class(rows: DataFrame, model: PackedEnsemble, keep: Sequence[str], changed: Sequence[str],
                        not_negative: Sequence[str] = ()) -> DataFrame:
    """For each row with a class above 0 and each input of ``changed``, the least change that lowers the class.

    Adds feature, risk_level, value, new_value and lower_risk to the ``keep``
    columns; the last two are null if no number lowers the class.
    """
    spark = rows.sparkSession
    ship_package(spark)
    keep = list(keep)
    shared = spark.sparkContext.broadcast((model, LeafBoxes(model)))
    added = "feature string, risk_level int, value double, new_value double, lower_risk int"
    schema = T.StructType([*rows.select(*keep).schema.fields, *T.StructType.fromDDL(added).fields])

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, boxes = shared.value
        places = [(c, model.features.index(c), 0.0 if c in not_negative else -np.inf) for c in changed]
        for batch in batches:
            inputs = feature_matrix(batch, model.features)
            found = []
            for own, x, label in zip(batch[keep].itertuples(index=False), inputs, predict_from_margins(margins(model, inputs))):
                if label > 0:
                    missed = boxes.missed(x)
                    times = missed.sum(axis=1)
                    for name, place, least in places:
                        value = None if np.isnan(x[place]) else x[place]
                        found.append((*own, name, label, value, *boxes.lower(x, missed, times, place, label, least)))
            if not found:
                continue
            out = pd.DataFrame(found, columns=schema.names)
            yield out.astype({"value": float, "new_value": float, "lower_risk": "Int32"})

    return spread(rows.select(*dict.fromkeys([*keep, *model.features]))).mapInPandas(search, schema)
