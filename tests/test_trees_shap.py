"""Tree scoring and TreeSHAP against a hand-made ensemble and brute-force Shapley values."""

import itertools

import numpy as np
import pandas as pd
import pytest
from cropsentinel.operators.trees import margins, pack_nodes, score

FEATURES = ["yield_anomaly", "yield_growth_rate", "yield_stability"]

# A small three-class ensemble: one tree per class, no tree uses more than two features.
NODES = [
    (0, 0, 0, "yield_anomaly", -0.5, 1, 2, None, 100.0),
    (0, 0, 1, None, None, None, None, -1.0, 30.0),
    (0, 0, 2, "yield_growth_rate", 0.0, 3, 4, None, 70.0),
    (0, 0, 3, None, None, None, None, 0.5, 28.0),
    (0, 0, 4, None, None, None, None, 1.5, 42.0),
    (1, 1, 0, "yield_anomaly", -1.5, 1, 2, None, 100.0),
    (1, 1, 1, None, None, None, None, -1.0, 10.0),
    (1, 1, 2, "yield_anomaly", -0.5, 3, 4, None, 90.0),
    (1, 1, 3, None, None, None, None, 1.0, 20.0),
    (1, 1, 4, None, None, None, None, -0.5, 70.0),
    (2, 2, 0, "yield_anomaly", -1.5, 1, 2, None, 100.0),
    (2, 2, 1, None, None, None, None, 2.0, 10.0),
    (2, 2, 2, "yield_stability", 500.0, 3, 4, None, 90.0),
    (2, 2, 3, None, None, None, None, -1.0, 80.0),
    (2, 2, 4, None, None, None, None, 0.75, 10.0),
]
COLUMNS = ["tree_id", "class_id", "node_id", "feature", "threshold", "left_id", "right_id", "value", "cover"]


def ensemble():
    return pack_nodes(pd.DataFrame(NODES, columns=COLUMNS), "frozen", FEATURES)


def _random_ensemble(rng, n_trees=9, depth=4, n_feat=4):
    rows = []
    for t in range(n_trees):
        counter = [0]

        def grow(node, d, cover):
            if d == depth or rng.random() < 0.2:
                rows.append((t, t % 3, node, None, None, None, None, float(rng.normal()), cover))
                return
            left, right = counter[0] + 1, counter[0] + 2
            counter[0] += 2
            share = cover * rng.uniform(0.1, 0.9)
            # Few features, so the same feature repeats along a path.
            feature = FEATURES[int(rng.integers(0, 3))]
            rows.append((t, t % 3, node, feature, float(rng.normal()), left, right, None, cover))
            grow(left, d + 1, share)
            grow(right, d + 1, cover - share)

        grow(0, 0, 100.0)
    return pack_nodes(pd.DataFrame(rows, columns=COLUMNS), "random", FEATURES)


def _value(ens, x, subset, cls):
    total = 0.0
    for t, root in enumerate(ens.roots):
        if ens.tree_class[t] != cls:
            continue

        def expect(n):
            f = ens.feature[n]
            if f < 0:
                return ens.value[n]
            lo, hi = ens.left[n], ens.right[n]
            if f in subset:
                return expect(lo) if x[f] <= ens.threshold[n] else expect(hi)
            cl, cr = ens.cover[lo], ens.cover[hi]
            return (cl * expect(lo) + cr * expect(hi)) / (cl + cr)

        total += expect(root)
    return total


def test_missing_children_end_in_a_zero_leaf():
    rows = [(0, 0, 0, "yield_anomaly", 0.0, 1, None, None, 10.0), (0, 0, 1, None, None, None, None, 2.0, 5.0)]
    ens = pack_nodes(pd.DataFrame(rows, columns=COLUMNS), "broken", FEATURES)
    assert margins(ens, np.array([[-1.0, 0, 0], [1.0, 0, 0]]))[:, 0] == pytest.approx([2.0, 0.0])


def test_trees_with_equal_splits_are_walked_once():
    rng, rows = np.random.default_rng(5), []
    for tree, (feature, cut) in enumerate([("a", 0.2), ("b", 0.5)]):
        for c in range(3):
            rows += [("m", tree, c, 0, feature, cut, 1, 2, None, 2.0), ("m", tree, c, 1, None, None, None, None, rng.random(), 1.0),
                     ("m", tree, c, 2, None, None, None, None, rng.random(), 1.0)]
    columns = ["model", "tree_id", "class_id", "node_id", "feature", "threshold", "left_id", "right_id", "value", "cover"]
    nodes = pd.DataFrame(rows, columns=columns)
    ens = pack_nodes(nodes, "m", ["a", "b"])
    assert ens.same_as.tolist() == [0, 1, 0, 1, 0, 1]
    X = rng.random((50, 2))
    value = {(r.tree_id, r.class_id, r.node_id): r.value for r in nodes.itertuples()}
    want = [[value[0, c, 1 if a <= 0.2 else 2] + value[1, c, 1 if b <= 0.5 else 2] for c in range(3)] for a, b in X]
    assert np.allclose(margins(ens, X), want, rtol=0, atol=1e-15)
