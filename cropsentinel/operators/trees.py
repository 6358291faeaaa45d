"""Scoring rows with tree ensembles given as node tables.

An ensemble is fixed in size (its node table does not grow with the data),
so it is packed once into flat NumPy arrays, size-checked and broadcast to
the executors.  Rows are scored inside ``mapInPandas``: each Arrow batch
walks all trees at once, one vectorized step per tree level, and the reached
leaf values are summed per class into margins.  The predicted class is the
largest margin, ties to the lower class.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.session import ship_package, spread

# Largest node table accepted for broadcasting (rows).
MAX_NODES = 5_000_000
# Rows scored per NumPy step inside a task.
CHUNK_ROWS = 4096


@dataclass
class PackedEnsemble:
    """Flat arrays of an ensemble: node k of the concatenated trees."""

    name: str
    features: tuple[str, ...]
    feature: np.ndarray  # int32, -1 at leaves
    threshold: np.ndarray  # float64
    left: np.ndarray  # int32 global index, -1 at leaves
    right: np.ndarray  # int32 global index, -1 at leaves
    value: np.ndarray  # float64, 0 at inner nodes
    cover: np.ndarray  # float64
    roots: np.ndarray  # int32, one per tree
    tree_class: np.ndarray  # int32, one per tree
    tree_id: np.ndarray  # int32, one per tree
    n_classes: int
    depth: int
    same_as: np.ndarray  # int32, by tree the first one with the same splits

    @property
    def n_nodes(self) -> int:
        return int(self.feature.shape[0])


def pack_nodes(pdf: pd.DataFrame, name: str, features: Sequence[str], n_classes: int = 3) -> PackedEnsemble:
    """Pack the node rows of one model (a pandas frame) into flat arrays.

    A node without a feature is a leaf (a missing leaf value counts as 0); a
    tree without a root node 0 contributes nothing.
    """
    features = tuple(features)
    pdf = pdf.copy()
    for c in ("left_id", "right_id", "threshold", "value", "cover"):
        pdf[c] = pd.to_numeric(pdf[c], errors="coerce").astype("float64")
    pdf = pdf.sort_values(["class_id", "tree_id", "node_id"]).reset_index(drop=True)
    pdf["gid"] = np.arange(len(pdf), dtype=np.int64)
    key = ["class_id", "tree_id"]
    ids = pdf[key + ["node_id", "gid"]]
    left = pdf[key + ["left_id"]].merge(
        ids.rename(columns={"node_id": "left_id", "gid": "lg"}), on=key + ["left_id"], how="left"
    )["lg"]
    right = pdf[key + ["right_id"]].merge(
        ids.rename(columns={"node_id": "right_id", "gid": "rg"}), on=key + ["right_id"], how="left"
    )["rg"]
    index = {f: i for i, f in enumerate(features)}
    unknown = set(pdf["feature"].dropna()) - set(index)
    if unknown:
        raise ValueError(f"model {name} splits on unknown features {sorted(unknown)}")
    feature = pdf["feature"].map(index).fillna(-1).astype(np.int32).to_numpy()
    is_leaf = feature < 0
    roots_df = pdf[pdf["node_id"] == 0][key + ["gid"]]
    # A move to a missing child ends in one shared leaf worth 0.
    dead_end = len(pdf)
    left_a = np.where(is_leaf, -1, left.fillna(dead_end).to_numpy()).astype(np.int32)
    right_a = np.where(is_leaf, -1, right.fillna(dead_end).to_numpy()).astype(np.int32)
    # A missing threshold never sends a row left (x <= NaN is false).
    threshold = pdf["threshold"].to_numpy(np.float64, na_value=np.nan)
    packed = PackedEnsemble(
        name=name,
        features=features,
        feature=np.append(feature, np.int32(-1)),
        threshold=np.append(threshold, np.nan),
        left=np.append(left_a, np.int32(-1)),
        right=np.append(right_a, np.int32(-1)),
        value=np.append(np.where(is_leaf, pdf["value"].fillna(0.0).to_numpy(np.float64), 0.0), 0.0),
        cover=np.append(pdf["cover"].fillna(0.0).to_numpy(np.float64), 0.0),
        roots=roots_df["gid"].to_numpy(np.int32),
        tree_class=roots_df["class_id"].to_numpy(np.int32),
        tree_id=roots_df["tree_id"].to_numpy(np.int32),
        n_classes=n_classes,
        depth=0,
        same_as=np.arange(len(roots_df), dtype=np.int32),
    )
    packed.depth = _depth(packed)
    packed.same_as = _same_splits(packed, pdf.groupby(key)["gid"].agg(["min", "max"]).to_numpy())
    return packed


def _same_splits(ens: PackedEnsemble, spans: np.ndarray) -> np.ndarray:
    """By tree, the first tree with the same splits; ``spans`` has the first and last node of each tree."""
    dead_end, first, found = ens.n_nodes - 1, {}, []
    for t, root in enumerate(ens.roots):
        start, end = spans[np.searchsorted(spans[:, 0], root, "right") - 1]
        here = slice(start, end + 1)
        sides = np.stack([ens.left[here], ens.right[here]])
        if (sides == dead_end).any():
            found.append(t)
            continue
        splits = int(root - start), ens.feature[here].tobytes(), ens.threshold[here].tobytes(), np.where(sides < 0, -1, sides - start).tobytes()
        found.append(first.setdefault(splits, t))
    return np.array(found, np.int32)


def _depth(ens: PackedEnsemble) -> int:
    level = ens.roots.copy()
    depth = 0
    while True:
        inner = level[ens.feature[level] >= 0]
        if inner.size == 0:
            return depth
        level = np.concatenate([ens.left[inner], ens.right[inner]])
        depth += 1
        if depth > 256:
            raise ValueError(f"model {ens.name}: tree deeper than 256 or cyclic")


def load_ensemble(
    nodes: DataFrame, model: str, features: Sequence[str], n_classes: int = 3
) -> PackedEnsemble:
    """Collect one model's node rows (size-checked) and pack them."""
    rows = nodes.filter(F.col("model") == model).select(
        "tree_id", "class_id", "node_id", "feature", "threshold", "left_id", "right_id", "value", "cover"
    )
    # The node table is a model artifact of fixed size; refuse anything that
    # would not fit comfortably in a broadcast.
    probe = rows.limit(MAX_NODES + 1).count()
    if probe > MAX_NODES:
        raise ValueError(f"model {model} has more than {MAX_NODES} nodes; too large to broadcast")
    if probe == 0:
        raise ValueError(f"model {model} has no nodes")
    return pack_nodes(rows.toPandas(), model, features, n_classes)


def leaf_index(ens: PackedEnsemble, X: np.ndarray) -> np.ndarray:
    """Global index of the leaf each row reaches in each tree: shape (rows, trees)."""
    n = X.shape[0]
    # A leaf is its own child on both sides, so all rows can take the same number of steps.
    leaf = ens.feature < 0
    feature = np.where(leaf, 0, ens.feature).astype(np.intp) * n
    children = np.stack([ens.right, ens.left], axis=1).astype(np.intp)
    children[leaf] = np.flatnonzero(leaf)[:, None]
    children = children.ravel()
    values, rows = np.ascontiguousarray(X.T).ravel(), np.arange(n)
    reached = np.empty((n, len(ens.roots)), np.intp)
    # Tree by tree, because the nodes of one tree stay in the processor's cache.
    for t, root in enumerate(ens.roots):
        if ens.same_as[t] < t:
            # A forest has each tree once per class: the leaves differ in value only.
            twin = ens.same_as[t]
            reached[:, t] = reached[:, twin] + (root - ens.roots[twin])
            continue
        node = np.full(n, root, np.intp)
        while not leaf[node].all():
            go_left = values[feature[node] + rows] <= ens.threshold[node]
            node = children[2 * node + go_left]
        reached[:, t] = node
    return reached


def margins(ens: PackedEnsemble, X: np.ndarray) -> np.ndarray:
    """Class margins (rows, classes): the sum of reached leaf values per class."""
    out = np.zeros((X.shape[0], ens.n_classes))
    for start in range(0, X.shape[0], CHUNK_ROWS):
        part = X[start : start + CHUNK_ROWS]
        vals = ens.value[leaf_index(ens, part)]
        for c in range(ens.n_classes):
            out[start : start + CHUNK_ROWS, c] = vals[:, ens.tree_class == c].sum(axis=1)
    return out


def predict_from_margins(m: np.ndarray) -> np.ndarray:
    """Largest margin wins; ``argmax`` returns the first maximum, so ties go low."""
    return np.argmax(m, axis=1).astype(np.int32)


def feature_matrix(pdf: pd.DataFrame, features: Sequence[str]) -> np.ndarray:
    return pdf[list(features)].to_numpy(dtype=np.float64, na_value=np.nan)


def score(
    df: DataFrame,
    ensembles: Sequence[PackedEnsemble],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Score every row with every ensemble, one output row per (row, model).

    Output: ``keep`` columns, ``model``, ``margin_0..`` and ``prediction``.
    """
    spark = df.sparkSession
    ship_package(spark)
    keep = list(keep)
    n_classes = ensembles[0].n_classes
    bc = spark.sparkContext.broadcast(list(ensembles))
    in_schema = df.select(*keep).schema
    fields = list(in_schema.fields) + [T.StructField("model", T.StringType())]
    fields += [T.StructField(f"margin_{c}", T.DoubleType()) for c in range(n_classes)]
    fields += [T.StructField("prediction", T.IntegerType())]
    out_schema = T.StructType(fields)
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = feature_matrix(pdf, feats)
            for ens in models:
                m = margins(ens, X)
                out = pdf[keep].copy()
                out["model"] = ens.name
                for c in range(n_classes):
                    out[f"margin_{c}"] = m[:, c]
                out["prediction"] = predict_from_margins(m)
                yield out

    cols = list(dict.fromkeys(keep + feats))
    return spread(df.select(*cols)).mapInPandas(run, out_schema)


def score_wide(
    df: DataFrame,
    ensembles: Sequence[PackedEnsemble],
    features: Sequence[str],
    keep: Sequence[str],
) -> DataFrame:
    """Score every row with every ensemble, one output row per input row.

    Adds ``<model>_prediction`` for each ensemble.
    """
    spark = df.sparkSession
    ship_package(spark)
    keep = list(keep)
    bc = spark.sparkContext.broadcast(list(ensembles))
    in_schema = df.select(*keep).schema
    fields = list(in_schema.fields) + [
        T.StructField(f"{e.name}_prediction", T.IntegerType()) for e in ensembles
    ]
    out_schema = T.StructType(fields)
    feats = list(features)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        models = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            X = feature_matrix(pdf, feats)
            out = pdf[keep].copy()
            for ens in models:
                out[f"{ens.name}_prediction"] = predict_from_margins(margins(ens, X))
            yield out

    cols = list(dict.fromkeys(keep + feats))
    return spread(df.select(*cols)).mapInPandas(run, out_schema)
