"""Tree ensembles stored as node tables.

One row per node of a tree, per class: ``model, tree_id, class_id, node_id,
feature, threshold, left_id, right_id, value, cover``.  A row goes left when
its value of ``feature`` is <= ``threshold``; leaves carry ``value`` (their
contribution to the class margin) and no feature.  ``cover`` is the training
weight reaching the node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

NODE_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("class_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left_id", T.IntegerType()),
        T.StructField("right_id", T.IntegerType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("cover", T.DoubleType()),
    ]
)


def read_nodes(spark: SparkSession, path: str) -> DataFrame:
    """Read a node table under its declared schema."""
    return spark.read.schema(NODE_SCHEMA).parquet(path)
