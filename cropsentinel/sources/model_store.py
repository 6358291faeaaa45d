"""Durable storage of tree ensembles and their category dictionary.

A model store folder holds ``nodes`` (every model's node table, Parquet;
a model artifact of fixed size) and ``dictionary`` (field, value, code).  Loading
reads them back under declared schemas, so a separate job can reload the
models and score exactly as the job that saved them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cropsentinel.operators.trees import PackedEnsemble, load_ensemble
from cropsentinel.sources.nodes import NODE_SCHEMA

DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("code", T.IntegerType()),
    ]
)


def save_models(nodes: DataFrame, dictionary: DataFrame, path: str) -> None:
    """Write node tables and the category dictionary under ``path``."""
    nodes.select(*NODE_SCHEMA.fieldNames()).write.parquet(f"{path}/nodes")
    dictionary.select(*DICTIONARY_SCHEMA.fieldNames()).write.parquet(f"{path}/dictionary")


def read_stored_nodes(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(NODE_SCHEMA).parquet(f"{path}/nodes")


def read_stored_dictionary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(f"{path}/dictionary")


def load_models(
    spark: SparkSession, path: str, names: Sequence[str], features: Sequence[str]
) -> list[PackedEnsemble]:
    """Reload the named models from a store folder."""
    nodes = read_stored_nodes(spark, path)
    return [load_ensemble(nodes, n, features) for n in names]
