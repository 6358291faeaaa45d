"""Round trips through storage: the labeled table as text, and the model store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropsentinel.operators.features import COMPACT_FEATURES
from cropsentinel.operators.trees import score
from cropsentinel.plans.features import compact_table
from cropsentinel.plans.models import MODELS, ROW_KEY
from cropsentinel.session import job_dir, materialize, table_path
from cropsentinel.sources.model_store import load_models, read_stored_dictionary, save_models
from cropsentinel.sources.nodes import read_nodes
from cropsentinel.sources.text import read_headered_csv, write_headered_csv


def labeled_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the compact labeled table as headered CSV and read it back under its schema."""
    table, _ = compact_table(spark, data_dir)
    path = f"{job_dir(spark, 'labeled_table_roundtrip')}/labeled"
    write_headered_csv(table, path)
    return read_headered_csv(spark, path, table.schema)


def model_store_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save both ensembles and the dictionary, reload them, and score every labeled row.

    The result equals scoring with the models as first loaded.
    """
    table, dictionary = compact_table(spark, data_dir)
    store = f"{job_dir(spark, 'model_store_roundtrip')}/store"
    save_models(read_nodes(spark, table_path(data_dir, "model_nodes")), dictionary, store)
    # Reload from storage only: nothing below refers to the objects saved above.
    reloaded = load_models(spark, store, MODELS, COMPACT_FEATURES)
    codes = read_stored_dictionary(spark, store)
    history = table.join(
        codes.filter("field = 'region'").selectExpr("value AS region", "code AS stored_region_code"),
        "region",
    )
    mismatch = history.filter("stored_region_code <> region_code").limit(1).count()
    if mismatch:
        raise ValueError("stored category codes differ from the history's codes")
    return materialize(score(table, reloaded, COMPACT_FEATURES, ROW_KEY))
