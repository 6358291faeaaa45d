"""Repairing region and crop names that match no name of the panel."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.functions.numeric import strip_ws
from cropsentinel.operators.names import closest_names
from cropsentinel.plans.panel import typed_rows
from cropsentinel.plans.serving import requests
from cropsentinel.session import materialize, table_path
from cropsentinel.sources.boundaries import flatten_boundaries, read_boundary_collections
from cropsentinel.sources.requests import read_scenarios

KINDS = ("region", "crop")
USES = ("requests", "scenarios", "boundaries")


def named(df: DataFrame, kind: str, *columns) -> DataFrame:
    """The non-empty names in column ``kind``, trimmed, with their kind."""
    names = df.select(F.lit(kind).alias("kind"), strip_ws(kind).alias("name"), *columns)
    return names.filter(F.col("name") != "")


def suggest_known_names(spark: SparkSession, data_dir: str, max_distance: int = 2) -> DataFrame:
    """Suggest the panel's region or crop behind each name that matches none.

    Looks at the names in requests, scenarios and boundary files, and counts where
    each is used, so that the most harmful misspellings can be repaired first.
    """
    panel = typed_rows(spark, data_dir)
    known = materialize(reduce(DataFrame.unionByName, [named(panel, kind).distinct() for kind in KINDS]).withColumnRenamed("name", "known"))
    scenarios = read_scenarios(spark, table_path(data_dir, "scenarios"))
    shapes = flatten_boundaries(read_boundary_collections(spark, table_path(data_dir, "boundary_collections")))
    sources = [(requests(spark, data_dir), kind, "requests") for kind in KINDS]
    sources += [(scenarios, kind, "scenarios") for kind in KINDS]
    sources += [(shapes, "region", "boundaries")]
    used = reduce(DataFrame.unionByName, [named(df, kind, F.lit(use).alias("use")) for df, kind, use in sources])
    counts = used.groupBy("kind", "name").agg(*[F.count_if(F.col("use") == use).alias(use) for use in USES])
    # Known names are few: sent to the log, they drop its matched rows before any are shuffled.
    matched = F.broadcast(known.withColumnRenamed("known", "name"))
    unmatched = materialize(counts.join(matched, ["kind", "name"], "left_anti"))
    found = closest_names(unmatched, known, max_distance)
    return unmatched.join(found, ["kind", "name"], "left").select("kind", "name", "suggestion", "distance", *USES)
