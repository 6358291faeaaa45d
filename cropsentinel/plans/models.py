"""Scoring the labeled history with the stored ensembles, and model reports.

The two stored models are ``boosted`` (the primary model) and ``forest``.
Both read the 15 compact features as plain numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropsentinel.functions.labels import CATEGORY_CUTS, risk_category
from cropsentinel.operators import metrics
from cropsentinel.operators.features import COMPACT_FEATURES
from cropsentinel.operators.ordering import rank_within
from cropsentinel.operators.trees import PackedEnsemble, load_ensemble, score, score_wide
from cropsentinel.plans.features import compact_history
from cropsentinel.session import job_dir, materialize, table_path
from cropsentinel.sources.nodes import read_nodes
from cropsentinel.sources.text import write_headered_csv

MODELS = ("boosted", "forest")
PRIMARY = "boosted"
ROW_KEY = ("region", "crop", "year")


def stored_models(
    spark: SparkSession, data_dir: str, names=MODELS, models_path: str | None = None
) -> list[PackedEnsemble]:
    """The named ensembles from ``models_path``, a node table that training saved, or else from ``data_dir``."""
    nodes = read_nodes(spark, models_path or table_path(data_dir, "model_nodes"))
    return [load_ensemble(nodes, n, COMPACT_FEATURES) for n in names]


def score_history(spark: SparkSession, data_dir: str, names=MODELS, keep=ROW_KEY) -> DataFrame:
    """Every compact-table row scored by each model (long form), materialized."""
    history = compact_history(spark, data_dir)
    return materialize(score(history, stored_models(spark, data_dir, names), COMPACT_FEATURES, keep))


def predict_frozen_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Margins and predicted class of every labeled row, for both stored models."""
    return score_history(spark, data_dir)


def _labeled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_history(spark, data_dir, keep=ROW_KEY + ("risk_label",))


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, correct predictions and accuracy per stored model."""
    return metrics.accuracy(_labeled_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall, F1 and support per class and averaged, per model."""
    return metrics.classification_report(_labeled_scores(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual x predicted counts per model, zeros included."""
    return metrics.confusion_matrix(_labeled_scores(spark, data_dir))


def accuracy_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of each model against labels, year by year."""
    return metrics.accuracy(_labeled_scores(spark, data_dir), group=("model", "year"))


def model_agreement_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the two models agree, and how often boosted predicts higher, per region."""
    history = compact_history(spark, data_dir)
    wide = score_wide(history, stored_models(spark, data_dir), COMPACT_FEATURES, ROW_KEY)
    b, f = F.col("boosted_prediction"), F.col("forest_prediction")
    return wide.groupBy("region").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(b == f).cast("bigint").alias("agree"),
        F.count_if(b > f).cast("bigint").alias("boosted_higher"),
    ).select(
        "region", "rows", "agree", (F.col("agree") / F.col("rows")).alias("agreement"), "boosted_higher"
    )


def primary_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_history(spark, data_dir, names=(PRIMARY,))


def regional_summary(scored: DataFrame, cuts=CATEGORY_CUTS) -> DataFrame:
    """Mean predicted class per region and its category."""
    return scored.groupBy("region").agg(F.avg("prediction").alias("predicted_risk")).withColumn(
        "risk_category", risk_category("predicted_risk", cuts)
    )


def regional_risk_summary(spark: SparkSession, data_dir: str, cuts=CATEGORY_CUTS) -> DataFrame:
    """Mean predicted risk of each region over its history; written as headered CSV."""
    summary = materialize(regional_summary(primary_scores(spark, data_dir), cuts))
    write_headered_csv(summary, f"{job_dir(spark, 'regional_risk_summary')}/summary")
    return summary


def high_risk_regions(spark: SparkSession, data_dir: str, cuts=CATEGORY_CUTS) -> DataFrame:
    """Regions whose historical mean predicted risk is High Risk (may be empty)."""
    summary = regional_summary(primary_scores(spark, data_dir), cuts)
    return summary.filter(F.col("risk_category") == "High Risk")


def risk_by_region_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted class and rows per (region, year) present in the history."""
    return primary_scores(spark, data_dir).groupBy("region", "year").agg(
        F.avg("prediction").alias("mean_risk"), F.count(F.lit(1)).cast("bigint").alias("rows")
    )


def regional_risk_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regions ranked within each year by mean predicted risk (ties by name)."""
    cells = risk_by_region_year(spark, data_dir).select("region", "year", "mean_risk")
    return rank_within(cells, ["year"], [F.col("mean_risk").desc(), F.col("region").asc()], "rank", "int")
