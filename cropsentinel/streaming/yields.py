"""Continuous jobs over newly released yields: warning alerts and baselines.

Both keep the releases that arrived, one partition per epoch, so that a late or
revised figure finds those it belongs with.  An epoch that runs again after a
stop replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.operators.revisions import latest_per_key
from cropsentinel.operators.yield_figures import (
    BASELINE_SUMS,
    RELEASE_SCHEMA,
    baseline_changes,
    baselines,
    yield_alerts,
)
from cropsentinel.session import job_dir
from cropsentinel.sources.batches import create_table, epoch_name, read_batches, write_batch
from cropsentinel.sources.panel import KEY, RAW_PANEL_SCHEMA, split_usable
from cropsentinel.streaming.jobs import run_to_end, stream_source

ALERT_SCHEMA = T.StructType([
    *[RELEASE_SCHEMA[c] for c in (*KEY, "reported_at", "yield_kg_ha")],
    T.StructField("yield_anomaly", T.DoubleType()),
])


def follow_releases(
    spark: SparkSession, data_dir: str, base: str, files_per_trigger: int | None,
    update: Callable[[DataFrame, str], None],
) -> None:
    """Store the yields of every micro-batch, then call ``update(releases up to then, batch name)``."""
    create_table(spark, f"{base}/releases", RELEASE_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}

    def take(batch: DataFrame, epoch: int) -> None:
        usable, _ = split_usable(batch, collapse_repeats=False)
        name = epoch_name(epoch)
        write_batch(usable.select(*RELEASE_SCHEMA.fieldNames()), f"{base}/releases", name)
        known = read_batches(batch.sparkSession, f"{base}/releases", RELEASE_SCHEMA)
        update(known.filter(F.col("batch_id") <= name), name)

    run_to_end(
        stream_source(spark, data_dir, "crop_panel", RAW_PANEL_SCHEMA, **options)
        .writeStream.foreachBatch(take)
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )


def stream_warning_alerts(
    spark: SparkSession, data_dir: str, workdir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Alert whenever a newly released yield lies in the high-risk range of its region.

    The range follows from the figures known at the release, so a release that
    arrives late also corrects alerts given before: each epoch judges the regions
    it touches anew, and a region's latest judgement counts.  The result does not
    depend on the order or repetition of rows.
    """
    base = workdir or job_dir(spark, "stream_warning_alerts")
    create_table(spark, f"{base}/alerts", ALERT_SCHEMA)

    def judge(known: DataFrame, name: str) -> None:
        touched = known.filter(F.col("batch_id") == name).select("region").distinct()
        alerts = yield_alerts(known.join(touched, "region", "left_semi"))
        # A region without alerts leaves a row too: it takes back those given before.
        write_batch(touched.join(alerts, "region", "left"), f"{base}/alerts", name)

    follow_releases(spark, data_dir, base, files_per_trigger, judge)
    written = read_batches(spark, f"{base}/alerts", ALERT_SCHEMA)
    latest = written.groupBy("region").agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, ["region", "batch_id"]).filter(F.col("crop").isNotNull()).select(*ALERT_SCHEMA.fieldNames())


def stream_yield_baselines(
    spark: SparkSession, data_dir: str, workdir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Keep mean and deviation of the yields of every region, crop and series up to date.

    An epoch looks up the figures that its releases replace and stores how the
    sums of their groups change; the baselines are the total of these changes.
    """
    base = workdir or job_dir(spark, "stream_yield_baselines")
    create_table(spark, f"{base}/changes", BASELINE_SUMS)

    def fold(known: DataFrame, name: str) -> None:
        keys = known.filter(F.col("batch_id") == name).select(*KEY).distinct()
        affected = known.join(keys, list(KEY), "left_semi")
        before = latest_per_key(affected.filter(F.col("batch_id") < name))
        write_batch(baseline_changes(before, latest_per_key(affected)), f"{base}/changes", name)

    follow_releases(spark, data_dir, base, files_per_trigger, fold)
    return baselines(read_batches(spark, f"{base}/changes", BASELINE_SUMS))
