"""Streaming versions of the panel upsert, request serving and hourly demand jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cropsentinel.plans.features import compact_table
from cropsentinel.plans.models import stored_models
from cropsentinel.plans.panel import read_panel
from cropsentinel.plans.serving import answer_requests
from cropsentinel.functions.numeric import strip_ws
from cropsentinel.session import job_dir, table_path
from cropsentinel.sources.batches import create_table, epoch_name, read_batches, write_batch
from cropsentinel.sources.panel import PANEL_SCHEMA, RAW_PANEL_SCHEMA, split_usable
from cropsentinel.sources.requests import REQUEST_SCHEMA

ANSWER_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("crop", T.StringType()),
        T.StructField("year", T.IntegerType()),
        T.StructField("match_tier", T.StringType()),
        T.StructField("boosted_risk", T.IntegerType()),
        T.StructField("forest_risk", T.IntegerType()),
        T.StructField("risk_category", T.StringType()),
    ]
)

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"

REJECTED_REQUEST_COLUMNS = (*REQUEST_SCHEMA.fieldNames(), "reject_reason")

HOURLY_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("region", T.StringType()),
        T.StructField("requests", T.LongType()),
    ]
)


def stream_source(spark: SparkSession, data_dir: str, name: str, schema: T.StructType, **options):
    """A file stream over table ``name``: its folder, or the one file of that name in ``data_dir``."""
    path = table_path(data_dir, name)
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    if fs.getFileStatus(jpath).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)


def event_time(col: str):
    """A TIMESTAMP copy of a TIMESTAMP_NTZ column, for watermarks and event-time windows.

    The cast reads the wall-clock time in the session time zone; run
    streaming jobs with ``spark.sql.session.timeZone=UTC`` so that hours
    and watermarks follow the log's own clock exactly.
    """
    return F.col(col).cast("timestamp")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, so that it may outgrow the executors' memory.

    A stream takes its settings when it starts; the session gets its own back.
    """
    before = spark.conf.get(STATE_PROVIDER)
    spark.conf.set(STATE_PROVIDER, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(STATE_PROVIDER, before)


def run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_panel_upserts(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep the current panel up to date from workbook rows arriving as a stream.

    Every micro-batch is typed by the ingest rules and added to the panel
    table, which is read as the latest release per key, so batch order and size
    do not matter and late revisions still apply.  Rows without a usable key go
    to a quarantine.  Returns the panel table.
    """
    base = workdir or job_dir(spark, "stream_panel_upserts")
    checkpoint = f"{base}/checkpoint"
    create_table(spark, f"{base}/panel", PANEL_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    source = stream_source(spark, data_dir, "crop_panel", RAW_PANEL_SCHEMA, **options)

    def upsert(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            usable, rejected = split_usable(batch)
            write_batch(rejected, f"{base}/quarantine", epoch_name(epoch))
            write_batch(usable, f"{base}/panel", epoch_name(epoch))
        finally:
            batch.unpersist()

    run_to_end(
        source.writeStream.foreachBatch(upsert)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    return read_panel(spark, f"{base}/panel")


def stream_risk_requests(
    spark: SparkSession, data_dir: str, workdir: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Answer requests continuously as they arrive in the request log.

    Redeliveries are identical rows (same ``received_at``), so dropping
    duplicates within a one-hour watermark on ``received_at`` removes them
    with bounded state.  The ids of one epoch are all held until the next, on
    disk, as a first epoch may hold the whole log.  History and models are fixed
    for the run.  Answers and rejections are written as one batch per epoch, so a
    replayed epoch replaces its own.
    """
    base = workdir or job_dir(spark, "stream_risk_requests")
    checkpoint = f"{base}/checkpoint"
    create_table(spark, f"{base}/answers", ANSWER_SCHEMA)
    history, dictionary = compact_table(spark, data_dir)
    models = stored_models(spark, data_dir)
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    source = (
        stream_source(spark, data_dir, "risk_requests", REQUEST_SCHEMA, **options)
        .withColumn("_received", event_time("received_at"))
        .withWatermark("_received", "1 hour")
        .dropDuplicatesWithinWatermark(["request_id"])
        .drop("_received")
        .withColumn("region", strip_ws("region"))
        .withColumn("crop", strip_ws("crop"))
    )

    def answer(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        try:
            if not batch.count():  # an epoch that only drops old ids
                return
            got, rejected = answer_requests(batch, history, dictionary, models)
            write_batch(rejected.select(*REJECTED_REQUEST_COLUMNS), f"{base}/quarantine", epoch_name(epoch))
            write_batch(got, f"{base}/answers", epoch_name(epoch))
        finally:
            batch.unpersist()

    with state_on_disk(spark):
        query = (
            source.writeStream.foreachBatch(answer)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
    run_to_end(query)
    return read_batches(spark, f"{base}/answers", ANSWER_SCHEMA).drop("batch_id")


def hourly_counts(requests: DataFrame) -> DataFrame:
    """Requests per hour of ``requested_at`` and region, for a stream or a stored log.

    A request counts once however often it was delivered, and only if it was
    received at most one hour after its window ended.
    """
    return (
        requests.withColumn("region", strip_ws("region"))
        .filter(F.col("region").isNotNull())
        .withColumn("_event", event_time("requested_at"))
        .withColumn("_received", event_time("received_at"))
        .withWatermark("_event", "2 hours")
        .dropDuplicates(["request_id", "_event"])
        .withColumn("_w", F.window("_event", "1 hour"))
        .filter(F.col("_received") <= F.col("_w.end") + F.expr("INTERVAL 1 HOUR"))
        .groupBy(F.col("_w"), "region")
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("_w.start").cast("timestamp_ntz").alias("window_start"), "region", "requests")
    )


def stream_request_counts_hourly(
    spark: SparkSession,
    data_dir: str,
    workdir: str | None = None,
    files_per_trigger: int | None = None,
    log_ended: bool = True,
) -> DataFrame:
    """Requests per region in hourly windows of ``requested_at``, counted continuously.

    The watermark on ``requested_at`` (two hours) bounds the window and
    deduplication state: a request that still counts can never be behind it,
    because the log arrives in ``received_at`` order.  Each window is published
    once, when the watermark has passed its end.

    The last windows of a log stay open, as nothing later moves the watermark.
    With ``log_ended`` they are counted from the stored log and added to the
    returned rows, but not published: a later run over a longer log still
    publishes them once.  Without it only published windows are returned.
    """
    base = workdir or job_dir(spark, "stream_request_counts_hourly")
    create_table(spark, f"{base}/counts", HOURLY_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_trigger} if files_per_trigger else {}
    source = stream_source(spark, data_dir, "risk_requests", REQUEST_SCHEMA, **options)
    run_to_end(
        hourly_counts(source).writeStream.outputMode("append")
        .foreachBatch(lambda batch, epoch: write_batch(batch, f"{base}/counts", epoch_name(epoch)))
        .option("checkpointLocation", f"{base}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    final = read_batches(spark, f"{base}/counts", HOURLY_SCHEMA).drop("batch_id")
    if not log_ended:
        return final
    log = spark.read.schema(REQUEST_SCHEMA).parquet(table_path(data_dir, "risk_requests"))
    # Windows close in order of time, so the open ones are those after the last published.
    last = final.agg(F.max("window_start")).first()[0]
    if last is not None:
        log = log.filter(F.col("requested_at") >= F.lit(last + timedelta(hours=1)).cast("timestamp_ntz"))
    return final.unionByName(hourly_counts(log))
