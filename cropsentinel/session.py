"""Session helpers: where jobs keep durable intermediate data.

Jobs that write tables (typed panels, quarantines, answers, models) or cut
lineage with ``DataFrame.checkpoint`` use the shared folder named by the
session setting ``spark.checkpoint.dir``.  On a cluster that folder must be
set to shared storage; only a local-mode session without the setting gets a
fresh private folder, where driver and tasks share one machine anyway.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder for durable job data, ensuring Spark checkpoints there."""
    sc = spark.sparkContext
    base = spark.conf.get(_CHECKPOINT_KEY, None)
    if not base:
        base = sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {_CHECKPOINT_KEY} to a folder on shared storage before running jobs"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cropsentinel-"))
        base = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def job_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` inside the shared folder."""
    path = f"{shared_dir(spark)}/cropsentinel/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def materialize(df):
    """Cut lineage by checkpointing ``df`` into the shared folder (eager)."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per application).

    The package source is zipped in memory, written to the shared folder and
    registered with ``addPyFile``, the same mechanism as ``--py-files``.
    """
    import io
    import zipfile

    import cropsentinel

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(cropsentinel.__file__))
    root = os.path.dirname(pkg_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for folder, _, files in os.walk(pkg_dir):
            for f in sorted(files):
                if f.endswith((".py", ".sql")):
                    full = os.path.join(folder, f)
                    z.write(full, os.path.relpath(full, root))
    target = f"{shared_dir(spark)}/cropsentinel/pyfiles/{uuid.uuid4().hex}/cropsentinel.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    out = fs.create(path, False)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)


def at_once(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """The results of jobs that run side by side, so that one uses the cores while another waits."""
    ship_package(spark)
    with ThreadPoolExecutor(len(jobs)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [job.result() for job in running]


def spread(df):
    """Deal rows evenly over the cores, for CPU-heavy per-row Python work.

    The number of partitions follows the settings and not the plan: asking an
    adaptive plan for its partitions would run all its earlier stages once more.
    """
    spark = df.sparkSession
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(wanted, spark.sparkContext.defaultParallelism))
