"""Session settings and the shared folder for intermediate and output tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


# Settings for large clusters (hundreds of executors, tens of TB): many initial
# shuffle partitions that adaptive execution coalesces to ~256 MB each, larger
# file splits, and skew-join splitting of partitions far above the median.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
}


def build_session(master: str | None = None, app_name: str = "lustra", **conf) -> SparkSession:
    """A session with the settings the steps assume (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    When it is unset on a local-mode session (tests, a laptop), a fresh folder
    is made and registered. On a cluster an unset value is an error: a
    machine-local folder would not be visible to other executors."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="lustra-checkpoint-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fresh path for tables written by one run, under the shared folder."""
    base = checkpoint_dir(spark)
    return "/".join([base, "lustra-work", uuid.uuid4().hex, *parts])


def materialized(df):
    """Write ``df`` as a Parquet table under the shared folder and read it back.

    This cuts the lineage (later jobs start from the table, and a lost
    executor does not send them back through the steps before) and, unlike
    an RDD checkpoint, is computed once and read back column-pruned."""
    path = work_path(df.sparkSession, "table")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def run_concurrently(*jobs):
    """Run independent actions (zero-argument callables) at the same time.

    Spark schedules jobs from several threads side by side, so small
    statistics jobs share the cluster instead of queueing. The threads carry
    the caller's job group and scheduler properties."""
    from concurrent.futures import ThreadPoolExecutor

    from pyspark import inheritable_thread_target

    if len(jobs) <= 1:
        return [job() for job in jobs]
    active = SparkSession.getActiveSession()
    wrap = inheritable_thread_target(active) if active is not None else inheritable_thread_target
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(wrap(job)) for job in jobs]
        return [f.result() for f in futures]
