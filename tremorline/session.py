"""Spark session setup and helpers for materializing intermediate results to shared storage."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from tremorline.sources.files import Location, WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Listing a year of daily partitions on the driver is faster than launching a Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "400",
    # Opening a file costs more than writing a few rows, so parallelize even small writes.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # A daily run generates several hundred classes; the default cache of 100 forces recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds custom classes, and per-session class loaders slow down all compilation.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_MAX_CONCURRENT_ACTIONS = 16

# Intermediate results have no external readers, so skip the _SUCCESS marker.
_MATERIALIZE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

_MATERIALIZED_FOLDERS: WeakKeyDictionary[DataFrame, WorkFolder] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, spark-submit determines it."""
    builder = SparkSession.builder.appName("tremorline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


def get_shared_folder(spark: SparkSession) -> Location:
    """Return the folder shared by all executors, as configured by `spark.checkpoint.dir`.

    The setting is optional only in local mode: on a cluster, a local temporary folder
    would be lost along with the executor that wrote to it.
    """
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if folder:
        return Location(spark, folder)
    if context.master != "local" and not context.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tremorline-"))
    return Location(spark, context.getCheckpointDir())


def create_scratch_folder(spark: SparkSession, label: str) -> WorkFolder:
    """Create a scratch folder under the shared folder, to be deleted on application exit."""
    folder = get_shared_folder(spark).new_work_folder(label)
    folder.remove_on_exit()
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to the shared folder as Parquet and return a DataFrame that reads them back.

    This truncates the lineage, makes the result resilient to executor loss, and gives the
    optimizer accurate size statistics.
    """
    folder = create_scratch_folder(rows.sparkSession, "step")
    rows.write.options(**_MATERIALIZE_OPTIONS).parquet((folder / "rows").path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(
        (folder / "rows").path
    )
    _MATERIALIZED_FOLDERS[materialized] = folder
    return materialized


def release(*dataframes: DataFrame) -> None:
    """Delete the files backing `materialize` results that are no longer needed.

    Other DataFrames are ignored, so an iterative job can safely pass its initial input too.
    """
    for df in dataframes:
        if folder := _MATERIALIZED_FOLDERS.pop(df, None):
            folder.remove()


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize `rows` and compute the aggregates in `metrics` during the write."""
    observation = Observation()
    metric_columns = (metric.alias(name) for name, metric in metrics.items())
    return materialize(rows.observe(observation, *metric_columns)), observation.get


def materialize_with_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize `rows` and count those matching `condition` (default: all) during the write."""
    count_expr = count("*") if condition is None else count_if(condition)
    materialized, metrics = materialize_with_metrics(rows, count=count_expr)
    return materialized, metrics["count"]


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse across actions in a `with` block, and unpersist on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions before returning or raising, so a retry never races an in-flight write.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
