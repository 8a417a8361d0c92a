"""List and write Hive-style partitions."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import array_append, col, collect_set, count, when

from tremorline.session import run_concurrently
from tremorline.sources.files import Location

# Spark's name for the partition of rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def list_partitions(folder: Location, partition_col: str) -> list[str]:
    """Return a folder's partition values as they appear in the subfolder names."""
    prefix = f"{partition_col}="
    return [
        name.removeprefix(prefix)
        for name in folder.children()
        if name.startswith(prefix)
    ]


def write_partitions(
    df: DataFrame,
    folder: Location,
    partition_col: str,
    *,
    replacing: Collection[str] | None,
    file_format: str = "parquet",
    options: Mapping[str, Any] | None = None,
    regroup: bool = True,
    sort_by: Sequence[str] = (),
    file_order: Sequence[str] = (),
    metrics: Sequence[Column] = (),
) -> dict[str, Any]:
    """Write `df` partitioned by `partition_col`; return the row count ('rows') and `metrics`.

    With `replacing=None`, rows are appended. Otherwise, dynamic partition overwrite is used,
    and any partition in `replacing` that receives no rows is truncated.
    Old files stay in place until every task has succeeded.

    `regroup` rebalances the data into a few evenly sized files per partition, while splitting
    skewed partitions across tasks. Metrics are observed after that shuffle so task retries
    are not double-counted. `file_order` sorts each partition by the given columns across all
    of its files; those columns are not written.
    """
    options, observation = options or {}, Observation()
    partition_metrics = (
        [collect_partition_names(col(partition_col)).alias("filled")]
        if replacing
        else []
    )
    if file_order:
        df = df.repartitionByRange(partition_col, *file_order)
    elif regroup:
        df = df.hint("rebalance", partition_col)
    (
        df.observe(observation, count("*").alias("rows"), *partition_metrics, *metrics)
        .sortWithinPartitions(partition_col, *sort_by, *file_order)
        .drop(*file_order)
        .write.format(file_format)
        .options(**options, partitionOverwriteMode="dynamic")
        .mode("append" if replacing is None else "overwrite")
        .partitionBy(partition_col)
        .save(folder.path)
    )

    def truncate_partition(name: str) -> None:
        writer = df.drop(partition_col, *file_order).limit(0).write.format(file_format)
        writer.options(**options).mode("overwrite").save(
            (folder / f"{partition_col}={name}").path
        )

    write_metrics = observation.get
    to_truncate = set(replacing or ()) - set(write_metrics.get("filled", ()))
    run_concurrently(
        folder.spark, *(partial(truncate_partition, name) for name in to_truncate)
    )
    return write_metrics


def collect_partition_names(value: Column) -> Column:
    """Aggregate the distinct partition values as they appear in the subfolder names."""
    names = collect_set(value).cast("array<string>")
    has_nulls = count(value) < count("*")
    return when(has_nulls, array_append(names, NULL_PARTITION)).otherwise(names)
