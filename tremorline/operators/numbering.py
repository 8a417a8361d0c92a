"""Consecutive row numbering without moving all rows to a single partition."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    length,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    xxhash64,
)

from tremorline.schemas import LONG, make_schema
from tremorline.session import materialize
from tremorline.sources.inputs import create_small_dataframe


def numbered(sorted_df: DataFrame) -> DataFrame:
    """Materialize the rows and add a 1-based `number` column in their existing order."""
    return _number_runs(sorted_df, spark_partition_id())


def number_in_file_order(scan: DataFrame) -> DataFrame:
    """Number rows by file and position, regardless of how Spark splits and packs the files."""
    path = col("_metadata.file_path")
    return _number_runs(scan, struct(length(path), path, "_metadata.file_block_start"))


def _number_runs(df: DataFrame, run_key: Column) -> DataFrame:
    """Number rows consecutively by adding a per-run offset to monotonically increasing IDs.

    Rows that share a `run_key` are read contiguously by one task, so their IDs have no gaps.
    """
    indexed = materialize(
        df.withColumns({"_run": run_key, "_place": monotonically_increasing_id()})
    )
    keyed = indexed.withColumn("_key", xxhash64("_run"))
    run_stats = keyed.groupBy("_run", "_key").agg(F.min("_place"), F.count("*"))
    offsets, next_number = [], 1
    for _, key, first_id, count in sorted(run_stats.collect()):
        offsets.append((key, next_number - first_id))
        next_number += count
    offsets_df = create_small_dataframe(
        df.sparkSession, offsets, make_schema(_key=LONG, _shift=LONG)
    )
    row_number = (col("_place") + col("_shift")).alias("number")
    return keyed.join(offsets_df, "_key").select(*df.columns, row_number)
