"""Readers for the tables in a data directory, each stored as `<name>.parquet`."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.functions.times import midnight
from tremorline.schemas import STAGE_SCHEMA, TABLE_SCHEMAS
from tremorline.sources.files import Location

# Maximum Parquet bytes per core in a micro-batch (at least one file is always read).
MAX_BATCH_BYTES_PER_CORE = 256 * 2**20


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema from a single file or a partitioned folder."""
    schema = TABLE_SCHEMAS[table_name]
    return (
        spark.read.schema(schema)
        .parquet(table_path(data_dir, table_name))
        .select(*schema.names)
    )


def read_stage_date_range(
    spark: SparkSession,
    data_dir: str,
    since: date | None = None,
    before: date | None = None,
) -> DataFrame:
    """Read stage rows with `dt` in [`since`, `before`), with partition pruning in a warehouse."""
    stage_df = spark.read.schema(STAGE_SCHEMA).parquet(
        table_path(data_dir, "stage_quakes")
    )
    for name in {"dt", "event_date"}.intersection(stage_df.columns):
        to_bound = midnight if name == "dt" else lit
        if since:
            stage_df = stage_df.where(col(name) >= to_bound(since))
        if before:
            stage_df = stage_df.where(col(name) < to_bound(before))
    return stage_df.select(*STAGE_SCHEMA.names)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a table as a stream that picks up new files as they land in its folder."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[table_name]).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        cores = spark.sparkContext.defaultParallelism
        reader = reader.option("maxBytesPerTrigger", MAX_BATCH_BYTES_PER_CORE * cores)
    # The file source requires a directory or a glob; a glob also matches single-file tables.
    return reader.parquet(table_path(data_dir, f"{{{table_name}}}"))


def read_folders(
    spark: SparkSession, schema: StructType, *folders: Location
) -> DataFrame:
    """Recursively read the Parquet files in `folders`, skipping folders that do not exist."""
    paths = [folder.path for folder in folders if folder.exists()]
    if not paths:
        return create_small_dataframe(spark, [], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(*paths)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame (e.g. job counts) via Arrow to avoid starting Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with few splits before costly parsing. Large scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if 2 * df.rdd.getNumPartitions() <= cores else df
