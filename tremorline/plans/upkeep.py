"""Stage table maintenance: schema evolution and deduplication."""

from __future__ import annotations

import logging
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tremorline.functions.numbers import finite_or_null
from tremorline.operators.latest import latest_per_key
from tremorline.operators.numbering import numbered
from tremorline.schemas import STAGE_V1_SCHEMA
from tremorline.session import run_concurrently
from tremorline.sources.inputs import read_table
from tremorline.sources.partitions import collect_partition_names
from tremorline.sources.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    create_working_copy,
)

log = logging.getLogger(__name__)


def _position() -> dict[str, Column]:
    return {
        f"_{name}": finite_or_null(name) for name in ("latitude", "longitude", "depth")
    }


def latest_reports(stage: DataFrame) -> DataFrame:
    """Deduplicate by event, keeping the row with the highest id unchanged.

    All rows with a null `dt` are kept.
    """
    dedup_keys = {**_position(), "_undated": when(col("dt").isNull(), col("id"))}
    latest = latest_per_key(stage.withColumns(dedup_keys), ["dt", *dedup_keys], ["id"])
    return latest.select(*stage.columns)


def compact(warehouse: Warehouse) -> int:
    """Deduplicate the stage table by event and return the number of rows removed.

    An event's reports share a date partition, so only partitions with duplicates are rewritten.
    """
    warehouse.prepare()
    stage = warehouse.stage
    report_counts = (
        stage.read()
        .filter("dt IS NOT NULL")
        .groupBy("dt", *_position().values())
        .count()
    )
    dates, removed_count = (
        report_counts.filter(col("count") > 1)
        .agg(
            collect_partition_names(stage.partitioning.value()), F.sum(col("count") - 1)
        )
        .first()
    )
    stage.revise(latest_reports, dates)
    log.info("removed %d stage rows from %d dates", removed_count or 0, len(dates))
    return removed_count or 0


def stage_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stage table and return the updated table.

    Unlike a backfill, this needs no raw rows, so it also works for dates whose snapshots have
    been deleted.
    """
    warehouse = create_working_copy(spark, data_dir, "stage_quakes")
    compact(warehouse)
    return warehouse.stage.read()


def stage_schema_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upgrade a stage table from the v1 schema, append the current rows, and return it.

    The v1 schema has no `depth` or `raw_time`. Existing files are not rewritten, so both columns
    are null for v1 rows.
    """
    warehouse = create_scratch_warehouse(spark)
    stage_v1 = replace(warehouse.stage, schema=STAGE_V1_SCHEMA)
    stage_v1.prepare()
    _, current_rows = run_concurrently(
        spark,
        lambda: stage_v1.append(read_table(spark, data_dir, "stage_quakes_v1")),
        lambda: numbered(read_table(spark, data_dir, "stage_quakes").orderBy("id")),
    )
    warehouse.stage.prepare()
    warehouse.stage.append(warehouse.stage.with_fresh_ids(current_rows))
    return warehouse.stage.read().drop("id")
