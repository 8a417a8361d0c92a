"""Transform raw rows into stage rows: convert epoch times to timestamps and split place strings."""

from __future__ import annotations

import logging
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, length, lit, octet_length, when

from tremorline.functions.numbers import finite_or_null, nullify_non_finite
from tremorline.functions.places import stage_place, stage_region
from tremorline.functions.times import (
    RELOAD_DAYS,
    ReloadWindow,
    from_epoch_millis,
    is_plausible_time,
    utc_now,
)
from tremorline.operators.latest import latest_per_key
from tremorline.operators.numbering import numbered
from tremorline.schemas import (
    MAX_TEXT_LENGTH,
    MEASUREMENTS,
    RAW_SCHEMA,
    RAW_EVENT_KEY,
    STAGE_SCHEMA,
)
from tremorline.session import (
    materialize,
    materialize_with_count,
    release,
    run_concurrently,
)
from tremorline.sources.inputs import read_table
from tremorline.sources.warehouse import (
    Warehouse,
    create_scratch_warehouse,
    create_working_copy,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TransformReport:
    """Row counts for a transform run.

    `missing_time` counts all raw rows with a null time, which never fall in any window.
    """

    deleted: int
    fetched: int
    inserted: int
    quarantined: int
    repeats: int = 0
    missing_time: int = 0


@dataclass(frozen=True)
class BackfillReport:
    kept: int
    repeated: int
    quarantined: int


def stage_rejection_reason() -> Column:
    """Return a raw row's rejection reason: 'unusable_time', 'text_too_long', or null if valid."""
    max_part_length = greatest(
        length(stage_region("place")), length(stage_place("place"))
    )
    too_long = (octet_length("place") > MAX_TEXT_LENGTH) & (
        max_part_length > MAX_TEXT_LENGTH
    )
    return when(is_plausible_time("time"), when(too_long, "text_too_long")).otherwise(
        "unusable_time"
    )


def get_invalid_rows(raw: DataFrame) -> DataFrame:
    """Return the raw rows that cannot be staged, with their rejection `reason`."""
    return raw.withColumn("reason", stage_rejection_reason()).filter(
        col("reason").isNotNull()
    )


def to_stage(raw: DataFrame) -> DataFrame:
    """Filter to valid raw rows and add or replace the stage table's columns."""
    return raw.filter(stage_rejection_reason().isNull()).withColumns(
        {
            "dt": from_epoch_millis("time"),
            "region": stage_region("place"),
            "place": stage_place("place"),
            "raw_time": col("time"),
            "created_at": utc_now(),
        }
    )


def latest_raw_reports(raw: DataFrame) -> DataFrame:
    """Deduplicate by event, keeping the row with the highest id unchanged.

    All rows with a null or implausible time are kept.
    """
    dedup_keys = {
        f"_{name}": finite_or_null(name) for name in RAW_EVENT_KEY if name != "time"
    }
    dedup_keys["_untimed"] = when(is_plausible_time("time"), None).otherwise(col("id"))
    latest = latest_per_key(raw.withColumns(dedup_keys), ["time", *dedup_keys], ["id"])
    return latest.select(*raw.columns)


def restate_window(
    warehouse: Warehouse,
    window: ReloadWindow,
    raw: DataFrame | None = None,
    dedup: bool = False,
) -> TransformReport:
    """Recompute the stage rows in `window` from `raw`, which defaults to the stored raw table.

    With `dedup`, only each event's latest report is staged. Only the window's date partitions are
    read and written. After an interruption, they contain either all old rows or all new rows.
    """
    warehouse.prepare()
    spark = warehouse.root.spark
    stage = warehouse.stage
    dates = [str(day) for day in window.dates]
    in_window = window.holds("dt")
    raw, missing_time = (
        _read_overlapping_snapshots(warehouse, window) if raw is None else (raw, None)
    )
    with ExitStack() as stack:
        backup, (new_rows, fetched), missing_time = run_concurrently(
            spark,
            lambda: stack.enter_context(stage.fallback(dates, counting=in_window)),
            lambda: _fetch_window(raw, window, dedup),
            lambda: (
                raw.filter("time IS NULL").count()
                if missing_time is None
                else missing_time
            ),
        )
        deleted = backup.matching
        retained = backup.total - backup.matching
        rows = to_stage(stage.with_fresh_ids(new_rows)).select(*STAGE_SCHEMA.names)
        if retained:
            # The window covers only part of its last partition, so write the other rows back.
            rows = rows.union(backup.rows.filter(~in_window))
        inserted, quarantined = run_concurrently(
            spark,
            lambda: stage.replace(rows, dates) - retained,
            lambda: _quarantine_rows(
                warehouse, get_invalid_rows(new_rows), str(window.run_date)
            ),
        )
    duplicates = fetched - inserted - quarantined
    report = TransformReport(
        deleted, fetched, inserted, quarantined, duplicates, missing_time
    )
    log.info("%s to %s: %s", window.first_date, window.run_date, report)
    return report


def _fetch_window(
    raw: DataFrame, window: ReloadWindow, dedup: bool
) -> tuple[DataFrame, int]:
    """Return the raw rows to stage, numbered in id order, and the count before deduplication."""
    # Sorting samples its input for range partitioning; materialize to avoid a second raw scan.
    window_rows, count = materialize_with_count(
        raw.select(*RAW_SCHEMA.names).filter(window.holds_millis("time"))
    )
    selected = latest_raw_reports(window_rows) if dedup else window_rows
    numbered_rows = numbered(selected.orderBy("id"))
    release(window_rows)
    return numbered_rows, count


def _read_overlapping_snapshots(
    warehouse: Warehouse, window: ReloadWindow
) -> tuple[DataFrame, int]:
    """Read the snapshots that overlap the window, and count all raw rows with a null time."""
    time_stats = warehouse.raw.spans()
    overlapping = [
        name
        for name, (min_time, max_time, _) in time_stats.items()
        if min_time is not None
        and min_time < window.end_millis
        and max_time >= window.start_millis
    ]
    return warehouse.raw.read(overlapping), sum(
        stats.missing for stats in time_stats.values()
    )


def backfill(warehouse: Warehouse, raw: DataFrame | None = None) -> BackfillReport:
    """Rebuild the full stage table from each event's latest raw row, preserving that row's id."""
    warehouse.prepare()
    raw = (warehouse.raw.read() if raw is None else raw).select(*RAW_SCHEMA.names)
    events = materialize(nullify_non_finite(latest_raw_reports(raw), *MEASUREMENTS))
    # Counting the raw rows reads only the Parquet footers.
    inserted, quarantined, raw_count = run_concurrently(
        raw.sparkSession,
        lambda: warehouse.stage.revise(lambda _: to_stage(events)),
        lambda: _quarantine_rows(warehouse, get_invalid_rows(events), "backfill"),
        raw.count,
    )
    release(events)
    report = BackfillReport(inserted, raw_count - inserted - quarantined, quarantined)
    log.info("%s", report)
    return report


def _quarantine_rows(warehouse: Warehouse, invalid_rows: DataFrame, run_id: str) -> int:
    rows = invalid_rows.select(*RAW_SCHEMA.names, "reason", lit(run_id).alias("run"))
    return warehouse.set_aside(rows, "raw_rows", "run", [run_id])


def transform_stage_window(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 3, 10),
    days: int = RELOAD_DAYS,
) -> DataFrame:
    """Recompute the trailing window of the stage table and return the updated table.

    The feed revises recent events, so the window's stage rows are replaced by one new row per
    raw row in the window. Rows outside the window or with a null time are unchanged. Rows whose
    region or place exceeds the length limit are quarantined.
    """
    warehouse = create_working_copy(spark, data_dir, "stage_quakes")
    restate_window(
        warehouse, ReloadWindow(as_of, days), read_table(spark, data_dir, "raw_quakes")
    )
    return warehouse.stage.read().drop("id", "created_at")


def stage_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stage table from the full raw history, deduplicated by event, and return it.

    Overlapping snapshots contain duplicate events, which inflate every count. Rows are
    deduplicated on time, position and depth, keeping the last loaded row with its id as
    `source_id`. Rows with an implausible time or text over the length limit are quarantined.
    """
    warehouse = create_scratch_warehouse(spark)
    backfill(warehouse, read_table(spark, data_dir, "raw_quakes"))
    return (
        warehouse.stage.read().withColumnRenamed("id", "source_id").drop("created_at")
    )
