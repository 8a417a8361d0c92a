"""Audits of the daily jobs: missed runs, data quality and raw-to-stage reconciliation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, date_diff, to_date, when

from tremorline.functions.geo import has_valid_coordinates
from tremorline.functions.magnitudes import is_plausible_depth
from tremorline.functions.numbers import (
    finite_or_null,
    floor_divide,
    nullify_non_finite,
)
from tremorline.functions.snapshot_names import snapshot_date
from tremorline.functions.times import (
    FIRST_PLAUSIBLE_DAY,
    LAST_PLAUSIBLE_DAY,
    MINUTE_MS,
    date_of_millis,
    is_plausible_time,
    to_epoch_millis,
)
from tremorline.operators.calendar import fill_missing_dates
from tremorline.schemas import MEASUREMENTS, SNAPSHOT_SCHEMA
from tremorline.sources.inputs import read_table


def snapshot_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each calendar day's snapshot is on disk and loaded into the raw table.

    `state` is 'loaded', 'not_loaded' (on disk only), 'file_gone' (in the table only) or
    'missed'. `days_since_load` shows whether a gap exceeds the reload window.
    """
    loaded_counts = (
        read_table(spark, data_dir, "raw_quakes").groupBy("file_name").count()
    )
    daily_counts = (
        loaded_counts.unionByName(
            read_table(spark, data_dir, "snapshot_files"), allowMissingColumns=True
        )
        .groupBy(snapshot_date("file_name").alias("snapshot_date"))
        .agg(F.sum("count").alias("raw_rows"), count("modified_at").alias("files"))
    )
    on_disk = col("files") > 0
    has_rows = col("raw_rows") > 0
    preceding_window = Window.orderBy("snapshot_date").rowsBetween(
        Window.unboundedPreceding, -1
    )
    last_load_date = F.max(when(has_rows, col("snapshot_date"))).over(preceding_window)
    state = when(on_disk, when(has_rows, "loaded").otherwise("not_loaded")).otherwise(
        when(has_rows, "file_gone").otherwise("missed")
    )
    return fill_missing_dates(daily_counts, [], "snapshot_date").select(
        "snapshot_date",
        on_disk.alias("on_disk"),
        "raw_rows",
        state.alias("state"),
        date_diff("snapshot_date", last_load_date).alias("days_since_load"),
    )


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates and rows with missing or implausible values in each loaded snapshot.

    A row can fail several checks. `zero_position` counts rows at (0, 0), which extraction writes
    for missing coordinates. `repeats` counts exact duplicates, excluding the first occurrence.
    """
    raw = nullify_non_finite(read_table(spark, data_dir, "raw_quakes"), *MEASUREMENTS)
    failure_conditions = {
        "missing_time": col("time").isNull(),
        "bad_time": ~is_plausible_time("time"),
        "missing_place": _check_fails(col("place") != ""),
        "missing_magnitude": col("magnitude").isNull(),
        "bad_position": _check_fails(has_valid_coordinates()),
        "zero_position": (col("latitude") == 0) & (col("longitude") == 0),
        "bad_depth": _check_fails(is_plausible_depth("depth")),
    }
    row_count = col("count")
    return (
        raw.fillna("", ["file_name"])
        .groupBy(*SNAPSHOT_SCHEMA.names)
        .count()
        .groupBy("file_name")
        .agg(
            F.sum(row_count).alias("row_count"),
            *(
                F.sum(when(condition, row_count).otherwise(0)).alias(name)
                for name, condition in failure_conditions.items()
            ),
            F.sum(row_count - 1).alias("repeats"),
        )
    )


def raw_stage_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and stage tables by day to find days that need the transform rerun.

    A day's `state` is 'agree' if both tables have the same row count and maximum magnitude.
    Otherwise it is 'differ', 'raw_only' or 'stage_only'.
    """
    raw = read_table(spark, data_dir, "raw_quakes").filter(is_plausible_time("time"))
    stage = read_table(spark, data_dir, "stage_quakes").filter(
        to_date("dt").between(FIRST_PLAUSIBLE_DAY, LAST_PLAUSIBLE_DAY)
    )

    def aggregate_by_day(df: DataFrame, date_col: Column, prefix: str) -> DataFrame:
        return df.groupBy(date_col.alias("event_date")).agg(
            count("*").alias(f"{prefix}_rows"),
            F.max(finite_or_null("magnitude")).alias(f"{prefix}_max_magnitude"),
        )

    daily_stats = aggregate_by_day(raw, date_of_millis("time"), "raw").join(
        aggregate_by_day(stage, to_date("dt"), "stage"), "event_date", "full"
    )
    same_count = col("raw_rows") == col("stage_rows")
    same_max_magnitude = col("raw_max_magnitude").eqNullSafe(col("stage_max_magnitude"))
    state = (
        when(col("stage_rows") == 0, "raw_only")
        .when(col("raw_rows") == 0, "stage_only")
        .when(same_count & same_max_magnitude, "agree")
        .otherwise("differ")
    )
    return daily_stats.fillna(0, ["raw_rows", "stage_rows"]).select(
        "event_date",
        "raw_rows",
        "stage_rows",
        "raw_max_magnitude",
        "stage_max_magnitude",
        state.alias("state"),
    )


def stage_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage rows by the number of minutes `dt` is ahead of the source `raw_time`.

    Whole-hour offsets suggest a conversion in a local time zone. The write timestamps identify
    the runs responsible, and `on_wrong_date` counts the rows that distort the daily counts.
    """
    stage = read_table(spark, data_dir, "stage_quakes")
    offset_ms = to_epoch_millis("dt") - col("raw_time")
    offset_minutes = floor_divide(offset_ms + MINUTE_MS // 2, MINUTE_MS)
    return (
        stage.filter(col("dt").isNotNull() & is_plausible_time("raw_time"))
        .groupBy(offset_minutes.alias("offset_minutes"))
        .agg(
            count("*").alias("row_count"),
            count_if(to_date("dt") != date_of_millis("raw_time")).alias(
                "on_wrong_date"
            ),
            F.min("created_at").alias("first_written"),
            F.max("created_at").alias("last_written"),
        )
    )


def _check_fails(check: Column) -> Column:
    """Return true where `check` evaluates to false or null."""
    return ~check.eqNullSafe(True)
