"""Track events added, revised and removed between daily snapshots.

Snapshots overlap, so the raw table repeats an event for each snapshot that contained it.
Duplicates of skewed keys are pre-aggregated, so a single event's window partition is never
more than a small fraction of a task's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    size,
    unix_date,
)

from tremorline.functions.numbers import nullify_non_finite
from tremorline.functions.snapshot_names import snapshot_date
from tremorline.functions.times import LAST_PLAUSIBLE_DAY, RELOAD_DAYS, epoch_day
from tremorline.operators.scalars import with_scalar_columns
from tremorline.operators.skew import detect_skewed_keys
from tremorline.schemas import MEASUREMENTS, RAW_EVENT_KEY
from tremorline.session import materialize
from tremorline.sources.inputs import read_table


def get_timed_reports(raw: DataFrame) -> DataFrame:
    return nullify_non_finite(raw.filter(col("time").isNotNull()), *MEASUREMENTS)


def get_dated_reports(raw: DataFrame) -> DataFrame:
    """Return the reports with a `snapshot_date` that can be parsed from their file name."""
    reports_df = get_timed_reports(raw).withColumn(
        "snapshot_date", snapshot_date("file_name")
    )
    return reports_df.filter(col("snapshot_date").isNotNull())


def get_event_snapshots(raw: DataFrame) -> DataFrame:
    """Return one row per event and snapshot date, with its latest `magnitude` and `first_id`.

    The output is partitioned by event and sorted by date, so downstream windows over an event
    need no additional shuffle.
    """
    date_window = Window.partitionBy(*RAW_EVENT_KEY).orderBy("snapshot_date")
    same_date_window = date_window.rangeBetween(Window.currentRow, Window.currentRow)
    is_duplicate = (
        lag("snapshot_date").over(date_window).eqNullSafe(col("snapshot_date"))
    )
    return (
        _preaggregate_skewed_reports(raw)
        .select(
            *RAW_EVENT_KEY,
            "snapshot_date",
            max_by("magnitude", "id").over(same_date_window).alias("magnitude"),
            F.min("id").over(same_date_window).alias("first_id"),
            is_duplicate.alias("is_copy"),
        )
        .filter(~col("is_copy"))
        .drop("is_copy")
    )


def _preaggregate_skewed_reports(raw: DataFrame) -> DataFrame:
    """Return the dated reports, reducing skewed `time` keys to one row per event and date.

    Each aggregated row has the latest magnitude and the lowest id. Other events are rarely
    duplicated within a snapshot, so aggregating them would cost a shuffle and remove few rows.
    """
    columns = [*RAW_EVENT_KEY, "snapshot_date", "magnitude", "id"]
    is_skewed = detect_skewed_keys(get_timed_reports(raw), "time")
    if is_skewed is None:
        return get_dated_reports(raw).select(*columns)
    preaggregated_df = (
        get_dated_reports(raw.filter(is_skewed))
        .groupBy(*RAW_EVENT_KEY, "snapshot_date")
        .agg(max_by("magnitude", "id").alias("magnitude"), F.min("id").alias("id"))
    )
    return (
        get_dated_reports(raw.filter(~is_skewed))
        .select(*columns)
        .unionByName(preaggregated_df)
    )


def raw_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table to one row per event, with its latest values and file lineage.

    Events are keyed by time, position and depth, and the highest id is the latest report.
    `reports` counts an event's rows, and `snapshots` counts the distinct files that contain
    it, from `first_file` to `last_file`.
    """
    reports_df = get_timed_reports(read_table(spark, data_dir, "raw_quakes"))
    # There is one file per day, so this set stays small however many rows an event has.
    file_names = collect_set("file_name")
    events_df = reports_df.groupBy(*RAW_EVENT_KEY).agg(
        F.max("id").alias("last_id"),
        max_by("place", "id").alias("place"),
        max_by("magnitude", "id").alias("magnitude"),
        count("*").alias("reports"),
        size(file_names).cast("long").alias("snapshots"),
        array_min(file_names).alias("first_file"),
        array_max(file_names).alias("last_file"),
    )
    return events_df.select("last_id", *events_df.drop("last_id").columns)


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events added, revised, unchanged, aged out or withdrawn since the previous snapshot.

    Each observation is compared with the event's next one and aggregated by date. Only this
    small aggregate is joined to the list of snapshots.
    """
    event_window = Window.partitionBy(*RAW_EVENT_KEY).orderBy("snapshot_date")
    transition_counts_df = materialize(
        get_event_snapshots(read_table(spark, data_dir, "raw_quakes"))
        .select(
            col("snapshot_date").alias("previous_date"),
            lead("snapshot_date").over(event_window).alias("seen_next"),
            lead("magnitude")
            .over(event_window)
            .eqNullSafe(col("magnitude"))
            .alias("same"),
            epoch_day("time").alias("event_day"),
        )
        .groupBy("previous_date", "seen_next", "same", "event_day")
        .count()
    )
    date_window = Window.orderBy("previous_date")
    next_snapshots_df = (
        transition_counts_df.groupBy("previous_date")
        .agg(F.sum("count").alias("events"))
        .select(
            "previous_date",
            lead("previous_date").over(date_window).alias("snapshot_date"),
            lead("events").over(date_window).alias("events"),
        )
        .filter(col("snapshot_date").isNotNull())
    )
    is_retained = col("seen_next").eqNullSafe(col("snapshot_date"))
    is_expired = col("event_day") < unix_date("snapshot_date") - RELOAD_DAYS
    change_conditions = {
        "revised": is_retained & ~col("same"),
        "unchanged": is_retained & col("same"),
        "aged_out": ~is_retained & is_expired,
        "withdrawn": ~is_retained & ~is_expired,
    }
    added_count = col("events") - col("revised") - col("unchanged")
    return (
        transition_counts_df.join(next_snapshots_df, "previous_date")
        .groupBy("snapshot_date", "previous_date", "events")
        .agg(
            *(
                F.sum(col("count") * condition.cast("int")).alias(name)
                for name, condition in change_conditions.items()
            )
        )
        .select(
            "snapshot_date",
            "previous_date",
            added_count.alias("added"),
            *change_conditions,
        )
    )


def magnitude_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each event's magnitude, with validity by snapshot date.

    A new `version` starts whenever the magnitude differs from the event's previous
    observation. `valid_to` is null for the current version.
    """
    event_window = Window.partitionBy(*RAW_EVENT_KEY)
    date_window = event_window.orderBy("snapshot_date")
    is_first = row_number().over(date_window) == 1
    is_new_version = is_first | ~lag("magnitude").over(date_window).eqNullSafe(
        col("magnitude")
    )
    return (
        get_event_snapshots(read_table(spark, data_dir, "raw_quakes"))
        .withColumns(
            {"is_new": is_new_version, "first_id": F.min("first_id").over(event_window)}
        )
        .filter("is_new")
        .select(
            "first_id",
            row_number().over(date_window).alias("version"),
            "time",
            "magnitude",
            col("snapshot_date").alias("valid_from"),
            lead("snapshot_date").over(date_window).alias("valid_to"),
        )
    )


def late_report_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of event arrival lag in days, which the reload window must cover.

    Events that predate the earliest snapshot are excluded, since their arrival date is unknown.
    """
    arrival_counts_df = materialize(
        get_dated_reports(read_table(spark, data_dir, "raw_quakes"))
        .groupBy(*RAW_EVENT_KEY)
        .agg(unix_date(F.min("snapshot_date")).alias("first_seen"))
        .groupBy("first_seen", epoch_day("time").alias("event_day"))
        .count()
    )
    last_day = unix_date(lit(LAST_PLAUSIBLE_DAY))
    lags_df = (
        with_scalar_columns(
            arrival_counts_df,
            arrival_counts_df.agg(F.min("first_seen").alias("earliest")),
        )
        .filter(col("event_day").between(col("earliest"), last_day))
        .groupBy((col("first_seen") - col("event_day")).cast("int").alias("lag_days"))
        .agg(F.sum("count").alias("events"))
    )
    running_total = F.sum("events").over(Window.orderBy("lag_days"))
    return lags_df.withColumn(
        "cumulative_share", running_total / F.sum("events").over(Window.partitionBy())
    )
