"""The daily pipeline: extract, load and transform, followed by statistics and the dashboard."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import asdict, dataclass
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, lit, to_date

from tremorline.analytics.summary import DASHBOARD_ROWS, compute_statistics
from tremorline.functions.numbers import finite_or_null
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.functions.times import RELOAD_DAYS, ReloadWindow
from tremorline.operators.scalars import with_scalar_columns
from tremorline.plans.dashboard import (
    latest_first_order,
    read_latest_partitions,
    publish,
)
from tremorline.plans.extract import extract, list_run_dates
from tremorline.plans.load import LoadReport, load_extracted, load_folder
from tremorline.plans.transform import restate_window
from tremorline.plans.upkeep import compact
from tremorline.sources.inputs import read_table, create_small_dataframe
from tremorline.sources.warehouse import Warehouse, create_working_copy

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """The retry count and delay for a failed step. All steps are idempotent."""

    times: int = 1
    pause_seconds: float = 300.0

    def run(self, name: str, step: Callable[[], Any]) -> Any:
        for _ in range(self.times):
            try:
                return step()
            except Exception:
                log.exception(
                    "%s failed; trying again in %g s", name, self.pause_seconds
                )
                time.sleep(self.pause_seconds)
        return step()


NO_RETRY = RetryPolicy(times=0)
SCHEDULED_RETRY = RetryPolicy()


def run_steps(
    warehouse: Warehouse,
    responses: DataFrame,
    window: ReloadWindow,
    retry: RetryPolicy = NO_RETRY,
    last_step: str = "transform",
    dedup: bool = False,
    load_newest: bool = False,
) -> dict[str, Any]:
    """Run one day's steps and return their reports by step name. A failure aborts the run.

    The run is marked as finished only after the transform succeeds. With `load_newest`, the
    load step uses the most recently written snapshot instead of selecting one by run date.
    """
    run_date = window.run_date

    def load() -> LoadReport:
        if not load_newest:
            return load_extracted(warehouse, snapshot_name_for(run_date))
        (report,) = load_folder(warehouse, warehouse.snapshots, latest_only=True)
        if report.status == "rejected":
            raise ValueError(f"{report.file_name} has malformed lines")
        return report

    steps = {
        "extract": lambda: extract(warehouse, responses, [run_date]),
        "load": load,
        "transform": lambda: restate_window(warehouse, window, dedup=dedup),
    }
    retry.run("prepare", warehouse.prepare)
    state_file = warehouse.runs / f"{run_date}.json"
    reports = {}
    state_file.write_json({"finished": False})
    for name, step in steps.items():
        reports[name] = retry.run(name, step)
        completed_steps = {
            step_name: asdict(report) for step_name, report in reports.items()
        }
        state_file.write_json(
            {"finished": len(reports) == len(steps), **completed_steps}
        )
        if name == last_step:
            break
    return reports


def is_finished(warehouse: Warehouse, run_date: date) -> bool:
    state = (warehouse.runs / f"{run_date}.json").read_json()
    return bool(state and state["finished"])


def run_day(
    warehouse: Warehouse,
    responses: DataFrame,
    window: ReloadWindow,
    retry: RetryPolicy = NO_RETRY,
) -> DataFrame:
    """Run one day and return its row counts, plus stage table statistics if it inserted rows."""
    reports = run_steps(warehouse, responses, window, retry)
    transform_report = reports["transform"]
    counts = {
        "extracted": reports["extract"].features,
        "raw_deleted": reports["load"].deleted,
        "stage_deleted": transform_report.deleted,
        "stage_inserted": transform_report.inserted,
        "quarantined": transform_report.quarantined,
    }
    return _with_statistics(warehouse, counts, transform_report.inserted > 0)


def _with_statistics(
    warehouse: Warehouse, counts: dict[str, int], include_stats: bool
) -> DataFrame:
    """Return one row of `counts` and stage table statistics (null unless `include_stats`)."""
    stats = compute_statistics(warehouse.stage.read())
    values = stats.first() if include_stats else [None] * len(stats.columns)
    log.info("stage table: %s", dict(zip(stats.columns, values)))
    return create_small_dataframe(
        stats.sparkSession, [values], stats.schema.toNullable()
    ).select(
        *(lit(count).cast("long").alias(name) for name, count in counts.items()), "*"
    )


def refresh_dashboard(
    warehouse: Warehouse, rows: int | None = DASHBOARD_ROWS
) -> dict[str, DataFrame]:
    """Publish the warehouse's dashboard, reading only the latest stage table partitions."""
    warehouse.prepare()
    stage = read_latest_partitions(warehouse.stage, rows)
    return publish(stage, warehouse.dashboard, latest_first_order(), rows)


def run_scheduled(
    warehouse: Warehouse,
    responses: DataFrame,
    window: ReloadWindow,
    retry: RetryPolicy = SCHEDULED_RETRY,
    dedup: bool = False,
) -> dict[str, DataFrame]:
    """Run the scheduled pipeline with retries: extract, load, transform, statistics and dashboard.

    Returns the dashboard datasets, plus the run's row counts and statistics under 'report'.
    """
    reports = run_steps(
        warehouse, responses, window, retry, dedup=dedup, load_newest=True
    )
    load_report = reports["load"]
    transform_report = reports["transform"]
    counts = {
        "loaded": load_report.inserted,
        "missing_time": transform_report.missing_time,
        "repeats": transform_report.repeats,
        "quarantined": transform_report.quarantined,
        "inserted": transform_report.inserted,
    }
    has_inserts = transform_report.inserted > 0
    stats = retry.run(
        "statistics", lambda: _with_statistics(warehouse, counts, has_inserts)
    )
    report = stats.select(lit(load_report.file_name).alias("loaded_file"), "*")
    return retry.run("dashboard", lambda: refresh_dashboard(warehouse)) | {
        "report": report
    }


def catch_up(
    warehouse: Warehouse,
    responses: DataFrame,
    days: int = RELOAD_DAYS,
    retry: RetryPolicy = NO_RETRY,
    stop_after_loading: date | None = None,
) -> list[date]:
    """Backfill unfinished runs, oldest first, and return the dates completed.

    To test restart recovery, `stop_after_loading` stops the backfill after that date's load step.
    """
    completed_dates = []
    for run_date in list_run_dates(responses):
        window = ReloadWindow(run_date, days)
        if is_finished(warehouse, run_date):
            log.info("the run of %s has finished before", run_date)
        elif run_date == stop_after_loading:
            run_steps(warehouse, responses, window, retry, last_step="load")
            break
        else:
            run_steps(warehouse, responses, window, retry)
            completed_dates.append(run_date)
    return completed_dates


def daily_etl_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 13),
    days: int = RELOAD_DAYS,
) -> DataFrame:
    """Process one day's feed responses into the stage table, and return counts and statistics.

    The counts are the rows extracted, deleted, inserted and quarantined by each step. The
    statistics cover the whole stage table, and are null if the run inserted nothing.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes", "stage_quakes")
    responses = read_table(spark, data_dir, "feed_responses")
    return run_day(warehouse, responses, ReloadWindow(run_date, days))


def daily_run_with_dashboard(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 13),
    days: int = RELOAD_DAYS,
) -> DataFrame:
    """Run the scheduled pipeline for one day and return the rows shown on the dashboard.

    These are the 500 latest stage rows with their marker colour.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes", "stage_quakes")
    responses = read_table(spark, data_dir, "feed_responses")
    window = ReloadWindow(run_date, days)
    return run_scheduled(warehouse, responses, window, RetryPolicy(pause_seconds=1))[
        "events"
    ].drop("id")


def deduplicated_daily_run(
    spark: SparkSession,
    data_dir: str,
    run_date: date = date(2024, 3, 13),
    days: int = RELOAD_DAYS,
) -> DataFrame:
    """Run all five jobs with event deduplication on a compacted stage table, and return a report.

    `repeats` counts the window's raw rows that are superseded by a later report of the same event.
    The statistics are null if nothing was inserted. The peak is computed from the dashboard rows.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes", "stage_quakes")
    compact(warehouse)
    responses = read_table(spark, data_dir, "feed_responses")
    window = ReloadWindow(run_date, days)
    outputs = run_scheduled(warehouse, responses, window, NO_RETRY, dedup=True)
    return with_scalar_columns(
        outputs["report"], outputs["headline"].select("peak_date", "peak_count")
    )


def daily_runs_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and resume a backfill to test recovery, and return daily stage table aggregates.

    The backfill stops after the middle run's load, when the raw and stage tables are out of sync.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes", "stage_quakes")
    responses = read_table(spark, data_dir, "feed_responses")
    if run_dates := list_run_dates(responses):
        catch_up(
            warehouse, responses, stop_after_loading=run_dates[len(run_dates) // 2]
        )
        catch_up(warehouse, responses)
    return (
        warehouse.stage.read()
        .filter(col("dt").isNotNull())
        .groupBy(to_date("dt").alias("event_date"))
        .agg(
            F.count("*").alias("row_count"),
            avg(finite_or_null("magnitude")).alias("avg_magnitude"),
            count_distinct("region").alias("region_count"),
        )
    )
