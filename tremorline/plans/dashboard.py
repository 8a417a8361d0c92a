"""Publish the dashboard datasets, all derived from the same set of latest stage rows."""

from __future__ import annotations

import logging
import traceback
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_first, lit

from tremorline.analytics import charts, maps, summary
from tremorline.functions.magnitudes import marker_color
from tremorline.functions.numbers import nullify_non_finite
from tremorline.schemas import MEASUREMENTS
from tremorline.session import run_concurrently
from tremorline.sources.files import Location
from tremorline.sources.inputs import read_table, create_small_dataframe
from tremorline.sources.table import Table
from tremorline.sources.warehouse import create_scratch_warehouse

log = logging.getLogger(__name__)

_SUMMARY_COLUMNS = (
    "total",
    "avg_magnitude",
    "median_magnitude",
    "min_magnitude",
    "max_magnitude",
    "avg_depth",
    "center_latitude",
    "center_longitude",
    "first_date",
    "last_date",
    "peak_date",
    "peak_count",
    "top_regions",
    "slope",
    "intercept",
    "r_squared",
)


def latest_first_order() -> list[Column]:
    """Return a newest-first sort order. Ties break on values, as restating a window changes ids."""
    tiebreakers = ("magnitude", "depth", "latitude", "longitude", "region", "place")
    return [desc_nulls_first("dt"), *map(asc_nulls_last, tiebreakers)]


def read_latest_partitions(stage: Table, rows: int | None) -> DataFrame:
    """Read enough recent stage partitions to cover the latest `rows` rows, or all if None."""
    if rows is None:
        return stage.read()
    partitions = stage.partitions()
    # Only four-digit years sort lexicographically. Other years and null dates are always read.
    sortable = [name for name in partitions if name[0].isdigit()]
    unsortable = sorted(set(partitions) - set(sortable))
    days = 4
    while days < len(sortable) and stage.read(sortable[-days:]).count() < rows:
        days *= 4
    return stage.read(sortable[-days:] + unsortable)


def panels(events: DataFrame) -> dict[str, DataFrame]:
    """Build the dashboard datasets, keyed by name, from materialized events.

    Each aggregate is collected once, and its small result is reused by the panels that need it.
    """
    spark = events.sparkSession

    def collect_aggregate(aggregate: Callable[[DataFrame], DataFrame]) -> DataFrame:
        result = aggregate(events)
        return create_small_dataframe(
            spark, result.collect(), result.schema.toNullable()
        )

    aggregates = (
        summary.summary_figures,
        summary.medians,
        charts.daily_trend,
        charts.fitted_line,
    )
    stats, medians, daily_counts, fit, histogram = run_concurrently(
        spark,
        *(partial(collect_aggregate, agg) for agg in (*aggregates, charts.histogram)),
    )
    peak = daily_counts.filter("is_peak").select(
        col("event_date").alias("peak_date"), col("row_count").alias("peak_count")
    )
    reference_values = stats.select("avg_magnitude"), medians.select("median_magnitude")
    small_datasets = {
        "headline": _with_literal_columns(stats, medians, peak, fit).select(
            *_SUMMARY_COLUMNS
        ),
        "magnitude_histogram": _with_literal_columns(histogram, *reference_values),
        "daily_counts": daily_counts,
        "depth_magnitude_line": fit,
        "map_center": medians.drop("median_magnitude"),
        "summary": summary.format_summary_lines(stats),
    }
    return {name: dataset.coalesce(1) for name, dataset in small_datasets.items()} | {
        "depth_magnitude_points": charts.scatter_points(
            events, fit["depth_min", "depth_max"]
        ),
        "heat_points": maps.heat_points(events),
        "markers": maps.build_markers(events),
    }


def _with_literal_columns(rows: DataFrame, *aggregates: DataFrame) -> DataFrame:
    """Add the columns of precomputed single-row aggregates as literals, or as nulls if empty."""
    literals = [
        lit(value).cast(field.dataType).alias(field.name)
        for aggregate in aggregates
        for field, value in zip_longest(aggregate.schema, aggregate.first() or ())
    ]
    return rows.select("*", *literals)


def publish(
    stage: DataFrame,
    folder: Location,
    order: Sequence[Column],
    rows: int | None = summary.DASHBOARD_ROWS,
) -> dict[str, DataFrame]:
    """Publish the dashboard to `folder` for the first `rows` rows by `order`, or all if None.

    Returns the written datasets, including the selected rows as 'events'. Publishing is
    blue/green: the inactive edition is overwritten before `current.json` is switched to it.
    Readers never see mixed editions; a failure keeps the previous one and writes `error.json`.
    """
    manifest = (folder / "current.json").read_json() or {}
    edition = folder / ("b" if manifest.get("edition") == "a" else "a")
    try:
        selected = nullify_non_finite(
            stage.drop("raw_time", "created_at"), *MEASUREMENTS
        )
        if rows is not None:
            selected = selected.orderBy(*order).limit(rows)
        events = _write(
            edition / "events", selected.withColumn("color", marker_color("magnitude"))
        )
        datasets = panels(events)
        writes = [
            partial(_write, edition / name, dataset)
            for name, dataset in datasets.items()
        ]
        written = dict(
            zip(datasets, run_concurrently(folder.spark, *writes)), events=events
        )
    except Exception:
        report = {"failed_at": datetime.now(UTC), "error": traceback.format_exc()}
        (folder / "error.json").write_json(report)
        raise
    (folder / "current.json").write_json(
        {
            "edition": edition.name,
            "published_at": datetime.now(UTC),
            "datasets": sorted(written),
        }
    )
    if (folder / "error.json").exists():
        (folder / "error.json").write_json(None)
    log.info("published %d datasets to %s", len(written), edition.path)
    return written


def published(folder: Location) -> dict[str, DataFrame]:
    """Return the active edition's datasets by name; empty until the first successful publish."""
    manifest = (folder / "current.json").read_json() or {}
    return {
        name: folder.spark.read.parquet((folder / manifest["edition"] / name).path)
        for name in manifest.get("datasets", ())
    }


def _write(target: Location, dataset: DataFrame) -> DataFrame:
    dataset.write.mode("overwrite").parquet(target.path)
    return target.spark.read.schema(dataset.schema).parquet(target.path)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for the 500 latest stage rows and return its headline metrics.

    The metrics are the row count, magnitude statistics, mean depth, median map centre, date
    range and peak day, top regions by count, and the linear regression of magnitude on
    depth.
    """
    stage = read_table(spark, data_dir, "stage_quakes")
    return publish(
        stage, create_scratch_warehouse(spark).dashboard, summary.newest_first()
    )["headline"]


def dashboard_all_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the dashboard for the full stage table and return its headline metrics."""
    stage = read_table(spark, data_dir, "stage_quakes")
    return publish(
        stage, create_scratch_warehouse(spark).dashboard, order=[], rows=None
    )["headline"]
