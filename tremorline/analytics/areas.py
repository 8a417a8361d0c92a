"""Seismic activity reports by area.

The data is skewed: one area can hold a large share of all events. Windows partitioned by area
therefore only run over daily or magnitude-bin aggregates, or select the top N rows, which Spark
limits within each task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    date_format,
    desc,
    floor,
    lit,
    log10,
    max_by,
    min_by,
    row_number,
    struct,
    try_divide,
    unix_date,
    when,
)

from tremorline.analytics.charts import moving_average
from tremorline.analytics.events import read_area_events
from tremorline.functions.magnitudes import energy_joules, marker_color
from tremorline.functions.regression import linear_regression_aggs
from tremorline.functions.times import RELOAD_DAYS, from_epoch_micros, to_epoch_micros
from tremorline.operators.calendar import fill_missing_dates
from tremorline.operators.gaps import time_gaps
from tremorline.operators.scalars import with_scalar_columns
from tremorline.operators.totals import exact_medians
from tremorline.session import materialize

# Minimum events per area for a linear regression and for a Gutenberg-Richter fit.
MIN_EVENTS_FOR_REGRESSION = 10
MIN_EVENTS_FOR_GUTENBERG_RICHTER = 50

# A spike needs at least MIN_SPIKE_EVENTS and more than SPIKE_FACTOR times the recent daily mean.
MIN_SPIKE_EVENTS = 5
SPIKE_FACTOR = 3

_COLORS = ("green", "orange", "red")


def area_date_window() -> WindowSpec:
    """Return a per-area window ordered by date, with range frames measured in calendar days."""
    return Window.partitionBy("area").orderBy(unix_date("event_date"))


def area_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up events by area and month, with marker colour counts, subtotals and a grand total.

    `level` is 'area_month', 'area' or 'all', and '*' marks a rolled-up dimension.
    """
    daily_stats = (
        read_area_events(spark, data_dir)
        .groupBy("area", "event_date")
        .agg(
            count("*").alias("events"),
            *(
                count_if(marker_color("magnitude") == color).alias(color)
                for color in _COLORS
            ),
            F.max("magnitude").alias("max_magnitude"),
            F.sum("depth").alias("depth_sum"),
            count("depth").alias("depths"),
        )
    )
    totals = (
        daily_stats.withColumn("month", date_format("event_date", "yyyy-MM"))
        .rollup("area", "month")
        .agg(
            *(F.sum(name).alias(name) for name in ("events", *_COLORS)),
            F.max("max_magnitude").alias("max_magnitude"),
            try_divide(F.sum("depth_sum"), F.sum("depths")).alias("avg_depth"),
            count_distinct("event_date").alias("active_days"),
        )
    )
    level = (
        when(col("area").isNull(), "all")
        .when(col("month").isNull(), "area")
        .otherwise("area_month")
    )
    return totals.select(level.alias("level"), "*").fillna("*", ["area", "month"])


def strongest_per_area(
    spark: SparkSession, data_dir: str, per_area: int = 5
) -> DataFrame:
    """Return the top events by magnitude in each area.

    Ties are broken by earliest event time.
    """
    rank_window = Window.partitionBy("area").orderBy(desc("magnitude"), "dt", "id")
    return (
        read_area_events(spark, data_dir)
        .withColumn("rank_no", row_number().over(rank_window))
        .filter(col("rank_no") <= per_area)
        .select("area", "rank_no", "id", "dt", "magnitude", "latitude", "longitude")
    )


def area_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts per area with a moving average, rolling 15-day total and peak flag.

    Each series runs from the area's first event to its last. Missing dates are filled with 0 so
    that they are included in the averages.
    """
    events = read_area_events(spark, data_dir)
    daily_counts = events.groupBy("area", "event_date").agg(count("*").alias("events"))
    rank_window = Window.partitionBy("area").orderBy(desc("events"), "event_date")
    return fill_missing_dates(daily_counts, ["area"], "event_date").withColumns(
        {
            "moving_avg": moving_average("events", area_date_window()),
            "total_15d": F.sum("events").over(
                area_date_window().rangeBetween(1 - RELOAD_DAYS, 0)
            ),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def area_depth_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of magnitude on depth per area, with exact medians of both.

    A single global fit mostly reflects differences between areas. Areas with fewer than ten
    events of known depth are excluded.
    """
    events = materialize(
        read_area_events(spark, data_dir)
        .filter(col("depth").isNotNull())
        .select("area", "depth", "magnitude")
    )
    fits = (
        events.groupBy("area")
        .agg(*linear_regression_aggs())
        .filter(col("n") >= MIN_EVENTS_FOR_REGRESSION)
    )
    medians = exact_medians(
        events, ["area"], median_depth=col("depth"), median_magnitude=col("magnitude")
    )
    return fits.join(medians, "area").select(
        "area",
        "n",
        "median_depth",
        "median_magnitude",
        "slope",
        "intercept",
        "r_squared",
    )


def magnitude_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each area's Gutenberg-Richter parameters and magnitude of completeness.

    The magnitude of completeness is the most populated bin of width 0.1 (maximum curvature).
    The b-value is the maximum likelihood estimate of Aki (1965), with a half-bin correction.
    """
    event_count = col("events")
    magnitude = col("binned")
    bins = (
        read_area_events(spark, data_dir)
        .groupBy("area", (floor(10 * col("magnitude") + 0.5) / 10).alias("binned"))
        .agg(count("*").alias("events"))
    )
    modal_bin = min_by(magnitude, struct(-event_count, magnitude)).over(
        Window.partitionBy("area")
    )
    complete_count = when(magnitude >= col("completeness"), event_count)
    mean_excess = F.sum(complete_count * (magnitude - col("completeness"))) / F.sum(
        complete_count
    )
    a_value = log10("complete_events") + col("b_value") * col("completeness")
    return (
        bins.withColumn("completeness", modal_bin)
        .groupBy("area")
        .agg(
            F.sum(event_count).alias("events"),
            F.min("completeness").alias("completeness"),
            F.sum(complete_count).alias("complete_events"),
            (math.log10(math.e) / (mean_excess + 0.05)).alias("b_value"),
        )
        .filter(event_count >= MIN_EVENTS_FOR_GUTENBERG_RICHTER)
        .withColumn("a_value", a_value)
    )


def activity_spike_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return days when an area's event count far exceeds its mean over the previous 15 days.

    The table's first 15 days are excluded because they lack a full baseline.
    """
    daily_stats = materialize(
        read_area_events(spark, data_dir)
        .groupBy("area", "event_date")
        .agg(count("*").alias("events"), F.max("magnitude").alias("max_magnitude"))
    )
    trailing_count = F.sum("events").over(
        area_date_window().rangeBetween(-RELOAD_DAYS, -1)
    )
    return (
        with_scalar_columns(
            daily_stats, daily_stats.agg(F.min("event_date").alias("first_date"))
        )
        .withColumn("previous_events", coalesce(trailing_count, lit(0)))
        .filter(
            (col("events") >= MIN_SPIKE_EVENTS)
            & (RELOAD_DAYS * col("events") > SPIKE_FACTOR * col("previous_events"))
            & (date_diff("event_date", "first_date") >= RELOAD_DAYS)
        )
        .select("area", "event_date", "events", "previous_events", "max_magnitude")
    )


def quiet_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and longest gap between consecutive events in each area.

    An unusually long gap may indicate real quiescence or an outage of the area's seismic network.
    """
    event_times = materialize(
        read_area_events(spark, data_dir).select(
            "area", to_epoch_micros("dt").alias("micros")
        )
    )
    gap_counts = materialize(
        time_gaps(event_times, ["area"], "micros")
        .groupBy("area", "gap")
        .agg(F.sum("gaps").alias("gaps"), F.min("gap_start").alias("gap_start"))
    )
    gap_seconds = col("gap") / 1e6
    longest_gaps = gap_counts.groupBy("area").agg(
        F.sum("gaps").alias("gaps"),
        F.max(gap_seconds).alias("longest_gap_seconds"),
        from_epoch_micros(max_by("gap_start", "gap")).alias("longest_gap_start"),
    )
    medians = exact_medians(
        gap_counts, ["area"], frequency="gaps", median_gap_seconds=gap_seconds
    )
    return longest_gaps.join(medians, "area").select(
        "area", "gaps", "median_gap_seconds", "longest_gap_seconds", "longest_gap_start"
    )


def energy_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily and cumulative seismic energy released in each area.

    Energy grows about 32-fold per unit of magnitude, so `strongest_share` distinguishes a day
    with a single mainshock from a swarm.
    """
    energy = energy_joules("magnitude")
    daily_energy = (
        read_area_events(spark, data_dir)
        .groupBy("area", "event_date")
        .agg(F.sum(energy).alias("joules"), F.max(energy).alias("strongest"))
    )
    return daily_energy.select(
        "area",
        "event_date",
        "joules",
        F.sum("joules").over(area_date_window()).alias("cumulative_joules"),
        try_divide("strongest", "joules").alias("strongest_share"),
    )
