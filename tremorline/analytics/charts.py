"""Datasets for the magnitude, daily count and depth-magnitude charts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    lit,
    row_number,
    sequence,
    to_date,
    try_divide,
    when,
)

from tremorline.functions.magnitudes import is_plausible_depth, is_plausible_magnitude
from tremorline.functions.numbers import is_finite
from tremorline.functions.regression import linear_regression_aggs
from tremorline.operators.scalars import with_scalar_columns
from tremorline.sources.inputs import read_table

HISTOGRAM_BINS = 19
MOVING_AVERAGE_DAYS = 3
MARKER_SIZE_PER_MAGNITUDE = 20


def histogram(stage: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count magnitudes in equal-width bins from min to max, with the max in the last bin.

    Magnitudes are compared directly with the reported bin edges, because dividing by the bin
    width would assign some boundary values to the wrong bin.
    """
    magnitudes = stage.filter(is_finite("magnitude"))
    min_mag, max_mag = magnitudes.agg(F.min("magnitude"), F.max("magnitude")).first()
    if min_mag is None:
        min_mag = max_mag = 0.0
    edges = [
        min_mag + index * ((max_mag - min_mag) / bins) for index in range(bins)
    ] + [max_mag]
    at_or_above = [count_if(col("magnitude") >= edge) for edge in edges[1:-1]]
    counts = magnitudes.agg(array(count("*"), *at_or_above, lit(0)).alias("from_edge"))
    index = col("bin")
    edge = lit(edges)
    tail_counts = col("from_edge")
    return (
        counts.filter(tail_counts[0] > 0)
        .withColumn("bin", explode(sequence(lit(0), lit(bins - 1))))
        .select(
            index,
            edge[index].alias("lower_edge"),
            edge[index + 1].alias("upper_edge"),
            (tail_counts[index] - tail_counts[index + 1]).alias("row_count"),
        )
    )


def moving_average(count_col: str, date_window: WindowSpec) -> Column:
    """Average the current and two preceding rows, returning null until there are three rows."""
    frame = date_window.rowsBetween(1 - MOVING_AVERAGE_DAYS, Window.currentRow)
    return when(
        count("*").over(frame) == MOVING_AVERAGE_DAYS, avg(count_col).over(frame)
    )


def daily_trend(stage: DataFrame) -> DataFrame:
    """Count rows for each date present and add a moving average and peak flag.

    The unpartitioned windows run over one row per date, never over individual events.
    """
    dated_rows = stage.filter(col("dt").isNotNull())
    daily_counts = dated_rows.groupBy(to_date("dt").alias("event_date")).agg(
        count("*").alias("row_count")
    )
    rank_window = Window.orderBy(desc("row_count"), "event_date")
    return daily_counts.withColumns(
        {
            "moving_avg": moving_average("row_count", Window.orderBy("event_date")),
            "is_peak": row_number().over(rank_window) == 1,
        }
    )


def scatter_points(stage: DataFrame, depth_range: DataFrame | None = None) -> DataFrame:
    """Build scatter plot points with a marker size and a position on the depth colour scale.

    `depth_range` is a single row with `depth_min` and `depth_max`, computed if not provided.
    """
    points = _filter_finite_depth_and_magnitude(stage).select(
        "id", "depth", "magnitude"
    )
    depth_span = col("depth_max") - col("depth_min")
    normalized_depth = try_divide(col("depth") - col("depth_min"), depth_span)
    markers = points.withColumn(
        "marker_size", col("magnitude") * MARKER_SIZE_PER_MAGNITUDE
    )
    return with_scalar_columns(
        markers, depth_range or points.agg(*_depth_range_aggs())
    ).withColumn("color_position", coalesce(normalized_depth, lit(0.0)))


def fitted_line(stage: DataFrame) -> DataFrame:
    """Fit a least-squares line of magnitude on depth and evaluate it at the min and max depth."""
    fit = _filter_finite_depth_and_magnitude(stage).agg(
        *linear_regression_aggs(), *_depth_range_aggs()
    )
    return fit.withColumns(
        {
            "line_start": col("intercept") + col("slope") * col("depth_min"),
            "line_end": col("intercept") + col("slope") * col("depth_max"),
        }
    )


def _filter_finite_depth_and_magnitude(stage: DataFrame) -> DataFrame:
    return stage.filter(is_finite("depth") & is_finite("magnitude"))


def _depth_range_aggs() -> list[Column]:
    return [F.min("depth").alias("depth_min"), F.max("depth").alias("depth_max")]


def magnitude_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all stage magnitudes in 19 equal-width bins.

    Empty bins are included. The result is empty if there are no finite magnitudes.
    """
    return histogram(read_table(spark, data_dir, "stage_quakes"))


def daily_count_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stage rows per day, with a three-day moving average and a peak flag.

    Days without rows are omitted, so the average covers the last three days that have data.
    Ties for the peak are broken by earliest date.
    """
    return daily_trend(read_table(spark, data_dir, "stage_quakes"))


def depth_magnitude_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stage rows as points for the depth-magnitude scatter plot.

    `marker_size` scales with magnitude. `color_position` ranges from 0 at the minimum depth to 1
    at the maximum.
    """
    return scatter_points(read_table(spark, data_dir, "stage_quakes"))


def depth_magnitude_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of magnitude on depth over the whole stage table.

    The least-squares fit uses all rows that have both values, including outliers. `line_start`
    and `line_end` are the fitted values at the minimum and maximum depth, for plotting.
    """
    return fitted_line(read_table(spark, data_dir, "stage_quakes"))


def depth_magnitude_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows in bins of 10 km depth by 0.5 magnitude, for charting large tables.

    Implausible depths and magnitudes are excluded. `share_of_depth` gives the magnitude
    distribution within each depth bin, regardless of how few rows that bin has.
    """
    bin_counts = (
        read_table(spark, data_dir, "stage_quakes")
        .filter(is_plausible_depth("depth") & is_plausible_magnitude("magnitude"))
        .groupBy(
            floor(col("depth") / 10).cast("int").alias("depth_bin"),
            floor(col("magnitude") * 2).cast("int").alias("magnitude_bin"),
        )
        .agg(count("*").alias("row_count"))
    )
    depth_bin_total = F.sum("row_count").over(Window.partitionBy("depth_bin"))
    return bin_counts.withColumn("share_of_depth", col("row_count") / depth_bin_total)
