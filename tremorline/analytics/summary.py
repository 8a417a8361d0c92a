"""Summary statistics for the stage table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    asc,
    avg,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    desc,
    desc_nulls_first,
    inline,
    lit,
    row_number,
    struct,
    to_date,
    when,
)

from tremorline.functions.numbers import finite_or_null, format_two_decimals
from tremorline.operators.scalars import with_scalar_columns
from tremorline.operators.totals import exact_medians, with_running_total
from tremorline.sources.inputs import read_table

# Number of rows and top regions shown on the dashboard.
DASHBOARD_ROWS = 500
TOP_REGIONS = 3

# Maps each median shown on the charts to its source column.
MEDIANS = {
    "median_magnitude": "magnitude",
    "center_latitude": "latitude",
    "center_longitude": "longitude",
}


def newest_first() -> list[Column]:
    """Return a newest-first sort order, with null timestamps on top so they get noticed."""
    return [desc_nulls_first("dt"), desc("id")]


def row_count_desc() -> list[Column]:
    return [desc("row_count"), asc("region")]


def compute_statistics(stage: DataFrame) -> DataFrame:
    return stage.agg(
        count("*").alias("total"),
        *magnitude_and_time_range_aggs(),
        count_distinct("region").alias("region_count"),
    )


def magnitude_and_time_range_aggs() -> list[Column]:
    return [
        avg(finite_or_null("magnitude")).alias("avg_magnitude"),
        F.max(finite_or_null("magnitude")).alias("max_magnitude"),
        F.min("dt").alias("earliest"),
        F.max("dt").alias("latest"),
    ]


def medians(stage: DataFrame) -> DataFrame:
    """Return a single row with the exact `MEDIANS`."""
    return exact_medians(
        stage, [], **{name: finite_or_null(column) for name, column in MEDIANS.items()}
    )


def count_by_region(stage: DataFrame) -> DataFrame:
    non_null_df = stage.filter(col("region").isNotNull())
    return non_null_df.groupBy("region").agg(count("*").alias("row_count"))


def summary_figures(stage: DataFrame) -> DataFrame:
    """Return a single row with the metrics for the summary table."""
    top_regions_df = (
        count_by_region(stage).orderBy(*row_count_desc()).limit(TOP_REGIONS)
    )
    sorted_regions = array_sort(collect_list(struct(-col("row_count"), "region")))[
        "region"
    ]
    top_regions_text = when(count("*") > 0, array_join(sorted_regions, ", "))
    metrics_df = stage.agg(
        count("*").alias("total"),
        avg(finite_or_null("magnitude")).alias("avg_magnitude"),
        F.min(finite_or_null("magnitude")).alias("min_magnitude"),
        F.max(finite_or_null("magnitude")).alias("max_magnitude"),
        avg(finite_or_null("depth")).alias("avg_depth"),
        to_date(F.min("dt")).alias("first_date"),
        to_date(F.max("dt")).alias("last_date"),
    )
    return with_scalar_columns(
        metrics_df, top_regions_df.agg(top_regions_text.alias("top_regions"))
    )


def format_summary_lines(metrics_df: DataFrame) -> DataFrame:
    """Format the output of `summary_figures` as display lines for the dashboard."""
    # Dashboard labels, in display order.
    lines = {
        "Total Earthquakes": col("total").cast("string"),
        "Average Magnitude": format_two_decimals("avg_magnitude"),
        "Max Magnitude": format_two_decimals("max_magnitude"),
        "Min Magnitude": format_two_decimals("min_magnitude"),
        "Average Depth": concat(format_two_decimals("avg_depth"), lit(" km")),
        "Date Range": concat("first_date", lit(" to "), "last_date"),
        "Regions with Most Activity": col("top_regions"),
    }
    numbered_lines = [
        struct(
            lit(line_no).alias("line_no"),
            lit(label).alias("metric"),
            text.alias("display"),
        )
        for line_no, (label, text) in enumerate(lines.items(), start=1)
    ]
    return metrics_df.select(inline(array(*numbered_lines)))


def stage_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage table's row count, magnitude statistics, time range and region count.

    Reports are not deduplicated. NaN magnitudes are treated as null and ignored.
    """
    return compute_statistics(read_table(spark, data_dir, "stage_quakes"))


def newest_events(
    spark: SparkSession, data_dir: str, rows: int = DASHBOARD_ROWS
) -> DataFrame:
    """Return the latest stage rows for the dashboard (500 by default), numbered from 1.

    Each task keeps only its own top N rows, which avoids a full sort of the table.
    """
    stage = read_table(spark, data_dir, "stage_quakes").drop("raw_time", "created_at")
    row_no = row_number().over(Window.orderBy(*newest_first())).alias("row_no")
    return (
        stage.orderBy(*newest_first())
        .limit(rows)
        .select("id", row_no, *stage.columns[1:])
    )


def chart_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact mean and median magnitude, and the median coordinates for the map centre.

    Each statistic uses all finite values of its own column, including out-of-range values.
    """
    stage = read_table(spark, data_dir, "stage_quakes")
    mean_df = stage.agg(avg(finite_or_null("magnitude")).alias("mean_magnitude"))
    return with_scalar_columns(mean_df, medians(stage))


def summary_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard's seven-line summary of the whole stage table.

    Lines are formatted for display: row count, magnitudes and depth to two decimals, date range
    and the three most active regions. A metric with no input values is null.
    """
    return format_summary_lines(
        summary_figures(read_table(spark, data_dir, "stage_quakes"))
    )


def region_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all regions by row count and flag the top three shown on the dashboard.

    Regions are free text and may have high cardinality, so ranking is distributed across tasks.
    """
    stage = read_table(spark, data_dir, "stage_quakes")
    ranked_df = with_running_total(count_by_region(stage), row_count_desc(), lit(1))
    return with_scalar_columns(
        ranked_df, ranked_df.agg(F.sum("row_count").alias("all_rows"))
    ).select(
        "region",
        "row_count",
        (col("row_count") / col("all_rows")).alias("share"),
        col("running_total").alias("rank_no"),
        (col("running_total") <= TOP_REGIONS).alias("is_top"),
    )
