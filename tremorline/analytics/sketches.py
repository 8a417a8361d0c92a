"""Approximate aggregations using fixed-size sketches, for when exact results are too expensive.

Each task builds its own sketch in a single scan, and only the sketches are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    concat,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    to_date,
    unix_date,
)

from tremorline.functions.numbers import finite_or_null
from tremorline.functions.times import RELOAD_DAYS
from tremorline.schemas import MEASUREMENTS
from tremorline.sources.inputs import read_table

PERCENTILES = (1, 25, 50, 75, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5000

# 2^15 HyperLogLog registers give distinct counts a standard error of 0.6 percent.
REGISTER_BITS = 15

# Tracking this many places bounds each count's error at 0.03 percent of the rows. A threshold of
# 0.15 percent then finds all places above 0.2 percent, and none below 0.1 percent.
MAX_TRACKED_PLACES = 10_000
FREQUENT_ITEM_THRESHOLD = 0.0015


def approx_stage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of the four measurements in the stage table.

    `n` is the exact number of finite values. Each estimate's rank error is less than 0.1 percent
    of `n`.
    """

    def build_quantile_agg(measure: str) -> Column:
        fractions = [percent / 100 for percent in PERCENTILES]
        return struct(
            lit(measure).alias("measure"),
            count(finite_or_null(measure)).alias("n"),
            percentile_approx(
                finite_or_null(measure), fractions, QUANTILE_ACCURACY
            ).alias("estimates"),
        )

    return (
        read_table(spark, data_dir, "stage_quakes")
        .agg(array(*map(build_quantile_agg, MEASUREMENTS)).alias("sketches"))
        .select(inline("sketches"))
        .select("*", posexplode(lit(list(PERCENTILES))).alias("index", "percent"))
        .select("measure", "percent", "n", get("estimates", "index").alias("estimate"))
    )


def approx_distinct_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct region and place counts per day and over a trailing 15-day window.

    The 15-day counts merge the daily sketches, which avoids processing each row 15 times.
    """

    def build_hll_sketch(column_name: str) -> Column:
        # The sketch ignores empty strings, so add a prefix to count them like any other value.
        return hll_sketch_agg(concat(lit(":"), column_name), REGISTER_BITS).alias(
            f"{column_name}s"
        )

    daily_sketches_df = (
        read_table(spark, data_dir, "stage_quakes")
        .filter(col("dt").isNotNull())
        .groupBy(to_date("dt").alias("event_date"))
        .agg(
            count("*").alias("row_count"),
            build_hll_sketch("region"),
            build_hll_sketch("place"),
        )
    )
    trailing_window = Window.orderBy(unix_date("event_date")).rangeBetween(
        1 - RELOAD_DAYS, 0
    )
    sketch_columns = ("regions", "places")
    return daily_sketches_df.select(
        "event_date",
        "row_count",
        *(hll_sketch_estimate(name).alias(f"{name}_day") for name in sketch_columns),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(trailing_window)).alias(
                f"{name}_15d"
            )
            for name in sketch_columns
        ),
    )


def approx_frequent_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent places in the raw table, with estimated counts.

    Every place with at least 0.2 percent of the `total` rows is included, and none with less
    than 0.1 percent.
    """
    max_candidates = int(2 / FREQUENT_ITEM_THRESHOLD)
    top_places = call_function(
        "approx_top_k", col("place"), lit(max_candidates), lit(MAX_TRACKED_PLACES)
    )
    return (
        read_table(spark, data_dir, "raw_quakes")
        .filter(col("place").isNotNull())
        .agg(top_places.alias("leaders"), count("*").alias("total"))
        .select(inline("leaders").alias("place", "estimate"), "total")
        .filter(col("estimate") >= FREQUENT_ITEM_THRESHOLD * col("total"))
    )
