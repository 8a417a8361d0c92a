"""Feed quality metrics: missing pages per run and magnitude revisions since the first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    max_by,
    struct,
    when,
)

from tremorline.functions.magnitudes import marker_color
from tremorline.functions.numbers import finite_or_null
from tremorline.sources.geojson import is_deleted, network, with_features
from tremorline.sources.inputs import ensure_min_parallelism, read_table


def feed_run_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the requests, pages and features of each run.

    `attempts` counts all responses and `refused` the failed ones. Of the `pages`, the
    `recovered_pages` had both failed and successful responses. The `missing_pages` never
    succeeded, so they are absent from the run's snapshot.
    """
    responses_df = with_features(
        ensure_min_parallelism(read_table(spark, data_dir, "feed_responses"))
    )
    successful_response_id = when(col("refusal").isNull(), col("response_id"))
    pages_df = responses_df.groupBy("run_date", "page_id").agg(
        count("*").alias("attempts"),
        count("refusal").alias("refused"),
        max_by(array_size("features"), successful_response_id).alias("features"),
    )
    is_missing = col("refused") == col("attempts")
    return pages_df.groupBy("run_date").agg(
        F.sum("attempts").alias("attempts"),
        F.sum("refused").alias("refused"),
        count("*").alias("pages"),
        count_if((col("refused") > 0) & ~is_missing).alias("recovered_pages"),
        count_if(is_missing).alias("missing_pages"),
        coalesce(F.sum("features"), lit(0)).alias("features"),
    )


def network_magnitude_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise magnitude changes between events' first and latest versions, per network.

    An event is attributed to the network of its latest version. Shifts are computed over the
    `compared` events, which are not `deleted` and have a magnitude in both versions.
    `recolored` counts the compared events whose marker colour changed.
    """
    # Structs compare field by field, so the fields that order versions must come first.
    version = struct(
        "properties.updated",
        "delivery_id",
        finite_or_null("properties.mag").alias("magnitude"),
        is_deleted(col("properties.status")).alias("is_deleted"),
        network(col("properties")).alias("net"),
    )
    events_df = (
        read_table(spark, data_dir, "feed_features")
        .groupBy("event_id")
        .agg(F.min(version).alias("first"), F.max(version).alias("newest"))
    )
    first_magnitude = col("first.magnitude")
    latest_magnitude = col("newest.magnitude")
    shift = when(~col("newest.is_deleted"), latest_magnitude - first_magnitude)
    color_changed = marker_color(latest_magnitude) != marker_color(first_magnitude)
    return events_df.groupBy(col("newest.net").alias("net")).agg(
        count("*").alias("events"),
        count_if("newest.is_deleted").alias("deleted"),
        count(shift).alias("compared"),
        count_if(shift.isNotNull() & color_changed).alias("recolored"),
        avg(shift).alias("mean_shift"),
        avg(F.abs(shift)).alias("mean_absolute_shift"),
    )
