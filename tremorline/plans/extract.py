"""Extract landed feed responses into one flat CSV snapshot per run date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    forall,
    lit,
    map_keys,
    posexplode,
    size,
    unix_date,
    when,
)
from pyspark.sql.types import MapType

from tremorline.functions.snapshot_names import snapshot_name, snapshot_name_for
from tremorline.functions.times import DAY_MS, RELOAD_DAYS
from tremorline.operators.latest import latest_per_key
from tremorline.schemas import FEATURE_SCHEMA, TEXT, make_schema
from tremorline.session import cached, run_concurrently
from tremorline.sources.geojson import report_columns, parse_integer, with_features
from tremorline.sources.inputs import ensure_min_parallelism, read_table
from tremorline.sources.snapshots import read_snapshots, write_snapshots
from tremorline.sources.warehouse import Warehouse, create_scratch_warehouse

log = logging.getLogger(__name__)

PAGE_KEY = ["run_date", "page_id"]

# Write later responses last so the load assigns the highest id to an event's latest report.
ROW_ORDER = ["response_id", "position"]


@dataclass(frozen=True)
class ExtractReport:
    features: int
    refused_responses: int


def list_run_dates(responses: DataFrame) -> list[date]:
    """Return the distinct run dates of the landed responses in ascending order."""
    return sorted(
        row.run_date for row in responses.select("run_date").distinct().collect()
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add the `features` and `refusal` columns, keeping `body` only for rejected responses."""
    rejected_body = when(col("refusal").isNotNull(), col("body"))
    return with_features(responses).withColumn("body", rejected_body)


def get_latest_pages(parsed: DataFrame) -> DataFrame:
    """Return the latest valid response for each run date and page, with its `features`."""
    valid = parsed.filter(col("refusal").isNull()).select(
        *PAGE_KEY, "response_id", "features"
    )
    return latest_per_key(valid, PAGE_KEY, ["response_id"])


def get_rejected_responses(parsed: DataFrame) -> DataFrame:
    return parsed.filter(col("refusal").isNotNull()).drop("features")


def explode_pages(pages: DataFrame) -> DataFrame:
    """Explode pages into one snapshot row per feature, with its `response_id` and `position`."""
    with_file_name = pages.withColumn("file_name", snapshot_name("run_date"))
    features = posexplode("features").alias("position", "feature")
    return with_file_name.select("response_id", "file_name", features).select(
        *ROW_ORDER,
        *report_columns(col("feature.properties"), col("feature.geometry")),
        "file_name",
    )


def extract(
    warehouse: Warehouse, responses: DataFrame, run_dates: Sequence[date]
) -> ExtractReport:
    """Overwrite the snapshot for each run date and quarantine that date's rejected responses."""
    landed = ensure_min_parallelism(
        responses.filter(col("run_date").isin(list(run_dates)))
    )
    dates = [str(day) for day in run_dates]
    names = [snapshot_name_for(day) for day in run_dates]
    with cached(parse_responses(landed)) as parsed:
        rows = explode_pages(get_latest_pages(parsed))
        feature_count, rejected_count = run_concurrently(
            responses.sparkSession,
            lambda: write_snapshots(rows, warehouse.snapshots, names, ROW_ORDER),
            lambda: warehouse.set_aside(
                get_rejected_responses(parsed), "responses", "run_date", dates
            ),
        )
    log.info(
        "extracted %d features; set %d responses aside", feature_count, rejected_count
    )
    return ExtractReport(feature_count, rejected_count)


def validate_responses(responses: DataFrame, days: int = RELOAD_DAYS) -> DataFrame:
    """Validate each response strictly: required fields must be present but may be null.

    Also counts all features, and those outside the run's requested window of `days` days.
    """
    # Parse properties as a map, since a struct cannot distinguish missing fields from nulls.
    feature_schema = make_schema(
        properties=MapType(TEXT, TEXT), geometry=FEATURE_SCHEMA["geometry"].dataType
    )
    parsed = with_features(responses, feature_schema)
    required_fields = lit(FEATURE_SCHEMA["properties"].dataType.names)
    window_end_millis = unix_date("run_date").cast("long") * DAY_MS

    def is_complete(feature: Column) -> Column:
        missing_fields = array_except(required_fields, map_keys(feature["properties"]))
        complete = (size(missing_fields) == 0) & (
            size(feature["geometry"]["coordinates"]) >= 3
        )
        return coalesce(complete, lit(False))

    def is_outside_window(feature: Column) -> Column:
        time = parse_integer(feature["properties"]["time"])
        return ~time.between(window_end_millis - days * DAY_MS, window_end_millis)

    validation_status = (
        when(col("features").isNull(), coalesce("refusal", lit("no_features")))
        .when(forall("features", is_complete), "ok")
        .otherwise("incomplete")
    )
    return parsed.select(
        *responses.columns,
        validation_status.alias("verdict"),
        array_size("features").cast("long").alias("feature_count"),
        array_size(F.filter("features", is_outside_window))
        .cast("long")
        .alias("outside_window"),
    )


def write_validation_results(
    warehouse: Warehouse, responses: DataFrame, days: int = RELOAD_DAYS
) -> None:
    """Write each response's validation result, keeping rejected bodies for inspection.

    Only the partitions for the run dates in `responses` are overwritten.
    """
    rejected_body = when(col("verdict") != "ok", col("body"))
    results = validate_responses(ensure_min_parallelism(responses), days).withColumn(
        "body", rejected_body
    )
    warehouse.verdicts.prepare()
    log.info("checked %d responses", warehouse.verdicts.replace(results, partitions=[]))


def flatten_deliveries(deliveries: DataFrame) -> DataFrame:
    """Flatten single-feature deliveries into raw rows, deriving `file_name` from `received_at`."""
    return deliveries.select(
        "delivery_id",
        *report_columns(col("properties"), col("geometry")),
        snapshot_name("received_at").alias("file_name"),
    )


def extract_feed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a CSV snapshot for every run date and return the rows read back from them.

    Requests may be retried, so only the latest valid response for each page is used. Every
    feature becomes a row regardless of its values: missing fields are null and missing
    coordinates default to 0. Failed and unparseable responses are quarantined.
    """
    responses = read_table(spark, data_dir, "feed_responses")
    warehouse = create_scratch_warehouse(spark)
    extract(warehouse, responses, list_run_dates(responses))
    return read_snapshots(warehouse.snapshots)


def feed_response_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every landed response strictly and return its rejection reason, or 'ok'.

    A failing `verdict` is 'http_error', 'unreadable', 'no_features', or 'incomplete' if a feature
    is missing its time, place, magnitude or a coordinate, which extraction would silently default.
    `outside_window` counts features outside the time window that the run requested.
    """
    warehouse = create_scratch_warehouse(spark)
    write_validation_results(warehouse, read_table(spark, data_dir, "feed_responses"))
    results = warehouse.verdicts.read()
    return results.select("response_id", "verdict", "feature_count", "outside_window")


def feature_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every delivered feature into a raw row.

    No rows are filtered, so duplicate deliveries are kept. `file_name` is the snapshot name for
    the date the feature was received.
    """
    return flatten_deliveries(read_table(spark, data_dir, "feed_features"))
