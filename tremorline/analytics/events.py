"""Deduplicated events for the analytics queries, with one row per event."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, to_date

from tremorline.functions.geo import has_valid_coordinates
from tremorline.functions.numbers import finite_or_null, is_finite
from tremorline.functions.places import UNKNOWN, extract_area
from tremorline.operators.latest import latest_per_key
from tremorline.sources.inputs import read_table

ORIGIN_KEY_COLUMNS = ("dt", "latitude", "longitude")


def distinct_events(stage: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return the latest valid report for each event time and position.

    A valid report has a timestamp, valid coordinates and a finite magnitude. The result holds the
    key columns, `id`, `magnitude`, `depth` (null if not finite) and any `extra_cols`.
    """
    valid_rows = stage.filter(
        col("dt").isNotNull() & is_finite("magnitude") & has_valid_coordinates()
    )
    reports = valid_rows.select(
        *ORIGIN_KEY_COLUMNS,
        "id",
        "magnitude",
        finite_or_null("depth").alias("depth"),
        *extra_cols,
    )
    return latest_per_key(reports, ORIGIN_KEY_COLUMNS, ["id"])


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_events(read_table(spark, data_dir, "stage_quakes"))


def read_area_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read deduplicated events with `event_date` and a nullable `named_area` parsed from `place`.

    `area` is `named_area` with nulls replaced by 'Unknown'.
    """
    stage = read_table(spark, data_dir, "stage_quakes")
    return distinct_events(
        stage, extract_area("place").alias("named_area")
    ).withColumns(
        {"area": coalesce("named_area", lit(UNKNOWN)), "event_date": to_date("dt")}
    )
