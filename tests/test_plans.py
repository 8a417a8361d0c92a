"""Test the physical plan properties that performance at scale depends on."""

from __future__ import annotations

import re
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import create_df, get_physical_plan, records, session_settings
from tremorline.analytics import areas, charts, maps, summary
from tremorline.functions.times import ReloadWindow
from tremorline.models.anomalies import score_reports
from tremorline.plans import catalog, extract
from tremorline.plans.transform import to_stage
from tremorline.plans.upkeep import latest_reports
from tremorline.sources.inputs import read_stage_date_range, read_table


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def count_partial_window_limits(plan: str) -> int:
    """Count the window group limits applied before the shuffle."""
    return len(re.findall(r"row_number\(\), \d+, Partial", plan))


def test_reload_window_filter_is_pushed_down_to_parquet_scan(spark, sample_tables):
    window = ReloadWindow(date(2024, 3, 10))
    raw_df = read_table(spark, sample_tables, "raw_quakes")
    plan = get_physical_plan(to_stage(raw_df.filter(window.holds_millis("time"))))
    assert f"GreaterThanOrEqual(time,{window.start_millis})" in plan
    assert f"LessThan(time,{window.end_millis})" in plan
    assert "Exchange" not in plan


def test_date_range_prunes_stage_partitions(spark, warehouse):
    warehouse.prepare()
    rows = [{"dt": datetime(2024, 3, day, 12)} for day in (1, 2, 3)]
    warehouse.stage.append(create_df(spark, "stage_quakes", rows))
    day_df = read_stage_date_range(
        spark, warehouse.root.path, date(2024, 3, 2), date(2024, 3, 3)
    )
    assert re.search(
        r"PartitionFilters: .*>= 2024-03-02.*< 2024-03-03", get_physical_plan(day_df)
    )
    assert [row.id for row in day_df.collect()] == [2]


def test_radius_query_pushes_down_latitude_filter(spark, sample_tables):
    plan = get_physical_plan(maps.events_within_radius(spark, sample_tables))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(latitude,28\.9", plan)


def test_scan_prunes_unused_columns(spark, sample_tables):
    plan = get_physical_plan(charts.depth_magnitude_regression(spark, sample_tables))
    assert "ReadSchema: struct<magnitude:double,depth:double>" in plan


def test_newest_events_avoids_a_full_sort(spark, sample_tables):
    plan = get_physical_plan(summary.newest_events(spark, sample_tables))
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


def test_deduplication_and_area_ranking_apply_window_limits_before_shuffle(
    spark, sample_tables
):
    stage_df = read_table(spark, sample_tables, "stage_quakes")
    features_df = read_table(spark, sample_tables, "feed_features")
    assert count_partial_window_limits(get_physical_plan(latest_reports(stage_df))) == 1
    assert (
        count_partial_window_limits(
            get_physical_plan(catalog.get_latest_versions(features_df))
        )
        == 1
    )
    assert (
        count_partial_window_limits(
            get_physical_plan(areas.strongest_per_area(spark, sample_tables))
        )
        == 2
    )


def test_extract_parses_json_once_and_limits_pages_before_shuffle(spark, sample_tables):
    parsed_df = extract.parse_responses(
        read_table(spark, sample_tables, "feed_responses")
    )
    plan = get_physical_plan(extract.explode_pages(extract.get_latest_pages(parsed_df)))
    assert plan.count("from_json(") == 1 and count_partial_window_limits(plan) == 1


@pytest.mark.parametrize(
    "query", [extract.feature_flatten, maps.map_markers, maps.map_marker_sample]
)
def test_row_wise_queries_avoid_shuffles_and_python_udfs(spark, sample_tables, query):
    plan = get_physical_plan(query(spark, sample_tables))
    assert "Exchange" not in plan and "Python" not in plan


def test_score_reports_uses_skew_join_for_a_hot_cell(spark):
    constants = {
        "place": "A, B",
        "magnitude": 1.0,
        "latitude": 40.0,
        "depth": 5.0,
        "file_name": "f",
    }
    raw_df = spark.range(20_000, numPartitions=8).select(
        "id",
        col("id").alias("time"),
        when(col("id") % 2 == 0, 120.0).otherwise(col("id") % 170).alias("longitude"),
        *(lit(value).alias(name) for name, value in constants.items()),
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, skew_join_conf):
        scored_df = score_reports(raw_df)
        assert records(scored_df).id.nunique() == 20_000
        assert "skew=true" in get_physical_plan(scored_df)
