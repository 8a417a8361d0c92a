"""Tests for column expressions using hand-picked inputs."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import col, lit, transform

from tests.support import to_millis, to_tuples
from tremorline.functions import geo, magnitudes, numbers, places, snapshot_names, times
from tremorline.functions.cells import CellGrid
from tremorline.schemas import (
    DOUBLE,
    GEOMETRY_SCHEMA,
    LONG,
    TEXT,
    TIMESTAMP,
    make_schema,
)
from tremorline.sources.geojson import position_columns
from tremorline.sources.inputs import create_small_dataframe


@pytest.fixture
def check(spark):
    """Return a helper that checks column expressions against `(value, *expected)` cases."""

    def assert_expression_results(data_type, expressions, cases):
        input_df = create_small_dataframe(
            spark, [case[:1] for case in cases], make_schema(value=data_type)
        )
        assert to_tuples(input_df.select(*expressions)) == [case[1:] for case in cases]

    return assert_expression_results


def test_place_splits_into_region_and_place(check):
    cases = [
        ("63 km WNW of Town, QZ", "63 km WNW", "Town, QZ"),
        ("9 km SW of Isle of Orr, QZ", "9 km SW", "Isle"),
        ("south of the Orr Islands", "south", "the Orr Islands"),
        ("Orr, region , X\N{NO-BREAK SPACE}", "X", "Orr"),
        ("12 km N OF Town, Area", "Area", "12 km N OF Town"),
        ("a,", "", "a"),
        (" Isle ", "Unknown", " Isle "),
        ("", "Unknown", ""),
        (None, "Unknown", None),
    ]
    check(TEXT, [places.stage_region("value"), places.stage_place("value")], cases)


def test_parse_place_extracts_components(check):
    cases = [
        (" 12km nne OF Town, County, Area\t", 12, 22.5, "Town, County", "Area"),
        ("0 km N of Town", 0, 0.0, "Town", None),
        ("123456 km N of Far, QZ", None, None, "123456 km N of Far", "QZ"),
        ("5 km NNN of Nowhere", None, None, "5 km NNN of Nowhere", None),
        (" , ", None, None, None, None),
    ]
    check(TEXT, places.parse_place("value"), cases)


def test_missing_coordinates_default_to_zero_and_null_elements_stay_null(check):
    cases = [
        ({"coordinates": [-124.9, 40.4, 10.0, 7.0]}, -124.9, 40.4, 10.0),
        ({"coordinates": [1.0, 2.0]}, 1.0, 2.0, 0.0),
        ({"coordinates": [None, 5.0, None]}, None, 5.0, None),
        ({"coordinates": None}, 0.0, 0.0, 0.0),
        (None, 0.0, 0.0, 0.0),
    ]
    check(GEOMETRY_SCHEMA, position_columns(col("value"), absent=0.0), cases)


def test_reload_window_includes_first_second_of_next_day(check):
    window = times.ReloadWindow(date(2024, 1, 14), days=9)
    start_ms = to_millis("2024-01-05")
    end_ms = to_millis("2024-01-15")
    cases = [
        (start_ms - 1, False, False),
        (start_ms, True, True),
        (end_ms, True, True),
        (end_ms + 999, True, True),
        (end_ms + 1000, False, False),
        (None, None, False),
    ]
    timestamp_col = times.from_epoch_millis("value")
    check(LONG, [window.holds_millis("value"), window.holds(timestamp_col)], cases)
    assert (window.dates[0], window.dates[-1]) == (date(2024, 1, 5), date(2024, 1, 15))


def test_reload_window_rejects_negative_days():
    with pytest.raises(ValueError):
        times.ReloadWindow(date(2024, 1, 14), days=-1)


def test_timestamps_ignore_daylight_saving_time(check):
    cases = [
        (
            datetime(2024, 3, 10, 2, 30),
            to_millis("2024-03-10T02:30"),
            "2024-03-10 02:30:00",
        ),
        (datetime(1970, 1, 1, 0, 0, 0, 120_000), 120, "1970-01-01 00:00:00.120000"),
        (datetime(1969, 12, 31, 23, 59, 59, 999_999), -1, "1969-12-31 23:59:59.999999"),
    ]
    check(
        TIMESTAMP,
        [times.to_epoch_millis("value"), times.timestamp_text("value")],
        cases,
    )


def test_numbers_are_formatted_without_scientific_notation(check):
    cases = [
        (2.0, "2.0"),
        (-0.85, "-0.85"),
        (0.00012, "0.00012"),
        (12345678.0, "12345678.0"),
        (1e10, "10000000000.0"),
        (math.inf, None),
        (math.nan, None),
    ]
    check(DOUBLE, [numbers.format_plain_decimal("value")], cases)


def test_floor_division_is_exact(check):
    values = [7, -7, -10, 0, 2**63 - 1, -(2**63)]
    check(
        LONG,
        [numbers.floor_divide("value", 10)],
        [(value, value // 10) for value in values],
    )


def test_marker_colors(check):
    valid_cases = [
        (-0.5, "green"),
        (1.99, "green"),
        (2.0, "orange"),
        (3.99, "orange"),
        (4.0, "red"),
    ]
    invalid_cases = [(value, "red") for value in (None, math.nan, -math.inf)]
    check(DOUBLE, [magnitudes.marker_color("value")], valid_cases + invalid_cases)


def test_snapshot_names(check):
    cases = [
        ("earthquake_data_2024_02_29.csv", True, date(2024, 2, 29)),
        ("earthquake_data_2023_02_29.csv", True, None),
        ("earthquake_data_2024_2_9.csv", True, None),
        ("earthquake_data_2024_02_29.csv\n", False, None),
        ("Earthquake_data_2024_02_29.csv", False, None),
    ]
    expressions = [
        snapshot_names.is_snapshot_name("value"),
        snapshot_names.snapshot_date("value"),
    ]
    check(TEXT, expressions, cases)


def test_grid_and_distance_wrap_at_antimeridian(spark):
    grid = CellGrid(per_degree=4)
    point_df = create_small_dataframe(
        spark, [(0.1, 179.9)], make_schema(latitude=DOUBLE, longitude=DOUBLE)
    )
    x_indices, distance_km = point_df.select(
        transform(grid.around(grid.cell()), lambda cell: grid.x(cell)),
        geo.distance_km_to(lit(0.1), lit(-179.9)),
    ).first()
    assert set(x_indices) == {718, 719, -720}
    assert distance_km == pytest.approx(22.24, abs=0.01)
