"""Query tests on small synthetic datasets with hand-calculated expected results."""

from __future__ import annotations

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import assert_same_rows, to_millis, write_tables
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.queries import QUERIES


def march_date(day: int) -> date:
    return date(2024, 3, day)


def march_datetime(day: int, hours: float = 0) -> datetime:
    return datetime(2024, 3, day) + timedelta(hours=hours)


def name(day: int) -> str:
    return snapshot_name_for(march_date(day))


def make_event(dt: datetime | None, magnitude: float | None = 1.0, **overrides) -> dict:
    location = {"place": "Town, A", "latitude": 1.1, "longitude": -2.1}
    return {"dt": dt, "magnitude": magnitude, **location, **overrides}


def make_report(
    time: datetime, snapshot_day: int, magnitude: float | None = 1.0
) -> dict:
    return {
        "time": to_millis(time),
        "magnitude": magnitude,
        "file_name": name(snapshot_day),
    }


def make_feed_feature(
    event_id: str, time: datetime, delay_days: int = 0, **properties
) -> dict:
    return {
        "event_id": event_id,
        "received_at": time + timedelta(delay_days),
        "properties": {"time": to_millis(time), **properties},
        "geometry": {"coordinates": [-2.1, 1.1]},
    }


def make_response(page: int, status: int, *times: int) -> dict:
    features = ",".join(f'{{"properties": {{"time": {time}}}}}' for time in times)
    body = f'{{"features": [{features}]}}'
    return {
        "run_date": march_date(1),
        "page_id": page,
        "http_status": status,
        "body": body,
    }


# The first two rows report the same event; the second supersedes the first.
STAGE_TABLES = {
    "stage_quakes": [
        make_event(march_datetime(1), 3.0, depth=0.0, region="N"),
        make_event(march_datetime(1), 2.0, depth=0.0, region="N"),
        make_event(march_datetime(1, 1), 0.0, depth=10.0, region="N"),
        make_event(march_datetime(4, 1), 4.0, depth=20.0),
        make_event(
            march_datetime(5), 1.0, place="nowhere", longitude=179.9, region="S"
        ),
        make_event(None, math.nan, latitude=None, region="S"),
    ]
}

# Five events: revised twice, unchanged, withdrawn, aged out and late-arriving.
RAW_TABLES = {
    "raw_quakes": [
        make_report(march_datetime(1), 1),
        make_report(march_datetime(1), 2, 2.0),
        make_report(march_datetime(1), 4),
        *(
            make_report(march_datetime(1, 1), snapshot_day)
            for snapshot_day in (1, 2, 4)
        ),
        make_report(march_datetime(1, 2), 1),
        make_report(datetime(2024, 2, 15), 1, math.nan),
        make_report(march_datetime(1, 3), 4),
    ],
    "snapshot_files": [
        {"file_name": name(n), "modified_at": march_datetime(n)} for n in (2, 4, 5)
    ],
}

# The second record updates the first; the last is a deletion that arrives three weeks late.
FEED_TABLES = {
    "feed_features": [
        make_feed_feature("a", march_datetime(1, 7), mag=4.5, updated=1),
        make_feed_feature("a", march_datetime(1, 7), 1, mag=3.0, updated=2),
        make_feed_feature("b", march_datetime(1, 8), 20, mag=5.0, updated=1),
        make_feed_feature(
            "b", march_datetime(1, 8), 21, mag=5.0, updated=2, status="deleted"
        ),
    ],
    "feed_responses": [
        make_response(1, 200, 5, 6),
        make_response(1, 200, 7),
        make_response(1, 500),
        make_response(2, 500),
    ],
}

B_VALUE = math.log10(math.e) / (0.4 + 0.05)
JOULES = {magnitude: 10 ** (4.8 + 1.5 * magnitude) for magnitude in (0, 1, 2, 4)}
FIRST_DAY_JOULES = JOULES[2] + JOULES[0]
MARCH = to_millis(march_datetime(1))
FEBRUARY = to_millis("2024-02-15")
HOUR = 3_600_000
NULL_LOCATION = (None, None, None)

EXAMPLES = {
    "area_month_rollup": (
        STAGE_TABLES,
        [
            ("area_month", "A", "2024-03", 3, 1, 1, 1, 4.0, 10.0, 2),
            ("area", "A", "*", 3, 1, 1, 1, 4.0, 10.0, 2),
            ("area_month", "Unknown", "2024-03", 1, 1, 0, 0, 1.0, None, 1),
            ("area", "Unknown", "*", 1, 1, 0, 0, 1.0, None, 1),
            ("all", "*", "*", 4, 2, 1, 1, 4.0, 10.0, 3),
        ],
    ),
    "strongest_per_area": (
        {
            "stage_quakes": [
                make_event(march_datetime(n), mag)
                for n, mag in enumerate([1, 3, 2, 3, 0, 5], 1)
            ]
        },
        [
            ("A", rank, day, march_datetime(day), mag, 1.1, -2.1)
            for rank, day, mag in zip(
                range(1, 6), (6, 2, 4, 3, 1), (5.0, 3.0, 3.0, 2.0, 1.0)
            )
        ],
    ),
    "area_daily_trend": (
        STAGE_TABLES,
        [
            ("A", march_date(1), 2, None, 2, True),
            ("A", march_date(2), 0, None, 2, False),
            ("A", march_date(3), 0, 2 / 3, 2, False),
            ("A", march_date(4), 1, 1 / 3, 3, False),
            ("Unknown", march_date(5), 1, None, 1, True),
        ],
    ),
    "area_depth_regression": (
        {
            "stage_quakes": [
                make_event(march_datetime(n), 1 + n / 2, depth=10.0 * n)
                for n in range(1, 11)
            ]
        },
        [("A", 10, 55.0, 3.75, 0.05, 1.0, 1.0)],
    ),
    "magnitude_frequency": (
        {
            "stage_quakes": [
                make_event(march_datetime(1, n), m)
                for n, m in enumerate([0] + [0.96] * 30 + [2] * 20)
            ]
        },
        [("A", 51, 1.0, 50, B_VALUE, math.log10(50) + B_VALUE)],
    ),
    "activity_spike_days": (
        {
            "stage_quakes": [
                make_event(march_datetime(n, hour), hour)
                for n in (1, 15, 16)
                for hour in range(5)
            ]
        },
        [("A", march_date(16), 5, 10, 4.0)],
    ),
    "quiet_periods": (
        STAGE_TABLES,
        [("A", 2, 131_400.0, 259_200.0, march_datetime(1, 1))],
    ),
    "energy_release": (
        STAGE_TABLES,
        [
            ("A", march_date(1), FIRST_DAY_JOULES, FIRST_DAY_JOULES, 1000 / 1001),
            ("A", march_date(4), JOULES[4], FIRST_DAY_JOULES + JOULES[4], 1.0),
            ("Unknown", march_date(5), JOULES[1], JOULES[1], 1.0),
        ],
    ),
    "snapshot_coverage": (
        RAW_TABLES,
        [
            (march_date(1), False, 4, "file_gone", None),
            (march_date(2), True, 2, "loaded", 1),
            (march_date(3), False, 0, "missed", 1),
            (march_date(4), True, 3, "loaded", 2),
            (march_date(5), True, 0, "not_loaded", 1),
        ],
    ),
    "raw_quality_profile": (
        {
            "raw_quakes": [
                {},
                {"depth": math.nan},
                {"time": 2**60, "latitude": 0, "longitude": 0},
            ]
        },
        [("", 3, 2, 1, 3, 3, 2, 1, 3, 1)],
    ),
    "raw_stage_reconciliation": (
        {
            "raw_quakes": [make_report(march_datetime(day), 5) for day in (1, 2, 5)],
            **STAGE_TABLES,
        },
        [
            (march_date(1), 1, 3, 1.0, 3.0, "differ"),
            (march_date(2), 1, 0, 1.0, None, "raw_only"),
            (march_date(4), 0, 1, None, 4.0, "stage_only"),
            (march_date(5), 1, 1, 1.0, 1.0, "agree"),
        ],
    ),
    "stage_clock_offsets": (
        {
            "stage_quakes": [
                make_event(
                    march_datetime(1, offset),
                    raw_time=MARCH,
                    created_at=march_datetime(9),
                )
                for offset in (0, -5)
            ]
        },
        [
            (0, 1, 0, march_datetime(9), march_datetime(9)),
            (-300, 1, 1, march_datetime(9), march_datetime(9)),
        ],
    ),
    "raw_distinct_events": (
        RAW_TABLES,
        [
            (3, MARCH, *NULL_LOCATION, None, 1.0, 3, 3, name(1), name(4)),
            (6, MARCH + HOUR, *NULL_LOCATION, None, 1.0, 3, 3, name(1), name(4)),
            (7, MARCH + 2 * HOUR, *NULL_LOCATION, None, 1.0, 1, 1, name(1), name(1)),
            (8, FEBRUARY, *NULL_LOCATION, None, None, 1, 1, name(1), name(1)),
            (9, MARCH + 3 * HOUR, *NULL_LOCATION, None, 1.0, 1, 1, name(4), name(4)),
        ],
    ),
    "snapshot_changes": (
        RAW_TABLES,
        [
            (march_date(2), march_date(1), 0, 1, 1, 1, 1),
            (march_date(4), march_date(2), 1, 1, 1, 0, 0),
        ],
    ),
    "magnitude_revision_history": (
        {"raw_quakes": RAW_TABLES["raw_quakes"][:6]},
        [
            (1, 1, MARCH, 1.0, march_date(1), march_date(2)),
            (1, 2, MARCH, 2.0, march_date(2), march_date(4)),
            (1, 3, MARCH, 1.0, march_date(4), None),
            (4, 1, MARCH + HOUR, 1.0, march_date(1), None),
        ],
    ),
    "late_report_lag": (RAW_TABLES, [(0, 3, 0.75), (3, 1, 1.0)]),
    "feed_run_completeness": (FEED_TABLES, [(march_date(1), 4, 2, 2, 1, 1, 1)]),
    "network_magnitude_shifts": (FEED_TABLES, [("unknown", 2, 1, 1, 1, -1.5, 1.5)]),
    "map_heat_layer": (
        STAGE_TABLES,
        [(-9, 4, 4, 9.0, 4.0, 1.0), (719, 4, 1, 1.0, 1.0, 1 / 9)],
    ),
    "map_cluster_pyramid": (
        {
            "stage_quakes": [
                make_event(None, 2.0, latitude=-0.1, longitude=lon)
                for lon in (0.1, 0.3)
            ]
        },
        [
            (zoom, 2**zoom // 2, 2**zoom // 2, 2, -0.1, 0.2, 2.0)
            for zoom in range(3, 11)
        ],
    ),
    "depth_magnitude_density": (
        STAGE_TABLES,
        [(0, 6, 1, 0.5), (0, 4, 1, 0.5), (1, 0, 1, 1.0), (2, 8, 1, 1.0)],
    ),
    "depth_magnitude_regression": (
        {"stage_quakes": STAGE_TABLES["stage_quakes"][1:]},
        [(3, 0.1, 1.0, 0.25, math.sqrt(6 / 200), 0.0, 20.0, 1.0, 3.0)],
    ),
    "daily_count_trend": (
        STAGE_TABLES,
        [
            (march_date(1), 3, None, True),
            (march_date(4), 1, None, False),
            (march_date(5), 1, 5 / 3, False),
        ],
    ),
    "stream_feed_to_raw": (FEED_TABLES, [(2, 7, None, None, 0.0, 0.0, 0.0, name(1))]),
    "stream_raw_to_stage": (
        {
            "raw_quakes": [
                {**make_report(march_datetime(1), 1, m), "place": "1 km N of T"}
                for m in (None, math.nan)
            ]
        },
        [(march_datetime(1), "1 km N", "T", None, *NULL_LOCATION, MARCH)],
    ),
    "stream_current_catalog": (
        FEED_TABLES,
        [("a", 2, MARCH + 7 * HOUR, None, 3.0, None, -2.1, 1.1, 0.0)],
    ),
    "stream_daily_counts": (FEED_TABLES, [(march_date(1), 1, 1, 4.5)]),
    "stream_sliding_activity": (
        FEED_TABLES,
        [("unknown", march_datetime(1, h), 4, 2, 5.0) for h in (-12, -6, 0, 6)],
    ),
    "stream_strong_event_alerts": (
        FEED_TABLES,
        [
            ("a", 1, march_datetime(1, 7), 4.5, None, 0, True),
            ("b", 3, march_datetime(21, 8), 5.0, None, 480 * HOUR, True),
        ],
    ),
    "stream_region_statistics": (
        STAGE_TABLES,
        [
            ("N", 3, 5 / 3, 3.0, march_datetime(1), march_datetime(1, 1)),
            ("S", 2, 1.0, 1.0, march_datetime(5), march_datetime(5)),
        ],
    ),
    "stream_live_map": (
        {
            "stage_quakes": [make_event(march_datetime(1, hour)) for hour in range(502)]
            + [make_event(None)]
        },
        [
            (hour + 1, march_datetime(1, hour), 1.1, -2.1, 1.0, "green")
            for hour in range(2, 502)
        ],
    ),
    "stream_swarm_sessions": (
        {
            "feed_features": [
                make_feed_feature(str(h), march_datetime(1, h), mag=h / 6)
                for h in (0, 6, 7, 8, 12, 18.5)
            ]
        },
        [(-9, 4, march_datetime(1), march_datetime(1, 12), 5, 2.0)],
    ),
}


@pytest.mark.parametrize("query", EXAMPLES)
def test_query_returns_expected_rows(spark, tmp_path, query):
    tables, expected = EXAMPLES[query]
    assert_same_rows(QUERIES[query](spark, write_tables(tmp_path, **tables)), expected)
