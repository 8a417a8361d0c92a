"""Test revision tracking across snapshots: single-shuffle plans, edge cases and skewed keys."""

from __future__ import annotations

import math
import re
from datetime import date

import pytest

from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    to_millis,
    get_physical_plan,
    write_tables,
)
from tremorline.analytics import revisions
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.sources.inputs import read_table

EVENT_TIME_MS = to_millis("2024-02-29")
FIRST, SECOND, THIRD = (date(2024, 3, day) for day in (1, 2, 3))


def make_report(
    report_id: int | None, day: date, magnitude: float | None, **overrides
) -> dict:
    name = snapshot_name_for(day)
    return {
        "id": report_id,
        "time": EVENT_TIME_MS,
        "magnitude": magnitude,
        "file_name": name,
        **overrides,
    }


EDGE_CASE_REPORTS = [
    # An event without a position. The highest id per snapshot is kept, even without a magnitude.
    make_report(3, FIRST, None, depth=math.nan),
    make_report(2, FIRST, 1.0),
    make_report(4, SECOND, math.nan, latitude=math.inf),
    make_report(5, THIRD, 2.0),
    make_report(None, THIRD, 9.0),
    # A second event at the same time, with a duplicate id and both positive and negative zeros.
    make_report(7, FIRST, 0.0, depth=0.0),
    make_report(7, THIRD, -0.0, depth=-0.0),
    # An event whose lowest id appears in its later snapshot.
    make_report(9, SECOND, 3.0, time=EVENT_TIME_MS + 1),
    make_report(8, THIRD, 3.0, time=EVENT_TIME_MS + 1),
    # Reports without a time or a valid snapshot name are ignored.
    make_report(1, FIRST, 5.0, time=None),
    make_report(1, FIRST, 5.0, file_name=None),
    make_report(1, FIRST, 5.0, file_name="earthquake_data_2024_02_30.csv"),
]


@pytest.fixture(scope="module", params=[1, 1000], ids=["once", "crowded"])
def odd_tables(request, tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), raw_quakes=EDGE_CASE_REPORTS * request.param
    )


def count_event_shuffles(plan: str) -> int:
    return len(re.findall(r"hashpartitioning\(time#", plan))


def test_snapshot_changes_shuffles_reports_once(spark, sample_tables, monkeypatch):
    plans = []
    monkeypatch.setattr(
        revisions, "materialize", lambda df: plans.append(get_physical_plan(df)) or df
    )
    revisions.snapshot_changes(spark, sample_tables)
    assert [count_event_shuffles(plan) for plan in plans] == [1]


def test_snapshot_changes_handles_edge_cases(spark, odd_tables):
    expected = [(SECOND, FIRST, 1, 0, 1, 0, 1), (THIRD, SECOND, 1, 1, 1, 0, 0)]
    assert_same_rows(revisions.snapshot_changes(spark, odd_tables), expected)


def test_revision_history_uses_one_shuffle_and_one_sort(spark, sample_tables):
    plan = get_physical_plan(revisions.magnitude_revision_history(spark, sample_tables))
    operators = re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)
    assert (operators.count("Exchange"), operators.count("Sort")) == (1, 1)


def test_revision_history_handles_edge_cases(spark, odd_tables):
    expected = [
        (2, 1, EVENT_TIME_MS, None, FIRST, THIRD),
        (2, 2, EVENT_TIME_MS, 2.0, THIRD, None),
        (7, 1, EVENT_TIME_MS, 0.0, FIRST, None),
        (8, 1, EVENT_TIME_MS + 1, 3.0, SECOND, None),
    ]
    assert_same_rows(revisions.magnitude_revision_history(spark, odd_tables), expected)


def test_skewed_event_is_preaggregated_to_one_row_per_date(spark, tmp_path):
    days = [FIRST, SECOND, THIRD]
    skewed = [make_report(n, days[n % 3], n % 7 / 2) for n in range(5000)]
    others = [
        make_report(n, days[n % 3], 1.0, time=EVENT_TIME_MS + n // 2)
        for n in range(5000, 25_000)
    ]
    data_dir = write_tables(tmp_path, raw_quakes=skewed + others)
    for query in (revisions.snapshot_changes, revisions.magnitude_revision_history):
        assert_matches_sql(query(spark, data_dir), data_dir, query.__name__)
    reports = revisions._preaggregate_skewed_reports(
        read_table(spark, data_dir, "raw_quakes")
    )
    assert reports.count() == len(days) + len(others)
