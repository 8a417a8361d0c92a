"""Test migration, archival and repair of raw rows, including reruns and failure recovery."""

from __future__ import annotations

import math
from datetime import date

import pytest

from tests.support import (
    Stop,
    assert_same_rows,
    create_df,
    to_millis,
    inject_failure_after_delete,
)
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.plans.raw_upkeep import (
    MigrationReport,
    repair_reports,
    archive_withdrawn_reports,
    migrate_legacy_table,
)

FIRST, SECOND, THIRD = (snapshot_name_for(date(2024, 3, day)) for day in (10, 11, 13))


def test_reload_replaces_migrated_rows_from_any_directory(spark, warehouse):
    paths = [f"/a/{FIRST}", f"/b/c/{FIRST}", f"/a/{SECOND}", None]
    legacy_df = create_df(
        spark, "raw_quakes", [{"time": 1, "file_name": path} for path in paths]
    )
    files_df = create_df(spark, "snapshot_files", [{"file_name": FIRST}])
    lines_df = create_df(
        spark, "snapshot_lines", [{"file_name": FIRST, "line": "2,p,1,2,3,4,/x/y.csv"}]
    )
    for _ in range(2):
        assert migrate_legacy_table(
            warehouse, legacy_df, files_df, lines_df
        ) == MigrationReport(4, 2, 1)
        assert_same_rows(
            warehouse.raw.read().select(
                "source_id", "source_path", "time", "file_name"
            ),
            [(None, None, 2, FIRST), (3, paths[2], 1, SECOND), (4, None, 1, None)],
        )


def test_archives_only_events_missing_from_a_covering_snapshot(
    spark, warehouse, monkeypatch
):
    snapshots_by_event_date = {
        "2024-03-09": [FIRST, SECOND],
        "2024-03-08": [FIRST, THIRD],
        "2024-02-24": [FIRST],
        "2024-03-07": ["notes.csv"],
    }
    rows = [
        {
            "time": to_millis(day),
            "depth": math.nan if name == FIRST else None,
            "file_name": name,
        }
        for day, names in snapshots_by_event_date.items()
        for name in names
    ]
    warehouse.prepare()
    warehouse.raw.append(create_df(spark, "raw_quakes", rows))
    inject_failure_after_delete(monkeypatch)
    with pytest.raises(Stop):
        archive_withdrawn_reports(warehouse)
    assert (
        archive_withdrawn_reports(warehouse),
        archive_withdrawn_reports(warehouse),
    ) == (2, 0)
    archived_df = warehouse.withdrawn.read().select("id", "withdrawn_on")
    assert_same_rows(archived_df, [(1, date(2024, 3, 13)), (2, date(2024, 3, 13))])
    assert_same_rows(warehouse.raw.read().select("id"), [(3,), (4,), (5,), (6,)])


def test_repair_archives_each_original_row_exactly_once(spark, warehouse, monkeypatch):
    time = to_millis("2024-03-09")
    invalid = [(time // 1000, 0, 0, 0), (time * 1000 + 7, 30, -120, 1), (5, 312, 1, 1)]
    columns = ("time", "longitude", "latitude", "depth")
    rows = [dict(zip(columns, row), file_name=FIRST) for row in invalid]
    warehouse.prepare()
    warehouse.raw.append(
        create_df(spark, "raw_quakes", [*rows, {"time": time, "file_name": SECOND}])
    )
    unaffected_files = warehouse.raw.read([SECOND]).inputFiles()
    inject_failure_after_delete(monkeypatch)
    with pytest.raises(Stop):
        repair_reports(warehouse)
    assert (repair_reports(warehouse), repair_reports(warehouse)) == (3, 0)

    repaired = [
        (time, None, None, None),
        (time, -120.0, 30.0, 1.0),
        (5, -48.0, 1.0, 1.0),
    ]
    assert_same_rows(warehouse.raw.read([FIRST]).select(*columns), repaired)
    repairs = [
        "time_unit,default_position",
        "time_unit,swapped_axes",
        "longitude_range",
    ]
    originals = [(*row, names) for row, names in zip(invalid, repairs)]
    assert_same_rows(warehouse.originals.read().select(*columns, "repairs"), originals)
    assert warehouse.raw.read([SECOND]).inputFiles() == unaffected_files
