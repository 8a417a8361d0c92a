"""Tests for batch job idempotency, crash recovery, retries and quarantine.

The responses and malformed lines are synthetic.
"""

from __future__ import annotations

import json
from collections import defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import count, count_distinct

from tests.support import (
    Stop,
    assert_same_rows,
    create_df,
    to_millis,
    records,
    stop,
    inject_failure_after_delete,
    to_tuples,
)
from tremorline.analytics.summary import newest_first
from tremorline.functions.snapshot_names import snapshot_name_for
from tremorline.functions.times import ReloadWindow
from tremorline.plans import daily, dashboard
from tremorline.plans.extract import extract, write_validation_results
from tremorline.plans.transform import (
    BackfillReport,
    TransformReport,
    backfill,
    restate_window,
)
from tremorline.plans.upkeep import compact
from tremorline.sources.inputs import read_folders, read_table
from tremorline.sources.warehouse import create_working_copy

RUN_DATE = date(2024, 3, 13)
WINDOW = ReloadWindow(RUN_DATE, days=2)
SNAPSHOT_NAME = snapshot_name_for(RUN_DATE)
IMMEDIATE_RETRY = daily.RetryPolicy(pause_seconds=0)


def make_response(*timestamps: str, **overrides) -> dict:
    features = [
        {
            "properties": {
                "time": to_millis(timestamp),
                "place": "3 km N of Town, Area",
                "mag": 2.5,
            },
            "geometry": {"coordinates": [10.0, 20.0, 5.0]},
        }
        for timestamp in timestamps
    ]
    body = json.dumps({"features": features})
    return {
        "run_date": RUN_DATE,
        "page_id": 1,
        "http_status": 200,
        "body": body,
        **overrides,
    }


def list_snapshot_part_files(warehouse) -> list[Path]:
    return list(Path(warehouse.snapshots.path).rglob("part-*.csv"))


def test_rejected_responses_are_stored_with_validation_result(spark, warehouse):
    responses = [
        make_response("2024-03-12"),
        make_response(body='{"features":[{}]}'),
        make_response(body="[]"),
    ]
    write_validation_results(warehouse, create_df(spark, "feed_responses", responses))
    expected = [("ok", None), ("incomplete", '{"features":[{}]}'), ("unreadable", "[]")]
    assert_same_rows(warehouse.verdicts.read().select("verdict", "body"), expected)


@pytest.fixture
def staged(spark, warehouse):
    """Seed stage rows before, inside and after the window, plus raw rows to restate it from."""
    timestamps = [
        None,
        datetime(2024, 3, 10),
        datetime(2024, 3, 11),
        datetime(2024, 3, 14, 0, 0, 1),
    ]
    raw_rows = [
        {"time": to_millis("2024-03-12"), "place": "new"},
        {"time": to_millis("2024-03-14") + 500, "place": "new"},
        {"time": to_millis("2024-03-12"), "place": "x" * 256},
        {"time": to_millis("2024-03-01"), "place": "too early"},
    ]
    warehouse.prepare()
    warehouse.raw.append(create_df(spark, "raw_quakes", raw_rows))
    warehouse.stage.append(
        create_df(spark, "stage_quakes", [{"dt": dt} for dt in timestamps])
    )
    return warehouse


RETAINED_ROWS = [
    (None, None),
    (datetime(2024, 3, 10), None),
    (datetime(2024, 3, 14, 0, 0, 1), None),
]
INSERTED_ROWS = [
    (datetime(2024, 3, 12), "new"),
    (datetime(2024, 3, 14, 0, 0, 0, 500_000), "new"),
]


def test_restate_window_is_idempotent(spark, staged):
    unaffected_files = staged.stage.read(["2024-03-10"]).inputFiles()
    assert restate_window(staged, WINDOW) == TransformReport(1, 3, 2, 1)
    assert restate_window(staged, WINDOW) == TransformReport(2, 3, 2, 1)
    stage_df = staged.stage.read()
    assert_same_rows(stage_df.select("dt", "place"), RETAINED_ROWS + INSERTED_ROWS)
    assert tuple(stage_df.agg(count_distinct("id"), count("created_at")).first()) == (
        5,
        2,
    )
    assert staged.stage.read(["2024-03-10"]).inputFiles() == unaffected_files
    quarantine_df = spark.read.parquet((staged.quarantine / "raw_rows").path)
    assert to_tuples(quarantine_df.select("id", "reason")) == [(3, "text_too_long")]


def test_transform_recovers_from_crash_without_data_loss(staged, monkeypatch):
    original_rows = to_tuples(staged.stage.read())
    inject_failure_after_delete(monkeypatch)
    with pytest.raises(Stop):
        restate_window(staged, WINDOW)
    staged.prepare()
    assert_same_rows(staged.stage.read(), original_rows)
    restate_window(staged, WINDOW)
    assert_same_rows(
        staged.stage.read().select("dt", "place"), RETAINED_ROWS + INSERTED_ROWS
    )


def test_next_day_run_after_crash_restores_partition_outside_new_window(
    staged, monkeypatch
):
    inject_failure_after_delete(monkeypatch)
    with pytest.raises(Stop):
        restate_window(staged, WINDOW)
    restate_window(staged, ReloadWindow(date(2024, 3, 14), days=2))
    restored_row = (datetime(2024, 3, 11), None)
    assert_same_rows(
        staged.stage.read().select("dt", "place"),
        [*RETAINED_ROWS[:2], restored_row, *INSERTED_ROWS],
    )


def test_transform_deduplicates_and_assigns_consecutive_ids(spark, staged):
    duplicate = {"time": to_millis("2024-03-12"), "file_name": "later"}
    extra_rows = [
        {**duplicate, "id": 2**62, "place": "last"},
        {**duplicate, "id": -(2**62)},
        {"id": 9},
    ]
    staged.raw.append(create_df(spark, "raw_quakes", extra_rows))
    report = restate_window(staged, WINDOW, dedup=True)
    assert report == TransformReport(1, 5, 2, 0, repeats=3, missing_time=1)
    inserted_df = staged.stage.read().filter("created_at IS NOT NULL")
    assert_same_rows(inserted_df.select("id", "place"), [(5, "new"), (6, "last")])


def test_transform_prunes_snapshots_outside_window(spark, staged):
    staged.raw.append(
        create_df(spark, "raw_quakes", [{"id": 9, "time": 5, "file_name": "old"}])
    )
    restate_window(staged, WINDOW)
    for part_file in Path(staged.raw.partition_folder("old").path).glob("part-*"):
        part_file.write_text("no longer Parquet")
    assert restate_window(staged, WINDOW).inserted == 2


@pytest.mark.parametrize("dedup", [False, True])
def test_transform_scans_raw_and_existing_stage_rows_once(
    spark, warehouse, monkeypatch, dedup
):
    raw_rows = [
        {"time": to_millis("2024-03-12")},
        *[{"time": to_millis("2024-03-01")}] * 99,
    ]
    warehouse.prepare()
    warehouse.raw.append(create_df(spark, "raw_quakes", raw_rows))
    warehouse.stage.append(
        create_df(spark, "stage_quakes", [{"dt": datetime(2024, 3, 12)}] * 50)
    )
    warehouse.raw.spans()
    rows_read = defaultdict(lambda: spark.sparkContext.accumulator(0))

    def spy_read_folders(spark, schema, *folders):
        counter = rows_read["stage" if "dt" in schema.names else "raw"]

        def count_rows(batches):
            for batch in batches:
                counter.add(batch.num_rows)
                yield batch

        return read_folders(spark, schema, *folders).mapInArrow(count_rows, schema)

    monkeypatch.setattr("tremorline.sources.table.read_folders", spy_read_folders)
    assert restate_window(warehouse, WINDOW, dedup=dedup) == TransformReport(
        50, 1, 1, 0
    )
    assert {name: counter.value for name, counter in rows_read.items()} == {
        "raw": 100,
        "stage": 50,
    }


def test_transform_keeps_rows_with_duplicate_or_null_ids(spark, warehouse):
    duplicate = {"id": 7, "time": to_millis("2024-03-12"), "place": "twice"}
    raw_df = create_df(
        spark,
        "raw_quakes",
        [duplicate, duplicate, {**duplicate, "id": None, "place": None}, {}],
    )
    assert restate_window(warehouse, WINDOW, raw_df) == TransformReport(
        0, 3, 3, 0, missing_time=1
    )
    expected = [(1, None), (2, "twice"), (3, "twice")]
    assert_same_rows(warehouse.stage.read().select("id", "place"), expected)
    assert restate_window(warehouse, WINDOW, raw_df.limit(0)) == TransformReport(
        3, 0, 0, 0
    )
    assert restate_window(warehouse, WINDOW, raw_df.limit(0)) == TransformReport(
        0, 0, 0, 0
    )


@pytest.mark.parametrize(
    "names", [[SNAPSHOT_NAME], [None], ["", "~odd", "two words", SNAPSHOT_NAME]]
)
def test_backup_is_complete_for_any_file_name(spark, warehouse, names):
    raw_table = warehouse.raw
    raw_df = create_df(spark, "raw_quakes", [{"file_name": name} for name in names])
    raw_table.prepare()
    raw_table.append(raw_df)
    with raw_table.fallback(raw_table.partitions_of(raw_df)) as backup:
        assert_same_rows(backup.rows.select(*raw_df.columns), raw_df)
        assert backup.total == len(names)


def test_backfill_overwrites_stage_and_accounts_for_every_row(spark, staged):
    extra_rows = [
        {"id": 7, "time": to_millis("2024-03-01"), "place": "revised"},
        {"id": 8},
    ]
    staged.raw.append(create_df(spark, "raw_quakes", extra_rows))
    for _ in range(2):
        assert backfill(staged) == BackfillReport(kept=2, repeated=2, quarantined=2)
    assert_same_rows(
        staged.stage.read().select("id", "place"), [(2, "new"), (7, "revised")]
    )


def test_compaction_recovers_from_crash_without_data_loss(spark, staged, monkeypatch):
    duplicates = [{"id": 8}, {"id": 9, "dt": datetime(2024, 3, 10)}]
    staged.stage.append(create_df(spark, "stage_quakes", duplicates))
    unaffected_files = staged.stage.read(["2024-03-11"]).inputFiles()
    inject_failure_after_delete(monkeypatch)
    with pytest.raises(Stop):
        compact(staged)
    assert (compact(staged), compact(staged)) == (1, 0)
    assert staged.stage.read(["2024-03-11"]).inputFiles() == unaffected_files
    assert sorted(to_tuples(staged.stage.read().select("id"))) == [
        (1,),
        (3,),
        (4,),
        (8,),
        (9,),
    ]


def test_working_copy_stores_only_overwritten_partitions(spark, sample_tables):
    warehouse = create_working_copy(spark, sample_tables, "stage_quakes")
    source_df = read_table(spark, sample_tables, "stage_quakes")
    window = ReloadWindow(RUN_DATE, days=4)
    restate_window(warehouse, window)
    assert_same_rows(warehouse.stage.read(), source_df.filter(~window.holds("dt")))
    written_partitions = {
        name.partition("=")[2]
        for name in warehouse.stage.folder.children()
        if "=" in name
    }
    assert written_partitions and written_partitions <= set(map(str, window.dates))


def test_step_is_retried_after_transient_failure(spark, warehouse, monkeypatch):
    def load_then_fail(*args, **kwargs):
        monkeypatch.undo()
        daily.load_folder(*args, **kwargs)
        raise OSError("connection lost")

    monkeypatch.setattr(daily, "load_folder", load_then_fail)
    responses_df = create_df(spark, "feed_responses", [make_response("2024-03-12")])
    events_df = daily.run_scheduled(warehouse, responses_df, WINDOW, IMMEDIATE_RETRY)[
        "events"
    ]
    assert to_tuples(events_df.select("region", "color")) == [("3 km N", "orange")]
    assert (
        daily.is_finished(warehouse, RUN_DATE)
        and daily.load_folder is not load_then_fail
    )


def test_pipeline_aborts_when_step_fails_twice(spark, warehouse, monkeypatch):
    attempts = []
    monkeypatch.setattr(
        daily, "load_folder", lambda *_, **__: stop(attempts.append("load"))
    )
    responses_df = create_df(spark, "feed_responses", [make_response("2024-03-12")])
    with pytest.raises(Stop):
        daily.run_scheduled(warehouse, responses_df, WINDOW, IMMEDIATE_RETRY)
    assert len(attempts) == 2
    assert not daily.is_finished(warehouse, RUN_DATE)
    assert not warehouse.stage.partitions() and not warehouse.dashboard.exists()


def test_catch_up_skips_finished_runs_and_retries_interrupted_run(spark, warehouse):
    run_dates = [date(2024, 3, 12), RUN_DATE]
    responses_df = create_df(
        spark,
        "feed_responses",
        [make_response("2024-03-11", run_date=d) for d in run_dates],
    )
    assert (
        daily.catch_up(warehouse, responses_df, stop_after_loading=RUN_DATE)
        == run_dates[:1]
    )
    assert (warehouse.raw.read().count(), warehouse.stage.read().count()) == (2, 1)
    assert daily.catch_up(warehouse, responses_df) == run_dates[1:]
    assert daily.catch_up(warehouse, responses_df) == []
    assert (warehouse.raw.read().count(), warehouse.stage.read().count()) == (2, 2)


def test_publish_overwrites_all_panels_with_consistent_data(
    spark, folder, sample_tables
):
    stage_df = read_table(spark, sample_tables, "stage_quakes")
    for row_limit in (700, 400, 200):
        dashboard.publish(stage_df, folder, newest_first(), row_limit)
    panels = {name: records(df) for name, df in dashboard.published(folder).items()}
    events = panels["events"]
    geolocated_events = events[
        (events.latitude.abs() <= 90) & (events.longitude.abs() <= 180)
    ]
    assert len(events) == panels["headline"].total[0] == 200
    assert panels["summary"].set_index("line_no").display[1] == "200"
    assert len(panels["magnitude_histogram"]) == 19
    assert panels["magnitude_histogram"].row_count.sum() == events.magnitude.count()
    assert (
        panels["magnitude_histogram"].median_magnitude[0] == events.magnitude.median()
    )
    assert panels["daily_counts"].row_count.sum() == events["dt"].count()
    assert len(panels["depth_magnitude_points"]) == panels["depth_magnitude_line"].n[0]
    assert panels["map_center"].center_latitude[0] == pytest.approx(
        events.latitude.median()
    )
    assert sorted(panels["markers"].id) == sorted(geolocated_events.id)
    assert panels["heat_points"].weight.sum() == pytest.approx(
        geolocated_events.magnitude.sum()
    )


def test_failed_publish_keeps_previous_dashboard_and_writes_error_report(
    spark, folder, monkeypatch
):
    dashboard.publish(create_df(spark, "stage_quakes", [{}]), folder, newest_first())
    monkeypatch.setattr(dashboard, "panels", stop)
    with pytest.raises(Stop):
        dashboard.publish(
            create_df(spark, "stage_quakes", [{}, {}]), folder, newest_first()
        )
    assert "Stop" in (folder / "error.json").read_json()["error"]
    published_panels = dashboard.published(folder)
    assert (
        published_panels["events"].count()
        == published_panels["headline"].first().total
        == 1
    )


def test_dashboard_reads_only_latest_and_null_date_partitions(spark, warehouse):
    timestamps = [None, *(datetime(2024, 1, day) for day in range(1, 31))]
    warehouse.prepare()
    warehouse.stage.append(
        create_df(spark, "stage_quakes", [{"dt": dt} for dt in timestamps])
    )
    actual = {
        dt
        for (dt,) in to_tuples(
            dashboard.read_latest_partitions(warehouse.stage, rows=10).select("dt")
        )
    }
    assert {None, *timestamps[-10:]} <= actual < set(timestamps)
