"""Test that streaming output is the same regardless of arrival order, batching or restarts."""

from __future__ import annotations

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    Stop,
    create_arrow_table,
    assert_same_rows,
    create_df,
    to_millis,
)
from tremorline.schemas import RAW_SCHEMA
from tremorline.sources.inputs import stream_table
from tremorline.sources.warehouse import BY_SNAPSHOT
from tremorline.streaming.ingest import RawToStage, SnapshotLoad
from tremorline.streaming.sink import BatchSink
from tremorline.streaming.swarms import SwarmSessions, chain_slots


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to a job's landing directory and runs the job."""

    def land_and_run(job, rows: list[dict]):
        landing_dir = tmp_path / "landing" / f"{job.source}.parquet"
        landing_dir.mkdir(parents=True, exist_ok=True)
        file_name = f"{len(list(landing_dir.iterdir()))}.parquet"
        pq.write_table(create_arrow_table(job.source, rows), landing_dir / file_name)
        return job.run(stream_table(spark, str(landing_dir.parent), job.source))

    return land_and_run


def test_failure_between_table_and_quarantine_writes_adds_no_duplicates(
    folder, deliver, monkeypatch
):
    def add_then_fail(*args) -> None:
        monkeypatch.undo()
        BatchSink.add(*args)
        raise Stop

    # The malformed line is synthetic.
    name = "earthquake_data_x.csv"
    job = SnapshotLoad(folder)
    lines = [{"file_name": name, "line": line} for line in ("7,p,1,2,3,4,f", "8,cut")]
    monkeypatch.setattr(BatchSink, "add", add_then_fail)
    with pytest.raises(StreamingQueryException, match="Stop"):
        deliver(job, lines)
    assert_same_rows(deliver(job, []), [(1, 7, "p", 1.0, 2.0, 3.0, 4.0, name)])
    assert_same_rows(job.quarantine.read(), [(2, name, "8,cut", "field_count")])


def test_every_invalid_raw_row_is_quarantined_with_a_reason(folder, deliver):
    job = RawToStage(folder)
    rows = [{}, {}, {"time": 5, "place": "x" * 256, "file_name": "f"}]
    assert deliver(job, [*rows, {"time": 5}, {"time": 5}]).count() == 1
    expected = [
        (1, None, "unusable_time"),
        (2, None, "unusable_time"),
        (3, "f", "text_too_long"),
    ]
    assert_same_rows(
        job.quarantine.read().select("id", "file_name", "reason"), expected
    )


def test_sink_file_count_stays_bounded_across_batches(spark, folder):
    sink = BatchSink(folder, RAW_SCHEMA, BY_SNAPSHOT, spare_files=2)
    sink.table.prepare()
    for batch_id in range(5):
        sink.add(
            create_df(spark, "raw_quakes", [{"id": batch_id, "file_name": "f"}]),
            batch_id,
        )
        assert len(sink.read().inputFiles()) <= 2
    assert_same_rows(sink.read().select("id"), [(batch_id,) for batch_id in range(5)])


def make_swarm_events(longitude: float, iso_time: str) -> list[dict]:
    feature = {
        "properties": {"time": to_millis(iso_time)},
        "geometry": {"coordinates": [longitude, 1.0]},
    }
    return [{**feature, "event_id": f"{iso_time} {i}"} for i in range(5)]


def test_single_cell_batch_does_not_rewrite_other_partitions(folder, deliver):
    def list_other_partition_files() -> list[str]:
        return (
            job.table.read(["5_0"]).inputFiles() + job.swarms.read(["5_0"]).inputFiles()
        )

    job = SwarmSessions(folder)
    deliver(
        job,
        make_swarm_events(1.0, "2024-03-01") + make_swarm_events(51.0, "2024-03-01"),
    )
    files_before = list_other_partition_files()
    swarms = deliver(job, make_swarm_events(1.0, "2024-03-01T05:00"))
    assert_same_rows(swarms.select("cell_x", "events"), [(4, 10), (204, 5)])
    assert len(files_before) == 2 and list_other_partition_files() == files_before


def test_batch_sessionizes_only_its_cells_and_keeps_nearby_swarms(
    folder, deliver, monkeypatch
):
    def chain_slots_spy(slot_counts):
        sessionized_cells.update(row.cell_x for row in slot_counts.collect())
        return chain_slots(slot_counts)

    job = SwarmSessions(folder)
    sessionized_cells = set()
    deliver(
        job,
        make_swarm_events(1.0, "2024-03-01")
        + make_swarm_events(1.0, "2024-03-01T10")
        + make_swarm_events(2.0, "2024-03-01"),
    )
    monkeypatch.setattr("tremorline.streaming.swarms.chain_slots", chain_slots_spy)
    swarms = deliver(job, make_swarm_events(1.0, "2024-03-01T05"))
    assert_same_rows(swarms.select("cell_x", "events"), [(4, 15), (8, 5)])
    assert sessionized_cells == {4}
