"""Tests for the CLI using local files. The feed document and CSV files are synthetic."""

from __future__ import annotations

import json
import os

import pytest

from tests.support import to_millis, to_tuples
from tremorline.cli import main, parse_arguments
from tremorline.queries import QUERIES


@pytest.fixture
def run(spark):
    def run_command(*args) -> None:
        options = parse_arguments([str(arg) for arg in args])
        options.command(spark, options)

    return run_command


def test_geojson_ingestion_to_warehouse_query_end_to_end(spark, run, tmp_path, capsys):
    feature = {
        "properties": {
            "time": to_millis("2024-03-12"),
            "place": "3 km N of Sévre, Area",
            "mag": 4.25,
        },
        "geometry": {"coordinates": [10, 20, 5]},
    }
    feed_path = tmp_path / "feed.geojson"
    warehouse_dir = tmp_path / "warehouse"
    feed_path.write_text(json.dumps({"features": [feature, feature]}, indent=2))
    run(
        "daily",
        warehouse_dir,
        "--geojson",
        feed_path,
        "--date",
        "2024-03-13",
        "--retry-pause",
        0,
    )
    output = capsys.readouterr().out
    assert "2024-03-12 to 2024-03-12" in output and "region_count" in output

    run("compact", warehouse_dir)
    run("query", "newest_events", warehouse_dir, "--output", tmp_path / "newest")
    latest_events_df = spark.read.parquet(str(tmp_path / "newest")).select(
        "region", "place", "magnitude"
    )
    assert to_tuples(latest_events_df) == [("3 km N", "Sévre, Area", 4.25)]


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(
        text.endswith(".") for text in descriptions.values()
    )
