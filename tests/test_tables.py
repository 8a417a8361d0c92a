"""Tests for table storage across schema upgrades, failed writes and interruptions."""

from __future__ import annotations

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, lit, raise_error

from tests.support import Stop, assert_same_rows
from tremorline.schemas import DOUBLE, LONG, TEXT, make_schema
from tremorline.session import CHECKPOINT_SETTING, materialize, release
from tremorline.sources.inputs import create_small_dataframe
from tremorline.sources.keyed import KeyedTable
from tremorline.sources.table import Partitioning, Table

TABLE_SCHEMA = make_schema(id=LONG, name=TEXT)
ROWS = [(1, "a"), (2, "a"), (3, "b"), (4, None)]


@pytest.fixture
def table(spark, folder) -> Table:
    seeded_table = Table(
        folder,
        TABLE_SCHEMA,
        Partitioning("by_name", lambda: col("name")),
        numbered=True,
    )
    seeded_table.prepare()
    seeded_table.append(create_small_dataframe(spark, ROWS, TABLE_SCHEMA))
    return seeded_table


def test_replace_clears_target_partitions_without_new_rows(spark, table):
    assert (
        table.replace(
            create_small_dataframe(spark, [(0, "a")], TABLE_SCHEMA),
            ["a", "b", "absent"],
        )
        == 1
    )
    assert_same_rows(table.read(), [(0, "a"), (4, None)])
    table.replace(create_small_dataframe(spark, [(1, "c")], TABLE_SCHEMA))
    assert_same_rows(table.read(), [(1, "c")])
    assert table.last_id() == 4


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = spark.range(5, 9).withColumn(
        "name", raise_error("planted").cast("string")
    )
    with pytest.raises(Exception, match="planted"):
        table.replace(failing_df)
    assert_same_rows(table.read(), ROWS)
    assert table.last_id() == 4


@pytest.mark.parametrize("partitions", [["a"], ["a", "b"]])
def test_retried_tasks_write_and_count_rows_exactly_once(spark, table, partitions):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(10, 50_010, numPartitions=2).mapInArrow(
        fail_first_attempt, "id long"
    )
    assert table.replace(df.withColumn("name", lit("a")), partitions) == 50_000
    assert (table.read(["a"]).count(), table.last_id()) == (50_000, 50_009)


def test_interrupted_overwrite_restores_from_backup(spark, table):
    with pytest.raises(Stop), table.fallback(["a", "new"]):
        table.replace(
            create_small_dataframe(spark, [(9, "new")], TABLE_SCHEMA), ["a", "new"]
        )
        raise Stop
    table.prepare()
    assert_same_rows(table.read(), ROWS)
    table.revise(lambda df: df, ["b"])
    assert "spare" not in (table.folder / "_meta").children()


def test_interrupted_write_rolls_back_new_partitions(spark, table):
    with pytest.raises(Stop), table.fallback(["c", "d"]):
        table.replace(
            create_small_dataframe(spark, [(9, "c")], TABLE_SCHEMA), ["c", "d"]
        )
        raise Stop
    table.prepare()
    assert_same_rows(table.read(), ROWS)


def test_interrupted_json_write_preserves_previous_value(folder):
    json_file = folder / "record.json"
    json_file.write_json({"edition": "a"})
    Path(f"{json_file.path}.draft").write_text('{"edit')
    assert json_file.read_json() == {"edition": "a"}
    json_file.write_json({"edition": "b"})
    assert (json_file.read_json(), folder.children()) == (
        {"edition": "b"},
        ["record.json"],
    )


def test_schema_upgrade_adds_columns_once_without_rewriting_files(table):
    files = sorted(table.read().inputFiles())
    upgraded = replace(table, schema=make_schema(id=LONG, depth=DOUBLE, name=TEXT))
    with pytest.raises(ValueError, match="prepare it"):
        upgraded.append(table.read())
    assert upgraded.prepare() == ["depth"]
    assert upgraded.prepare() == []
    assert_same_rows(upgraded.read(), [(row_id, None, name) for row_id, name in ROWS])
    assert sorted(upgraded.read().inputFiles()) == files
    with pytest.raises(ValueError, match="outside this layout"):
        table.prepare()


def test_prepare_rejects_folder_with_unpartitioned_files(spark, folder):
    create_small_dataframe(spark, ROWS, TABLE_SCHEMA).write.parquet(folder.path)
    with pytest.raises(ValueError, match="import it"):
        Table(folder, TABLE_SCHEMA).prepare()


def test_keyed_table_reads_latest_version_before_and_after_compaction(spark, folder):
    keyed_table = KeyedTable(folder, TABLE_SCHEMA, key=["name"], version=["id"])
    keyed_table.prepare()
    for rows in (ROWS, [(0, "b")], ROWS):
        keyed_table.upsert(create_small_dataframe(spark, rows, TABLE_SCHEMA))
    assert_same_rows(keyed_table.read(), ROWS[1:])
    keyed_table.compact()
    assert spark.read.parquet(folder.path).count() == 3
    keyed_table.upsert(
        create_small_dataframe(spark, [(1, "a"), (9, "b")], TABLE_SCHEMA)
    )
    assert_same_rows(keyed_table.read(), [(2, "a"), (9, "b"), (4, None)])


def test_materialized_results_stay_in_checkpoint_dir_until_released(spark, table):
    materialized_df = materialize(spark.range(3))
    files = materialized_df.inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)
    release(materialized_df, table.read())
    assert not any(Path(file.removeprefix("file:")).exists() for file in files)
    assert_same_rows(table.read(), ROWS)
