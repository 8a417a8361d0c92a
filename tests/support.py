"""Helpers for building test tables and comparing results."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tremorline.schemas import TABLE_SCHEMAS
from tremorline.sources.table import Table
from tremorline.sql import load_sql


def to_millis(timestamp: str | datetime) -> int:
    """Convert a naive UTC timestamp to epoch milliseconds."""
    parsed = (
        datetime.fromisoformat(timestamp) if isinstance(timestamp, str) else timestamp
    )
    return (parsed - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def create_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table with the named table's schema.

    Missing columns are null, except the first, which defaults to the 1-based row number.
    """
    schema = to_arrow_schema(TABLE_SCHEMAS[table_name])
    numbered_rows = [
        {schema.names[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(numbered_rows, schema)


def create_df(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(
        create_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write every table to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def records(rows: DataFrame) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def run_sql_to_pandas(data_dir: str, statement: str) -> pd.DataFrame:
    return run_sql(data_dir, statement).to_pandas()


def get_physical_plan(rows: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()


def great_circle_km(latitude, longitude, other_latitude, other_longitude) -> np.ndarray:
    delta_lat = np.radians(latitude - other_latitude)
    delta_lon = np.radians(longitude - other_longitude)
    cos_lat_product = np.cos(np.radians(latitude)) * np.cos(np.radians(other_latitude))
    haversine = (
        np.sin(delta_lat / 2) ** 2 + cos_lat_product * np.sin(delta_lon / 2) ** 2
    )
    return 2 * 6371 * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))


class Stop(Exception):
    """Raised to simulate the application being killed."""


def stop(*arguments, **options) -> None:
    raise Stop


def inject_failure_after_delete(monkeypatch) -> None:
    """Make the next `Table.replace` fail after deleting old files but before writing new ones."""
    original_replace = Table.replace

    def delete_then_fail(table, rows, partitions=None):
        monkeypatch.undo()
        original_replace(table, rows.limit(0), partitions)
        raise Stop

    monkeypatch.setattr(Table, "replace", delete_then_fail)


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, including duplicate counts.

    Floats are compared with a tolerance, and NaN is distinct from null.
    """
    expected_rows = (
        to_tuples(expected)
        if isinstance(expected, DataFrame | pa.Table)
        else list(expected)
    )
    actual_rows = to_tuples(actual)
    for left, right in zip(
        sorted(actual_rows, key=_sort_key), sorted(expected_rows, key=_sort_key)
    ):
        assert len(left) == len(right) and all(map(_values_match, left, right)), (
            left,
            right,
        )
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, data_dir: str, query_name: str) -> None:
    """Assert that column names, types and rows match the result of the named SQL query."""
    actual_table = actual.toArrow()
    expected_table = run_sql(data_dir, load_sql(query_name))
    assert actual_table.schema.names == expected_table.schema.names
    assert actual_table.schema.types == expected_table.schema.types
    assert_same_rows(actual_table, expected_table)


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: Sequence) -> list[str]:
    non_float_keys = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_keys + [
        f"{value + 0.0:.9g}" if isinstance(value, float) else "" for value in row
    ]


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
