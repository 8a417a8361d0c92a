"""The warehouse directory that stores the tables and outputs of the batch jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date
from pyspark.sql.types import StructType

from tremorline.functions.snapshot_names import may_have_key, snapshot_partition_key
from tremorline.operators.numbering import numbered
from tremorline.schemas import (
    DATE,
    PROVENANCE_SCHEMA,
    STAGE_SCHEMA,
    STORED_RAW_SCHEMA,
    TEXT,
    VALIDATION_RESULTS_SCHEMA,
    make_schema,
)
from tremorline.session import create_scratch_folder, run_concurrently
from tremorline.sources.files import Location
from tremorline.sources.inputs import read_table
from tremorline.sources.partitions import write_partitions
from tremorline.sources.shallow import ShallowCopy
from tremorline.sources.table import Partitioning, Table

BY_SNAPSHOT = Partitioning(
    "snapshot",
    lambda: snapshot_partition_key("file_name"),
    prefilter=partial(may_have_key, "file_name"),
)
BY_EVENT_DATE = Partitioning("event_date", lambda: to_date("dt"))
BY_RUN = Partitioning("run", lambda: col("run_date"))

IMPORTABLE_TABLES = ("raw_quakes", "stage_quakes", "stage_quakes_v1")


@dataclass(frozen=True)
class Warehouse:
    """Each table is partitioned at the granularity of its overwrites, so a daily run
    rewrites only one snapshot and one window, regardless of how much history is stored.
    """

    root: Location

    @property
    def raw(self) -> Table:
        """The raw table, sorted by time so window filters skip old data via Parquet statistics."""
        folder = self.root / "raw_quakes.parquet"
        return Table(
            folder,
            STORED_RAW_SCHEMA,
            BY_SNAPSHOT,
            ["time"],
            numbered=True,
            optional=PROVENANCE_SCHEMA.names,
        )

    @property
    def stage(self) -> Table:
        return Table(
            self.root / "stage_quakes.parquet",
            STAGE_SCHEMA,
            BY_EVENT_DATE,
            numbered=True,
        )

    @property
    def withdrawn(self) -> Table:
        """The raw rows of events withdrawn by the feed."""
        schema = StructType([*STORED_RAW_SCHEMA, *make_schema(withdrawn_on=DATE)])
        return Table(self.root / "raw_withdrawn.parquet", schema, BY_SNAPSHOT)

    @property
    def originals(self) -> Table:
        """The original versions of repaired raw rows."""
        schema = StructType([*STORED_RAW_SCHEMA, *make_schema(repairs=TEXT)])
        return Table(self.root / "raw_originals.parquet", schema, BY_SNAPSHOT)

    @property
    def verdicts(self) -> Table:
        return Table(
            self.root / "response_verdicts.parquet", VALIDATION_RESULTS_SCHEMA, BY_RUN
        )

    @property
    def snapshots(self) -> Location:
        return self.root / "snapshots"

    @property
    def dashboard(self) -> Location:
        return self.root / "dashboard"

    @property
    def runs(self) -> Location:
        return self.root / "runs"

    @property
    def quarantine(self) -> Location:
        return self.root / "quarantine"

    def prepare(self) -> None:
        """Create the raw and stage tables if they do not exist, and migrate older schemas."""
        self.raw.prepare()
        self.stage.prepare()

    def set_aside(
        self, df: DataFrame, kind: str, partition_col: str, replacing: Sequence[str]
    ) -> int:
        """Quarantine rejected rows, partitioned by `partition_col`, and return the row count.

        Rows quarantined by an earlier attempt in the `replacing` partitions are overwritten.
        """
        folder = self.quarantine / kind
        existing = [
            name for name in replacing if (folder / f"{partition_col}={name}").exists()
        ]
        return write_partitions(df, folder, partition_col, replacing=existing)["rows"]


@dataclass(frozen=True)
class WorkingCopy(Warehouse):
    """A warehouse in which the given `tables` are shallow copies from a data directory."""

    tables: Mapping[str, Table]

    @property
    def raw(self) -> Table:
        return self.tables.get("raw_quakes", super().raw)

    @property
    def stage(self) -> Table:
        return self.tables.get("stage_quakes", super().stage)


def import_tables(warehouse: Warehouse, data_dir: str, *table_names: str) -> None:
    """Append the named `IMPORTABLE_TABLES` from a data directory to the warehouse.

    Source ids are preserved only on the initial load of the target table.
    """
    spark = warehouse.root.spark

    def import_into(table: Table, prefix: str) -> None:
        for name in table_names:
            if name.startswith(prefix):
                table.prepare()
                df = read_table(spark, data_dir, name).to(table.schema)
                table.append(assign_unused_ids(table, df))

    run_concurrently(
        spark,
        partial(import_into, warehouse.raw, "raw"),
        partial(import_into, warehouse.stage, "stage"),
    )


def assign_unused_ids(table: Table, df: DataFrame) -> DataFrame:
    """Renumber `df` in `id` order after the table's last id; keep its ids on an initial load."""
    return (
        table.with_fresh_ids(numbered(df.orderBy("id"))) if table.partitions() else df
    )


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder, deleted when the application exits."""
    return Warehouse(create_scratch_folder(spark, "warehouse"))


def create_working_copy(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Warehouse:
    """Shallow-copy the named tables into a scratch warehouse, so jobs leave `data_dir` unchanged.

    Only the partitions that a job overwrites are materialized.
    """
    scratch = create_scratch_warehouse(spark)
    targets = {"raw_quakes": scratch.raw, "stage_quakes": scratch.stage}

    def copy_table(name: str) -> Table:
        return ShallowCopy.of(read_table(spark, data_dir, name), targets[name])

    copies = run_concurrently(
        spark, *(partial(copy_table, name) for name in table_names)
    )
    return WorkingCopy(scratch.root, dict(zip(table_names, copies)))
