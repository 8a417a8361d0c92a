"""Tables stored as plain partitioned Parquet, with crash recovery for safe job reruns."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.types import StructType

from tremorline.sources.files import Location, WorkFolder
from tremorline.sources.inputs import read_folders
from tremorline.sources.partitions import (
    collect_partition_names,
    list_partitions,
    write_partitions,
)


@dataclass(frozen=True)
class Partitioning:
    """A table's derived partition column, and whether its value varies by row.

    `prefilter` returns a predicate on stored columns that holds for all rows in the given
    partitions. Unlike a filter on the derived column, it can be pushed down to Parquet.
    """

    name: str
    value: Callable[[], Column]
    varies: bool = True
    prefilter: Callable[[Collection[str]], Column] = lambda partitions: lit(True)


def single_partition(name: str) -> Partitioning:
    return Partitioning("part", lambda: lit(name), varies=False)


UNPARTITIONED = single_partition("all")


class ColumnStats(NamedTuple):
    """The min, max and null count of a column in one partition."""

    least: int | None = None
    greatest: int | None = None
    missing: int = 0


def column_stats_aggregates(col_name: str) -> list[Column]:
    """Return the aggregate expressions for the fields of `ColumnStats`."""
    return [F.min(col_name), F.max(col_name), count_if(col(col_name).isNull())]


class FallbackRows(NamedTuple):
    """The rows backed up by `fallback`, their total count, and the count matching its predicate."""

    rows: DataFrame
    total: int = 0
    matching: int = 0


@dataclass(frozen=True)
class Table:
    """A single-writer Parquet table. Any Parquet reader can query its folder.

    The `_meta` subfolder, which readers ignore, records the stored schema and, for a
    `numbered` table, the last assigned `id`. It also holds the backup taken by `fallback`.
    Every write returns the number of rows written. Input may omit the `optional` columns.
    """

    folder: Location
    schema: StructType
    partitioning: Partitioning = UNPARTITIONED
    sort_by: Sequence[str] = ()
    numbered: bool = False
    optional: Sequence[str] = ()

    def prepare(self) -> list[str]:
        """Create the table if needed, add missing columns, and roll back an interrupted overwrite.

        Returns the names of the added columns. Schema evolution does not rewrite data files:
        new columns read as null for existing rows.
        """
        stored_schema = self.stored_schema()
        prefixes = ("_", ".", f"{self.partitioning.name}=")
        if not stored_schema and not all(
            name.startswith(prefixes) for name in self.folder.children()
        ):
            raise ValueError(
                f"{self.folder.path} is filed in another way; import it instead"
            )
        if stored_schema and (
            unknown := [
                field.name for field in stored_schema if field not in self.schema
            ]
        ):
            raise ValueError(
                f"{self.folder.path} has columns outside this layout: {unknown}"
            )
        added = [
            field.name
            for field in self.schema
            if stored_schema and field not in stored_schema
        ]
        if stored_schema is None or added:
            (self._meta / "layout.json").write_json(self.schema.jsonValue())
        if pending := (self._meta / "pending.json").read_json():
            self.replace(self._spare_rows(pending["spare"]), pending["partitions"])
            (self._meta / "pending.json").write_json(None)
        return added

    def stored_schema(self) -> StructType | None:
        schema_json = (self._meta / "layout.json").read_json()
        return StructType.fromJson(schema_json) if schema_json else None

    def partitions(self) -> list[str]:
        return list_partitions(self.folder, self.partitioning.name)

    def partition_folder(self, name: str) -> Location:
        return self.folder / f"{self.partitioning.name}={name}"

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read `partitions` (default: all) with the stored schema, without listing the others."""
        folders = (
            [self.folder]
            if partitions is None
            else map(self.partition_folder, partitions)
        )
        return read_folders(
            self.folder.spark, self.stored_schema() or self.schema, *folders
        )

    def last_id(self) -> int:
        """Return the `id` high-water mark, scanning the table only if none is recorded."""
        if id_metadata := (self._meta / "ids.json").read_json():
            return id_metadata["last"]
        return (
            (self.read().agg(F.max("id")).first()[0] or 0) if self.partitions() else 0
        )

    def with_fresh_ids(self, numbered_df: DataFrame) -> DataFrame:
        """Convert each row's `number` to an `id` by offsetting it by the high-water mark."""
        return numbered_df.withColumn("id", col("number") + self.last_id()).drop(
            "number"
        )

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct partition values of `df`."""
        return sorted(
            df.agg(collect_partition_names(self.partitioning.value())).first()[0]
        )

    def spans(self) -> dict[str, ColumnStats]:
        """Return per-partition stats of the first `sort_by` column; scan only changed partitions."""
        stats_cache, sort_col = (
            self._meta / "spans.json"
        ).read_json() or {}, self.sort_by[0]
        if changed := [
            partition for partition in self.partitions() if partition not in stats_cache
        ]:
            stats_df = (
                self.read(changed)
                .groupBy(self.partitioning.value().cast("string"))
                .agg(*column_stats_aggregates(sort_col))
            )
            stats_cache |= dict.fromkeys(changed, ColumnStats())
            stats_cache |= {
                partition: stats for partition, *stats in stats_df.collect()
            }
            (self._meta / "spans.json").write_json(stats_cache)
        return {
            partition: ColumnStats(*stats) for partition, stats in stats_cache.items()
        }

    def append(self, df: DataFrame, regroup: bool = True) -> int:
        self._forget_spans(None)
        return self._write(
            df, replacing=None, regroup=regroup and self.partitioning.varies
        )

    def replace(self, df: DataFrame, partitions: Collection[str] | None = None) -> int:
        """Overwrite `partitions` and any others present in `df`, or the whole table if None.

        Spark swaps partition folders one by one, so this is atomic only inside a `fallback` block.
        """
        self._forget_spans(partitions)
        is_single_partition = not self.partitioning.varies or len(partitions or ()) == 1
        return self._write(
            df, self._present(partitions), regroup=not is_single_partition
        )

    def revise(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Sequence[str] | None = None,
    ) -> int:
        """Atomically rewrite `partitions` (default: all) by applying `transform` to their rows."""
        if partitions is not None and not partitions:
            return 0
        with self.fallback(partitions) as backup:
            return self.replace(transform(backup.rows), partitions)

    @contextmanager
    def fallback(
        self, partitions: Sequence[str] | None = None, counting: Column | None = None
    ) -> Iterator[FallbackRows]:
        """Back up `partitions` (default: all) while the `with` block overwrites them.

        The block may read the backup. If the block fails, the next `prepare` restores the
        backup, so a crash at any point leaves either all the old rows or all the new ones.
        Total rows and rows matching the `counting` predicate are counted during the backup.
        """
        existing = self._present(partitions)
        backup, counts = (
            self._keep_spare(existing, counting) if existing else (None, {})
        )
        pending = {"spare": backup and backup.name, "partitions": partitions}
        (self._meta / "pending.json").write_json(pending)
        yield FallbackRows(self._spare_rows(pending["spare"]), **counts)
        (self._meta / "pending.json").write_json(None)
        if backup:
            backup.remove()

    @property
    def _meta(self) -> Location:
        return self.folder / "_meta"

    def _present(self, partitions: Collection[str] | None) -> list[str]:
        if partitions is None:
            return self.partitions()
        return [name for name in partitions if self.partition_folder(name).exists()]

    def _keep_spare(
        self, partitions: Sequence[str], counting: Column | None
    ) -> tuple[WorkFolder, dict[str, int]]:
        """Back up `partitions`, overwriting any backup from a failed run so none accumulate."""
        backup = WorkFolder(self.folder.spark, (self._meta / "spare").path)
        df = self.read(partitions).filter(self.partitioning.prefilter(partitions))
        observation = Observation()
        match_metrics = (
            [] if counting is None else [count_if(counting).alias("matching")]
        )
        observed_df = df.observe(observation, count("*").alias("total"), *match_metrics)
        observed_df.write.mode("overwrite").parquet(backup.path)
        return backup, observation.get

    def _spare_rows(self, name: str | None) -> DataFrame:
        return read_folders(
            self.folder.spark, self.schema, *([self._meta / name] if name else [])
        )

    def _forget_spans(self, partitions: Collection[str] | None) -> None:
        if self.sort_by and (stats_cache := (self._meta / "spans.json").read_json()):
            unchanged = set(stats_cache) - set(partitions or stats_cache)
            (self._meta / "spans.json").write_json(
                {name: stats_cache[name] for name in unchanged}
            )

    def _in_layout(self, df: DataFrame) -> DataFrame:
        stored_schema = self.stored_schema()
        if stored_schema is None or set(stored_schema.names) != set(self.schema.names):
            raise ValueError(
                f"{self.folder.path} is absent or has another layout; prepare it"
            )
        missing_optional = set(self.optional) - set(df.columns)
        selected_cols = [
            name for name in self.schema.names if name not in missing_optional
        ]
        return df.select(*selected_cols).to(self.schema)

    def _write(
        self, df: DataFrame, replacing: Collection[str] | None, regroup: bool
    ) -> int:
        output_df = self._in_layout(df).withColumn(
            self.partitioning.name, self.partitioning.value()
        )
        metrics = []
        if self.numbered:
            metrics.append(
                F.greatest(F.max("id"), lit(self.last_id())).alias("last_id")
            )
            # Clear the high-water mark so a crash during the write cannot leave a stale value.
            (self._meta / "ids.json").write_json(None)
        write_metrics = write_partitions(
            output_df,
            self.folder,
            self.partitioning.name,
            replacing=replacing,
            regroup=regroup,
            sort_by=self.sort_by,
            metrics=metrics,
        )
        if self.numbered:
            (self._meta / "ids.json").write_json({"last": write_metrics["last_id"]})
        return write_metrics["rows"]
