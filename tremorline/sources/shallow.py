"""A copy-on-write table backed by a read-only source."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tremorline.sources.partitions import NULL_PARTITION
from tremorline.sources.table import Table, column_stats_aggregates


@dataclass(frozen=True, kw_only=True)
class ShallowCopy(Table):
    """A table that stores only overwritten partitions and reads the rest from `source`."""

    source: DataFrame
    source_partitions: frozenset[str]

    @classmethod
    def of(cls, source: DataFrame, target: Table) -> ShallowCopy:
        """Back an empty, numbered `target` table with `source` and record its partition stats."""
        target.prepare()
        stats_aggs = (
            column_stats_aggregates(target.sort_by[0]) if target.sort_by else []
        )
        stats_rows = (
            source.groupBy(_partition_name(target))
            .agg(F.max("id"), *stats_aggs)
            .collect()
        )
        partition_stats = {name: stats for name, _, *stats in stats_rows}
        aligned_df = source.to(target.schema)
        copy = cls(
            **vars(target),
            source=aligned_df,
            source_partitions=frozenset(partition_stats),
        )
        (copy._meta / "ids.json").write_json(
            {"last": max([0, *(row[1] for row in stats_rows)])}
        )
        (copy._meta / "spans.json").write_json(partition_stats)
        return copy

    def partitions(self) -> list[str]:
        return sorted(self.source_partitions.union(super().partitions()))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        stored_df = super().read(partitions)
        unchanged = sorted(set(self._present(partitions)) - set(super().partitions()))
        if not unchanged:
            return stored_df
        return stored_df.union(
            self.source.filter(_partition_name(self).isin(unchanged))
        )

    def append(self, df: DataFrame, regroup: bool = True) -> int:
        raise ValueError(
            "a shallow copy only replaces whole partitions; import the table instead"
        )

    def _present(self, partitions: Collection[str] | None) -> list[str]:
        return [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]


def _partition_name(table: Table) -> Column:
    return coalesce(table.partitioning.value().cast("string"), lit(NULL_PARTITION))
