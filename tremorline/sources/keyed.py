"""Merge-on-read tables that support upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tremorline.operators.latest import latest_per_key
from tremorline.sources.files import Location
from tremorline.sources.table import Table, single_partition

# Opening a file costs about as much as reading this many bytes.
_FILE_OPEN_COST_BYTES = 4 * 2**20

# Compaction is not worthwhile until the read cost of the changes exceeds this.
_MERGE_THRESHOLD_BYTES = 256 * 2**20


@dataclass(frozen=True)
class KeyedTable:
    """A table that exposes the row with the highest `version` for each key.

    An upsert appends files to the 'changes' partition, so its cost scales with the update
    rather than the table. Repeated, partial and out-of-order upserts are safe because reads
    drop duplicate and superseded rows. Changes are compacted into the 'merged' partition once
    they cost more to read than it does, which keeps the total work linear.
    """

    folder: Location
    schema: StructType
    key: Sequence[str]
    version: Sequence[str]

    def prepare(self) -> None:
        """Create the table if it does not exist, and roll back any interrupted compaction."""
        self._writing_to("merged").prepare()

    def upsert(self, df: DataFrame) -> None:
        self._writing_to("changes").append(df)
        if self._reading_cost("changes") > max(
            self._reading_cost("merged"), _MERGE_THRESHOLD_BYTES
        ):
            self.compact()

    def read(self) -> DataFrame:
        return self._current(self._writing_to("merged").read())

    def compact(self) -> None:
        """Drop superseded rows and merge the small files left by upserts."""
        self._writing_to("merged").revise(self._current)

    def _current(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, self.version)

    def _writing_to(self, partition: str) -> Table:
        return Table(self.folder, self.schema, single_partition(partition))

    def _reading_cost(self, partition: str) -> int:
        num_files, num_bytes = (
            self._writing_to(partition).partition_folder(partition).files_and_bytes()
        )
        return num_bytes + num_files * _FILE_OPEN_COST_BYTES
