"""Exactly-once append sink for micro-batches, with small-file compaction."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from tremorline.schemas import LONG, make_schema
from tremorline.sources.files import Location
from tremorline.sources.partitions import collect_partition_names
from tremorline.sources.table import UNPARTITIONED, Partitioning, Table

_ROWS_PER_WRITER = 2_000_000

# A partition is compacted once it exceeds `_MAX_EXTRA_FILES` files plus one per `_BYTES_PER_FILE`.
# Larger partitions are therefore compacted less often, which keeps the total work linear.
_MAX_EXTRA_FILES = 32
_BYTES_PER_FILE = 8 * 2**20


@dataclass(frozen=True)
class BatchSink:
    """Stores rows with their `batch` ID, so a replay can first delete an earlier attempt's rows."""

    folder: Location
    schema: StructType
    partitioning: Partitioning = UNPARTITIONED
    spare_files: int = _MAX_EXTRA_FILES

    @property
    def table(self) -> Table:
        table_schema = StructType([*self.schema, *make_schema(batch=LONG)])
        return Table(self.folder, table_schema, self.partitioning)

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch. `batch_df` is read twice, so callers should cache it."""
        table = self.table
        partition_expr = self.partitioning.value()
        partitions, row_count = batch_df.agg(
            collect_partition_names(partition_expr), count("*")
        ).first()
        if not row_count:
            return
        start_marker = self.folder / "_meta" / "batch.json"
        if start_marker.read_json() == {"batch": batch_id}:
            table.revise(
                lambda existing_df: existing_df.filter(col("batch") != batch_id),
                partitions,
            )
        start_marker.write_json({"batch": batch_id})

        # Stateful streams run without adaptive query execution, so repartition explicitly.
        parallelism = batch_df.sparkSession.sparkContext.defaultParallelism
        num_writers = max(
            math.ceil(row_count / _ROWS_PER_WRITER), min(len(partitions), parallelism)
        )
        repartitioned_df = batch_df.repartitionByRange(
            num_writers, partition_expr, self.schema.names[0]
        )
        table.append(repartitioned_df.withColumn("batch", lit(batch_id)), regroup=False)

        fragmented_partitions = [
            name for name in partitions if self._is_fragmented(name)
        ]
        table.revise(
            lambda existing_df: existing_df.hint("rebalance"), fragmented_partitions
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("batch")

    def _is_fragmented(self, partition: str) -> bool:
        file_count, total_bytes = self.table.partition_folder(
            partition
        ).files_and_bytes()
        return file_count > self.spare_files + total_bytes / _BYTES_PER_FILE
