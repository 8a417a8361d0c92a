"""Base classes for streaming jobs, covering checkpointing and query execution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructField, StructType

from tremorline.schemas import LONG
from tremorline.session import materialize, release, create_scratch_folder
from tremorline.sources.files import Location
from tremorline.sources.inputs import stream_table
from tremorline.sources.keyed import KeyedTable
from tremorline.sources.table import Partitioning, Table

# State without a watermark outgrows the heap, so default to RocksDB. Session settings override this.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count for progress metrics would add a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in one folder. Restarting with the
    same folder resumes from the checkpoints; every sink is idempotent on micro-batch replay.
    """

    source: ClassVar[str]

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    @abstractmethod
    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the writers for the `source` stream, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def run(self, stream_df: DataFrame, interval: str | None = None) -> DataFrame:
        """Process available data, or run indefinitely with a trigger `interval` like '1 minute'."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        active_queries: list[StreamingQuery] = []
        try:
            with _temporary_conf_defaults(
                stream_df.sparkSession, _ROCKSDB_STATE_STORE_CONF
            ):
                for name, writer in self.writers(stream_df).items():
                    checkpoint = (self.folder / "checkpoints" / name).path
                    active_queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.result()

    @classmethod
    def from_start(cls, spark: SparkSession, data_dir: str) -> DataFrame:
        """Run the job over the full source table in `data_dir`, using a new scratch folder."""
        return cls(create_scratch_folder(spark, "stream")).run(
            stream_table(spark, data_dir, cls.source)
        )


class AggregateJob(StreamJob):
    """Persists a streaming aggregation to a table, writing only the rows that changed."""

    schema: ClassVar[StructType]
    key: ClassVar[Sequence[str]]

    @abstractmethod
    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Build the streaming aggregation whose updated rows are passed to `store`."""

    @property
    def table(self) -> KeyedTable:
        return KeyedTable(self.folder / "table", self._versioned, self.key, ["batch"])

    def store(self, updates_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, which must match `schema` and have one row per `key`."""
        self.table.upsert(updates_df.withColumn("batch", lit(batch_id)))

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self.table.prepare()
        writer = self.aggregate(stream_df).writeStream.outputMode("update")
        return {"table": writer.foreachBatch(self.store)}

    def result(self) -> DataFrame:
        return self.table.read().select(*self.schema.names)

    @property
    def _versioned(self) -> StructType:
        return StructType([*self.schema, StructField("batch", LONG)])


class DistinctCountJob(AggregateJob):
    """Maintains exact distinct counts, which streaming aggregations do not support directly.

    `aggregate_by_key` keeps the distinct keys in streaming state, distributed across the cluster.
    Each micro-batch's new keys are added to the stored totals. The totals are partitioned into
    `buckets` by part of their key, and only the partitions a batch affects are read and written.
    The `batch` column holds the ID of the last micro-batch that updated the row.
    """

    buckets: ClassVar[Partitioning]

    @abstractmethod
    def increments(self, updates_df: DataFrame) -> DataFrame:
        """Convert a micro-batch's updated keys into increment rows matching `schema`."""

    @abstractmethod
    def totals(self) -> dict[str, Column]:
        """Map each non-key column to the aggregate that merges stored totals with increments."""

    @property
    def table(self) -> Table:
        return Table(self.folder / "table", self._versioned, self.buckets)

    def store(self, updates_df: DataFrame, batch_id: int) -> list[str]:
        """Merge a micro-batch into the totals and return the affected partitions."""
        agg_exprs = [expr.alias(name) for name, expr in self.totals().items()]

        def aggregate_totals(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.key).agg(*agg_exprs, F.max("batch").alias("batch"))

        increments_df = materialize(
            aggregate_totals(
                self.increments(updates_df).withColumn("batch", lit(batch_id))
            )
        )
        partitions = self.table.partitions_of(increments_df)
        # Partitions commit atomically, so any row with this batch ID means it was already applied.
        if self.table.read(partitions).filter(col("batch") == batch_id).isEmpty():
            self.table.revise(
                lambda existing_df: aggregate_totals(
                    existing_df.unionByName(increments_df)
                ),
                partitions,
            )
        release(increments_df)
        return partitions


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset config keys. A streaming query copies them on start."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
