"""Streaming jobs for extract, load, transform and the catalog of current events.

The load and transform output folders are valid data directories, so reports can be run on them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, StructType

from tremorline.functions.numbers import finite_or_null
from tremorline.functions.snapshot_names import is_snapshot_name
from tremorline.plans.catalog import (
    catalog_table,
    read_current_events,
    get_latest_versions,
)
from tremorline.plans.extract import (
    PAGE_KEY,
    get_latest_pages,
    explode_pages,
    parse_responses,
    get_rejected_responses,
)
from tremorline.plans.transform import (
    stage_rejection_reason,
    to_stage,
    get_invalid_rows,
)
from tremorline.schemas import (
    DATE,
    FEATURE_SCHEMA,
    LONG,
    MEASUREMENTS,
    RAW_SCHEMA,
    REJECTED_LINES_SCHEMA,
    STAGE_SCHEMA,
    TEXT,
    make_schema,
)
from tremorline.session import cached
from tremorline.sources.inputs import ensure_min_parallelism
from tremorline.sources.keyed import KeyedTable
from tremorline.sources.snapshots import parse_lines
from tremorline.sources.warehouse import BY_EVENT_DATE, BY_SNAPSHOT
from tremorline.streaming.job import StreamJob
from tremorline.streaming.sightings import aggregate_by_key
from tremorline.streaming.sink import BatchSink


class FeedToRaw(StreamJob):
    """Stream feed responses into a raw table keyed by page. A refetched page, even an empty
    one, atomically replaces all its previous rows without affecting other pages."""

    source = "feed_responses"

    @property
    def pages(self) -> KeyedTable:
        schema = make_schema(
            run_date=DATE,
            page_id=LONG,
            response_id=LONG,
            features=ArrayType(FEATURE_SCHEMA),
        )
        return KeyedTable(self.folder / "table", schema, PAGE_KEY, ["response_id"])

    def store(self, responses: DataFrame, batch_id: int) -> None:
        quarantine = self.folder / "quarantine" / f"batch={batch_id}"
        with cached(parse_responses(ensure_min_parallelism(responses))) as parsed_df:
            get_rejected_responses(parsed_df).write.mode("overwrite").parquet(
                quarantine.path
            )
            self.pages.upsert(get_latest_pages(parsed_df))

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        self.pages.prepare()
        return {"table": df.writeStream.foreachBatch(self.store)}

    def result(self) -> DataFrame:
        return explode_pages(self.pages.read()).drop("position")


class SnapshotLoad(StreamJob):
    """Stream snapshot lines into a raw table, quarantining malformed lines and loading the rest."""

    source = "snapshot_lines"

    @property
    def raw(self) -> BatchSink:
        return BatchSink(self.folder / "raw_quakes.parquet", RAW_SCHEMA, BY_SNAPSHOT)

    @property
    def quarantine(self) -> BatchSink:
        return BatchSink(self.folder / "quarantine", REJECTED_LINES_SCHEMA)

    def store(self, lines: DataFrame, batch_id: int) -> None:
        is_malformed = col("reason").isNotNull()
        parsed_df = parse_lines(lines).withColumn(
            "line", when(is_malformed, col("line"))
        )
        with cached(parsed_df) as records:
            self.raw.add(
                records.filter(~is_malformed).withColumnRenamed("line_id", "id"),
                batch_id,
            )
            self.quarantine.add(records.filter(is_malformed), batch_id)

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        self.raw.table.prepare()
        self.quarantine.table.prepare()
        lines = df.filter(is_snapshot_name("file_name"))
        return {"table": lines.writeStream.foreachBatch(self.store)}

    def result(self) -> DataFrame:
        return self.raw.read().withColumnRenamed("id", "line_id")


class RawToStage(StreamJob):
    """Stream raw rows into a stage table, deduplicating identical reports across batches."""

    source = "raw_quakes"

    @property
    def stage(self) -> BatchSink:
        return BatchSink(
            self.folder / "stage_quakes.parquet", STAGE_SCHEMA, BY_EVENT_DATE
        )

    @property
    def quarantine(self) -> BatchSink:
        return BatchSink(
            self.folder / "quarantine",
            StructType([*RAW_SCHEMA, *make_schema(reason=TEXT)]),
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates.filter("is_new")) as new_df:
            self.stage.add(to_stage(new_df), batch_id)
            self.quarantine.add(get_invalid_rows(new_df), batch_id)

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        self.stage.table.prepare()
        self.quarantine.table.prepare()
        # Adding zero normalizes -0.0 to 0.0; the state store would treat them as distinct keys.
        measurements = {name: finite_or_null(name) + 0.0 for name in MEASUREMENTS}
        # Invalid rows go through the same state store, keyed by id so each one is quarantined.
        is_invalid = stage_rejection_reason().isNotNull()
        quarantine_keys = {
            "unfit_id": when(is_invalid, df.id),
            "file_name": when(is_invalid, df.file_name),
        }
        dedup_key = ["time", "place", *measurements, *quarantine_keys]
        deduped_df = aggregate_by_key(
            df.withColumns(measurements | quarantine_keys),
            dedup_key,
            F.max("id").alias("id"),
        )
        return {
            "table": deduped_df.writeStream.outputMode("update").foreachBatch(
                self.store
            )
        }

    def result(self) -> DataFrame:
        return self.stage.read().drop("id", "created_at")


class CurrentCatalog(StreamJob):
    """Upsert feed features into the catalog. Rows are versioned, so the table is the only state."""

    source = "feed_features"

    @property
    def catalog(self) -> KeyedTable:
        return catalog_table(self.folder / "table")

    def store(self, features: DataFrame, batch_id: int) -> None:
        self.catalog.upsert(get_latest_versions(features))

    def writers(self, df: DataFrame) -> dict[str, DataStreamWriter]:
        self.catalog.prepare()
        return {"table": df.writeStream.foreachBatch(self.store)}

    def result(self) -> DataFrame:
        return read_current_events(self.catalog)


def stream_feed_to_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming extract and return the raw rows of each page's latest valid response."""
    return FeedToRaw.from_start(spark, data_dir)


def stream_snapshot_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming load and return the well-formed lines of all snapshots."""
    return SnapshotLoad.from_start(spark, data_dir)


def stream_raw_to_stage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming transform and return one stage row per distinct raw report."""
    return RawToStage.from_start(spark, data_dir)


def stream_current_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming catalog upsert and return the latest version of each non-deleted event."""
    return CurrentCatalog.from_start(spark, data_dir)
