"""Detect swarms: sessions of events in one map cell with no gap longer than six hours.

Spark's session windows cannot emit updates for open sessions, and would keep a busy cell's
unbounded session in one task. Instead, the stream aggregates each cell into six-hour slots, within
which no gap can split a session. Sessions are then built from the slots, whose number is bounded
by the grid size and time range. A late delivery that merges two sessions needs no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    lag,
    lit,
    size,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tremorline.functions.geo import map_cell, has_valid_coordinates
from tremorline.functions.numbers import floor_divide
from tremorline.functions.times import HOUR_MS, from_epoch_millis
from tremorline.schemas import DOUBLE, INT, LONG, TEXT, TIMESTAMP, make_schema
from tremorline.sources.geojson import position_columns
from tremorline.sources.table import Partitioning, Table
from tremorline.streaming.job import DistinctCountJob
from tremorline.streaming.monitors import filter_valid_deliveries
from tremorline.streaming.sightings import aggregate_by_key

SESSION_GAP_MS = 6 * HOUR_MS
MIN_SWARM_EVENTS = 5

_CELL_COLUMNS = ["cell_x", "cell_y"]

# Slot totals and swarms are partitioned into squares of this many cells per side (ten degrees).
_BUCKET_CELLS = 40

_SWARM_SCHEMA = make_schema(
    cell_x=INT,
    cell_y=INT,
    started=TIMESTAMP,
    ended=TIMESTAMP,
    events=LONG,
    max_magnitude=DOUBLE,
)


def _bucket_key() -> Column:
    return concat_ws(
        "_", *(floor_divide(axis, _BUCKET_CELLS) for axis in _CELL_COLUMNS)
    )


class SwarmSessions(DistinctCountJob):
    """Builds swarms from totals per cell and `slot`. An event whose revised times fall in several
    slots of a cell also gets a row with its `event_id` in each, so a session counts it once.
    """

    source = "feed_features"
    schema = make_schema(
        cell_x=INT,
        cell_y=INT,
        slot=LONG,
        event_id=TEXT,
        events=LONG,
        first=LONG,
        last=LONG,
        max_magnitude=DOUBLE,
    )
    key = (*_CELL_COLUMNS, "slot", "event_id")
    buckets = Partitioning("square", _bucket_key)

    @property
    def swarms(self) -> Table:
        return Table(self.folder / "swarms", _SWARM_SCHEMA, self.buckets)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Aggregate each event by cell and `slot`, plus a null-slot row collecting its `slots`."""
        slot = floor_divide("time", SESSION_GAP_MS)
        cell_events_df = (
            filter_valid_deliveries(stream_df)
            .select(
                "*", "properties.time", *position_columns(col("geometry"), absent=None)
            )
            .filter(has_valid_coordinates())
            .select(*map_cell(), "event_id", "time", "magnitude")
            .withColumn("slot", explode(array(slot, lit(None))))
        )
        return aggregate_by_key(
            cell_events_df,
            self.key,
            F.min("time").alias("first"),
            F.max("time").alias("last"),
            F.max("magnitude").alias("max_magnitude"),
            collect_set(slot).alias("slots"),
        )

    def increments(self, updates_df: DataFrame) -> DataFrame:
        has_slot = col("slot").isNotNull()
        return updates_df.filter(has_slot | (size("slots") > 1)).select(
            *_CELL_COLUMNS,
            when(~has_slot, col("event_id")).alias("event_id"),
            (has_slot & col("is_new")).cast("long").alias("events"),
            "first",
            "last",
            "max_magnitude",
            explode("slots").alias("slot"),
        )

    def totals(self) -> dict[str, Column]:
        return {
            "events": F.sum("events"),
            "first": F.min("first"),
            "last": F.max("last"),
            "max_magnitude": F.max("max_magnitude"),
        }

    def store(self, updates_df: DataFrame, batch_id: int) -> list[str]:
        """Merge a micro-batch into the slot totals and recompute swarms for updated cells only."""
        partitions = super().store(updates_df, batch_id)
        totals_df = self.table.read(partitions)
        updated_cells_df = (
            totals_df.filter(col("batch") == batch_id).select(*_CELL_COLUMNS).distinct()
        )
        swarms_df = chain_slots(totals_df.join(updated_cells_df, _CELL_COLUMNS, "semi"))
        self.swarms.revise(
            lambda existing_df: existing_df.join(
                updated_cells_df, _CELL_COLUMNS, "anti"
            ).unionByName(swarms_df),
            partitions,
        )
        return partitions

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self.swarms.prepare()
        return super().writers(stream_df)

    def result(self) -> DataFrame:
        return self.swarms.read()


def chain_slots(totals_df: DataFrame) -> DataFrame:
    """Sessionize `SwarmSessions` slot totals and return the sessions that qualify as swarms."""
    cell_window = Window.partitionBy(*_CELL_COLUMNS).orderBy("slot")
    continues_session = col("first") - lag("last").over(cell_window) <= SESSION_GAP_MS
    slots_df = (
        totals_df.filter(col("event_id").isNull())
        .withColumn("opens", when(~continues_session.eqNullSafe(True), col("first")))
        .withColumn("started", F.max("opens").over(cell_window))
    )
    duplicate_counts_df = (
        totals_df.filter(col("event_id").isNotNull())
        .select(*_CELL_COLUMNS, "slot", "event_id")
        .join(
            slots_df.select(*_CELL_COLUMNS, "slot", "started"), [*_CELL_COLUMNS, "slot"]
        )
        .groupBy(*_CELL_COLUMNS, "started")
        .agg((count("*") - count_distinct("event_id")).alias("surplus"))
    )
    sessions_df = slots_df.groupBy(*_CELL_COLUMNS, "started").agg(
        F.max("last").alias("ended"),
        F.sum("events").alias("counted"),
        F.max("max_magnitude").alias("max_magnitude"),
    )
    return (
        sessions_df.join(duplicate_counts_df, [*_CELL_COLUMNS, "started"], "left")
        .select(
            *_CELL_COLUMNS,
            from_epoch_millis("started").alias("started"),
            from_epoch_millis("ended").alias("ended"),
            (col("counted") - coalesce("surplus", lit(0))).alias("events"),
            "max_magnitude",
        )
        .filter(col("events") >= MIN_SWARM_EVENTS)
    )


def stream_swarm_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the open and closed swarm sessions in the delivery stream."""
    return SwarmSessions.from_start(spark, data_dir)
