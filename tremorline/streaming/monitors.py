"""Streaming jobs that maintain counts, statistics, alerts and map markers."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    create_map,
    explode,
    lit,
    max_by,
    struct,
    to_date,
    trunc,
    try_subtract,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from tremorline.analytics.summary import (
    DASHBOARD_ROWS,
    magnitude_and_time_range_aggs,
    newest_first,
)
from tremorline.functions.geo import has_valid_coordinates
from tremorline.functions.magnitudes import RED_MIN_MAGNITUDE, marker_color
from tremorline.functions.numbers import finite_or_null
from tremorline.functions.times import (
    DAY_US,
    RELOAD_DAYS,
    from_epoch_millis,
    is_plausible_time,
    to_epoch_micros,
    to_epoch_millis,
)
from tremorline.schemas import BOOLEAN, DATE, DOUBLE, LONG, TEXT, TIMESTAMP, make_schema
from tremorline.sources.geojson import is_deleted, network
from tremorline.sources.table import Partitioning, Table
from tremorline.streaming.job import AggregateJob, StreamJob, DistinctCountJob
from tremorline.streaming.sightings import aggregate_by_key

ALERT_MAGNITUDE = RED_MIN_MAGNITUDE

# Duration and slide interval of the sliding activity windows.
WINDOW_HOURS, SLIDE_HOURS = 24, 6


def filter_valid_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Keep deliveries with a plausible event time, adding `dt` and a finite or null `magnitude`."""
    has_valid_time = is_plausible_time("properties.time")
    return deliveries_df.filter(has_valid_time).withColumns(
        {
            "dt": when(has_valid_time, from_epoch_millis("properties.time")),
            "magnitude": finite_or_null("properties.mag"),
        }
    )


class DailyCounts(DistinctCountJob):
    """Counts events per day. Events delivered only after the reload window are counted
    separately as late, since the daily runs never see them."""

    source = "feed_features"
    schema = make_schema(
        event_date=DATE, events=LONG, late_events=LONG, max_magnitude=DOUBLE
    )
    key = ("event_date",)
    buckets = Partitioning("month", lambda: trunc("event_date", "month"))

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Track a 'seen' row per date and event, and a 'timely' row if any delivery was on time."""
        is_timely = (
            to_epoch_micros("received_at") - to_epoch_micros("dt")
            <= RELOAD_DAYS * DAY_US
        )
        kinds = when(is_timely, lit(["seen", "timely"])).otherwise(lit(["seen"]))
        daily_events_df = filter_valid_deliveries(stream_df).select(
            to_date("dt").alias("event_date"),
            "event_id",
            when(is_timely, col("magnitude")).alias("magnitude"),
            explode(kinds).alias("kind"),
        )
        max_magnitude = F.max("magnitude").alias("max_magnitude")
        return aggregate_by_key(
            daily_events_df, ["event_date", "event_id", "kind"], max_magnitude
        )

    def increments(self, updates_df: DataFrame) -> DataFrame:
        events = _new_key_indicator("timely")
        late_events = _new_key_indicator("seen") - _new_key_indicator("timely")
        return updates_df.withColumns({"events": events, "late_events": late_events})

    def totals(self) -> dict[str, Column]:
        return _count_and_max_magnitude_aggregates("events", "late_events")


class SlidingActivity(DistinctCountJob):
    """Tracks activity per reporting network in 24-hour event-time windows sliding every 6 hours."""

    source = "feed_features"
    schema = make_schema(
        net=TEXT,
        window_start=TIMESTAMP,
        deliveries=LONG,
        events=LONG,
        max_magnitude=DOUBLE,
    )
    key = ("net", "window_start")
    buckets = Partitioning("month", lambda: trunc(to_date("window_start"), "month"))

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        """Track each event in all its windows, since its versions may have different event times.

        A delivery has a single event time, so it is kept in state only for its last window.
        """
        window = F.window("dt", f"{WINDOW_HOURS} hours", f"{SLIDE_HOURS} hours")
        is_last_window = col("dt") < col("window_start") + timedelta(hours=SLIDE_HOURS)
        delivery_id = when(is_last_window, col("delivery_id").cast("string"))
        ids_by_kind = create_map(lit("event"), "event_id", lit("delivery"), delivery_id)
        windowed_df = (
            filter_valid_deliveries(stream_df)
            .withColumn("net", network(col("properties")))
            .withColumn("window_start", window["start"])
            .select(*self.key, "magnitude", explode(ids_by_kind).alias("kind", "name"))
            .filter(col("name").isNotNull())
        )
        max_magnitude = F.max("magnitude").alias("max_magnitude")
        return aggregate_by_key(windowed_df, [*self.key, "kind", "name"], max_magnitude)

    def increments(self, updates_df: DataFrame) -> DataFrame:
        start = col("window_start")
        starts = [
            start - timedelta(hours=offset)
            for offset in range(0, WINDOW_HOURS, SLIDE_HOURS)
        ]
        windows = when(col("kind") == "delivery", array(*starts)).otherwise(
            array(start)
        )
        counts = {
            "deliveries": _new_key_indicator("delivery"),
            "events": _new_key_indicator("event"),
        }
        return updates_df.withColumns(counts).withColumn(
            "window_start", explode(windows)
        )

    def totals(self) -> dict[str, Column]:
        return _count_and_max_magnitude_aggregates("deliveries", "events")


def _new_key_indicator(kind: str) -> Column:
    return (col("is_new") & (col("kind") == kind)).cast("long")


def _count_and_max_magnitude_aggregates(*count_cols: str) -> dict[str, Column]:
    return {
        **{name: F.sum(name) for name in count_cols},
        "max_magnitude": F.max("max_magnitude"),
    }


class StrongEventAlerts(AggregateJob):
    """Raises one alert per event, on its first non-deleted delivery of at least `ALERT_MAGNITUDE`.
    The alert is marked retracted if the latest version no longer qualifies."""

    source = "feed_features"
    schema = make_schema(
        event_id=TEXT,
        delivery_id=LONG,
        alerted_at=TIMESTAMP,
        magnitude=DOUBLE,
        place=TEXT,
        delay_ms=LONG,
        retracted=BOOLEAN,
    )
    key = ("event_id",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        meets_threshold = coalesce(
            finite_or_null("properties.mag") >= ALERT_MAGNITUDE, lit(False)
        )
        should_alert = meets_threshold & ~is_deleted(col("properties.status"))
        # Structs compare field by field, so the minimum is the earliest qualifying delivery.
        alert = struct(
            col("received_at").alias("alerted_at"),
            "delivery_id",
            col("properties.mag").alias("magnitude"),
            col("properties.place").alias("place"),
            try_subtract(to_epoch_millis("received_at"), "properties.time").alias(
                "delay_ms"
            ),
        )
        events_df = stream_df.groupBy(*self.key).agg(
            F.min(when(should_alert, alert)).alias("alert"),
            max_by(~should_alert, struct("properties.updated", "delivery_id")).alias(
                "retracted"
            ),
        )
        return events_df.filter(col("alert").isNotNull()).select(
            *self.key, "alert.*", "retracted"
        )


class RegionStatistics(AggregateJob):
    """Maintains per-region statistics for the stage table."""

    source = "stage_quakes"
    schema = make_schema(
        region=TEXT,
        row_count=LONG,
        avg_magnitude=DOUBLE,
        max_magnitude=DOUBLE,
        earliest=TIMESTAMP,
        latest=TIMESTAMP,
    )
    key = ("region",)

    def aggregate(self, stream_df: DataFrame) -> DataFrame:
        by_region = stream_df.filter(col("region").isNotNull()).groupBy(*self.key)
        return by_region.agg(
            count("*").alias("row_count"), *magnitude_and_time_range_aggs()
        )


class LiveMap(StreamJob):
    """Maintains the latest map markers. The output table is the only state needed, since a row
    evicted from the top N can never re-enter it."""

    source = "stage_quakes"

    @property
    def table(self) -> Table:
        marker_schema = make_schema(
            id=LONG,
            dt=TIMESTAMP,
            latitude=DOUBLE,
            longitude=DOUBLE,
            magnitude=DOUBLE,
            color=TEXT,
        )
        return Table(self.folder / "table", marker_schema)

    def store(self, markers_df: DataFrame, batch_id: int) -> None:
        def select_latest(df: DataFrame) -> DataFrame:
            return df.orderBy(*newest_first()).limit(DASHBOARD_ROWS)

        self.table.revise(
            lambda existing_df: select_latest(
                existing_df.unionByName(select_latest(markers_df)).distinct()
            )
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        self.table.prepare()
        markers_df = (
            stream_df.filter(col("dt").isNotNull() & has_valid_coordinates())
            .withColumns(
                {
                    "magnitude": finite_or_null("magnitude"),
                    "color": marker_color("magnitude"),
                }
            )
            .select(*self.table.schema.names)
        )
        return {"table": markers_df.writeStream.foreachBatch(self.store)}

    def result(self) -> DataFrame:
        return self.table.read()


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count on-time and late events per day from the delivery stream."""
    return DailyCounts.from_start(spark, data_dir)


def stream_sliding_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries and events per network and sliding window from the delivery stream."""
    return SlidingActivity.from_start(spark, data_dir)


def stream_strong_event_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for events of magnitude 4 or more in the delivery stream."""
    return StrongEventAlerts.from_start(spark, data_dir)


def stream_region_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute row count, magnitude statistics and time range per region from the stage stream."""
    return RegionStatistics.from_start(spark, data_dir)


def stream_live_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 500 latest map markers after processing the stage stream."""
    return LiveMap.from_start(spark, data_dir)
