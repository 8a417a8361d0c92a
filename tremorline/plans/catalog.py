"""The catalog of current events, upserted from deliveries that may be duplicated or out of order."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, struct, when

from tremorline.functions.times import midnight
from tremorline.operators.latest import latest_per_key
from tremorline.schemas import DOUBLE, LONG, TEXT, make_schema
from tremorline.session import materialize, create_scratch_folder
from tremorline.sources.files import Location
from tremorline.sources.geojson import is_deleted, report_columns
from tremorline.sources.inputs import read_table
from tremorline.sources.keyed import KeyedTable

CATALOG_SCHEMA = make_schema(
    event_id=TEXT,
    updated=LONG,
    delivery_id=LONG,
    time=LONG,
    place=TEXT,
    magnitude=DOUBLE,
    status=TEXT,
    longitude=DOUBLE,
    latitude=DOUBLE,
    depth=DOUBLE,
)

# An event's latest delivery is the one that sorts highest by these columns.
VERSION_COLUMNS = ["updated", "delivery_id"]


def catalog_table(folder: Location) -> KeyedTable:
    """Return the catalog table.

    Deleted events are kept as tombstones so that an older version cannot restore them.
    """
    return KeyedTable(folder, CATALOG_SCHEMA, ["event_id"], VERSION_COLUMNS)


def read_current_events(catalog: KeyedTable) -> DataFrame:
    return catalog.read().filter(~is_deleted(col("status"))).drop("updated")


def to_event_versions(deliveries: DataFrame) -> DataFrame:
    """Flatten deliveries into the catalog's columns."""
    report_cols = report_columns(col("properties"), col("geometry"))
    return deliveries.select(
        "event_id",
        "delivery_id",
        "properties.updated",
        "properties.status",
        *report_cols,
    )


def get_latest_versions(deliveries: DataFrame) -> DataFrame:
    return latest_per_key(to_event_versions(deliveries), ["event_id"], VERSION_COLUMNS)


def merge_deliveries(catalog: KeyedTable, deliveries: DataFrame) -> DataFrame:
    """Upsert `deliveries` into the catalog and return the merge action for each event.

    The `action` is 'insert', 'update', 'delete' or 'keep'. Only changed events are written.
    """
    catalog.prepare()
    # Structs compare field by field, and the version columns come first.
    record = struct(*CATALOG_SCHEMA.names[1:])
    existing = catalog.read().select("event_id", record.alias("stored"))
    incoming = get_latest_versions(deliveries).select(
        "event_id", record.alias("offered")
    )
    was_active = col("stored").isNotNull() & ~is_deleted(col("stored.status"))
    is_changed = ~col("newest.delivery_id").eqNullSafe(col("stored.delivery_id"))
    merged = materialize(
        existing.join(incoming, "event_id", "full")
        .withColumn("newest", greatest("stored", "offered"))
        .select(
            "event_id",
            "newest.*",
            was_active.alias("was_listed"),
            is_changed.alias("changed"),
        )
    )
    catalog.upsert(merged.filter("changed"))

    is_active = ~is_deleted(col("status"))
    action = (
        when(~col("was_listed"), "insert")
        .when(~is_active, "delete")
        .when(col("changed"), "update")
        .otherwise("keep")
    )
    return merged.filter(is_active | col("was_listed")).select(
        "event_id", action.alias("action"), "delivery_id", "time", "place", "magnitude"
    )


def catalog_upsert(
    spark: SparkSession, data_dir: str, merged_from: date = date(2024, 3, 1)
) -> DataFrame:
    """Build the catalog as of `merged_from`, upsert later deliveries, and return the actions.

    The catalog lists each event's latest version unless its status is 'deleted'. Versions are
    ordered by feed update time rather than arrival time, so late-arriving stale versions are
    ignored.
    """
    deliveries = read_table(spark, data_dir, "feed_features")
    before_cutoff = col("received_at") < midnight(merged_from)
    catalog = catalog_table(create_scratch_folder(spark, "catalog"))
    catalog.prepare()
    catalog.upsert(get_latest_versions(deliveries.filter(before_cutoff)))
    return merge_deliveries(catalog, deliveries.filter(~before_cutoff))
