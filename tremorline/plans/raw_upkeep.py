"""Raw table maintenance: migrate legacy tables, archive withdrawn events and repair reports.

Each job atomically rewrites only the affected snapshots. Rows are copied to an archive table
before being deleted or updated. The copy is idempotent, so reruns add no duplicates.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    substring_index,
    try_multiply,
    unix_date,
    when,
)

from tremorline.analytics.revisions import get_dated_reports
from tremorline.functions.numbers import floor_divide
from tremorline.functions.snapshot_names import snapshot_date
from tremorline.functions.times import DAY_MS, RELOAD_DAYS, epoch_day
from tremorline.plans.load import listed_snapshots, load_lines
from tremorline.schemas import RAW_EVENT_KEY
from tremorline.session import materialize, materialize_with_count, release
from tremorline.sources.table import Table
from tremorline.sources.warehouse import (
    Warehouse,
    assign_unused_ids,
    create_working_copy,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class MigrationReport:
    imported: int
    deleted: int
    inserted: int


def import_by_base_name(warehouse: Warehouse, legacy_table: DataFrame) -> int:
    """Import legacy raw rows, normalizing each `file_name` path to its base name.

    The original id and path are kept as `source_id` and `source_path`. Existing partitions
    with the same names are overwritten, so importing again creates no duplicates.
    """
    raw = warehouse.raw
    raw.prepare()
    normalized = legacy_table.withColumns(
        {
            "source_id": F.col("id"),
            "source_path": F.col("file_name"),
            "file_name": substring_index("file_name", "/", -1),
        }
    )
    rows = assign_unused_ids(raw, normalized)
    imported = raw.revise(lambda _: rows, raw.partitions_of(rows))
    log.info("imported %d raw rows", imported)
    return imported


def migrate_legacy_table(
    warehouse: Warehouse, legacy_table: DataFrame, listing: DataFrame, lines: DataFrame
) -> MigrationReport:
    """Import a legacy raw table with paths in `file_name`, then load all listed snapshots."""
    imported = import_by_base_name(warehouse, legacy_table)
    loads = load_lines(warehouse, lines, listed_snapshots(listing))
    report = MigrationReport(
        imported,
        sum(load.deleted for load in loads),
        sum(load.inserted for load in loads),
    )
    log.info("%s", report)
    return report


def find_withdrawn_reports(raw: DataFrame, days: int = RELOAD_DAYS) -> DataFrame:
    """Return the report ids of events missing from a later snapshot whose window covers them.

    `withdrawn_on` is the date of the first such snapshot.
    """
    # Adding zero normalizes -0.0 to 0.0, and the struct makes the join key null-safe.
    event_key = struct(
        "time", *((F.col(name) + 0.0).alias(name) for name in RAW_EVENT_KEY[1:])
    )
    reports = get_dated_reports(raw).withColumn(
        "day", unix_date("snapshot_date").cast("long")
    )
    snapshot_days = sorted(day for (day,) in reports.select("day").distinct().collect())
    first_covering_day = epoch_day("time") + (pmod("time", DAY_MS) > 0).cast("long")
    start = greatest(F.col("last_seen") + 1, first_covering_day)
    end = epoch_day("time") + days
    expected_days = when(start <= end, sequence(start, end))
    missed_days = F.filter(expected_days, lambda day: day.isin(snapshot_days))
    withdrawn = materialize(
        reports.groupBy(*RAW_EVENT_KEY)
        .agg(F.max("day").alias("last_seen"))
        .select(
            event_key.alias("event"),
            get(missed_days, 0).cast("int").alias("missed_day"),
        )
        .filter(F.col("missed_day").isNotNull())
    )
    matched = reports.select("id", event_key.alias("event")).join(withdrawn, "event")
    return matched.select("id", date_from_unix_date("missed_day").alias("withdrawn_on"))


def archive_withdrawn_reports(warehouse: Warehouse, days: int = RELOAD_DAYS) -> int:
    """Move the reports of withdrawn events to the archive and return the row count."""
    raw = warehouse.raw
    raw.prepare()
    withdrawn = raw.read().join(find_withdrawn_reports(raw.read(), days), "id")
    withdrawn, snapshots, count = _archive_rows(warehouse.withdrawn, withdrawn)
    raw.revise(lambda existing: existing.join(withdrawn, "id", "anti"), snapshots)
    release(withdrawn)
    log.info("retired %d raw rows of %d snapshots", count, len(snapshots))
    return count


def apply_repairs(raw: DataFrame, days: int = RELOAD_DAYS) -> DataFrame:
    """Fix known data quality issues and list the applied rules, comma-separated, in `repairs`."""
    time = F.col("time")
    latitude = F.col("latitude")
    longitude = F.col("longitude")
    window_end_millis = unix_date(snapshot_date("file_name")).cast("long") * DAY_MS

    def in_window_or_null(millis: Column) -> Column:
        return when(
            millis.between(F.col("_end") - days * DAY_MS, F.col("_end")), millis
        )

    from_seconds = try_multiply(time, lit(1000))
    from_micros = floor_divide(time, 1000)
    rescaled = coalesce(in_window_or_null(from_seconds), in_window_or_null(from_micros))
    # Repair rules, applied in order: name -> (condition, replacement values by column).
    rules = {
        "time_unit": (
            in_window_or_null(time).isNull() & rescaled.isNotNull(),
            {"time": rescaled},
        ),
        "default_position": (
            (longitude == 0) & (latitude == 0) & (F.col("depth") == 0),
            dict.fromkeys(["longitude", "latitude", "depth"], lit(None)),
        ),
        "swapped_axes": (
            (F.abs(latitude) > 90)
            & (F.abs(latitude) <= 180)
            & (F.abs(longitude) <= 90),
            {"longitude": latitude, "latitude": longitude},
        ),
        "longitude_range": (
            (longitude > 180) & (longitude < 360),
            {"longitude": longitude - 360},
        ),
    }
    rows = raw.withColumn("_end", window_end_millis)
    for name, (condition, fixes) in rules.items():
        updates = {
            col: when(F.col(name), fix).otherwise(F.col(col))
            for col, fix in fixes.items()
        }
        rows = rows.withColumn(name, condition).withColumns(updates)
    applied_rules = concat_ws(",", *(when(F.col(name), name) for name in rules))
    return rows.select(*raw.columns, applied_rules.alias("repairs"))


def repair_reports(warehouse: Warehouse, days: int = RELOAD_DAYS) -> int:
    """Repair the stored raw rows, archiving the originals, and return the updated row count."""
    raw = warehouse.raw
    raw.prepare()
    repaired = apply_repairs(
        raw.read().withColumn("original", struct("*")), days
    ).filter("repairs <> ''")
    archived, snapshots, count = _archive_rows(
        warehouse.originals, repaired.select("original.*", "repairs")
    )
    raw.revise(lambda existing: apply_repairs(existing, days), snapshots)
    release(archived)
    log.info("repaired %d raw rows of %d snapshots", count, len(snapshots))
    return count


def _archive_rows(archive: Table, rows: DataFrame) -> tuple[DataFrame, list[str], int]:
    """Append the raw rows whose ids are not yet in `archive`.

    Returns all input rows (materialized), their snapshot names and their count.
    """
    archive.prepare()
    materialized, count = materialize_with_count(rows)
    snapshots = archive.partitions_of(materialized)
    if snapshots:
        archive.append(materialized.join(archive.read(snapshots), "id", "anti"))
    return materialized, snapshots, count


def retire_withdrawn_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the reports of withdrawn events and return all rows, tagged 'raw' or 'archive'.

    Deleted or relocated events disappear from the feed but remain in older snapshots, so every
    transform would stage them again. Events that only age out of the window are kept.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes")
    archive_withdrawn_reports(warehouse)
    retained = warehouse.raw.read().withColumn("stored_in", lit("raw"))
    archived = warehouse.withdrawn.read().withColumn("stored_in", lit("archive"))
    combined = retained.unionByName(archived, allowMissingColumns=True)
    return combined.select("id", "time", "file_name", "stored_in", "withdrawn_on")


def raw_report_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fix known data quality issues in the raw table and return it with the applied repairs.

    Times in seconds or microseconds are converted to milliseconds if the result falls in the
    snapshot's window. Extraction's default position (0, 0, 0) becomes null. Latitude and longitude
    are swapped if they are only valid when swapped, and longitudes above 180 are wrapped.
    """
    warehouse = create_working_copy(spark, data_dir, "raw_quakes")
    repair_reports(warehouse)
    raw = warehouse.raw.read().drop("source_id", "source_path")
    return raw.join(
        warehouse.originals.read().select("id", "repairs"), "id", "left"
    ).fillna("", ["repairs"])
