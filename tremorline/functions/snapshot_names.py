"""File names and partition keys for the daily CSV snapshots."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, concat, lit, replace, sha2, substring, when

from tremorline.functions.numbers import to_column

# Snapshot files are named earthquake_data_YYYY_MM_DD.csv.
PREFIX = "earthquake_data_"
SUFFIX = ".csv"

_DIGEST_MARKER = "~"


def snapshot_name_for(day: date) -> str:
    return f"{PREFIX}{day.isoformat().replace('-', '_')}{SUFFIX}"


def snapshot_name(day: Column | str) -> Column:
    """Build the snapshot file name from a date or timestamp column."""
    date_str = replace(to_column(day).cast("date").cast("string"), lit("-"), lit("_"))
    return concat(lit(PREFIX), date_str, lit(SUFFIX))


def is_snapshot_name(name: Column | str) -> Column:
    """Check whether the loader accepts the file name. The date part is not validated."""
    return to_column(name).startswith(PREFIX) & to_column(name).endswith(SUFFIX)


def snapshot_date(name: Column | str) -> Column:
    """Parse the date from a snapshot file name; null for nonstandard names or invalid dates."""
    matches_pattern = to_column(name).rlike(
        rf"\A{PREFIX}[0-9]{{4}}_[0-9]{{2}}_[0-9]{{2}}\{SUFFIX}\z"
    )
    date_str = substring(name, len(PREFIX) + 1, len("YYYY_MM_DD"))
    return when(matches_pattern, replace(date_str, lit("_"), lit("-")).try_cast("date"))


def snapshot_partition_key(name: Column | str) -> Column:
    """Return the partition key for a file name: the name itself if path-safe, else a digest.

    As raw partition values, an empty name would be read back as null and a long one would fail.
    """
    is_path_safe = to_column(name).rlike(r"\A[A-Za-z0-9][A-Za-z0-9_.-]{0,127}\z")
    digest = concat(lit(_DIGEST_MARKER), coalesce(sha2(name, 256), lit("unnamed")))
    return when(is_path_safe, to_column(name)).otherwise(digest)


def may_have_key(name: Column | str, keys: Collection[str]) -> Column:
    """Match names whose `snapshot_partition_key` is in `keys`, or all names if any key is a digest."""
    if any(key.startswith(_DIGEST_MARKER) for key in keys):
        return lit(True)
    return to_column(name).isin(list(keys))
