"""Grid bucketing for spatiotemporal range joins between points and sources.

Both sides have an `id`, a `latitude` and a `longitude`. Points also have an integer `time`.
A point is in range of a source if their surface distance is at most `reach_km` and its time
is in the half-open interval [`time_from`, `time_to`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, sequence

from tremorline.functions.geo import AXES, chord_km, cartesian_position
from tremorline.functions.numbers import floor_divide

BUCKET_KEY = ("_x", "_y", "_z", "_slot")

# Tolerance so that rounding errors cannot exclude a cube at the edge of a source's range.
_MARGIN_KM = 1e-6


@dataclass(frozen=True)
class Grid:
    """A spatiotemporal grid whose buckets are the join key between points and sources.

    Space is divided into cubes, so the poles and antimeridian need no special handling. Bucket
    sizes only affect performance: smaller buckets replicate each source more often, and larger
    ones hold more rows to search.
    """

    cube_km: float
    slot_length: int

    def place_points(self, points: DataFrame) -> DataFrame:
        """Add each point's `x`, `y` and `z` coordinates and its bucket key."""
        cube_indices = {f"_{axis}": floor(col(axis) / self.cube_km) for axis in AXES}
        slot = floor_divide("time", self.slot_length)
        return points.withColumns(cartesian_position()).withColumns(
            {**cube_indices, "_slot": slot}
        )

    def place_sources(
        self, sources: DataFrame, join_keys: Sequence[str] = ()
    ) -> DataFrame:
        """Explode each source into one row per bucket that its range may overlap.

        Source columns other than `join_keys` are prefixed with `source_`.
        """
        chord = chord_km(col("reach_km"))
        bucketed = sources.withColumns(
            {**cartesian_position(), "squared_reach": chord * chord}
        )
        renames = {
            name: f"source_{name}" for name in bucketed.columns if name not in join_keys
        }
        for axis in AXES:
            first = floor((col(axis) - col("reach_km") - _MARGIN_KM) / self.cube_km)
            last = floor((col(axis) + col("reach_km") + _MARGIN_KM) / self.cube_km)
            bucketed = bucketed.withColumn(f"_{axis}", explode(sequence(first, last)))
        first = floor_divide("time_from", self.slot_length)
        last = floor_divide(col("time_to") - 1, self.slot_length)
        bucketed = bucketed.withColumn("_slot", explode(sequence(first, last)))
        return bucketed.withColumnsRenamed(renames)


def bounding_box_aggregates(columns: Iterable[str]) -> list[Column]:
    """Return the bounding box aggregates `least_<name>` and `greatest_<name>` for each column."""
    bounds = {"least": F.min, "greatest": F.max}
    return [
        agg(name).alias(f"{prefix}_{name}")
        for name in columns
        for prefix, agg in bounds.items()
    ]


def squared_length(offsets: Iterable[Column]) -> Column:
    return sum(offset * offset for offset in offsets)


def squared_chord_to_source() -> Column:
    """Return the squared chord distance in km^2, which increases with surface distance."""
    return squared_length(col(axis) - col(f"source_{axis}") for axis in AXES)
