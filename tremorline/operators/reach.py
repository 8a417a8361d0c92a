"""Exact spatiotemporal range search without enumerating source-point pairs.

Spark partitions the points into compact tiles of bounded size and replicates each source to the
tiles that its range intersects. A source that covers an entire subtile is resolved directly from
the subtile's aggregates; only sources that partially overlap it descend to the next level. Each
leaf tile is searched in its own task by `boxes`, which returns one row per source or per point.

Both sides have the columns described in `neighbours`, plus a `magnitude`: a source only matches
points of lower magnitude.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    ln,
    max_by,
    pmod,
    sequence,
    struct,
    try_divide,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tremorline.functions.geo import AXES
from tremorline.functions.numbers import clamp
from tremorline.operators import boxes
from tremorline.operators.neighbours import (
    BUCKET_KEY,
    Grid,
    bounding_box_aggregates,
    squared_length,
)
from tremorline.schemas import DOUBLE, LONG, make_schema
from tremorline.session import materialize, materialize_with_count

# Pickle `boxes` by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(boxes)

_MEASURES = (*AXES, "time", "magnitude")

# Approximate maximum number of subtiles per split, which bounds each source's join fan-out.
_MOST_PIECES = 64


@dataclass(frozen=True)
class CandidateLevel:
    """One subdivision level: candidate source-subtile pairs (`rows`) and the subtiles' `points`."""

    rows: DataFrame
    points: DataFrame
    piece: Sequence[str]


@dataclass(frozen=True)
class RangeSearch:
    """A range search whose initial tiles are the buckets of `grid`, with equi-join keys `on`.

    A task processes at most `tile_rows` points, and not many more sources than that, at a time.
    """

    grid: Grid
    on: Sequence[str] = ()
    tile_rows: int = 2**18

    def totals(
        self,
        points: DataFrame,
        sources: DataFrame,
        by: Sequence[str],
        delay_offset: float | None = None,
    ) -> DataFrame:
        """Return the `count` and maximum magnitude (`strongest`) of the matched points.

        Results are grouped by the source columns `by`. If `delay_offset` is given, `log_delays`
        is the sum of ln(delay + offset) over those points. Sources with no matches are omitted.
        """
        stats_schema = make_schema(count=LONG, strongest=DOUBLE, log_delays=DOUBLE)
        schema = StructType([*sources.select(*by).schema, *stats_schema])
        tile_fn = partial(boxes.totals_per_source, offset=delay_offset)
        covered_totals = []

        def aggregate_and_prune(meetings: CandidateLevel) -> DataFrame:
            covered_totals.append(_piece_totals(meetings, by, self.on, delay_offset))
            return meetings.rows.where(~_covers_box(delay_offset))

        leaf_totals = self._per_tile(
            *self.cut(points, sources, aggregate_and_prune), tile_fn, schema
        )
        return (
            reduce(DataFrame.union, covered_totals, leaf_totals)
            .groupBy(*by)
            .agg(
                F.sum("count").alias("count"),
                F.max("strongest").alias("strongest"),
                F.sum("log_delays").alias("log_delays"),
            )
        )

    def latest_sources(self, points: DataFrame, sources: DataFrame) -> DataFrame:
        """Return each matched point's `id` and latest `source_id`, breaking ties by highest ID."""
        key_cols = [*self.on, "id"]
        source_schema = make_schema(source_time=LONG, source_id=LONG)
        schema = StructType([*points.select(*key_cols).schema, *source_schema])
        latest = max_by("source_id", struct(*source_schema.names)).alias("source_id")
        tiles = self.cut(points, sources, _filter_latest_candidates)
        matches = self._per_tile(*tiles, boxes.latest_source_per_point, schema)
        return matches.groupBy(*key_cols).agg(latest)

    @property
    def _tile(self) -> list[str]:
        """The columns that identify a tile: join keys, bucket key and subdivision `_path`."""
        return [*self.on, *BUCKET_KEY, "_path"]

    def _per_tile(
        self,
        points: DataFrame,
        sources: DataFrame,
        tile_fn: Callable,
        schema: StructType,
    ) -> DataFrame:
        arrow_schema = to_arrow_schema(schema)

        def to_numpy_columns(table: pa.Table) -> boxes.Columns:
            names = [name for name in table.column_names if not name.startswith("_")]
            return {
                name.removeprefix("source_"): table[name].to_numpy() for name in names
            }

        def search_tile(tile_points: pa.Table, tile_sources: pa.Table) -> pa.Table:
            if not len(tile_points) or not len(tile_sources):
                return arrow_schema.empty_table()
            return pa.table(
                tile_fn(to_numpy_columns(tile_points), to_numpy_columns(tile_sources)),
                arrow_schema,
            )

        def group_by_tile(df: DataFrame) -> GroupedData:
            # Re-alias the columns to avoid ambiguous references when both sides share lineage.
            columns = [
                name
                for name in df.columns
                if not name.endswith(("latitude", "longitude"))
            ]
            return df.select(*columns).toDF(*columns).groupBy(*self._tile, "_part")

        return (
            group_by_tile(points)
            .cogroup(group_by_tile(sources))
            .applyInArrow(search_tile, schema)
        )

    def cut(
        self,
        points: DataFrame,
        sources: DataFrame,
        prune: Callable[[CandidateLevel], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Partition points and sources by tile and salt (`_part`).

        Both inputs are read several times, so they should be materialized.

        A tile with too many points is split recursively, and only its points are rewritten.
        `prune` returns the sources that descend into the subtiles. A tile with too many sources
        is salted: its sources are distributed across salts, and its points replicated to each.
        """
        points = self.grid.place_points(points).withColumn("_path", lit(""))
        sources = self.grid.place_sources(sources, self.on).withColumn("_path", lit(""))
        num_salts = coalesce("_parts", lit(1))
        all_salts = explode(sequence(lit(0), num_salts - 1))
        source_salt = pmod(xxhash64("source_id"), num_salts)
        leaf_points, leaf_sources = [], []
        while True:
            oversized, split_count = materialize_with_count(
                self._crowded(points, sources), col("_cut")
            )
            leaf_points.append(self._uncut(points, oversized, all_salts))
            leaf_sources.append(self._uncut(sources, oversized, source_salt))
            if not split_count:
                return reduce(DataFrame.union, leaf_points), reduce(
                    DataFrame.union, leaf_sources
                )
            points, sources = self._refine(
                points, sources, oversized.where("_cut"), prune
            )

    def _uncut(self, df: DataFrame, oversized: DataFrame, salt: Column) -> DataFrame:
        leaf_rows = df.join(oversized, self._tile, "left").where(
            ~col("_cut").eqNullSafe(True)
        )
        return leaf_rows.select(*df.columns, salt.alias("_part"))

    def _crowded(self, points: DataFrame, sources: DataFrame) -> DataFrame:
        """Return the oversized tiles with their load factors and their points' bounding boxes."""
        combined = points.unionByName(sources, allowMissingColumns=True)
        tile_stats = combined.groupBy(*self._tile).agg(
            (count("id") / self.tile_rows).alias("_load"),
            ceil(count("source_id") / self.tile_rows).alias("_parts"),
            F.min("source_magnitude").alias("_weakest"),
            *bounding_box_aggregates(_MEASURES),
        )
        is_splittable = greatest(*map(_width, [*AXES, "time"])) > 0
        flagged = tile_stats.withColumn("_cut", (col("_load") > 1) & is_splittable)
        return flagged.where(col("_cut") | (col("_parts") > 1))

    def _refine(
        self,
        points: DataFrame,
        sources: DataFrame,
        oversized: DataFrame,
        prune: Callable[[CandidateLevel], DataFrame],
    ) -> tuple[DataFrame, DataFrame]:
        """Split each oversized tile that has sources into about `2 * _load` subtiles.

        Points at or above the minimum source magnitude go into separate subtiles; otherwise few
        subtiles could be fully covered. Lookup tables are materialized first so that Spark knows
        their size and can either broadcast them or split the skewed join keys.
        """
        target_subtiles = least(2 * col("_load"), lit(_MOST_PIECES))
        spatial_bins = [_slice(axis, target_subtiles**0.25) for axis in AXES]
        magnitude_bin = floor(clamp(col("magnitude") - col("_weakest"), -1, 3))
        subtile_id = concat_ws(
            ".", _slice("time", target_subtiles**0.5), *spatial_bins, magnitude_bin
        )
        binned = materialize(
            points.join(oversized.where(col("_parts") > 0), self._tile).select(
                *points.columns, subtile_id.alias("_piece")
            )
        )
        subtile_key = [*self._tile, "_piece"]
        aggregates = count("*").alias("count"), *bounding_box_aggregates(_MEASURES)
        subtiles = materialize(binned.groupBy(*subtile_key).agg(*aggregates))
        candidates = sources.join(subtiles, self._tile).where(_may_intersect_box())
        remaining = prune(
            CandidateLevel(candidates, binned.join(subtiles, subtile_key), subtile_key)
        )
        path = concat_ws("/", "_path", "_piece")
        return (
            binned.withColumn("_path", path).select(*points.columns),
            materialize(remaining.withColumn("_path", path).select(*sources.columns)),
        )


def _piece_totals(
    meetings: CandidateLevel,
    by: Sequence[str],
    join_keys: Sequence[str],
    delay_offset: float | None,
) -> DataFrame:
    """Return partial aggregates for fully covered subtiles, in the `RangeSearch.totals` layout."""
    covered = meetings.rows.where(_covers_box(delay_offset))
    log_delays = lit(0.0)
    if delay_offset is not None:
        half_width = _width("time") / 2
        powers = range(boxes.SERIES_TERMS, 0, -1)
        scaled_time = coalesce(
            1 - try_divide(col("time") - col("least_time"), half_width), lit(0.0)
        )
        terms = array(
            *(F.sum(F.pow(scaled_time, power)) / power for power in powers)
        ).alias("_terms")
        series = materialize(meetings.points.groupBy(*meetings.piece).agg(terms))
        covered = covered.join(series, list(meetings.piece))
        mid_delay = _lead(delay_offset) + half_width
        correction = aggregate(
            "_terms", lit(0.0), lambda acc, term: (acc + term) * half_width / mid_delay
        )
        log_delays = col("count") * ln(mid_delay) - correction
    key_cols = (name if name in join_keys else f"source_{name}" for name in by)
    return covered.select(*key_cols, "count", "greatest_magnitude", log_delays)


def _filter_latest_candidates(meetings: CandidateLevel) -> DataFrame:
    """Drop candidates older than the latest source that fully covers their subtile."""
    recency = struct("source_time", "source_id")
    covering = meetings.rows.where(_covers_box()).groupBy(*meetings.piece)
    latest = materialize(covering.agg(F.max(recency).alias("_latest")))
    candidates = meetings.rows.join(latest, list(meetings.piece), "left")
    return candidates.where(col("_latest").isNull() | (recency >= col("_latest")))


def _lead(delay_offset: float) -> Column:
    return col("least_time") - col("source_time") + delay_offset


def _width(name: str) -> Column:
    return col(f"greatest_{name}") - col(f"least_{name}")


def _slice(name: str, num_bins: Column) -> Column:
    """Return a point's bin index along one dimension of its tile's bounding box.

    Opposite ends of the box never share a bin.
    """
    position = try_divide(col(name) - col(f"least_{name}"), _width(name))
    return least(floor(position * ceil(num_bins)), ceil(num_bins) - 1)


def _may_intersect_box() -> Column:
    """Return whether the source's range may include any point in the bounding box."""
    min_distances = (
        greatest(
            col(f"least_{axis}") - col(f"source_{axis}"),
            col(f"source_{axis}") - col(f"greatest_{axis}"),
            lit(0.0),
        )
        for axis in AXES
    )
    return (
        (col("greatest_time") >= col("source_time_from"))
        & (col("least_time") < col("source_time_to"))
        & (squared_length(min_distances) <= col("source_squared_reach"))
    )


def _covers_box(delay_offset: float | None = None) -> Column:
    """Return whether the source covers the whole bounding box, by the same criteria as `boxes`."""
    max_distances = (
        greatest(
            col(f"greatest_{axis}") - col(f"source_{axis}"),
            col(f"source_{axis}") - col(f"least_{axis}"),
        )
        for axis in AXES
    )
    covers = (
        (col("least_time") >= col("source_time_from"))
        & (col("greatest_time") < col("source_time_to"))
        & (col("greatest_magnitude") < col("source_magnitude"))
        & (squared_length(max_distances) <= col("source_squared_reach"))
    )
    return (
        covers
        if delay_offset is None
        else covers & (_lead(delay_offset) >= _width("time"))
    )
