"""Link reports of the same event whose time or location changed slightly between snapshots.

Linking nearby origins pairwise would be quadratic in an earthquake swarm. Instead, origins are
binned into cells small enough that all origins in a cell are linked, so a single link is enough
to connect two cells. This is the grid method of Gan and Tao (2015) for DBSCAN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    create_map,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
)

from tremorline.functions.geo import (
    AXES,
    chord_km,
    has_valid_coordinates,
    cartesian_position,
)
from tremorline.functions.numbers import floor_divide
from tremorline.operators.graphs import connected_components
from tremorline.operators.neighbours import (
    BUCKET_KEY,
    Grid,
    bounding_box_aggregates,
    squared_chord_to_source,
    squared_length,
)
from tremorline.operators.reach import RangeSearch
from tremorline.operators.totals import with_group_totals
from tremorline.session import materialize, materialize_with_count
from tremorline.sources.inputs import read_table

# Origins within both thresholds (inclusive) are treated as the same event.
MAX_LINK_MS = 2500
MAX_LINK_KM = 15.0

# A cell spans one tick (a MAX_LINK_MS time bin) and a cube with a diagonal just under MAX_LINK_KM.
_CELL_KM = 0.999 * MAX_LINK_KM / math.sqrt(3)
_CELL_KEY_COLUMNS = ["tick", *(f"cell_{axis}" for axis in AXES)]

# Each bucket is bounded at about a thousand cells, regardless of how many origins they hold.
_CELL_GRID = Grid(cube_km=100.0, slot_length=4)

_ORIGIN_SEARCH = RangeSearch(
    Grid(cube_km=1000.0, slot_length=100 * MAX_LINK_MS), on=("a", "b")
)


def link_relocated_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each distinct origin in the raw table to a group of transitively linked origins.

    The raw table has no event id, so a relocated event looks like a new one. Origins at most
    2.5 seconds and 15 km apart are linked, and each connected component forms a group,
    identified by its lowest `origin_id`.
    """
    origins_df = materialize(
        _get_distinct_origins(read_table(spark, data_dir, "raw_quakes"))
    )
    cells_df = materialize(_aggregate_cells(origins_df))
    components_df = connected_components(_find_cell_links(cells_df, origins_df))
    grouped_cells_df = materialize(
        cells_df.join(components_df, col("id") == col("node"), "left")
        .filter(col("component").isNotNull() | (col("origins") > 1))
        .select(
            *_CELL_KEY_COLUMNS, "origins", coalesce("component", "id").alias("group_id")
        )
    )
    group_sizes_df = with_group_totals(
        grouped_cells_df, ["group_id"], _CELL_KEY_COLUMNS, group_size=col("origins")
    )
    return origins_df.join(
        materialize(group_sizes_df), _CELL_KEY_COLUMNS, "left"
    ).select(
        col("id").alias("origin_id"),
        "time",
        "latitude",
        "longitude",
        coalesce("group_id", "id").alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def _get_distinct_origins(raw_df: DataFrame) -> DataFrame:
    """Deduplicate by time and coordinates, keeping the lowest `id` and adding the cell key."""
    cell_indices = {
        f"cell_{axis}": floor(km / _CELL_KM)
        for axis, km in cartesian_position().items()
    }
    return (
        raw_df.filter(col("time").isNotNull() & has_valid_coordinates())
        .groupBy("time", "latitude", "longitude")
        .agg(F.min("id").alias("id"))
        .withColumns({"tick": floor_divide("time", MAX_LINK_MS), **cell_indices})
    )


def _aggregate_cells(origins_df: DataFrame) -> DataFrame:
    """Compute each cell's lowest `id`, origin count, bounding box and first and last positions.

    Times are relative to the cell's tick, since raw times can be any 64-bit value.
    """
    # Latitude and longitude are selected by the same comparisons, so both come from one origin.
    endpoint_aggs = [
        agg_func(name, "millis").alias(f"{endpoint}_{name}")
        for endpoint, agg_func in (("first", min_by), ("last", max_by))
        for name in ("latitude", "longitude")
    ]
    return (
        origins_df.withColumns(
            {**cartesian_position(), "millis": pmod("time", MAX_LINK_MS)}
        )
        .groupBy(*_CELL_KEY_COLUMNS)
        .agg(
            F.min("id").alias("id"),
            count("*").alias("origins"),
            *bounding_box_aggregates(["millis", *AXES]),
            *endpoint_aggs,
        )
    )


def _find_cell_links(cells_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return edges (`a`, `b`) between the ids of cells that contain linked origins.

    A pair is pruned if its bounding boxes are too far apart, and linked if the earlier cell's
    last origin links to the later cell's first. This resolves nearly all pairs. The rest need
    a search over all their origins, unless they are already in the same connected component.
    """
    candidates_df, unresolved_count = materialize_with_count(
        _find_candidate_cell_pairs(cells_df), ~col("settled")
    )
    links_df = candidates_df.filter("settled").select("a", "b")
    if not unresolved_count:
        return links_df
    components_df = materialize(connected_components(links_df))
    unconnected_df = _filter_unconnected_pairs(
        candidates_df.filter(~col("settled")), components_df
    )
    return links_df.union(
        _verify_cell_pairs(materialize(_get_pair_origins(unconnected_df, origins_df)))
    )


def _filter_unconnected_pairs(
    cell_pairs_df: DataFrame, components_df: DataFrame
) -> DataFrame:
    for side in "ab":
        cell_pairs_df = cell_pairs_df.join(
            components_df.toDF(side, f"{side}_component"), side, "left"
        )
    return cell_pairs_df.filter(
        coalesce("a_component", "a") != coalesce("b_component", "b")
    )


def _verify_cell_pairs(pair_origins_df: DataFrame) -> DataFrame:
    """Return the cell pairs with at least one link, given the output of `_get_pair_origins`."""
    # The search only matches sources to lower-magnitude points, so give side b the higher value.
    points_df, sources_df = (
        pair_origins_df.filter(col("side") == side).withColumn(
            "magnitude", lit(magnitude)
        )
        for side, magnitude in (("a", 0.0), ("b", 1.0))
    )
    sources_df = _to_range_join_sources(
        sources_df, lit(MAX_LINK_KM), -MAX_LINK_MS, MAX_LINK_MS
    )
    return (
        _ORIGIN_SEARCH.latest_sources(points_df, sources_df).select("a", "b").distinct()
    )


def _get_pair_origins(cell_pairs_df: DataFrame, origins_df: DataFrame) -> DataFrame:
    """Return the origins on each `side` of each cell pair, with times relative to its first tick."""
    sides = explode(create_map(lit("a"), "a_cell", lit("b"), "b_cell"))
    cells_df = cell_pairs_df.select("*", sides.alias("side", "cell")).select(
        "a", "b", "side", col("b_cell.tick").alias("first_tick"), "cell.*"
    )
    relative_time = (col("tick") - col("first_tick")) * MAX_LINK_MS + pmod(
        "time", MAX_LINK_MS
    )
    return origins_df.join(materialize(cells_df), _CELL_KEY_COLUMNS).select(
        "a", "b", "side", "id", relative_time.alias("time"), "latitude", "longitude"
    )


def _find_candidate_cell_pairs(cells_df: DataFrame) -> DataFrame:
    """Pair each cell `a` with cells `b` in the same or previous tick, by bounding box distance."""

    def position_cells_at(endpoint: str) -> DataFrame:
        position = {
            name: col(f"{endpoint}_{name}") for name in ("latitude", "longitude")
        }
        return cells_df.withColumns({**position, "time": col("tick")})

    def bounding_box_gap(axis: str) -> Column:
        return greatest(
            col(f"least_{axis}") - col(f"source_greatest_{axis}"),
            col(f"source_least_{axis}") - col(f"greatest_{axis}"),
            lit(0.0),
        )

    # The distance from one cell's last origin to the other's first can span both cells plus a link.
    radius_km = when(col("origins") > 1, 3 * MAX_LINK_KM).otherwise(2 * MAX_LINK_KM)
    earlier_df = _CELL_GRID.place_sources(
        _to_range_join_sources(position_cells_at("last"), radius_km, 0, 1)
    )
    later_df = _CELL_GRID.place_points(position_cells_at("first"))
    tick_diff = col("tick") - col("source_tick")
    is_same_tick_pair = (tick_diff == 0) & (col("id") > col("source_id"))
    is_next_tick_in_range = (tick_diff == 1) & (
        col("least_millis") <= col("source_greatest_millis")
    )
    return (
        later_df.join(earlier_df.hint("shuffle_hash"), list(BUCKET_KEY))
        .filter(
            (is_same_tick_pair | is_next_tick_in_range)
            & _is_within_link_distance(squared_length(map(bounding_box_gap, AXES)))
        )
        .select(
            col("id").alias("a"),
            col("source_id").alias("b"),
            struct(*_CELL_KEY_COLUMNS).alias("a_cell"),
            struct(
                *(col(f"source_{name}").alias(name) for name in _CELL_KEY_COLUMNS)
            ).alias("b_cell"),
            _is_within_link_distance(squared_chord_to_source()).alias("settled"),
        )
    )


def _is_within_link_distance(squared_chord: Column) -> Column:
    return squared_chord <= chord_km(lit(MAX_LINK_KM)) ** 2


def _to_range_join_sources(
    df: DataFrame, radius_km: Column, start_offset: int, end_offset: int
) -> DataFrame:
    """Add the range join's radius and time bounds. Offsets are inclusive and relative to `time`."""
    time = col("time")
    return df.withColumns(
        {
            "reach_km": radius_km,
            "time_from": time + start_offset,
            "time_to": time + end_offset + 1,
        }
    )
