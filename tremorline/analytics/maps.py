"""Map layers: heatmaps, markers, clusters, events near monitored sites and seismic zones."""

from __future__ import annotations

import math
import operator
from collections.abc import Mapping
from functools import reduce
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    create_map,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tremorline.analytics.events import distinct_events, read_events
from tremorline.functions.cells import CellGrid
from tremorline.functions.geo import (
    CELLS_PER_DEGREE,
    EARTH_RADIUS_KM,
    distance_km_to,
    map_cell,
    map_tile,
    has_valid_coordinates,
)
from tremorline.functions.magnitudes import marker_color
from tremorline.functions.numbers import finite_or_null, is_finite, format_plain_decimal
from tremorline.functions.places import escape_html
from tremorline.functions.times import timestamp_text
from tremorline.operators.graphs import connected_components
from tremorline.operators.scalars import with_scalar_columns
from tremorline.session import materialize
from tremorline.sources.inputs import read_table

# The map's initial zoom level, and the highest level at which markers are clustered.
FIRST_ZOOM, LAST_ZOOM = 3, 10

# Sampling weight per marker colour: a weight of N keeps about one marker in N.
MARKER_WEIGHTS = {"green": 100, "orange": 10, "red": 1}

# Default monitored sites, as (latitude, longitude).
MONITORED_SITES = MappingProxyType(
    {"vents": (31.6, -47.4), "dateline": (-19.0, 180.0), "north": (81.0, -92.0)}
)

MIN_ACTIVE_CELL_EVENTS = 3


def heat_points(stage_df: DataFrame) -> DataFrame:
    """Return valid coordinates with their finite magnitude as `weight`."""
    valid_df = stage_df.filter(has_valid_coordinates() & is_finite("magnitude"))
    return valid_df.select("latitude", "longitude", col("magnitude").alias("weight"))


def build_markers(stage_df: DataFrame) -> DataFrame:
    """Build a coloured marker per row with valid coordinates, HTML-escaping the feed text."""
    values = [
        escape_html("place"),
        escape_html("region"),
        timestamp_text("dt"),
        format_plain_decimal("magnitude"),
        format_plain_decimal("depth"),
    ]
    # Popup labels, in display order.
    labels = ["Location: ", "Region: ", "Date: ", "Magnitude: ", "Depth: "]
    lines = [concat_ws("", lit(label), value) for label, value in zip(labels, values)]
    return stage_df.filter(has_valid_coordinates()).select(
        "id",
        "latitude",
        "longitude",
        marker_color("magnitude").alias("color"),
        concat(concat_ws("<br>", *lines), lit(" km")).alias("popup"),
    )


def map_heat_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return magnitude-weighted stage coordinates for renderers that do their own binning."""
    return heat_points(read_table(spark, data_dir, "stage_quakes"))


def map_heat_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate heatmap points into quarter-degree cells, normalised to a peak intensity of 1.

    A cell's `weight` is the sum of its magnitudes. The layer is bounded at about a million
    cells, so it can be rendered regardless of table size.
    """
    cells_df = materialize(
        heat_points(read_table(spark, data_dir, "stage_quakes"))
        .groupBy(*map_cell())
        .agg(
            count("*").alias("points"),
            F.sum("weight").alias("weight"),
            F.max("weight").alias("max_magnitude"),
        )
    )
    max_weight_df = cells_df.filter(col("weight") > 0).agg(
        F.max("weight").alias("hottest")
    )
    intensity = (col("weight") / col("hottest")).alias("intensity")
    return with_scalar_columns(cells_df, max_weight_df).select(
        *cells_df.columns, intensity
    )


def map_markers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a marker with colour and popup text for every stage row with valid coordinates.

    Markers are green below magnitude 2, orange below 4, and red otherwise.
    """
    return build_markers(read_table(spark, data_dir, "stage_quakes"))


def map_marker_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weighted sample of markers, stratified by colour, that keeps every strong event.

    Rows are sampled by a hash of their id, so the result is independent of partitioning.
    """
    weights = create_map(
        *(lit(item) for pair in MARKER_WEIGHTS.items() for item in pair)
    )
    return (
        read_table(spark, data_dir, "stage_quakes")
        .filter(has_valid_coordinates() & is_finite("magnitude"))
        .select("id", "latitude", "longitude", "magnitude")
        .withColumn("color", marker_color("magnitude"))
        .withColumn("weight", weights[col("color")])
        .filter(pmod(xxhash64("id"), col("weight")) == 0)
    )


def map_cluster_pyramid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one marker cluster per map tile and zoom level.

    Rows are aggregated once at the highest zoom level, then rolled up to the lower levels.
    """
    max_zoom_tiles_df = (
        read_table(spark, data_dir, "stage_quakes")
        .filter(has_valid_coordinates())
        .groupBy(*map_tile(LAST_ZOOM))
        .agg(
            count("*").alias("markers"),
            F.sum("latitude").alias("latitudes"),
            F.sum("longitude").alias("longitudes"),
            F.max(finite_or_null("magnitude")).alias("max_magnitude"),
        )
    )
    tile_columns = [
        call_function("shiftright", col(name), LAST_ZOOM - col("zoom")).alias(name)
        for name in ("tile_x", "tile_y")
    ]
    return (
        max_zoom_tiles_df.withColumn(
            "zoom", explode(sequence(lit(FIRST_ZOOM), lit(LAST_ZOOM)))
        )
        .groupBy("zoom", *tile_columns)
        .agg(
            F.sum("markers").alias("markers"),
            (F.sum("latitudes") / F.sum("markers")).alias("center_latitude"),
            (F.sum("longitudes") / F.sum("markers")).alias("center_longitude"),
            F.max("max_magnitude").alias("max_magnitude"),
        )
    )


def events_within_radius(
    spark: SparkSession,
    data_dir: str,
    sites: Mapping[str, tuple[float, float]] = MONITORED_SITES,
    radius_km: float = 300.0,
) -> DataFrame:
    """Return the events within `radius_km` of each of a few named sites, with their distances.

    All reports of an event share its coordinates, so rows can be filtered before deduplication:
    first by a latitude range that is pushed down to Parquet, then by distance.
    """
    radius_degrees = math.degrees(radius_km / EARTH_RADIUS_KM) + 1e-9
    latitude_filters = []
    distance_filters = []
    site_distances = []
    for site, (latitude, longitude) in sites.items():
        distance = distance_km_to(lit(latitude), lit(longitude))
        latitude_filters.append(
            col("latitude").between(
                latitude - radius_degrees, latitude + radius_degrees
            )
        )
        distance_filters.append(distance <= radius_km)
        site_distances.append(
            struct(lit(site).alias("site"), distance.alias("distance_km"))
        )
    stage_df = read_table(spark, data_dir, "stage_quakes").filter(
        reduce(operator.or_, latitude_filters)
    )
    return (
        distinct_events(stage_df.filter(reduce(operator.or_, distance_filters)))
        .select("id", "dt", "magnitude", inline(array(*site_distances)))
        .filter(col("distance_km") <= radius_km)
        .select("site", "id", "dt", "magnitude", "distance_km")
    )


def seismic_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each active map cell to a zone: a connected component of adjacent active cells.

    A zone is identified by its south-westernmost cell. The grid has about a million cells,
    which bounds a zone's size regardless of the number of events.
    """
    grid = CellGrid(CELLS_PER_DEGREE)
    active_cells_df = materialize(
        read_events(spark, data_dir)
        .groupBy(grid.cell().alias("node"))
        .agg(count("*").alias("events"))
        .filter(col("events") >= MIN_ACTIVE_CELL_EVENTS)
    )
    edges_df = (
        active_cells_df.select(
            col("node").alias("a"), explode(grid.around("node")).alias("b")
        )
        .filter(col("a") < col("b"))
        .join(active_cells_df.select(col("node").alias("b")), "b", "left_semi")
    )
    cell_components_df = active_cells_df.join(
        connected_components(edges_df), "node", "left"
    )
    return cell_components_df.withColumn("zone", coalesce("component", "node")).select(
        grid.x("node").alias("cell_x"),
        grid.y("node").alias("cell_y"),
        "events",
        grid.x("zone").alias("zone_x"),
        grid.y("zone").alias("zone_y"),
        count("*").over(Window.partitionBy("zone")).alias("zone_cells"),
        F.sum("events").over(Window.partitionBy("zone")).alias("zone_events"),
    )
