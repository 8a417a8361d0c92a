"""Exact link counts for vectors with more near-duplicates than fit in a neighbour list.

A connected component is saturated if it contains such a vector. Saturated components whose
bounding cones are close enough to allow a link are merged into a region. Vectors within half
the threshold angle of the region's hub form its core. They are all linked to each other, so
their mutual links follow from the core size. The remaining pairs are compared in tiles, which
return link counts and connectivity instead of individual pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import acos, coalesce, col, lit, struct

from tremorline.llm.tiles import (
    TILE_PAIR_KEY,
    link_within_groups,
    assign_tile_pairs,
    merge_components,
)
from tremorline.llm.vectors import VectorSet, units_of, with_cosine
from tremorline.operators.graphs import connected_components
from tremorline.session import materialize, release

# Exceeds the rounding error of an angle computed from a cosine.
_ANGLE_TOLERANCE = 1e-6


def recompute_saturated_components(
    linked_nodes: DataFrame, vectors: VectorSet, threshold: float, tile_size: int
) -> DataFrame:
    """Recompute `links` and `component` for each `id` whose component has a `saturated` node."""
    saturated_components = materialize(
        linked_nodes.filter("saturated").select("component").distinct()
    )
    member_ids = linked_nodes.join(saturated_components, "component").select(
        "id", "component"
    )
    members = materialize(member_ids.join(vectors.nodes.drop("key"), "id"))
    regions = _assign_regions(members, saturated_components, threshold, tile_size)

    members_with_hub = members.drop("group").join(regions, "component")
    in_core = acos("cosine") <= math.acos(threshold) / 2 - _ANGLE_TOLERANCE
    region_members = materialize(
        with_cosine(members_with_hub, "unit", "hub_unit").select(
            "group",
            "id",
            "unit",
            "copies",
            lit(1).alias("weight"),
            in_core.alias("settled"),
        )
    )
    core = region_members.filter("settled")
    core_sizes = materialize(core.groupBy("group").agg(F.sum("copies").alias("size")))
    core_link_count = col("size") - col("copies")
    core_links = core.join(core_sizes, "group").select("id", core_link_count, "group")

    def compare_tile_pair(tile_pair: pa.Table) -> pa.Table:
        return _compare_tiles(tile_pair, threshold)

    tile_pairs = assign_tile_pairs(region_members, tile_size).groupBy(*TILE_PAIR_KEY)
    tile_links = tile_pairs.applyInArrow(
        compare_tile_pair, "a long, links long, b long"
    )
    partial_counts = materialize(tile_links.union(core_links))
    recomputed_nodes = (
        partial_counts.groupBy(col("a").alias("node"))
        .agg(F.sum("links").alias("links"))
        .join(connected_components(partial_counts), "node", "left")
        .select("node", "links", coalesce("component", "node"))
    )
    unaffected_nodes = linked_nodes.join(
        saturated_components, "component", "anti"
    ).select("id", "links", "component")
    result = materialize(unaffected_nodes.union(recomputed_nodes))
    release(
        saturated_components,
        members,
        regions,
        region_members,
        core_sizes,
        partial_counts,
    )
    return result


def _assign_regions(
    members: DataFrame, components: DataFrame, threshold: float, tile_size: int
) -> DataFrame:
    """Map each `component` to its region's minimum node id (`group`) and that node's vector (`hub_unit`)."""
    centres = materialize(
        members.filter(col("id") == col("component")).select(
            "component", "group", col("unit").alias("centre")
        )
    )
    radii = (
        with_cosine(members.drop("group").join(centres, "component"), "unit", "centre")
        .groupBy("component")
        .agg(acos(F.min("cosine")).alias("radius"))
    )
    cones = centres.join(radii, "component").select(
        "group",
        col("component").alias("id"),
        lit(1).alias("weight"),
        col("radius").alias("centrality"),
        struct("centre", "radius").alias("item"),
    )

    def make_cone_predicate(items: pa.Table):
        axes = units_of(items["centre"])
        radius = items["radius"].to_numpy()

        def is_within_threshold(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            angles = np.arccos(
                np.einsum("ij,ij->i", axes[left], axes[right]).clip(-1, 1)
            )
            return (
                angles - radius[left] - radius[right]
                <= math.acos(threshold) + _ANGLE_TOLERANCE
            )

        return is_within_threshold

    cone_edges = link_within_groups(materialize(cones), make_cone_predicate, tile_size)
    regions = materialize(
        components.join(
            connected_components(cone_edges).toDF("component", "region"),
            "component",
            "left",
        )
        .select("component", coalesce("region", "component").alias("group"))
        .join(centres.select("component", "centre").toDF("group", "hub_unit"), "group")
    )
    release(centres, cone_edges)
    return regions


def _compare_tiles(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Return the linked row count and local component representative `b` for each vector `a` in a tile pair."""
    ids = tile_pair["id"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    units = units_of(tile_pair["unit"])
    tile = tile_pair["tile"].to_numpy()
    low_indices, high_indices = (
        np.flatnonzero(tile == tile_pair[name].to_numpy()) for name in TILE_PAIR_KEY[1:]
    )
    rows, columns = np.nonzero(units[low_indices] @ units[high_indices].T >= threshold)
    left = low_indices[rows]
    right = high_indices[columns]
    is_unique_pair = (left < right) | (tile[left] != tile[right])
    left = left[is_unique_pair]
    right = right[is_unique_pair]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    return pa.table(
        {
            "a": ids,
            "links": link_counts,
            "b": ids[merge_components(np.arange(len(ids)), left, right)],
        }
    )
