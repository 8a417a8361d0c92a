"""Pairwise matching within groups of any size, in bounded tasks and without materializing pairs.

An oversized group is first compared with one central member, its hub. Members that match the hub
are marked `settled` and are not compared with each other, so near-duplicates take linear time.
The rest are compared with all members, one tile pair at a time. Each task returns only the edges
that span its connected components, not every matching pair.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tremorline.llm.batches import (
    bounded_slices,
    lengths_to_offsets,
    run_lengths,
    run_start_mask,
)
from tremorline.session import materialize, materialize_with_count, release

TILE_PAIR_KEY = ("group", "low_tile", "high_tile")

# Takes a table of members and returns a matcher, which maps two row index arrays to a match mask.
MatcherFactory = Callable[[pa.Table], Callable[[np.ndarray, np.ndarray], np.ndarray]]

_CHUNK_BYTES = 4 * 2**20


def assign_tile_pairs(members: DataFrame, tile_weight: int) -> DataFrame:
    """Assign each member a `tile` and replicate it for each of its tile pairs (`TILE_PAIR_KEY`).

    `members` should be materialized and have `group`, `id`, `weight` and `settled`. Any two
    members of a group are paired exactly once, unless both are settled.
    """

    def count_tiles(settled: bool):
        weight = F.sum(when(col("settled") == settled, col("weight")).otherwise(0))
        return ceil(weight / tile_weight)

    counts = members.groupBy("group").agg(
        count_tiles(False).alias("open"), count_tiles(True).alias("closed")
    )
    id_hash = xxhash64("id")
    settled = col("settled")
    tile = when(settled, col("open") + pmod(id_hash, "closed")).otherwise(
        pmod(id_hash, "open")
    )
    pair_count = col("open") + when(settled, 0).otherwise(col("closed"))
    return (
        members.join(materialize(counts.filter(col("open") > 0)), "group")
        .withColumn("tile", tile)
        .withColumn("partner", explode(sequence(lit(0).cast("long"), pair_count - 1)))
        .select(
            *members.columns,
            "tile",
            least("tile", "partner").alias("low_tile"),
            greatest("tile", "partner").alias("high_tile"),
        )
    )


def link_within_small_groups(
    members: DataFrame, make_matcher: MatcherFactory
) -> DataFrame:
    """Return edges `a`, `b` that span exactly the connected components of each group's matches.

    `members` has `group`, `id` and a struct `item`, whose fields are passed to `make_matcher`.
    The caller must ensure that each group fits in one tile.
    """
    single_tile_columns = dict.fromkeys(["tile", *TILE_PAIR_KEY[1:]], lit(0))
    return _link_tile_pairs(members.withColumns(single_tile_columns), make_matcher)


def link_within_groups(
    members: DataFrame, make_matcher: MatcherFactory, tile_weight: int
) -> DataFrame:
    """Return materialized edges as in `link_within_small_groups`, for groups of any size.

    `members` should be materialized and also have `weight` and `centrality` columns. The member
    with the highest centrality becomes the hub.
    """
    large_groups, large_group_count = materialize_with_count(
        members.groupBy("group")
        .agg(F.sum("weight").alias("weight"), max_by("id", "centrality").alias("id"))
        .filter(col("weight") > tile_weight)
        .drop("weight")
    )
    edges = link_within_small_groups(
        members.join(large_groups, "group", "anti"), make_matcher
    )
    if not large_group_count:
        return materialize(edges)
    large_group_members = _match_against_hubs(
        members, large_groups, make_matcher, tile_weight
    )
    hub_edges = large_group_members.filter("settled").select("hub", "id")
    tile_edges = _link_tile_pairs(
        assign_tile_pairs(large_group_members, tile_weight), make_matcher
    )
    edges = materialize(edges.union(hub_edges).union(tile_edges).distinct())
    release(large_groups, large_group_members)
    return edges


def _match_against_hubs(
    members: DataFrame,
    large_groups: DataFrame,
    make_matcher: MatcherFactory,
    tile_weight: int,
) -> DataFrame:
    """Materialize the large groups' members with their `hub` and a `settled` flag for a match."""
    hubs = materialize(
        members.join(large_groups, ["group", "id"], "semi")
        .select("group", col("id").alias("hub"), col("item").alias("hub_item"))
        .dropDuplicates(["group"])
    )

    def compare_to_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in bounded_slices(
                batch["weight"].to_numpy(), tile_weight // 2
            ):
                rows = batch[row_slice]
                combined = pa.concat_arrays([rows["item"], rows["hub_item"]])
                items = pa.Table.from_struct_array(combined)
                is_match = make_matcher(items)(
                    np.arange(len(rows)), np.arange(len(rows), len(items))
                )
                yield rows.drop_columns("hub_item").append_column(
                    "settled", pa.array(is_match)
                )

    with_hub = members.join(hubs, "group")
    schema = with_hub.drop("hub_item").withColumn("settled", lit(False)).schema
    large_group_members = materialize(with_hub.mapInArrow(compare_to_hub, schema))
    release(hubs)
    return large_group_members


def _link_tile_pairs(assignments: DataFrame, make_matcher: MatcherFactory) -> DataFrame:
    def link_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile_pairs in _rebatch_by_tile_pair(batches):
            yield _spanning_edges(tile_pairs, make_matcher)

    return (
        assignments.select(*TILE_PAIR_KEY, "tile", "id", "item")
        .repartition(*TILE_PAIR_KEY)
        .sortWithinPartitions(*TILE_PAIR_KEY, "tile")
        .mapInArrow(link_partition, "a long, b long")
    )


def merge_components(
    root: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union each `left`, `right` pair and return the smallest node in each node's component."""
    while (disconnected := root[left] != root[right]).any():
        left = root[left[disconnected]]
        right = root[right[disconnected]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(root, grandparent := root[root]):
            root = grandparent
    return root


def _group_starts(table: pa.Table, *keys: str) -> np.ndarray:
    return run_start_mask(*(table[key].to_numpy() for key in keys))


def _rebatch_by_tile_pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch sorted rows at tile pair boundaries, so small tile pairs are processed together."""
    remainder = None
    for batch in batches:
        chunk_rows = max(1, len(batch) * _CHUNK_BYTES // max(1, batch.nbytes))
        for start in range(0, len(batch), chunk_rows):
            chunk = pa.Table.from_batches([batch.slice(start, chunk_rows)])
            chunk = chunk if remainder is None else pa.concat_tables([remainder, chunk])
            if boundary := int(
                np.flatnonzero(_group_starts(chunk, *TILE_PAIR_KEY))[-1]
            ):
                yield chunk[:boundary]
            remainder = chunk[boundary:]
    if remainder is not None:
        yield remainder


def _spanning_edges(
    assignments: pa.Table, make_matcher: MatcherFactory
) -> pa.RecordBatch:
    """Return an edge from each connected component's root to each of its other members.

    Each step compares every member with its next candidate, skipping already connected pairs.
    """

    def group_ends(*keys: str) -> np.ndarray:
        lengths = run_lengths(_group_starts(assignments, *keys))
        return np.repeat(lengths_to_offsets(lengths)[1:], lengths)

    ids, node = np.unique(assignments["id"].to_numpy(), return_inverse=True)
    matcher = make_matcher(pa.Table.from_struct_array(assignments["item"]))
    root = np.arange(len(ids))
    rows = np.arange(len(assignments))
    within_tile = (
        assignments["low_tile"].to_numpy() == assignments["high_tile"].to_numpy()
    )
    first_candidate = np.where(
        within_tile, rows + 1, group_ends(*TILE_PAIR_KEY, "tile")
    )
    candidate_counts = group_ends(*TILE_PAIR_KEY) - first_candidate
    for step in range(candidate_counts.max()):
        rows = rows[candidate_counts[rows] > step]
        offset = step + np.where(within_tile[rows], 0, rows)
        candidates = first_candidate[rows] + offset % candidate_counts[rows]
        disconnected = root[node[rows]] != root[node[candidates]]
        if disconnected.any():
            left = rows[disconnected]
            right = candidates[disconnected]
            is_match = matcher(left, right)
            root = merge_components(root, node[left[is_match]], node[right[is_match]])
    non_root = root != np.arange(len(ids))
    return pa.record_batch({"a": ids[root[non_root]], "b": ids[non_root]})
