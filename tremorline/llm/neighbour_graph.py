"""Approximate k-nearest-neighbour graph construction by NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour too. Each iteration therefore compares
every node's forward and reverse neighbours with each other and keeps the top k per node. Spark
joins the edges with the vectors, sending each vector once to each block of nodes that needs it.
The graph is initialized from random leaves and from the leaves of random projection trees.
"""

from __future__ import annotations

import itertools
import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    inline,
    lit,
    log2,
    pmod,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from tremorline.llm.batches import (
    to_contiguous_array,
    list_array,
    lengths_to_offsets,
    pack_rows,
    positions_in_runs,
    run_lengths,
    run_start_mask,
    splitmix64_hash,
    unpack_rows,
)
from tremorline.llm.vectors import VectorSet, units_of
from tremorline.session import materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

# Unit vectors are quantized to 16-bit multiples of 1 / _SCALE. Their dot products are then
# integers that float32 represents exactly, so a pair has the same score wherever it is computed.
_SCALE = 4000
_SCORE_LIMIT = 2**24
_SIGN_BITS = 48
_PAIRS_PER_BATCH = 2**20

# These trees use all-zero projections, so their leaves are random. The leaves overlap across
# trees, which connects the nodes of a group.
_RANDOM_TREES = 2

_CANDIDATES_SCHEMA = "id long, offers array<struct<id: long, score: int>>"
_GRAPH_SCHEMA = (
    "id long, code binary, floor int, saturated boolean,"
    " near array<struct<id: long, score: int, fresh: boolean>>"
)

Edges = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent parameters. `trees` is the number of random projection trees to initialize from.

    Iteration stops once at most `settled_share` of the edges are updated. If `threshold` is set,
    a list whose neighbours all reach that cosine similarity doubles in capacity, up to
    `most_neighbours`. If it is still full of such neighbours, its node is marked `saturated`
    for the caller to handle.
    """

    neighbours: int = 24
    trees: int = 5
    leaf_size: int = 1024
    settled_share: float = 0.1
    threshold: float | None = None
    most_neighbours: int = 0

    @property
    def longest_list(self) -> int:
        return max(self.neighbours, self.most_neighbours)


def min_score_for_cosine(cosine: float, dim: int) -> int:
    """Return a lower bound on the score of a pair with this cosine, allowing for quantization."""
    return math.floor(cosine * _SCALE**2 - math.sqrt(dim) * _SCALE - dim)


def build_graph(
    vectors: VectorSet,
    config: NNDescentConfig,
    seed: int = 0,
    initial_graph: DataFrame | None = None,
) -> DataFrame:
    """Materialize the graph: each node's `id`, `near` list (best first) and `saturated` flag.

    Edges never cross groups. If `initial_graph` is given, it is used as a warm start and released.
    """
    encoded = materialize(_encode_vectors(vectors, config, seed))
    if initial_graph is None:
        empty_neighbours = array().cast(
            "array<struct<id: long, score: int, fresh: boolean>>"
        )
        initial_graph = encoded.select("id", "code", empty_neighbours.alias("near"))
    match_score = (
        min_score_for_cosine(config.threshold, vectors.width)
        if config.threshold
        else _SCORE_LIMIT
    )
    graph = initial_graph
    candidates = _find_leaf_candidates(encoded, config, match_score, seed)

    def merge_block(nodes: pa.Table, block_candidates: pa.Table) -> pa.Table:
        return _merge_candidates(nodes, block_candidates, config, match_score)

    def group_by_block(df: DataFrame):
        return df.withColumn("block", _block("id", vectors)).groupBy("block")

    for iteration in itertools.count():
        updated_graph, metrics = materialize_with_metrics(
            group_by_block(graph)
            .cogroup(group_by_block(candidates))
            .applyInArrow(merge_block, _GRAPH_SCHEMA),
            edges=F.sum(F.size("near")),
            fresh=F.sum(F.size(array_remove("near.fresh", False))),
        )
        release(graph, encoded)
        graph = updated_graph
        log.info(
            "pass %d renewed %s of %s edges",
            iteration,
            metrics["fresh"],
            metrics["edges"],
        )
        if not metrics["fresh"] or (
            iteration and metrics["fresh"] <= config.settled_share * metrics["edges"]
        ):
            return graph
        candidates = find_two_hop_candidates(graph, vectors, config, iteration)


def find_two_hop_candidates(
    graph: DataFrame, vectors: VectorSet, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Return each node's two-hop neighbours that are closer than its current worst neighbour.

    Each iteration samples at most `config.neighbours` reverse edges per pivot. Spark also applies
    that limit before the shuffle, so a node with a high in-degree does not become a hot key.
    """
    edges = graph.select(col("id").alias("source"), inline("near"))
    forward_edges = edges.select(col("source").alias("pivot"), "id", "fresh")
    sample_window = Window.partitionBy("pivot").orderBy(
        xxhash64(lit(seed), "pivot", "id")
    )
    reverse_edges = (
        edges.select(col("id").alias("pivot"), col("source").alias("id"), "fresh")
        .withColumn("rank", row_number().over(sample_window))
        .filter(col("rank") <= config.neighbours)
        .drop("rank")
    )

    def join_block(members: pa.Table) -> pa.Table:
        return _local_join(members, config.longest_list)

    return (
        forward_edges.union(reverse_edges)
        .repartition("id")
        .groupBy("id", _block("pivot", vectors).alias("block"))
        .agg(collect_list(struct("pivot", "fresh")).alias("pivots"))
        .join(graph.select("id", "code", "floor"), "id")
        .groupBy("block")
        .applyInArrow(join_block, _CANDIDATES_SCHEMA)
    )


def _block(id_col: str, vectors: VectorSet) -> Column:
    return pmod(xxhash64(id_col), lit(vectors.blocks))


def _encode_vectors(
    vectors: VectorSet, config: NNDescentConfig, seed: int
) -> DataFrame:
    """Compute each node's quantized vector (`code`) and per-tree random projection `signs`."""
    shape = (_RANDOM_TREES + config.trees, vectors.width, _SIGN_BITS)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        projections = np.random.default_rng(seed).standard_normal(shape)
        projections[:_RANDOM_TREES] = 0
        for batch in batches:
            unit_vectors = units_of(batch["unit"])
            signs = np.stack(
                [
                    (unit_vectors @ p > 0) @ 2 ** np.arange(_SIGN_BITS)
                    for p in projections
                ],
                1,
            )
            yield pa.record_batch(
                {
                    "id": batch["id"],
                    "group": batch["group"],
                    "code": pack_rows(np.rint(unit_vectors * _SCALE).astype(np.int16)),
                    "signs": list_array(
                        signs.ravel(), np.full(len(batch), len(projections))
                    ),
                }
            )

    schema = "id long, group long, code binary, signs array<long>"
    return vectors.nodes.select("id", "group", "unit").mapInArrow(encode, schema)


def _find_leaf_candidates(
    encoded: DataFrame, config: NNDescentConfig, match_score: int, seed: int
) -> DataFrame:
    """Find each node's nearest neighbours per leaf, salting oversized leaves to split them."""
    num_bits = greatest(ceil(log2(col("count") / config.leaf_size)), lit(0))
    depths = materialize(
        encoded.groupBy("group").count().select("group", num_bits.alias("bits"))
    )
    leaf_key = xxhash64(
        "group", "tree", col("sign") % F.pow(lit(2), "bits").cast("long")
    )
    leaves = (
        encoded.join(depths, "group")
        .select("*", posexplode("signs").alias("tree", "sign"))
        .select("id", "code", leaf_key.alias("leaf"))
    )
    num_splits = F.round(count("*") / config.leaf_size).cast("long").alias("parts")
    oversized_leaves = materialize(
        leaves.groupBy("leaf").agg(num_splits).filter(col("parts") > 1)
    )
    salt = pmod(xxhash64(lit(seed), "leaf", "id"), coalesce("parts", lit(1)))

    def find_leaf_neighbours(nodes: pa.Table) -> pa.Table:
        codes = unpack_rows(nodes["code"], np.int16).astype(np.float32)
        scores = codes @ codes.T
        ids = nodes["id"].to_numpy()
        np.fill_diagonal(scores, -_SCORE_LIMIT)
        k, max_k = np.minimum([config.neighbours, config.longest_list], len(ids) - 1)
        nearest = np.argpartition(-scores, np.unique([k, max_k]), axis=1)[:, :max_k]
        keep_mask = (np.arange(max_k) < k) | (
            np.take_along_axis(scores, nearest, 1) >= match_score
        )
        src = np.nonzero(keep_mask)[0]
        dst = nearest[keep_mask]
        return _build_candidate_table(
            ids, (src, ids[dst], scores[src, dst].astype(np.int32))
        )

    return (
        leaves.join(oversized_leaves, "leaf", "left")
        .select("id", "code", "leaf", salt.alias("part"))
        .groupBy("leaf", "part")
        .applyInArrow(find_leaf_neighbours, _CANDIDATES_SCHEMA)
    )


def _flatten_struct_lists(lists: pa.ChunkedArray, *fields: str) -> list[np.ndarray]:
    """Flatten a list-of-struct column into parent row indices and one array per named field."""
    lists = to_contiguous_array(lists)
    row_indices = np.repeat(np.arange(len(lists)), lists.value_lengths())
    entries = lists.flatten()
    return [
        row_indices,
        *(entries.field(name).to_numpy(zero_copy_only=False) for name in fields),
    ]


def _argsort_unique_edges(
    src: np.ndarray, dst: np.ndarray, scores: np.ndarray
) -> np.ndarray:
    """Return the index of each edge's first occurrence, ordered by source and descending score."""
    # Packed sort key: 22 bits of source, 26 of score, and 16 of a hash to keep duplicates adjacent.
    tiebreaker = splitmix64_hash(dst + src) >> np.uint64(48)
    rank = (_SCORE_LIMIT - scores.astype(np.int64)).astype(np.uint64)
    order = np.argsort(
        src.astype(np.uint64) << np.uint64(42) | rank << np.uint64(16) | tiebreaker
    )
    return np.minimum.reduceat(
        order, np.flatnonzero(run_start_mask(src[order], dst[order]))
    )


def _top_k_edges(edge_batches: list[Edges], k: int) -> Edges:
    src, dst, scores = map(np.concatenate, zip(*edge_batches))
    order = _argsort_unique_edges(src, dst, scores)
    order = order[positions_in_runs(np.bincount(src[order])) < k]
    return src[order], dst[order], scores[order]


def _build_candidate_table(ids: np.ndarray, edges: Edges) -> pa.Table:
    src, dst, scores = edges
    starts = run_start_mask(src)
    candidates = pa.StructArray.from_arrays([dst, scores], ["id", "score"])
    return pa.table(
        {"id": ids[src[starts]], "offers": list_array(candidates, run_lengths(starts))}
    )


def _local_join(members: pa.Table, k: int) -> pa.Table:
    """Run one block's local join: compare pairs of a pivot's neighbours where either is new."""
    ids = members["id"].to_numpy()
    min_scores = members["floor"].to_numpy().astype(np.float32)
    codes = unpack_rows(members["code"], np.int16)
    member_rows, pivots, is_new = _flatten_struct_lists(
        members["pivots"], "pivot", "fresh"
    )
    order = np.argsort(pivots, kind="stable")
    run_starts = np.flatnonzero(run_start_mask(pivots[order], member_rows[order]))
    member_rows = member_rows[order[run_starts]]
    is_new = np.logical_or.reduceat(is_new[order], run_starts)
    sizes = run_lengths(run_start_mask(pivots[order[run_starts]]))
    pivot_offsets = lengths_to_offsets(sizes)[:-1]
    has_new_edges = np.logical_or.reduceat(is_new, pivot_offsets)

    edge_batches = [(member_rows[:0], ids[:0], np.zeros(0, np.int32))]
    num_buffered = 0
    for size in np.unique(sizes):
        active_offsets = pivot_offsets[has_new_edges & (sizes == size)]
        batch_size = max(1, _PAIRS_PER_BATCH // (size * max(size, codes.shape[1])))
        for start in range(0, len(active_offsets), batch_size):
            positions = active_offsets[start : start + batch_size, None] + np.arange(
                size
            )
            rows = member_rows[positions]
            new_mask = is_new[positions]
            batch_codes = codes[rows].astype(np.float32)
            scores = batch_codes @ batch_codes.transpose(0, 2, 1)
            pair_mask = (new_mask[:, :, None] | new_mask[:, None, :]) & ~np.eye(
                size, dtype=bool
            )
            pivot_idx, left, right = np.nonzero(
                pair_mask & (scores > min_scores[rows][:, :, None])
            )
            pair_scores = scores[pivot_idx, left, right].astype(np.int32)
            edge_batches.append(
                (rows[pivot_idx, left], ids[rows[pivot_idx, right]], pair_scores)
            )
            if (num_buffered := num_buffered + len(pivot_idx)) > _PAIRS_PER_BATCH:
                edge_batches = [_top_k_edges(edge_batches, k)]
                num_buffered = 0
    return _build_candidate_table(ids, _top_k_edges(edge_batches, k))


def _merge_candidates(
    nodes: pa.Table, candidates: pa.Table, config: NNDescentConfig, match_score: int
) -> pa.Table:
    """Merge candidates into one block's neighbour lists.

    A list doubles in capacity when it is full of neighbours scoring at least `match_score`.
    """
    nodes = nodes.sort_by("id")
    ids = nodes["id"].to_numpy()
    existing_edges = _flatten_struct_lists(nodes["near"], "id", "score")
    row_indices, *candidate_fields = _flatten_struct_lists(
        candidates["offers"], "id", "score"
    )
    candidate_src = np.searchsorted(ids, candidates["id"].to_numpy())[row_indices]
    src, dst, scores = map(
        np.concatenate, zip(existing_edges, (candidate_src, *candidate_fields))
    )
    order = _argsort_unique_edges(src, dst, scores)

    count_by_node = partial(np.bincount, minlength=len(ids))
    degrees = count_by_node(src[order])
    match_counts = count_by_node(src[order][scores[order] >= match_score])
    capacity = np.full(len(ids), config.neighbours)
    while (
        should_grow := (match_counts >= capacity) & (capacity < config.longest_list)
    ).any():
        capacity[should_grow] = np.minimum(
            2 * capacity[should_grow], config.longest_list
        )
    order = order[positions_in_runs(degrees) < np.repeat(capacity, degrees)]
    lengths = np.minimum(degrees, capacity)
    saturated = match_counts >= capacity

    min_scores = np.full(len(ids), -_SCORE_LIMIT, np.int32)
    min_scores[degrees >= capacity] = scores[order][
        lengths_to_offsets(lengths)[1:][degrees >= capacity] - 1
    ]
    min_scores[saturated] = _SCORE_LIMIT
    is_new = (order >= len(existing_edges[0])) & ~saturated[src[order]]
    neighbours = pa.record_batch(
        {"id": dst[order], "score": scores[order], "fresh": is_new}
    )
    columns = {
        "id": ids,
        "code": nodes["code"],
        "floor": min_scores,
        "saturated": saturated,
    }
    return pa.table(
        columns | {"near": list_array(neighbours.to_struct_array(), lengths)}
    )
