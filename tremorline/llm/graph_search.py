"""Approximate nearest neighbours by greedy beam search over a k-NN graph.

All queries are searched together, with one walk per distinct query vector. Each step expands the
frontier: the nodes that have just entered the query's beam. The graph stays distributed, and
queries are shuffled to the blocks that hold their candidates. Once the beams have nearly
converged, recall is measured against brute force on a sample of the walks. If it is too low, the
search continues, and the beam width is doubled once all frontiers are empty.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    explode,
    flatten,
    get,
    inline,
    lag,
    lead,
    lit,
    pmod,
    row_number,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tremorline.llm.batches import (
    bounded_slices,
    flatten_lists,
    list_array,
    run_lengths,
    run_start_mask,
    splitmix64_hash,
)
from tremorline.llm.frames import annotate, dropping_shuffles
from tremorline.llm.neighbour_graph import NNDescentConfig, build_graph
from tremorline.llm.vectors import (
    VectorSet,
    with_unit_vectors,
    deduplicate_vectors,
    units_of,
)
from tremorline.session import cached, materialize, materialize_with_metrics, release

log = logging.getLogger(__name__)

BEAM_WIDTH = 192
MIN_RECALL = 0.93
RECALL_SAMPLE_SIZE = 512

# The beams count as converged when a step replaces at most this fraction of their nodes.
_CONVERGENCE_THRESHOLD = 0.05

# Queries not in the index are spread over up to this many entry nodes to avoid block skew.
_ENTRY_NODES = 4096

_VALUES_PER_BATCH = 2**21
# The cosine is negated so that a beam sorts nearest first, with ties broken by the smaller id.
_BEAM_TYPE = "array<struct<minus_cosine: double, id: long>>"


@dataclass(frozen=True)
class GraphIndex:
    """Search index whose `nodes` hold each `id`, its `block`, `unit` vector and `links`."""

    vectors: VectorSet
    nodes: DataFrame


def build_index(
    vectors_df: DataFrame, descent: NNDescentConfig = NNDescentConfig(), seed: int = 0
) -> GraphIndex:
    """Build a graph index from rows of `vec_id` and `embedding`.

    Rows with a null id are skipped, as are vectors that are null, zero or have a null or
    non-finite component. Vectors of different dimensions are never compared, and rows are
    deduplicated by id. Other columns are ignored. An empty index returns no results.
    """
    vector_set = deduplicate_vectors(vectors_df)
    blocks = vector_set.blocks
    fields = pa.struct({"block": pa.int64()})

    def assign_blocks(ids: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [_hash_to_block(ids.to_numpy(), blocks)], type=fields
        )

    with dropping_shuffles(vectors_df.sparkSession):
        graph_df = build_graph(vector_set, descent, seed)
        score_window = Window.partitionBy("id").orderBy(desc("score"), "source")
        incoming_df = (
            graph_df.select(col("id").alias("source"), inline("near"))
            .withColumn("rank", row_number().over(score_window))
            .filter(col("rank") <= 2 * descent.neighbours)
            .groupBy("id")
            .agg(collect_list("source").alias("sources"))
        )
        # Chain each block's nodes to add long-range links that let a search leave a local cluster.
        chain_window = Window.partitionBy("block", "group").orderBy(xxhash64("id"))
        long_range_links = array_compact(
            array(lag("id").over(chain_window), lead("id").over(chain_window))
        )
        links = array_distinct(
            concat("near.id", coalesce("sources", array()), long_range_links)
        )
        nodes = materialize(
            annotate(vector_set.nodes, col("id"), assign_blocks, fields)
            .join(graph_df, "id")
            .join(incoming_df, "id", "left")
            .select("id", "block", "unit", links.alias("links"))
        )
    release(graph_df)
    return GraphIndex(vector_set, nodes)


def search(
    index: GraphIndex,
    queries_df: DataFrame,
    k: int,
    exclude_own_row: bool = False,
    beam: int = BEAM_WIDTH,
    min_recall: float = MIN_RECALL,
    recall_sample_size: int = RECALL_SAMPLE_SIZE,
) -> DataFrame:
    """Find up to `k` approximate nearest neighbours for each row of `query_id` and `embedding`.

    Returns `query_id`, a 1-based `rank`, `vec_id`, the double-precision cosine similarity as
    `score`, and the `recall` measured on `recall_sample_size` distinct queries. Ties are broken
    by the smaller id. With `exclude_own_row`, the row whose id equals the query id is excluded.

    Queries with a null id or an invalid vector return no rows, and queries are deduplicated by
    id. Raises RuntimeError if even a beam as wide as the index does not reach `min_recall`.
    """
    spark = queries_df.sparkSession
    blocks = index.vectors.blocks
    beam = max(beam, k + 1)
    query_keys_df, walks = _init_walks(index.vectors, queries_df)
    previous_walks = walks
    sample = walks.orderBy(xxhash64("query_id")).limit(recall_sample_size).toArrow()
    ground_truth = _compute_ground_truth_cosines(index.vectors, sample, k)
    with (
        cached(index.nodes.select("id", "links").repartition(blocks, "id")) as links,
        cached(index.nodes.drop("links").repartition(blocks, "block")) as units,
    ):
        while True:
            next_walks, metrics = materialize_with_metrics(
                _step(walks, links, units, blocks, beam),
                open=F.sum(size("open")),
                held=F.sum(size("beam")),
            )
            release(previous_walks)
            walks = previous_walks = next_walks
            if (
                metrics["open"]
                and metrics["open"] > _CONVERGENCE_THRESHOLD * metrics["held"]
            ):
                continue
            recall = _compute_recall(walks, ground_truth, k)
            log.info("a beam of %d reaches a recall of %.3f", beam, recall)
            if recall >= min_recall:
                break
            if not metrics["open"]:
                if beam >= index.vectors.count:
                    raise RuntimeError(
                        f"the graph allows a recall of only {recall:.3f}"
                    )
                beam, walks = 2 * beam, walks.withColumn("open", col("beam.id"))
    nearest_df = _get_nearest_rows(
        query_keys_df, walks, index.vectors, k, exclude_own_row
    )
    return nearest_df.withColumn("recall", lit(recall))


def _hash_to_block(ids: np.ndarray, blocks: int) -> np.ndarray:
    return (splitmix64_hash(ids) % np.uint64(blocks)).astype(np.int64)


def _init_walks(
    vector_set: VectorSet, queries_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from `query_id` to walk `key`, and the initial walks.

    Each walk is identified by its smallest query id. It starts at the query's exact match in
    the index (`twin`) if there is one, and otherwise at one of its group's entry nodes.
    """
    non_null_df = queries_df.select(col("query_id").cast("long"), "embedding").dropna()
    query_vectors_df = materialize(
        with_unit_vectors(non_null_df, vector_set.width, lit(0))
        .groupBy("query_id")
        .agg(F.min(struct("key", "group", "unit")).alias("walk"))
        .select("query_id", "walk.*")
    )
    entry_nodes_df = materialize(
        vector_set.nodes.groupBy("group", pmod(xxhash64("id"), lit(_ENTRY_NODES)))
        .agg(F.min("id").alias("entry"))
        .groupBy("group")
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    entry_node = get("entries", pmod(F.hash("key"), size("entries")))
    walks = materialize(
        query_vectors_df.groupBy("key", "group", "unit")
        .agg(F.min("query_id").alias("query_id"))
        .join(vector_set.nodes.select("key", col("id").alias("twin")), "key", "left")
        .join(entry_nodes_df, "group")
        .select(
            *query_vectors_df.columns,
            "twin",
            array().cast(_BEAM_TYPE).alias("beam"),
            array(coalesce("twin", entry_node)).alias("open"),
        )
    )
    release(entry_nodes_df)
    return query_vectors_df.select("query_id", "key"), walks


def _step(
    walks: DataFrame, links: DataFrame, units: DataFrame, blocks: int, beam: int
) -> DataFrame:
    """Expand each walk's frontier (`open`); nodes that enter its beam form the next frontier."""

    def route_to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in bounded_slices(
                batch["candidates"].value_lengths().to_numpy(), 2**16
            ):
                queries = batch[chunk]
                ids, lengths = flatten_lists(queries["candidates"])
                routing_keys = np.repeat(
                    np.arange(len(queries)), lengths
                ) * blocks + _hash_to_block(ids, blocks)
                order = np.argsort(routing_keys)
                starts = run_start_mask(routing_keys[order])
                rows, block = np.divmod(routing_keys[order][starts], blocks)
                routed = queries.drop_columns("candidates").take(rows)
                routed = routed.append_column(
                    "candidates", list_array(ids[order], run_lengths(starts))
                )
                yield routed.append_column("block", pa.array(block))

    neighbours_df = (
        walks.select("query_id", explode("open").alias("id"))
        .join(links, "id")
        .groupBy("query_id")
        .agg(flatten(collect_list("links")).alias("reached"))
    )
    candidates_df = walks.join(neighbours_df, "query_id").select(
        "query_id",
        "unit",
        coalesce(-get("beam", beam - 1)["minus_cosine"], lit(-2.0)).alias("floor"),
        array_except(concat("open", "reached"), "beam.id").alias("candidates"),
    )
    scored_df = (
        candidates_df.mapInArrow(
            route_to_blocks, f"{candidates_df.schema.toDDL()}, block long"
        )
        .groupBy("block")
        .cogroup(units.groupBy("block"))
        .applyInArrow(_score_block, f"query_id long, found {_BEAM_TYPE}")
        .groupBy("query_id")
        .agg(flatten(collect_list("found")).alias("found"))
    )
    updated_beam = F.slice(sort_array(concat("beam", "found")), 1, beam)
    return (
        walks.join(scored_df, "query_id", "left")
        .withColumn("best", coalesce(updated_beam, "beam"))
        .withColumns({"open": array_except("best.id", "beam.id"), "beam": col("best")})
        .select(*walks.columns)
    )


def _score_block(asking: pa.Table, nodes: pa.Table) -> pa.Table:
    """Score each query's candidates in this block and keep those with a cosine >= `floor`."""
    candidates, lengths = flatten_lists(asking["candidates"])
    query_rows = np.repeat(np.arange(len(asking)), lengths)
    cosines = np.zeros(len(candidates))
    if len(asking):
        units = units_of(nodes["unit"])
        queries = units_of(asking["unit"])
        ids = nodes["id"].to_numpy()
        id_order = np.argsort(ids)
        node_rows = id_order[np.searchsorted(ids[id_order], candidates)]
        for chunk in bounded_slices(
            np.full(len(node_rows), units.shape[1]), _VALUES_PER_BATCH
        ):
            cosines[chunk] = np.einsum(
                "ij,ij->i", units[node_rows[chunk]], queries[query_rows[chunk]]
            )
    cosines = cosines.clip(-1, 1)
    keep_mask = cosines >= asking["floor"].to_numpy()[query_rows]
    starts = run_start_mask(query_rows[keep_mask])
    matches = pa.StructArray.from_arrays(
        [-cosines[keep_mask], candidates[keep_mask]], ["minus_cosine", "id"]
    )
    query_ids = asking["query_id"].take(query_rows[keep_mask][starts])
    return pa.table(
        {"query_id": query_ids, "found": list_array(matches, run_lengths(starts))}
    )


def _compute_ground_truth_cosines(
    vector_set: VectorSet, sample: pa.Table, k: int
) -> dict[int, list[float]]:
    """Compute each sampled query's top `k` cosines by brute force, excluding its exact match."""
    if not len(sample):
        return {}
    broadcast_sample = vector_set.nodes.sparkSession.sparkContext.broadcast(sample)

    def compute_partition_top_k(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        queries = broadcast_sample.value
        units = units_of(queries["unit"])
        groups = queries["group"].to_numpy()[:, None]
        has_exact_match = queries["twin"].is_valid().to_numpy()[:, None]
        exact_match_ids = queries["twin"].fill_null(0).to_numpy()[:, None]
        top_k = np.full((len(units), k), -2.0)
        for batch in batches:
            for chunk in bounded_slices(
                np.full(len(batch), len(units)), _VALUES_PER_BATCH
            ):
                nodes = batch[chunk]
                is_exact_match = has_exact_match & (
                    exact_match_ids == nodes["id"].to_numpy()
                )
                is_eligible = ~is_exact_match & (groups == nodes["group"].to_numpy())
                cosines = np.where(is_eligible, units @ units_of(nodes["unit"]).T, -2.0)
                top_k = np.partition(np.hstack([top_k, cosines]), -k, axis=1)[:, -k:]
        rows, cols = np.nonzero(top_k > -2)
        query_ids = queries["query_id"].to_numpy()[rows]
        yield pa.record_batch({"query_id": query_ids, "cosine": top_k[rows, cols]})

    rank = row_number().over(Window.partitionBy("query_id").orderBy(desc("cosine")))
    nearest_df = (
        vector_set.nodes.select("id", "group", "unit")
        .mapInArrow(compute_partition_top_k, "query_id long, cosine double")
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return dict(nearest_df.groupBy("query_id").agg(collect_list("cosine")).collect())


def _compute_recall(
    walks: DataFrame, ground_truth: dict[int, list[float]], k: int
) -> float:
    """Compute recall@k for the sampled queries, counting ties with a true neighbour as hits."""
    neighbours = F.filter("beam", lambda node: ~node.id.eqNullSafe(col("twin")))
    sampled_walks = walks.filter(col("query_id").isin(list(ground_truth)))
    hits = sum(
        -node.minus_cosine >= min(ground_truth[query_id]) - 1e-12
        for query_id, nodes in sampled_walks.select(
            "query_id", F.slice(neighbours, 1, k)
        ).collect()
        for node in nodes
    )
    return hits / sum(map(len, ground_truth.values())) if ground_truth else 1.0


def _get_nearest_rows(
    query_keys_df: DataFrame,
    walks: DataFrame,
    vector_set: VectorSet,
    k: int,
    exclude_own_row: bool,
) -> DataFrame:
    """Map the top nodes back to rows. Only a node's k + 1 smallest ids can rank in the top k."""
    id_window = Window.partitionBy("key").orderBy("vec_id")
    members_df = materialize(
        vector_set.rows.withColumn("rank", row_number().over(id_window))
        .filter(col("rank") <= k + 1)
        .join(vector_set.nodes.select("key", "id"), "key")
        .select("id", "vec_id")
    )
    candidates_df = walks.select("key", inline(F.slice("beam", 1, k + 1))).join(
        members_df, "id"
    )
    matches_df = query_keys_df.join(candidates_df, "key")
    if exclude_own_row:
        matches_df = matches_df.filter(col("vec_id") != col("query_id"))
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy("minus_cosine", "vec_id")
    )
    score = (-col("minus_cosine")).alias("score")
    return matches_df.select("query_id", rank.alias("rank"), "vec_id", score).filter(
        col("rank") <= k
    )
