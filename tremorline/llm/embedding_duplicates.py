"""Near-duplicate detection for embeddings using a nearest-neighbour graph.

NN-descent finds each vector's nearest neighbours, doubling any neighbour list that fills with
near-duplicates. Edges that meet the threshold in double precision become links. If a list is
still saturated at its maximum size, links are counted exactly instead (see `crowds`). Recall is
measured against a brute-force sample to decide whether the graph needs further refinement.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    xxhash64,
)

from tremorline.llm.batches import bounded_slices
from tremorline.llm.crowds import recompute_saturated_components
from tremorline.llm.frames import dropping_shuffles
from tremorline.llm.neighbour_graph import (
    NNDescentConfig,
    build_graph,
    min_score_for_cosine,
)
from tremorline.llm.vectors import VectorSet, deduplicate_vectors, units_of, with_cosine
from tremorline.operators.graphs import connected_components
from tremorline.session import materialize, materialize_with_count, release

log = logging.getLogger(__name__)

COSINE_THRESHOLD = 0.93
NN_DESCENT_CONFIG = NNDescentConfig(
    neighbours=12, trees=7, leaf_size=512, most_neighbours=48
)
MIN_RECALL = 0.98
RECALL_SAMPLE_SIZE = 2048
MAX_ATTEMPTS = 5
VECTORS_PER_TILE = 1024

_PAIRS_PER_BATCH = 2**21


def find_embedding_duplicates(
    vectors: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    label: str | None = None,
    descent: NNDescentConfig = NN_DESCENT_CONFIG,
    min_recall: float = MIN_RECALL,
    recall_sample_size: int = RECALL_SAMPLE_SIZE,
    attempts: int = MAX_ATTEMPTS,
    vectors_per_tile: int = VECTORS_PER_TILE,
) -> DataFrame:
    """Link rows of `vec_id` and `embedding` whose cosine similarity is at least `threshold`.

    Returns one row per input row with `vec_id`, `n_links` (number of other rows linked directly),
    `component_id` (minimum id in the connected component), `kept` (whether the row has that id)
    and `recall` (mean fraction of true links found for a sample of `recall_sample_size` vectors).
    Raises `RuntimeError` if recall is still below `min_recall` after `attempts` graph builds.

    If `label` is set, only rows with the same non-null value in that column are compared. Vectors
    that are null, zero, contain a null or non-finite element or differ in length are not linked,
    nor are rows with a null id. Rows with the same id are treated as copies of one of their
    vectors and are all returned. Other columns are ignored, and empty input produces empty output.
    """
    if not 0 < threshold < 1:
        raise ValueError("the threshold must lie between 0 and 1")
    distinct_vectors = deduplicate_vectors(vectors, label)
    graph = None
    ground_truth = _compute_ground_truth_links(
        distinct_vectors, threshold, recall_sample_size
    )
    with dropping_shuffles(vectors.sparkSession):
        for seed in range(attempts):
            graph = build_graph(
                distinct_vectors, replace(descent, threshold=threshold), seed, graph
            )
            linked_nodes = _materialize_linked_nodes(
                graph, distinct_vectors, threshold, vectors_per_tile
            )
            node_recall = least(coalesce("links", lit(0)) / col("true_links"), lit(1.0))
            recall_df = ground_truth.join(linked_nodes, "id", "left").agg(
                coalesce(avg(node_recall), lit(1.0))
            )
            recall = recall_df.first()[0]
            log.info("attempt %d reaches a recall of %.4f", seed + 1, recall)
            if recall >= min_recall:
                break
            release(linked_nodes)
        else:
            raise RuntimeError(
                f"{attempts} attempts did not reach a recall of {min_recall}"
            )

    n_links = col("copies") - 1 + coalesce("links", lit(0))
    links_by_key = materialize(
        distinct_vectors.nodes.join(linked_nodes, "id", "left").select(
            "key",
            n_links.alias("n_links"),
            coalesce("component", "id").alias("component"),
        )
    )
    release(graph, linked_nodes, ground_truth)
    links_by_id = distinct_vectors.rows.join(links_by_key, "key").drop("key")
    component = coalesce("component", "vec_id")
    return (
        vectors.select(col("vec_id").cast("long"))
        .join(links_by_id, "vec_id", "left")
        .select(
            "vec_id",
            coalesce("n_links", lit(0)).alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(col("vec_id")).alias("kept"),
            lit(recall).alias("recall"),
        )
    )


def _materialize_linked_nodes(
    graph: DataFrame, vectors: VectorSet, threshold: float, tile_size: int
) -> DataFrame:
    """Materialize each linked node's `id`, linked row count (`links`) and `component`."""

    def select_endpoint(name: str) -> DataFrame:
        nodes = vectors.nodes.select("id", "unit", "copies")
        return nodes.toDF(name, f"{name}_unit", f"{name}_copies")

    candidates = (
        graph.select(col("id").alias("source"), inline("near"))
        .filter(col("score") >= min_score_for_cosine(threshold, vectors.width))
        .select(least("source", "id").alias("a"), greatest("source", "id").alias("b"))
        .distinct()
    )
    edges = materialize(
        with_cosine(
            candidates.join(select_endpoint("a"), "a").join(select_endpoint("b"), "b"),
            "a_unit",
            "b_unit",
        )
        .filter(col("cosine") >= threshold)
        .drop("a_unit", "b_unit")
    )
    endpoints = (
        edges.select("a", "b_copies")
        .union(edges.select("b", "a_copies"))
        .toDF("id", "links")
    )
    linked_nodes, n_saturated = materialize_with_count(
        endpoints.groupBy("id")
        .agg(F.sum("links").alias("links"))
        .join(connected_components(edges).toDF("id", "component"), "id")
        .join(graph.filter("saturated").select("id", "saturated"), "id", "full")
        .withColumn("component", coalesce("component", "id")),
        col("saturated"),
    )
    release(edges)
    return (
        recompute_saturated_components(linked_nodes, vectors, threshold, tile_size)
        if n_saturated
        else linked_nodes
    )


def _compute_ground_truth_links(
    vectors: VectorSet, threshold: float, sample_size: int
) -> DataFrame:
    """Compute `true_links` by brute force for a sample of nodes, omitting those with no links."""
    nodes = vectors.nodes.drop("key")
    sample = nodes.orderBy(xxhash64("id")).limit(sample_size).toArrow()
    broadcast_sample = nodes.sparkSession.sparkContext.broadcast(sample)

    def count_sample_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ids = broadcast_sample.value["id"].to_numpy()
        groups = broadcast_sample.value["group"].to_numpy()
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for batch_slice in bounded_slices(
                np.full(len(batch), len(ids)), _PAIRS_PER_BATCH
            ):
                candidates = batch[batch_slice]
                cosines = (
                    units_of(broadcast_sample.value["unit"])
                    @ units_of(candidates["unit"]).T
                )
                left, right = np.nonzero(cosines >= threshold)
                is_link = groups[left] == candidates["group"].to_numpy()[right]
                is_link &= ids[left] != candidates["id"].to_numpy()[right]
                np.add.at(
                    link_counts,
                    left[is_link],
                    candidates["copies"].to_numpy()[right[is_link]],
                )
        yield pa.record_batch(
            {"id": ids[link_counts > 0], "links": link_counts[link_counts > 0]}
        )

    partial_counts = nodes.mapInArrow(count_sample_links, "id long, links long")
    return materialize(
        partial_counts.groupBy("id").agg(F.sum("links").alias("true_links"))
    )
