"""Connected components and tree roots, computed in a logarithmic number of iterations.

Each iteration is materialized, so query plans stay short and losing an executor costs only one
iteration.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, min_by, xxhash64

from tremorline.session import materialize, materialize_with_count, release

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each `node` and its `component`, given edges between integer IDs `a` and `b`.

    A component is identified by its smallest node ID. Isolated nodes are omitted.

    In each iteration, every task finds the components of its own partition, and the graph is
    contracted accordingly. Representatives are chosen by hash, which removes at least a quarter
    of the nodes on average for any topology (Boegeholz, Brand and Todor, 2020). If adjacent
    nodes have nearby IDs, the first iteration does almost all the work.
    """
    not_self_loop = col("a") != col("b")
    edges, edge_count = materialize_with_count(
        edges.select("a", "b").filter(not_self_loop)
    )
    contractions = []
    for seed in itertools.count():
        if edge_count <= edges_per_task:
            break
        num_partitions = math.ceil(edge_count / edges_per_task)
        mapping = materialize(
            _choose_representatives(
                edges.repartitionByRange(num_partitions, "a", "b"), seed
            )
        )
        contractions.append(mapping)
        previous = edges
        contracted = _relabel_nodes(_relabel_nodes(edges, "a", mapping), "b", mapping)
        edges, edge_count = materialize_with_count(
            contracted.filter(not_self_loop).distinct()
        )
        release(previous)

    labels = materialize(_choose_representatives(edges.coalesce(1), seed))
    release(edges)
    for mapping in reversed(contractions):
        previous = labels
        labels = materialize(_relabel_nodes(mapping, "leader", labels))
        release(previous, mapping)
    # Materialize so that Spark can either broadcast the IDs or split the skewed join keys.
    component_ids = materialize(
        labels.groupBy("leader").agg(F.min("node").alias("component"))
    )
    return labels.join(component_ids, "leader").select("node", "component")


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to a `leader`: the lowest-hash node connected to it within any partition."""

    def find_local_components(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        arrays = [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]
        if not arrays:
            return
        endpoints, hashes = np.concatenate(arrays, axis=1).reshape(2, -1)
        _, first_indices, inverse = np.unique(
            hashes, return_index=True, return_inverse=True
        )
        nodes, (left, right) = endpoints[first_indices], inverse.reshape(2, -1)
        parent = np.arange(len(nodes))
        while len(left):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, grandparent := parent[parent]):
                parent = grandparent
            unmerged = parent[left] != parent[right]
            left = parent[left[unmerged]]
            right = parent[right[unmerged]]
        yield pa.record_batch({"node": nodes, "leader": nodes[parent]})

    def hash_node(name: str) -> Column:
        # For a given seed, xxhash64 is collision-free on 64-bit integers.
        return xxhash64(lit(seed), col(name).cast("long"))

    return (
        edges.select("a", "b", hash_node("a"), hash_node("b"))
        .mapInArrow(find_local_components, "node long, leader long")
        .groupBy("node")
        .agg(min_by("leader", hash_node("leader")).alias("leader"))
    )


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace each node in `column` with its representative, leaving unmapped nodes unchanged."""
    lookup = mapping.select(col("node").alias(column), col("leader").alias("_leader"))
    relabeled = df.join(lookup, column, "left").withColumn(
        column, coalesce("_leader", column)
    )
    return relabeled.select(*df.columns)


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return the `root_id` and depth (`generation`) of each `id` that has a `parent_id`.

    The edges must be acyclic and should be materialized. Uses pointer jumping, which doubles
    the distance traversed in each iteration.
    """
    pointers = edges.select(
        "id", col("parent_id").alias("root_id"), lit(1).alias("generation")
    )
    current = pointers
    while True:
        previous = current
        current, moved_count = materialize_with_count(
            advance_root_pointers(pointers, pointers), col("moved")
        )
        release(previous)
        pointers = current.drop("moved")
        if not moved_count:
            return pointers


def advance_root_pointers(df: DataFrame, ancestors: DataFrame) -> DataFrame:
    """Advance each `root_id` to that ancestor's `root_id`, flagging updated rows as `moved`."""
    ancestor_roots = ancestors.select(
        col("id").alias("root_id"),
        col("root_id").alias("_root_id"),
        col("generation").alias("_generation"),
    )
    return (
        df.join(ancestor_roots, "root_id", "left")
        .withColumns(
            {
                "root_id": coalesce("_root_id", "root_id"),
                "generation": col("generation") + coalesce("_generation", lit(0)),
                "moved": col("_root_id").isNotNull(),
            }
        )
        .select(*df.columns, "moved")
    )
