"""Tests for graph search and embedding deduplication against brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.support import find_reference_components, table, with_conflicting_columns
from tests.support import assert_same_rows, records
from tremorline.llm import graph_search, queries
from tremorline.llm.embedding_duplicates import find_embedding_duplicates
from tremorline.llm.graph_search import build_index, search
from tremorline.llm.neighbour_graph import NNDescentConfig, build_graph
from tremorline.llm.vectors import deduplicate_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, math.nan],
    [-math.inf, 1.0],
]


def create_embeddings_df(spark, vectors, labels=None):
    labels = labels or [0] * len(vectors)
    return table(
        spark, EMBEDDINGS_SCHEMA, list(zip(range(len(vectors)), vectors, labels))
    )


def compute_cosine_matrix(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T - 9 * np.eye(len(vectors))


def test_nn_descent_finds_neighbours_from_random_initialization(spark):
    vectors = np.random.default_rng(1).normal(size=(1500, 5))
    random_init_config = NNDescentConfig(neighbours=10, trees=0, leaf_size=16)
    graph = build_graph(
        deduplicate_vectors(create_embeddings_df(spark, vectors.tolist())),
        random_init_config,
    )
    exact_neighbours = np.argsort(-compute_cosine_matrix(vectors), axis=1)[:, :10]
    adjacency_lists = graph.select("id", "near.id").collect()
    hits = [
        np.isin(neighbours, exact_neighbours[node]).sum()
        for node, neighbours in adjacency_lists
    ]
    assert len(hits) == len(vectors) and np.mean(hits) >= 9.5


def test_search_widens_beam_until_min_recall_is_met(spark):
    vectors = (
        np.random.default_rng(2).normal(size=(2000, 24)) * np.arange(1, 2001)[:, None]
    )
    embeddings_df = create_embeddings_df(spark, vectors.tolist())
    cosines = compute_cosine_matrix(vectors)
    index = build_index(
        embeddings_df.filter("vec_id >= 60"),
        NNDescentConfig(neighbours=8, trees=2, leaf_size=256),
    )
    queries_df = embeddings_df.filter("vec_id < 60").withColumn(
        "query_id", col("vec_id")
    )
    results = records(
        search(index, queries_df, 5, beam=16, min_recall=0.93).orderBy(
            "query_id", "rank"
        )
    )

    assert results["rank"].to_list() == [1, 2, 3, 4, 5] * 60
    assert results.score.to_list() == pytest.approx(
        cosines[results.query_id, results.vec_id], abs=1e-12
    )
    fifth_best_scores = np.sort(cosines[:60, 60:], axis=1)[:, -5]
    recall = (results.score >= fifth_best_scores[results.query_id] - 1e-12).mean()
    assert recall >= 0.93 and set(results.recall) == {recall}


def test_search_deduplicates_queries_and_varies_entry_points(spark, monkeypatch):
    vectors = np.random.default_rng(5).normal(size=(400, 6))
    index = build_index(
        create_embeddings_df(spark, vectors.tolist()).filter("vec_id >= 40")
    )
    query_vector_ids = [*range(40), *[0] * 500, *[77] * 500]
    queries_df = create_embeddings_df(
        spark, vectors[query_vector_ids].tolist()
    ).withColumn("query_id", col("vec_id"))
    frontiers, original_step = [], graph_search._step

    def spy_step(walks, *args):
        frontiers.append([row.open for row in walks.select("open").collect()])
        return original_step(walks, *args)

    monkeypatch.setattr(graph_search, "_step", spy_step)
    actual_df = search(index, queries_df, 3, exclude_own_row=True).select(
        "query_id", "rank", "vec_id"
    )
    assert len(frontiers[0]) == 41 and len({node for (node,) in frontiers[0]}) > 30

    cosines = compute_cosine_matrix(vectors) + 9 * np.eye(len(vectors))
    expected = []
    for query_id, vector_id in enumerate(query_vector_ids):
        nearest = [
            n
            for n in (40 + np.argsort(-cosines[vector_id, 40:])[:4]).tolist()
            if n != query_id
        ]
        expected += [(query_id, rank, n) for rank, n in enumerate(nearest[:3], start=1)]
    assert_same_rows(actual_df, expected)


def test_nearest_vectors_breaks_ties_by_id_and_skips_invalid_vectors(spark, tmp_path):
    rows = [(100 + n, [2.0 ** (n % 3), 0.0], None) for n in range(45)]
    rows += [
        (0, [3.0, 4.0], 1),
        (0, [3.0, 4.0], 1),
        (7, [0.0, 1e300], 1),
        (None, [3.0, 4.0], 1),
    ]
    rows += [(50, [1.0, 0.0, 0.0], 1), (51, [-1.0, 0.0, 0.0], 1)]
    rows += [(1000 + 50 * n, vector, 1) for n, vector in enumerate(INVALID_VECTORS)]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows), "unit"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    expected = [(50, 1, 51, -1.0), (0, 1, 7, 0.8)]
    expected += [(0, rank, 98 + rank, 0.6) for rank in range(2, 6)]
    expected += [(100, rank, 100 + rank, 1.0) for rank in range(1, 6)]
    assert_same_rows(
        queries.nearest_vectors(spark, str(tmp_path)).drop("recall"), expected
    )


def test_duplicate_pairs_chains_and_clusters_match_brute_force(spark):
    rng = np.random.default_rng(3)
    base_vectors, (centre_a, centre_b, centre_c, offset) = rng.normal(
        size=(900, 32)
    ), rng.normal(size=(4, 32))

    def sample_around(centre: np.ndarray, count: int, noise: float) -> np.ndarray:
        return centre + noise * rng.normal(size=(count, 32))

    chain = [
        math.cos(step / 4) * base_vectors[0] + math.sin(step / 4) * base_vectors[1]
        for step in range(12)
    ]
    # Two dense, connected clusters, a sparse one, and one that fits in a longer neighbour list.
    clusters = [
        sample_around(centre_a, 300, 0.03),
        sample_around(centre_a + 0.33 * offset, 90, 0.03),
    ]
    clusters += [sample_around(centre_b, 200, 0.25), sample_around(centre_c, 30, 0.1)]
    parts = [
        base_vectors,
        sample_around(base_vectors[:80], 80, 0.35),
        chain,
        *clusters,
        [base_vectors[5]] * 70,
    ]
    vectors = rng.permutation(np.concatenate(parts))
    labels = rng.choice([0, 0, 0, 0, 1, None], len(vectors))
    same_label = (labels[:, None] == labels) & np.not_equal(labels, None)
    adjacency = (compute_cosine_matrix(vectors) >= 0.93) & same_label
    component_ids = find_reference_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, int(links.sum()), component_ids[n], component_ids[n] == n, 1.0)
        for n, links in enumerate(adjacency)
    ]

    embeddings_df = create_embeddings_df(spark, vectors.tolist(), labels.tolist())
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, label="label", vectors_per_tile=64),
        expected,
    )


def test_raises_when_graph_fails_recall_check(spark):
    vectors = np.random.default_rng(4).normal(size=(200, 32))
    embeddings_df = create_embeddings_df(
        spark, np.concatenate([vectors, vectors + 0.1]).tolist()
    )
    low_recall_config = NNDescentConfig(
        neighbours=1, trees=0, leaf_size=4, settled_share=1.0
    )
    with pytest.raises(RuntimeError, match="did not reach a recall"):
        find_embedding_duplicates(embeddings_df, descent=low_recall_config, attempts=2)


def test_links_duplicate_rows_but_not_invalid_or_incomparable_vectors(spark):
    rows = [(n, vector, 1) for n, vector in enumerate(INVALID_VECTORS * 2)]
    rows += [(20, [1.0, 0.0], None), (21, [1.0, 0.0], None)]
    rows += [(22, [1.0, 0.0, 0.0], 1), (None, [1.0], 1)]
    duplicates = [(30, [1.0, 0.0], 1), (30, [1.0, 0.0], 1), (31, [5.0, -0.0], 1)]
    embeddings_df = with_conflicting_columns(
        table(spark, EMBEDDINGS_SCHEMA, rows + duplicates), "n_links"
    )
    expected = [(n, 0, n, True) for n, _, _ in rows] + [
        (n, 2, 30, n == 30) for n, _, _ in duplicates
    ]
    assert_same_rows(
        find_embedding_duplicates(embeddings_df, label="label").drop("recall"), expected
    )


@pytest.mark.parametrize("query", [queries.nearest_vectors, queries.embedding_groups])
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    table(spark, EMBEDDINGS_SCHEMA, []).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert query(spark, str(tmp_path)).collect() == []
