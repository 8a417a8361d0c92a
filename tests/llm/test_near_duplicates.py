"""Tests for near-duplicate detection against brute force. The texts and edits are synthetic."""

from __future__ import annotations

import itertools
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    find_reference_components,
    create_corpus_df,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import assert_same_rows
from tremorline.llm import hyperminhash, near_duplicates, queries
from tremorline.llm.frames import read_corpus
from tremorline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tremorline.llm.tiles import link_within_groups


def build_shingles(text: str | None) -> set[tuple]:
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(1, len(words) - 4))
        if words
    }


def find_groups_brute_force(
    texts: dict[int, str | None], threshold_pct: int
) -> list[tuple]:
    shingles = {doc_id: build_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for (a, first), (b, second) in itertools.combinations(shingles.items(), 2)
        if 100 * min(len(first), len(second))
        >= threshold_pct * max(len(first), len(second), 1)
        and (100 + threshold_pct) * len(first & second)
        >= threshold_pct * (len(first) + len(second))
    ]
    component_ids = find_reference_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def apply_random_edits(rng: Random, original: list[str], num_edits: int) -> str:
    edited = list(original)
    for word in generate_words(rng, num_edits):
        edited[rng.randrange(len(edited))] = word
    return " ".join(edited)


def generate_hash_sets(count: int, size: int, seed: int) -> list[np.ndarray]:
    hashes = np.random.default_rng(seed).integers(
        2**64, size=(count, size), dtype=np.uint64
    )
    return list(np.sort(hashes))


@settings(database=None, deadline=None)
@given(
    st.lists(
        st.none() | st.text("aAbÉé \t\n\x0b\x0c\r\x1c\xa0"), min_size=2, max_size=4
    )
)
def test_hashing_preserves_shingle_overlap(texts):
    hash_sets = [
        set(hashes)
        for hashes in hyperminhash.shingle_sets(pa.array(["x", *texts])[1:], 5)
    ]
    for (first, a), (second, b) in itertools.product(zip(hash_sets, texts), repeat=2):
        assert len(first & second) == len(build_shingles(a) & build_shingles(b))


@pytest.mark.parametrize("size", [40, 2000])
def test_expected_collisions_match_observed_for_unrelated_sets(size):
    first, second = (
        hyperminhash.sketch(generate_hash_sets(500, size, seed)) for seed in (1, 2)
    )
    collisions = np.mean(
        [((row == second) & (row > 0)).sum(axis=1).mean() for row in first]
    )
    sizes = np.array([size])
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(sizes, sizes)[0], rel=0.15
    )


@pytest.mark.parametrize("union", [20, 200, 4000])
def test_sets_at_threshold_share_an_lsh_band_and_are_not_pruned(union):
    supersets = generate_hash_sets(400, union, seed=3)
    rng = np.random.default_rng(4)
    hash_sets = supersets + [
        np.sort(rng.choice(hashes, union * 17 // 20, replace=False))
        for hashes in supersets
    ]
    registers = hyperminhash.sketch(hash_sets)
    sizes = np.array([len(hashes) for hashes in hash_sets])
    keys = hyperminhash.compute_band_keys(
        registers, hyperminhash.choose_band_size(0.85)
    )
    left = np.arange(400)
    assert (keys[:400] == keys[400:]).any(axis=1).all()
    assert len(np.unique(keys[:400])) == keys[:400].size
    assert hyperminhash.may_reach(registers, sizes, left, left + 400, 0.85).all()
    assert not hyperminhash.may_reach(
        registers, sizes, left, np.roll(left, 1), 0.85
    ).any()


def test_sample_groups_match_brute_force(spark, sample_tables):
    texts = {
        row.doc_id: row.text for row in read_corpus(spark, sample_tables).collect()
    }
    expected = find_groups_brute_force(texts, 85)
    assert_same_rows(queries.near_duplicate_groups(spark, sample_tables), expected)


def test_clusters_chains_and_edge_cases_match_brute_force_with_small_tiles(spark):
    rng = Random(1)
    cluster_words, chain_words, threshold_words, long_text = (
        generate_words(rng, count) for count in (150, 400, 24, 200_000)
    )
    texts = [
        apply_random_edits(rng, cluster_words, rng.randrange(6)) for _ in range(250)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 6)]
    texts += [
        " ".join(threshold_words),
        " ".join(threshold_words[:21]),
        " ".join(threshold_words[4:]),
    ]
    texts += [
        *(apply_random_edits(rng, long_text, 50) for _ in range(2)),
        " ".join(long_text[:999]),
    ]
    texts += [*EDGE_CASE_TEXTS * 2, "ONE", "Émile", "émile", "a b", "a\tB\n", "b a"]
    rng.shuffle(texts)
    documents = with_conflicting_columns(create_corpus_df(spark, texts), "n_shingles")
    actual = find_near_duplicates(
        documents, 0.85, sketches_per_tile=16, shingles_per_tile=6000
    )
    assert_same_rows(actual, find_groups_brute_force(dict(enumerate(texts)), 85))


def test_texts_that_only_share_a_long_passage_are_never_compared(spark, monkeypatch):
    rng, group_sizes = Random(5), []
    passage = generate_words(rng, 160)
    originals = [passage + generate_words(rng, 45) for _ in range(300)]
    texts = [
        *map(" ".join, originals),
        *(" ".join(words[:-3]) for words in originals[:20]),
    ]

    def link_and_record(members, *args):
        group_sizes.extend(
            count for _, count in members.groupBy("group").count().collect()
        )
        return link_within_groups(members, *args)

    monkeypatch.setattr(near_duplicates, "link_within_groups", link_and_record)
    actual = find_near_duplicates(create_corpus_df(spark, texts), 0.85, 5, 16, 6000)
    assert_same_rows(actual, find_groups_brute_force(dict(enumerate(texts)), 85))
    assert group_sizes == [2] * 20


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    original = generate_words(Random(2), 200)
    texts = [" ".join(original), apply_random_edits(Random(3), original, 3), "other"]
    pairs = [
        (4, texts[0]),
        (4, texts[0]),
        (7, texts[1]),
        (8, texts[2]),
        (9, None),
        (None, "no id"),
    ]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(*pair, None, None, 0) for pair in pairs])
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert_same_rows(deduplicated_df.select("doc_id", "text"), [pairs[0], *pairs[3:]])
