"""Tests for shard round trips and shuffle uniformity."""

from __future__ import annotations

import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    fail_first_task_attempt,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records
from tremorline.llm import frames, queries, sharding
from tremorline.llm.frames import read_corpus


def assert_balanced_and_contiguous(actual, num_shards: int) -> None:
    slots_by_shard = [
        sorted(actual.slot[actual.shard == shard]) for shard in range(num_shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(actual)
        and np.ptp([len(slots) for slots in slots_by_shard]) <= 1
    )


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(1)
    permutation_counts = Counter(
        tuple(sharding.fisher_yates(3, rng)) for _ in range(6000)
    )
    assert list(permutation_counts.values()) == pytest.approx([1000] * 6, rel=0.1)


def test_sample_round_trips_through_balanced_shards(spark, sample_tables):
    documents = records(read_corpus(spark, sample_tables))
    actual = records(queries.shuffled_shards(spark, sample_tables)).merge(documents)
    assert len(actual) == len(documents)
    assert (actual["size"] == [len(text.encode()) + 1 for text in actual.text]).all()
    assert (
        actual.text_crc32 == [zlib.crc32(text.encode()) for text in actual.text]
    ).all()
    assert_balanced_and_contiguous(actual, 8)


def test_multi_bucket_shuffle_is_deterministic_and_distributes_duplicates(spark):
    documents = create_corpus_df(
        spark, ["copy"] * 1000 + [str(number) for number in range(2003)]
    )
    sharded_df = sharding.shuffle_into_shards(documents, 5, bucket_bytes=30_000)
    retried_df = fail_first_task_attempt(documents.repartition(3))
    assert_same_rows(
        sharding.shuffle_into_shards(retried_df, 5, bucket_bytes=30_000), sharded_df
    )

    actual = records(sharded_df).sort_values("doc_id")
    assert_balanced_and_contiguous(actual, 5)
    assert actual.shard[:1000].value_counts().to_list() == pytest.approx(
        [200] * 5, rel=0.2
    )
    reseeded = records(sharding.shuffle_into_shards(documents, 5, seed=-1)).sort_values(
        "doc_id"
    )
    correlations = np.corrcoef(
        [actual.doc_id, actual.slot, actual.shard, reseeded.slot]
    )
    assert np.abs(correlations - np.eye(4)).max() < 0.08


@pytest.mark.parametrize("count", [0, 3, 11])
def test_edge_case_rows_are_written_in_slot_order(spark, folder, count):
    texts = [*EDGE_CASE_TEXTS, "long " * 10**6, "same", "same"]
    rows = [(min(n, 7), text, None, None, None) for n, text in enumerate(texts)]
    rows = [*rows, *[(None,) * 5] * 2][:count]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "slot", "identity"
    )
    written_df = sharding.write_shards(
        sharding.shuffle_into_shards(documents, 4), folder.path
    )
    assert_same_rows(written_df.drop("shard", "slot"), documents.drop("slot"))
    assert_balanced_and_contiguous(records(written_df.select("shard", "slot")), 4)
    for part_file in Path(folder.path).glob("shard=*/part-*"):
        assert (
            pq.read_table(part_file, columns=["slot"])
            .to_pandas()
            .slot.is_monotonic_increasing
        )


@pytest.mark.parametrize("shared_id", [7, None])
def test_rows_sharing_an_id_are_distributed_evenly(spark, shared_id):
    rows = [(n, str(n), None, None, None) for n in range(10, 2010)]
    documents = table(
        spark, DOCUMENTS_SCHEMA, rows + [(shared_id, "copy", None, None, None)] * 1000
    )
    sharded_df = sharding.shuffle_into_shards(documents, 5, bucket_bytes=10_000)
    repartitioned_df = sharding.shuffle_into_shards(
        documents.repartition(3), 5, bucket_bytes=10_000
    )
    assert_same_rows(repartitioned_df, sharded_df)

    actual = records(sharded_df)
    assert_balanced_and_contiguous(actual, 5)
    duplicates_per_shard = actual.shard[actual.text == "copy"].value_counts()
    assert duplicates_per_shard.to_list() == pytest.approx([200] * 5, rel=0.2)


def test_upsampled_copies_are_assigned_to_shards_independently(spark):
    documents = create_corpus_df(spark, map(str, range(1500)))
    actual = records(
        sharding.shuffle_into_shards(documents.union(documents), 5, bucket_bytes=10_000)
    )
    in_same_shard = actual.groupby("doc_id").shard.nunique() == 1
    assert len(actual) == 3000 and in_same_shard.mean() == pytest.approx(
        1 / 5, abs=0.04
    )


def test_order_is_unchanged_with_multiple_buckets_per_task(spark, monkeypatch):
    documents = create_corpus_df(spark, map(str, range(1000)))
    expected = sharding.shuffle_into_shards(documents, bucket_bytes=10_000)
    monkeypatch.setattr(frames, "_MOST_TASKS", 2)
    assert_same_rows(
        sharding.shuffle_into_shards(documents, bucket_bytes=10_000), expected
    )
