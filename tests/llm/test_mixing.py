"""Tests for source mixing against hand-computed water-filling allocations."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, records, to_tuples
from tremorline.llm import mixing, queries
from tremorline.llm.frames import read_corpus

SOURCES_SCHEMA = "source_size long, weight double"


@pytest.mark.parametrize(
    ("sources", "budget", "targets"),
    [
        ([(10, 6.0), (100, 3.0), (890, 1.0)], None, [30, 300, 670]),
        ([(500, 1.0), (500, 3.0), (0, 5.0), (200, 0.0)], None, [300, 900, 0, 0]),
        ([(10, 1.0), (20, 1.0)], 10_000, [30, 60]),
    ],
)
def test_excess_budget_is_redistributed_until_no_source_exceeds_its_cap(
    spark, sources, budget, targets
):
    allocations = mixing.allocate_budget(table(spark, SOURCES_SCHEMA, sources), budget)
    assert [row.target for row in allocations.collect()] == pytest.approx(targets)


def test_mix_of_edge_case_documents_is_independent_of_partitioning(spark):
    rng = Random(1)
    sources = ["hot"] * 600 + ["é"] * 100 + ["Z"] * 5 + [None] * 100
    rows = [
        (n, "w " * rng.randint(1, 60), None, source, 0)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1 - n, text, None, "blank", 0) for n, text in enumerate(EDGE_CASE_TEXTS[:3])
    ]
    rows += [(None, "w " * 200_000, None, "hot", 0), rows[700]]
    documents = with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, rows), "copies", "document"
    )
    plan = queries.mix_plan(documents)
    assert_same_rows(queries.mix_plan(documents.repartition(7)), plan)

    actual = records(plan).fillna({"source": "none", "doc_id": -99})
    by_source = actual.groupby("source")
    sizes = by_source["size"].sum()
    targets = by_source.target.first()
    assert len(actual) == len(rows) and actual.copies.between(0, 3).all()
    assert targets.drop("hot").to_dict() == (3.0 * sizes.drop("hot")).to_dict()
    assert targets.sum() == pytest.approx(sizes.sum())

    mixed_df = mixing.apply_mix(documents, plan)
    assert mixed_df.columns == documents.columns
    expected = actual.groupby("doc_id").copies.sum()
    copies = Counter(records(mixed_df.select("doc_id")).doc_id.fillna(-99))
    assert copies == expected[expected > 0].to_dict()


def test_word_count_per_source_is_close_to_target(spark, sample_tables):
    documents = records(read_corpus(spark, sample_tables))
    actual = records(queries.source_mix(spark, sample_tables)).merge(documents)
    assert (
        actual["size"] == [len(text.encode().split()) for text in actual.text]
    ).all()
    sources = actual.groupby("source").agg({"target": "first", "taken": "sum"})
    weights = [i % 3 + 1 for i in range(len(sources))]
    expected_targets = [
        actual["size"].sum() * weight / sum(weights) for weight in weights
    ]
    assert sources.target.to_list() == pytest.approx(expected_targets)
    assert sources.taken.to_list() == pytest.approx(expected_targets, rel=0.05)


def test_seed_controls_partial_epoch_sample_and_empty_input_returns_no_rows(spark):
    sizes = table(
        spark, "doc_id long, source string, size long", [(n, "a", 1) for n in range(99)]
    )
    weights = table(spark, "source string, weight double", [("a", 1.0)])
    first, second = (
        dict(
            to_tuples(
                mixing.plan_mix(sizes, weights, 150, seed=seed).select(
                    "doc_id", "copies"
                )
            )
        )
        for seed in (0, 1)
    )
    assert first != second and Counter(first.values()) == Counter(second.values()) == {
        1: 48,
        2: 51,
    }
    assert queries.mix_plan(table(spark, DOCUMENTS_SCHEMA, [])).collect() == []
