"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import zlib
from random import Random

import numpy as np
import pytest

from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    create_corpus_df,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import records, to_tuples
from tremorline.llm import language, queries
from tremorline.llm.frames import read_corpus

ALPHABETS = {"latin": "aaeeiklmnst", "greek": "αβγδεοσ", "vowels": "aeiouuylm"}


def generate_text(lang: str, count: int) -> str:
    return " ".join(generate_words(Random(count), count, ALPHABETS[lang]))


@pytest.fixture(scope="module")
def model(spark) -> language.LanguageModel:
    rows = [
        (generate_text(lang, 300 + i), lang) for lang in ALPHABETS for i in range(20)
    ]
    rows += [
        (None, "latin"),
        ("123", "digits"),
        (generate_text("greek", 50), None),
        rows[0],
    ]
    return language.train_model(table(spark, "text string, lang string", rows))


def test_predicts_language_of_held_out_documents(spark, sample_tables):
    documents = records(read_corpus(spark, sample_tables))
    predictions = records(queries.language_predictions(spark, sample_tables)).merge(
        documents
    )
    assert len(predictions) == len(documents) and predictions.score.between(0, 1).all()
    assert (
        predictions.held_out
        == [zlib.crc32(b"%d" % n) % 4 == 2 for n in predictions.doc_id]
    ).all()
    assert (predictions.lang == predictions.lang_pred)[
        predictions.held_out
    ].mean() >= 0.98


def test_held_out_labels_do_not_leak_into_training(spark, tmp_path):
    labels = ["secret" if zlib.crc32(b"%d" % n) % 4 == 2 else "open" for n in range(40)]
    texts = {"secret": generate_text("greek", 30), "open": generate_text("latin", 30)}
    rows = [(doc_id, texts[label], label, "", 0) for doc_id, label in enumerate(labels)]
    table(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert set(
        records(queries.language_predictions(spark, str(tmp_path))).lang_pred
    ) == {"open"}


def test_estimates_mixed_language_proportions_from_full_text(spark, model):
    mixes = [
        {"latin": 400},
        {"vowels": 300, "latin": 700},
        {"greek": 200, "latin": 300, "vowels": 500},
        {"latin": 40_000, "greek": 160_000},
    ]
    texts = [" ".join(generate_text(*part) for part in mix.items()) for mix in mixes]
    predictions = (
        language.identify_languages(create_corpus_df(spark, texts), model)
        .drop("text")
        .collect()
    )
    for row, mix in zip(sorted(predictions), mixes):
        proportions = {lang: count / sum(mix.values()) for lang, count in mix.items()}
        assert dict(row.languages) == pytest.approx(proportions, abs=0.03)
        assert row.lang_pred == max(mix, key=mix.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.03)
    high_penalty_row = language.identify_languages(
        create_corpus_df(spark, texts[1:2]), model, penalty=1e6
    ).first()
    assert dict(high_penalty_row.languages) == {"latin": 1.0}


def test_texts_without_letters_are_undetermined_and_rejected(spark, model):
    assert model.languages == ("greek", "latin", "vowels")
    documents = with_conflicting_columns(
        create_corpus_df(
            spark, [*EDGE_CASE_TEXTS[:4], *[generate_text("greek", 9).upper()] * 2]
        )
    )
    predictions = language.identify_languages(documents, model).orderBy("doc_id")
    assert (
        to_tuples(predictions.select("lang_pred", "score"))
        == [("und", 0)] * 4 + [("greek", 1)] * 2
    )
    filtered_df = language.filter_by_language_score(documents, model)
    assert filtered_df.columns == documents.columns and sorted(
        records(filtered_df).doc_id
    ) == [4, 5]


def test_out_of_vocabulary_letters_lower_the_score(spark, model):
    unknown_text = " ".join(generate_words(Random(1), 300, "абвгдежик"))
    texts = [
        unknown_text,
        f"{generate_text('latin', 100)} {unknown_text}",
        f"{unknown_text} {generate_text('latin', 900)}",
    ]
    predictions = (
        language.identify_languages(create_corpus_df(spark, texts), model)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.score for row in predictions] == pytest.approx(
        [0, 0.25, 0.75], abs=0.05
    )
    assert predictions[0].lang_pred in model.languages
    assert [row.lang_pred for row in predictions[1:]] == ["latin"] * 2
    assert records(
        language.filter_by_language_score(create_corpus_df(spark, texts), model)
    ).doc_id.to_list() == [2]


def test_model_trained_on_empty_corpus_predicts_undetermined(spark):
    empty_model = language.train_model(create_corpus_df(spark, []))
    assert (
        language.identify_languages(create_corpus_df(spark, ["words"]), empty_model)
        .first()
        .lang_pred
        == "und"
    )
    assert (
        language.identify_languages(create_corpus_df(spark, []), empty_model).collect()
        == []
    )


def test_expectation_maximization_matches_grid_search():
    likelihoods = np.random.default_rng(1).random((60, 2)) ** 6
    proportions, log_likelihood = language.fit_proportions(
        likelihoods, np.array([60]), np.ones((1, 2), bool)
    )
    grid = np.linspace(0, 1, 1001)
    grid_scores = np.log(likelihoods @ [grid, 1 - grid]).sum(axis=0)
    assert (proportions[0, 0], log_likelihood[0]) == pytest.approx(
        (grid[grid_scores.argmax()], grid_scores.max()), abs=3e-3
    )
