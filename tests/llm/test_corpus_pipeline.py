"""End-to-end pipeline tests with known inputs. The texts and the credential are synthetic."""

from __future__ import annotations

import base64
from collections import Counter
from random import Random

import corpus_pipeline
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    table,
    with_conflicting_columns,
    generate_words,
)
from tests.support import records
from tremorline.session import materialize


def test_each_stage_applies_its_changes_and_keeps_clean_documents(spark):
    rng = Random(1)
    clean_texts = [" ".join(generate_words(rng, 80, "aeiklmnst")) for _ in range(40)]
    encoded_secret = base64.b64encode(b"password=made-up-value").decode()
    texts = [
        *clean_texts[:39],
        f"{clean_texts[39]} {encoded_secret}",
        clean_texts[0],
        f"{clean_texts[1]} tail",
        *EDGE_CASE_TEXTS[:4],
    ]
    sources = ["small", None, *["large"] * (len(texts) - 2)]
    rows = [
        (n, text, "xx" if n % 9 else None, sources[n], -1)
        for n, text in enumerate(texts)
    ]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]]))
    results = {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, ""))
        results[name] = records(docs).sort_values("doc_id")

    assert results["language_id"].doc_id.to_list() == sorted([*range(42), 5])
    assert results["near_duplicates"].doc_id.to_list() == list(range(40))
    redacted_text = f"{clean_texts[39]} [REDACTED]"
    assert results["secret_scan"].text.to_list() == [*clean_texts[:39], redacted_text]
    assert results["secret_scan"].n_chars.to_list() == [-1] * 39 + [len(redacted_text)]
    copies = Counter(results["source_mix"].doc_id)
    assert (copies[0], copies[1], copies.total()) == (3, 3, 40)
    assert Counter(results["packing"].doc_id) == copies


def test_empty_corpus_returns_no_pieces(spark, tmp_path):
    table(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
