"""Tests for chunking against the reference tokenizer, and bin packing against naive best fit."""

from __future__ import annotations

import os
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    fail_first_task_attempt,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tremorline.llm import packing, queries
from tremorline.llm.frames import read_corpus
from tremorline.llm.tokens import DEFAULT_VOCABULARY, TextEncoder

FRAGMENTS = [*" \n\t\r\x85\xa0\x1f", *"aéà語1.,!", "  ", "the", "'s", "<|endoftext|>"]
FRAGMENTS += ["\N{IDEOGRAPHIC SPACE}", "\N{VOLCANO}"]


def read_tokenizer_file(name: str = DEFAULT_VOCABULARY) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer_file())


@pytest.mark.parametrize("name", [DEFAULT_VOCABULARY, "word_bpe_49k.json"])
def test_encoder_matches_full_text_tokenization(name):
    encoder = TextEncoder(read_tokenizer_file(name))
    reference = Tokenizer.from_str(read_tokenizer_file(name))

    @settings(database=None, deadline=None, max_examples=300)
    @given(
        st.lists(
            st.none() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=4
        )
    )
    def assert_ids_match(texts):
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            reference.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected

    assert_ids_match()


@settings(database=None, deadline=None)
@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 4))
def test_bitset_best_fit_matches_linear_search_of_open_bins(lengths, max_open_bins):
    bins = packing.BestFitBins(12, max_open_bins)
    free_space = {}
    next_bin_id = 0
    for length in lengths:
        # Break ties between equally full bins by choosing the most recently used.
        candidates = [
            bin_id for bin_id in reversed(free_space) if free_space[bin_id] >= length
        ]
        if not candidates:
            if len(free_space) == max_open_bins and length < 12:
                del free_space[min(reversed(free_space), key=free_space.get)]
            candidates, free_space[next_bin_id], next_bin_id = (
                [next_bin_id],
                12,
                next_bin_id + 1,
            )
        best_bin = min(candidates, key=free_space.get)
        assert bins.place(length) == (best_bin, 12 - free_space[best_bin])
        if remaining := free_space.pop(best_bin) - length:
            free_space[best_bin] = remaining


def test_sample_packing_is_lossless_efficient_and_contiguous(
    spark, sample_tables, tokenizer
):
    packed = queries.packed_pieces(spark, sample_tables).toArrow()
    expected = []
    for document in read_corpus(spark, sample_tables).collect():
        ids = np.array(
            [*tokenizer.encode(document.text, add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, end in enumerate(reversed(range(len(ids), 0, -1024))):
            start = max(0, end - 1024)
            piece_tokens = ids[start:end]
            expected.append(
                (
                    document.doc_id,
                    piece,
                    start,
                    len(piece_tokens),
                    zlib.crc32(piece_tokens),
                )
            )
    assert_same_rows(packed.drop_columns(["sequence_id", "offset"]), expected)

    actual = packed.to_pandas().sort_values(["sequence_id", "offset"])
    ends = actual.groupby("sequence_id").length.cumsum()
    assert (ends - actual.length == actual.offset).all() and ends.max() == 1024
    assert actual.sequence_id.nunique() <= 1.02 * actual.length.sum() / 1024


def test_only_first_piece_of_a_document_may_be_short(spark, tmp_path, tokenizer):
    piece_lengths = [
        [1],
        [1023],
        [1024],
        [1, 1024],
        [1023, 1024],
        [1024, 1024],
        [452, 1024, 1024],
    ]
    # Synthetic texts: each " a" is one token, and the EOS token adds one more.
    texts = [" a" * (sum(lengths) - 1) or None for lengths in piece_lengths]
    create_corpus_df(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, (text, lengths) in enumerate(zip(texts, piece_lengths)):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        for piece, length in enumerate(lengths):
            start = sum(lengths[:piece])
            expected.append(
                (doc_id, piece, start, length, zlib.crc32(ids[start : start + length]))
            )
    packed = queries.packed_pieces(spark, str(tmp_path))
    assert_same_rows(packed.drop("sequence_id", "offset"), expected)


def test_edge_case_documents_round_trip_through_sequences(spark, tokenizer):
    texts = [*EDGE_CASE_TEXTS, "word " * 50_000, "x" * 3000]
    documents = with_conflicting_columns(
        create_corpus_df(spark, texts).union(create_corpus_df(spark, texts[:5])),
        "piece",
    )
    pieces = with_conflicting_columns(
        packing.chunk_documents(documents, capacity=16), "offset", "stream"
    )
    packed = packing.pack_pieces(pieces, streams=4, capacity=16, open_bins=2)
    retried_df = fail_first_task_attempt(pieces.drop("a.b").repartition(3))
    assert_same_rows(packing.pack_pieces(retried_df, 4, 16, 2), packed.drop("a.b"))

    actual = []
    for sequence in packing.assemble_sequences(packed).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) <= 16
        actual += [
            (p.doc_id, p.start, ids[p.offset : p.offset + p.length])
            for p in sequence.pieces
        ]
    expected = []
    for doc_id, text in [*enumerate(texts), *enumerate(texts[:5])]:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        expected += [
            (doc_id, start, ids[start : start + 16]) for start in range(0, len(ids), 16)
        ]
    assert sorted(actual) == sorted(expected)


def test_empty_corpus_returns_no_pieces_and_invalid_lengths_raise(spark):
    empty_df = create_corpus_df(spark, [])
    assert packing.pack_pieces(
        packing.chunk_documents(empty_df), packing.choose_stream_count(empty_df)
    ).isEmpty()
    for length in (1025, None):
        pieces = table(
            spark, "doc_id long, piece int, length long", [(None, 0, length)]
        )
        with pytest.raises(Exception, match=f"cannot have {length} of 1024"):
            packing.pack_pieces(pieces, streams=1).collect()
