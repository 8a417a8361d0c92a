"""Tests for secret scanning against reference regexes and encoders. All credentials are fake."""

from __future__ import annotations

import base64
import bz2
import gzip
import hashlib
import itertools
import lzma
import re
import zlib

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from tremorline.llm import decoding, queries, secret_scan
from tremorline.llm.frames import read_corpus
from tremorline.llm.secret_scan import scan_text

FAKE_AWS_KEY = "AKIA" + "EXAMPLE0" * 2

ENCODERS = {
    "url": lambda data: b"".join(b"%%%02X" % byte for byte in data),
    "unicode": lambda data: b"".join(b"\\u%04x" % byte for byte in data),
    "base64": base64.b64encode,
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.compress,
}

FRAGMENTS = [
    "token",
    "API_key",
    "pa\N{LATIN SMALL LETTER LONG S}swd",
    "=",
    ": ",
    '"',
    " ",
    "é",
]
FRAGMENTS += ["AKIA", "ABCD1234", "0123abcd", "ab", "%41", "\\", "\N{VOLCANO}"]


def find_reference_spans(text: str) -> list[tuple[str, int, int]]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def passes_prefilter(text: str) -> bool:
    return (
        len(secret_scan._find_candidate_rows(pa.array([text]), secret_scan.RULES)) == 1
    )


@settings(database=None, deadline=None, max_examples=500)
@given(st.lists(st.sampled_from(FRAGMENTS), min_size=3, max_size=30).map("".join))
def test_plaintext_findings_match_reference_regexes(text):
    findings = scan_text(text)
    assert [
        finding[:3] for finding in findings if not finding[3]
    ] == find_reference_spans(text)
    assert passes_prefilter(text) or not findings


@pytest.mark.parametrize("outer", ["url", "unicode", "base64"])
def test_detects_key_under_three_encoding_layers(outer):
    for middle, inner in itertools.product(ENCODERS, repeat=2):
        blob = ENCODERS[outer](
            ENCODERS[middle](ENCODERS[inner](f"({FAKE_AWS_KEY})".encode()))
        ).decode()
        text = f"\N{VOLCANO} {blob} end"
        spans = [
            (start, end) for kind, start, end, _ in scan_text(text) if kind == "access"
        ]
        assert passes_prefilter(text) and spans, (middle, inner)
        assert all(2 <= start < end <= 2 + len(blob) for start, end in spans)


@pytest.mark.parametrize(
    ("before", "secret", "after", "encodings"),
    [
        ("a%20b ", "token%253Dabcdef", "%20c", ("url", "url")),
        ("x ", "&#65;" + FAKE_AWS_KEY[1:], " y", ("unicode",)),
        (
            "",
            "token\N{FULLWIDTH EQUALS SIGN}abc\N{ZERO WIDTH SPACE}def",
            "",
            ("unicode",),
        ),
        (
            "path/Li4uLi4u",
            base64.b64encode(f"{FAKE_AWS_KEY}X".encode()).decode(),
            "Li4u",
            ("base64",),
        ),
        ("", "QUtJQUVYQU1QTEUw\nRVhBTVBMRTA=", ".", ("base64",)),
    ],
)
def test_span_covers_exactly_the_encoded_secret(before, secret, after, encodings):
    ((_, *actual),) = scan_text(before + secret + after)
    assert actual == [len(before), len(before + secret), encodings]
    assert passes_prefilter(before + secret + after)


def test_decoding_cycle_terminates_and_decompression_bomb_is_reported(monkeypatch):
    gzip_bomb = base64.b64encode(gzip.compress(gzip.compress(b" " * 10**7))).decode()
    assert {finding[0] for finding in scan_text(gzip_bomb, spare_chars=10**5)} == {
        "undecoded"
    }

    def reverse_layer(
        layer: decoding.DecodedLayer, budget: int
    ) -> list[decoding.DecodedLayer]:
        return [
            decoding.DecodedLayer(
                layer.text[::-1], layer.starts, layer.ends, ("reversed",)
            )
        ]

    monkeypatch.setattr(secret_scan, "inner_layers", reverse_layer)
    assert scan_text(FAKE_AWS_KEY[::-1]) == [("access", 0, 20, ("reversed",))]


def test_sample_spans_equal_plaintext_reference_matches(spark, sample_tables):
    expected = []
    for document in read_corpus(spark, sample_tables).collect():
        spans = find_reference_spans(document.text)
        serialized_spans = ",".join("%s:%d:%d" % span for span in spans)
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        digest = hashlib.sha256(serialized_spans.encode()).hexdigest()
        expected.append((document.doc_id, *counts, digest, serialized_spans))
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.secret_spans(spark, sample_tables), expected)


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    long_text = "clean words " * 300_000
    expected_by_text = {
        **dict(zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS)),
        f"\N{VOLCANO} token={'ab12' * 8} and {FAKE_AWS_KEY}.": "\N{VOLCANO} [REDACTED] and [REDACTED].",
        long_text
        + ENCODERS["url"](FAKE_AWS_KEY.encode()).decode(): long_text
        + "[REDACTED]",
    }
    documents = with_conflicting_columns(
        create_corpus_df(spark, [*expected_by_text, *expected_by_text]), "secrets"
    )
    redacted_df = secret_scan.redact_secrets(documents)
    assert redacted_df.columns == documents.columns
    assert dict(to_tuples(redacted_df.select("doc_id", "text"))) == dict(
        enumerate([*expected_by_text.values()] * 2)
    )
    assert secret_scan.find_secrets(create_corpus_df(spark, [])).collect() == []


def test_redacts_every_key_in_a_long_log(spark):
    log, expected = (
        f"é request with {key}.\n" * 20_000 for key in (FAKE_AWS_KEY, secret_scan.MASK)
    )
    assert (
        secret_scan.redact_secrets(create_corpus_df(spark, [log])).first().text
        == expected
    )
