"""Detect and redact credentials, including those inside nested encodings.

Each text is decoded breadth-first. Every layer in the queue is scanned and passed to all
decoders, and results not seen before are enqueued, until the queue is empty. A finding in any
layer is reported as the span of the original document that encodes it. No shuffle is required.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from tremorline.llm.decoding import ENCODING_HINT_PATTERN, DecodedLayer, inner_layers
from tremorline.llm.frames import annotate

MASK = "[REDACTED]"
UNDECODED = "undecoded"

# A document's decoded layers share a budget of SPARE_CHARS + _EXPANSION * len(text) characters.
SPARE_CHARS = 2**23
_EXPANSION = 32

_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "encodings": pa.list_(pa.string()),
    }
)

Finding = tuple[str, int, int, tuple[str, ...]]


@dataclass(frozen=True)
class Rule:
    """A detection rule for one kind of secret.

    Reports the leftmost matches of `pattern` whose capture `group` has at least `min_length`
    characters. `hint` is an RE2 prefilter that must match every text containing such a match.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str
    group: int = 0

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


_ASSIGNMENT = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?"""
RULES = (
    Rule("assign", _ASSIGNMENT + "([A-Za-z0-9+/_.=-]+)", 6, hint=_ASSIGNMENT, group=2),
    Rule("access", "AKIA[A-Z0-9]+", 20, hint="AKIA"),
    Rule("hex", "[0-9a-f]{24,}", 24, hint="[0-9a-f]{24}"),
)


def scan_text(
    text: str, rules: Sequence[Rule] = RULES, spare_chars: int = SPARE_CHARS
) -> list[Finding]:
    """Return (kind, start, end, encodings) for each secret, sorted by start, then rule order."""
    findings: dict[tuple[str, int, int], tuple[str, ...]] = {}
    queue = deque([DecodedLayer.of_document(text)])
    seen = set()
    char_budget = spare_chars + _EXPANSION * len(text)
    while queue:
        layer = queue.popleft()
        for rule in rules:
            for span in rule.spans(layer.text):
                findings.setdefault((rule.kind, *layer.origin(*span)), layer.encodings)
        for decoded in inner_layers(layer, char_budget):
            if not decoded.text:
                continue
            source_span = decoded.origin(0, len(decoded.text))
            content_hash = hashlib.blake2b(
                decoded.text.encode(errors="surrogatepass")
            ).digest()
            if (source_span, content_hash) in seen:
                continue
            seen.add((source_span, content_hash))
            if len(decoded.text) > char_budget:
                findings.setdefault((UNDECODED, *source_span), decoded.encodings)
            else:
                char_budget -= len(decoded.text)
                queue.append(decoded)
    kinds = [*(rule.kind for rule in rules), UNDECODED]
    sorted_spans = sorted(
        findings, key=lambda span: (span[1], kinds.index(span[0]), span[2])
    )
    return [(*span, findings[span]) for span in sorted_spans]


def find_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, spare_chars: int = SPARE_CHARS
) -> DataFrame:
    """Add a `secrets` column of findings in each full `text`, as end-exclusive code point spans.

    A finding's `encodings` lists its enclosing encodings, outermost first, and is empty for
    plaintext. Content that would exceed the document's decoding budget, such as a decompression
    bomb, is reported with the kind 'undecoded' rather than treated as clean.

    A null or empty text has no findings. Rows are scanned independently. An existing `secrets`
    column is replaced, and all others are preserved. Empty input produces empty output.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        findings: list[list[Finding]] = [[]] * len(texts)
        for row_idx in _find_candidate_rows(texts, rules):
            findings[row_idx] = scan_text(texts[row_idx].as_py(), rules, spare_chars)
        return pa.StructArray.from_arrays(
            [pa.array(findings, pa.list_(_FINDING))], ["secrets"]
        )

    return annotate(
        documents, col("text"), scan_batch, pa.struct({"secrets": pa.list_(_FINDING)})
    )


def redact_secrets(
    documents: DataFrame, rules: Sequence[Rule] = RULES, mask: str = MASK
) -> DataFrame:
    """Replace each merged span of findings in `text` with `mask`, preserving all rows and columns.

    Texts without findings, including nulls, are unchanged; only redacted texts are sent back from
    the Python worker. Each text is masked in a single pass, regardless of the number of findings.
    """
    output_type = pa.struct({"masked": pa.string()})

    def redact_batch(texts: pa.Array) -> pa.Array:
        masked: list[str | None] = [None] * len(texts)
        for row_idx in _find_candidate_rows(texts, rules):
            text = texts[row_idx].as_py()
            if findings := scan_text(text, rules):
                masked[row_idx] = mask.join(_split_around_findings(text, findings))
        return pa.StructArray.from_arrays(
            [pa.array(masked, pa.string())], type=output_type
        )

    rows = documents.select("text", struct("*").alias("row"))
    redacted = col("row").withField("text", coalesce("masked", "text")).alias("row")
    return (
        annotate(rows, col("text"), redact_batch, output_type)
        .select(redacted)
        .select("row.*")
    )


def _split_around_findings(text: str, findings: Sequence[Finding]) -> Iterator[str]:
    """Yield the text before, between and after the findings, merging overlapping spans."""
    cursor = 0
    for _, start, end, _ in findings:
        if start >= cursor:
            yield text[cursor:start]
        cursor = max(cursor, end)
    yield text[cursor:]


def _find_candidate_rows(texts: pa.Array, rules: Sequence[Rule]) -> np.ndarray:
    """Return the indices of rows that a rule or decoder could match, in one native regex pass."""
    pattern = "|".join([ENCODING_HINT_PATTERN, *(f"(?:{rule.hint})" for rule in rules)])
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_numpy()
