"""Format conversations for training, with loss masks, attachments and token counts."""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tremorline.llm.batches import lengths_to_offsets
from tremorline.llm.chat_template import (
    Flattener,
    MediaTokenRates,
    Part,
    parse_turns,
    unescape,
)
from tremorline.llm.tokens import SLICE_BYTES, TextEncoder, broadcast_encoder

TURNS_PER_SECTION = 1024
SEGMENT_CHARS = 2**20

_SPAN_FIELDS = {"start": pa.int64(), "end": pa.int64()}
_ATTACHMENT_TYPE = pa.struct(
    {"type": pa.string(), "uri": pa.string(), "tokens": pa.int64(), **_SPAN_FIELDS}
)
_SEGMENT_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "section": pa.int64(),
        "segment": pa.int64(),
        "n_turns": pa.int64(),
        "text": pa.string(),
        "loss_spans": pa.list_(pa.struct(_SPAN_FIELDS)),
        "attachments": pa.list_(_ATTACHMENT_TYPE),
        "n_tokens": pa.int64(),
    }
)
_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
        "n_attachments": pa.int64(),
        "n_tokens": pa.int64(),
    }
)


def text_parts(text: Column) -> Column:
    """Build the `parts` array for a text-only turn."""
    return array(
        struct(lit("text").alias("type"), coalesce(text, lit("")).alias("text"))
    )


def format_conversations(
    turns: DataFrame,
    vocabulary: str | None = None,
    rates: MediaTokenRates = MediaTokenRates(),
    turns_per_section: int = TURNS_PER_SECTION,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Apply the chat template to rows of `conv_id`, `turn`, `role` and `parts` (`Part` structs).

    Returns the formatted `text`, `loss_spans` covering the assistant's text, `attachments` in
    placeholder order, and `n_tokens` after placeholder expansion. Span offsets are in code points.

    A conversation normally produces one row. Very long ones are distributed across tasks in
    sections of `turns_per_section` turn numbers. Within a section, a new segment starts at the
    next turn boundary once `segment_chars` is reached. Turns are never split, and ordering by
    `section` and `segment` reconstructs the conversation.

    Null roles, texts and parts are treated as empty, and null ids form one conversation. Turns
    with a null number sort last; ties and duplicates are retained, ordered by role and parts. A
    part of unknown type is treated as a document if it has a uri, otherwise as text. Missing or
    invalid media sizes fall back to `rates`. Other columns are ignored, and empty input produces
    empty output.
    """
    encoder = broadcast_encoder(turns.sparkSession, vocabulary)

    def format_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_chars = [], 0
        for key, flattener in _flatten(_iter_rows(batches), rates, segment_chars):
            buffer.append((key, flattener))
            buffered_chars += flattener.chars
            if buffered_chars >= SLICE_BYTES:
                yield _build_segment_batch(buffer, encoder.value)
                buffer, buffered_chars = [], 0
        if buffer:
            yield _build_segment_batch(buffer, encoder.value)

    sorted_turns = (
        turns.select(
            col("conv_id").cast("long"),
            _section_index(turns_per_section),
            "turn",
            coalesce("role", lit("")).alias("role"),
            "parts",
        )
        .repartition("conv_id", "section")
        .sortWithinPartitions("conv_id", "section", "turn", "role", "parts")
    )
    return sorted_turns.mapInArrow(format_partition, from_arrow_schema(_SEGMENT_SCHEMA))


def find_multi_section_conversations(
    turns: DataFrame, turns_per_section: int = TURNS_PER_SECTION
) -> DataFrame:
    """Return the `conv_id` of each conversation that spans more than one section."""
    sections = turns.select("conv_id", _section_index(turns_per_section)).distinct()
    return sections.groupBy("conv_id").count().where(col("count") > 1).select("conv_id")


def digest_conversations(segments: DataFrame, repartition: bool = True) -> DataFrame:
    """Parse formatted conversations and compute size metrics and SHA-256 digests for each.

    `turns_sha256` hashes the role and text of each turn, each followed by a line feed;
    `loss_sha256` hashes the unescaped text in the loss spans. Hashing is order-dependent, so a
    conversation's segments are processed sequentially. `repartition` can be disabled if the
    input comes directly from `format_conversations` and no conversation spans multiple sections.
    """

    def digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversations = itertools.groupby(_iter_rows(batches), itemgetter("conv_id"))
        digests = itertools.starmap(_compute_digest, conversations)
        while chunk := list(itertools.islice(digests, 4096)):
            yield pa.RecordBatch.from_pylist(chunk, _DIGEST_SCHEMA)

    if repartition:
        sort_keys = ["conv_id", asc_nulls_last("section"), "segment"]
        segments = segments.repartition("conv_id").sortWithinPartitions(sort_keys)
    return segments.mapInArrow(digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _section_index(turns_per_section: int) -> Column:
    return floor(col("turn") / turns_per_section).alias("section")


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 64):
            yield from batch.slice(start, 64).to_pylist()


def _flatten(
    turns: Iterator[dict], rates: MediaTokenRates, segment_chars: int
) -> Iterator[tuple[tuple, Flattener]]:
    for key, section_turns in itertools.groupby(
        turns, itemgetter("conv_id", "section")
    ):
        segment, flattener = 0, Flattener(rates)
        for turn in section_turns:
            if flattener.chars >= segment_chars:
                yield (*key, segment), flattener
                segment, flattener = segment + 1, Flattener(rates)
            flattener.add_turn(
                turn["role"],
                [_part_from_dict(fields) for fields in turn["parts"] or [] if fields],
            )
        yield (*key, segment), flattener


def _part_from_dict(fields: dict) -> Part:
    return Part(*map(fields.get, Part.__match_args__))


def _build_segment_batch(
    segments: list[tuple[tuple, Flattener]], encoder: TextEncoder
) -> pa.RecordBatch:
    texts = [flattener.plain_texts for _, flattener in segments]
    _, offsets = encoder.encode(
        pa.array(itertools.chain.from_iterable(texts), pa.string())
    )
    text_token_counts = np.diff(
        offsets[lengths_to_offsets([len(segment_texts) for segment_texts in texts])]
    )
    rows = [
        dict(zip(("conv_id", "section", "segment"), key))
        | {
            "n_turns": flattener.turns,
            "text": "".join(flattener.pieces),
            "loss_spans": flattener.loss_spans,
            "attachments": flattener.attachments,
            "n_tokens": flattener.fixed_tokens + int(token_count),
        }
        for (key, flattener), token_count in zip(segments, text_token_counts)
    ]
    return pa.RecordBatch.from_pylist(rows, _SEGMENT_SCHEMA)


def _compute_digest(conv_id: int | None, segments: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    totals = {field.name: 0 for field in _DIGEST_SCHEMA if field.name != "conv_id"}
    for segment in segments:
        for role, text in parse_turns(segment["text"]):
            turns_hash.update(f"{role}\n{text}\n".encode())
            totals["n_turns"] += 1
        for span in segment["loss_spans"]:
            loss_text = unescape(segment["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            totals["loss_chars"] += len(loss_text)
        totals["formatted_chars"] += len(segment["text"])
        totals["n_attachments"] += len(segment["attachments"])
        totals["n_tokens"] += segment["n_tokens"]
    digests = {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
    return {"conv_id": conv_id} | totals | digests
