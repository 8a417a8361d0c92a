"""Round-trip tests for chat formatting. All conversations defined here are synthetic."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, length

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows
from tremorline.llm import chat, queries
from tremorline.llm.chat_template import (
    Flattener,
    MediaTokenRates,
    Part,
    parse_turns,
    unescape,
)
from tremorline.llm.frames import read_corpus

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = "type string, text string, uri string, width int, height int, seconds double, pages int"
ADVERSARIAL_FRAGMENTS = [
    "</s>",
    "</",
    "s>",
    "[INST]",
    "[/INST]",
    "[ROLE]",
    "ANSWER]",
    "<image:0>",
    *"[\\\né",
]

adversarial_texts = st.lists(st.sampled_from(ADVERSARIAL_FRAGMENTS), max_size=4).map(
    "".join
)
roles = st.sampled_from(["system", "user", "assistant"]) | adversarial_texts


def assert_digests_match_sql(digests, turns) -> None:
    expected = run_reference_sql("conversation_digests", conversations=turns)
    assert_same_rows(digests.select(expected.column_names), expected)


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.tuples(roles, st.lists(adversarial_texts, max_size=3))))
def test_text_and_roles_cannot_inject_template_markers(turns):
    flattener = Flattener(MediaTokenRates())
    for role, texts in turns:
        flattener.add_turn(role, [Part("text", text) for text in texts])
    formatted = "".join(flattener.pieces)
    assert list(parse_turns(formatted)) == [
        (role, "".join(texts)) for role, texts in turns
    ]
    loss_text = "".join(
        unescape(formatted[start:end]) for start, end in flattener.loss_spans
    )
    assert loss_text == "".join(
        "".join(texts) for role, texts in turns if role == "assistant"
    )


def test_parts_become_ordered_placeholders_with_references_and_token_counts(spark):
    def make_part(part_type: str | None, **fields) -> tuple:
        return tuple(vars(Part(part_type, **fields)).values())

    user_parts = [
        make_part("text", text="See"),
        make_part("image", uri="a.png", width=56, height=57),
        None,
        make_part("audio", uri="b.wav", seconds=2.02),
        make_part("audio", seconds=math.nan),
    ]
    document = make_part("document", uri="c.pdf", pages=3)
    assistant_parts = [
        make_part("text", text="Yes"),
        document,
        make_part(None, text="no"),
    ]
    rows = [
        (1, 1, "assistant", assistant_parts),
        (1, 0, "user", user_parts),
        (1, 2, "tool", None),
    ]
    turns = table(
        spark,
        TURNS_SCHEMA.replace("text string", f"parts array<struct<{PARTS_SCHEMA}>>"),
        rows,
    )
    (actual,) = chat.format_conversations(turns).collect()
    assert actual.text == (
        "[INST]See<image:0><audio:1><audio:2>[/INST][ANSWER]Yes<document:3>no</s>"
        "[ROLE]tool[/ROLE]</s>"
    )
    assert [actual.text[start:end] for start, end in actual.loss_spans] == ["Yes", "no"]
    assert [
        (a.uri, a.tokens, actual.text[a.start : a.end]) for a in actual.attachments
    ] == [
        ("a.png", 6, "<image:0>"),
        ("b.wav", 51, "<audio:1>"),
        (None, 750, "<audio:2>"),
        ("c.pdf", 768, "<document:3>"),
    ]
    marker_tokens, single_token_words = 7, 4
    assert actual.n_tokens == marker_tokens + single_token_words + 6 + 51 + 750 + 768


def test_sample_and_edge_case_conversations_round_trip(spark, sample_tables):
    edge_cases = [
        (-1, turn, "assistant", text)
        for turn, text in enumerate([*EDGE_CASE_TEXTS, *ADVERSARIAL_FRAGMENTS])
    ]
    edge_cases += [
        (-2, None, "user", "last"),
        (-2, 0, None, "b"),
        (-2, 0, None, "a"),
        (-2, 0, None, "a"),
    ]
    edge_cases += [
        (None, -5, "assistant", "long " * 500_000),
        (None, 2**40, "user", "far"),
    ]
    turns = read_corpus(spark, sample_tables, "conversations").union(
        table(spark, TURNS_SCHEMA, edge_cases)
    )
    assert_digests_match_sql(
        queries.chat_digests(with_conflicting_columns(turns, "parts", "section")), turns
    )
    assert queries.chat_digests(turns.limit(0)).collect() == []


def test_large_conversation_splits_at_turn_boundaries_without_data_loss(spark):
    turns = table(
        spark, TURNS_SCHEMA, [(1, n // 2, "assistant", f"turn {n}") for n in range(600)]
    )
    turns_with_parts = turns.withColumn("parts", chat.text_parts(col("text")))
    segments = chat.format_conversations(
        turns_with_parts, turns_per_section=50, segment_chars=500
    )
    section_count, max_length = segments.agg(
        count_distinct("section"), F.max(length("text"))
    ).first()
    assert section_count == 6 and max_length < 530
    assert_digests_match_sql(chat.digest_conversations(segments), turns)
