"""Tests for WARC round trips and the capture index against a reference sort. Pages are synthetic."""

from __future__ import annotations

import gzip
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.support import (
    fail_first_task_attempt,
    run_reference_sql,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples
from tremorline.llm import queries, warc
from tremorline.llm.capture_index import LoserTree, build_capture_histories, url_key
from tremorline.llm.frames import read_corpus

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURES_SCHEMA = "page_id long, url string, fetched_at timestamp_ntz"
WARC_LIKE_PAYLOAD = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n" * 4


def test_edge_case_pages_round_trip(spark, folder):
    rows = [
        (5, "http://a.org/é", WARC_LIKE_PAYLOAD),
        (5, "http://a.org/é", WARC_LIKE_PAYLOAD),
        (-2, None, WARC_LIKE_PAYLOAD),
        (None, "http://a.org/", WARC_LIKE_PAYLOAD),
        (7, "http://a.org/x y\r\nWARC-Type: forged", None),
        (8, "", ""),
        (9, "http://a.org/long", "0123456789" * 10**6),
    ]
    pages_df = with_conflicting_columns(
        fail_first_task_attempt(table(spark, PAGES_SCHEMA, rows)), "digest"
    )
    warc.write_archives(pages_df, folder.path)
    actual_df = warc.read_archives(spark, folder.path)
    payload = WARC_LIKE_PAYLOAD.encode()
    assert_same_rows(
        actual_df.select("page_id", "url", "refers_to", "payload_bytes", "payload"),
        [
            *[(5, "http://a.org/é", -2, len(payload), None)] * 2,
            (-2, None, None, len(payload), payload),
            (None, "http://a.org/", None, len(payload), payload),
            (7, "http://a.org/x%20y%0D%0AWARC-Type:%20forged", None, 0, b""),
            (8, "", None, 0, b""),
            (9, "http://a.org/long", None, 10**7, rows[-1][2].encode()),
        ],
    )


def test_offsets_locate_records_and_truncated_archive_raises(spark, folder):
    pages_df = table(
        spark, PAGES_SCHEMA, [(n, f"http://a.org/{n}", f"page {n}") for n in range(12)]
    )
    timestamped_df = pages_df.withColumn(
        "seen", lit("2024-03-10 02:30:00.5").cast("timestamp_ntz")
    )
    warc.write_archives(
        timestamped_df.coalesce(1), folder.path, "seen", archive_bytes=1000
    )
    records = warc.read_archives(spark, folder.path).collect()
    assert len({record.archive for record in records}) > 2
    for record in records:
        compressed = Path(folder.path, record.archive).read_bytes()
        content = gzip.decompress(
            compressed[record.offset : record.offset + record.length]
        )
        assert content.startswith(b"WARC/1.1\r\n")
        assert content.endswith(b"page %d\r\n\r\n" % record.page_id)
        assert record.fetched_at == datetime(2024, 3, 10, 2, 30, 0, 500_000)
    Path(folder.path, record.archive).write_bytes(compressed[:-5])
    with pytest.raises(Exception, match="ends within a record"):
        warc.read_archives(spark, folder.path).collect()


@pytest.mark.parametrize("is_empty", [False, True])
def test_archived_captures_match_reference_sql(
    spark, sample_tables, tmp_path, is_empty
):
    duplicates = [
        (1000 + n, "http://a.org/", "é" * 50 if n % 2 else "x" * 99) for n in range(6)
    ]
    pages_df = read_corpus(spark, sample_tables, "pages").union(
        table(spark, PAGES_SCHEMA, duplicates)
    )
    pages_df = pages_df.filter(lit(not is_empty))
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    expected = run_reference_sql("archived_records", pages=pages_df)
    actual_df = queries.archived_captures(spark, str(tmp_path))
    assert_same_rows(actual_df.select(expected.column_names), expected)


@settings(database=None, deadline=None)
@given(st.lists(st.lists(st.text("abé", max_size=3)), max_size=9))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(LoserTree([sorted(run) for run in runs])) == sorted(sum(runs, []))


def test_url_keys(spark):
    expected_keys = {
        "https://me@www.Ab.org:443/C?y=1&x=2#d": "org,ab)/c?x=2&y=1",
        "http://m.ab.org:8080": "org,ab,m:8080)/",
        "no url": "no%20url",
        "": "-",
        None: "-",
    }
    urls_df = table(spark, "url string", [(url,) for url in expected_keys])
    assert dict(to_tuples(urls_df.select("url", url_key(col("url"))))) == expected_keys


def test_index_matches_reference_sort_when_hot_url_spans_ranges(spark):
    rng, start = Random(1), datetime(2024, 3, 10, 2)
    timestamps = [
        None,
        *(start + timedelta(microseconds=10**exponent) for exponent in range(12)),
    ]
    hosts = ["hot"] * 30 + [f"h{number}" for number in range(30)]
    rows = [
        (n - 200, f"http://{rng.choice(hosts)}/", rng.choice(timestamps))
        for n in range(400)
    ]
    rows += rows[:1] * 30
    captures_df = with_conflicting_columns(
        table(spark, CAPTURES_SCHEMA, rows).repartition(5), "position", "line"
    )
    index_df = build_capture_histories(
        captures_df, captures_per_range=50, captures_per_block=3
    )

    capture_counts, expected = Counter(), []
    for position, row in enumerate(
        sorted(rows, key=lambda r: (r[1], r[2] or datetime.min, r[0]))
    ):
        expected.append((*row, "extra", position, capture_counts[row[1]]))
        capture_counts[row[1]] += 1
    columns = ["page_id", "url", "fetched_at", "line", "position", "capture_number"]
    assert_same_rows(index_df.select(columns), expected)
