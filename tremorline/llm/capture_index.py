"""Build a web archive index of captures ordered by URL key and time, using an external merge sort.

Each task sorts its partition into a run and splits the run into blocks at shared range bounds.
One task per key range then merges that range of all runs with a loser tree. Blocks arrive in
the order the merge consumes them (forecasting; Knuth, volume 3, 5.4.6), so it buffers one block
per run. Bounds may fall within a URL's history, which reduces skew from hot URLs.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from operator import itemgetter

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    reverse,
    rpad,
    sort_array,
    split,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructType

from tremorline.session import materialize, materialize_with_count, release
from tremorline.sources.inputs import create_small_dataframe

CAPTURES_PER_RANGE = 50_000
CAPTURES_PER_BLOCK = 256

# Together these limit the size of the sample used to compute the range bounds.
_MAX_RANGES = 2**15
_SAMPLES_PER_RANGE = 16

_ADDED_COLUMNS = ("url_key", "position", "capture_number")
_BLOCK_SCHEMA = "range long, needed_after string, run long, number long, last boolean, lines array<string>"


class LoserTree:
    """A k-way merge of sorted runs with one comparison per tree level per item. Earlier runs win ties.

    Each internal node stores the run that lost the comparison there, so replacing the winner
    repeats only the comparisons on its path to the root.
    """

    def __init__(self, runs: Sequence[Iterable[str]]) -> None:
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        self._losers = [0] * len(runs)

    def __iter__(self) -> Iterator[str]:
        if not self._runs:
            return
        winner = self._play(1)
        while self._heads[winner] is not None:
            yield self._heads[winner]
            self._heads[winner] = next(self._runs[winner], None)
            node = winner + len(self._runs)
            while node := node // 2:
                if self._beats(self._losers[node], winner):
                    self._losers[node], winner = winner, self._losers[node]

    def _play(self, node: int) -> int:
        if node >= len(self._runs):
            return node - len(self._runs)
        left = self._play(2 * node)
        right = self._play(2 * node + 1)
        winner, self._losers[node] = (
            (left, right) if self._beats(left, right) else (right, left)
        )
        return winner

    def _beats(self, run_index: int, other_index: int) -> bool:
        head = self._heads[run_index]
        other_head = self._heads[other_index]
        return head is not None and (
            other_head is None or (head, run_index) < (other_head, other_index)
        )


def url_key(url: Column) -> Column:
    """A URL in sort-friendly form: `https://www.Ab.org/c?y=1&x=2#d` gives `org,ab)/c?x=2&y=1`.

    Scheme, user, a leading `www`, default ports and the fragment are dropped. Text without a
    host is only put in lower case, and a null or empty URL has the key `-`.
    """
    normalized_url = regexp_replace(lower(url), r"[\x00-\x20]", "%20")
    url_pattern = (
        r"^[a-z][a-z0-9+.-]*://(?:[^/?#]*@)?(?:www\d*\.)?"
        r"(\[[^/]*]|[^/?#:]*)(:\d*)?([^?#]*)\??([^#]*)"
    )
    host, port, path, query = (
        regexp_extract(normalized_url, url_pattern, group) for group in (1, 2, 3, 4)
    )
    key = concat(
        array_join(reverse(split(host, r"\.")), ","),
        when(port.isin(":", ":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )
    return (
        when(host != "", key).when(normalized_url != "", normalized_url).otherwise("-")
    )


def build_capture_histories(
    captures: DataFrame,
    captures_per_range: int = CAPTURES_PER_RANGE,
    captures_per_block: int = CAPTURES_PER_BLOCK,
) -> DataFrame:
    """Order captures by the key of their `url`, then `fetched_at`, then `page_id`.

    Adds or replaces `url_key`, the zero-based `position` in the full index and the zero-based
    `capture_number` in the URL's history. All other columns go through the shuffle, so drop large
    payloads first. Nulls sort first, duplicate rows are kept, and empty input gives an empty result.
    """
    captures = captures.drop(*_ADDED_COLUMNS)
    lines_df, row_count = materialize_with_count(
        captures.select(_index_line().alias("line"))
    )
    bounds = _compute_range_bounds(lines_df, row_count, captures_per_range)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sorted_run = (line for batch in batches for line in batch["line"].to_pylist())
        blocks = _split_into_blocks(
            sorted_run, TaskContext.get().partitionId(), bounds, captures_per_block
        )
        while chunk := list(itertools.islice(blocks, 32)):
            yield pa.RecordBatch.from_pylist(chunk)

    merged_df = materialize(
        lines_df.sortWithinPartitions("line")
        .mapInArrow(split_partition, _BLOCK_SCHEMA)
        .repartition(len(bounds) + 1, "range")
        .sortWithinPartitions("range", "needed_after", "run", "number")
        .mapInArrow(
            _merge_ranges,
            "range long, place long, url_key string, visit long, row string",
        )
    )
    release(lines_df)
    capture_offset = when(
        col("url_key") == col("open_key"), col("open_visits")
    ).otherwise(0)
    return (
        merged_df.join(broadcast(_compute_range_offsets(merged_df)), "range")
        .select(
            from_json("row", captures.schema).alias("row"),
            "url_key",
            (col("start") + col("place")).alias("position"),
            (col("visit") + capture_offset).alias("capture_number"),
        )
        .select("row.*", *_ADDED_COLUMNS)
    )


def _index_line() -> Column:
    """Encode the URL key, timestamp, page ID and row JSON as one string that sorts in index order."""
    timestamp_digits = regexp_replace(col("fetched_at").cast("string"), r"\D", "")
    unsigned_id = col("page_id").cast("long").bitwiseXOR(lit(-(2**63)))
    json_options = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    return concat_ws(
        " ",
        url_key(col("url")),
        coalesce(rpad(timestamp_digits, 20, "0"), lit("-")),
        coalesce(lpad(F.hex(unsigned_id), 16, "0"), lit("-")),
        to_json(struct("*"), json_options),
    )


def _compute_range_bounds(
    lines_df: DataFrame, row_count: int, captures_per_range: int
) -> list[str]:
    """Sample boundary keys that partition the index into ranges of roughly equal size."""
    num_ranges = min(_MAX_RANGES, math.ceil(row_count / captures_per_range))
    fraction = min(1.0, num_ranges * _SAMPLES_PER_RANGE / max(1, row_count))
    keys_df = lines_df.sample(fraction, seed=0).select(substring_index("line", " ", 3))
    sample = sorted(key for (key,) in keys_df.collect())
    return [
        sample[len(sample) * i // num_ranges] for i in range(1, num_ranges) if sample
    ]


def _split_into_blocks(
    sorted_run: Iterator[str], run_id: int, bounds: list[str], block_size: int
) -> Iterator[dict]:
    """Split a sorted run into blocks per key range, each tagged with the line after which the merge needs it."""
    for range_id, lines in itertools.groupby(
        sorted_run, lambda line: bisect_right(bounds, line)
    ):
        block = list(itertools.islice(lines, block_size))
        needed_after = ""
        for block_number in itertools.count():
            next_block = list(itertools.islice(lines, block_size))
            yield {
                "range": range_id,
                "needed_after": needed_after,
                "run": run_id,
                "number": block_number,
                "last": not next_block,
                "lines": block,
            }
            if not next_block:
                break
            block, needed_after = next_block, block[-1]


def _merge_blocks(blocks: Iterator[dict]) -> Iterator[str]:
    """Merge one key range. Expects the first block of every run, then the rest in consumption order."""
    first_blocks = []
    for block in blocks:
        if block["number"]:
            blocks = itertools.chain([block], blocks)
            break
        first_blocks.append(block)

    def iter_run(block: dict) -> Iterator[str]:
        yield from block.pop("lines")
        while not block["last"]:
            block = next(blocks)
            yield from block.pop("lines")

    return iter(LoserTree([iter_run(block) for block in first_blocks]))


def _merge_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    blocks = (block.as_py() for batch in batches for block in batch.to_struct_array())
    for range_id, range_blocks in itertools.groupby(blocks, itemgetter("range")):
        fields = (line.split(" ", 3) for line in _merge_blocks(range_blocks))
        positions = itertools.count()
        entries = (
            {
                "range": range_id,
                "place": next(positions),
                "url_key": key,
                "visit": capture_number,
                "row": row,
            }
            for key, history in itertools.groupby(fields, itemgetter(0))
            for capture_number, (*_, row) in enumerate(history)
        )
        while chunk := list(itertools.islice(entries, 4096)):
            yield pa.RecordBatch.from_pylist(chunk)


def _compute_range_offsets(merged_df: DataFrame) -> DataFrame:
    """Return each range's start offset, plus the preceding URL key and its running capture count.

    Collects one row per range to the driver, at most `_MAX_RANGES` in total.
    """
    range_ends_df = merged_df.groupBy("range").agg(
        F.max(struct("place", "url_key", "visit")).alias("end")
    )
    range_offsets = []
    start = 0
    prev_key = None
    prev_key_count = 0
    for range_id, last_entry in sorted(range_ends_df.collect()):
        range_offsets.append((range_id, start, prev_key, prev_key_count))
        prev_key_count = (
            last_entry.visit
            + 1
            + (prev_key_count if last_entry.url_key == prev_key else 0)
        )
        start = start + last_entry.place + 1
        prev_key = last_entry.url_key
    schema = StructType.fromDDL(
        "range long, start long, open_key string, open_visits long"
    )
    return create_small_dataframe(merged_df.sparkSession, range_offsets, schema)
