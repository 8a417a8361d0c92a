"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. The pieces are partitioned into streams by a
seeded hash, and each stream is packed independently, one piece at a time, with a fixed number
of open sequences (Csirik and Johnson, 2001).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tremorline.llm.batches import (
    binary_array,
    lengths_to_offsets,
    positions_in_runs,
    text_slices,
)
from tremorline.llm.frames import limit_arrow_batch_size, repartition_by_group
from tremorline.llm.tokens import SLICE_BYTES, broadcast_encoder

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
OPEN_BINS = 2048
DOCUMENTS_PER_STREAM = 2**13


class BestFitBins:
    """Best-fit bin packer with at most `open_bins` open bins, indexed by free space.

    Bit f of a bitmask is set when some open bin has exactly f free slots. The best fit for an
    item is the lowest set bit at or above its length, and the fullest bin is the lowest set bit.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._vacancies = open_bins
        self._by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self._spaces = 0
        self._opened = 0

    def place(self, length: int) -> tuple[int, int]:
        """Assign an item to a bin and return the bin id and the item's offset in it.

        If no bin has room and the open bin limit is reached, the fullest is closed permanently.
        """
        if not 1 <= (length or 0) <= self._capacity:
            raise ValueError(f"a piece cannot have {length} of {self._capacity} tokens")
        if fit_mask := self._spaces >> length << length:
            bin_id, free_space = self._take_lowest(fit_mask)
        else:
            if not self._vacancies and length < self._capacity:
                self._take_lowest(self._spaces)
            bin_id, free_space = self._opened, self._capacity
            self._opened += 1
        if free_space > length:
            self._by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._vacancies -= 1
        return bin_id, self._capacity - free_space

    def _take_lowest(self, space_mask: int) -> tuple[int, int]:
        free_space = (space_mask & -space_mask).bit_length() - 1
        bin_id = self._by_space[free_space].pop()
        if not self._by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._vacancies += 1
        return bin_id, free_space


def chunk_documents(
    documents: DataFrame,
    vocabulary: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    eos_token_id: int = END_OF_DOCUMENT,
    short_first: bool = False,
) -> DataFrame:
    """Tokenize each full `text`, append `eos_token_id`, and split into pieces of up to `capacity`.

    Returns `doc_id`, the zero-based `piece` index, its `start` in the document, `length`, and
    `ids` as little-endian uint32 values. Only a document's last piece may be short, or only its
    first with `short_first`. A null or empty text yields just the EOS token. Null ids stay null,
    duplicate rows are chunked independently, and other columns are ignored.
    """
    limit_arrow_batch_size(documents.sparkSession)
    encoder = broadcast_encoder(documents.sparkSession, vocabulary)

    def tokenize_and_chunk(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], SLICE_BYTES):
                ids, offsets = encoder.value.encode(batch["text"][row_slice])
                sizes = np.diff(offsets) + 1
                counts = -(-sizes // capacity)
                doc_idx = np.repeat(np.arange(len(sizes)), counts)
                piece_idx = positions_in_runs(counts)
                shift = -sizes[doc_idx] % capacity if short_first else 0
                starts = np.maximum(0, piece_idx * capacity - shift)
                lengths = (
                    np.minimum(sizes[doc_idx], (piece_idx + 1) * capacity - shift)
                    - starts
                )
                ids_with_eos = np.insert(ids, offsets[1:], eos_token_id).astype(
                    "<u4", copy=False
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_idx),
                        "piece": piece_idx.astype(np.int32),
                        "start": starts,
                        "length": lengths,
                        "ids": binary_array(ids_with_eos, lengths_to_offsets(lengths)),
                    }
                )
                pa.default_memory_pool().release_unused()

    texts = documents.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        tokenize_and_chunk,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def choose_stream_count(documents: DataFrame) -> int:
    """Choose a stream count that balances parallelism against waste in each stream's last bins."""
    return max(1, math.ceil(documents.count() / DOCUMENTS_PER_STREAM))


def pack_pieces(
    pieces: DataFrame,
    streams: int,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = OPEN_BINS,
    seed: int = 0,
) -> DataFrame:
    """Assign a `sequence_id` and an `offset` to each row of `doc_id`, `piece` and `length`.

    Sequences are filled contiguously from offset 0. Existing `sequence_id` and `offset` columns
    are replaced, and other columns pass through. Duplicate rows are each placed, and empty input
    produces empty output. A length that is null or not between 1 and `capacity` fails the job.
    The result depends only on the rows and the arguments, so task retries are deterministic.
    """
    if open_bins < 1 or streams < 1:
        raise ValueError("there must be at least one stream and one open bin")
    pieces = pieces.drop("sequence_id", "offset")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_stream = None
        for batch in batches:
            rows = pa.RecordBatch.from_struct_array(batch["row"])
            sequence_ids, offsets = [], []
            for stream, length in zip(
                batch["stream"].to_pylist(), rows["length"].to_pylist()
            ):
                if stream != current_stream:
                    current_stream = stream
                    bins = BestFitBins(capacity, open_bins)
                bin_id, offset = bins.place(length)
                sequence_ids.append(bin_id * streams + stream)
                offsets.append(offset)
            rows = rows.append_column("sequence_id", pa.array(sequence_ids, pa.int64()))
            yield rows.append_column("offset", pa.array(offsets, pa.int64()))

    shuffle_key = xxhash64(lit(seed), "doc_id", "piece", "length")
    output_schema = (
        StructType(list(pieces.schema)).add("sequence_id", "long").add("offset", "long")
    )
    keyed = pieces.select(struct("*").alias("row"), shuffle_key.alias("draw"))
    return (
        repartition_by_group(
            keyed.withColumn("stream", pmod("draw", lit(streams))), "stream", streams
        )
        .sortWithinPartitions("stream", "draw", "row")
        .mapInArrow(pack_partition, output_schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its token `ids` and its `pieces` for attention masking."""
    piece = struct("offset", "length", "doc_id", "start", "ids")
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(piece)).alias("all")
    )
    return sequences.select(
        "sequence_id",
        aggregate("all.ids", lit(b""), lambda acc, x: concat(acc, x)).alias("ids"),
        transform("all", lambda x: x.dropFields("ids")).alias("pieces"),
    )
