"""Conversions between Arrow batches and NumPy arrays inside a Spark task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

ArrowColumn = pa.Array | pa.ChunkedArray


def to_contiguous_array(column: ArrowColumn) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive run, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask that is true for the first row and wherever any key differs from the previous row."""
    start_mask = np.ones(len(keys[0]), bool)
    start_mask[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return start_mask


def run_lengths(start_mask: np.ndarray) -> np.ndarray:
    return np.diff(np.flatnonzero(start_mask), append=len(start_mask))


def bounded_slices(weights: np.ndarray, max_weight: int) -> Iterator[slice]:
    """Yield consecutive slices of total weight at most `max_weight`; an oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(weights), 0
    while start < len(weights):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_weight, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: ArrowColumn, max_bytes: int) -> Iterator[slice]:
    """Return slices of about `max_bytes` bytes, without splitting texts, to bound a task's memory use."""
    return bounded_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, max_bytes
    )


def utf8_bytes(texts: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all values and their offsets. Nulls are treated as empty."""
    values = to_contiguous_array(texts.cast(pa.large_binary()).fill_null(b""))
    _, offsets, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values`, split at `offsets` (in elements, not bytes)."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(values).reshape(-1))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def pack_rows(matrix: np.ndarray) -> pa.Array:
    """Serialize each matrix row as one binary value, which Spark treats as opaque bytes."""
    return binary_array(matrix, np.arange(len(matrix) + 1) * matrix.shape[1])


def unpack_rows(column: ArrowColumn, dtype: type) -> np.ndarray:
    """Deserialize a `pack_rows` column into a matrix. The column must have at least one row."""
    return utf8_bytes(column)[0].view(dtype).reshape(len(column), -1)


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def flatten_lists(column: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the length of each list."""
    lists = to_contiguous_array(column)
    values = lists.flatten().to_numpy(zero_copy_only=False)
    return values, lists.value_lengths().fill_null(0).to_numpy()


def splitmix64_hash(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))
