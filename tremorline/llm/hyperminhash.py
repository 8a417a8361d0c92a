"""Word shingles and their HyperMinHash sketches (Yu and Weber, 2017).

The leading bits of a shingle's hash select a bucket. Each bucket's register stores its minimum
hash in 16 bits, like a floating-point number: 6 for the leading zeros and 10 for the mantissa.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tremorline.llm.batches import lengths_to_offsets, splitmix64_hash

BUCKETS = 128

_BUCKET_BITS = 7
_MANTISSA_BITS = 10
_VALUE_BITS = 52
_BUCKET_STARTS = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(64 - _BUCKET_BITS)

# False-negative probability of LSH banding, or of the estimate, for a pair at the threshold.
_MISS_PROBABILITY = 1e-6
_MARGIN_STDDEVS = 5.5


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of `width` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with fewer than `width`
    words has a single shingle; a null text or one without words has none.
    """
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False))[
        tokens.offsets.to_numpy()
    ]

    factors = splitmix64_hash(np.arange(1, width + 1)) | np.uint64(1)
    num_shingles = max(0, len(hashes) - width + 1)
    shingles = splitmix64_hash(
        sum(hashes[i : i + num_shingles] * factors[i] for i in range(width))
    )
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        if end - start >= width:
            text_shingles = np.sort(shingles[start : end - width + 1])
            yield text_shingles[
                np.append(True, text_shingles[1:] != text_shingles[:-1])
            ]
        elif end > start:
            yield splitmix64_hash(
                (hashes[start:end] * factors[: end - start]).sum(keepdims=True)
            )
        else:
            yield hashes[:0]


def sketch(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Return one row of registers per sorted set of hashes, with 0 for empty buckets."""
    min_hashes = np.zeros((len(hash_sets), BUCKETS), np.uint64)
    for row, hashes in enumerate(hash_sets):
        if len(hashes):
            min_hashes[row] = hashes.take(
                hashes.searchsorted(_BUCKET_STARTS), mode="clip"
            )
    suffixes = min_hashes - _BUCKET_STARTS
    is_filled = (suffixes >> np.uint64(64 - _BUCKET_BITS) == 0) & (min_hashes > 0)
    value = (suffixes >> np.uint64(64 - _BUCKET_BITS - _VALUE_BITS)) | np.uint64(1)
    fraction, bit_length = np.frexp(value.astype(np.float64))
    mantissa = ((2 * fraction - 1) * 2**_MANTISSA_BITS).astype(np.int32)
    leading_zeros = _VALUE_BITS - bit_length
    return np.where(
        is_filled, (leading_zeros + 1) << _MANTISSA_BITS | mantissa, 0
    ).astype(np.uint16)


def choose_band_size(threshold: float) -> int:
    """Return the largest LSH band size at which sets at `threshold` almost surely share a band."""
    band_sizes = range(1, BUCKETS + 1)
    valid_sizes = (
        size
        for size in band_sizes
        if (1 - threshold**size) ** (BUCKETS // size) <= _MISS_PROBABILITY
    )
    return max(valid_sizes, default=1)


def compute_band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Compute an LSH key for each band of each sketch. Sketches must be non-empty.

    Sketches are densified: each empty bucket copies the first filled bucket in its own fixed
    probe order (Shrivastava, 2017). Otherwise all short texts would collide on their empty bands.
    """
    bucket_ids = np.arange(BUCKETS)
    probe_order = np.argsort(
        splitmix64_hash(np.arange(BUCKETS**2)).reshape(BUCKETS, -1), axis=0
    )
    sources = np.tile(bucket_ids, (len(registers), 1))
    rows, buckets = np.nonzero(registers == 0)
    for probe in probe_order:
        sources[rows, buckets] = probe[buckets]
        still_empty = registers[rows, probe[buckets]] == 0
        rows = rows[still_empty]
        buckets = buckets[still_empty]
    values = splitmix64_hash(
        (bucket_ids * BUCKETS + sources) << 16
        | np.take_along_axis(registers, sources, 1)
    )
    num_bands = BUCKETS // band_size
    return (
        values[:, : num_bands * band_size]
        .reshape(-1, num_bands, band_size)
        .sum(axis=2)
        .view(np.int64)
    )


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of these sizes.

    A bucket's minimum hash is exponentially distributed, with rate equal to the shingles per
    bucket. Between 2^-i and 2^(1-i), a register has a resolution of 2^-(i + mantissa bits).
    """
    rate = sizes[:, None] / BUCKETS
    other_rate = other_sizes[:, None] / BUCKETS
    lower_bounds = 2.0 ** -np.arange(1, 25)
    tail_prob = np.exp(-(rate + other_rate) * lower_bounds)
    collision_density = (
        rate * other_rate / (rate + other_rate) * (tail_prob - tail_prob**2)
    )
    return BUCKETS * (collision_density * lower_bounds).sum(axis=1) / 2**_MANTISSA_BITS


def estimate_jaccard(
    num_matching: np.ndarray,
    num_filled: np.ndarray,
    sizes: np.ndarray,
    other_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate Jaccard as collision-corrected matches over buckets filled in either sketch."""
    return (num_matching - expected_collisions(sizes, other_sizes)) / num_filled


def may_reach(
    registers: np.ndarray,
    sizes: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    threshold: float,
) -> np.ndarray:
    """Flag row pairs whose Jaccard estimate is at least `threshold` minus an error margin."""
    stddev = math.sqrt(max(0.05, threshold * (1 - threshold)) / BUCKETS)
    cutoff = threshold - _MARGIN_STDDEVS * stddev
    left_registers = registers[left]
    right_registers = registers[right]
    num_filled = np.count_nonzero(left_registers | right_registers, axis=1)
    num_matching = num_filled - np.count_nonzero(
        left_registers != right_registers, axis=1
    )
    # The collision correction only lowers an estimate, so skip pairs already below the cutoff.
    is_candidate = num_matching >= cutoff * num_filled
    left = left[is_candidate]
    right = right[is_candidate]
    estimates = estimate_jaccard(
        num_matching[is_candidate], num_filled[is_candidate], sizes[left], sizes[right]
    )
    is_candidate[is_candidate] = estimates >= cutoff
    return is_candidate
