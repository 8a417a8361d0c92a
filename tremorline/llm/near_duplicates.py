"""Near-duplicate document detection with HyperMinHash.

1. Sketch each text, and collapse documents with identical shingle sets into one representative.
2. Compare sketches that share an LSH band by their collision-corrected Jaccard estimate, and
   connect the pairs that it cannot rule out into candidate clusters. All members of an
   oversized bucket become candidates, and their estimate is deferred to the last step.
3. Re-read the candidates' texts. Split oversized clusters, typically caused by boilerplate,
   by prefix filtering on the rarest shingles, which never separates a matching pair.
4. Within each cluster, verify the pairs that pass the estimate against their full shingle sets.

No step materializes all pairs of a bucket or cluster; see `tiles`.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    explode,
    max_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from tremorline.llm import hyperminhash
from tremorline.llm.batches import pack_rows, text_slices, unpack_rows, utf8_bytes
from tremorline.llm.frames import annotate, dropping_shuffles
from tremorline.llm.tiles import link_within_groups, link_within_small_groups
from tremorline.operators.graphs import connected_components
from tremorline.session import materialize, materialize_with_count, release

SHINGLE_WORDS = 5
SIMILARITY = 0.8
SKETCHES_PER_TILE = 256
SHINGLES_PER_TILE = 2**19

_SLICE_BYTES = 2 * 2**20
_SKETCH = {"n_shingles": pa.int64(), "registers": pa.binary()}


def find_near_duplicates(
    documents: DataFrame,
    threshold: float = SIMILARITY,
    shingle_words: int = SHINGLE_WORDS,
    sketches_per_tile: int = SKETCHES_PER_TILE,
    shingles_per_tile: int = SHINGLES_PER_TILE,
) -> DataFrame:
    """Cluster documents whose full texts have a Jaccard similarity of at least `threshold`.

    Returns `doc_id`, `n_shingles`, `component_id` (the minimum id in the connected component)
    and `kept` (whether the row has that id) for each row. Pairs below the threshold never match;
    a pair exactly at it is missed about once in a million times. The tile sizes bound the size
    of a task and do not affect the result.

    Null texts and texts without words match nothing. Rows that share an id count as one
    document, but all are returned. A row with a null id is only grouped with documents that have
    an identical shingle set; otherwise it is kept, with a null component. Other columns are
    ignored, and empty input produces empty output.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = documents.select(col("doc_id").cast("long"), "text")
    with dropping_shuffles(documents.sparkSession):
        sketches = materialize(
            _with_sketch(texts, shingle_words, keep_sets=False).drop("text")
        )
        unique_sketches = materialize(
            sketches.filter((col("n_shingles") > 0) & col("doc_id").isNotNull())
            .groupBy("set", *_SKETCH)
            .agg(F.min("doc_id").alias("id"))
        )
        candidates = _find_candidates(unique_sketches, threshold, sketches_per_tile)
        edges = _verify_candidates(
            texts, candidates, threshold, shingle_words, shingles_per_tile
        )
        components = materialize(
            unique_sketches.join(
                connected_components(edges), col("id") == col("node"), "left"
            ).select("set", coalesce("component", "id").alias("component"))
        )
        release(unique_sketches, candidates, edges)
    component_id = coalesce("component", "doc_id")
    return sketches.join(components, "set", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = SIMILARITY
) -> DataFrame:
    """Keep one row per near-duplicate cluster: the one with the minimum id, with all its columns.

    Rows with a null id cannot be distinguished, so all of them are kept.
    """
    duplicate_ids, repeated_id_count = materialize_with_count(
        find_near_duplicates(documents, threshold)
        .groupBy("doc_id")
        .agg(bool_or("kept").alias("kept"), count("*").alias("rows"))
        .filter(~col("kept") | (col("rows") > 1))
        .drop("rows"),
        col("kept"),
    )
    rows = documents.select("doc_id", struct("*").alias("row"))
    deduped = rows.join(duplicate_ids, "doc_id", "anti")
    if repeated_id_count:
        repeated = rows.join(duplicate_ids.filter("kept"), "doc_id", "semi")
        deduped = deduped.union(
            repeated.groupBy("doc_id").agg(max_by("row", xxhash64("row.text")))
        )
    return deduped.select("row.*")


def _with_sketch(rows: DataFrame, shingle_words: int, keep_sets: bool) -> DataFrame:
    """Add the sketch of `text` and `set`: the shingle hashes if `keep_sets`, else their digest."""
    output_type = pa.struct({**_SKETCH, "set": pa.binary()})
    encode_set = np.ndarray.tobytes if keep_sets else xxhash.xxh3_128_digest

    def sketch_texts(texts: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in text_slices(texts, _SLICE_BYTES):
            shingle_sets = list(
                hyperminhash.shingle_sets(texts[row_slice], shingle_words)
            )
            columns = [
                pa.array(map(len, shingle_sets), pa.int64()),
                pack_rows(hyperminhash.sketch(shingle_sets)),
                pa.array(map(encode_set, shingle_sets), pa.binary()),
            ]
            chunks.append(pa.StructArray.from_arrays(columns, type=output_type))
        return pa.concat_arrays(chunks)

    return annotate(rows, col("text"), sketch_texts, output_type)


def _find_candidates(
    sketches: DataFrame, threshold: float, sketches_per_tile: int
) -> DataFrame:
    """Return each `id` that may have a near duplicate, with its candidate cluster as `group`.

    `centrality` is the total size of the document's shared LSH buckets. It is highest for the
    text that the others are variants of.
    """
    band_size = hyperminhash.choose_band_size(threshold)

    def explode_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = hyperminhash.compute_band_keys(
                unpack_rows(batch["registers"], np.uint16), band_size
            )
            ids = np.repeat(batch["id"].to_numpy(), keys.shape[1])
            yield pa.record_batch({"group": keys.ravel(), "id": ids})

    bands = materialize(
        sketches.select("id", "registers").mapInArrow(
            explode_bands, "group long, id long"
        )
    )
    shared_buckets = materialize(
        bands.groupBy("group")
        .agg(count("*").alias("count"), F.min("id").alias("first"))
        .filter(col("count") > 1)
    )
    is_oversized = col("count") > sketches_per_tile
    collisions = materialize(
        bands.join(shared_buckets, "group")
        .groupBy("id")
        .agg(
            collect_list(when(~is_oversized, col("group"))).alias("groups"),
            collect_set(when(is_oversized, col("first"))).alias("crowds"),
            F.sum("count").alias("centrality"),
        )
    )
    release(bands, shared_buckets)
    members = collisions.join(sketches, "id").select(
        explode("groups").alias("group"), "id", struct(*_SKETCH).alias("item")
    )
    sketch_edges = link_within_small_groups(
        members, partial(_make_sketch_matcher, threshold)
    )
    edges = sketch_edges.union(collisions.select(explode("crowds"), "id")).distinct()
    clusters = connected_components(edges).toDF("id", "group")
    candidates = materialize(clusters.join(collisions.select("id", "centrality"), "id"))
    release(collisions)
    return candidates


def _verify_candidates(
    texts: DataFrame,
    candidates: DataFrame,
    threshold: float,
    shingle_words: int,
    tile_weight: int,
) -> DataFrame:
    """Return materialized edges with the same connected components as the true matching pairs."""
    candidate_texts = texts.withColumnRenamed("doc_id", "id").join(candidates, "id")
    members = sketches = materialize(
        _with_sketch(candidate_texts, shingle_words, keep_sets=True).select(
            *candidates.columns,
            (col("n_shingles") + hyperminhash.BUCKETS).alias("weight"),
            struct("set", *_SKETCH).alias("item"),
        )
    )
    weights = sketches.groupBy("group").agg(F.sum("weight").alias("weight"))
    oversized_groups, num_oversized = materialize_with_count(
        weights.filter(col("weight") > tile_weight)
    )
    if num_oversized:
        oversized, regular = (
            sketches.join(oversized_groups, "group", how) for how in ("semi", "anti")
        )
        subgroups = materialize(split_by_rarest_shingles(oversized, threshold))
        members = regular.unionByName(sketches.drop("group").join(subgroups, "id"))
    edges = link_within_groups(
        members, partial(_make_exact_matcher, threshold), tile_weight
    )
    release(sketches, oversized_groups)
    return edges


def split_by_rarest_shingles(members: DataFrame, threshold: float) -> DataFrame:
    """Use prefix filtering to assign a finer `group` to each `id` that can still have a match.

    Each set's shingles are ranked by descending frequency. In both sets of a pair, the rank of
    the rarest shared shingle is at least the size of their overlap. A match needs an overlap of
    `threshold` of the larger set and 2t / (1 + t) of the smaller (Xiao et al., 2008). A text with
    enough rare shingles is therefore pruned, or grouped only with texts that share them.
    """

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["set"], _SLICE_BYTES):
                chunk = batch[row_slice]
                row_indices = np.repeat(np.arange(len(chunk)), chunk["n_shingles"])
                shingles = pa.array(utf8_bytes(chunk["set"])[0].view(np.int64))
                yield chunk.drop_columns("set").take(row_indices).append_column(
                    "shingle", shingles
                )

    shingles = members.select("id", "item.n_shingles", "item.set").mapInArrow(
        explode_shingles, "id long, n_shingles long, shingle long"
    )
    shared_shingles = materialize(
        shingles.groupBy("shingle").count().filter(col("count") > 1)
    )
    rank = row_number().over(Window.partitionBy("id").orderBy(desc("count"), "shingle"))
    # Add 0.5 to the rank so that rounding cannot drop a pair exactly at the threshold.
    prefixes = materialize(
        shingles.join(shared_shingles, "shingle")
        .select("id", "shingle", ((rank + 0.5) / col("n_shingles")).alias("depth"))
        .filter(col("depth") >= threshold)
    )
    representatives = materialize(
        prefixes.filter(col("depth") >= 2 * threshold / (1 + threshold))
        .groupBy("shingle")
        .agg(F.min("id").alias("a"))
    )
    edges = (
        prefixes.join(representatives, "shingle")
        .select("a", col("id").alias("b"))
        .distinct()
    )
    groups = connected_components(edges).toDF("id", "group")
    release(shared_shingles, prefixes, representatives)
    return groups


def _make_sketch_matcher(threshold: float, items: pa.Table):
    registers = unpack_rows(items["registers"], np.uint16)
    sizes = items["n_shingles"].to_numpy()
    return partial(hyperminhash.may_reach, registers, sizes, threshold=threshold)


def _make_exact_matcher(threshold: float, items: pa.Table):
    """Build an exact Jaccard matcher that uses integer arithmetic, after two cheaper filters."""
    ratio = Fraction(threshold).limit_denominator(10**6)
    data, offsets = utf8_bytes(items["set"])
    hashes = data.view(np.uint64)
    sizes = items["n_shingles"].to_numpy()
    sets = np.split(hashes, offsets[1:-1] // hashes.itemsize)
    sketch_matcher = _make_sketch_matcher(threshold, items)
    max_overlap = _count_shared_shingles(hashes, sizes)

    def meets_threshold(
        overlap: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        union_size = sizes[left] + sizes[right] - overlap
        return (overlap > 0) & (
            overlap * ratio.denominator >= union_size * ratio.numerator
        )

    def verify_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        is_match = meets_threshold(
            np.minimum(max_overlap[left], max_overlap[right]), left, right
        )
        is_match[is_match] = sketch_matcher(left[is_match], right[is_match])
        left, right = left[is_match], right[is_match]
        overlaps = [
            len(np.intersect1d(sets[a], sets[b], True)) for a, b in zip(left, right)
        ]
        is_match[is_match] = meets_threshold(np.array(overlaps, np.int64), left, right)
        return is_match

    return verify_pairs


def _count_shared_shingles(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count each set's shingles that occur in another input set, an upper bound on its overlaps."""
    order = np.argsort(hashes)
    is_duplicate = np.diff(hashes[order]) == 0
    is_shared = np.zeros(len(hashes), bool)
    is_shared[order[1:][is_duplicate]] = is_shared[order[:-1][is_duplicate]] = True
    set_indices = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
    return np.bincount(set_indices[is_shared], minlength=len(sizes))
