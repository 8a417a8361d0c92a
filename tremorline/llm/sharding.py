"""Two-pass shuffle of a corpus into shards, without a global sort.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The
second applies a Fisher-Yates shuffle to each bucket and writes it. Concatenated, the buckets
form a uniform permutation (Sanders, 1998), which is split into shards of equal row counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tremorline.llm.batches import lengths_to_offsets
from tremorline.llm.frames import repartition_by_group
from tremorline.operators.totals import with_running_total
from tremorline.session import materialize, materialize_with_count

SHARDS = 8
BUCKET_BYTES = 16 * 2**20

# Estimated memory overhead per record, excluding its text.
_ROW_BYTES = 128


def record_size(text: Column) -> Column:
    """Return the text's UTF-8 byte length plus one for the separator; 1 for null."""
    return coalesce(octet_length(text), lit(0)).cast("long") + 1


def fisher_yates(count: int, rng: np.random.Generator) -> list[int]:
    """Return a uniform random permutation of `range(count)` using the Fisher-Yates shuffle."""
    order = list(range(count))
    for i, j in enumerate(rng.integers(np.arange(count), count).tolist()):
        order[i], order[j] = order[j], order[i]
    return order


def shuffle_into_shards(
    documents: DataFrame,
    num_shards: int = SHARDS,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each record a `shard` and a consecutive 0-based `slot` in it, in seeded random order.

    Shard row counts differ by at most one. The order depends on `doc_id`, `text` and the
    arguments, not on the input partitioning. Texts are read twice, to compute their size and to
    bucket them, and once more if there are duplicate ids.

    Rows with null ids or texts and duplicate rows are shuffled independently like any other,
    so the repeats in a data mix do not stay adjacent. Existing `shard` or `slot` columns are
    replaced; all others are preserved. With fewer rows than shards, the last shards are empty.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    documents = documents.drop("shard", "slot")
    row_count, total_bytes = documents.agg(
        F.count("*"), F.sum(record_size(col("text")))
    ).first()
    num_buckets = max(
        1, math.ceil(((total_bytes or 0) + row_count * _ROW_BYTES) / bucket_bytes)
    )
    shard_starts = lengths_to_offsets(
        (row_count + np.arange(num_shards)[::-1]) // num_shards
    )

    bucketed = _number_duplicates(documents).select(
        pmod(xxhash64(lit(seed), "doc_id", "copy"), lit(num_buckets)).alias("bucket"),
        xxhash64("doc_id", "row.text", "copy").alias("identity"),
        "row",
    )
    counts = bucketed.groupBy("bucket").count()
    bucket_ends = with_running_total(counts, [col("bucket")], col("count"))

    def shuffle_bucket(records: pa.Table, ends: pa.Table) -> pa.Table:
        (end,) = ends.to_pylist()
        rng = np.random.default_rng([seed % 2**64, end["bucket"]])
        # Input order is nondeterministic; sort first so every task attempt gives the same output.
        order = pc.sort_indices(records["identity"]).take(
            fisher_yates(len(records), rng)
        )
        positions = np.arange(end["running_total"] - len(records), end["running_total"])
        shard = np.searchsorted(shard_starts, positions, "right") - 1
        shuffled = pa.Table.from_struct_array(records["row"].take(order))
        shuffled = shuffled.append_column("shard", pa.array(shard, pa.int32()))
        return shuffled.append_column("slot", pa.array(positions - shard_starts[shard]))

    schema = (
        StructType(list(documents.schema)).add("shard", "integer").add("slot", "long")
    )
    return (
        repartition_by_group(bucketed, "bucket", num_buckets)
        .groupBy("bucket")
        .cogroup(
            repartition_by_group(bucket_ends, "bucket", num_buckets).groupBy("bucket")
        )
        .applyInArrow(shuffle_bucket, schema)
    )


def _number_duplicates(documents: DataFrame) -> DataFrame:
    """Return each `row` with its `doc_id`, plus a `copy` number if the id (or null) is duplicated.

    Duplicates are numbered in text hash order, in parallel and without sorting the texts.
    """
    records = documents.select(
        "doc_id", xxhash64("doc_id").alias("key"), struct("*").alias("row")
    )
    duplicate_keys, duplicate_key_count = materialize_with_count(
        records.groupBy("key").count().filter(col("count") > 1).select("key")
    )
    unnumbered = records.withColumn("copy", lit(None).cast("long"))
    if not duplicate_key_count:
        return unnumbered
    duplicates = materialize(
        records.join(duplicate_keys, "key", "semi").withColumn(
            "place", monotonically_increasing_id()
        )
    )
    sort_keys = duplicates.select("key", xxhash64("row.text").alias("content"), "place")
    ranks = with_running_total(
        sort_keys, [col("content"), col("place")], lit(1), ["key"]
    )
    numbered = duplicates.join(
        ranks.select("place", col("running_total").alias("copy")), "place"
    )
    return unnumbered.join(duplicate_keys, "key", "anti").unionByName(
        numbered.drop("place")
    )


def write_shards(sharded: DataFrame, output_dir: str) -> DataFrame:
    """Write Parquet files partitioned by `shard` and sorted by `slot`, then read them back."""
    sorted_df = sharded.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(output_dir, compression="zstd")
    return sharded.sparkSession.read.schema(sharded.schema).parquet(output_dir)
