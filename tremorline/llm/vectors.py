"""Validation, normalisation and deduplication of vectors for the graph operators."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    exists,
    forall,
    lit,
    sha2,
    size,
    struct,
    unhex,
    xxhash64,
)

from tremorline.llm.batches import ArrowColumn, flatten_lists, pack_rows, unpack_rows
from tremorline.llm.frames import annotate
from tremorline.session import materialize, materialize_with_count

NODES_PER_BLOCK = 4096


@dataclass(frozen=True)
class VectorSet:
    """Deduplicated vectors: one node per group and direction, identified by its smallest id.

    `rows` maps each `vec_id` to the `key` of its node. `nodes` has the columns `id`, `key`,
    `group`, the number of `copies`, and the `unit` vector as `width` packed doubles.
    """

    rows: DataFrame
    nodes: DataFrame
    count: int
    width: int

    @property
    def blocks(self) -> int:
        """The number of blocks to partition the nodes into, to use all cores and cap block size."""
        cores = self.nodes.sparkSession.sparkContext.defaultParallelism
        return max(2 * cores, math.ceil(self.count / NODES_PER_BLOCK))


def is_valid_vector(vector: Column) -> Column:
    """Return false for a vector that is null or zero, or has a null or non-finite component."""
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def with_unit_vectors(df: DataFrame, width: int, label: Column) -> DataFrame:
    """Keep rows with a valid `embedding`; add the `unit` vector, `group` and a hash `key` of both.

    Vectors are grouped by label and dimension, and are only compared within their group.
    """
    fields = pa.struct({"unit": pa.binary()})

    def normalise(vectors: pa.Array) -> pa.Array:
        values, lengths = flatten_lists(vectors)
        matrix = np.zeros((len(lengths), width))
        # Adding zero converts -0.0 to 0.0.
        matrix[np.arange(width) < lengths[:, None]] = values + 0.0
        matrix /= np.abs(matrix).max(axis=1, keepdims=True)
        matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
        return pa.StructArray.from_arrays([pack_rows(matrix)], type=fields)

    vector = col("embedding")
    valid_df = df.filter(
        is_valid_vector(vector) & (size(vector) <= width) & label.isNotNull()
    )
    hash_input = concat(col("group").cast("string").cast("binary"), "unit")
    return (
        annotate(valid_df, vector, normalise, fields)
        .withColumn("group", xxhash64(label, size(vector)))
        .withColumn("key", unhex(sha2(hash_input, 256)))
    )


def deduplicate_vectors(
    vectors: DataFrame, label_column: str | None = None
) -> VectorSet:
    """Materialize a `VectorSet` of rows with a `vec_id`, valid `embedding` and label, if specified.

    Rows that share an id all count as copies of one of their vectors, chosen deterministically.
    """
    vectors = vectors.select(
        col("vec_id").cast("long"),
        "embedding",
        (col(label_column) if label_column else lit(0)).alias("label"),
    ).filter(col("vec_id").isNotNull())
    width = vectors.agg(F.max(array_size("embedding"))).first()[0] or 1
    rows = materialize(
        with_unit_vectors(vectors, width, col("label"))
        .groupBy("vec_id")
        .agg(
            F.min(struct("key", "group", "unit")).alias("node"),
            F.count("*").alias("copies"),
        )
        .select("vec_id", "node.*", "copies")
    )
    nodes, count = materialize_with_count(
        rows.groupBy("key", "group", "unit").agg(
            F.min("vec_id").alias("id"), F.sum("copies").alias("copies")
        )
    )
    return VectorSet(rows.select("vec_id", "key"), nodes, count, width)


def units_of(column: ArrowColumn) -> np.ndarray:
    return unpack_rows(column, np.float64)


def with_cosine(df: DataFrame, left_column: str, right_column: str) -> DataFrame:
    """Add the `cosine` similarity of two unit vector columns, in double precision."""
    fields = pa.struct({"cosine": pa.float64()})

    def compute_cosines(pairs: pa.Array) -> pa.Array:
        cosines = np.einsum("ij,ij->i", *map(units_of, pairs.flatten()))
        return pa.StructArray.from_arrays([cosines.clip(-1, 1)], type=fields)

    return annotate(df, struct(left_column, right_column), compute_cosines, fields)
