"""DataFrame utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import from_arrow_type

from tremorline.sources.inputs import table_path

# Cap the partition count to avoid tiny shuffle blocks. Above it, tasks process multiple groups.
_MOST_TASKS = 2**17

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 3 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repartition_by_group(rows: DataFrame, key: str, n_groups: int) -> DataFrame:
    """Repartition by `key`, which has `n_groups` distinct values, into about one partition per group."""
    return rows.repartition(min(n_groups, _MOST_TASKS), key)


@contextmanager
def dropping_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable eager cleanup of shuffle files at the end of each query.

    This is safe when every step materializes its result, and keeps disk usage stable in loops.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to about `BATCH_BYTES`, unless the session already configures a limit.

    A task holds several off-heap copies of its batch, and Spark's default lets text batches grow
    to tens of megabytes. The setting is not restored because plans are evaluated lazily; it does
    not affect results.
    """
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def share(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object of bounded size along with its class definition."""
    return spark.sparkContext.broadcast(_PickleByValue(value))


class _PickleByValue:
    """Unpickles as the wrapped value. Spark's default pickling would need its class installed on executors."""

    def __init__(self, value: object) -> None:
        self._value = value

    def __reduce__(self) -> tuple:
        return cloudpickle.loads, (cloudpickle.dumps(self._value),)


def annotate(
    rows: DataFrame,
    value: Column,
    compute_fields: Callable[[pa.Array], pa.Array],
    fields: pa.StructType,
) -> DataFrame:
    """Add the `fields` that `compute_fields` derives from `value`, replacing columns of the same name.

    Only `value` is sent to Python. The `inline` generator prevents Spark from re-evaluating the
    UDF for a downstream filter on one of the fields.
    """

    def annotate_batch(values: pa.Array) -> pa.Array:
        return compute_fields(values)

    limit_arrow_batch_size(rows.sparkSession)
    fields_struct = arrow_udf(annotate_batch, from_arrow_type(fields))(value)
    return rows.drop(*fields.names).select("*", inline(array(fields_struct)))
