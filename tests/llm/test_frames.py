"""Tests that Arrow batches sent to Python tasks are bounded in bytes, even for long texts."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql.functions import col, lit, repeat, when

from tests.support import session_settings
from tremorline.llm.frames import (
    BATCH_BYTES,
    BATCH_BYTES_CONF,
    annotate,
    limit_arrow_batch_size,
)


def test_long_texts_use_small_batches_without_truncation(spark):
    fields = pa.struct({"length": pa.int64(), "batch_rows": pa.int64()})
    length = BATCH_BYTES // 4

    def measure_batch(texts: pa.Array) -> pa.Array:
        return pa.array([(len(text), len(texts)) for text in texts.to_pylist()], fields)

    lengths = when(col("id") == 0, 2 * BATCH_BYTES).otherwise(length)
    df = spark.range(20, numPartitions=1)
    actual = annotate(df, repeat(lit("x"), lengths), measure_batch, fields).collect()
    assert [row.length for row in actual] == [2 * BATCH_BYTES, *[length] * 19]
    assert max(row.batch_rows for row in actual) <= 5


def test_configured_batch_size_is_not_overridden(spark):
    with session_settings(spark, {BATCH_BYTES_CONF: "12345678"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_CONF) == "12345678"
