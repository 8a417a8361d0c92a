"""Detect keys that appear in a stream for the first time.

Spark's `dropDuplicates` would shuffle every duplicate of a key to the task that holds its state.
An aggregation in update mode combines duplicates before the shuffle and emits the keys updated
by each micro-batch. Tagging rows with the micro-batch timestamp shows which of those keys are new.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp


def aggregate_by_key(
    stream_df: DataFrame, key_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Return running aggregates per updated key, with `is_new` set in its first micro-batch."""
    # In a streaming query, current_timestamp() is the micro-batch timestamp, even on replay.
    timestamped_df = stream_df.withColumn("_batch_time", current_timestamp())
    is_new = F.min("_batch_time") == F.max("_batch_time")
    return timestamped_df.groupBy(*key_cols).agg(is_new.alias("is_new"), *agg_exprs)
