"""Deduplication of records by key and version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, desc, max_by, row_number
from pyspark.sql.types import NumericType


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the highest version for each key.

    `version_cols` are compared in order, with nulls lowest. The last one must not be null.

    Each task deduplicates its partition before the shuffle, so skewed keys are safe. Numeric
    values with a single version column use a hash aggregation. Spark cannot hash-aggregate
    strings, and for those rows its per-task window group limit is faster.
    """
    value_fields = [field for field in df.schema if field.name not in key_cols]
    if len(version_cols) == 1 and all(
        isinstance(field.dataType, NumericType) for field in value_fields
    ):
        latest = [
            max_by(field.name, version_cols[0]).alias(field.name)
            for field in value_fields
        ]
        return df.groupBy(*key_cols).agg(*latest).select(*df.columns)
    rank = row_number().over(
        Window.partitionBy(*key_cols).orderBy(*map(desc, version_cols))
    )
    return df.withColumn("_rank", rank).filter(col("_rank") == 1).drop("_rank")
