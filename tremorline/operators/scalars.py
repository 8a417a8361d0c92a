"""Table-level aggregates added as columns through scalar subqueries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct


def with_scalar_columns(df: DataFrame, *scalar_dfs: DataFrame) -> DataFrame:
    """Add the columns of single-row DataFrames to every row. An empty DataFrame adds nulls.

    Each becomes a scalar subquery, which Spark evaluates once and then treats as a constant.
    """
    for scalar_df in scalar_dfs:
        subquery = scalar_df.select(struct("*")).scalar()
        df = df.withColumn("_figures", subquery).select(*df.columns, "_figures.*")
    return df
