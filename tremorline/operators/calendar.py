"""Fill missing dates in a time series of daily counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    date_sub,
    explode,
    lead,
    lit,
    sequence,
    unix_date,
    when,
)


def fill_missing_dates(
    counts: DataFrame, group_cols: Sequence[str], date_col: str
) -> DataFrame:
    """Add zero-count rows for the dates missing between each group's first and last date.

    `counts` must have at most one row per group and date, so the date range bounds a group's size.
    Rows with a null date are dropped, and null counts become 0.
    """
    next_date = lead(date_col).over(Window.partitionBy(*group_cols).orderBy(date_col))
    ranges_df = counts.withColumn(
        "_last", coalesce(date_sub(next_date, 1), col(date_col))
    )
    date_range = sequence(unix_date(date_col), unix_date("_last"))
    exploded_df = ranges_df.withColumn("_date", explode(date_range))
    is_original = col("_date") == unix_date(date_col)
    return exploded_df.select(
        *group_cols,
        date_from_unix_date("_date").alias(date_col),
        *(
            coalesce(when(is_original, col(name)), lit(0)).alias(name)
            for name in counts.columns
            if name not in (*group_cols, date_col)
        ),
    )
