"""Compute time gaps between a group's consecutive rows without sorting the group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lead, lit, struct

from tremorline.functions.numbers import floor_divide

SLICE_US = 60_000_000
SLICES_PER_DAY = 1440


def time_gaps(df: DataFrame, group_cols: Sequence[str], micros_col: str) -> DataFrame:
    """Return each group's time gaps as `gap_start`, `gap` (duration) and `gaps` (occurrence count).

    Duplicate timestamps are aggregated first and produce gaps of 0. Distinct timestamps are
    sorted within one-minute buckets. Gaps between a day's minutes, and between days, come from
    each bucket's min and max timestamps. Sort sizes are thus bounded by time span, not row count.
    """
    timestamp_counts = (
        df.groupBy(*group_cols, col(micros_col).alias("gap_start"))
        .count()
        .withColumn("minute", floor_divide("gap_start", SLICE_US))
    )
    minute_window = Window.partitionBy(*group_cols, "minute").orderBy("gap_start")
    gap_to_next = lead("gap_start").over(minute_window) - col("gap_start")
    intra_minute_gaps = timestamp_counts.withColumn("to_next", gap_to_next).select(
        *group_cols,
        "gap_start",
        inline(
            array(
                struct(col("to_next").alias("gap"), lit(1).alias("gaps")),
                struct(lit(0).alias("gap"), (col("count") - 1).alias("gaps")),
            )
        ),
    )

    def get_boundary_gaps(bucket_us: int, *partition_cols: Column) -> DataFrame:
        buckets = df.groupBy(*group_cols, floor_divide(micros_col, bucket_us)).agg(
            F.min(micros_col).alias("first"), F.max(micros_col).alias("gap_start")
        )
        next_start = lead("first").over(
            Window.partitionBy(*group_cols, *partition_cols).orderBy("first")
        )
        gap = (next_start - col("gap_start")).alias("gap")
        return buckets.select(*group_cols, "gap_start", gap, lit(1).alias("gaps"))

    day_us = SLICE_US * SLICES_PER_DAY
    gaps = intra_minute_gaps.unionByName(
        get_boundary_gaps(SLICE_US, floor_divide("first", day_us))
    ).unionByName(get_boundary_gaps(day_us))
    return gaps.filter(col("gap").isNotNull() & (col("gaps") > 0))
