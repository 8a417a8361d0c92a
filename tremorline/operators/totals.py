"""Skew-resistant group totals, running totals and exact medians.

Spark's built-in `sum(...) over (partition by ...)` and `median` move an entire group into one
task. These functions combine only one subtotal per salt or range partition of the group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from tremorline.session import materialize

# Number of salt values, and so the maximum number of tasks that one group is spread across.
SALTS = 4096


def with_group_totals(
    rows: DataFrame, group: Sequence[str], row_key: Sequence[str], **amounts: Column
) -> DataFrame:
    """Add a column with the group total of each of `amounts`. Group keys must not be null.

    `rows` is read twice, so it should be materialized or cheap to compute.
    """
    salted = rows.withColumn("_salt", pmod(xxhash64(*row_key), SALTS))
    subtotals = salted.groupBy(*group, "_salt").agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    group_window = Window.partitionBy(*group)
    totals = subtotals.withColumns(
        {name: F.sum(name).over(group_window) for name in amounts}
    )
    return salted.join(totals, [*group, "_salt"]).drop("_salt")


def with_running_total(
    rows: DataFrame,
    order_by: Sequence[Column],
    amount: Column,
    group: Sequence[str] = (),
) -> DataFrame:
    """Add `running_total`, the cumulative sum of `amount` per group, including the current row.

    `order_by` must be unique within each group, and group keys must not be null.
    """
    return _add_running_total(
        _range_partition(rows, order_by, amount, group), order_by, group
    ).select(*rows.columns, "running_total")


def exact_medians(
    rows: DataFrame,
    group: Sequence[str],
    frequency: str | None = None,
    **values: Column,
) -> DataFrame:
    """Return one row per group with the exact median of each of `values`, ignoring nulls.

    Rows are weighted by the `frequency` column, if given. Duplicate values are counted before
    the shuffle. The distinct values are range-partitioned, and only the partitions that contain
    a median rank are processed further.
    """
    weighted = rows.withColumns(
        {**values, "count": col(frequency) if frequency else lit(1)}
    )
    series_key = [*group, "_name"]
    order_by = [col("_value")]
    counts = (
        weighted.unpivot([*group, "count"], list(values), "_name", "_value")
        .filter(col("_value").isNotNull())
        .groupBy(*series_key, "_value")
        .agg(F.sum("count").alias("count"))
    )

    def contains_median(start_rank: Column, end_rank: Column) -> Column:
        return (2 * start_rank <= col("_total")) & (2 * end_rank >= col("_total"))

    partitioned = _range_partition(counts, order_by, col("count"), series_key)
    median_partitions = partitioned.filter(
        contains_median(col("_before"), col("_through"))
    )
    rank = col("running_total")
    median_rows = _add_running_total(median_partitions, order_by, series_key).filter(
        contains_median(rank - col("count"), rank)
    )
    return median_rows.groupBy(*group).agg(
        *(avg(when(col("_name") == name, col("_value"))).alias(name) for name in values)
    )


def _range_partition(
    rows: DataFrame, order_by: Sequence[Column], amount: Column, group: Sequence[str]
) -> DataFrame:
    """Range-partition the rows and add each partition's cumulative offsets within its group.

    Partition boundaries come from a random sample, so the partitioned rows are materialized
    before two query plans depend on them.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order_by).withColumns(
            {"_amount": amount, "_slice": spark_partition_id()}
        )
    )
    group_window = Window.partitionBy(*group)
    cumulative_sum = F.sum("_amount").over(group_window.orderBy("_slice"))
    offsets = (
        partitioned.groupBy(*group, "_slice")
        .agg(F.sum("_amount").alias("_amount"))
        .select(
            *group,
            "_slice",
            (cumulative_sum - col("_amount")).alias("_before"),
            cumulative_sum.alias("_through"),
            F.sum("_amount").over(group_window).alias("_total"),
        )
    )
    return partitioned.join(offsets, [*group, "_slice"])


def _add_running_total(
    df: DataFrame, order_by: Sequence[Column], group: Sequence[str]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*group, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return df.withColumn(
        "running_total", col("_before") + F.sum("_amount").over(running_window)
    )
