"""Parse the raw table's place strings, aggregating first so each distinct value is parsed once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tremorline.functions.places import (
    parse_place,
    separator_type,
    stage_place,
    stage_region,
)
from tremorline.sources.inputs import read_table


def count_by_place(raw_df: DataFrame) -> DataFrame:
    non_null_df = raw_df.filter(col("place").isNotNull())
    return non_null_df.groupBy(col("place").alias("raw_place")).agg(
        count("*").alias("row_count")
    )


def place_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stage region, stage place and split rule for each raw place string.

    This shows where the transform loses text and how many rows are affected. For example,
    '9 km SW of Isle of Orr, QZ' yields the region '9 km SW' and the place 'Isle'.
    """
    return count_by_place(read_table(spark, data_dir, "raw_quakes")).select(
        "raw_place",
        separator_type("raw_place").alias("split_rule"),
        stage_region("raw_place").alias("region"),
        stage_place("raw_place").alias("place"),
        "row_count",
    )


def place_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each place string into distance, bearing, locality and geographic area.

    '12 km NNE of Town, Area' yields 12, 22.5, 'Town' and 'Area'. The stage table's region holds
    the offset for some strings and the area for others; here they are separate columns.
    """
    place_counts_df = count_by_place(read_table(spark, data_dir, "raw_quakes"))
    return place_counts_df.select("raw_place", *parse_place("raw_place"), "row_count")
