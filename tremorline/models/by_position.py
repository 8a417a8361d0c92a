"""Predict area and magnitude from location, using training events aggregated on a hierarchical grid.

Each prediction comes from the finest cell with enough samples. Dense locations get high
resolution, while sparse ones fall back to coarser cells and ultimately to the whole globe.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    coalesce,
    col,
    explode,
    floor,
    lit,
    min_by,
    percentile,
    rint,
    sequence,
    sqrt,
    struct,
    when,
)

from tremorline.analytics.events import read_area_events
from tremorline.functions.geo import has_valid_coordinates
from tremorline.functions.magnitudes import MAGNITUDE_RANGE
from tremorline.functions.numbers import bucketize, clamp, finite_or_null
from tremorline.functions.times import midnight
from tremorline.session import materialize
from tremorline.sources.inputs import read_stage_date_range

# The models are trained on events before this date and applied to the rest.
TRAINING_END_DATE = date(2024, 2, 1)

# Minimum support for a reliable cell: votes for its top area, or magnitude samples.
MIN_VOTES = 3
MIN_MAGNITUDES = 20

# Within a reliable cell, a depth band with only n samples uses its own median if it differs
# significantly from the cell's median: by at least this threshold divided by sqrt(n).
SIGNIFICANCE_THRESHOLD = 2.0

# Depth band boundaries, in km.
DEPTH_EDGES = (1.0, 5.0, 15.0, 70.0, 300.0)

# Level 0 cells are 1/8 degree wide. The width doubles per level until one cell covers the globe.
_CELLS_PER_DEGREE = 8
_TOP_LEVEL = 12

_CELL_KEY = ["column", "row"]
_ANY_DEPTH = -1


def area_from_position(
    spark: SparkSession, data_dir: str, learning_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Predict the area of each event after the training period by plurality vote of nearby events.

    Many place descriptions contain no area. `area` holds the parsed area, if any, so that the
    predictions can be evaluated.
    """
    is_training = (col("dt") < midnight(learning_ends)).alias("is_earlier")
    events = _with_cell(read_area_events(spark, data_dir))
    events = materialize(
        events.select("id", col("named_area").alias("area"), *_CELL_KEY, is_training)
    )
    train_df = events.filter(col("is_earlier") & col("area").isNotNull())
    top_areas = (
        _explode_levels(train_df.groupBy(*_CELL_KEY, "area").count())
        .groupBy("level", "region", "area")
        .agg(F.sum("count").alias("votes"))
        .groupBy("level", "region")
        .agg(
            min_by("area", struct(-col("votes"), "area")).alias("answer"),
            (F.max("votes") >= MIN_VOTES).alias("is_sure"),
        )
    )
    scoring_df = events.filter(~col("is_earlier"))
    scoring_cells = _explode_levels(scoring_df.select(*_CELL_KEY).distinct())
    predictions = _select_finest_predictions(
        scoring_cells.join(top_areas, ["level", "region"]), _CELL_KEY, ["level"]
    )
    return scoring_df.join(predictions, _CELL_KEY, "left").select(
        "id", "area", col("answer").alias("predicted_area")
    )


def magnitude_estimates(
    spark: SparkSession, data_dir: str, learning_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Estimate magnitudes after the training period as the training median by cell and depth band.

    Magnitudes are binned in steps of 0.05, so each median covers at most 301 distinct values.
    """
    depth_band = coalesce(bucketize("depth", DEPTH_EDGES), lit(_ANY_DEPTH))
    key_cols = [*_CELL_KEY, "band"]

    def read_features(**date_range: date) -> DataFrame:
        stage_df = read_stage_date_range(spark, data_dir, **date_range).filter(
            has_valid_coordinates()
        )
        return _with_cell(stage_df).withColumns(
            {"magnitude": finite_or_null("magnitude"), "band": depth_band}
        )

    def explode_levels_and_bands(cells: DataFrame) -> DataFrame:
        candidate_bands = array_distinct(array("band", lit(_ANY_DEPTH)))
        return _explode_levels(cells).withColumn("depths", explode(candidate_bands))

    binned_magnitude = (rint(clamp("magnitude", *MAGNITUDE_RANGE) * 20) / 20).alias(
        "magnitude"
    )
    train_df = read_features(before=learning_ends).filter(col("magnitude").isNotNull())
    medians = (
        explode_levels_and_bands(train_df.groupBy(*key_cols, binned_magnitude).count())
        .groupBy("level", "region", "depths", "magnitude")
        .agg(F.sum("count").alias("count"))
        .groupBy("level", "region", "depths")
        .agg(
            percentile("magnitude", 0.5, col("count")).alias("answer"),
            F.sum("count").alias("count"),
        )
        .withColumns(
            {
                "is_sure": _is_median_reliable(),
                "ignores_depth": col("depths") == _ANY_DEPTH,
            }
        )
    )
    scoring_df = read_features(since=learning_ends)
    candidates = explode_levels_and_bands(scoring_df.select(*key_cols).distinct()).join(
        medians, ["level", "region", "depths"]
    )
    predictions = _select_finest_predictions(
        candidates, key_cols, ["level", "ignores_depth"]
    )
    return scoring_df.join(predictions, key_cols, "left").select(
        "id", "magnitude", coalesce("answer", lit(0.0)).alias("estimate")
    )


def _is_median_reliable() -> Column:
    """Return whether a depth band's median (`answer`, from `count` samples) is reliable."""
    count = col("count")
    cell_window = Window.partitionBy("level", "region")
    cell_median = F.max(when(col("depths") == _ANY_DEPTH, col("answer"))).over(
        cell_window
    )
    is_significant = (
        F.abs(col("answer") - cell_median) * sqrt(count) >= SIGNIFICANCE_THRESHOLD
    )
    return (count >= MIN_MAGNITUDES) | (
        is_significant & (F.max(count).over(cell_window) >= MIN_MAGNITUDES)
    )


def _with_cell(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "column": floor((col("longitude") + 180) * _CELLS_PER_DEGREE).cast("int"),
            "row": floor((col("latitude") + 90) * _CELLS_PER_DEGREE).cast("int"),
        }
    )


def _explode_levels(cells: DataFrame) -> DataFrame:
    """Explode each level 0 cell into one row per `level`, with the ID of its enclosing `region`."""
    column, row = (
        call_function("shiftright", col(name), col("level")) for name in _CELL_KEY
    )
    levels = cells.withColumn("level", explode(sequence(lit(0), lit(_TOP_LEVEL))))
    return levels.withColumn("region", row * 2**_TOP_LEVEL + column)


def _select_finest_predictions(
    candidates: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Select the finest reliable prediction for each key, falling back to the finest overall.

    The result has at most one row per cell and depth band. It is materialized so that Spark
    knows its size and can broadcast it if small, or split skewed partitions otherwise.
    """
    best_prediction = min_by("answer", struct(~col("is_sure"), *order_cols))
    return materialize(
        candidates.groupBy(*key_cols).agg(best_prediction.alias("answer"))
    )
