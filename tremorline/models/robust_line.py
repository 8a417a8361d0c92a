"""Linear regression of magnitude on depth, using Huber loss to limit the influence of outliers."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, try_divide, when

from tremorline.functions.magnitudes import MAGNITUDE_RANGE, is_plausible_depth
from tremorline.functions.numbers import clamp, constant_array, is_finite
from tremorline.schemas import DOUBLE, LONG, make_schema
from tremorline.session import materialize, release
from tremorline.sources.inputs import read_table, create_small_dataframe

# The loss is half the squared residual up to this threshold, and linear beyond it.
HUBER_DELTA = 1.0

MAX_PASSES = 200

# Weight of the outliers in the Hessian: 0 gives a Newton step, which is exact near the
# solution, and 1 gives reweighted least squares, which is slow but never increases the loss.
_DAMPINGS = (0.0, 1e-6, 1e-3, 0.03, 0.3, 1.0)

_FIT_SCHEMA = make_schema(n=LONG, slope=DOUBLE, intercept=DOUBLE, mean_loss=DOUBLE)


def fit_huber_line(stage_df: DataFrame) -> DataFrame:
    """Return the line that minimizes Huber loss, as one row. Each iteration evaluates several
    steps in one pass over the distinct points and keeps the best, so a few usually suffice.
    """
    valid_df = stage_df.filter(is_plausible_depth("depth") & is_finite("magnitude"))
    points = materialize(valid_df.groupBy("depth", "magnitude").count())
    n, min_depth, max_depth, magnitude_sum = points.agg(
        F.sum("count"),
        F.min("depth"),
        F.max("depth"),
        F.sum(col("count") * clamp("magnitude", *MAGNITUDE_RANGE)),
    ).first()
    if min_depth == max_depth:
        return create_small_dataframe(
            stage_df.sparkSession, [(n or 0, None, None, None)], _FIT_SCHEMA
        )

    scaled_df = points.withColumn(
        "x", (col("depth") - min_depth) / (max_depth - min_depth)
    )
    best = _select_best_line(scaled_df, [np.array([magnitude_sum / n, 0.0])])
    for _ in range(MAX_PASSES):
        if np.abs(best.pull).max() <= 1e-13 * n:
            break
        previous, best = best, _select_best_line(
            scaled_df, [_step(best, damping) for damping in _DAMPINGS]
        )
        if np.allclose(best.line, previous.line, rtol=1e-13, atol=1e-13):
            break
    else:
        raise RuntimeError(f"the line was still moving after {MAX_PASSES} passes")
    release(points)
    slope = best.line[1] / (max_depth - min_depth)
    fit = (n, slope, best.line[0] - slope * min_depth, best.loss / n)
    return create_small_dataframe(stage_df.sparkSession, [fit], _FIT_SCHEMA)


def _select_best_line(points: DataFrame, lines: list[np.ndarray]) -> Row:
    """Return the best of the candidate `lines`, with its loss, negative gradient and Hessian terms."""
    x, count = col("x"), col("count")
    residual = col("magnitude") - col("line")[0] - col("line")[1] * x
    clipped_residual = clamp(residual, -HUBER_DELTA, HUBER_DELTA)
    is_inlier = F.abs(residual) <= HUBER_DELTA
    weights = {
        "inliers": when(is_inlier, 1.0).otherwise(0.0),
        "outliers": when(is_inlier, 0.0).otherwise(
            try_divide(clipped_residual, residual)
        ),
    }
    candidates = (
        points.select("*", posexplode(constant_array(lines)).alias("index", "line"))
        .groupBy("index")
        .agg(
            F.sum(count * clipped_residual * (residual - clipped_residual / 2)).alias(
                "loss"
            ),
            array(
                F.sum(count * clipped_residual), F.sum(count * clipped_residual * x)
            ).alias("pull"),
            *(
                array(
                    *(F.sum(count * weight * power) for power in (1, x, x * x))
                ).alias(name)
                for name, weight in weights.items()
            ),
        )
        .withColumn("line", constant_array(lines)[col("index")])
        .collect()
    )
    # Near the solution, losses differ only by rounding error, so break ties by smallest gradient.
    min_loss = min(row.loss for row in candidates)
    tied_candidates = [row for row in candidates if row.loss <= min_loss * (1 + 1e-13)]
    return min(tied_candidates, key=lambda row: (np.abs(row.pull).max(), row["index"]))


def _step(current: Row, damping: float) -> np.ndarray:
    sum_w, sum_wx, sum_wxx = np.array(current.inliers) + damping * np.array(
        current.outliers
    )
    return (
        current.line
        + np.linalg.lstsq([[sum_w, sum_wx], [sum_wx, sum_wxx]], current.pull)[0]
    )


def robust_depth_magnitude_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Huber regression of magnitude on depth over the whole stage table.

    Residuals are clipped to [-1, 1] in the gradient, which caps the influence of outliers.
    Rows with implausible depths are excluded.
    """
    return fit_huber_line(read_table(spark, data_dir, "stage_quakes"))
