"""Geographic clustering of epicentres using spherical k-means."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    col,
    expr,
    greatest,
    lit,
    rint,
)

from tremorline.analytics.events import read_events
from tremorline.functions.geo import AXES, EARTH_RADIUS_KM, cartesian_position
from tremorline.functions.numbers import constant_array, floor_divide
from tremorline.session import materialize, release

CLUSTERS = 20

# Fitting iterates until the centres converge; reaching this limit indicates a problem.
MAX_PASSES = 1000

# Epicentres are aggregated into voxels: a fine grid for training and a coarse one for centre
# initialization. These are the numbers of voxels across the data's extent, whether local or
# global. Fewer than 20,000 coarse voxels can therefore intersect the Earth's surface.
_FINE_CUBES = 3200
_COARSE_CUBES = 50
_FINEST_KM = 0.01

_NUM_INITIALIZATIONS = 20
_CANDIDATES_PER_CENTRE = 8


def fit_centres(events: DataFrame, clusters: int = CLUSTERS) -> np.ndarray:
    """Fit at most `clusters` centres to the `x`, `y` and `z` columns and return unit vectors.

    Only integers are summed across tasks, so the result is deterministic.
    """
    max_extent = greatest(*(F.max(axis) - F.min(axis) for axis in AXES), lit(0.0))
    voxel_km = max(events.agg(max_extent).first()[0] / _FINE_CUBES, _FINEST_KM)
    fine_keys = [rint(col(axis) / voxel_km).cast("long").alias(axis) for axis in AXES]
    counts = materialize(events.groupBy(*fine_keys).count())
    coarse_keys = [floor_divide(axis, _FINE_CUBES // _COARSE_CUBES) for axis in AXES]
    centres = _init_centres(*_compute_centroids(counts, *coarse_keys), clusters)
    if not len(centres):
        return centres
    for _ in range(MAX_PASSES):
        previous, (centres, _) = centres, _compute_centroids(
            counts, nearest_centre(centres)
        )
        if (
            len(centres) == len(previous)
            and _max_centre_shift_km(previous, centres) < voxel_km
        ):
            release(counts)
            return centres
    raise RuntimeError(f"the centres were still moving after {MAX_PASSES} passes")


def nearest_centre(centres: np.ndarray) -> Column:
    """Return the index of the centre closest to the row's `x`, `y` and `z`."""
    dot_products = [
        f"x * {x!r}D + y * {y!r}D + z * {z!r}D" for x, y, z in centres.tolist()
    ]
    similarities = array(*map(expr, dot_products))
    return (array_position(similarities, array_max(similarities)) - 1).cast("int")


def _max_centre_shift_km(before: np.ndarray, after: np.ndarray) -> float:
    return EARTH_RADIUS_KM * np.linalg.norm(after - before, axis=1).max()


def _compute_centroids(
    counts: DataFrame, *group_cols: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's normalized centroid and event count, sorted by group key."""
    sums = counts.groupBy(*group_cols).agg(
        *(F.sum(col(axis) * col("count")) for axis in AXES), F.sum("count")
    )
    table = np.array(sorted(sums.collect()), dtype=float).reshape(
        -1, len(group_cols) + 4
    )
    vectors = table[:, -4:-1]
    vectors[~vectors.any(axis=1)] = (0, 0, 1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True), table[:, -1]


def _init_centres(points: np.ndarray, weights: np.ndarray, clusters: int) -> np.ndarray:
    """Return the best of several greedy k-means++ seedings (Arthur and Vassilvitskii, 2007)."""
    if len(points) <= clusters:
        return points
    rng = np.random.default_rng(0)

    def sample_centres() -> tuple[float, list[int]]:
        selected, cost = [], 2 * weights
        while len(selected) < clusters and cost.any():
            candidates = rng.choice(
                len(points), _CANDIDATES_PER_CENTRE, p=cost / cost.sum()
            )
            costs = np.minimum(
                cost, weights * np.maximum(1 - points[candidates] @ points.T, 0)
            )
            best = costs.sum(axis=1).argmin()
            selected = [*selected, candidates[best]]
            cost = costs[best]
        return cost.sum(), selected

    return points[min(sample_centres() for _ in range(_NUM_INITIALIZATIONS))[1]]


def epicentre_clusters(
    spark: SparkSession, data_dir: str, clusters: int = CLUSTERS
) -> DataFrame:
    """Assign each event to the nearest fitted cluster centre (20 clusters by default).

    Clustering uses coordinates only, so it is unaffected by missing or inconsistently spelled
    place descriptions.
    """
    position_cols = [km.alias(axis) for axis, km in cartesian_position().items()]
    events = materialize(read_events(spark, data_dir).select("id", *position_cols))
    centres = fit_centres(events, clusters)
    if not len(centres):
        centres = np.array([[1.0, 0.0, 0.0]])
    x, y, z = centres.T
    latitudes, longitudes = np.degrees(
        [np.arctan2(z, np.hypot(x, y)), np.arctan2(y, x)]
    )
    return events.select("id", nearest_centre(centres).alias("cluster")).withColumns(
        {
            "center_latitude": constant_array(latitudes)[col("cluster")],
            "center_longitude": constant_array(longitudes)[col("cluster")],
        }
    )
