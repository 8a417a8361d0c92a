"""Anomaly scoring of raw reports, to flag the least plausible ones for manual review.

Each score is a log10 surprisal: 2 means a hundred times rarer than usual. Scoring is leave-one-out
over deduplicated events, so a bad report cannot be masked by itself or by its duplicates.
Sparse neighbourhoods back off to wider ones, and then to the global distribution.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    asinh,
    collect_list,
    concat,
    concat_ws,
    explode,
    floor,
    greatest,
    isnull,
    lit,
    log10,
    lower,
    map_from_arrays,
    map_from_entries,
    pmod,
    struct,
    when,
)

from tremorline.functions.geo import has_valid_coordinates
from tremorline.functions.magnitudes import is_plausible_depth, is_plausible_magnitude
from tremorline.functions.numbers import clamp, floor_divide, nullify_non_finite
from tremorline.functions.places import extract_area
from tremorline.operators.latest import latest_per_key
from tremorline.schemas import MEASUREMENTS, RAW_EVENT_KEY
from tremorline.session import materialize, release
from tremorline.sources.inputs import read_table

# Surprisal assigned to an impossible value. A missing depth or magnitude scores 0.
MAX_SURPRISAL = 15.0

# Reports scoring at least this are flagged for review.
REVIEW_THRESHOLD = 3.0

# Grid cell sizes in degrees. A neighbourhood is a cell and the eight cells around it.
_NEAR, _WIDE = 1, 10
_GLOBE = 0
_NEAR_SHARE_OF_GLOBE = 9 / (360 * 180)

# A position or value with at least this probability has zero surprisal.
_USUAL_POSITION, _USUAL_VALUE = 0.02, 0.1

# Prior weights: the pseudo-count given to a wider neighbourhood's estimate in a narrower one.
# For a histogram this is the conventional 0.5 per bin.
_BINS_PER_MEASURE = 20
_POSITION_PRIOR = 2
_VALUE_PRIOR = _BINS_PER_MEASURE / 2

# If latitude and longitude differ by less than this, a position overlaps its swapped counterpart.
_MIRROR_DEGREES = 6

_FACETS = ("area", "depth", "magnitude")


def score_reports(raw: DataFrame) -> DataFrame:
    """Return each raw row with its three surprisals, their sum as `score`, and the `main_cause`.

    Position is scored by the probability that another event from the area in its place text
    lies nearby, so isolated reports score high. It is also anomalous if more of those events lie
    at its swapped coordinates. Depth and magnitude are scored against neighbouring events.
    """
    reports = nullify_non_finite(raw, *MEASUREMENTS).withColumn(
        "kind", _report_profile()
    )
    events = latest_per_key(reports.filter(_has_position()), RAW_EVENT_KEY, ["id"])
    counts = materialize(_count_neighbourhood_features(events.groupBy("kind").count()))
    # Materialize so that Spark can broadcast the result if it is small, or else split skewed keys.
    surprisals = materialize(
        _compute_surprisals(reports.select("kind").distinct(), counts)
    )
    release(counts)

    def score_component(cause: str, is_impossible: Column) -> Column:
        return when(is_impossible, MAX_SURPRISAL).otherwise(F.col(f"{cause}_surprise"))

    scores = {"position": score_component("position", F.col("kind.x").isNull())}
    for name in ("depth", "magnitude"):
        scores[name] = score_component(
            name, F.col(name).isNotNull() & isnull(f"kind.{name}")
        )
    score = sum(scores.values())
    causes = [
        struct(col.alias("by"), lit(name).alias("cause"))
        for name, col in scores.items()
    ]
    return reports.join(surprisals, "kind").select(
        *raw.columns,
        *(col.alias(f"{name}_score") for name, col in scores.items()),
        score.alias("score"),
        when(score > 0, greatest(*causes)["cause"]).alias("main_cause"),
        (score >= REVIEW_THRESHOLD).alias("needs_review"),
    )


def _has_position() -> Column:
    """Check for valid coordinates other than (0, 0), the extract job's missing-value sentinel."""
    return has_valid_coordinates() & (
        (F.col("latitude") != 0) | (F.col("longitude") != 0)
    )


def _report_profile() -> Column:
    """Build a struct of all scoring inputs: grid cell, area and bins; null if missing or invalid."""
    # Depth bins are 2 km thick at the surface, and grow with depth.
    depth_bin = floor(1.5 * asinh(F.col("depth") / 3))
    magnitude_bin = floor(2 * F.col("magnitude"))
    return struct(
        when(_has_position(), floor("longitude")).alias("x"),
        when(_has_position(), floor("latitude")).alias("y"),
        lower(extract_area("place")).alias("area"),
        when(is_plausible_depth("depth"), depth_bin).alias("depth"),
        when(is_plausible_magnitude("magnitude"), magnitude_bin).alias("magnitude"),
    )


def _grid_cell_id(size: int, axes: str = "xy", dx: int = 0, dy: int = 0) -> Column:
    """Return the id of the grid cell at a profile's position, offset by `dx` and `dy` cells."""
    if size == _GLOBE:
        return lit("globe")
    x, y = (floor_divide(f"kind.{axis}", size) for axis in axes)
    return concat_ws(" ", lit(size), pmod(x + dx, 360 // size), y + dy)


def _profile_features() -> dict[str, Column]:
    """Return the features a profile counts towards: the total, its values and non-null flags."""
    values = {name: concat(lit(f"{name} "), F.col(f"kind.{name}")) for name in _FACETS}
    non_null = {
        f"any_{name}": when(values[name].isNotNull(), name) for name in _FACETS[1:]
    }
    return {"all": lit("all"), **values, **non_null}


def _count_neighbourhood_features(profile_counts: DataFrame) -> DataFrame:
    """Count the `events` per feature (`trait`) in the neighbourhood of each cell (`square`)."""
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]
    cells = [
        _grid_cell_id(size, "xy", *offset)
        for size in (_NEAR, _WIDE)
        for offset in offsets
    ]
    return (
        profile_counts.withColumn(
            "trait", explode(array_compact(array(*_profile_features().values())))
        )
        .groupBy(struct("kind.x", "kind.y").alias("kind"), "trait")
        .agg(F.sum("count").alias("count"))
        .withColumn("square", explode(array(*cells, _grid_cell_id(_GLOBE))))
        .groupBy("square", "trait")
        .agg(F.sum("count").alias("events"))
    )


def _compute_surprisals(profiles: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute the position, depth and magnitude surprisals of each report profile (`kind`)."""
    cells = {
        "near": _grid_cell_id(_NEAR),
        "wide": _grid_cell_id(_WIDE),
        "globe": _grid_cell_id(_GLOBE),
        "mirror": _grid_cell_id(_NEAR, "yx"),
    }

    def explode_map(columns: dict[str, Column]) -> Column:
        return explode(map_from_arrays(lit(list(columns)), array(*columns.values())))

    entry = struct(concat_ws(" ", "where", "what"), "events")
    with_counts = (
        profiles.select("*", explode_map(cells).alias("where", "square"))
        .select("*", explode_map(_profile_features()).alias("what", "trait"))
        .join(counts, ["square", "trait"], "left")
        .groupBy("kind")
        .agg(map_from_entries(collect_list(entry)).alias("events"))
    )
    return with_counts.select(
        "kind",
        _position_surprisal().alias("position_surprise"),
        *(_value_surprisal(name).alias(f"{name}_surprise") for name in _FACETS[1:]),
    )


def _leave_one_out_count(scope: str, feature: str) -> Column:
    """Return the number of events with `feature` in `scope`, excluding the report's own event."""
    return greatest(
        F.col("events")[f"{scope} {feature}"] - int(scope != "mirror"), lit(0)
    )


def _smoothed_probability(
    count: Column, total: Column, prior: Column | float, weight: float
) -> Column:
    return (count + weight * prior) / (total + weight)


def _surprisal(probability: Column, baseline: float) -> Column:
    return clamp(log10(baseline / probability), 0.0, MAX_SURPRISAL)


def _position_surprisal() -> Column:
    probability = _NEAR_SHARE_OF_GLOBE
    for feature in ("all", "area"):
        # Treat events in the wide neighbourhood as uniformly distributed over it.
        nearby_count = (
            _leave_one_out_count("near", feature)
            + _leave_one_out_count("wide", feature) * (_NEAR / _WIDE) ** 2
        )
        probability = _smoothed_probability(
            nearby_count,
            _leave_one_out_count("globe", feature),
            probability,
            _POSITION_PRIOR,
        )

    # An area's events are very unlikely to cluster at the swapped coordinates by chance.
    def count_peers(scope: str) -> Column:
        has_area = _leave_one_out_count("globe", "area") > 0
        return when(has_area, _leave_one_out_count(scope, "area")).otherwise(
            _leave_one_out_count(scope, "all")
        )

    is_off_diagonal = F.abs(F.col("kind.x") - F.col("kind.y")) >= _MIRROR_DEGREES
    coincidence_probability = (
        _NEAR_SHARE_OF_GLOBE * (count_peers("near") + 1) / (count_peers("mirror") + 1)
    )
    swap_surprisal = when(
        is_off_diagonal & (count_peers("mirror") > count_peers("near")),
        _surprisal(coincidence_probability, 1.0),
    )
    return greatest(_surprisal(probability, _USUAL_POSITION), swap_surprisal)


def _value_surprisal(measure: str) -> Column:
    def count_by_scope(feature: str) -> list[Column]:
        """Return global, wide and near counts. Wide excludes near, which it often just repeats."""
        globe, wide, near = (
            _leave_one_out_count(scope, feature) for scope in ("globe", "wide", "near")
        )
        return [globe, wide - near, near]

    probability = 1 / _BINS_PER_MEASURE
    for count, total in zip(count_by_scope(measure), count_by_scope(f"any_{measure}")):
        probability = _smoothed_probability(count, total, probability, _VALUE_PRIOR)
    return when(isnull(f"kind.{measure}"), 0.0).otherwise(
        _surprisal(probability, _USUAL_VALUE)
    )


def unusual_report_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every raw report by how anomalous it is for its neighbourhood.

    `score` sums the position, depth and magnitude surprisals, and `main_cause` names the
    largest. `needs_review` is set for a score of at least 3, a thousand times rarer than usual.
    """
    return score_reports(read_table(spark, data_dir, "raw_quakes"))
