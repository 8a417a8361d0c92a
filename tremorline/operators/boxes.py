"""Match the points and sources of one tile within a task; `reach` partitions the data into tiles.

Sources are tested against the points' bounding box. A source whose range covers the box matches
all of its points, and one whose range is disjoint from it is pruned. For partial overlaps, the
box is split along the partially covered dimension until few enough pairs remain for brute force.
The cost therefore stays far below the number of pairs, even if every source matches every point.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

Columns = dict[str, np.ndarray]

_BRUTE_FORCE_MAX_PAIRS = 2**15
_SOURCES_PER_BATCH = 512

# Log delays are summed per box using a power series around the box's time midpoint. A box is
# matched in bulk only if its duration does not exceed its shortest delay, so each term is at most
# a third of the previous one, and this many give full precision. A single point needs one term.
SERIES_TERMS = 30


def totals_per_source(
    points: Columns, sources: Columns, offset: float | None
) -> Columns:
    """Aggregate each source's matching points: count, max magnitude and optional log delay sum."""
    size = len(sources["id"])
    count = np.zeros(size, np.int64)
    max_magnitude = np.full(size, -np.inf)
    log_delays = np.zeros(size)
    for source_idx, point_idx, match_mask in iter_match_blocks(points, sources, offset):
        magnitudes = points["magnitude"][point_idx]
        if match_mask is not None:
            magnitudes = np.where(match_mask, magnitudes, -np.inf)
        count[source_idx] += (
            len(point_idx) if match_mask is None else match_mask.sum(axis=1)
        )
        max_magnitude[source_idx] = np.maximum(
            max_magnitude[source_idx], magnitudes.max(axis=-1)
        )
        if offset is not None:
            # Use one row of times for a fully matched box, otherwise one row per point.
            times = points["time"][point_idx].reshape(
                (1, -1) if match_mask is None else (-1, 1)
            )
            min_delays = times.min(axis=1) - sources["time"][source_idx, None] + offset
            min_delays = (
                min_delays
                if match_mask is None
                else np.where(match_mask, min_delays, 1)
            )
            log_delays[source_idx] += _sum_of_logs(
                min_delays, times - times.min(axis=1, keepdims=True)
            )
    totals = {
        **sources,
        "count": count,
        "strongest": max_magnitude,
        "log_delays": log_delays,
    }
    return _rows(totals, count > 0)


def latest_source_per_point(points: Columns, sources: Columns) -> Columns:
    """Return each matched point with its latest matching source, breaking ties by highest id.

    Sources are processed latest first, so points that already have a match skip earlier batches.
    """
    sort_order = np.lexsort((sources["id"], sources["time"]))
    sources = _rows(sources, sort_order)
    latest = np.full(len(points["id"]), -1)
    time = points["time"]
    for batch_start in reversed(range(0, len(sort_order), _SOURCES_PER_BATCH)):
        batch = _rows(sources, slice(batch_start, batch_start + _SOURCES_PER_BATCH))
        in_window = (time >= batch["time_from"].min()) & (time < batch["time_to"].max())
        unmatched = np.flatnonzero((latest < 0) & in_window)
        for source_idx, point_idx, match_mask in (
            iter_match_blocks(_rows(points, unmatched), batch) if len(unmatched) else ()
        ):
            ranks = batch_start + source_idx
            candidates = (
                ranks
                if match_mask is None
                else np.where(match_mask, ranks[:, None], -1)
            )
            latest[unmatched[point_idx]] = np.maximum(
                latest[unmatched[point_idx]], candidates.max(axis=0)
            )
    result = {
        **points,
        "source_time": sources["time"][latest],
        "source_id": sources["id"][latest],
    }
    return _rows(result, latest >= 0)


def iter_match_blocks(
    points: Columns, sources: Columns, delay_offset: float | None = None
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Yield blocks of source and point indices that together contain every match exactly once.

    Each block includes a boolean mask of its matching pairs, or None if all pairs match.
    With a `delay_offset`, fully matched boxes are short enough for the log delay power series.
    """
    # Rows 0 to 2 are x, y and z, row 3 is magnitude and row 4 is time. Magnitudes below the source
    # minimum are equivalent, so they are clamped. Times are relative to the tile's start to stay exact.
    min_magnitude = sources["magnitude"].min()
    start = points["time"].min()
    magnitudes = np.maximum(points["magnitude"], np.nextafter(min_magnitude, -np.inf))
    values = np.stack(
        [points["x"], points["y"], points["z"], magnitudes, points["time"] - start]
    )
    thresholds = [
        sources["magnitude"],
        sources["time_from"] - start,
        sources["time_to"] - start,
    ]
    limits = np.stack(
        [
            sources["x"],
            sources["y"],
            sources["z"],
            sources["squared_reach"],
            *thresholds,
        ]
    )

    pending = [(np.arange(limits.shape[1]), np.arange(values.shape[1]))]
    while pending:
        source_idx, point_idx = pending.pop()
        source_limits, box_values = limits.take(source_idx, axis=1), values.take(
            point_idx, axis=1
        )
        if len(source_idx) * len(point_idx) <= _BRUTE_FORCE_MAX_PAIRS:
            source_limits, box_values = source_limits[:, :, None], box_values[:, None]
            in_radius, is_weaker, in_window = _check_bounds(
                source_limits,
                box_values[:3] - source_limits[:3],
                box_values,
                box_values,
            )
            yield source_idx, point_idx, in_radius & is_weaker & in_window
            continue
        box_min = box_values.min(axis=1)
        box_max = box_values.max(axis=1)
        lower_gap = box_min[:3, None] - source_limits[:3]
        upper_gap = source_limits[:3] - box_max[:3, None]
        overlaps = np.all(
            _check_bounds(
                source_limits,
                np.maximum(lower_gap, upper_gap).clip(0),
                box_max,
                box_min,
            ),
            axis=0,
        )
        covers = np.array(
            _check_bounds(
                source_limits, np.minimum(lower_gap, upper_gap), box_min, box_max
            )
        )
        if delay_offset is not None:
            min_delays = (
                box_min[4] - (sources["time"][source_idx] - start) + delay_offset
            )
            covers[2] &= min_delays >= box_max[4] - box_min[4]
        for dim, covered in zip((np.argmax(box_max[:3] - box_min[:3]), 3, 4), covers):
            if (needs_split := overlaps & ~covered).any():
                pending += [
                    (source_idx[needs_split], half)
                    for half in _split_at_median(point_idx, box_values[dim])
                ]
            overlaps &= covered
        if overlaps.any():
            yield source_idx[overlaps], point_idx, None


def _rows(columns: Columns, indexer: np.ndarray | slice) -> Columns:
    return {name: column[indexer] for name, column in columns.items()}


def _check_bounds(
    limits: np.ndarray, offsets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Check spatial `offsets`, and magnitudes and times from `low` to `high`, against `limits`."""
    squared_radius, magnitude, time_from, time_to = limits[3:]
    in_radius = offsets[0] ** 2 + offsets[1] ** 2 + offsets[2] ** 2 <= squared_radius
    return in_radius, high[3] < magnitude, (low[4] >= time_from) & (high[4] < time_to)


def _split_at_median(
    point_idx: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split the indices at the median into two non-empty parts. `values` must not all be equal."""
    median = np.partition(values, len(values) // 2)[len(values) // 2]
    is_low = values < median if median == values.max() else values <= median
    return point_idx[is_low], point_idx[~is_low]


def _sum_of_logs(min_delays: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Sum log(delay + lag) per source, given its delay to each box and the lags within each box."""
    half_span = lags.max(axis=1) / 2
    sums = lags.shape[1] * np.log(min_delays + half_span)
    for box in np.flatnonzero(half_span):
        powers = np.arange(1, SERIES_TERMS + 1)
        moments = np.vander(1 - lags[box] / half_span[box], SERIES_TERMS + 1, True).sum(
            axis=0
        )[1:]
        ratios = half_span[box] / (min_delays[:, box] + half_span[box])
        sums[:, box] -= np.polynomial.polynomial.polyval(ratios, [0, *moments / powers])
    return sums.sum(axis=1)
