"""Tests for neighbour searches around mainshocks, including when every tile is treated as dense."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.support import assert_matches_sql, to_tuples, write_tables
from tremorline.analytics import aftershocks
from tremorline.analytics.aftershocks import NEIGHBOUR_SEARCH
from tremorline.analytics.relocations import link_relocated_reports

KM_PER_DEGREE = 111.195


def fit_decay_exponent_by_grid_search(delays: np.ndarray) -> float:
    exponents = np.linspace(0.2, 3.0, 100_000)
    normalizer = (7.05 ** (1 - exponents) - 0.05 ** (1 - exponents)) / (1 - exponents)
    return exponents[
        np.argmax(-exponents * np.log(delays + 0.05).mean() - np.log(normalizer))
    ]


@pytest.fixture(scope="module")
def planted_sequences(tmp_path_factory) -> str:
    """Write well-separated aftershock sequences with decay exponents 0.1, 0.9, 1.6 and 4."""
    rng = np.random.default_rng(1)
    start = datetime(2024, 1, 1)
    rows = []
    for exponent in (0.1, 0.9, 1.6, 4.0):
        low = 0.05 ** (1 - exponent)
        high = 7.05 ** (1 - exponent)
        delays = (low + (high - low) * rng.random(3000)) ** (1 / (1 - exponent)) - 0.05
        location = {"latitude": 10.0 * exponent, "longitude": 20.0}
        rows.append({"dt": start, "magnitude": 6.0, **location})
        rows += [
            {"dt": start + timedelta(days), "magnitude": 2.0, **location}
            for days in delays
        ]
    return write_tables(tmp_path_factory.mktemp("sequences"), stage_quakes=rows)


def test_decay_exponent_is_independent_of_tile_size(spark, planted_sequences):
    small_tile_config = replace(NEIGHBOUR_SEARCH, tile_rows=1000)
    default_fits = sorted(
        to_tuples(aftershocks.aftershock_decay_fit(spark, planted_sequences))
    )
    small_tile_fits = sorted(
        to_tuples(
            aftershocks.aftershock_decay_fit(
                spark, planted_sequences, small_tile_config
            )
        )
    )
    assert np.array(small_tile_fits) == pytest.approx(np.array(default_fits), abs=1e-8)
    assert [fit[-1] for fit in small_tile_fits] == pytest.approx(
        [0.2, 0.9, 1.6, 3.0], abs=0.05
    )


def test_relocations_link_cells_on_any_matching_origin_pair(spark, tmp_path):
    """Origin clusters are spaced near the link threshold, so each case depends on a few pairs."""
    rng, rows = np.random.default_rng(2), []
    for case in range(150):
        for east_km, delay_ms in ((0.0, 0), (rng.uniform(14, 22), rng.integers(4000))):
            rows += [
                {
                    "time": (case - 75) * 61_000 + int(delay_ms + rng.integers(1200)),
                    "latitude": rng.uniform(0, 5) / KM_PER_DEGREE,
                    "longitude": (east_km + rng.uniform(-15, -10)) / KM_PER_DEGREE % 360
                    - 180,
                }
                for _ in range(5)
            ]
    data_dir = write_tables(tmp_path, raw_quakes=rows)
    linked_df = link_relocated_reports(spark, data_dir)
    assert_matches_sql(linked_df, data_dir, "link_relocated_reports")
