"""Magnitude and depth range checks, map marker colors and derived physical quantities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from tremorline.functions.numbers import to_column, finite_or_null

# Magnitude thresholds at which markers change from green to orange and from orange to red.
ORANGE_MIN_MAGNITUDE = 2.0
RED_MIN_MAGNITUDE = 4.0

# Physically plausible ranges. Depths span from above the highest summit to below the deepest known earthquakes.
MAGNITUDE_RANGE = (-5.0, 10.0)
DEPTH_RANGE = (-10.0, 800.0)


def is_plausible_magnitude(magnitude: Column | str) -> Column:
    return to_column(magnitude).between(*MAGNITUDE_RANGE)


def is_plausible_depth(depth: Column | str) -> Column:
    return to_column(depth).between(*DEPTH_RANGE)


def marker_color(magnitude: Column | str) -> Column:
    """Map a magnitude to 'green', 'orange' or 'red'. Null and non-finite values are red so they stand out."""
    mag = finite_or_null(magnitude)
    return (
        when(mag < ORANGE_MIN_MAGNITUDE, "green")
        .when(mag < RED_MIN_MAGNITUDE, "orange")
        .otherwise("red")
    )


def energy_joules(magnitude: Column | str) -> Column:
    """Return the radiated energy according to the Gutenberg-Richter relation."""
    return F.pow(10.0, 1.5 * to_column(magnitude) + 4.8)


def aftershock_radius_km(magnitude: Column | str) -> Column:
    """Return the aftershock distance window of Gardner and Knopoff (1974)."""
    return F.pow(10.0, 0.1238 * to_column(magnitude) + 0.983)


def aftershock_duration_days(magnitude: Column | str) -> Column:
    """Return the aftershock time window of Gardner and Knopoff (1974)."""
    mag = to_column(magnitude)
    return F.pow(
        10.0, when(mag < 6.5, 0.5409 * mag - 0.547).otherwise(0.032 * mag + 2.7389)
    )
