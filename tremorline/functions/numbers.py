"""Helpers for cleaning, binning and formatting numeric columns."""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    col,
    format_string,
    from_json,
    greatest,
    least,
    lit,
    regexp_replace,
    when,
)

# Enough decimal places to format the smallest double without scientific notation.
_MAX_DECIMAL_PLACES = 340


def to_column(value: Column | str) -> Column:
    """Return a Column given a Column or a column name, as Spark's built-in functions accept."""
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return false for either infinity and for NaN (which Spark orders above both); null for null."""
    return (to_column(value) > -math.inf) & (to_column(value) < math.inf)


def finite_or_null(value: Column | str) -> Column:
    """Return the value, or null if it is NaN or infinite."""
    return when(is_finite(value), to_column(value))


def nullify_non_finite(df: DataFrame, *column_names: str) -> DataFrame:
    """Replace non-finite values in the given columns with null."""
    return df.withColumns({name: finite_or_null(name) for name in column_names})


def floor_divide(dividend: Column | str, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    quotient = call_function("div", to_column(dividend), lit(divisor))
    return quotient - (to_column(dividend) % divisor < 0).cast("long")


def clamp(value: Column | str, lower: float, upper: float) -> Column:
    """Clamp a value to the range [`lower`, `upper`]. The value must not be null."""
    return least(greatest(to_column(value), lit(lower)), lit(upper))


def bucketize(value: Column | str, edges: Sequence[float]) -> Column:
    """Return the bucket index: the count of ascending `edges` <= the value, or null if it is not finite."""
    return sum((finite_or_null(value) >= edge).cast("int") for edge in edges)


def constant_array(numbers: ArrayLike) -> Column:
    """Convert an n-dimensional numeric array, such as model weights, to a constant array column."""
    values = np.asarray(numbers, dtype=float)
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def format_plain_decimal(value: Column | str) -> Column:
    """Format a finite number with no exponent and at least one decimal place, e.g. 2.0 or 0.0001."""
    finite_value = finite_or_null(value)
    text = finite_value.cast("string")
    padded = format_string(f"%.{_MAX_DECIMAL_PLACES}f", finite_value)
    return when(
        text.contains("E"), regexp_replace(padded, r"(?<=\d)0+$", "")
    ).otherwise(text)


def format_two_decimals(value: Column | str) -> Column:
    """Format a number with exactly two decimal places, preserving nulls."""
    return when(to_column(value).isNotNull(), format_string("%.2f", value))
