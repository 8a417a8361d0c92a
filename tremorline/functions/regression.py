"""Least-squares regression of magnitude on depth, using aggregates that merge across partitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    greatest,
    lit,
    regr_sxx,
    regr_sxy,
    regr_syy,
    sqrt,
    try_divide,
    when,
)


def linear_regression_aggs() -> list[Column]:
    """Return aggregates for `n`, `slope`, `intercept`, `r_squared` and `slope_std_err`.

    Input rows must have both depth and magnitude. The fit requires two distinct depths, checked
    by comparing min and max, since floating-point error can give a constant column nonzero variance.
    """
    x, y, n = "depth", "magnitude", count("*")
    has_distinct_depths = F.min(x) < F.max(x)
    sxx = regr_sxx(y, x)
    sxy = regr_sxy(y, x)
    syy = regr_syy(y, x)
    slope = when(has_distinct_depths, try_divide(sxy, sxx))
    explained_ss = slope * sxy
    slope_variance = try_divide(greatest(syy - explained_ss, lit(0.0)), (n - 2) * sxx)
    return [
        n.alias("n"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(F.min(y) < F.max(y), try_divide(explained_ss, syy)).alias("r_squared"),
        when(has_distinct_depths & (n > 2), sqrt(slope_variance)).alias(
            "slope_std_err"
        ),
    ]
