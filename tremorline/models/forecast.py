"""Forecast each area's event count one day ahead.

The dashboard's moving average weights three days equally. Bursts decay within days, so a
better forecast combines the previous day with the area's typical level, using fitted weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    hour,
    lit,
    sqrt,
)

from tremorline.analytics.areas import area_date_window
from tremorline.analytics.charts import MOVING_AVERAGE_DAYS
from tremorline.analytics.events import read_area_events
from tremorline.models.by_position import TRAINING_END_DATE
from tremorline.operators.calendar import fill_missing_dates
from tremorline.operators.scalars import with_scalar_columns
from tremorline.session import materialize

PREDICTORS = ("yesterday", "last_evening", "baseline", "usual_level", "long_mean")

# Events from this hour (UTC) onward indicate whether a burst was still active at the end of the day.
_EVENING_START_HOUR = 18

_USUAL_LEVEL_DAYS = 28

# Prior strength in pseudo-observations (days). Regularizes small samples toward the moving average.
_PRIOR_DAYS = 1.0


def build_daily_series(events: DataFrame) -> DataFrame:
    """Return daily `events` counts from each area's first date to the table's last, with the
    `PREDICTORS` computed from preceding dates only."""
    counts = materialize(
        events.groupBy("area", "event_date").agg(
            count("*").alias("events"),
            count_if(hour("dt") >= _EVENING_START_HOUR).alias("evening"),
        )
    )
    last_date = counts.agg(F.max("event_date").alias("event_date"))
    padded_counts = (
        with_scalar_columns(counts.select("area").distinct(), last_date)
        .unionByName(counts, allowMissingColumns=True)
        .groupBy("area", "event_date")
        .agg(F.sum("events").alias("events"), F.sum("evening").alias("evening"))
    )

    def over_prior_days(agg_expr: Column, days: int | None) -> Column:
        start = Window.unboundedPreceding if days is None else -days
        return agg_expr.over(area_date_window().rowsBetween(start, -1))

    return fill_missing_dates(padded_counts, ["area"], "event_date").withColumns(
        {
            "first_date": F.min("event_date").over(area_date_window()),
            "yesterday": over_prior_days(avg("events"), 1),
            "last_evening": over_prior_days(avg("evening"), 1),
            "baseline": over_prior_days(F.sum("events"), MOVING_AVERAGE_DAYS)
            / MOVING_AVERAGE_DAYS,
            # Average the square roots to limit the influence of past bursts.
            "usual_level": over_prior_days(avg(sqrt("events")), _USUAL_LEVEL_DAYS) ** 2,
            "long_mean": over_prior_days(avg("events"), None),
        }
    )


def fit_weights(series: DataFrame) -> dict[str, float]:
    """Fit predictor weights shared by all areas, using weighted least squares in one aggregation.

    Variance grows with the count, so days that follow high activity get a lower sample weight.
    """
    sample_weight = 1 / (1 + col("baseline") + col("long_mean"))
    products = [
        coalesce(F.sum(sample_weight * col(left) * col(right)), lit(0.0))
        for left in PREDICTORS
        for right in (*PREDICTORS, "events")
    ]
    sums = np.reshape(series.agg(*products).first(), (len(PREDICTORS), -1))
    prior_weights = np.array([name == "baseline" for name in PREDICTORS])
    weights = np.linalg.solve(
        sums[:, :-1] + _PRIOR_DAYS * np.eye(len(PREDICTORS)),
        sums[:, -1] + _PRIOR_DAYS * prior_weights,
    )
    # Round so that the weights do not depend on floating-point summation order.
    return dict(zip(PREDICTORS, weights.round(6).tolist()))


def next_day_count_forecast(
    spark: SparkSession, data_dir: str, learning_ends: date = TRAINING_END_DATE
) -> DataFrame:
    """Return the actual count, moving average and forecast for each area and post-training date.

    The weights are fitted on dates before `learning_ends`, and each forecast uses only data
    from preceding days.
    """
    events = read_area_events(spark, data_dir)
    series = build_daily_series(events).filter(col("first_date") < learning_ends)
    weights = fit_weights(series.filter(col("event_date") < learning_ends))
    forecast = greatest(
        sum(col(name) * weight for name, weight in weights.items()), lit(0.0)
    )
    return series.filter(col("event_date") >= learning_ends).select(
        "area", "event_date", "events", "baseline", forecast.alias("forecast")
    )
