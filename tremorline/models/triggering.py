"""A self-exciting space-time model in which events trigger further events.

The event rate in a half-degree cell is the cell's background rate plus a contribution from
each event of the last ten days in that cell or near its edge. The contribution is a product of
three fitted factors. One depends on the event's size: a constant term plus a term that grows
tenfold per unit of magnitude. The others depend on its distance and delay band, so no decay
law is assumed. All are fitted by expectation maximisation (EM), following Marsan and
Lengline (2008).

No pairwise join of events is needed. The model only requires the total activity of each
trigger type preceding each cell and minute, which is a difference of cumulative sums.

Rates are fitted on the periods that the catalog actually covers. Events with outlier timestamps,
such as 1970, are excluded from training but still scored.
"""

from __future__ import annotations

import itertools
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    ln,
    rint,
    sequence,
    try_divide,
    when,
)

from tremorline.analytics.events import read_events
from tremorline.functions.cells import CellGrid
from tremorline.functions.magnitudes import MAGNITUDE_RANGE
from tremorline.functions.numbers import clamp, floor_divide
from tremorline.functions.times import MINUTE_MS, midnight_millis, to_epoch_micros
from tremorline.session import (
    materialize,
    materialize_with_metrics,
    release,
    run_concurrently,
)

log = logging.getLogger(__name__)

# The global grid has 259,920 cells, which bounds the size of the background rate table.
GRID = CellGrid(per_degree=2)

HOUR, DAY, WEEK = 60, 24 * 60, 7 * 24 * 60

# Delay band boundaries, in minutes.
DELAY_EDGES = (1, HOUR, 6 * HOUR, DAY, 3 * DAY, 10 * DAY)

# Fitting iterates until convergence; reaching this limit indicates a problem.
MAX_PASSES = 500

# Fitting stops when an iteration improves the log-likelihood by less than this per event.
CONVERGENCE_TOLERANCE = 1e-3

# The step size is multiplied by this factor after each step that improves the likelihood.
_STRETCH_GROWTH = 1.4

# The catalog is split into periods at gaps above this multiple of the median gap between active
# days. A period is dropped as an outlier unless it exceeds this fraction of the largest one's events.
_BREAK_GAPS = 30
_STRAY_SHARE = 0.05

# Each cell's history is partitioned into time blocks, each including a ten-day lookback.
_BLOCK = 20 * DAY

_MINUTE_KEY = ["cell", "corner", "minute"]


@dataclass(frozen=True)
class Trigger:
    """A feature of past activity: an `amount` in the same or nearby cells, within a delay band."""

    amount: str
    same_cell: bool
    start: int
    end: int

    @property
    def name(self) -> str:
        return f"{self.amount}_{'here' if self.same_cell else 'near'}_{self.start}"

    @property
    def cells(self) -> int:
        """The number of cells affected: the event's own, or the other three at its nearest corner."""
        return 1 if self.same_cell else 3

    def exposure(self, start: Column | int, end: Column | int) -> Column:
        """Return the row's amount times this band's overlap, in minutes, with `start` to `end`."""
        overlap = least(lit(end), lit(self.end)) - greatest(lit(start), lit(self.start))
        return col(self.amount) * greatest(overlap, lit(0.0))


TRIGGERS = [
    Trigger(amount, same_cell, *delays)
    for amount in ("events", "strength")
    for same_cell in (True, False)
    for delays in itertools.pairwise(DELAY_EDGES)
]

# Array shape of the triggers: (amounts, distances, delay bands).
_FACTORS = (2, 2, len(DELAY_EDGES) - 1)


@dataclass(frozen=True)
class TriggeringModel:
    """Fitted rates in events per minute: a `background` per `cell` and a coefficient per trigger."""

    backgrounds: DataFrame
    shares: np.ndarray
    mean_strength: float

    def with_rates(self, histories: DataFrame) -> DataFrame:
        """Add the `background` and total `rate` columns to the output of `build_minute_histories`."""
        terms = (
            f"{trigger.name} * {coef!r}D"
            for trigger, coef in zip(TRIGGERS, self.shares.tolist())
        )
        joined_df = histories.join(broadcast(self.backgrounds), "cell", "left").fillna(
            0, "background"
        )
        return joined_df.withColumn("rate", col("background") + expr(" + ".join(terms)))

    def next_week(self, histories: DataFrame, now: int) -> DataFrame:
        """Forecast the event count per `cell` for the week after the minute `now`, omitting zeros.

        Each day contributes its background events and the direct offspring of past events,
        plus their descendants over the rest of the week.
        """
        age = now - col("minute")
        recent_df = _explode_to_corner_cells(
            histories.filter(age.between(0, DELAY_EDGES[-1]))
        )
        day = col("day")
        days = explode(lit(list(range(WEEK // DAY)))).alias("day")
        offspring = sum(
            (col("same_cell") == trigger.same_cell).cast("int")
            * trigger.exposure(age + 1 + day * DAY, age + 1 + (day + 1) * DAY)
            * coef
            for trigger, coef in zip(TRIGGERS, self.shares.tolist())
        )
        first_generation = (
            recent_df.select("*", days)
            .select("cell", "day", offspring.alias("events"))
            .union(self.backgrounds.select("cell", days, col("background") * DAY))
        )
        same_cell_size, total_size = (
            lit(self._family_sizes(near))[day] for near in (False, True)
        )
        cascades = first_generation.groupBy(col("cell").alias("origin")).agg(
            F.sum(col("events") * same_cell_size).alias("at_home"),
            F.sum(col("events") * (total_size - same_cell_size)).alias("elsewhere"),
        )
        # Descendants outside the origin cell are distributed evenly over its eight neighbours.
        origin_count = when(col("cell") == col("origin"), col("at_home"))
        return (
            cascades.withColumn("cell", explode(GRID.around("origin")))
            .filter(GRID.y("cell").between(-90 * GRID.per_degree, 90 * GRID.per_degree))
            .groupBy("cell")
            .agg(
                F.sum(origin_count.otherwise(col("elsewhere") / 8)).alias(
                    "expected_next_week"
                )
            )
            .filter(col("expected_next_week") > 0)
            .join(broadcast(self.backgrounds), "cell", "left")
            .withColumn("background_per_week", col("background") * WEEK)
        )

    def _family_sizes(self, include_neighbours: bool) -> list[float]:
        """Return the expected end-of-week cascade size (event plus descendants) for each start day.

        The expectation is computed minute by minute over one week, so it is finite for any
        coefficients. Future events are assumed to have the catalog's mean strength.
        """
        offspring_by_delay = np.zeros(WEEK)
        for trigger, coef in zip(TRIGGERS, self.shares):
            if trigger.same_cell or include_neighbours:
                amount = self.mean_strength if trigger.amount == "strength" else 1
                offspring_by_delay[trigger.start : trigger.end] += (
                    coef * amount * trigger.cells
                )
        sizes = np.ones(WEEK)
        for minute in reversed(range(WEEK)):
            sizes[minute] += (
                offspring_by_delay[1 : WEEK - minute] * sizes[minute + 1 :]
            ).sum()
        return sizes.reshape(-1, DAY).mean(axis=1).tolist()


def bin_events(events: DataFrame) -> DataFrame:
    """Add each event's `cell`, nearest cell `corner` and epoch `minute`."""
    minute = floor_divide(to_epoch_micros("dt"), 60_000_000)
    return events.withColumns(
        {"cell": GRID.cell(), "corner": GRID.corner(), "minute": minute}
    )


def build_minute_histories(events: DataFrame) -> DataFrame:
    """Aggregate `bin_events` output per minute and add a column of prior activity per trigger.

    A window partition holds 30 days of one cell, with at most 16 rows per minute at any event volume.
    """
    # Use integers to keep the cumulative sums exact.
    strength = rint(F.pow(10.0, clamp("magnitude", *MAGNITUDE_RANGE) - 2)).cast("long")
    counts = events.groupBy(*_MINUTE_KEY).agg(
        count("*").alias("events"), F.sum(strength).alias("strength")
    )

    def lagged_cumsum(trigger: Trigger, delay: int) -> Column:
        window = Window.partitionBy("cell", "block").orderBy("minute")
        amount = F.sum(when(col("same_cell") == trigger.same_cell, col(trigger.amount)))
        total = amount.over(window.rangeBetween(Window.unboundedPreceding, -delay))
        return coalesce(total, lit(0))

    history_cols = {
        t.name: lagged_cumsum(t, t.start) - lagged_cumsum(t, t.end) for t in TRIGGERS
    }
    event_block, last_block = (
        floor_divide(col("minute") + delay, _BLOCK) for delay in (0, DELAY_EDGES[-1])
    )
    exploded_df = _explode_to_corner_cells(counts).withColumn(
        "block", explode(sequence(event_block, last_block))
    )
    return exploded_df.withColumns(history_cols).filter(
        col("same_cell") & (col("block") == event_block)
    )


def find_covered_periods(histories: DataFrame) -> list[range]:
    """Infer the catalog's coverage periods from daily event counts and return them as minute ranges."""
    daily_stats = histories.groupBy(floor_divide("minute", DAY)).agg(
        F.min("minute"), F.max("minute"), F.sum("events")
    )
    days = np.array(sorted(daily_stats.collect()), dtype=np.int64).reshape(-1, 4)
    gaps = np.diff(days[:, 0])
    median_gap = np.quantile(gaps, 0.5, method="lower") if len(gaps) else 1
    periods = np.split(days, np.flatnonzero(gaps > _BREAK_GAPS * median_gap) + 1)
    threshold = _STRAY_SHARE * max(period[:, 3].sum() for period in periods)
    return [
        range(period[0, 1], period[-1, 2] + 1)
        for period in periods
        if period[:, 3].sum() > threshold
    ]


def fit_triggering(
    histories: DataFrame, periods: Sequence[range]
) -> tuple[TriggeringModel, list[float]]:
    """Fit materialized `build_minute_histories` output; return the model and log-likelihood history.

    Each iteration attributes every event in `periods` to its possible causes in proportion to
    their rates (E-step), then rescales the rates to match (M-step). Plain EM converges slowly, so
    the step size grows for as long as the likelihood improves (Salakhutdinov and Roweis, 2003).
    Background rates stay distributed; only the trigger sums are collected to the driver.
    """
    minute = col("minute")
    duration = max(1, sum(map(len, periods)))
    period_ends = (
        when(minute.between(period.start, period.stop - 1), period.stop)
        for period in periods
    )
    remaining_minutes = coalesce(*period_ends, lit(None).cast("long")) - minute
    train_df = histories.withColumn("left", remaining_minutes).filter(
        col("left").isNotNull()
    )
    exposure_aggs = [F.sum(t.cells * t.exposure(0, col("left"))) for t in TRIGGERS]
    num_events, total_strength, *exposure = train_df.agg(
        F.sum("events"), F.sum("strength"), *exposure_aggs
    ).first()
    materialized_df = materialize(
        train_df.groupBy("cell").agg((F.sum("events") / duration).alias("rate"))
    )
    if not num_events:
        return (
            TriggeringModel(
                materialized_df.toDF("cell", "background"), np.zeros(len(TRIGGERS)), 0
            ),
            [],
        )

    def build_model(cells: DataFrame, rate: Column, rate_sum: float, coefs: np.ndarray):
        """Build a model normalized so that the expected event count equals the observed count."""
        scale = float(num_events / (rate_sum * duration + coefs @ exposure))
        backgrounds = cells.select("cell", (rate * scale).alias("background"))
        return TriggeringModel(backgrounds, scale * coefs, total_strength / num_events)

    # Initialize with half of the events as background and the rest split evenly across triggers.
    amounts = {"events": float(num_events), "strength": float(total_strength)}
    max_exposure = np.array(
        [amounts[t.amount] * t.cells * (t.end - t.start) for t in TRIGGERS]
    )
    initial_coefs = _safe_divide(num_events / len(TRIGGERS), max_exposure)
    em_model = candidate = build_model(
        materialized_df, col("rate"), num_events / duration, initial_coefs
    )
    step_size, log_likelihoods = 1.0, []
    for _ in range(MAX_PASSES):
        updates = [
            col("background") * F.pow(col("claims") / duration, exponent)
            for exponent in (1, step_size)
        ]
        cells, sums = _compute_responsibilities(candidate.with_rates(train_df), updates)
        gain = (
            sums["log_rates"] - num_events - log_likelihoods[-1]
            if log_likelihoods
            else np.inf
        )
        if gain < 0 and candidate is not em_model:
            release(cells)
            candidate, step_size = em_model, 1.0
            continue
        log_likelihoods.append(sums["log_rates"] - num_events)
        scaling = _compute_trigger_scaling(
            candidate.shares * sums["given"], candidate.shares * exposure
        )
        em_model, candidate = [
            build_model(cells, update, rate_sum, candidate.shares * scaling**exponent)
            for update, rate_sum, exponent in zip(
                updates, sums["steps"], (1, step_size)
            )
        ]
        release(materialized_df)
        materialized_df, step_size = cells, step_size * _STRETCH_GROWTH
        if gain < CONVERGENCE_TOLERANCE * num_events:
            log.info("fitted the triggering model in %d steps", len(log_likelihoods))
            return em_model, log_likelihoods
    raise RuntimeError(
        f"the triggering model had not settled after {MAX_PASSES} passes"
    )


def _compute_responsibilities(
    rates_df: DataFrame, updates: Sequence[Column]
) -> tuple[DataFrame, dict]:
    """Materialize per-cell E-step weights (`claims`), and sum the trigger weights and `updates`."""
    weight = col("events") / col("rate")
    names = [trigger.name for trigger in TRIGGERS]
    cells = rates_df.groupBy("cell", "background").agg(
        F.sum(col("events") * ln("rate")).alias("log_rates"),
        F.sum(weight).alias("claims"),
        *(F.sum(weight * col(name)).alias(name) for name in names),
    )
    update_aggs = {f"step_{i}": F.sum(update) for i, update in enumerate(updates)}
    column_aggs = {name: F.sum(name) for name in ("log_rates", *names)}
    materialized_df, sums = materialize_with_metrics(
        cells, **column_aggs, **update_aggs
    )
    grouped_sums = {
        "given": [sums[name] for name in names],
        "steps": [sums[name] for name in update_aggs],
    }
    return materialized_df, sums | grouped_sums


def _compute_trigger_scaling(
    attributed: np.ndarray, expected: np.ndarray
) -> np.ndarray:
    """Compute trigger multipliers that match expected to attributed counts, one factor at a time."""
    attributed = attributed.reshape(_FACTORS)
    expected = expected.reshape(_FACTORS)
    scaling = 1.0
    for other_axes in ((1, 2), (0, 2), (0, 1)):
        marginal = (expected * scaling).sum(other_axes, keepdims=True)
        scaling = scaling * _safe_divide(
            attributed.sum(other_axes, keepdims=True), marginal
        )
    return scaling.ravel()


def _safe_divide(numerator: np.ndarray | float, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        numerator, denominator, out=np.zeros(denominator.shape), where=denominator > 0
    )


def _explode_to_corner_cells(counts: DataFrame) -> DataFrame:
    """Explode each row to the four cells at its corner, flagging the original with `same_cell`."""
    exploded_df = counts.withColumn("felt_in", explode(GRID.at_corner("corner")))
    return exploded_df.withColumns(
        {"same_cell": col("felt_in") == col("cell"), "cell": col("felt_in")}
    ).drop("felt_in")


def triggering_model_fit(
    spark: SparkSession, data_dir: str, covered: tuple[date, date] | None = None
) -> DataFrame:
    """Return each event with its background probability and its half-degree cell's forecast.

    A low `background_probability` marks an event as triggered by earlier ones. For the cell
    centred on `cell_latitude` and `cell_longitude`, `background_per_week` is the steady rate, and
    `expected_next_week` adds the events triggered in the week after the catalog ends. A cell with
    a positive forecast but no past events gets one row with null event columns. `covered` optionally
    sets the catalog's first and last day, which are otherwise inferred from the events.
    """
    events = bin_events(read_events(spark, data_dir))
    events = materialize(events.select("id", "dt", "magnitude", *_MINUTE_KEY))
    histories = materialize(build_minute_histories(events))
    if covered:
        first, last = (midnight_millis(day) // MINUTE_MS for day in covered)
    periods = [range(first, last + DAY)] if covered else find_covered_periods(histories)
    model, _ = fit_triggering(histories, periods)
    probability = coalesce(try_divide("background", "rate"), lit(1.0))
    # Materialize so that Spark can broadcast these if small, or split skewed partitions otherwise.
    probabilities, forecast = run_concurrently(
        spark,
        lambda: materialize(
            model.with_rates(histories).select(
                *_MINUTE_KEY, probability.alias("chance")
            )
        ),
        lambda: materialize(
            model.next_week(histories, periods[-1][-1] if periods else 0)
        ),
    )
    release(histories)
    cells_without_events = forecast.join(
        probabilities.select("cell").distinct(), "cell", "anti"
    )
    return (
        events.join(probabilities, _MINUTE_KEY)
        .join(forecast, "cell", "left")
        .unionByName(cells_without_events, allowMissingColumns=True)
        .select(
            "id",
            "dt",
            "magnitude",
            col("chance").alias("background_probability"),
            ((GRID.y("cell") + 0.5) / GRID.per_degree).alias("cell_latitude"),
            ((GRID.x("cell") + 0.5) / GRID.per_degree).alias("cell_longitude"),
            "background_per_week",
            "expected_next_week",
        )
        .fillna(0, ["background_per_week", "expected_next_week"])
    )
