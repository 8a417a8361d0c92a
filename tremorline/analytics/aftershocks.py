"""Foreshock and aftershock analysis around strong earthquakes.

In a swarm, a large share of all events can be in range of every shock. These events are
processed by bounding box to avoid enumerating every pair; see `operators.reach` for details.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, expm1, floor, lit, when

from tremorline.analytics.events import read_events
from tremorline.functions.magnitudes import (
    aftershock_duration_days,
    aftershock_radius_km,
)
from tremorline.functions.times import DAY_US, from_epoch_micros, to_epoch_micros
from tremorline.operators.graphs import advance_root_pointers, find_tree_roots
from tremorline.operators.neighbours import Grid
from tremorline.operators.reach import RangeSearch
from tremorline.operators.totals import with_group_totals
from tremorline.session import materialize

# Minimum magnitudes for an event to qualify as a parent or as a mainshock.
MIN_PARENT_MAGNITUDE = 4.0
MIN_MAINSHOCK_MAGNITUDE = 5.0

# Higher magnitudes are data errors whose declustering window would span a continent.
MAX_MAGNITUDE = 10.0

NEIGHBOUR_KM = 50.0
NEIGHBOUR_DAYS = 7
NEIGHBOUR_US = NEIGHBOUR_DAYS * DAY_US

# Omori-Utsu law: aftershock rates decay as (t + c)^-p. These set c (days) and the range of p.
OMORI_OFFSET = 0.05
DECAY_EXPONENT_RANGE = (0.2, 3.0)
MIN_AFTERSHOCKS_FOR_DECAY = 10

# Initial tiles are roughly 15 times a shock's search range in both space and time.
NEIGHBOUR_SEARCH = RangeSearch(Grid(cube_km=1500.0, slot_length=100 * DAY_US))
WINDOW_SEARCH = RangeSearch(Grid(cube_km=1500.0, slot_length=3000 * DAY_US))


def load_timed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load events with `time` in epoch microseconds and materialize them for reuse."""
    time = to_epoch_micros("dt").alias("time")
    events = read_events(spark, data_dir)
    return materialize(events.select("id", time, "magnitude", "latitude", "longitude"))


def aftershock_counts(
    spark: SparkSession, data_dir: str, search: RangeSearch = NEIGHBOUR_SEARCH
) -> DataFrame:
    """Count weaker events within 50 km in the week before and the week after each mainshock.

    Mainshocks have magnitude 5 or more. An event may count towards several mainshocks. Events
    with the same timestamp as the mainshock are excluded from both counts.
    """
    events = load_timed_events(spark, data_dir)
    mainshocks = events.filter(col("magnitude") >= MIN_MAINSHOCK_MAGNITUDE)
    foreshock_windows = _to_range_join_sources(
        mainshocks, from_us=-NEIGHBOUR_US, through_us=-1
    )
    is_after = col("time_from") > col("time")
    counts = (
        search.totals(
            events,
            foreshock_windows.union(_to_range_join_sources(mainshocks)),
            by=["id", "time", "time_from"],
        )
        .groupBy("id")
        .agg(
            F.sum(when(~is_after, col("count"))).alias("foreshocks"),
            F.sum(when(is_after, col("count"))).alias("aftershocks"),
            F.max(when(is_after, col("strongest"))).alias("strongest_aftershock"),
        )
    )
    mainshock_details = mainshocks.select(
        "id", from_epoch_micros("time").alias("dt"), "magnitude"
    )
    return mainshock_details.join(counts, "id", "left").fillna(
        0, ["foreshocks", "aftershocks"]
    )


def declustered_catalog(
    spark: SparkSession, data_dir: str, search: RangeSearch = WINDOW_SEARCH
) -> DataFrame:
    """Return events outside every stronger mainshock's window (Gardner and Knopoff, 1974).

    Estimating independent event rates requires a catalog without aftershocks. Each shock of
    magnitude 5 to 10 removes later, weaker events within a distance and time window that grows
    with its magnitude, even if that shock is itself removed.
    """
    events = load_timed_events(spark, data_dir)
    windows = _to_range_join_sources(
        events.filter(col("magnitude").between(MIN_MAINSHOCK_MAGNITUDE, MAX_MAGNITUDE)),
        reach_km=aftershock_radius_km("magnitude"),
        through_us=floor(aftershock_duration_days("magnitude") * DAY_US),
    )
    aftershocks = search.latest_sources(events, windows)
    return events.join(aftershocks, "id", "anti").select(
        "id",
        from_epoch_micros("time").alias("dt"),
        "magnitude",
        "latitude",
        "longitude",
    )


def aftershock_family_trees(
    spark: SparkSession, data_dir: str, search: RangeSearch = NEIGHBOUR_SEARCH
) -> DataFrame:
    """Link each event to its parent (the latest stronger shock nearby) and its tree's root.

    Only the few events that can be parents need a full traversal; the rest resolve in one step.
    """
    events = load_timed_events(spark, data_dir)
    can_be_parent = col("magnitude") >= MIN_PARENT_MAGNITUDE
    parents = search.latest_sources(
        events, _to_range_join_sources(events.filter(can_be_parent))
    )
    parents = parents.withColumnRenamed("source_id", "parent_id")
    parent_links = materialize(
        events.select("id", "magnitude").join(parents, "id", "left")
    )
    has_parent = col("parent_id").isNotNull()
    initial_pointers = parent_links.select(
        "id",
        "parent_id",
        coalesce("parent_id", "id").alias("root_id"),
        has_parent.cast("int").alias("generation"),
    )
    parent_roots = find_tree_roots(parent_links.filter(can_be_parent & has_parent))
    event_roots = materialize(
        advance_root_pointers(initial_pointers, parent_roots).drop("moved")
    )
    with_family_size = with_group_totals(
        event_roots, ["root_id"], ["id"], family_size=lit(1)
    )
    return with_family_size.select(*event_roots.columns, "family_size")


def aftershock_decay_fit(
    spark: SparkSession, data_dir: str, search: RangeSearch = NEIGHBOUR_SEARCH
) -> DataFrame:
    """Fit the Omori-Utsu decay exponent of each mainshock's aftershocks by maximum likelihood.

    The likelihood depends on the delays only through the mean log delay, so one aggregation is
    enough and the exponent search runs on one row per mainshock.
    """
    events = load_timed_events(spark, data_dir)
    mainshocks = _to_range_join_sources(
        events.filter(col("magnitude") >= MIN_MAINSHOCK_MAGNITUDE)
    )
    totals = search.totals(
        events, mainshocks, ["id", "magnitude"], OMORI_OFFSET * DAY_US
    )
    mean_log_days = col("log_delays") / col("count") - math.log(DAY_US)
    return totals.filter(col("count") >= MIN_AFTERSHOCKS_FOR_DECAY).select(
        "id",
        "magnitude",
        col("count").alias("aftershocks"),
        estimate_decay_exponent(mean_log_days).alias("decay_power"),
    )


def estimate_decay_exponent(mean_log_delay: Column) -> Column:
    """Find the exponent at which the expected log delay equals the observed mean.

    Uses bisection, since the expected log delay decreases as the exponent increases.
    """
    log_min = math.log(OMORI_OFFSET)
    log_range = math.log(NEIGHBOUR_DAYS + OMORI_OFFSET) - log_min

    def expected_log_delay(exponent: Column) -> Column:
        scaled_rate = (1 - exponent) * log_range
        closed_form = -1 / expm1(-scaled_rate) - 1 / scaled_rate
        return log_min + log_range * when(
            F.abs(scaled_rate) < 1e-3, 0.5 + scaled_rate / 12
        ).otherwise(closed_form)

    def bisect(exponent: Column, step: Column) -> Column:
        return exponent + when(
            expected_log_delay(exponent) > mean_log_delay, step
        ).otherwise(-step)

    lower, upper = DECAY_EXPONENT_RANGE
    steps = [(upper - lower) / 2**i for i in range(2, 46)]
    return F.round(aggregate(lit(steps), lit((lower + upper) / 2), bisect), 11)


def _to_range_join_sources(
    shocks: DataFrame,
    reach_km: Column | float = NEIGHBOUR_KM,
    from_us: int = 1,
    through_us: Column | int = NEIGHBOUR_US,
) -> DataFrame:
    """Add the search radius and time bounds needed to use shocks as range join sources."""
    time = col("time")
    return shocks.withColumns(
        {
            "reach_km": lit(reach_km),
            "time_from": time + from_us,
            "time_to": time + through_us + 1,
        }
    )
