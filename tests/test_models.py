"""Test the models against brute-force results, synthetic ground truth and held-out rows."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_same_rows,
    create_df,
    to_millis,
    records,
    run_sql_to_pandas,
    to_tuples,
    write_tables,
)
from tremorline.models import triggering
from tremorline.models.anomalies import score_reports, unusual_report_scores
from tremorline.models.blasts import blast_classifier
from tremorline.models.by_position import area_from_position, magnitude_estimates
from tremorline.models.clusters import epicentre_clusters
from tremorline.models.forecast import next_day_count_forecast
from tremorline.models.robust_line import fit_huber_line, robust_depth_magnitude_fit
from tremorline.plans.transform import backfill
from tremorline.sources.inputs import read_table
from tremorline.sql import load_sql

SPLIT_DATE = datetime(2024, 2, 1)

# The edge-case tables start later than the sample, so they need a later train/test split.
EDGE_CASE_SPLIT_DATE = date(2024, 3, 5)


def read_table_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module")
def withheld_tables(sample_tables, tmp_path_factory) -> str:
    """Write the sample in reverse order, with held-out labels altered to detect leakage."""
    stage_rows = read_table_rows(sample_tables, "stage_quakes")
    for row in stage_rows:
        if row["dt"] and row["dt"] >= SPLIT_DATE:
            row.update(
                place="Town, Elsewhere",
                magnitude=row["magnitude"] and row["magnitude"] + 3,
            )
    features = read_table_rows(sample_tables, "feed_features")
    for properties in (row["properties"] or {} for row in features):
        if (properties.get("time") or 0) >= to_millis("2024-02-15"):
            properties["type"] = "explosion"
    data_dir = tmp_path_factory.mktemp("withheld")
    return write_tables(
        data_dir, stage_quakes=stage_rows[::-1], feed_features=features[::-1]
    )


def to_unit_vectors(latitude: pd.Series, longitude: pd.Series) -> np.ndarray:
    lat = np.radians(latitude)
    lon = np.radians(longitude)
    return np.stack(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], 1
    )


def assert_same_column(
    left: pd.DataFrame, right: pd.DataFrame, key: str, column: str
) -> None:
    assert dict(zip(left[key], left[column])) == dict(zip(right[key], right[column]))


def test_huber_fit_is_robust_to_an_outlier_and_requires_two_depths(spark):
    inliers = [{"depth": 10.0 * step, "magnitude": 1 + step / 10} for step in range(41)]
    outlier = {"depth": 200.0, "magnitude": 1e6}
    fit = fit_huber_line(create_df(spark, "stage_quakes", [*inliers, outlier])).first()
    assert (fit.slope, fit.intercept) == pytest.approx((0.01, 1 + 1 / 41))
    single_depth_df = create_df(spark, "stage_quakes", [outlier, inliers[20]])
    assert to_tuples(fit_huber_line(single_depth_df)) == [(2, None, None, None)]


@pytest.fixture(scope="module")
def regional_tables(tmp_path_factory) -> str:
    """Write 18 tight clusters of events, all within 20 km."""
    rng = np.random.default_rng(1)
    centres = np.repeat(rng.uniform(40.0, 40.15, (18, 2)), 40, axis=0)
    rows = [
        {
            "dt": SPLIT_DATE,
            "magnitude": 1.0,
            "latitude": latitude,
            "longitude": longitude,
        }
        for latitude, longitude in rng.normal(centres, 0.002)
    ]
    return write_tables(tmp_path_factory.mktemp("regional"), stage_quakes=rows)


def test_clusters_do_not_depend_on_row_order(spark, sample_tables, withheld_tables):
    first, second = (
        epicentre_clusters(spark, path) for path in (sample_tables, withheld_tables)
    )
    assert sorted(to_tuples(first)) == sorted(to_tuples(second))


def test_predicts_held_out_areas_without_label_leakage(
    spark, sample_tables, withheld_tables
):
    result = records(area_from_position(spark, sample_tables))
    labelled = result[result.area.notna()]
    assert (
        len(labelled) >= 500
        and (labelled.area == labelled.predicted_area).mean() >= 0.93
    )
    assert result.predicted_area.notna().all()
    relabelled = records(area_from_position(spark, withheld_tables))
    assert_same_column(result, relabelled, "id", "predicted_area")


def test_estimates_held_out_magnitudes_without_label_leakage(
    spark, sample_tables, withheld_tables
):
    result = records(magnitude_estimates(spark, sample_tables))
    train = run_sql_to_pandas(
        sample_tables, "FROM stage_quakes WHERE dt < '2024-02-01'"
    )
    baseline_mae = (result.magnitude - train.magnitude.median()).abs().mean()
    assert (result.magnitude - result.estimate).abs().mean() <= 0.7 * baseline_mae
    relabelled = records(magnitude_estimates(spark, withheld_tables))
    assert_same_column(result, relabelled, "id", "estimate")


def test_scores_held_out_blasts_without_label_leakage(
    spark, sample_tables, withheld_tables
):
    result = records(blast_classifier(spark, sample_tables))
    blasts, others = (
        result.score[result.is_blast == label].to_numpy() for label in (True, False)
    )
    assert min(len(blasts), len(others)) >= 15
    assert (np.sign(blasts[:, None] - others).mean() + 1) / 2 >= 0.9
    relabelled = records(blast_classifier(spark, withheld_tables))
    assert_same_column(result, relabelled, "event_id", "score")


def test_forecast_beats_moving_average_without_lookahead(
    spark, sample_tables, tmp_path
):
    result = records(next_day_count_forecast(spark, sample_tables)).set_index(
        ["area", "event_date"]
    )
    errors = {
        name: math.dist(result[name], result.events)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast"] <= 0.98 * errors["baseline"]

    counts = run_sql_to_pandas(sample_tables, load_sql("distinct_events")).value_counts(
        result.index.names
    )
    for (area, day), row in result.iterrows():
        recent = [counts.get((area, day - timedelta(lag)), 0) for lag in range(4)]
        assert (row.events, row.baseline) == pytest.approx(
            (recent[0], sum(recent[1:]) / 3)
        )

    cutoff = datetime(2024, 2, 20, 12)
    rows = [
        row
        for row in read_table_rows(sample_tables, "stage_quakes")
        if (row["dt"] or cutoff) < cutoff
    ]
    truncated = records(
        next_day_count_forecast(spark, write_tables(tmp_path, stage_quakes=rows))
    )
    truncated = truncated.set_index(result.index.names).forecast
    assert truncated.to_list() == pytest.approx(
        result.forecast[truncated.index].to_list()
    )


def test_learns_areas_and_magnitudes_from_synthetic_sites(spark, tmp_path):
    """Two sites lie on opposite sides of the antimeridian; a third has shallow and deep events."""
    sites = [
        ("East", 179.5, 8.0, 1.0),
        ("West", -179.5, None, 2.5),
        ("Arc", 20.0, 8.0, 1.5),
    ]
    sites.append(("Arc", 20.0, 400.0, 4.5))
    rng, stage_rows = np.random.default_rng(1), []
    for hour in range(-200, 40):
        area, longitude, depth, magnitude = sites[hour % len(sites)]
        row = {
            "dt": SPLIT_DATE + timedelta(hours=hour),
            "place": f"Town,\t{area}" if hour < 0 else None,
            "magnitude": magnitude if hour < 0 else 9.0,
            "latitude": rng.uniform(-0.2, 0.2),
            "longitude": longitude + rng.uniform(-0.2, 0.2),
            "depth": depth or math.nan,
        }
        stage_rows.append(row)
    invalid = [
        {},
        {**stage_rows[-1], "latitude": 91.0},
        {**stage_rows[0], "magnitude": math.inf},
    ]
    data_dir = write_tables(tmp_path, stage_quakes=stage_rows + invalid)
    holdout = [(row_id, sites[(row_id - 1) % len(sites)]) for row_id in range(201, 241)]
    assert_same_rows(
        area_from_position(spark, data_dir), [(n, None, site[0]) for n, site in holdout]
    )
    assert_same_rows(
        magnitude_estimates(spark, data_dir), [(n, 9.0, site[3]) for n, site in holdout]
    )


def test_synthetic_noon_blasts_score_higher_than_earthquakes(spark, tmp_path):
    def make_feature(
        hour: int, event_type: str | None, depth: float, **overrides
    ) -> dict:
        time = to_millis("2024-02-15") + hour * 3_600_000
        return {
            "event_id": f"{event_type} {hour}",
            "properties": {"time": time, "mag": 1.5, "type": event_type, **overrides},
            "geometry": {"coordinates": [0.0, 45.0, depth]},
        }

    quakes = [
        make_feature(hour, "earthquake", hour % 7 * 2.0) for hour in range(-999, 99, 2)
    ]
    blasts = [make_feature(hour, "quarry blast", 0.0) for hour in range(-996, 99, 24)]
    deleted = make_feature(12, "quarry blast", 0.0, status="deleted", updated=1)
    incomplete = {**make_feature(5, None, 0.0, mag=math.nan), "geometry": None}
    features = [deleted, *quakes, *blasts, incomplete, {"event_id": "no time"}]
    result = records(
        blast_classifier(spark, write_tables(tmp_path, feed_features=features))
    )
    scores = result.groupby(result.is_blast.astype(str)).score
    assert scores.count().to_dict() == {"True": 3, "False": 49, "None": 1}
    assert scores.min()["True"] > 0.5 > scores.max()["False"]


def test_forecast_learns_that_synthetic_bursts_last_one_day(spark, tmp_path):
    event = {"magnitude": 1.0, "latitude": 0.0, "longitude": 0.0, "place": "Town, Area"}
    rows = [
        {**event, "dt": SPLIT_DATE + timedelta(days=day, seconds=second)}
        for day in range(-100, 30)
        for second in range(60 if day % 11 == 0 else 5)
    ]
    new_area_event = {**event, "dt": SPLIT_DATE, "latitude": 1.0, "place": "Town, New"}
    data_dir = write_tables(
        tmp_path, stage_quakes=[*rows, *rows[-9:], new_area_event, {}]
    )
    result = records(next_day_count_forecast(spark, data_dir))
    assert set(result.area) == {"Area"} and sorted(result.events) == [5] * 27 + [60] * 3
    assert math.dist(result.forecast, result.events) < 0.9 * math.dist(
        result.baseline, result.events
    )


def test_predicts_a_known_area_far_from_all_training_points(spark, tmp_path):
    event = {
        "magnitude": 1.0,
        "latitude": 90.0,
        "longitude": 180.0,
        "place": "Pole, North",
    }
    antipode = {**event, "latitude": -90.0, "longitude": -180.0, "place": None}
    rows = [{**event, "dt": SPLIT_DATE - timedelta(1)}, {**antipode, "dt": SPLIT_DATE}]
    result = area_from_position(spark, write_tables(tmp_path, stage_quakes=rows))
    assert to_tuples(result) == [(2, None, "North")]


@pytest.fixture(scope="module")
def triggered_tables(tmp_path_factory) -> str:
    """Write ten sites with 1.4 background events a week. Five have a mainshock with 60 aftershocks;
    the last mainshock is six hours before the data ends. A depth of 1 labels the aftershocks.
    """
    rng = np.random.default_rng(1)
    start = datetime(2023, 1, 1)
    rows = []
    for site, shock_day in enumerate([50, 100, 150, 200, 299.75, *[None] * 5]):
        location = {"latitude": 5.1 * site + 0.1, "longitude": 179.99, "depth": 0.0}
        events = [(day, 2.0, 0.0) for day in rng.uniform(0, 300, 60)]
        if shock_day:
            delays = 0.02 * np.exp(rng.uniform(0, 5.5, 60))
            events += [
                (shock_day, 6.0, 0.0),
                *((shock_day + delay, 2.0, 1.0) for delay in delays),
            ]
        for day, magnitude, depth in events:
            longitude = rng.choice([179.99, -179.99]) if depth else 179.99
            overrides = {"magnitude": magnitude, "depth": depth, "longitude": longitude}
            rows += (
                [{**location, **overrides, "dt": start + timedelta(day)}]
                if day <= 300
                else []
            )
    return write_tables(tmp_path_factory.mktemp("triggered"), stage_quakes=rows)


def test_triggering_model_separates_aftershocks_from_background(
    spark, triggered_tables
):
    result = records(triggering.triggering_model_fit(spark, triggered_tables))
    rows = result.merge(
        run_sql_to_pandas(triggered_tables, "SELECT id, depth FROM stage_quakes")
    )
    mean_probabilities = rows.groupby("depth").background_probability.mean()
    assert mean_probabilities[0.0] > 0.9 and mean_probabilities[1.0] < 0.1

    sites = rows[rows.cell_longitude > 0].groupby("cell_latitude").first()
    assert sites.background_per_week.to_list() == pytest.approx([1.4] * 10, rel=0.2)
    rate_ratios = (sites.expected_next_week / sites.background_per_week).to_list()
    assert rate_ratios.pop(4) > 5 and max(rate_ratios) < 2


def test_backfilled_timestamp_outliers_are_scored_without_affecting_rates(
    spark, warehouse, sample_tables, tmp_path
):
    backfill(warehouse, read_table(spark, sample_tables, "raw_quakes"))
    staged = warehouse.stage.read().toArrow().to_pylist()
    valid = [row for row in staged if row["dt"].year > 2000]
    future = {**valid[0], "id": -1, "dt": datetime(2099, 1, 1), "magnitude": 6.0}
    clean, dirty = (
        records(
            triggering.triggering_model_fit(
                spark, write_tables(path, stage_quakes=rows)
            )
        )
        for path, rows in (
            (tmp_path / "clean", valid),
            (tmp_path / "dirty", [*staged, future]),
        )
    )
    assert (dirty["dt"].dt.year < 2000).any() and dirty.id.count() > clean.id.count()
    assert dirty.dropna().background_probability.between(0, 1).all()
    keys = ["cell_latitude", "cell_longitude"]
    rates = ["background_per_week", "expected_next_week"]
    before, after = (result.groupby(keys)[rates].first() for result in (clean, dirty))
    assert after.loc[before.index].to_numpy() == pytest.approx(
        before.to_numpy(), rel=1e-6
    )
    assert (clean[clean.id.isna()].expected_next_week > 0).sum() > 100


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_flags_swapped_coordinates_and_isolated_outliers_in_real_reports(
    spark, data_root, scale
):
    rows = read_table_rows(str(data_root / scale), "raw_quakes")
    rng = np.random.default_rng(1)
    valid_if_swapped = [row for row in rows if 0 < abs(row["longitude"] or 0) <= 90]
    swapped = [
        {
            **row,
            "id": -1 - i,
            "latitude": row["longitude"],
            "longitude": row["latitude"],
        }
        for i, row in enumerate(rng.choice(valid_if_swapped, 100))
    ]
    extreme = {"time": 1, "magnitude": 9.9, "depth": 790.0, "latitude": -70.0}
    places = [
        "Town, Misspelt",
        None,
        Counter(row["place"] for row in rows).most_common(1)[0][0],
    ]
    outliers = [
        {**extreme, "id": -1000 - i, "longitude": 10.0 + 50 * i, "place": place}
        for i, place in enumerate(places)
    ]
    scored = score_reports(create_df(spark, "raw_quakes", rows + swapped + outliers))
    flags = (
        records(scored.select("id", "needs_review"))
        .set_index("id")
        .needs_review.sort_index()
    )
    assert flags.loc[:-1000].all()
    assert flags.loc[-100:-1].mean() >= 0.9
    assert flags.loc[0:].mean() <= 0.02


def test_flags_injected_anomalies_with_their_cause(spark):
    rng = np.random.default_rng(1)
    defaults = {
        "place": "Town, Area",
        "latitude": 30.5,
        "longitude": 60.5,
        "depth": 8.0,
    }
    reports = [
        {**defaults, "time": time, "magnitude": rng.uniform(1, 2)}
        for time in range(3000)
    ]
    cases = [
        ("position", {"latitude": 60.5, "longitude": 30.5}),
        ("position", {"latitude": 0.0, "longitude": 0.0}),
        ("position", {"latitude": None}),
        ("depth", {"depth": 600.0}),
        ("depth", {"depth": -999.0}),
        ("magnitude", {"magnitude": 8.5}),
    ]
    anomalies = [
        {**reports[0], **overrides, "time": -1 - n}
        for n, (_, overrides) in enumerate(cases)
    ]
    benign = [{**defaults, "time": -9, "magnitude": math.nan}]
    scored = score_reports(
        create_df(spark, "raw_quakes", reports + anomalies * 15 + benign)
    )
    flagged = scored.where("needs_review").select("time", "main_cause").distinct()
    assert_same_rows(flagged, [(-1 - n, cause) for n, (cause, _) in enumerate(cases)])
