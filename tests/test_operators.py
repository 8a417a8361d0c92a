"""Test the operators against brute force, with low thresholds to force the large-input paths."""

from __future__ import annotations

import itertools
import statistics
from collections import Counter
from random import Random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_same_rows,
    great_circle_km,
    get_physical_plan,
    records,
    session_settings,
    to_tuples,
)
from tremorline.operators import boxes
from tremorline.operators.gaps import SLICE_US, SLICES_PER_DAY, time_gaps
from tremorline.operators.graphs import (
    advance_root_pointers,
    connected_components,
    find_tree_roots,
)
from tremorline.operators.latest import latest_per_key
from tremorline.operators.neighbours import Grid
from tremorline.operators.reach import RangeSearch
from tremorline.operators.totals import (
    exact_medians,
    with_group_totals,
    with_running_total,
)
from tremorline.schemas import DOUBLE, LONG, TEXT, make_schema
from tremorline.sources.inputs import create_small_dataframe


@pytest.fixture
def many_tasks(spark):
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield


def test_latest_per_key_keeps_latest_row_with_null_values(spark):
    rows = [(None, 1, 2.0), (None, 2, None), (7, 3, 1.0), (7, 3, 1.0)]
    numeric_df = create_small_dataframe(
        spark, rows, make_schema(key=LONG, id=LONG, value=DOUBLE)
    )
    string_df = numeric_df.withColumn("value", col("value").cast("string"))
    assert_same_rows(
        latest_per_key(numeric_df, ["key"], ["id"]), [(None, 2, None), (7, 3, 1.0)]
    )
    assert_same_rows(
        latest_per_key(string_df, ["key"], ["id"]), [(None, 2, None), (7, 3, "1.0")]
    )


def test_connected_components_of_chain_star_and_random_edges_over_multiple_passes(
    spark,
):
    rng = Random(1)
    nodes = rng.sample(range(-(10**12), 10**12), 900)
    chain = nodes[:300]
    star = nodes[300:600]
    other_nodes = nodes[600:]
    edges = [*itertools.pairwise(chain), *((star[0], leaf) for leaf in star)]
    edges += [tuple(rng.sample(other_nodes, 2)) for _ in range(120)] * 2
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    result = connected_components(
        create_small_dataframe(spark, edges, make_schema(a=LONG, b=LONG)), 100
    )
    assert_same_rows(
        result, [(node, min(component)) for node, component in components.items()]
    )


def test_finds_roots_of_a_deep_tree(spark):
    edges = [(child, child - 1) for child in range(1, 40)] + [(100, 99)]
    result = find_tree_roots(
        create_small_dataframe(spark, edges, make_schema(id=LONG, parent_id=LONG))
    )
    assert_same_rows(
        result, [(child, 0, child) for child in range(1, 40)] + [(100, 99, 1)]
    )


def test_advance_root_pointers_uses_skew_join_for_a_hot_root(spark):
    parent = when(col("id") % 3 == 0, 1).otherwise(-col("id")).alias("root_id")
    children = spark.range(1, 60_001, numPartitions=8)
    pointers = children.select("id", parent, lit(1).alias("generation"))
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    }
    with session_settings(spark, skew_join_conf):
        advanced = advance_root_pointers(pointers, pointers)
        result = records(advanced)
        assert "skew=true" in get_physical_plan(advanced)
    assert result.root_id[result.moved].to_list() == [-1] * 20_000


def test_totals_of_a_group_spanning_many_partitions(spark, many_tasks):
    rows = [("hot" if number % 10 else "cold", number) for number in range(500)]
    df = create_small_dataframe(spark, rows, make_schema(name=TEXT, number=LONG))
    running_df = with_running_total(df, [col("number")], col("number"), ["name"])
    result = with_group_totals(running_df, ["name"], ["number"], total=col("number"))

    def sum_up_to(group, upper_bound):
        return sum(
            number for name, number in rows if name == group and number <= upper_bound
        )

    assert_same_rows(
        result, [(*row, sum_up_to(*row), sum_up_to(row[0], 500)) for row in rows]
    )


def test_medians_of_groups_spanning_many_partitions(spark, many_tasks):
    rng = Random(2)
    groups = {
        "even": [rng.random() for _ in range(400)],
        "odd": [rng.random() for _ in range(301)],
        "tied": [1.0] * 50 + [2.0] * 50,
        "one": [-3.5],
    }
    rows = [
        (name, value) for name, values in groups.items() for value in (*values, None)
    ]
    df = create_small_dataframe(spark, rows, make_schema(name=TEXT, value=DOUBLE))
    result = exact_medians(df, ["name"], median=col("value"))
    assert_same_rows(
        result, [(name, statistics.median(values)) for name, values in groups.items()]
    )


@pytest.mark.parametrize("days", [[0], [-2, 0, 1, 30]])
def test_gaps_within_and_across_minutes_and_days(spark, days):
    rng = Random(3)
    timestamps = [
        rng.randint(-40, 40) * SLICE_US // 4 + rng.randint(-1, 0) for _ in range(150)
    ]
    timestamps = [
        ts + rng.choice(days) * SLICES_PER_DAY * SLICE_US for ts in timestamps
    ]
    df = create_small_dataframe(
        spark, [("a", ts) for ts in timestamps], make_schema(name=TEXT, at=LONG)
    )
    result = to_tuples(time_gaps(df, ["name"], "at").select("gap_start", "gap", "gaps"))
    expected = Counter(
        (start, end - start) for start, end in itertools.pairwise(sorted(timestamps))
    )
    assert sorted(result) == sorted((*gap, count) for gap, count in expected.items())


def generate_antimeridian_points(
    count: int, degrees: float, weakest: int
) -> pd.DataFrame:
    """Generate rows around a location on the antimeridian, usable as points or sources."""
    rng = np.random.default_rng(count)
    time = rng.integers(-500, 500, count)
    columns = {
        "id": np.arange(count),
        "time": time,
        "magnitude": rng.integers(weakest, 8, count).astype(float),
        "latitude": 60 + rng.uniform(-degrees, degrees, count),
        "longitude": rng.uniform(-degrees, degrees, count) % 360 - 180,
        "reach_km": rng.uniform(20, 60, count),
        "time_from": time,
        "time_to": time + rng.integers(1, 900, count),
    }
    return pd.DataFrame(columns)


def compute_match_matrix(points: pd.DataFrame, sources: pd.DataFrame) -> np.ndarray:
    point = {name: column.to_numpy()[:, None] for name, column in points.items()}
    source = {name: column.to_numpy() for name, column in sources.items()}
    dist_km = great_circle_km(
        point["latitude"], point["longitude"], source["latitude"], source["longitude"]
    )
    in_window = (point["time"] >= source["time_from"]) & (
        point["time"] < source["time_to"]
    )
    return (
        in_window
        & (dist_km <= source["reach_km"])
        & (point["magnitude"] < source["magnitude"])
    )


def to_spark_dfs(spark, *pandas_dfs: pd.DataFrame) -> list:
    return [spark.createDataFrame(pa.Table.from_pandas(pdf)) for pdf in pandas_dfs]


@pytest.mark.parametrize(
    ("degrees", "tile_rows"), [(0.6, 10**6), (0.02, 10**6), (0.6, 300)]
)
def test_range_search_matches_brute_force(spark, degrees, tile_rows):
    points = generate_antimeridian_points(12_000, degrees, weakest=0)
    sources = generate_antimeridian_points(1500, degrees, weakest=6)
    matches = compute_match_matrix(points, sources)
    dfs = to_spark_dfs(spark, points, sources)
    search = RangeSearch(Grid(cube_km=1000.0, slot_length=10_000), tile_rows=tile_rows)

    expected_totals = [
        (
            source.id,
            len(rows),
            rows.magnitude.max(),
            np.log(rows.time - source.time + 7.0).sum(),
        )
        for source, mask in zip(sources.itertuples(), matches.T)
        if len(rows := points[mask])
    ]
    assert_same_rows(search.totals(*dfs, by=["id"], delay_offset=7.0), expected_totals)

    recency = (sources.time + sources.id / len(sources)).to_numpy()
    latest = np.where(matches, recency, -np.inf).argmax(axis=1).tolist()
    expected_pairs = [
        pair for pair, row in zip(enumerate(latest), matches) if row.any()
    ]
    assert_same_rows(search.latest_sources(*dfs), expected_pairs)


@pytest.mark.parametrize("job", ["totals", "latest_sources"])
def test_sources_are_not_replicated_to_fully_covered_subtiles(spark, monkeypatch, job):
    """Use a swarm within range of 50 earlier shocks, plus a few distant points."""
    swarm = generate_antimeridian_points(3000, 0.02, 0)
    distant = generate_antimeridian_points(40, 0.02, 0).assign(latitude=-30.0)
    points = pd.concat([swarm, distant.assign(id=-1 - distant.id)], ignore_index=True)
    sources = generate_antimeridian_points(50, 0.02, 0).assign(
        magnitude=9.0, time=-900, time_from=-900, time_to=900
    )
    tiles, original_cut = [], RangeSearch.cut
    monkeypatch.setattr(
        RangeSearch, "cut", lambda *args: tiles.extend(original_cut(*args)) or tiles
    )
    search = RangeSearch(Grid(cube_km=1000.0, slot_length=10_000), tile_rows=200)

    if job == "totals":
        result = search.totals(*to_spark_dfs(spark, points, sources), by=["id"]).select(
            "id", "count"
        )
        assert_same_rows(result, [(source_id, 3000) for source_id in range(50)])
    else:
        result = search.latest_sources(*to_spark_dfs(spark, points, sources))
        assert_same_rows(result, [(point_id, 49) for point_id in range(3000)])
    tiled_points, replicas = map(records, tiles)
    assert set(replicas.source_id[replicas._path != ""]) == (
        set() if job == "totals" else {49}
    )
    assert set(tiled_points.id[tiled_points._path == ""]) == set(range(-40, 0))


def test_bounding_boxes_avoid_most_pairwise_comparisons_in_a_swarm(spark):
    grid = Grid(cube_km=1000.0, slot_length=10_000)
    points, sources = to_spark_dfs(
        spark,
        generate_antimeridian_points(100_000, 0.02, 0),
        generate_antimeridian_points(20_000, 0.02, 6),
    )
    points = records(grid.place_points(points))
    sources = records(grid.place_sources(sources)).drop_duplicates("source_id")
    arrays = [
        {
            name.removeprefix("source_"): column.to_numpy()
            for name, column in pdf.items()
        }
        for pdf in (points, sources)
    ]
    blocks = list(boxes.iter_match_blocks(*arrays))
    comparisons = sum(mask.size for _, _, mask in blocks if mask is not None)
    bulk_matches = sum(
        len(selected) * len(box) for selected, box, mask in blocks if mask is None
    )
    assert comparisons < bulk_matches / 50
