"""Test the parallel operators against single-threaded reference implementations."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ridestitch.operators import components, ordered, proximity
from ridestitch.operators.medians import median_seconds
from ridestitch.operators.ordered import (
    RunningAggregate,
    build_time_slice_column,
    with_lag_lead,
    with_running_aggregates,
)
from ridestitch.operators.panes import replay_panes
from ridestitch.operators.simplify import simplify_tracks
from ridestitch.plans.catalog import discover_queries
from ridestitch.plans.fleet import journeys
from ridestitch.runtime import settings
from tests import brute_force
from tests.builders import (
    at,
    make_event,
    make_dataframe,
    make_edge_case_events,
    write_tables,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_input_rows,
)


@pytest.fixture
def tiny_arrow_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.fixture
def rows_per_slice(monkeypatch):
    """Force profiling regardless of input size and return a setter for the target rows per slice."""
    monkeypatch.setattr(ordered, "_TOO_SMALL_TO_PROFILE", 0)
    return lambda row_count: monkeypatch.setattr(ordered, "ROWS_PER_SLICE", row_count)


@pytest.mark.parametrize("keys", [["key"], []])
def test_sliced_windows_match_native_windows(spark, keys):
    value = F.when(F.hash("id") % 4 != 0, F.hash("id", "id") % 50)
    df = spark.range(400).select(
        (F.hash("id") % 3).alias("key"),
        F.floor(F.sqrt("id")).alias("slice"),
        "id",
        value.alias("value"),
    )
    window = Window.partitionBy(*keys).orderBy("id")
    row_struct = F.struct("id", "value")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = df.select(
        "id",
        F.lag(row_struct).over(window)["id"].alias("before"),
        F.lead(row_struct).over(window)["value"].alias("after"),
        F.zeroifnull(F.sum("value").over(preceding_window)).alias("sum"),
        F.min("value")
        .over(window.rowsBetween(1, Window.unboundedFollowing))
        .alias("min"),
    )
    aggregates = {
        "sum": RunningAggregate("sum", F.col("value")),
        "min": RunningAggregate("min", F.col("value"), later=True),
    }
    lag_lead_df = with_lag_lead(df, keys, ["id"], ["previous", "next"])
    aggregated_df = with_running_aggregates(lag_lead_df, keys, ["id"], **aggregates)
    actual_df = aggregated_df.select(
        "id", "previous.id", "next.value", *aggregates
    ).toDF(*expected_df.columns)
    assert_same_rows(actual_df, collect_rows(expected_df))


def test_only_hot_keys_get_narrower_slices(spark, rows_per_slice):
    rows_per_slice(1000)
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id") % 500)
    df = spark.range(60_000).select(
        key.alias("key"), F.timestamp_millis("id").alias("time")
    )
    slice_counts_df = df.groupBy(
        "key", build_time_slice_column(df, ["key"], "time")
    ).count()
    slice_counts = collect_rows(slice_counts_df)
    assert max(row["count"] for row in slice_counts) <= 1500
    assert {
        key
        for key, count in Counter(row["key"] for row in slice_counts).items()
        if count > 1
    } == {-1}


def test_slice_width_adapts_to_event_bursts(spark, rows_per_slice):
    rows_per_slice(1000)
    micros = F.when(F.col("id") % 2 == 0, 10**9 + F.col("id")).otherwise(
        F.col("id") * 50_000
    )
    df = spark.range(60_000).select(F.timestamp_micros(micros).alias("time"))
    slices = df.groupBy(build_time_slice_column(df, [], "time"))
    slice_stats = (
        slices.agg(F.count("*"), F.min("time"), F.max("time"))
        .orderBy("slice")
        .collect()
    )
    assert (
        len(slice_stats) <= 120
        and max(size for _, size, _, _ in slice_stats) <= 60_000 / 12
    )
    assert all(
        earlier["max(time)"] < later["min(time)"]
        for earlier, later in pairwise(slice_stats)
    )


@pytest.mark.parametrize(
    "name",
    ["ride_trips", "ride_stops", "derived_watermark_lateness", "upsert_outcomes"],
)
def test_narrow_slices_preserve_query_results(spark, odd_data, rows_per_slice, name):
    rows_per_slice(4)
    assert_matches_sql(spark, discover_queries()[name], odd_data)


def test_narrow_slices_preserve_panes(spark, odd_data, rows_per_slice):
    rows_per_slice(4)
    expected = brute_force.simulate_live_job(
        read_input_rows(odd_data, "ride_events")
    ).panes
    assert_same_rows(discover_queries()["pane_replay"](spark, odd_data), expected)


def test_medians_are_exact_across_buckets(spark):
    rng = random.Random(2)
    groups = {
        size: [
            rng.choice([-3, 0, 1, 1, 7]) * 10**6 + rng.randrange(3) for _ in range(size)
        ]
        for size in range(1, 40)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    durations_df = spark.createDataFrame(rows, "key int, value bigint")
    medians_df = median_seconds(durations_df, ["key"], F.col("value"))
    expected = [
        {"key": key, "median_seconds": statistics.median(values) / 1e6}
        for key, values in groups.items()
    ]
    assert_same_rows(medians_df, expected)


def test_groups_are_preserved_across_arrow_batches(spark, tiny_arrow_batches):
    events = make_edge_case_events(seed=8, count=300)
    panes_df = replay_panes(make_dataframe(spark, "ride_events", events))
    assert_same_rows(panes_df, brute_force.simulate_live_job(events).panes)


def test_finds_connected_components_spanning_multiple_tasks(
    spark, monkeypatch, tiny_arrow_batches
):
    monkeypatch.setattr(components, "_BATCHES_PER_CONTRACTION", 1)
    nodes = random.Random(4).sample(range(260), 260)
    path = nodes[:150]
    ring = nodes[150:200]
    star = nodes[200:]
    star_edges = [(star[0], node) for node in star]
    edges = [*pairwise(path), *pairwise(ring + ring[:1]), *star_edges, (999, 999)]
    actual_df = components.connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint")
    )
    expected = [
        {"node": node, "component": min(component)}
        for component in (path, ring, star)
        for node in sorted(component)[1:]
    ]
    assert_same_rows(actual_df, expected)


@pytest.mark.parametrize("tile", [proximity.SITES_PER_TILE, 1])
def test_ride_chains_handle_dense_areas_pole_and_antimeridian(
    spark, tmp_path, monkeypatch, tile
):
    monkeypatch.setattr(proximity, "SITES_PER_TILE", tile)
    rng, events = random.Random(9), []
    location_samplers = [
        lambda: (46.3, -31.4),
        lambda: (46.3 + rng.uniform(0, 0.02), -31.4 + rng.uniform(0, 0.02)),
        lambda: (90 - rng.uniform(0, 0.005), rng.uniform(-180, 180)),
        lambda: (rng.uniform(0, 0.01), rng.choice([179.999, -179.999])),
    ]
    for ride_index in range(400):
        sample_location = rng.choice(location_samplers)
        start = rng.randrange(0, 1500, 15)
        for event_index, ts in enumerate([start, start + rng.choice([0, 30, 90])]):
            coordinates = dict(zip(("latitude", "longitude"), sample_location()))
            events.append(
                make_event(
                    2 * ride_index + event_index, f"r{ride_index}", ts, **coordinates
                )
            )
    data_dir = write_tables(tmp_path, ride_events=events)
    rows = assert_matches_sql(spark, journeys.ride_chains, data_dir)
    assert {1, 2, 3} < {row["chain_rides"] for row in rows}


def distance_to_segment(point: complex, start: complex, end: complex) -> float:
    projection = ((point - start) / (end - start)).real if end != start else 0
    return abs(point - start - min(max(projection, 0), 1) * (end - start))


def count_retained_inner_points(track: list[complex], tolerance: float) -> int:
    distances = [distance_to_segment(point, track[0], track[-1]) for point in track]
    if max(distances) <= tolerance:
        return 0
    split_index = distances.index(max(distances))
    subtracks = track[: split_index + 1], track[split_index:]
    return 1 + sum(
        count_retained_inner_points(subtrack, tolerance) for subtrack in subtracks
    )


def test_simplified_tracks_stay_within_tolerance_with_few_points(spark, data_dir):
    retained_by_id = {
        row["message_id"]: row
        for row in collect_rows(journeys.track_simplify(spark, data_dir))
    }
    points_by_ride = defaultdict(list)
    reference_count = 0
    for point in sorted(
        run_reference_sql("track_points", data_dir), key=lambda point: point["number"]
    ):
        points_by_ride[point["ride_id"]].append(point)
    for points in points_by_ride.values():
        track = [complex(point["longitude"], point["latitude"]) for point in points]
        retained_indices = [
            i for i, point in enumerate(points) if point["message_id"] in retained_by_id
        ]
        for i in retained_indices:
            assert retained_by_id[points[i]["message_id"]].items() <= points[i].items()
        assert (retained_indices[0], retained_indices[-1]) == (0, len(points) - 1)
        for start, end in pairwise(retained_indices):
            for point in track[start:end]:
                assert distance_to_segment(point, track[start], track[end]) <= 0.0002
        reference_count += min(len(track), 2) + count_retained_inner_points(
            track, 0.0002
        )
    assert len(retained_by_id) <= 1.1 * reference_count


def test_hot_key_track_slices_are_independent_of_input_order_and_redeliveries(spark):
    # The track is a straight line, so only slice endpoints are retained. It has five minutes of
    # events followed by a burst at a single timestamp.
    times = [*range(300), *[300] * 150]
    events = [
        make_event(i, "hot", ts, latitude=46 + i / 1e5) for i, ts in enumerate(times)
    ]
    redeliveries = [row | {"received_at": at(9000)} for row in events[:60]] * 3
    for rows in (events, (events + redeliveries)[::-1]):
        simplified_df = simplify_tracks(
            make_dataframe(spark, "ride_events", rows), points_per_slice=100
        )
        slice_bounds = [0, 60, 120, 180, 240, 300, 400, 450]
        endpoints = [
            endpoint
            for start, stop in pairwise(slice_bounds)
            for endpoint in (start, stop - 1)
        ]
        assert sorted(row.message_id for row in simplified_df.collect()) == endpoints
