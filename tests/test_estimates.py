"""Test sketches against exact results, and models against holdout data and synthetic ground truth."""

import math
import statistics
from collections import Counter, defaultdict
from datetime import datetime

import pytest

from ridestitch.models.anomalies import score_rides
from ridestitch.models.stands import assign_to_stands
from ridestitch.models.tariff import learn_tariff
from ridestitch.plans.fleet import activity, predictions
from ridestitch.plans.live import monitors
from ridestitch.plans.tables import reports
from tests.builders import make_event, make_dataframe, make_metered_ride, write_tables
from tests.compare import collect_rows, run_reference_sql, read_input_rows

HOLDOUT_START = datetime(2025, 4, 1)


@pytest.fixture
def large_sample(samples) -> str:
    return str(samples / "sf0.1")


def duration_millis(start: datetime, end: datetime) -> int:
    return math.floor(round((end - start).total_seconds() * 1000, 3))


def assert_quantile(
    estimate: int, values: list[int], quantile: float, error: float
) -> None:
    values, size = sorted(values), len(values)
    min_rank = max(math.floor((quantile - error) * size), 1)
    max_rank = min(math.ceil((quantile + error) * size) + 1, size)
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def get_group_sizes(groups: dict) -> dict:
    return {key: len(members) for key, members in groups.items()}


def test_approx_active_rides_is_within_tolerance(spark, data_dir):
    rides_by_period = defaultdict(list)
    for row in read_input_rows(data_dir, "ride_events"):
        for period in (f"{row['ts']:%Y-%m-%dT%H}", f"{row['ts']:%Y-%m-%d}", "all"):
            rides_by_period[period].append(row["ride_id"])
    rows = collect_rows(activity.approx_active_rides(spark, data_dir))
    assert {row["period"]: row["event_rows"] for row in rows} == get_group_sizes(
        rides_by_period
    )
    for row in rows:
        assert row["rides"] == pytest.approx(
            len(set(rides_by_period[row["period"]])), rel=0.03, abs=1
        )


def test_approx_heavy_rides_finds_heavy_hitters_and_excludes_infrequent_ids(
    spark, data_dir
):
    counts = Counter(row["ride_id"] for row in read_input_rows(data_dir, "ride_events"))
    total = counts.total()
    rows = collect_rows(activity.approx_heavy_rides(spark, data_dir))
    heavy_hitters = {ride_id for ride_id in counts if counts[ride_id] >= 0.01 * total}
    assert heavy_hitters <= {row["ride_id"] for row in rows}
    for row in rows:
        assert row["total_rows"] == total and counts[row["ride_id"]] >= 0.005 * total
        assert row["event_rows"] == pytest.approx(
            counts[row["ride_id"]], abs=0.001 * total
        )


def test_approx_heavy_rides_is_empty_for_empty_input(spark, tmp_path):
    assert (
        collect_rows(
            activity.approx_heavy_rides(spark, write_tables(tmp_path, ride_events=[]))
        )
        == []
    )


def test_duration_quantiles_are_within_rank_error(spark, data_dir):
    durations = defaultdict(list)
    for row in read_input_rows(data_dir, "stored_sessions"):
        if (row["begin_status"], row["end_status"]) == ("pickup", "dropoff"):
            start_time = row["begin_timestamp"]
            durations[start_time.hour].append(
                duration_millis(start_time, row["end_timestamp"])
            )
    rows = collect_rows(reports.approx_duration_quantiles(spark, data_dir))
    assert {row["hour_of_day"]: row["sessions"] for row in rows} == get_group_sizes(
        durations
    )
    for row in rows:
        for column, quantile in {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}.items():
            assert_quantile(
                row[column], durations[row["hour_of_day"]], quantile, error=0.002
            )


def test_delay_quantiles_are_within_rank_error(spark, data_dir):
    delays = defaultdict(list)
    for row in read_input_rows(data_dir, "ride_messages"):
        if row["ts"]:
            delays[row["received_at"].date()].append(
                duration_millis(row["ts"], row["received_at"])
            )
    rows = collect_rows(monitors.approx_delay_quantiles(spark, data_dir))
    assert {row["received_day"]: row["deliveries"] for row in rows} == get_group_sizes(
        delays
    )
    for row in rows:
        for column, quantile in {
            "p50_ms": 0.5,
            "p99_ms": 0.99,
            "p999_ms": 0.999,
        }.items():
            assert_quantile(
                row[column], delays[row["received_day"]], quantile, error=0.0005
            )


def test_learn_tariff_recovers_known_rates_unless_vehicle_is_stationary(spark):
    (fit,) = collect_rows(
        learn_tariff(make_dataframe(spark, "ride_events", make_metered_ride(1)))
    )
    assert list(fit.values()) == pytest.approx([0, 39, 1.5, 0.4, 0], abs=1e-6)

    stationary_events = [row | {"latitude": 46.0} for row in make_metered_ride(1)]
    (fit,) = collect_rows(
        learn_tariff(make_dataframe(spark, "ride_events", stationary_events))
    )
    assert list(fit.values()) == [0, 39, None, None, None]


def test_score_rides_flags_only_injected_anomalies(spark):
    gps_jump_events = [
        row | {"longitude": -31.4 + row["point_idx"] // 4 % 2}
        for row in make_metered_ride(42)
    ]
    events = [row for ride_index in range(40) for row in make_metered_ride(ride_index)]
    events += (
        make_metered_ride(40, rate=1.6)
        + make_metered_ride(41, turns_back=True)
        + gps_jump_events
    )
    events.append(make_event(9999, "single point", 0, meter_reading=math.nan))
    rows = collect_rows(score_rides(make_dataframe(spark, "ride_events", events)))
    assert len(rows) == 44 and all(0 <= row["anomaly_score"] < math.inf for row in rows)
    flagged_rides = {
        row["ride_id"]: row["suspicion"] for row in rows if row["suspicion"]
    }
    assert flagged_rides == {"r40": "meter", "r41": "detour", "r42": "device"}


def test_trip_duration_model_beats_median_baseline(spark, large_sample):
    trips = run_reference_sql("ride_trips", large_sample)
    training_trips = [trip for trip in trips if trip["dropoff_ts"] < HOLDOUT_START]
    holdout_trips = [trip for trip in trips if trip["pickup_ts"] >= HOLDOUT_START]
    baseline = statistics.median(trip["duration_seconds"] for trip in training_trips)
    holdout_labels = {
        trip["ride_id"]: trip["duration_seconds"] for trip in holdout_trips
    }
    rows = collect_rows(predictions.trip_duration_model(spark, large_sample))
    assert {row["ride_id"]: row["duration_seconds"] for row in rows} == holdout_labels
    median_abs_error = statistics.median(
        abs(r["predicted_seconds"] - r["duration_seconds"]) for r in rows
    )
    assert median_abs_error <= 0.6 * statistics.median(
        abs(baseline - seconds) for seconds in holdout_labels.values()
    )


@pytest.mark.parametrize("training_trips, predicted", [(0, None), (1, 60), (2, 60)])
def test_trip_duration_model_handles_small_training_sets(
    spark, tmp_path, training_trips, predicted
):
    events = []
    for ride_index, start in enumerate([700] + [0] * training_trips):
        events.append(
            make_event(2 * ride_index, f"r{ride_index}", start, ride_status="pickup")
        )
        events.append(
            make_event(
                2 * ride_index + 1, f"r{ride_index}", start + 60, ride_status="dropoff"
            )
        )
    data_dir = write_tables(tmp_path, ride_events=events)
    (row,) = collect_rows(predictions.trip_duration_model(spark, data_dir))
    assert row["predicted_seconds"] == pytest.approx(predicted)


def test_session_resume_model_meets_auc_threshold(spark, large_sample):
    sessions = run_reference_sql("batch_sessions", large_sample)
    sessions_per_ride = Counter(session["session_id"] for session in sessions)
    holdout_labels = {
        (s["session_id"], s["window_id"]): s["span"]["number"] + 1
        < sessions_per_ride[s["session_id"]]
        for s in sessions
        if s["end_status"] != "dropoff" and s["span"]["last_ts"] >= HOLDOUT_START
    }
    rows = collect_rows(predictions.session_resume_model(spark, large_sample))
    assert {
        (row["session_id"], row["window_id"]): row["resumed"] for row in rows
    } == holdout_labels
    assert all(0 <= row["resume_probability"] <= 1 for row in rows)
    positive_scores = [row["resume_probability"] for row in rows if row["resumed"]]
    negative_scores = [row["resume_probability"] for row in rows if not row["resumed"]]
    assert (
        statistics.mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )


def test_demand_forecast_beats_mean_baseline(spark, large_sample):
    sessions = read_input_rows(large_sample, "stored_sessions")
    start_times = [session["begin_timestamp"] for session in sessions]
    hourly_counts = Counter(
        time.replace(minute=0, second=0, microsecond=0) for time in start_times
    )
    baseline = (
        sum(
            datetime(2025, 2, 15) <= time < datetime(2025, 3, 22)
            for time in start_times
        )
        / 840
    )
    rows = collect_rows(predictions.demand_forecast(spark, large_sample))
    assert len({row["hour_start"] for row in rows}) == 168
    assert all(
        row["actual_sessions"] == hourly_counts[row["hour_start"]] for row in rows
    )
    total_abs_error = sum(
        abs(row["forecast_sessions"] - row["actual_sessions"]) for row in rows
    )
    assert total_abs_error <= 0.7 * sum(
        abs(baseline - row["actual_sessions"]) for row in rows
    )


def test_pickups_form_twelve_compact_clusters(spark, large_sample):
    rows = collect_rows(predictions.pickup_clusters(spark, large_sample))
    lon_scale = math.cos(math.radians(statistics.mean(row["latitude"] for row in rows)))
    points = [complex(row["latitude"], row["longitude"] * lon_scale) for row in rows]
    assigned_centroids = [
        complex(row["centre_latitude"], row["centre_longitude"] * lon_scale)
        for row in rows
    ]
    centroids = sorted(
        set(assigned_centroids), key=lambda centroid: (centroid.real, centroid.imag)
    )
    assert len(centroids) == 12
    for row, point, centroid in zip(rows, points, assigned_centroids):
        assert centroids[row["cluster_id"]] == centroid
        assert (
            abs(point - centroid)
            <= min(abs(point - other) for other in centroids) + 1e-12
        )
    global_centroid = sum(points) / len(points)
    within_cluster_sse = sum(
        abs(point - centroid) ** 2
        for point, centroid in zip(points, assigned_centroids)
    )
    assert within_cluster_sse <= 0.13 * sum(
        abs(point - global_centroid) ** 2 for point in points
    )


@pytest.mark.parametrize("places", [3, 13])
def test_stand_count_equals_distinct_locations_up_to_twelve(spark, places):
    rows = [(46 + i / 100, -31.0) for i in range(places)] + [(46.0, -31.0)] * 500
    pickups_df = spark.createDataFrame(rows, "latitude double, longitude double")
    assignments = collect_rows(assign_to_stands(pickups_df))
    assert {row["cluster_id"] for row in assignments} == set(range(min(places, 12)))
