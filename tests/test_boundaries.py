"""Boundary tests for the reports, using small synthetic inputs and hand-computed results."""

import math

import pytest

from ridestitch.batch.screening import EventQualityTables
from ridestitch.plans.catalog import discover_queries
from ridestitch.sinks.batches import BatchId
from tests.builders import (
    METRES_PER_DEGREE,
    at,
    make_change,
    make_event,
    make_dataframe,
    message,
    make_metered_ride,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows

MIDNIGHT, HOUR = 600, 3600


@pytest.fixture
def report(spark, tmp_path):
    """Provide a function that runs a query on given tables and returns sorted tuples, floats rounded."""

    def run_query(name: str, *columns: str, **tables: list[dict]) -> list[tuple]:
        result = discover_queries()[name](spark, write_tables(tmp_path, **tables))
        return sorted(
            tuple(
                round(value, 6) if isinstance(value, float) else value
                for value in row.values()
            )
            for row in collect_rows(result.select(*columns or "*"))
        )

    return run_query


def latitude_at_offset(metres: float) -> float:
    return 46 + metres / METRES_PER_DEGREE


def make_track_events(
    ride_id: str, first_id: int, *points: tuple[float, float]
) -> list[dict]:
    """Build one ride event for each (seconds, metres north) point."""
    numbered = enumerate(points, first_id)
    return [
        make_event(n, ride_id, ts, latitude=latitude_at_offset(metres))
        for n, (ts, metres) in numbered
    ]


def test_burst_requires_three_errors_and_20_percent_error_rate_and_ends_at_empty_bucket(
    report,
):
    buckets = {0: (3, 15), 1: (3, 3), 3: (3, 3), 4: (3, 16), 5: (2, 2)}
    rows = [
        message(
            make_event(n, "" if n < errors else "ride", 0), received_at=at(600 * bucket)
        )
        for bucket, (errors, deliveries) in buckets.items()
        for n in range(deliveries)
    ]
    assert report("error_bursts", ride_messages=rows) == [
        (at(0), at(1200), 18, 6, 1.0),
        (at(1800), at(2400), 3, 3, 1.0),
    ]


def test_history_adds_version_only_for_strictly_greater_change(report):
    changes = [
        make_change(1, "a", 9),
        make_change(1, "a", 9),
        make_change(2, "a", 9),
        make_change(3, "a", 9, trigger_info="ON_TIME"),
        make_change(4, "a", 16, ingested_at=at(3)),
        make_change(5, "a", 10, trigger_info="LATE"),
        make_change(6, "", 1),
    ]
    columns = ("version", "change_id", "valid_from", "valid_to")
    assert report("session_history", *columns, session_changes=changes) == [
        (1, 1, at(1), at(3)),
        (2, 3, at(3), at(3)),
        (3, 4, at(3), None),
    ]


def test_snapshot_includes_only_changes_ingested_strictly_before_it(report):
    final_fields = {"trigger_info": "ON_TIME", "end_status": "dropoff"}
    changes = [
        make_change(1, "a", 2),
        make_change(2, "a", 5, ingested_at=at(MIDNIGHT), **final_fields),
        make_change(3, "A", 1, ingested_at=at(MIDNIGHT)),
        make_change(4, "", 1, ingested_at=at(MIDNIGHT + HOUR)),
        make_change(5, "a", 3, ingested_at=at(MIDNIGHT + 2 * HOUR)),
    ]
    assert report("session_table_snapshots", session_changes=changes) == [
        (at(MIDNIGHT), 1, 1, 1, 2),
        (at(MIDNIGHT + HOUR), 2, 1, 1, 6),
        (at(MIDNIGHT + 3 * HOUR), 2, 1, 1, 6),
    ]


def test_watermark_stall_requires_at_least_one_minute(report):
    deliveries = [
        (0, -5),
        (60, -5),
        (61, 1),
        (120.999, 1),
        (130, 2),
        (130, 2),
        (200.0009, 2),
    ]
    rows = [
        message(make_event(1, "r", 0, watermark, received_at=at(time)))
        for time, watermark in deliveries
    ]
    assert report("watermark_stalls", ride_messages=rows) == [
        (at(-5), at(0), at(60), 2, 65_000, at(61)),
        (at(2), at(130), at(200.0009), 3, 198_000, None),
    ]


def test_position_jump_is_unreachable_from_two_mutually_reachable_neighbours(report):
    events = [
        *make_track_events("jumps", 0, (0, 0), (1, 300), (4, 40)),
        *make_track_events("comes back in time", 10, (0, 0), (1, 289), (4, 40)),
        *make_track_events("keeps racing", 20, (0, 0), (1, 300), (4, 600)),
        *make_track_events("starts far off", 30, (0, 9000), (1, 0), (2, 0)),
        *make_track_events("frozen clock", 40, (0, 20), (0, 500), (0, 60)),
    ]
    assert report(
        "position_jumps", "message_id", "fixed_latitude", ride_events=events
    ) == [
        (1, round(latitude_at_offset(10), 6)),
        (41, round(latitude_at_offset(20), 6)),
    ]


def test_meter_audit_tolerates_one_cent_error_and_missing_points(report):
    readings = {0: 3.0, 1: 3.26, 2: 3.5201, 4: 9.0, 5: 1.0, 6: math.nan, 7: 50.0}
    events = [
        make_event(n, "r", n, point_idx=n, meter_reading=value)
        for n, value in readings.items()
    ]
    assert report("meter_audit", ride_events=events) == [
        (2, "r", 2, 3.26, 3.5201, 0.0101, "jump"),
        (5, "r", 5, 9.0, 1.0, -8.25, "reset"),
    ]


def test_stop_requires_one_minute_of_steps_under_ten_metres(report):
    events = make_track_events(
        "r", 0, (0, 0), (30, 9.9), (60, 19.8), (70, 29.9), (129.999, 30), (300, 99)
    )
    assert report(
        "ride_stops", ride_events=[*events, events[1] | {"received_at": at(999)}]
    ) == [("r", at(0), at(60), 3, round(latitude_at_offset(9.9), 6), -31.4)]


def test_message_is_lost_only_if_all_deliveries_are_dropped(report):
    events = [
        make_event(1, "a", 0, watermark=29.999),
        make_event(2, "b", 0, watermark=30),
        make_event(3, "b", 0, watermark=40, ride_status="dropoff"),
        make_event(1, "a", 0, watermark=90, received_at=at(90), ride_status="dropoff"),
        make_event(3, "renamed", 0, watermark=90, received_at=at(90)),
    ]
    assert report("late_wait_sweep", ride_events=events) == [
        (0, 0, 4, 2, 2, 2),
        (10, 1, 3, 1, 2, 2),
        (30, 2, 2, 0, 0, 1),
        (60, 2, 2, 0, 0, 1),
        (300, 4, 0, 0, 0, 0),
        (3600, 4, 0, 0, 0, 0),
    ]


def test_write_load_counts_duplicates_and_breaks_ties_by_id(report):
    writes = [(0, "a2"), (0, "a2"), (59, "a1"), (60, "a1"), (61, "A"), (62, "")]
    changes = [make_change(change_id, key, 1) for change_id, key in writes]
    assert report("destination_write_load", session_changes=changes) == [
        ("sessions_A", 1, 1, "A", 1.0, 1),
        ("sessions_a", 4, 2, "a1", 0.5, 3),
    ]


def test_inflated_meter_rate_gets_highest_anomaly_score(report):
    events = [
        row for n in range(40) for row in make_metered_ride(n, rate=3 if n == 17 else 1)
    ]
    scores = report(
        "ride_anomaly_scores", "anomaly_score", "ride_id", ride_events=events
    )
    assert len(scores) == 40 and scores[-1][1] == "r17"


def test_screening_passes_boundary_values_unchanged_and_is_idempotent(spark, tmp_path):
    valid_events = [
        make_event(1, "r", 0, latitude=90.0, longitude=-180.0, passenger_count=8)
    ] * 2
    valid_events.append(make_event(2, "r", 0, latitude=0.0, meter_reading=0.0))
    invalid_event = make_event(
        3, "r", 0, latitude=math.nan, passenger_count=9, ride_status="Pickup"
    )
    tables = EventQualityTables(spark, str(tmp_path))
    for _ in range(2):
        tables.screen(
            make_dataframe(spark, "ride_events", [*valid_events, invalid_event]),
            BatchId("monday"),
        )
    assert_same_rows(tables.clean.read(), valid_events)
    (quarantined,) = tables.quarantine.read().collect()
    assert quarantined.failed_rules == ["position", "status", "passengers"]
