"""Tests for batch sessionization and pane replay."""

from datetime import date

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ridestitch import SessionPolicy, recover_sessions
from ridestitch.batch.daily_loads import DailySessionLoader
from ridestitch.operators.panes import replay_panes
from ridestitch.operators.sessions import replay_sessions
from ridestitch.operators.spans import merge_spans
from tests import brute_force
from tests.builders import at, make_event, make_dataframe, make_edge_case_events, window
from tests.compare import assert_same_rows, collect_rows


def compute_sessions(spark, events: list[dict]) -> list[dict]:
    rows = collect_rows(recover_sessions(make_dataframe(spark, "ride_events", events)))
    return sorted(rows, key=lambda row: (row["session_id"], row["window_id"]))


def test_inactivity_equal_to_gap_starts_new_session(spark):
    events = [make_event(1, "apart", 0), make_event(2, "apart", 30)]
    events += [make_event(3, "whole", 0), make_event(4, "whole", 29.999)]
    assert [
        (row["session_id"], row["window_id"]) for row in compute_sessions(spark, events)
    ] == [
        ("apart", window(0, 30)),
        ("apart", window(30, 60)),
        ("whole", window(0, 59.999)),
    ]


def test_window_uses_attribute_timestamp_and_aggregates_use_payload(spark):
    events = [
        make_event(1, "ride", 0, timestamp=at(500), point_idx=3, ride_status="dropoff"),
        make_event(2, "ride", 10, timestamp=at(500), point_idx=2),
        make_event(3, "ride", 20, timestamp=at(-500), ride_status="pickup"),
    ]
    assert compute_sessions(spark, events) == [
        {
            "session_id": "ride",
            "begin_timestamp": at(-500),
            "end_timestamp": at(500),
            "count_events": 3,
            "begin_status": "pickup",
            "end_status": "dropoff",
            "window_id": "[2025-03-31T23:50:00.000Z..2025-03-31T23:50:50.000Z)",
        }
    ]


spans = st.tuples(st.integers(-300, 300), st.integers(1, 70))


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.lists(spans, min_size=1, max_size=20), min_size=20, max_size=20))
def test_merge_spans_merges_overlapping_intervals(spark, groups):
    # Offsets where the logarithm used to compute a span's anchor is least precise.
    offsets = [0, 2**53, -(2**53), 2**62]
    rows = [
        (key, offset + start, offset + start + length)
        for key, group in enumerate(groups)
        for offset in offsets
        for start, length in group
    ]
    expected = []
    for key, span_start, span_end in sorted(rows):
        if (
            expected
            and expected[-1]["key"] == key
            and span_start < expected[-1]["last_ts"]
        ):
            expected[-1]["last_ts"] = max(expected[-1]["last_ts"], span_end)
        else:
            expected.append({"key": key, "reach": span_start, "last_ts": span_end})
    spans_df = spark.createDataFrame(rows, "key int, reach bigint, last_ts bigint")
    assert_same_rows(merge_spans(spans_df, ["key"], {}), expected)


def test_ordered_stream_fires_early_per_event_and_once_on_time(spark):
    events = [
        make_event(1, "1", 0, watermark=-1, ride_status="pickup"),
        make_event(2, "1", 20, watermark=0, ride_status="dropoff"),
        make_event(3, "2", 1020, watermark=20, ride_status="dropoff"),
    ]
    panes_df = replay_panes(
        make_dataframe(spark, "ride_events", events), SessionPolicy(60, 0)
    )
    columns = ("session_id", "count_events", "trigger_info")
    columns += ("begin_status", "end_status", "window_id")
    assert sorted(
        tuple(row[name] for name in columns) for row in collect_rows(panes_df)
    ) == [
        ("1", 1, "EARLY", "pickup", "pickup", window(0, 60)),
        ("1", 2, "EARLY", "pickup", "dropoff", window(0, 80)),
        ("1", 2, "ON_TIME", "pickup", "dropoff", window(0, 80)),
        ("2", 1, "EARLY", "dropoff", "dropoff", window(1020, 1080)),
        ("2", 1, "ON_TIME", "dropoff", "dropoff", window(1020, 1080)),
    ]


def test_late_events_do_not_merge_into_closed_session(spark):
    events = [
        make_event(1, "closed", 0, watermark=0),
        make_event(2, "open", 0, watermark=0),
        make_event(3, "open", 5, watermark=39.999),
        make_event(4, "closed", 5, watermark=40),
        make_event(5, "dropped", 0, watermark=40),
    ]
    sessions = collect_rows(
        replay_sessions(make_dataframe(spark, "ride_events", events))
    )
    windows = [
        (row["session_id"], row["window_id"], row["trigger_info"]) for row in sessions
    ]
    assert sorted(windows) == [
        ("closed", window(0, 30), "ON_TIME"),
        ("closed", window(5, 35), "LATE"),
        ("open", window(0, 35), "LATE"),
    ]


@pytest.mark.parametrize("gap, wait", [(30, 10), (60, 0), (10, 45)])
def test_parallel_replay_matches_sequential_processing(spark, gap, wait):
    events = make_edge_case_events(seed=gap, count=2000)
    expected = brute_force.simulate_live_job(events, gap, wait)
    shuffled_df = make_dataframe(spark, "ride_events", events).repartition(5)
    assert_same_rows(
        replay_sessions(shuffled_df, SessionPolicy(gap, wait)), expected.sessions
    )
    assert_same_rows(
        replay_panes(shuffled_df, SessionPolicy(gap, wait)), expected.panes
    )


def test_incremental_load_merges_stored_sessions_and_is_idempotent(spark, tmp_path):
    events_by_day = {
        date(2025, 4, 1): [
            make_event(1, "ride", 570),
            make_event(2, "ride", 620),
            make_event(3, "other", 0),
        ],
        date(2025, 4, 3): [make_event(4, "ride", 595)],
    }
    for day in [*events_by_day, *events_by_day]:
        DailySessionLoader(spark, str(tmp_path)).load(
            day, make_dataframe(spark, "ride_events", events_by_day[day])
        )
    columns = ("session_id", "window_id", "count_events", "last_load", "loads")
    rows = collect_rows(DailySessionLoader(spark, str(tmp_path)).read())
    assert sorted(tuple(row[name] for name in columns) for row in rows) == [
        ("other", window(0, 30), 1, date(2025, 4, 1), 1),
        ("ride", window(570, 650), 3, date(2025, 4, 3), 2),
    ]


@pytest.mark.parametrize("gap, wait", [(0, 10), (30, -1)])
def test_rejects_invalid_session_policy(gap, wait):
    with pytest.raises(ValueError):
        SessionPolicy(gap, wait)
