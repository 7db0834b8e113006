"""Tests for derived watermarks, idle and hold timers in the live job, and trigger reports."""

from datetime import datetime, timedelta
from itertools import groupby
from statistics import fmean
from types import SimpleNamespace

from ridestitch import SessionPolicy
from ridestitch.plans.live import ride_job
from ridestitch.plans.sessions.late_data import on_time_latency
from ridestitch.plans.sessions.tuning import trigger_interval_sweep
from ridestitch.schemas import MESSAGE_SCHEMA, SESSION_VERSION_SCHEMA
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.dataset import Dataset
from ridestitch.sources.streams import FileStreamSource
from ridestitch.streaming.ride_job import RideJob
from ridestitch.streaming.timed_job import TimedRideJob, TimerConfig
from ridestitch.streaming.watermarks import (
    WatermarkStrategy,
    DerivedWatermark,
    IdleTimeout,
)
from tests import brute_force
from tests.builders import at, make_event, make_dataframe, message, write_tables
from tests.compare import assert_same_rows, collect_rows, read_input_rows


def parse_window_bounds(pane: dict) -> list[datetime]:
    return [
        datetime.fromisoformat(bound[:-1])
        for bound in pane["window_id"][1:-1].split("..")
    ]


def with_derived_watermarks(messages: list[dict]) -> list[dict]:
    def get_interval_index(row):
        return (row["received_at"] - datetime.min) // timedelta(seconds=5)

    watermarked, watermark = [], datetime.min
    for _, rows in groupby(
        sorted(messages, key=brute_force.arrival), get_interval_index
    ):
        watermarked += (rows := [row | {"watermark": watermark} for row in rows])
        watermark = max(
            [
                watermark,
                *(
                    brute_force.truncate_to_millis(row["ts"])
                    for row in rows
                    if row["ts"]
                ),
            ]
        )
    return watermarked


def compute_timed_firings(messages: list[dict]) -> list[dict]:
    ordered = sorted(messages, key=brute_force.arrival)
    watermarked = []
    watermark_updates = []
    watermark = datetime.min
    for row, next_row in zip(ordered, [*ordered[1:], {"received_at": datetime.max}]):
        watermark = max(watermark, row["watermark"])
        watermarked.append(row | {"watermark": watermark})
        watermark_updates.append(
            (watermark, {"fired_at": row["received_at"], "cause": "message"})
        )
        if (idle_deadline := row["received_at"] + timedelta(seconds=60)) <= next_row[
            "received_at"
        ]:
            watermark = max(watermark, idle_deadline)
            watermark_updates.append(
                (watermark, {"fired_at": idle_deadline, "cause": "silence"})
            )
    simulation = brute_force.simulate_live_job(brute_force.parse_events(watermarked))
    firings = [pane | {"cause": "hold"} for pane in simulation.late_firings]
    for pane in simulation.panes:
        if (
            pane["trigger_info"] == "ON_TIME"
            and (end := parse_window_bounds(pane)[1]) <= watermark
        ):
            firings.append(
                pane
                | next(
                    firing
                    for new_watermark, firing in watermark_updates
                    if new_watermark >= end
                )
            )
    return firings


def test_job_with_derived_watermark_matches_reference(spark, data_dir):
    watermarked = with_derived_watermarks(read_input_rows(data_dir, "ride_messages"))
    expected = brute_force.apply_upserts(
        brute_force.simulate_live_job(brute_force.parse_events(watermarked)).panes
    )
    assert_same_rows(
        ride_job.ride_stream_job_derived_watermark(spark, data_dir), expected
    )


def test_derived_watermark_survives_mid_interval_restarts(spark, tmp_path):
    batches = [
        (0, 0, 50, None),
        (1, 5, 90, 50),
        (2, 6, 70, 50),
        (2, 6, 70, 50),
        (3, 10, 0, 90),
    ]
    for batch_number, received_at, ts, expected in batches:
        batch_df = make_dataframe(
            spark, "ride_messages", [message(make_event(received_at, "ride", ts))]
        )
        restarted_watermark = DerivedWatermark(
            spark, str(tmp_path), WatermarkStrategy()
        )
        watermarked_df = restarted_watermark.mark(
            batch_df, BatchId("query", batch_number)
        )
        assert collect_rows(watermarked_df)[0]["watermark"] == (
            at(expected) if expected else datetime.min
        )


def test_idle_watermark_persists_while_source_watermark_lags(spark, tmp_path):
    idle_timeout = IdleTimeout(spark, str(tmp_path), quiet=60_000_000)
    for batch_number, (arrivals, expected) in enumerate(
        [([0, 60, 119, 170], 60), ([200], 60)]
    ):
        batch_df = make_dataframe(
            spark,
            "ride_messages",
            [message(make_event(time, "", 0)) for time in arrivals],
        )
        watermarked = collect_rows(
            idle_timeout.mark(batch_df, BatchId("query", batch_number))
        )
        assert max(row["watermark"] for row in watermarked) == at(expected)


def test_job_with_timers_matches_reference(spark, data_dir):
    expected = compute_timed_firings(read_input_rows(data_dir, "ride_messages"))
    assert {firing["cause"] for firing in expected} == {"message", "silence", "hold"}
    assert_same_rows(ride_job.ride_stream_job_timers(spark, data_dir), expected)


def test_unbounded_job_fires_on_processing_time_while_source_is_idle(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    events = [
        make_event(40, "late", 0, watermark=35),
        make_event(41, "quiet", 41, watermark=35),
    ]
    input_dir = write_tables(
        tmp_path / "inbox", ride_messages=list(map(message, events))
    )
    job = TimedRideJob(
        Dataset(spark, f"{tmp_path}/out"), f"{tmp_path}/checkpoint", TimerConfig(60, 10)
    )
    query = job.start(
        FileStreamSource(input_dir, MESSAGE_SCHEMA).stream(spark), every_seconds=0.2
    )
    try:
        for _ in range(600):
            if len(query.recentProgress) > 1 or query.awaitTermination(0.5):
                break
    finally:
        query.stop()
    stored_sessions = collect_rows(
        job.dataset.sessions.read().select(SESSION_VERSION_SCHEMA.names)
    )
    assert_same_rows(
        job.firings.read().select(SESSION_VERSION_SCHEMA.names), stored_sessions
    )
    firings = {
        row["session_id"]: tuple(row.values())[-3:]
        for row in collect_rows(job.firings.read())
    }
    assert firings == {
        "late": ("LATE", at(50), "hold"),
        "quiet": ("ON_TIME", at(101), "silence"),
    }


def test_on_time_pane_latency_matches_reference(spark, data_dir):
    events = sorted(read_input_rows(data_dir, "ride_events"), key=brute_force.arrival)
    simulation = brute_force.simulate_live_job(events)
    stats_by_hour = {}
    panes = [pane for pane in simulation.panes if pane["trigger_info"] == "ON_TIME"]
    on_time_windows = [
        (pane["session_id"], *parse_window_bounds(pane)) for pane in panes
    ]

    def get_hour_stats(end):
        start = end.replace(minute=0, second=0, microsecond=0)
        return stats_by_hour.setdefault(start, SimpleNamespace(waits=[], answered=[]))

    for _, _, end in on_time_windows:
        latencies = (
            row["received_at"] - end for row in events if row["watermark"] >= end
        )
        get_hour_stats(end).waits.append(
            next((latency.total_seconds() for latency in latencies), None)
        )
    for session in simulation.sessions:
        start, end = parse_window_bounds(session)
        ride_windows = (
            window for window in on_time_windows if window[0] == session["session_id"]
        )
        get_hour_stats(end).answered.append(
            any(start <= lower and upper <= end for _, lower, upper in ride_windows)
        )
    expected = []
    for start, stats in stats_by_hour.items():
        latencies = [latency for latency in stats.waits if latency is not None]
        expected.append(
            {
                "hour_start": start,
                "panes": len(stats.waits),
                "unfired": stats.waits.count(None),
                "mean_latency_seconds": fmean(latencies) if latencies else None,
                "max_latency_seconds": max(latencies, default=None),
                "sessions": len(stats.answered),
                "never_on_time": stats.answered.count(False),
            }
        )
    assert sum(row["never_on_time"] for row in expected) > 0
    assert_same_rows(on_time_latency(spark, data_dir), expected)


def test_trigger_interval_sweep_matches_job_upsert_counts(spark, tmp_path):
    events = [
        make_event(0, "a", 0, watermark=0),
        make_event(1, "a", 1, watermark=0),
        make_event(59, "b", 50, watermark=20),
        make_event(60, "b", 60, watermark=31),
        make_event(120, "a", 2, watermark=35),
        make_event(180, "too late", 0, watermark=90),
        make_event(240, "too late", 0, watermark=91),
        make_event(300, "c", 300, watermark=100),
        make_event(301, "d", 400, watermark=330),
    ]
    upsert_counts = []
    dataset = Dataset(spark, f"{tmp_path}/dataset")
    dataset.sessions.upsert = lambda df: upsert_counts.append(
        len({row[0] for row in df.collect()})
    )
    job = RideJob(dataset, f"{tmp_path}/checkpoint")
    for minute, rows in groupby(events, lambda row: row["message_id"] // 60):
        job.process(
            make_dataframe(spark, "ride_messages", list(map(message, rows))),
            BatchId("q", minute),
        )
    assert upsert_counts == [2, 2, 1, 1, 0, 2]

    data_dir = write_tables(tmp_path, ride_events=events)
    (row,) = trigger_interval_sweep(spark, data_dir, [60], SessionPolicy()).collect()
    assert row[1:5] == (5, sum(upsert_counts), max(upsert_counts), 7 / 8)
    assert row.mean_wait_seconds == (60 + 59 + 1 + 60 + 60 + 60 + 59) / 7
