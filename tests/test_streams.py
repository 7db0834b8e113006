"""Tests that pane log and monitoring jobs are independent of batching and recover on restart."""

import os
from collections import Counter
from datetime import datetime, timedelta, timezone
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridestitch import SessionPolicy
from ridestitch.plans.live import session_streams
from ridestitch.plans.sessions.late_data import pane_replay
from ridestitch.schemas import ARRIVAL_ORDER, RIDE_EVENT_SCHEMA
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.dataset import Dataset
from ridestitch.sources.streams import FileStreamSource, read_kafka_messages, replay
from ridestitch.sources.tables import TABLE_SCHEMAS, read_table
from ridestitch.streaming import meter_rate
from ridestitch.streaming.deliveries import DeadLetterJob, DeduplicationJob
from ridestitch.streaming.final_sessions import ClosedSessionsJob, HourlySessionsJob
from ridestitch.streaming.jobs import FaultInjectionJob
from ridestitch.streaming.meter_rate import MeterRateJob
from ridestitch.streaming.pane_logs import (
    LatePaneLogJob,
    PaneLogJob,
    WallClockPaneLogJob,
)
from ridestitch.streaming.ride_job import RideJob
from ridestitch.streaming.ride_watch import (
    LatestPositionsJob,
    InactivityAlertJob,
    TripPairsJob,
)
from tests import brute_force
from tests.builders import (
    make_arrow_table,
    at,
    make_event,
    make_dataframe,
    message,
    make_edge_case_events,
    payload,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_input_rows,
)


def process_batches_with_restarts(
    spark, job_factory, table_name: str, batches: list[list[dict]]
):
    """Process each batch with a new job instance, replaying the last batch to simulate recovery."""
    for batch_id in [*range(len(batches)), len(batches) - 1]:
        job_factory().process(
            make_dataframe(spark, table_name, batches[batch_id]),
            BatchId("query", batch_id),
        )
    return job_factory()


def make_job_factory(job_class, spark, base_dir):
    """Return a factory for jobs that share output and checkpoint paths, to simulate restarts."""
    return lambda: job_class(spark, f"{base_dir}/output", f"{base_dir}/checkpoint")


def run_with_restart(stream_df, job_factory):
    FaultInjectionJob(job_factory(), batches=2).catch_up(stream_df)
    job_factory().run_to_end(stream_df)
    return job_factory()


def append_to_file_stream(spark, base_dir, table_name: str, rows: list[dict]):
    """Write `rows` to a new Parquet file in `base_dir`/inbox and stream that directory."""
    input_dir = base_dir / "inbox"
    input_dir.mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
    )
    return FileStreamSource(str(input_dir), TABLE_SCHEMAS[table_name]).stream(spark)


def test_replay_delivers_all_rows_in_ordered_batches(spark, odd_data, tmp_path):
    events_df = read_table(spark, odd_data, "ride_events").select(*ARRIVAL_ORDER)
    batches = []
    with replay(events_df, ARRIVAL_ORDER, least_batches=12) as source:
        writer = source.stream(spark).writeStream.trigger(availableNow=True)
        writer = writer.foreachBatch(
            lambda batch_df, _: batches.append(batch_df.collect())
        )
        writer.start(checkpointLocation=str(tmp_path)).awaitTermination()
    assert len(batches) == 12
    assert [row for batch in batches for row in sorted(batch)] == sorted(
        events_df.collect()
    )


def test_kafka_source_limits_offsets_per_trigger(spark):
    # Mock the SparkSession because the Kafka connector is not installed.
    mock_spark = MagicMock(**{"sparkContext.defaultParallelism": 4})
    reader = mock_spark.readStream.format("kafka")
    reader.option.return_value = reader
    read_kafka_messages(mock_spark, "broker.invalid:9092", "rides")
    reader.option.assert_any_call("maxOffsetsPerTrigger", 1_000_000)


@pytest.mark.parametrize("query", [session_streams.session_panes, pane_replay])
def test_pane_log_records_every_firing(spark, data_dir, query):
    expected = brute_force.simulate_live_job(
        read_input_rows(data_dir, "ride_events")
    ).panes
    assert_same_rows(query(spark, data_dir), expected)


def test_late_panes_are_buffered_and_fire_together(spark, data_dir):
    expected = brute_force.simulate_live_job(read_input_rows(data_dir, "ride_events"))
    assert (
        0
        < len(expected.late_firings)
        < sum(pane["trigger_info"] == "LATE" for pane in expected.panes)
    )
    assert_same_rows(
        session_streams.late_pane_firings(spark, data_dir), expected.late_firings
    )


@pytest.mark.parametrize(
    "log, outcome", [(PaneLogJob, "panes"), (LatePaneLogJob, "late_firings")]
)
def test_pane_logs_survive_restarts_when_allowed_lateness_exceeds_gap(
    spark, tmp_path, log, outcome
):
    events = make_edge_case_events(seed=3, count=300)
    policy = SessionPolicy(gap_seconds=10, late_seconds=45)
    batches = [events[:70], [], events[70:71], events[71:200], events[200:]]
    job = process_batches_with_restarts(
        spark,
        lambda: log(spark, f"{tmp_path}/log", str(tmp_path), policy),
        "ride_events",
        batches,
    )
    job.finish()
    job.finish()
    assert_same_rows(
        job.log.read(), getattr(brute_force.simulate_live_job(events, 10, 45), outcome)
    )


def test_wall_clock_panes_count_new_events_since_last_firing(spark, tmp_path):
    job = WallClockPaneLogJob(spark, f"{tmp_path}/log", str(tmp_path))
    heartbeat = {}
    triggers = {
        100: [
            make_event(1, "ride", 0, watermark=0),
            make_event(2, "ride", 5, watermark=0),
        ],
        101: [make_event(3, "other", 35, watermark=35)],
        102: [make_event(4, "ride", 1, watermark=36)],
        105: [
            make_event(5, "ride", 2, watermark=36),
            make_event(6, "other", 50, watermark=50),
        ],
        111: [heartbeat],
        112: [heartbeat],
    }
    for batch_id, (trigger_seconds, rows) in enumerate(triggers.items()):
        triggered_at = F.lit(at(trigger_seconds).replace(tzinfo=timezone.utc))
        batch_df = make_dataframe(spark, "ride_events", rows).withColumn(
            "triggered_at", triggered_at
        )
        job.process(batch_df, BatchId("query", batch_id))
    columns = ("fired_at", "trigger_info", "count_events", "new_events")
    panes = collect_rows(job.log.read().filter("session_id = 'ride'"))
    assert sorted(tuple(pane[name] for name in columns) for pane in panes) == [
        (at(100), "EARLY", 2, 2),
        (at(101), "ON_TIME", 2, 0),
        (at(112), "LATE", 4, 2),
    ]


def test_buffered_pane_fires_while_source_is_idle(spark, tmp_path):
    (tmp_path / "inbox").mkdir()
    input_dir = write_tables(
        tmp_path / "inbox", ride_events=[make_event(1, "ride", 0, watermark=30)]
    )
    job = WallClockPaneLogJob(
        spark, f"{tmp_path}/log", str(tmp_path), SessionPolicy(late_seconds=1)
    )
    query = job.start(
        FileStreamSource(input_dir, RIDE_EVENT_SCHEMA).stream(spark), every_seconds=0.2
    )
    try:
        for _ in range(240):
            if job.log.batches() or query.awaitTermination(0.5):
                break
    finally:
        query.stop()
    assert [pane["trigger_info"] for pane in collect_rows(job.log.read())] == ["LATE"]


def test_wall_clock_panes_converge_to_final_sessions(spark, odd_data):
    panes = collect_rows(session_streams.live_pane_firings(spark, odd_data))
    sessions = brute_force.simulate_live_job(
        read_input_rows(odd_data, "ride_events")
    ).sessions
    firing_counts = Counter(tuple(pane.values())[:-2] for pane in panes)
    assert all(firing_counts[tuple(session.values())] == 1 for session in sessions)
    assert sum(pane["new_events"] for pane in panes) == sum(
        s["count_events"] for s in sessions
    )

    early_panes = [pane for pane in panes if pane["trigger_info"] == "EARLY"]
    assert len({pane["fired_at"] for pane in early_panes}) >= 15
    assert any(pane["new_events"] < pane["count_events"] for pane in early_panes)
    first_fired_at, *_, last_fired_at = sorted(pane["fired_at"] for pane in panes)
    late_times = [pane["fired_at"] for pane in panes if pane["trigger_info"] == "LATE"]
    assert (
        first_fired_at + timedelta(seconds=10) <= min(late_times)
        and max(late_times) < last_fired_at
    ), "all holds run out"


def test_closes_session_with_pre_epoch_timestamp(spark, tmp_path):
    pre_epoch_event = make_event(1, "ride", 0) | {"ts": datetime(1969, 12, 31, 12)}
    data_dir = write_tables(
        tmp_path, ride_events=[pre_epoch_event, make_event(2, "ride", 0)]
    )
    (session,) = collect_rows(session_streams.stream_closed_sessions(spark, data_dir))
    assert (
        session["window_id"] == "[1969-12-31T12:00:00.000Z..1969-12-31T12:00:30.000Z)"
    )


def test_dead_letter_job_resumes_after_restart_and_reads_files_of_any_age(
    spark, tmp_path
):
    def make_job():
        return DeadLetterJob(
            Dataset(spark, f"{tmp_path}/dataset").errors, f"{tmp_path}/checkpoint"
        )

    def append_malformed_message(text):
        return append_to_file_stream(
            spark,
            tmp_path,
            "ride_messages",
            [message(make_event(1, "r", 0), value=text)],
        )

    FaultInjectionJob(make_job(), batches=1).catch_up(append_malformed_message("first"))
    stream_df = append_malformed_message("second")
    os.utime(tmp_path / "inbox" / "1.parquet", (1000, 1000))
    make_job().catch_up(stream_df)
    error_payloads = [
        row["input_data"] for row in collect_rows(make_job().errors.read())
    ]
    assert sorted(error_payloads) == ["first", "second"]


def test_session_closes_at_window_end_plus_allowed_lateness_across_restarts(
    spark, tmp_path
):
    job_factory = make_job_factory(ClosedSessionsJob, spark, tmp_path)
    runs = [
        ([make_event(1, "ride", 0)], []),
        (
            [
                make_event(2, "ride", 10),
                make_event(3, "ride", 40),
                make_event(4, "other", 49.999),
            ],
            [],
        ),
        ([make_event(5, "other", 50)], [("ride", 2)]),
    ]
    for events, expected in runs:
        job_factory().catch_up(
            append_to_file_stream(spark, tmp_path, "ride_events", events)
        )
        closed_sessions = collect_rows(job_factory().read())
        assert [
            (row["session_id"], row["count_events"]) for row in closed_sessions
        ] == expected


def test_deduplication_state_survives_restart(spark, odd_data, tmp_path):
    with replay(
        read_table(spark, odd_data, "ride_messages"), ARRIVAL_ORDER, least_batches=5
    ) as source:
        job = run_with_restart(
            source.stream(spark), make_job_factory(DeduplicationJob, spark, tmp_path)
        )
    assert_same_rows(
        job.table.read(), run_reference_sql("stream_dedup_deliveries", odd_data)
    )


def test_inactivity_alerts_are_emitted_once_across_restart(spark, odd_data, tmp_path):
    with replay(
        read_table(spark, odd_data, "ride_events"), ARRIVAL_ORDER, least_batches=5
    ) as source:
        job = run_with_restart(
            source.stream(spark), make_job_factory(InactivityAlertJob, spark, tmp_path)
        )
    assert_same_rows(
        job.alerts.read(), run_reference_sql("stream_silent_rides", odd_data)
    )


def test_deduplicates_redeliveries_per_window_across_batches(spark, tmp_path):
    events = [
        make_event(1, "ride", 0, watermark=0),
        make_event(1, "ride", 0, watermark=0),
        make_event(1, "ride", 60, watermark=70, received_at=at(2), meter_increment=4.0),
        make_event(3, "ride", 0, watermark=130),
    ]
    job = process_batches_with_restarts(
        spark,
        lambda: MeterRateJob(spark, f"{tmp_path}/windows", str(tmp_path)),
        "ride_events",
        [[row] for row in events],
    )
    totals = sorted(
        (row["window_start"], row["takings"]) for row in collect_rows(job.read())
    )
    expected_revenue = [0.25, 0.25, 0.5, 0.5, 0.5, 4]
    assert totals == [
        (at(60 * minute), amount) for minute, amount in enumerate(expected_revenue, -4)
    ]


def test_partition_count_scales_with_messages_in_open_windows(
    spark, tmp_path, monkeypatch
):
    def record_partition_count(df, *keys, original_earliest=meter_rate._earliest):
        if "start" in keys:
            partition_counts.append(df.rdd.getNumPartitions())
        return original_earliest(df, *keys)

    monkeypatch.setattr(meter_rate, "_earliest", record_partition_count)
    monkeypatch.setattr(meter_rate, "ENTRIES_PER_TASK", 50)
    num_partitions = spark.sparkContext.defaultParallelism + 9
    partition_counts = []
    events = [
        make_event(message_id, "ride", 0) for message_id in range(20 * num_partitions)
    ]
    batches = [events[: 10 * num_partitions], events[10 * num_partitions :]]
    job = process_batches_with_restarts(
        spark, make_job_factory(MeterRateJob, spark, tmp_path), "ride_events", batches
    )
    assert partition_counts == [
        num_partitions,
        2 * num_partitions,
    ], "the carried messages count too"
    assert [row.messages for row in job.read().collect()] == [len(events)] * 5


def test_hourly_totals_are_independent_of_message_order(spark, odd_data, tmp_path):
    messages = read_input_rows(odd_data, "ride_messages")
    newest_first = sorted(messages, key=lambda row: -row["message_id"])
    batches = [newest_first[200::2], newest_first[201::2], newest_first[:200]]
    job = process_batches_with_restarts(
        spark,
        make_job_factory(HourlySessionsJob, spark, tmp_path),
        "ride_messages",
        batches,
    )
    assert_same_rows(job.read(), run_reference_sql("stream_hourly_sessions", odd_data))


def test_jobs_handle_min_and_max_timestamps(spark, tmp_path):
    timestamps = ["0001-01-01T00:00:00Z", "9999-12-31T23:59:59Z"]
    events = [
        make_event(message_id, "ride", 0) for message_id in range(len(timestamps))
    ]
    batch = [
        message(e, ts=None, value=payload(e, timestamp=t))
        for e, t in zip(events, timestamps)
    ]
    hourly_job = process_batches_with_restarts(
        spark,
        make_job_factory(HourlySessionsJob, spark, tmp_path),
        "ride_messages",
        [batch],
    )
    assert hourly_job.read().count() == 2

    dataset = Dataset(spark, f"{tmp_path}/dataset")
    process_batches_with_restarts(
        spark, lambda: RideJob(dataset, f"{tmp_path}/live"), "ride_messages", [batch]
    )
    assert dataset.sessions.read().count() == 1


def test_out_of_order_event_does_not_overwrite_latest_position(
    spark, odd_data, tmp_path
):
    events = read_input_rows(odd_data, "ride_events")
    batches = [events[start::3] for start in range(3)]
    job = process_batches_with_restarts(
        spark,
        make_job_factory(LatestPositionsJob, spark, tmp_path),
        "ride_events",
        batches,
    )
    assert_same_rows(job.read(), run_reference_sql("stream_latest_position", odd_data))


def test_joins_pickups_to_dropoffs_in_any_arrival_order(spark, tmp_path):
    batches = [
        [
            make_event(1, "a", 7200, ride_status="dropoff"),
            make_event(2, "b", 0, ride_status="pickup"),
        ],
        [
            make_event(3, "a", 0, ride_status="pickup"),
            make_event(4, "b", 7200.001, ride_status="dropoff"),
        ],
        [
            make_event(5, "a", -5, ride_status="pickup"),
            make_event(6, "a", -5, ride_status="dropoff"),
        ],
    ]
    job_factory = make_job_factory(TripPairsJob, spark, tmp_path)
    for events in batches:
        job_factory().catch_up(
            append_to_file_stream(spark, tmp_path, "ride_events", events)
        )
    pairs = {
        row["pickup_id"]: row["dropoff_id"]
        for row in collect_rows(job_factory().read())
    }
    assert pairs == {2: None, 3: 1, 5: 6}
