"""Tests for backfill cutover, session repairs, the catalog and error table compaction."""

from collections import Counter
from datetime import date, datetime

import pytest

from ridestitch.batch.repairs import SessionRepairer
from ridestitch.plans.live.ride_job import backfill_handover_job
from ridestitch.plans.tables.maintenance import (
    error_table_compaction,
    session_repair_job,
)
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.errors import ErrorTable
from ridestitch.sinks.folders import Folder
from ridestitch.sinks.session_tables import SessionTables
from tests import brute_force
from tests.builders import (
    at,
    make_change,
    make_event,
    make_dataframe,
    payload,
    window,
    write_tables,
)
from tests.compare import assert_same_rows, collect_rows, read_input_rows


def make_recoverable_error(ride_id: str, ts: float, **fields) -> dict:
    """Build an error record whose payload is valid except for a string-typed `point_idx`."""
    raw_payload = payload(make_event(0, ride_id, ts, **fields), point_idx="7")
    return {
        "input_data": raw_payload,
        "error_message": "bad value: point_idx",
        "timestamp": at(ts),
    }


def crash(*arguments):
    raise OSError("made-up crash")


def test_streaming_job_resumes_from_all_backfilled_sessions(spark, samples):
    data_dir = str(samples / "sf0.01")
    cutover = datetime(2025, 3, 31, 11, 15)
    live_messages = read_input_rows(data_dir, "ride_messages")
    backfill_messages = brute_force.merge_sources(
        [row for row in live_messages if row["received_at"] < cutover],
        read_input_rows(data_dir, "backlog_messages"),
    )
    backfill_ids = {row["message_id"] for row in backfill_messages}
    backfill_events = brute_force.parse_events(backfill_messages)
    backfill_sessions = brute_force.apply_upserts(
        brute_force.batch_sessions(backfill_events)
    )
    backfill_counts = {
        row["session_id"]: row["count_events"] for row in backfill_sessions
    }

    min_timestamps = {"received_at": datetime.min, "watermark": datetime.min}
    live_events = brute_force.parse_events(
        [row for row in live_messages if row["message_id"] not in backfill_ids]
    )
    final_sessions = brute_force.apply_upserts(
        brute_force.simulate_live_job(
            [row | min_timestamps for row in backfill_events] + live_events
        ).panes
    )
    expected = [
        row | {"backfill_events": backfill_counts.get(row["session_id"])}
        for row in final_sessions
    ]
    assert_same_rows(backfill_handover_job(spark, data_dir), expected)


def test_repair_inserts_extends_keeps_or_replaces_sessions(spark, tmp_path):
    stored_sessions = [
        make_change(0, "bridged", 5),
        make_change(0, "tied", 5),
        make_change(0, "touched", 5),
        make_change(0, "unreadable", 1, window_id="soon", trigger_info="ON_TIME"),
        make_change(0, "empty", 1, window_id=window(9, 9)),
        make_change(0, "without errors", 5),
    ]
    errors = [
        make_recoverable_error("new", 0),
        make_recoverable_error("new", 0) | {"error_message": "the same input again"},
        make_recoverable_error("bridged", 89),
        make_recoverable_error("bridged", 118, ride_status="dropoff"),
        make_recoverable_error("tied", 0, ride_status=""),
        make_recoverable_error("tied", 60, ride_status="zzz") | {"timestamp": None},
        make_recoverable_error("touched", 90),
        make_recoverable_error("touched", -30),
        make_recoverable_error("unreadable", 0),
        make_recoverable_error("empty", 0),
        {"input_data": "{", "error_message": "malformed JSON"},
    ]
    data_dir = write_tables(
        tmp_path, stored_sessions=stored_sessions, stored_errors=errors
    )
    columns = (
        "count_events",
        "begin_status",
        "end_status",
        "window_id",
        "trigger_info",
        "outcome",
    )
    rows = collect_rows(session_repair_job(spark, data_dir))
    assert {
        row["session_id"]: tuple(row[name] for name in columns) for row in rows
    } == {
        "new": (1, "enroute", "enroute", window(0, 30), "LATE", "inserted"),
        "bridged": (7, "pickup", "dropoff", window(0, 148), "LATE", "extended"),
        "tied": (7, "pickup", "enroute", window(0, 90), "LATE", "extended"),
        "touched": (5, "pickup", "enroute", window(0, 90), "EARLY", "kept"),
        "unreadable": (1, "enroute", "enroute", window(0, 30), "LATE", "replaced"),
        "empty": (1, "enroute", "enroute", window(0, 30), "LATE", "replaced"),
    }


def test_repair_applies_each_error_once_after_failed_run(spark, tmp_path, monkeypatch):
    tables = SessionTables(spark, str(tmp_path))
    tables.upsert(make_dataframe(spark, "session_changes", [make_change(1, "ride", 5)]))
    errors = [make_recoverable_error("ride", 10), make_recoverable_error("ride", 20)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(tables, "publish", crash)
        SessionRepairer(tables).run(make_dataframe(spark, "stored_errors", errors[:1]))
    for _ in range(2):
        SessionRepairer(tables).run(make_dataframe(spark, "stored_errors", errors))
        assert [row.count_events for row in tables.read().collect()] == [7]


def test_compaction_merges_files_for_completed_days_and_preserves_errors(
    spark, samples
):
    data_dir = str(samples / "sf0.001")
    messages = read_input_rows(data_dir, "ride_messages")
    rejected_messages = [
        row for row in messages if isinstance(brute_force.parse(row["value"]), str)
    ]
    daily_stats = collect_rows(error_table_compaction(spark, data_dir))
    assert {stats["ingest_day"] for stats in daily_stats} == {
        row["received_at"].date() for row in rejected_messages
    }
    for stats in daily_stats:
        partition_rows = [
            row
            for row in rejected_messages
            if row["received_at"].date() == stats["ingest_day"]
        ]
        payloads = [row["value"] for row in partition_rows if row["value"] is not None]
        timestamps = [
            brute_force.truncate_to_millis(row["ts"])
            for row in partition_rows
            if row["ts"]
        ]
        totals = (
            len(partition_rows),
            len(set(payloads)),
            len("".join(payloads).encode()),
            min(timestamps),
            max(timestamps),
        )
        num_appends = len({row["received_at"].hour // 6 for row in partition_rows})
        file_counts = num_appends, (
            1 if stats["ingest_day"] < date(2025, 4, 1) else num_appends
        )
        assert tuple(stats.values())[1:] == (*totals, *file_counts)


def test_failed_compaction_leaves_partition_unchanged(spark, tmp_path, monkeypatch):
    table = ErrorTable(spark, str(tmp_path))
    for batch_id in (0, 1):
        table.append(
            make_dataframe(spark, "stored_errors", [make_recoverable_error("r", 0)]),
            BatchId("query", batch_id),
        )
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up crash"):
        patch.setattr(Folder, "rename", crash)
        table.compact(date.max)
    reopened_table = ErrorTable(spark, str(tmp_path))
    assert (
        reopened_table.read().count()
        == Counter.total(reopened_table.files_per_day())
        == 2
    )
