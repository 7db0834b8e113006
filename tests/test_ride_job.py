"""Tests for the streaming job, the backfill and their CLI, using synthetic messages."""

import json
import time
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridestitch import cli
from ridestitch.plans.live.ride_job import ride_backfill_job
from ridestitch.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, SESSION_VERSION_SCHEMA
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.dataset import Dataset
from ridestitch.sinks.folders import Folder
from ridestitch.sources.streams import FileStreamSource, replay
from ridestitch.streaming.ride_job import RideJob
from tests import brute_force
from tests.builders import (
    make_arrow_table,
    at,
    make_event,
    make_dataframe,
    iso,
    message,
    make_edge_case_messages,
    payload,
    write_tables,
)
from tests.compare import (
    assert_same_rows,
    collect_rows,
    run_reference_sql,
    read_input_rows,
)


def read_session_rows(dataset: Dataset):
    return dataset.sessions.read().select("dest_table", *SESSION_VERSION_SCHEMA.names)


def get_current_sessions(dataset: Dataset) -> dict[str, tuple[int, str]]:
    rows = collect_rows(dataset.sessions.read())
    return {
        row["session_id"]: (row["count_events"], row["trigger_info"]) for row in rows
    }


def get_expected_errors(messages: list[dict]) -> list[dict]:
    return [
        {
            "input_data": row["value"],
            "error_message": reason,
            "timestamp": brute_force.truncate_to_millis(row["ts"]),
        }
        for row in messages
        if isinstance(reason := brute_force.parse(row["value"]), str)
    ]


def build_destination_args(warehouse: Path) -> list[str]:
    table_args = ["--sessions-table=rides", "--errors-table=bad"]
    return [f"--warehouse={warehouse}", "--dataset=fleet", *table_args]


def open_output_dataset(spark, warehouse: Path) -> Dataset:
    return Dataset(spark, f"{warehouse}/fleet", "rides", "bad")


def test_early_on_time_and_late_versions_are_visible_after_each_batch(
    spark, tmp_path, caplog
):
    caplog.set_level("INFO", "ridestitch")
    dataset = Dataset(spark, f"{tmp_path}/dataset")
    job = RideJob(dataset, f"{tmp_path}/checkpoint")
    # A rejected message still advances the watermark.
    steps = [
        (message(make_event(1, "ride", 0, watermark=0)), (1, "EARLY"), 1),
        (message(make_event(2, "ride", 0, watermark=30), value="{"), (1, "ON_TIME"), 1),
        (message(make_event(3, "ride", 1, watermark=35)), (2, "LATE"), 1),
        (message(make_event(4, "ride", 1, watermark=41)), (2, "LATE"), 0),
    ]
    for batch_id, (row, expected_version, expected_open_count) in enumerate(steps):
        job.process(
            make_dataframe(spark, "ride_messages", [row]), BatchId("query", batch_id)
        )
        assert get_current_sessions(dataset) == {"ride": expected_version}
        assert job.open_sessions.table.read().count() == expected_open_count
    assert caplog.messages[-1] == "batch 3: 1 messages, 0 refused, 1 too late"


@pytest.mark.parametrize("table", ["errors", "sessions", "open_sessions"])
def test_writes_are_exactly_once_after_commit_failure(
    spark, tmp_path, monkeypatch, table
):
    messages = make_edge_case_messages(seed=11, count=400)
    original_rename, commits = Folder.rename, []

    def fail_on_second_commit(folder, name, new_name):
        if folder.path.endswith(f"/{table}") and not new_name.endswith("_table.json"):
            commits.append(new_name)
            if len(commits) == 2:
                raise OSError("made-up crash")
        original_rename(folder, name, new_name)

    def run_job(source) -> RideJob:
        job = RideJob(Dataset(spark, f"{tmp_path}/dataset"), f"{tmp_path}/checkpoint")
        job.run_to_end(source.stream(spark))
        return job

    monkeypatch.setattr(Folder, "rename", fail_on_second_commit)
    with replay(
        make_dataframe(spark, "ride_messages", messages), ARRIVAL_ORDER
    ) as source:
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            run_job(source)
        dataset = run_job(source).dataset

    panes = brute_force.simulate_live_job(brute_force.parse_events(messages)).panes
    assert_same_rows(read_session_rows(dataset), brute_force.apply_upserts(panes))
    assert_same_rows(dataset.errors.read(), get_expected_errors(messages))


def test_running_query_picks_up_new_files(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    job = RideJob(Dataset(spark, f"{tmp_path}/dataset"), f"{tmp_path}/checkpoint")
    query = job.start(
        FileStreamSource(str(input_dir), MESSAGE_SCHEMA).stream(spark),
        every_seconds=0.2,
    )
    try:
        for i in (1, 2):
            rows = [message(make_event(i, "ride", i))]
            pq.write_table(
                make_arrow_table("ride_messages", rows), tmp_path / "next.parquet"
            )
            (tmp_path / "next.parquet").rename(input_dir / f"{i}.parquet")
            time.sleep(0.5)
            query.processAllAvailable()
            assert get_current_sessions(Dataset(spark, f"{tmp_path}/dataset")) == {
                "ride": (i, "EARLY")
            }
    finally:
        query.stop()


def test_derives_missing_watermark_from_max_event_time(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    command = [
        "stream",
        f"--source={input_dir}",
        "--source-format=json",
        "--until=caught-up",
    ]
    command += build_destination_args(tmp_path)

    def write_input_file(name: str, received_seconds: float, *events: dict) -> None:
        envelope = {"received_at": iso(at(received_seconds))}
        lines = [
            json.dumps(envelope | {"ts": iso(e["ts"]), "value": payload(e)})
            for e in events
        ]
        (input_dir / name).write_text("\n".join(lines))

    write_input_file(
        "0.json", 36, make_event(1, "slow", 0), make_event(2, "ahead", 9000)
    )
    write_input_file("1.json", 40, make_event(5, "", 0))
    with pytest.raises(StreamingQueryException, match="no watermark"):
        cli.main(command, spark)
    assert cli.main([*command, "--derive-watermark"], spark) == 0
    assert get_current_sessions(open_output_dataset(spark, tmp_path)) == {
        "slow": (1, "ON_TIME"),
        "ahead": (1, "EARLY"),
    }

    write_input_file("2.json", 41, make_event(3, "slow", 2), make_event(4, "lost", -4))
    assert cli.main([*command, "--derive-watermark"], spark) == 0
    assert get_current_sessions(open_output_dataset(spark, tmp_path)) == {
        "slow": (2, "LATE"),
        "ahead": (1, "EARLY"),
    }


def test_backfill_deduplicates_messages_and_ignores_lateness(spark, data_dir):
    tables = [
        read_input_rows(data_dir, name)
        for name in ("ride_messages", "backlog_messages")
    ]
    sessions = brute_force.batch_sessions(
        brute_force.parse_events(brute_force.merge_sources(*tables))
    )
    assert_same_rows(
        ride_backfill_job(spark, data_dir), brute_force.apply_upserts(sessions)
    )


def test_backfill_rerun_overwrites_output_and_expire_lists_unused_paths(
    spark, odd_data, tmp_path, capsys
):
    input_args = [
        f"--source={odd_data}/ride_messages.parquet",
        f"--backlog={odd_data}/backlog_messages.parquet",
    ]
    cli.main(
        [
            "backfill",
            *input_args,
            "--loaded-at=2025-04-01",
            *build_destination_args(tmp_path),
        ],
        spark,
    )
    first_run_rows = collect_rows(open_output_dataset(spark, tmp_path).sessions.read())
    cli.main(["backfill", *input_args, *build_destination_args(tmp_path)], spark)

    dataset = open_output_dataset(spark, tmp_path)
    tables = [
        read_input_rows(odd_data, name)
        for name in ("ride_messages", "backlog_messages")
    ]
    assert_same_rows(dataset.sessions.read(), first_run_rows)
    assert_same_rows(
        dataset.errors.read(), get_expected_errors(brute_force.merge_sources(*tables))
    )

    cli.main(["expire", "--as-of=2026-04-01", *build_destination_args(tmp_path)], spark)
    retained_days = {
        row["ingest_day"].isoformat() for row in collect_rows(dataset.sessions.read())
    }
    assert retained_days == {"2025-04-01"}
    assert capsys.readouterr().out.splitlines() == dataset.unused_paths() != []
    cli.main(["expire", "--as-of=2026-04-02", *build_destination_args(tmp_path)], spark)
    assert dataset.sessions.read().isEmpty()


def test_streaming_job_retains_old_backfilled_sessions_after_cutover(spark, tmp_path):
    decade_seconds = 10 * 365 * 86400
    backfill_events = [make_event(1, "old", -decade_seconds), make_event(2, "ride", 0)]
    live_events = [
        make_event(2, "ride", 0, received_at=at(9)),
        make_event(10, "ride", 10),
    ]
    write_tables(
        tmp_path,
        ride_messages=list(map(message, backfill_events + live_events)),
        backlog_messages=[],
    )
    common_args = [
        f"--source={tmp_path}/ride_messages.parque[t]",
        *build_destination_args(tmp_path),
    ]
    backlog_arg = f"--backlog={tmp_path}/backlog_messages.parquet"
    cli.main(
        ["backfill", backlog_arg, f"--cut-over={at(9).isoformat()}", *common_args],
        spark,
    )
    cli.main(["stream", "--until=caught-up", *common_args], spark)
    assert get_current_sessions(open_output_dataset(spark, tmp_path)) == {
        "old": (1, "ON_TIME"),
        "ride": (2, "EARLY"),
    }
    assert spark.table("fleet.rides_r").first().count_events == 2


def test_rejects_default_local_warehouse_on_cluster():
    # Stub SparkSession: no connection is made to this master.
    conf = {"spark.sql.warehouse.dir": "file:/home/someone/spark-warehouse"}
    stub_spark = SimpleNamespace(sparkContext=SimpleNamespace(master="yarn"), conf=conf)
    with pytest.raises(RuntimeError, match="--warehouse"):
        cli.main(REQUIRED_ARGS, stub_spark)


def test_tables_can_be_queried_with_sql(spark, tmp_path):
    dataset = Dataset(spark, f"{tmp_path}/dataset", "rides", "bad")
    rows = [message(make_event(1, "Cab", 0)), message(make_event(2, "cab", 0))]
    rows.append(message(make_event(3, "cab", 0), value=""))
    job = RideJob(dataset, f"{tmp_path}/checkpoint")
    job.process(make_dataframe(spark, "ride_messages", rows), BatchId("query"))
    dataset.create_views()
    result_df = spark.sql("SELECT session_id FROM rides WHERE dest_table = 'rides_C'")
    assert collect_rows(result_df) == [{"session_id": "Cab"}]
    assert (
        spark.sql("SELECT error_message FROM bad").first().error_message
        == "empty message"
    )


def test_retry_recovers_events_from_errors_table(spark, tmp_path):
    raw_payload = payload(make_event(1, "ride", 0), point_idx="7")
    error = {"input_data": raw_payload, "error_message": "bad value: point_idx"}
    open_output_dataset(spark, tmp_path).errors.append(
        make_dataframe(spark, "stored_errors", [error])
    )
    assert (
        cli.main(
            [
                "retry",
                f"--output={tmp_path}/retried",
                *build_destination_args(tmp_path),
            ],
            spark,
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/retried/recovered").first().point_idx == 7


def test_runs_query_by_name(spark, odd_data, tmp_path):
    command = [
        "query",
        "late_events",
        f"--data={odd_data}",
        f"--output={tmp_path}/late",
    ]
    assert cli.main(command, spark) == 0
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/late"),
        run_reference_sql("late_events", odd_data),
    )


def test_unknown_job_exits_with_code_1(capsys):
    assert cli.main(["teleport"]) == 1
    assert "Unknown job 'teleport'" in capsys.readouterr().err


REQUIRED_ARGS = [
    "stream",
    "--source=in",
    "--dataset=d",
    "--sessions-table=s",
    "--errors-table=e",
]
INVALID_ARGS = [
    "--gap-seconds=0",
    "--late-seconds=-1",
    "--dataset=../d",
    "--errors-table=S",
]


@pytest.mark.parametrize(
    "arguments",
    [
        [arg for arg in REQUIRED_ARGS if arg != omitted_arg]
        for omitted_arg in REQUIRED_ARGS
    ]
    + [[*REQUIRED_ARGS, invalid_arg] for invalid_arg in INVALID_ARGS],
)
def test_validates_arguments_before_reading_input(arguments):
    with pytest.raises(SystemExit) as exc_info:
        cli.main(arguments)
    assert exc_info.value.code == 2
