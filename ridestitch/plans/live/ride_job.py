"""End-to-end runs of the streaming job and its batch backfill."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch import cli
from ridestitch.batch.backfill import backfill
from ridestitch.config import LATE
from ridestitch.runtime import checkpoint_reliably, new_workspace
from ridestitch.schemas import (
    ARRIVAL_ORDER,
    SESSION_VERSION_SCHEMA,
    MESSAGE_WITHOUT_WATERMARK_SCHEMA,
)
from ridestitch.sinks.dataset import Dataset
from ridestitch.sources.streams import replay, stream_table
from ridestitch.sources.tables import read_table
from ridestitch.streaming.deliveries import DeadLetterJob
from ridestitch.streaming.jobs import FaultInjectionJob
from ridestitch.streaming.ride_job import RideJob
from ridestitch.streaming.timed_job import get_firing_log
from ridestitch.streaming.watermarks import WatermarkStrategy


def _read_session_rows(dataset: Dataset) -> DataFrame:
    return dataset.sessions.read().select("dest_table", *SESSION_VERSION_SCHEMA.names)


def _create_job(
    spark: SparkSession,
    workspace: str,
    watermark_strategy: WatermarkStrategy | None = None,
) -> RideJob:
    """Create a job from the dataset and checkpoint in `workspace`, as a new process would."""
    dataset = Dataset(spark, f"{workspace}/dataset")
    return RideJob(dataset, f"{workspace}/checkpoint", derivation=watermark_strategy)


def _run_stream_command(
    spark: SparkSession, data_dir: str, dataset: str, **settings: int
) -> Dataset:
    """Run the `stream` command on the recorded messages, writing to a new warehouse."""
    warehouse = new_workspace(spark, "stream-command")
    with replay(read_table(spark, data_dir, "ride_messages"), ARRIVAL_ORDER) as source:
        options = {
            "source": source.path,
            "files_per_batch": source.files_per_batch,
            "warehouse": warehouse,
            "dataset": dataset,
            "sessions_table": "sessions",
            "errors_table": "errors",
            "until": "end-of-input",
            **settings,
        }
        cli_args = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main(["stream", *cli_args], spark)
    return Dataset(spark, f"{warehouse}/{dataset}", name=dataset)


def ride_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the recorded messages in arrival order and return the session tables.

    This runs the full job: invalid messages are appended to the errors table, and each ride's
    session versions are upserted into the table for the first character of its ID.
    """
    job = _create_job(spark, new_workspace(spark, "ride-job"))
    with replay(read_table(spark, data_dir, "ride_messages"), ARRIVAL_ORDER) as source:
        job.run_to_end(source.stream(spark))
    return _read_session_rows(job.dataset)


def ride_stream_job_restart(
    spark: SparkSession, data_dir: str, stop_after: int = 1
) -> DataFrame:
    """Interrupt, resume and rerun the job to exercise recovery, then return per-table counts.

    The job is interrupted after `stop_after` micro-batches, with unread input and open sessions.
    """
    workspace = new_workspace(spark, "ride-job-restart")
    with replay(
        read_table(spark, data_dir, "ride_messages"), ARRIVAL_ORDER, stop_after + 1
    ) as source:
        FaultInjectionJob(_create_job(spark, workspace), stop_after).catch_up(
            source.stream(spark)
        )
        _create_job(spark, workspace).run_to_end(source.stream(spark))
        _create_job(spark, workspace).run_to_end(source.stream(spark))

    dataset = _create_job(spark, workspace).dataset
    row_count = F.count("*").alias("row_count")
    error_counts = (
        dataset.errors.read()
        .groupBy(F.lit("errors").alias("table_name"))
        .agg(row_count)
    )
    session_counts = (
        dataset.sessions.read()
        .groupBy(F.col("dest_table").alias("table_name"))
        .agg(
            row_count,
            F.sum("count_events").alias("event_total"),
            F.count_if(F.col("trigger_info") == LATE).alias("late_rows"),
        )
    )
    return session_counts.unionByName(error_counts, allowMissingColumns=True)


def ride_stream_job_options(
    spark: SparkSession,
    data_dir: str,
    dataset: str = "fleet",
    gap_seconds: int = 60,
    late_seconds: int = 0,
) -> DataFrame:
    """Run the streaming job through the CLI and return the named dataset's session tables.

    Demonstrates a deployment with custom settings. With zero allowed lateness, no version is LATE.
    Rows are read through the catalog by table name, e.g. `fleet.sessions_a`.
    """
    settings = {"gap_seconds": gap_seconds, "late_seconds": late_seconds}
    tables = _run_stream_command(spark, data_dir, dataset, **settings).sessions
    return tables.read_by_name().select("dest_table", *SESSION_VERSION_SCHEMA.names)


def ride_stream_job_derived_watermark(
    spark: SparkSession,
    data_dir: str,
    watermark_strategy: WatermarkStrategy = WatermarkStrategy(),
) -> DataFrame:
    """Stream from a source with no watermark, such as Kafka, and return the session tables.

    A message's lateness is measured against the maximum event time of the 5-second intervals
    preceding its own.
    """
    job = _create_job(
        spark, new_workspace(spark, "ride-job-derived"), watermark_strategy
    )
    messages = read_table(spark, data_dir, "ride_messages").select(
        *MESSAGE_WITHOUT_WATERMARK_SCHEMA.names
    )
    with replay(messages, ARRIVAL_ORDER) as source:
        job.run_to_end(source.stream(spark))
    return _read_session_rows(job.dataset)


def ride_stream_job_timers(
    spark: SparkSession,
    data_dir: str,
    quiet_seconds: int = 60,
    late_hold_seconds: int = 10,
    dataset: str = "fleet_with_timers",
) -> DataFrame:
    """Run the streaming job with timers and return when and why ON_TIME and LATE panes fired.

    Timers close sessions when the source is idle and emit late updates after a delay.
    """
    settings = {"quiet_seconds": quiet_seconds, "late_hold_seconds": late_hold_seconds}
    return get_firing_log(
        _run_stream_command(spark, data_dir, dataset, **settings)
    ).read()


def ride_backfill_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the session tables in batch from live and exported messages.

    Use this after an outage or stall to include messages that were missed or dropped as too late.
    """
    dataset = Dataset(spark, new_workspace(spark, "backfill"))
    live_messages = read_table(spark, data_dir, "ride_messages")
    backfill(live_messages, read_table(spark, data_dir, "backlog_messages"), dataset)
    return _read_session_rows(dataset)


def backfill_handover_job(
    spark: SparkSession,
    data_dir: str,
    cutover_time: datetime = datetime(2025, 3, 31, 11, 15, tzinfo=timezone.utc),
) -> DataFrame:
    """Backfill up to `cutover_time`, stream the remaining messages and return the session tables.

    Rides in progress at the cutover are not split. `backfill_events` is a session's event count
    before the streaming job started.
    """
    job = _create_job(spark, new_workspace(spark, "handover"))
    messages = read_table(spark, data_dir, "ride_messages")
    exported_messages = read_table(spark, data_dir, "backlog_messages")
    is_before_cutover = F.col("received_at") < F.lit(cutover_time)
    backfill(
        messages.filter(is_before_cutover),
        exported_messages,
        job.dataset,
        hand_over=job.take_over,
    )
    backfill_counts = job.dataset.sessions.read().select("session_id", "count_events")
    backfill_counts = checkpoint_reliably(
        backfill_counts.withColumnRenamed("count_events", "backfill_events")
    )
    with replay(messages.filter(~is_before_cutover), ARRIVAL_ORDER) as source:
        job.run_to_end(source.stream(spark))
    sessions = _read_session_rows(job.dataset)
    return sessions.join(backfill_counts, "session_id", "left").select(
        *sessions.columns, "backfill_events"
    )


def dead_letter_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a stream's invalid messages to the stored errors and return the errors table.

    Each row retains the full raw message for later inspection and replay.
    """
    workspace = new_workspace(spark, "dead-letters")
    errors_table = Dataset(spark, f"{workspace}/dataset").errors
    errors_table.append(read_table(spark, data_dir, "stored_errors"))
    job = DeadLetterJob(errors_table, f"{workspace}/checkpoint")
    job.catch_up(stream_table(spark, data_dir, "ride_messages"))
    return errors_table.read()
