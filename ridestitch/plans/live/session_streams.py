"""Streaming queries that produce sessions and session versions."""

from pyspark.sql import DataFrame, SparkSession

from ridestitch.functions.versions import sequence_number
from ridestitch.operators.sessions import SESSION_INPUT_COLUMNS
from ridestitch.runtime import new_job_paths
from ridestitch.schemas import ARRIVAL_ORDER, SESSION_VERSION_SCHEMA
from ridestitch.sinks.session_tables import SessionTables
from ridestitch.sources.streams import deal, replay, stream_table
from ridestitch.sources.tables import read_table
from ridestitch.streaming.final_sessions import ClosedSessionsJob, HourlySessionsJob
from ridestitch.streaming.jobs import StreamJob
from ridestitch.streaming.pane_logs import (
    LatePaneLogJob,
    PaneLogJob,
    WallClockPaneLogJob,
)
from ridestitch.streaming.ride_job import SessionUpsertJob


def _read_live_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events").select(
        *ARRIVAL_ORDER, "watermark", *SESSION_INPUT_COLUMNS
    )


def _run_on_events(job: StreamJob, spark: SparkSession, data_dir: str) -> None:
    with replay(_read_live_events(spark, data_dir), ARRIVAL_ORDER) as source:
        job.run_to_end(source.stream(spark))


def session_panes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session change log: early (per event), on-time (at the watermark) and late panes.

    Intended for consumers that need every session update rather than only the latest row.
    """
    job = PaneLogJob(spark, *new_job_paths(spark, "panes"))
    _run_on_events(job, spark, data_dir)
    return job.log.read()


def late_pane_firings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late panes emitted when each firing is delayed by the allowed lateness.

    Late events that arrive close together are coalesced into a single update to the sink.
    """
    job = LatePaneLogJob(spark, *new_job_paths(spark, "late-panes"))
    _run_on_events(job, spark, data_dir)
    return job.log.read()


def live_pane_firings(
    spark: SparkSession,
    data_dir: str,
    num_triggers: int = 20,
    trigger_seconds: float = 1,
) -> DataFrame:
    """Return the panes fired by processing-time triggers.

    Intermediate panes depend on timing, but each session's final pane is deterministic. This is the
    preferred mode for unbounded sources, as each pane covers all events since the previous one.
    The recorded events are split evenly across `num_triggers` triggers, and the job keeps running
    until the last firing delay has expired.
    """
    job = WallClockPaneLogJob(spark, *new_job_paths(spark, "wall-clock-panes"))
    with replay(
        _read_live_events(spark, data_dir),
        ARRIVAL_ORDER,
        num_triggers,
        most_batches=num_triggers,
    ) as source:
        job.run_until_drained(source.stream(spark), trigger_seconds)
    return job.log.read()


def stream_closed_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream events in `ts` order and return the closed sessions; open sessions remain in state.

    The output is append-only, with one row per session, for consumers that cannot handle updates.
    """
    job = ClosedSessionsJob(spark, *new_job_paths(spark, "closed-sessions"))
    with replay(
        read_table(spark, data_dir, "ride_events").select(*SESSION_INPUT_COLUMNS),
        ["ts"],
    ) as source:
        job.catch_up(source.stream(spark))
    return job.read()


def stream_hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the raw message stream into a dashboard table of sessions per hour.

    Each session is counted in the hour of its last event. Late messages are never dropped.
    """
    job = HourlySessionsJob(spark, *new_job_paths(spark, "hourly-sessions"))
    job.run_to_end(stream_table(spark, data_dir, "ride_messages"))
    return job.read()


def stream_session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of versions, some duplicate or stale, and return the session tables.

    The highest version per key is retained, so at-least-once delivery is sufficient.
    """
    dataset_path, checkpoint_path = new_job_paths(spark, "stream-upsert")
    job = SessionUpsertJob(SessionTables(spark, dataset_path), checkpoint_path)
    with deal(
        read_table(spark, data_dir, "session_changes"), "ingested_at", batches=3
    ) as source:
        job.run_to_end(source.stream(spark))
    return job.tables.read().select(
        "dest_table", *SESSION_VERSION_SCHEMA.names, sequence_number()
    )
