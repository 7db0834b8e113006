"""The streaming job with timers, which fires panes without waiting for another message."""

from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.config import (
    DEFAULT_POLICY,
    EARLY,
    LATE,
    ON_TIME,
    SECOND,
    SessionPolicy,
)
from ridestitch.operators.late_holds import HELD_PANE, hold_late_panes
from ridestitch.operators.panes import (
    fire_panes,
    build_partial_sessions,
    build_sliced_spans,
)
from ridestitch.operators.parsing import select_valid_events
from ridestitch.operators.sessions import (
    LIVE_SUMMARY_SCHEMA,
    to_session_records,
    window_end,
)
from ridestitch.operators.watermarks import (
    get_watermark_advances,
    with_first_watermark_advance,
)
from ridestitch.runtime import empty_dataframe, persisted
from ridestitch.schemas import (
    BOOLEAN,
    MESSAGE_SCHEMA,
    SESSION_VERSION_SCHEMA,
    STRING,
    TIMESTAMP,
    record,
)
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.dataset import Dataset
from ridestitch.streaming.jobs import ClockedJob
from ridestitch.streaming.ride_job import RideJob
from ridestitch.streaming.state import (
    MIN_TIMESTAMP_MICROS,
    StateTable,
    get_max_timestamps,
)
from ridestitch.streaming.watermarks import WatermarkStrategy, IdleTimeout

FIRING_SCHEMA = record(SESSION_VERSION_SCHEMA, fired_at=TIMESTAMP, cause=STRING)

_VERSION_SCHEMA = record(LIVE_SUMMARY_SCHEMA, trigger_info=STRING)
_MAX_TIMESTAMP_MICROS = 2**62


@dataclass(frozen=True)
class TimerConfig:
    """The source idle timeout that advances the watermark, and the hold duration for LATE panes."""

    quiet_seconds: int | None = None
    hold_seconds: int = 0


def get_firing_log(dataset: Dataset) -> BatchTable:
    """Return the log of panes that a `TimedRideJob` has fired into the dataset's session tables."""
    return BatchTable(
        dataset.spark, f"{dataset.sessions.storage.folder.path}/firings", FIRING_SCHEMA
    )


class TimedRideJob(ClockedJob, RideJob):
    """A `RideJob` that holds LATE panes and also advances the watermark when the source is idle.

    Its clock is `received_at` while messages arrive, and wall-clock time otherwise. `firings` logs
    each ON_TIME and LATE pane with its firing time and cause: 'message', 'silence' or 'hold'.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        timers: TimerConfig,
        policy: SessionPolicy = DEFAULT_POLICY,
        derivation: WatermarkStrategy | None = None,
    ) -> None:
        super().__init__(dataset, checkpoint, policy, derivation)
        spark = dataset.spark
        idle_seconds = timers.quiet_seconds
        self.firings = get_firing_log(dataset)
        self._silences = (
            IdleTimeout(spark, checkpoint, idle_seconds * SECOND)
            if idle_seconds
            else None
        )
        # Panes stay in state for the micro-batch in which they fire, so that a replay finds them.
        self._holds = StateTable(
            spark, checkpoint, "holds", record(HELD_PANE, fired=BOOLEAN)
        )
        self._versions = StateTable(
            spark, checkpoint, "newest_versions", _VERSION_SCHEMA
        )
        self._hold = timers.hold_seconds * SECOND

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Handle one trigger, with or without messages."""
        if self.open_sessions.table.has(batch_id):
            return
        received_at, triggered_at = get_max_timestamps(
            batch_df, "received_at", "triggered_at"
        )
        if received_at is not None:
            self._run_clock(
                batch_df.dropna(subset="received_at"), received_at, batch_id
            )
        elif triggered_at is not None:
            self._wait_until(triggered_at, batch_id)

    def finish(self) -> None:
        """Declare the input ended: all holds run out, and one last silence occurs.

        Sessions that end after that silence stay EARLY. Without a quiet time, all become ON_TIME.
        """
        for last_batch in self.open_sessions.table.batches():
            self._wait_until(_MAX_TIMESTAMP_MICROS, BatchId(f"end-of-{last_batch}"))
        if not self._silences:
            super().finish()

    def _wait_until(self, now: int, batch_id: BatchId) -> None:
        """Advance the clock to `now` without messages. Nothing is written unless a timer expires."""
        due_panes = self._holds.read().filter(~F.col("fired") & (F.col("due") <= now))
        lagging_sessions = self.open_sessions.table.read().filter(
            F.col("watermark") < self._silence_by(now)
        )
        if (
            self._holds.has(batch_id)
            or not due_panes.isEmpty()
            or not lagging_sessions.isEmpty()
        ):
            self._run_clock(
                empty_dataframe(self.dataset.spark, MESSAGE_SCHEMA), now, batch_id
            )

    def _silence_by(self, now: int) -> int:
        """Return the idle deadline after the latest message, or `MIN_TIMESTAMP_MICROS` if not due by `now`."""
        deadline = self._silences.next_due() if self._silences else None
        return (
            deadline
            if deadline is not None and deadline <= now
            else MIN_TIMESTAMP_MICROS
        )

    def _marked(self, messages: DataFrame, batch_id: BatchId) -> DataFrame:
        messages = super()._marked(messages, batch_id)
        if not self._silences:
            return messages
        # A message delayed in transit must not roll back a watermark set by a wall-clock idle timeout.
        current_watermark = F.timestamp_micros(F.lit(self.open_sessions.watermark()))
        clamped_watermark = F.when(
            F.isnotnull("watermark"), F.greatest("watermark", current_watermark)
        )
        return self._silences.mark(
            messages.withColumn("watermark", clamped_watermark), batch_id
        )

    def _run_clock(self, messages: DataFrame, now: int, batch_id: BatchId) -> None:
        """Process the messages and fire all panes that are due by `now`."""
        policy = self._policy
        sessions = self.open_sessions
        trigger = F.col("trigger_info")
        with ExitStack() as stack:
            validated, batch_watermark = stack.enter_context(
                self._intake(messages, batch_id)
            )
            idle_watermark = self._silence_by(now)
            watermark = (
                idle_watermark
                if batch_watermark is None
                else max(batch_watermark, idle_watermark)
            )
            spans = build_sliced_spans(select_valid_events(validated), policy)
            partial_sessions = stack.enter_context(
                persisted(build_partial_sessions(spans))
            )
            panes = fire_panes(spans, partial_sessions, sessions.table.read(), policy)
            panes = stack.enter_context(
                persisted(panes.filter((trigger != EARLY) | panes.reopens))
            )
            late_panes = self._released(panes, now, batch_id)
            with sessions.advance(partial_sessions, watermark, batch_id) as versions:
                on_time_panes = panes.filter(trigger == ON_TIME).select(
                    *_VERSION_SCHEMA.names
                )
                latest_versions = versions.filter(trigger != LATE).select(
                    *_VERSION_SCHEMA.names
                )
                # Materialize to truncate the lineage; the steps below would repeat the long plan many times.
                self._versions.overwrite(on_time_panes.union(latest_versions))
                non_late = self._versions.read()
                fired = self._timed(
                    non_late.filter(trigger == ON_TIME), validated, idle_watermark
                ).union(late_panes)
                self.firings.append(
                    to_session_records(fired, policy, *FIRING_SCHEMA.names[-3:]),
                    batch_id,
                )
                self._upsert(non_late.union(late_panes.select(*_VERSION_SCHEMA.names)))

    def _released(self, panes: DataFrame, now: int, batch_id: BatchId) -> DataFrame:
        """Start and cancel hold timers for the new `panes`, and return the LATE panes that are due."""
        if not self._holds.has(batch_id):
            pending_panes = self._holds.read().filter(~F.col("fired")).drop("fired")
            held_panes = hold_late_panes(panes, pending_panes, self._hold)
            self._holds.overwrite(
                held_panes.withColumn("fired", F.col("due") <= now), batch_id
            )
        firing_columns = {
            "trigger_info": F.lit(LATE),
            "fired_at": F.timestamp_micros("due"),
        }
        due_panes = self._holds.read().filter("fired").withColumns(firing_columns)
        return due_panes.select(
            *_VERSION_SCHEMA.names, "fired_at", F.lit("hold").alias("cause")
        )

    def _timed(
        self, panes: DataFrame, messages: DataFrame, idle_watermark: int
    ) -> DataFrame:
        """Annotate ON_TIME panes with when and why the watermark reached their window end."""
        advances = get_watermark_advances(messages)
        if self._silences:
            last_timeout = messages.sparkSession.range(
                idle_watermark, idle_watermark + 1, numPartitions=1
            )
            timeouts = self._silences.between_messages().union(last_timeout)
            idle_advance = F.struct(
                F.col("at").alias("clock"), F.lit(False).alias("by_message")
            )
            advances = advances.union(timeouts.select("at", idle_advance))
        return with_first_watermark_advance(
            panes.withColumn("at", window_end(self._policy)), advances
        ).select(
            *_VERSION_SCHEMA.names,
            F.timestamp_micros("rise.clock").alias("fired_at"),
            F.when(F.col("rise.by_message"), "message")
            .otherwise("silence")
            .alias("cause"),
        )
