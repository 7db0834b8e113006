"""Change logs of session versions, for consumers that need more than the latest version.

All three jobs consume typed ride events and require micro-batches in arrival order.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, EARLY, LATE, ON_TIME, SessionPolicy
from ridestitch.operators.late_holds import HELD_PANE, hold_late_panes
from ridestitch.operators.panes import (
    fire_panes,
    build_partial_sessions,
    build_sliced_spans,
)
from ridestitch.operators.sessions import (
    LIVE_SUMMARY_AGGREGATIONS,
    LIVE_SUMMARY_SCHEMA,
    build_live_event_spans,
    to_session_records,
    is_past_window_end,
    window_end,
)
from ridestitch.operators.spans import merge_spans
from ridestitch.runtime import persisted
from ridestitch.schemas import BIGINT, SESSION_VERSION_SCHEMA, TIMESTAMP, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.streaming.jobs import ClockedJob, MicroBatchJob
from ridestitch.streaming.state import StateTable, OpenSessionState, get_max_timestamps

TIMED_VERSION_SCHEMA = record(SESSION_VERSION_SCHEMA, fired_at=TIMESTAMP)


class PaneLogJob(MicroBatchJob):
    """Logs an EARLY or LATE pane for every event, and an ON_TIME pane at the watermark.

    The output is independent of micro-batch boundaries.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(checkpoint)
        self.log = BatchTable(spark, path, SESSION_VERSION_SCHEMA)
        self.open_sessions = OpenSessionState(spark, checkpoint, policy)
        self._policy = policy

    def process(self, events: DataFrame, batch_id: BatchId) -> None:
        """Append the panes of one micro-batch, then save the open sessions."""
        policy = self._policy
        (watermark,) = get_max_timestamps(events, "watermark")
        if watermark is None or self.open_sessions.table.has(batch_id):
            return
        spans = build_sliced_spans(events, policy)
        with persisted(build_partial_sessions(spans)) as partial_sessions:
            event_panes = fire_panes(
                spans, partial_sessions, self.open_sessions.table.read(), policy
            )
            with self.open_sessions.advance(
                partial_sessions, watermark, batch_id
            ) as versions:
                on_time_panes = versions.filter(F.col("trigger_info") == ON_TIME)
                self._fire(
                    event_panes.unionByName(on_time_panes, allowMissingColumns=True),
                    batch_id,
                )

    def finish(self) -> None:
        """Signal end of input and fire the pending ON_TIME panes."""
        self.open_sessions.close_all(self._fire)

    def _fire(self, panes: DataFrame, batch_id: BatchId) -> None:
        self.log.append(
            to_session_records(panes, self._policy, "trigger_info"), batch_id
        )


class LatePaneLogJob(MicroBatchJob):
    """Logs LATE panes after holding them for `late_wait`, coalescing those that are close in time.

    The delay is measured in `received_at`, so the log is deterministic across replays.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(checkpoint)
        self.log = BatchTable(spark, path, TIMED_VERSION_SCHEMA)
        # Open sessions and held panes share one table so that they are committed together. A held
        # pane is a row with a non-null `due` time.
        self._state = StateTable(spark, checkpoint, "sessions_and_timers", HELD_PANE)
        self._policy = policy

    def process(self, events: DataFrame, batch_id: BatchId) -> None:
        """Append the panes that become due in one micro-batch, then save the remaining state."""
        policy = self._policy
        watermark, now = get_max_timestamps(events, "watermark", "received_at")
        if watermark is None or self._state.has(batch_id):
            return
        state = self._state.read()
        open_sessions = state.filter(F.col("due").isNull()).drop("due")
        spans = build_sliced_spans(events, policy)
        with persisted(build_partial_sessions(spans)) as partial_sessions:
            panes = fire_panes(spans, partial_sessions, open_sessions, policy)
            scheduled_panes = hold_late_panes(
                panes, state.dropna(subset="due"), policy.late_wait
            )
            with persisted(scheduled_panes):
                self._fire(scheduled_panes.filter(F.col("due") <= now), batch_id)
                combined = partial_sessions.select(
                    *LIVE_SUMMARY_SCHEMA.names
                ).unionByName(open_sessions)
                sessions = merge_spans(combined, ["ride_id"], LIVE_SUMMARY_AGGREGATIONS)
                still_open = sessions.filter(
                    F.col("last_ts") > watermark - policy.lifetime
                )
                held_panes = scheduled_panes.filter(F.col("due") > now)
                self._state.overwrite(
                    held_panes.unionByName(still_open, allowMissingColumns=True),
                    batch_id,
                )

    def finish(self) -> None:
        """Signal end of input and fire all held panes."""
        self._state.drain(
            lambda state, batch_id: self._fire(state.dropna(subset="due"), batch_id)
        )

    def _fire(self, panes: DataFrame, batch_id: BatchId) -> None:
        firing_columns = (
            F.lit(LATE).alias("trigger_info"),
            F.timestamp_micros("due").alias("fired_at"),
        )
        self.log.append(
            to_session_records(panes, self._policy, *firing_columns), batch_id
        )


class WallClockPaneLogJob(ClockedJob):
    """Logs at most one pane per session and trigger, covering the events since its previous pane.

    EARLY panes fire in the trigger that delivers their events, ON_TIME panes when the watermark
    reaches the window end, and LATE panes after `late_wait` of wall-clock time. `new_events` counts
    the events that no earlier pane included.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(checkpoint)
        self.log = BatchTable(
            spark, path, record(TIMED_VERSION_SCHEMA, new_events=BIGINT)
        )
        state_schema = record(HELD_PANE, new_events=BIGINT)
        self._state = StateTable(spark, checkpoint, "sessions_and_timers", state_schema)
        self._policy = policy
        self._is_drained = False

    def run_until_drained(self, source: DataFrame, interval_seconds: float) -> None:
        """Run on a bounded source until a trigger finds no events and no held panes."""
        query = self.start(source, interval_seconds)
        try:
            while not self._is_drained and not query.awaitTermination(interval_seconds):
                pass
        finally:
            query.stop()
        if self._is_drained:
            self.finish()

    def process(self, events: DataFrame, batch_id: BatchId) -> None:
        """Handle one trigger, with or without events."""
        policy = self._policy
        watermark, now = get_max_timestamps(events, "watermark", "triggered_at")
        if now is None or self._state.has(batch_id):
            return
        if watermark is None:
            (next_due,) = self._state.read().agg(F.min("due")).first()
            self._is_drained = next_due is None
            if self._is_drained or next_due > now:
                return
        spans = build_live_event_spans(events, policy, F.lit(1).alias("new_events"))
        combined = spans.unionByName(self._state.read(), allowMissingColumns=True)
        aggregations = {**LIVE_SUMMARY_AGGREGATIONS, "new_events": F.sum, "due": F.min}
        is_held = is_past_window_end(policy) & (F.col("new_events") > 0)
        trigger = (
            F.when(is_past_window_end(policy), F.when(F.col("due") <= now, LATE))
            .when(window_end(policy) <= F.lit(watermark), ON_TIME)
            .when(F.col("new_events") > 0, EARLY)
        )
        sessions = (
            merge_spans(combined, ["ride_id"], aggregations)
            .withColumn(
                "due", F.when(is_held, F.coalesce("due", F.lit(now + policy.late_wait)))
            )
            .withColumn("trigger_info", trigger)
        )
        with persisted(sessions):
            self._fire(sessions, F.timestamp_micros(F.lit(now)), batch_id)
            self._state.overwrite(self._carried(sessions, watermark), batch_id)

    def finish(self) -> None:
        """Signal end of input and fire the held LATE panes and pending ON_TIME panes."""
        trigger = F.when(~is_past_window_end(self._policy), ON_TIME).when(
            F.col("due").isNotNull(), LATE
        )

        def fire_all(sessions: DataFrame, batch_id: BatchId) -> None:
            self._fire(
                sessions.withColumn("trigger_info", trigger),
                F.current_timestamp(),
                batch_id,
            )

        self._state.drain(fire_all)

    def _fire(self, sessions: DataFrame, now: Column, batch_id: BatchId) -> None:
        firing_columns = ("trigger_info", now.alias("fired_at"), "new_events")
        panes = to_session_records(
            sessions.dropna(subset="trigger_info"), self._policy, *firing_columns
        )
        self.log.append(panes, batch_id)

    def _carried(self, sessions: DataFrame, watermark: int | None) -> DataFrame:
        """Return the state to retain: open sessions, and closed sessions with a held pane.

        No later event can merge into the closed sessions.
        """
        not_fired = F.col("trigger_info").isNull()
        updated_sessions = sessions.withColumns(
            {
                "due": F.when(not_fired, F.col("due")),
                "new_events": F.when(not_fired, F.col("new_events")).otherwise(0),
                "watermark": F.greatest("watermark", F.lit(watermark)),
            }
        )
        is_open = F.col("last_ts") > F.col("watermark") - self._policy.lifetime
        return updated_sessions.filter(is_open | F.col("due").isNotNull())
