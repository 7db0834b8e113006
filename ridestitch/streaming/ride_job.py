"""The streaming job that parses raw messages, appends errors and upserts sessions."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, SessionPolicy
from ridestitch.operators.lateness import is_within_allowed_lateness
from ridestitch.operators.parsing import (
    select_valid_events,
    validate_messages,
    event_time,
    is_invalid,
    refused,
    clear_valid_raw_text,
)
from ridestitch.operators.sessions import (
    SESSION_INPUT_COLUMNS,
    build_live_event_spans,
    to_session_records,
)
from ridestitch.runtime import persisted
from ridestitch.schemas import ARRIVAL_ORDER, BIGINT, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.dataset import Dataset
from ridestitch.sinks.session_tables import SessionTables
from ridestitch.streaming.jobs import MicroBatchJob
from ridestitch.streaming.state import OpenSessionState
from ridestitch.streaming.watermarks import WatermarkStrategy, DerivedWatermark

_REQUIRED_COLUMNS = (
    *ARRIVAL_ORDER,
    "watermark",
    "value",
    "error_message",
    *SESSION_INPUT_COLUMNS,
)

_log = logging.getLogger(__name__)


class RideJob(MicroBatchJob):
    """Writes a message stream to `dataset`. Micro-batches must be in arrival order.

    The tables keep only the highest version of a session, so only its last version in each
    micro-batch is written. This needs no per-event processing, so the whole job runs inside the
    JVM. Once a day the job also expires old sessions and compacts the error table.

    For a source that reports no watermark, `derivation` specifies how to derive one.
    """

    def __init__(
        self,
        dataset: Dataset,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
        derivation: WatermarkStrategy | None = None,
    ) -> None:
        super().__init__(checkpoint)
        spark = dataset.spark
        self.dataset = dataset
        self.open_sessions = OpenSessionState(spark, checkpoint, policy)
        self._policy = policy
        self._derived = (
            DerivedWatermark(spark, checkpoint, derivation) if derivation else None
        )
        self._backfilled = BatchTable(
            spark, f"{checkpoint}/backfilled", record(message_id=BIGINT)
        )
        self._tidied_on: date | None = None

    def take_over(self, sessions: DataFrame, message_ids: DataFrame) -> None:
        """Bootstrap state from a backfill and skip its messages. Call before the first start."""
        self._backfilled.overwrite(message_ids.sortWithinPartitions("message_id"))
        self.open_sessions.adopt(sessions)

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Write the errors and session versions of one micro-batch, then save the open sessions."""
        if self.open_sessions.table.has(batch_id):
            return
        with self._intake(batch_df, batch_id) as (validated, watermark):
            if watermark is not None:
                spans = build_live_event_spans(
                    select_valid_events(validated), self._policy
                )
                with self.open_sessions.advance(spans, watermark, batch_id) as versions:
                    self._upsert(versions)

    def finish(self) -> None:
        """Signal end of input, upsert the pending ON_TIME versions and close all sessions."""
        self.open_sessions.close_all(lambda versions, batch_id: self._upsert(versions))

    @contextmanager
    def _intake(
        self, batch_df: DataFrame, batch_id: BatchId
    ) -> Iterator[tuple[DataFrame, int | None]]:
        """Validate a micro-batch and append the invalid messages to the error table.

        Yields all messages with their validation results, and their maximum watermark.
        """
        messages = self._marked(self._not_backfilled(batch_df), batch_id)
        with persisted(
            clear_valid_raw_text(validate_messages(messages)).select(*_REQUIRED_COLUMNS)
        ) as validated:
            metrics = self._tally(validated)
            if metrics.unmarked:
                raise ValueError(
                    f"{metrics.unmarked} messages have no watermark; derive one instead"
                )
            if metrics.refused:
                self.dataset.errors.append(refused(validated), batch_id)
            yield validated, metrics.watermark
        counts = metrics.messages, metrics.refused, metrics.too_late
        _log.info(
            "batch %d: %d messages, %d refused, %d too late", batch_id.number, *counts
        )

    def _marked(self, messages: DataFrame, batch_id: BatchId) -> DataFrame:
        """Return the messages, each with the watermark used to determine its lateness."""
        return self._derived.mark(messages, batch_id) if self._derived else messages

    def _not_backfilled(self, messages: DataFrame) -> DataFrame:
        if not self._backfilled.batches():
            return messages
        # The stored ids are sorted, so filtering on the batch's id range prunes the scan.
        min_id, max_id = messages.agg(F.min("message_id"), F.max("message_id")).first()
        backfilled_ids = self._backfilled.read().filter(
            F.col("message_id").between(min_id, max_id)
        )
        duplicate_ids = backfilled_ids.join(
            messages.select("message_id"), "message_id", "left_semi"
        )
        return messages.join(duplicate_ids, "message_id", "left_anti")

    def _upsert(self, versions: DataFrame) -> None:
        self.dataset.sessions.upsert(
            to_session_records(versions, self._policy, "trigger_info")
        )
        today = datetime.now(timezone.utc).date()
        if today != self._tidied_on:
            self.dataset.tidy(today)
            self._tidied_on = today

    def _tally(self, validated: DataFrame) -> Row:
        """Return a micro-batch's message counts by outcome and its maximum watermark."""
        totals = validated.withColumn("ts", event_time()).agg(
            F.count("*").alias("messages"),
            F.count_if(is_invalid()).alias("refused"),
            F.count_if(~is_invalid() & ~is_within_allowed_lateness(self._policy)).alias(
                "too_late"
            ),
            F.count_if(F.isnull("watermark")).alias("unmarked"),
            F.unix_micros(F.max("watermark")).alias("watermark"),
        )
        return totals.first()


class SessionUpsertJob(MicroBatchJob):
    """Upserts session versions into `tables`, tolerating duplicate and out-of-order versions."""

    def __init__(self, tables: SessionTables, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self.tables = tables

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self.tables.apply(batch_df, batch_id)
