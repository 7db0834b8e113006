"""Streams of finalized sessions, for consumers that need each session once, in its final state."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DecimalType

from ridestitch.config import DAY, DEFAULT_POLICY, HOUR, SECOND, SessionPolicy
from ridestitch.functions.clock import micros_between, truncate
from ridestitch.functions.versions import is_partial
from ridestitch.operators.parsing import parse_messages
from ridestitch.operators.sessions import (
    POINT_SCHEMA,
    to_session_records,
    build_event_spans,
)
from ridestitch.schemas import BIGINT, SESSION_SCHEMA, TIMESTAMP, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.ledger import SessionSummaryStore
from ridestitch.sources.tables import repartition_small_input
from ridestitch.streaming.jobs import MicroBatchJob, StreamJob

_HOURLY_SUMS_SCHEMA = record(
    hour_start=TIMESTAMP,
    sessions=BIGINT,
    partial_sessions=BIGINT,
    events=BIGINT,
    micros=DecimalType(38, 0),
)
# Spark's watermark starts in 1970 and drops anything older, so shift times forward for windowing.
_CLOCK_SHIFT = 3_000_000 * DAY


def closed_sessions(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return an append-mode stream that emits each session once the watermark passes its window.

    The watermark trails the latest `ts` by `policy.late_seconds`.
    """
    # Spark also merges adjacent windows that do not overlap, so shorten the gap by one microsecond.
    window = F.session_window("shifted_ts", f"{policy.gap - 1} microseconds")
    point = F.struct(*POINT_SCHEMA.names)
    summaries = (
        events.withColumn(
            "shifted_ts", F.timestamp_micros(F.unix_micros("ts") + _CLOCK_SHIFT)
        )
        .withWatermark("shifted_ts", f"{policy.late_seconds} seconds")
        .groupBy("ride_id", window)
        .agg(
            F.min(F.unix_micros("ts")).alias("first_ts"),
            F.max(F.unix_micros("ts")).alias("last_ts"),
            F.count("*").alias("count_events"),
            F.min(point).alias("begin"),
            F.max(point).alias("end"),
        )
    )
    return to_session_records(summaries, policy)


class ClosedSessionsJob(StreamJob):
    """Appends `closed_sessions` to a Parquet directory. Open sessions stay in the state store."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(checkpoint)
        self._spark = spark
        self._path = path
        self._policy = policy

    def writer(self, source: DataFrame) -> DataStreamWriter:
        sessions = closed_sessions(source, self._policy)
        return sessions.writeStream.format("parquet").option("path", self._path)

    def read(self) -> DataFrame:
        """Return the sessions that have closed so far."""
        return self._spark.read.schema(SESSION_SCHEMA).parquet(self._path)


class HourlySessionsJob(MicroBatchJob):
    """Aggregates raw messages into session totals by the hour of each session's last event.

    Messages may arrive out of order and arbitrarily late. A late event can move its session to
    another hour, so each micro-batch retracts the sessions it changes and adds their new versions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        policy: SessionPolicy = DEFAULT_POLICY,
    ) -> None:
        super().__init__(checkpoint)
        self._sums = BatchTable(spark, path, _HOURLY_SUMS_SCHEMA)
        self._sessions = SessionSummaryStore(spark, f"{checkpoint}/sessions")
        self._policy = policy

    def process(self, messages: DataFrame, batch: BatchId) -> None:
        """Merge one micro-batch into the stored sessions and update the hourly totals."""

        def update_totals(old: DataFrame, new: DataFrame) -> None:
            if not self._sums.has(batch):
                combined = (
                    self._sums.read()
                    .union(self._terms(old, -1))
                    .union(self._terms(new, 1))
                )
                sum_exprs = [
                    F.sum(name).alias(name) for name in _HOURLY_SUMS_SCHEMA.names[1:]
                ]
                hourly_totals = combined.groupBy("hour_start").agg(*sum_exprs)
                self._sums.overwrite(hourly_totals.filter(F.col("sessions") > 0), batch)

        events = parse_messages(repartition_small_input(messages)).events
        self._sessions.merge(
            build_event_spans(events, self._policy), batch, update_totals
        )

    def read(self) -> DataFrame:
        """Return hourly counts of sessions, partial sessions and events, plus mean duration."""
        mean_seconds = F.col("micros").cast("double") / F.col("sessions") / SECOND
        return self._sums.read().withColumn("mean_seconds", mean_seconds).drop("micros")

    def _terms(self, sessions: DataFrame, sign: int) -> DataFrame:
        hour_start = truncate(F.timestamp_micros("last_ts"), HOUR).alias("hour_start")
        return to_session_records(sessions, self._policy, hour_start).select(
            "hour_start",
            F.lit(sign),
            sign * is_partial().cast("int"),
            sign * F.col("count_events"),
            sign * micros_between("begin_timestamp", "end_timestamp"),
        )
