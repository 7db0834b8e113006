"""Fleet revenue and pickup counts over sliding windows."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, MINUTE, PICKUP
from ridestitch.functions.clock import floor_to
from ridestitch.functions.numbers import finite_or_null
from ridestitch.schemas import BIGINT, DOUBLE, TIMESTAMP, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.streaming.jobs import MicroBatchJob
from ridestitch.streaming.state import StateTable

# A task's hash table holds one entry per (message, window) pair.
ENTRIES_PER_TASK = 1_000_000

_INCREMENT_SCHEMA = record(
    window_start=TIMESTAMP, messages=BIGINT, pickups=BIGINT, takings=DOUBLE
)
_TOTAL_COLUMNS = ("messages", "pickups", "takings")

# Deduplication state: a message was counted in the windows starting from `first_start` to `last_start`.
_COUNTED_MESSAGE_SCHEMA = record(
    message_id=BIGINT, last_start=BIGINT, first_start=BIGINT, received_at=TIMESTAMP
)


class MeterRateJob(MicroBatchJob):
    """Aggregates totals per window, deduplicating each message to its earliest accepted delivery.

    A delivery is dropped from any window that ended `late_wait` or more before its watermark.
    Message ids stay in state only while one of their windows is open. Times are in microseconds,
    and micro-batches must be in arrival order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        length: int = 5 * MINUTE,
        slide: int = MINUTE,
        late_wait: int = DEFAULT_POLICY.late_wait,
    ) -> None:
        super().__init__(checkpoint)
        self._increments = BatchTable(spark, path, _INCREMENT_SCHEMA)
        self._counted = StateTable(
            spark, checkpoint, "counted", _COUNTED_MESSAGE_SCHEMA
        )
        self._length = length
        self._slide = slide
        self._late_wait = late_wait

    def process(self, events: DataFrame, batch_id: BatchId) -> None:
        """Append the per-window increments of one micro-batch."""
        watermark, event_count = events.agg(
            F.unix_micros(F.max("watermark")), F.count("*")
        ).first()
        if watermark is None or self._counted.has(batch_id):
            return
        # Messages in state arrived earlier, so they suppress redeliveries without being recounted.
        state = self._counted.read()
        combined = self._admitted(events).unionByName(state, allowMissingColumns=True)
        messages = _earliest(combined, "message_id", "last_start")
        window_starts = F.explode(
            F.sequence("first_start", "last_start", F.lit(self._slide))
        )
        # Repartition before exploding into windows so that each message is shuffled only once.
        windowed = self._dealt(messages, event_count + state.count()).withColumn(
            "start", window_starts
        )
        increments = (
            _earliest(windowed, "message_id", "start")
            .dropna(subset="messages")
            .withColumn("window_start", F.timestamp_micros("start"))
        )
        self._increments.append(_sum_by_window(increments), batch_id)
        has_open_window = F.col("last_start") >= self._first_open_start(
            F.lit(watermark)
        )
        self._counted.overwrite(messages.filter(has_open_window), batch_id)

    def read(self) -> DataFrame:
        """Return the current totals, one row per window."""
        return _sum_by_window(self._increments.read())

    def _dealt(self, messages: DataFrame, max_messages: int) -> DataFrame:
        """Repartition by message id, with enough partitions for the windows of `max_messages` messages."""
        num_tasks = math.ceil(
            max_messages * self._length / self._slide / ENTRIES_PER_TASK
        )
        parallelism = messages.sparkSession.sparkContext.defaultParallelism
        return messages.repartition(max(num_tasks, parallelism), "message_id")

    def _admitted(self, events: DataFrame) -> DataFrame:
        ts = F.unix_micros("ts")
        first_window_start = floor_to(ts - self._length, self._slide) + self._slide
        first_open_start = self._first_open_start(F.unix_micros("watermark"))
        return events.select(
            "message_id",
            floor_to(ts, self._slide).alias("last_start"),
            F.greatest(first_window_start, first_open_start).alias("first_start"),
            "received_at",
            F.lit(1).alias("messages"),
            (F.col("ride_status") == PICKUP).cast("int").alias("pickups"),
            F.zeroifnull(finite_or_null("meter_increment")).alias("takings"),
        ).filter(F.col("first_start") <= F.col("last_start"))

    def _first_open_start(self, watermark: Column) -> Column:
        return (
            floor_to(watermark - self._late_wait - self._length, self._slide)
            + self._slide
        )


def _earliest(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest received row per key, using `min_by` per column to allow hash aggregation."""
    value_columns = [name for name in rows.columns if name not in keys]
    return rows.groupBy(*keys).agg(
        *[F.min_by(name, "received_at").alias(name) for name in value_columns]
    )


def _sum_by_window(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start").agg(
        *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
