"""Watermarks that the streaming job derives from previously received messages.

Both kinds are constant within fixed intervals of arrival time. A micro-batch is aggregated to one
row per interval, so the result is independent of micro-batch boundaries.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import SECOND
from ridestitch.functions.clock import floor_to, to_millis
from ridestitch.schemas import BIGINT, record
from ridestitch.sinks.batches import BatchId
from ridestitch.streaming.state import MIN_TIMESTAMP_MICROS, StateTable

_INTERVAL_SCHEMA = record(interval=BIGINT, least=BIGINT, greatest=BIGINT, before=BIGINT)


class IntervalBounds:
    """Tracks the min (`least`) and max (`greatest`) timestamp per interval of the current micro-batch.

    `before` is the maximum over all earlier intervals. All values are in microseconds.
    """

    def __init__(
        self, spark: SparkSession, checkpoint: str, name: str, length: int
    ) -> None:
        self._table = StateTable(spark, checkpoint, name, _INTERVAL_SCHEMA)
        self._interval = floor_to(F.unix_micros("received_at"), length)

    def read(self) -> DataFrame:
        """Return the intervals saved by the last `advance`."""
        return self._table.read()

    def advance(
        self, df: DataFrame, timestamp: Column, batch_id: BatchId, *retain_when: Column
    ) -> None:
        """Update the bounds from a micro-batch, unless it was already committed before a restart.

        Of the stored intervals, retains the latest one and the latest matching each `retain_when` condition.
        """
        if self._table.has(batch_id):
            return
        micros = F.unix_micros(timestamp)
        incoming = df.select(self._interval, micros, micros, F.lit(None)).toDF(
            *_INTERVAL_SCHEMA.names
        )
        previous = self.read().orderBy(F.desc("interval"))
        retained = [
            previous.filter(condition).limit(1)
            for condition in (F.lit(True), *retain_when)
        ]
        intervals = (
            reduce(DataFrame.union, retained, incoming)
            .groupBy("interval")
            .agg(F.min("least"), F.max("greatest"), F.max("before"))
            .toDF(*_INTERVAL_SCHEMA.names)
        )
        window = Window.orderBy("interval")
        previous = F.max("greatest").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        preceding_max = F.greatest(F.max("before").over(window), previous)
        self._table.overwrite(intervals.withColumn("before", preceding_max), batch_id)

    def raise_watermark(self, df: DataFrame, lower_bound: Column) -> DataFrame:
        """Advance each row's `watermark` to at least the value of `lower_bound` for its interval."""
        watermarks = self.read().select(
            F.col("interval").alias("_interval"), lower_bound.alias("_mark")
        )
        joined = df.withColumn("_interval", self._interval).join(
            watermarks, "_interval", "left"
        )
        new_watermark = F.greatest("watermark", F.timestamp_micros("_mark"))
        return joined.withColumn("watermark", new_watermark).drop("_interval", "_mark")


@dataclass(frozen=True)
class WatermarkStrategy:
    """Settings for deriving a watermark as the maximum `ts` of the messages in earlier intervals.

    With `cap_at_arrival`, each `ts` is capped at its arrival time, so that clock skew on one meter
    cannot make all other events late.
    """

    interval_seconds: int = 5
    cap_at_arrival: bool = False


class DerivedWatermark:
    """Derives a watermark for a source that reports none. Nothing is late before the first `ts`."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, strategy: WatermarkStrategy
    ) -> None:
        length = strategy.interval_seconds * SECOND
        self._intervals = IntervalBounds(spark, checkpoint, "derived_watermark", length)
        capped_ts = F.when(F.col("ts") > F.col("received_at"), F.col("received_at"))
        self._time = to_millis(
            F.coalesce(capped_ts, "ts") if strategy.cap_at_arrival else "ts"
        )

    def mark(self, messages: DataFrame, batch_id: BatchId) -> DataFrame:
        """Return a micro-batch's messages with the derived `watermark` replacing any existing one."""
        self._intervals.advance(messages, self._time, batch_id)
        with_min_watermark = messages.withColumn(
            "watermark", F.timestamp_micros(F.lit(MIN_TIMESTAMP_MICROS))
        )
        return self._intervals.raise_watermark(with_min_watermark, F.col("before"))


class IdleTimeout:
    """Advances the watermark to the time at which the source has been idle for `quiet` microseconds."""

    def __init__(self, spark: SparkSession, checkpoint: str, quiet: int) -> None:
        # Intervals are as long as the timeout, so a timeout can only precede an interval's first row.
        self._intervals = IntervalBounds(spark, checkpoint, "arrivals", quiet)
        self._quiet = quiet
        self._silence = F.when(
            F.col("least") - F.col("before") >= quiet, F.col("before") + quiet
        )

    def mark(self, messages: DataFrame, batch_id: BatchId) -> DataFrame:
        """Return a micro-batch's messages, each `watermark` advanced to the latest preceding timeout."""
        self._intervals.advance(
            messages, F.col("received_at"), batch_id, F.isnotnull(self._silence)
        )
        latest_timeout = F.max(self._silence).over(Window.orderBy("interval"))
        return self._intervals.raise_watermark(messages, latest_timeout)

    def between_messages(self) -> DataFrame:
        """Return the timeout timestamps, as `at`, of the idle periods ended by the current micro-batch."""
        return self._intervals.read().select(self._silence.alias("at")).dropna()

    def next_due(self) -> int | None:
        """Return when the next timeout expires if no message arrives, or None before the first message."""
        return self._intervals.read().agg(F.max("greatest") + self._quiet).first()[0]
