"""State that a `foreachBatch` job persists between micro-batches.

Spark's keyed state sends all rows of a key through one task, and its watermark cannot be taken from
the source. Keeping state in a Parquet table avoids both limits: each micro-batch is an ordinary
parallel query over the new rows and the stored state. This suits state that is about as large as a
batch, such as open sessions; state that grows with history belongs in Spark's state store.

A job writes its outputs first and its state last, all under the batch id. After a restart the batch
is replayed against the same state, and writes that were already committed are skipped.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestitch.config import EARLY, LATE, ON_TIME, SessionPolicy
from ridestitch.operators.sessions import (
    LIVE_SUMMARY_AGGREGATIONS,
    LIVE_SUMMARY_SCHEMA,
    is_past_window_end,
    window_end,
)
from ridestitch.operators.spans import merge_spans
from ridestitch.runtime import persisted
from ridestitch.sinks.batches import BatchId, BatchTable

FlushCallback = Callable[[DataFrame, BatchId], None]

# 0001-01-01T00:00:00Z, in epoch microseconds.
MIN_TIMESTAMP_MICROS = -62_135_596_800_000_000


class StateTable(BatchTable):
    """A table in the checkpoint directory that each micro-batch reads and then overwrites."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, name: str, schema: StructType
    ) -> None:
        super().__init__(spark, f"{checkpoint}/{name}", schema, grace_seconds=0)

    def drain(self, flush: FlushCallback) -> None:
        """Flush and clear the state at end of input, using a batch id that is stable across retries."""
        for last_batch in self.batches():
            flush(self.read(), BatchId(f"end-of-{last_batch}"))
            self.clear()


def get_max_timestamps(df: DataFrame, *columns: str) -> tuple[int | None, ...]:
    """Return the maximum of each timestamp column in microseconds, or None if it has no values."""
    return tuple(df.agg(*[F.unix_micros(F.max(name)) for name in columns]).first())


class OpenSessionState:
    """State of the sessions that can still accept events."""

    def __init__(
        self, spark: SparkSession, checkpoint: str, policy: SessionPolicy
    ) -> None:
        self.table = StateTable(spark, checkpoint, "open_sessions", LIVE_SUMMARY_SCHEMA)
        self._policy = policy

    def watermark(self) -> int:
        """Return the watermark of the last `advance`, or `MIN_TIMESTAMP_MICROS` if no session is open."""
        (max_watermark,) = self.table.read().agg(F.max("watermark")).first()
        return MIN_TIMESTAMP_MICROS if max_watermark is None else max_watermark

    def adopt(self, summaries: DataFrame) -> None:
        """Initialize the state from session summaries, with the watermark set to its minimum."""
        self.table.overwrite(
            summaries.withColumn("watermark", F.lit(MIN_TIMESTAMP_MICROS))
        )

    @contextmanager
    def advance(
        self, spans: DataFrame, watermark: int, batch_id: BatchId
    ) -> Iterator[DataFrame]:
        """Merge a batch's spans into the state and advance to `watermark`.

        Yields the latest version of each session that fires, with its `trigger_info`. After the
        `with` block has written them, closed sessions are evicted and open ones are saved.
        """
        policy = self._policy
        state = self.table.read().withColumn("changed", F.lit(False))
        incoming = spans.select(
            *LIVE_SUMMARY_SCHEMA.names, F.lit(True).alias("changed")
        )
        aggregations = {**LIVE_SUMMARY_AGGREGATIONS, "changed": F.max}
        trigger = (
            F.when(is_past_window_end(policy), F.when(F.col("changed"), LATE))
            .when(window_end(policy) <= watermark, ON_TIME)
            .when(F.col("changed"), EARLY)
        )
        with persisted(
            merge_spans(incoming.unionByName(state), ["ride_id"], aggregations)
        ) as merged:
            yield merged.withColumn("trigger_info", trigger).dropna(
                subset="trigger_info"
            )
            still_open = merged.filter(F.col("last_ts") > watermark - policy.lifetime)
            new_watermark = F.greatest("watermark", F.lit(watermark))
            self.table.overwrite(
                still_open.withColumn("watermark", new_watermark), batch_id
            )

    def close_all(self, flush: FlushCallback) -> None:
        """Flush the pending ON_TIME versions and clear the state at end of input."""

        def flush_pending(sessions: DataFrame, batch_id: BatchId) -> None:
            pending = sessions.filter(~is_past_window_end(self._policy))
            flush(pending.withColumn("trigger_info", F.lit(ON_TIME)), batch_id)

        self.table.drain(flush_pending)
