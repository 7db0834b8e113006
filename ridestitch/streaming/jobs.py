"""Base classes for starting streaming jobs, resuming them and running them to completion."""

from abc import ABC, abstractmethod

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ridestitch.runtime import is_cluster, settings
from ridestitch.sinks.batches import BatchId

# RocksDB keeps state on disk, so state can exceed executor memory. Merging session windows before
# the shuffle limits skew: a hot ride id reaches its state partition as a few partial sessions.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
_MIN_CLUSTER_PARTITIONS = 200


def _default_stream_conf(spark: SparkSession) -> dict[str, str]:
    """Return the default streaming config. The state partition count is fixed at first start."""
    min_partitions = _MIN_CLUSTER_PARTITIONS if is_cluster(spark) else 1
    num_partitions = max(min_partitions, spark.sparkContext.defaultParallelism)
    return {**_STATE_STORE_CONF, "spark.sql.shuffle.partitions": str(num_partitions)}


class StreamJob(ABC):
    """A streaming query. A job with the same `checkpoint` resumes where the last run stopped."""

    def __init__(self, checkpoint: str) -> None:
        self.checkpoint = checkpoint

    @abstractmethod
    def writer(self, source: DataFrame) -> DataStreamWriter:
        """Build the stream writer that connects `source` to the sink."""

    def finish(self) -> None:
        """Signal the end of input and flush any buffered output."""

    def start(
        self, source: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start or resume the query.

        Runs indefinitely if `every_seconds` is set; otherwise stops after the available input.
        """
        writer = self.writer(source).option(
            "checkpointLocation", f"{self.checkpoint}/progress"
        )
        if every_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{round(every_seconds * 1000)} milliseconds"
            )
        with settings(source.sparkSession, _default_stream_conf(source.sparkSession)):
            return writer.start()

    def catch_up(self, source: DataFrame) -> None:
        """Process all pending input and retain the state for the next run."""
        self.start(source).awaitTermination()

    def run_to_end(self, source: DataFrame) -> None:
        """Process the rest of a bounded input and flush any buffered output."""
        self.catch_up(source)
        self.finish()


class MicroBatchJob(StreamJob):
    """A streaming query with a `foreachBatch` sink."""

    output_mode = "append"

    def prepare(self, source: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before `process`."""
        return source

    @abstractmethod
    def process(self, df: DataFrame, batch: BatchId) -> None:
        """Process one micro-batch, which may be replayed with the same id after a restart."""

    def writer(self, source: DataFrame) -> DataStreamWriter:
        def process_batch(df: DataFrame, batch_number: int) -> None:
            # The query id and the batch numbering both last for the lifetime of the checkpoint.
            query_id = df.sparkSession.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            self.process(df, BatchId(query_id, batch_number))

        return (
            self.prepare(source)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )


class ClockedJob(MicroBatchJob):
    """A job with timers. Each row carries its micro-batch's processing time in `triggered_at`."""

    def start(
        self, source: DataFrame, every_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query. Unbounded runs get a heartbeat row per trigger so timers fire when idle."""
        if every_seconds is not None:
            heartbeats = source.sparkSession.readStream.format("rate-micro-batch")
            heartbeats = (
                heartbeats.options(rowsPerBatch=1, numPartitions=1).load().select()
            )
            source = source.unionByName(heartbeats, allowMissingColumns=True)
        return super().start(source, every_seconds)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Add `triggered_at`, which stays the same when a micro-batch is replayed."""
        return source.withColumn("triggered_at", F.current_timestamp())


class FaultInjectionJob(MicroBatchJob):
    """Runs `job` and injects a failure after it has processed `batches` micro-batches.

    The failure occurs before Spark commits the last batch, so the next run replays it.
    """

    def __init__(self, job: MicroBatchJob, batches: int) -> None:
        super().__init__(job.checkpoint)
        self.output_mode = job.output_mode
        self._job = job
        self._batches_left = batches

    def prepare(self, source: DataFrame) -> DataFrame:
        return self._job.prepare(source)

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self._job.process(df, batch)
        self._batches_left -= 1
        if not self._batches_left:
            raise InterruptedError("planned break of a recovery drill")

    def catch_up(self, source: DataFrame) -> None:
        try:
            super().catch_up(source)
        except StreamingQueryException:
            if self._batches_left:
                raise
