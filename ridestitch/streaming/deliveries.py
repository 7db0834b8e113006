"""Streaming jobs for raw deliveries: deduplication, dead-lettering and delay monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.functions.clock import millis_between, utc_date
from ridestitch.operators.parsing import parse_messages
from ridestitch.schemas import BIGINT, DATE, STRING, TIMESTAMP, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.errors import ErrorTable
from ridestitch.sources.tables import repartition_small_input
from ridestitch.streaming.jobs import MicroBatchJob

DELIVERY_SCHEMA = record(
    message_id=BIGINT, received_at=TIMESTAMP, ts=TIMESTAMP, value=STRING
)

_QUANTILES = {"p50_ms": 0.5, "p99_ms": 0.99, "p999_ms": 0.999}
DAILY_DELAY_SCHEMA = record(
    received_day=DATE, deliveries=BIGINT, **dict.fromkeys(_QUANTILES, BIGINT)
)


class DeduplicationJob(MicroBatchJob):
    """Appends each message's first delivery to `table` and drops duplicates, however late.

    Micro-batches must be in arrival order.
    """

    def __init__(self, spark: SparkSession, path: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self.table = BatchTable(spark, path, DELIVERY_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        """Add a marker row for each message_id to the micro-batch in which it first appears.

        Spark's state store retains the ids indefinitely. `dropDuplicates` alone would keep an
        arbitrary delivery in the batch, so it only marks new ids and `process` picks the earliest.
        """
        new_ids = (
            source.select("message_id")
            .dropDuplicates()
            .withColumn("unseen", F.lit(True))
        )
        return source.select(*DELIVERY_SCHEMA.names).unionByName(
            new_ids, allowMissingColumns=True
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        """Append the earliest delivery of each message marked as new."""
        if self.table.has(batch):
            # Force evaluation: Spark's state store only advances when the batch is computed.
            df.write.format("noop").mode("append").save()
            return
        earliest = F.min_by(
            F.struct("received_at", "ts", "value"), "received_at"
        ).alias("first")
        messages = df.groupBy("message_id").agg(
            earliest, F.max("unseen").alias("unseen")
        )
        self.table.append(
            messages.filter("unseen").select("message_id", "first.*"), batch
        )


class DeadLetterJob(MicroBatchJob):
    """Appends every message that fails to parse to the `errors` table."""

    def __init__(self, errors: ErrorTable, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self.errors = errors

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.errors.append(parse_messages(repartition_small_input(df)).errors, batch)


class DelayQuantilesJob(MicroBatchJob):
    """Tracks p50, p99 and p99.9 delivery delay per arrival day, within 0.01% rank error.

    The state is one mergeable sketch per day.
    """

    output_mode = "complete"

    def __init__(self, spark: SparkSession, path: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self.table = BatchTable(spark, path, DAILY_DELAY_SCHEMA)

    def prepare(self, source: DataFrame) -> DataFrame:
        delay_ms = millis_between("ts", "received_at")
        quantiles = F.percentile_approx(
            delay_ms, list(_QUANTILES.values()), accuracy=20_000
        )
        return (
            source.dropna(subset="ts")
            .groupBy(utc_date("received_at").alias("received_day"))
            .agg(
                F.count("*").alias("deliveries"),
                *[
                    quantiles[index].alias(name)
                    for index, name in enumerate(_QUANTILES)
                ],
            )
        )

    def process(self, df: DataFrame, batch: BatchId) -> None:
        self.table.overwrite(df, batch)
