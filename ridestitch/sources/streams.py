"""Streaming sources: file directories, Kafka topics and replays of stored tables."""

import math
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestitch.runtime import MEGABYTE, estimate_size_bytes, new_workspace
from ridestitch.sinks.folders import Folder
from ridestitch.sinks.parquet import write_parquet
from ridestitch.sources.exports import (
    EVENT_TIME_ATTRIBUTE,
    parse_attribute_timestamp,
    decode_text,
)
from ridestitch.sources.tables import TABLE_SCHEMAS, read_table

_MIN_FILE_BYTES = MEGABYTE // 4
_BATCH_BYTES_PER_CORE = 64 * MEGABYTE
_MAX_FILES = 50_000
_MAX_UNORDERED_BATCHES = 16
_KAFKA_RECORDS_PER_CORE = 250_000
# By default, Spark silently skips files that are more than a week older than the newest file.
_UNLIMITED_FILE_AGE = "1000000d"


@dataclass(frozen=True)
class FileStreamSource:
    """A landing directory whose files are each read once, oldest first, with no age limit."""

    path: str
    schema: StructType
    files_per_batch: int | None = None
    file_format: str = "parquet"
    least_batch_bytes: int = 0

    def stream(self, spark: SparkSession) -> DataFrame:
        """Read the files as a stream. By default, a micro-batch is about one task per core."""
        reader = spark.readStream.format(self.file_format).schema(self.schema)
        reader = reader.option("maxFileAge", _UNLIMITED_FILE_AGE)
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            default_bytes = (
                spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
            )
            reader = reader.option(
                "maxBytesPerTrigger", max(default_bytes, self.least_batch_bytes)
            )
        return reader.load(self.path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table directly from `data_dir`, with no ordering guarantee.

    The number of micro-batches is capped because each one may touch all of a job's stored data.
    """
    min_bytes = (
        estimate_size_bytes(read_table(spark, data_dir, name)) // _MAX_UNORDERED_BATCHES
    )
    # A streaming path must be a directory or a glob; the braces let it match a single file too.
    source = FileStreamSource(
        f"{data_dir}/{{{name}}}.parquet",
        TABLE_SCHEMAS[name],
        least_batch_bytes=min_bytes,
    )
    return source.stream(spark)


@contextmanager
def replay(
    rows: DataFrame,
    order: Sequence[str],
    least_batches: int = 2,
    most_batches: float = math.inf,
) -> Iterator[FileStreamSource]:
    """Yield a streaming source that replays `rows` in micro-batches ordered by `order`.

    The rows are range-partitioned into files and staged in the shared directory until the context
    exits. Micro-batch size is bounded, so a large table produces many batches unless
    `most_batches` caps the count.
    """
    spark = rows.sparkSession
    size_bytes = estimate_size_bytes(rows)
    cores = spark.sparkContext.defaultParallelism
    num_batches = max(
        least_batches,
        min(math.ceil(size_bytes / cores / _BATCH_BYTES_PER_CORE), most_batches),
    )
    # Past the file count limit, files get larger instead; Spark splits large files across tasks.
    num_files = min(_MAX_FILES, size_bytes // _MIN_FILE_BYTES)
    files_per_batch = max(1, min(cores, num_files // num_batches))

    workspace = Folder(spark, new_workspace(spark, "replay"))
    workspace.claim(["staged"])
    try:
        partitioned_df = rows.repartitionByRange(num_batches * files_per_batch, *order)
        write_parquet(partitioned_df, f"{workspace.path}/staged", rows_per_file=0)
        _publish_files_in_order(workspace, workspace.glob("staged/part-*"))
        yield FileStreamSource(f"{workspace.path}/staged", rows.schema, files_per_batch)
    finally:
        workspace.discard(["staged"])


@contextmanager
def deal(rows: DataFrame, clock: str, batches: int) -> Iterator[FileStreamSource]:
    """Stage `rows` without a shuffle and yield a source of about `batches` unordered micro-batches.

    Each file covers one time bucket of the `clock` column, so it touches few table partitions.
    """
    micros = F.unix_micros(clock)
    min_micros, max_micros = (
        bound or 0 for bound in rows.agg(F.min(micros), F.max(micros)).first()
    )
    workspace = Folder(rows.sparkSession, new_workspace(rows.sparkSession, "deal"))
    workspace.claim(["staged"])
    try:
        time_bucket = F.width_bucket(
            micros, F.lit(min_micros), F.lit(max_micros + 1), batches
        )
        bucketed_df = rows.withColumn("period", time_bucket)
        write_parquet(bucketed_df, f"{workspace.path}/staged", ["period"])
        files_per_batch = max(
            len(workspace.glob("staged/period=*/part-*")) // batches, 1
        )
        yield FileStreamSource(
            f"{workspace.path}/staged", bucketed_df.schema, files_per_batch
        )
    finally:
        workspace.discard(["staged"])


def _publish_files_in_order(workspace: Folder, part_files: list[str]) -> None:
    """Set modification times in range order, since the file source reads the oldest files first.

    Object stores update the time on rename; other file systems accept the explicitly set time.
    """
    start = int(time.time()) - len(part_files)
    sorted_files = sorted(part_files, key=lambda name: (int(name.split("-")[1]), name))
    for index, part_file in enumerate(sorted_files):
        name = f"staged/range-{index:09d}.parquet"
        workspace.rename(part_file, name)
        workspace.set_modified(name, (start + index) * 1000)


def read_kafka_messages(
    spark: SparkSession, servers: str, topic: str, records_per_batch: int | None = None
) -> DataFrame:
    """Stream messages from a Kafka topic. Requires Spark's Kafka connector on the classpath.

    A backlog is consumed in micro-batches of `records_per_batch` records, sized by default for one
    task per core.
    """
    default_batch_size = spark.sparkContext.defaultParallelism * _KAFKA_RECORDS_PER_CORE
    records = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("includeHeaders", "true")
        .option("startingOffsets", "earliest")
        .option("maxOffsetsPerTrigger", records_per_batch or default_batch_size)
        .load()
    )
    return from_kafka_records(records)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, taking event time from the `ts` header.

    `watermark` is null because Kafka does not provide one.
    """
    ts_headers = F.filter(
        "headers", lambda header: header["key"] == EVENT_TIME_ATTRIBUTE
    )
    return records.select(
        F.xxhash64("topic", "partition", "offset").alias("message_id"),
        F.col("timestamp").alias("received_at"),
        F.lit(None).cast("timestamp_ltz").alias("watermark"),
        parse_attribute_timestamp(decode_text(F.get(ts_headers, 0)["value"])).alias(
            "ts"
        ),
        decode_text(F.col("value")).alias("value"),
    )
