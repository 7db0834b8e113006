"""Read input tables from a data directory using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from ridestitch import schemas
from ridestitch.runtime import MEGABYTE, estimate_size_bytes

TABLE_SCHEMAS = {
    "ride_messages": schemas.MESSAGE_SCHEMA,
    "backlog_messages": schemas.EXPORTED_MESSAGE_SCHEMA,
    "ride_events": schemas.RIDE_EVENT_SCHEMA,
    "session_changes": schemas.SESSION_CHANGE_SCHEMA,
    "stored_sessions": schemas.STORED_SESSION_SCHEMA,
    "stored_errors": schemas.PARSING_ERROR_SCHEMA,
    "events": schemas.USER_EVENT_SCHEMA,
}

_MIN_BYTES_PER_TASK = MEGABYTE // 4
_MIN_SPLIT_BYTES = 4 * MEGABYTE


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `name` from the Parquet file or directory at <data_dir>/<name>.parquet."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input across cores before CPU-heavy work such as parsing.

    Spark reads files in splits of at least a few megabytes, so a small input uses few cores. A
    larger input is already parallel and is not shuffled.
    """
    size_bytes = estimate_size_bytes(df)
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_tasks)
        if num_tasks > max(1, 2 * size_bytes // _MIN_SPLIT_BYTES)
        else df
    )
