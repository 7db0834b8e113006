"""Operator execution helpers: size-limited Arrow batches and temporary tables in shared storage."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import ridestitch
from ridestitch.operators.groups import map_batches
from ridestitch.runtime import checkpoint_reliably, new_workspace, settings
from ridestitch.sinks.folders import Folder

Store = Callable[[DataFrame], DataFrame]

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "4m"

# Shuffle files are no longer needed once a result is materialized. The Bloom filter, whose size
# Spark caps, drops unmatched texts before the shuffle of a selective join.
_STORE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "0",
}


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the user has configured a size.

    Intermediate arrays use many times the memory of the input text. The setting is not restored
    afterwards because results are evaluated lazily.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def map_each_batch(
    rows: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Apply `func` to each Arrow batch. It must return a dict of columns in `schema` order."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(func(batch))

    limit_arrow_batch_size(rows.sparkSession)
    return map_batches(rows, process_batches, schema)


def map_batches_with_id(
    texts: DataFrame, func: Callable[[int, pa.RecordBatch], Iterable[dict]], schema: str
) -> DataFrame:
    """Call `func(batch_id, batch)` on each batch of (key, text) rows.

    The unique batch id (the *sender*) lets later stages reference rows by position instead of
    carrying keys. Rows are sorted before batching, so a task retried after executor loss builds the
    same batches regardless of input order, keeping the output of both attempts consistent.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_id, batch in enumerate(
            batches, TaskContext.get().partitionId() << 32
        ):
            yield from map(pa.record_batch, func(batch_id, batch))

    limit_arrow_batch_size(texts.sparkSession)
    return map_batches(texts.sortWithinPartitions("key"), process_batches, schema)


def batch_udf(
    spark: SparkSession, func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that is pickled by value, so its code ships to the executors.

    It is marked nondeterministic to prevent the optimizer from evaluating it twice.
    """
    limit_arrow_batch_size(spark)
    cloudpickle.register_pickle_by_value(ridestitch)
    return F.arrow_udf(func, return_type).asNondeterministic()


@contextmanager
def working_tables(spark: SparkSession, purpose: str) -> Iterator[Store]:
    """Yield a function that materializes DataFrames as temporary Parquet tables, deleted on exit.

    The tables survive executor loss. Spark also knows their size and can split skewed keys when
    joining with them, which it cannot do when joining with an aggregation.
    """
    parent, _, name = new_workspace(spark, purpose).rpartition("/")
    folder = Folder(spark, parent)
    table_ids = itertools.count()

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{parent}/{name}/{next(table_ids)}"
        with settings(spark, _STORE_CONF):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    folder.create_folder(name)
    folder.claim([name])
    try:
        yield materialize
    finally:
        folder.discard([name])


def lasting(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` so the result no longer depends on temporary tables or shuffle files."""
    with settings(rows.sparkSession, _STORE_CONF):
        # Spark reads the shuffle cleanup setting when a DataFrame is created, so create a new one.
        return checkpoint_reliably(rows.select("*"))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
