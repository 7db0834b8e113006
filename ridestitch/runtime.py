"""Spark session utilities for shared scratch space, caching and scoped configuration."""

import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache, wraps
from typing import TypeVar

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MEGABYTE = 1 << 20
# Rows are tens of times larger in a sort buffer or hash table than in a Parquet file.
FILE_BYTES_PER_TASK = 8 * MEGABYTE

Built = TypeVar("Built")


def is_cluster(spark: SparkSession) -> bool:
    """Return whether executors may run on other machines, without access to local directories."""
    return not spark.sparkContext.master.startswith("local")


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors for checkpoints and intermediate tables.

    Clusters must set `spark.checkpoint.dir`; only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not shared_dir:
        if is_cluster(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="ridestitch-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_workspace(spark: SparkSession, purpose: str) -> str:
    """Return a unique workspace path under the shared directory."""
    return f"{get_shared_dir(spark)}/ridestitch/{purpose}-{uuid.uuid4().hex[:12]}"


def new_job_paths(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """Return the output and checkpoint paths for one run of a streaming job."""
    workspace = new_workspace(spark, purpose)
    return f"{workspace}/output", f"{workspace}/checkpoint"


def checkpoint_reliably(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the context. Lineage is preserved, so lost blocks are recomputed."""
    # Let AQE coalesce the cached partitions, so small batches produce few tasks and files.
    aqe_conf = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}
    with settings(rows.sparkSession, aqe_conf):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Apply Spark SQL settings within the context, without overriding any set by the user."""
    applied_keys = [key for key in values if spark.conf.get(key, None) is None]
    for key in applied_keys:
        spark.conf.set(key, values[key])
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is close for file scans and triggers no job."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_task_count(table: DataFrame) -> int | None:
    """Estimate the number of tasks needed for each task's rows to fit in memory.

    Returns None if one task per core is enough. `table` must be a file scan, so its size is known.
    """
    num_tasks = math.ceil(estimate_size_bytes(table) / FILE_BYTES_PER_TASK)
    return (
        num_tasks
        if num_tasks > table.sparkSession.sparkContext.defaultParallelism
        else None
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return spark.range(0).selectExpr(*columns).limit(0)


def conform_to_schema(rows: DataFrame, schema: StructType) -> DataFrame:
    """Select, reorder and cast columns to match `schema`."""
    columns = [
        f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema
    ]
    return rows.selectExpr(*columns)


def built_once(build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize a function that builds large column expressions, per SparkContext.

    Each expression node requires JVM calls, and that overhead adds up across micro-batches.
    """
    cached_build = lru_cache(maxsize=16)(lambda sc, *args: build(*args))
    return wraps(build)(lambda *args: cached_build(SparkContext.getOrCreate(), *args))
