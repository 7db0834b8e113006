"""Publish the session change log as a warehouse change feed, and compact the log."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.functions.versions import (
    destination,
    has_key,
    sequence_number,
    write_rank,
)
from ridestitch.operators.ranking import deduplicate_by_max
from ridestitch.schemas import (
    BIGINT,
    SESSION_CHANGE_SCHEMA,
    SESSION_VERSION_SCHEMA,
    STRING,
    record,
)
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.partitioned import PartitionedTable
from ridestitch.sinks.session_tables import table_folder

MUTATION = record(
    record(
        change_id=BIGINT,
        dest_table=STRING,
        mutation_type=STRING,
        sequence_number=STRING,
    ),
    SESSION_VERSION_SCHEMA,
)


def write_change_feed(
    changes_df: DataFrame, path: str, batch_id: BatchId, prefix: str = "sessions"
) -> None:
    """Append one warehouse mutation per distinct change, partitioned by destination table.

    Retries and stale versions stay in the feed. Changes without a key go to <path>/unroutable.
    Writes are idempotent per `batch_id`.
    """
    spark = changes_df.sparkSession
    mutation_type = F.lit("UPSERT").alias("mutation_type")
    change_log(spark, f"{path}/unroutable").append(
        changes_df.filter(~has_key()).distinct(), batch_id
    )
    feed_table = _change_feed_table(spark, path, prefix)
    if not feed_table.has(batch_id):
        routed_df = (
            changes_df.filter(has_key())
            .distinct()
            .select("*", destination(prefix), mutation_type)
        )
        feed_table.append(
            routed_df.select("*", sequence_number()).hint("rebalance", "dest_table"),
            batch_id,
        )


def read_change_feed(
    spark: SparkSession, path: str, prefix: str = "sessions"
) -> DataFrame:
    """Read the mutations written by `write_change_feed`, including the `table` partition column."""
    return _change_feed_table(spark, path, prefix).read()


def _change_feed_table(spark: SparkSession, path: str, prefix: str) -> PartitionedTable:
    return PartitionedTable(
        spark, f"{path}/mutations", MUTATION, {"table": table_folder(prefix)}
    )


def change_log(spark: SparkSession, path: str) -> BatchTable:
    """Return the session change log table at `path`."""
    return BatchTable(spark, path, SESSION_CHANGE_SCHEMA)


def compact(log_table: BatchTable, cutoff: datetime) -> None:
    """Keep the highest-ranked change per key before `cutoff`, and all distinct later changes.

    The compacted log replaces the old one only after it is fully written.
    """
    changes_df = log_table.read()
    is_before_cutoff = F.col("ingested_at") < F.lit(cutoff)
    compacted_df = deduplicate_by_max(
        changes_df.filter(is_before_cutoff), ["session_id"], write_rank()
    )
    log_table.overwrite(
        compacted_df.unionByName(changes_df.filter(~is_before_cutoff).distinct())
    )
