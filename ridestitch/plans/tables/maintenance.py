"""Jobs that load, merge, repair, publish, expire and compact a dataset's tables and change log."""

from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.batch.change_log import (
    MUTATION,
    change_log,
    compact,
    write_change_feed,
    read_change_feed,
)
from ridestitch.batch.repairs import SessionRepairer
from ridestitch.config import HOUR
from ridestitch.functions.clock import floor_div
from ridestitch.functions.versions import is_partial
from ridestitch.operators.parsing import parse_messages
from ridestitch.runtime import checkpoint_reliably, new_workspace
from ridestitch.schemas import (
    BIGINT,
    DATE,
    SESSION_CHANGE_SCHEMA,
    SESSION_VERSION_SCHEMA,
    record,
)
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.dataset import Dataset
from ridestitch.sinks.errors import ErrorTable
from ridestitch.sinks.session_tables import SessionTables
from ridestitch.sources.tables import read_table, repartition_small_input


def _create_populated_tables(
    spark: SparkSession, data_dir: str, purpose: str
) -> SessionTables:
    """Create destination tables and load the stored sessions into them."""
    tables = SessionTables(spark, new_workspace(spark, purpose))
    tables.apply(read_table(spark, data_dir, "stored_sessions"))
    return tables


def destination_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored sessions into their tables and summarize each daily partition.

    Shows how routing by first character and partitioning by ingestion day distribute the data.
    """
    return (
        _create_populated_tables(spark, data_dir, "destination-partitions")
        .read()
        .groupBy("dest_table", "ingest_day")
        .agg(
            F.count("*").alias("sessions"),
            F.sum("count_events").alias("events"),
            F.min("session_id").alias("min_session_id"),
            F.max("session_id").alias("max_session_id"),
        )
    )


def session_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the stored sessions and return the resulting rows.

    New keys are inserted and lower-ranked rows replaced; stale and duplicate changes are ignored.
    """
    tables = _create_populated_tables(spark, data_dir, "session-upsert")
    tables.apply(read_table(spark, data_dir, "session_changes"))
    return tables.read().select(
        "dest_table", "ingest_day", *SESSION_VERSION_SCHEMA.names
    )


def partition_retention(
    spark: SparkSession, data_dir: str, as_of: date = date(2025, 4, 2)
) -> DataFrame:
    """Expire old partitions and report retained and expired counts per table.

    A partition expires when its ingestion day is more than 365 days before `as_of`.
    """
    tables = _create_populated_tables(spark, data_dir, "partition-retention")
    expired_rows = tables.read().filter(
        F.col("ingest_day") < tables.oldest_kept_day(as_of)
    )
    expired_counts = checkpoint_reliably(
        expired_rows.groupBy("dest_table", "ingest_day").count()
    )
    tables.expire(as_of)
    is_retained = F.col("kept")
    return (
        tables.read()
        .groupBy("dest_table", "ingest_day")
        .count()
        .withColumn("kept", F.lit(True))
        .unionByName(expired_counts.withColumn("kept", F.lit(False)))
        .groupBy("dest_table")
        .agg(
            F.count_if(is_retained).alias("kept_partitions"),
            F.sum(F.when(is_retained, F.col("count")).otherwise(0)).alias("kept_rows"),
            F.count_if(~is_retained).alias("expired_partitions"),
            F.sum(F.when(~is_retained, F.col("count")).otherwise(0)).alias(
                "expired_rows"
            ),
            F.min(F.when(is_retained, F.col("ingest_day"))).alias("oldest_kept_day"),
        )
    )


def change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a change feed with destination, mutation type and sequence number.

    The feed is intended for a warehouse that applies the upserts itself.
    """
    feed_path = new_workspace(spark, "change-sequence")
    write_change_feed(
        read_table(spark, data_dir, "session_changes"), feed_path, BatchId("recorded")
    )
    return read_change_feed(spark, feed_path).select(*MUTATION.names)


def change_log_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 1, tzinfo=timezone.utc),
) -> DataFrame:
    """Return the compacted change log. Upserting it produces the same tables as the full log."""
    log = change_log(spark, new_workspace(spark, "change-log"))
    log.append(read_table(spark, data_dir, "session_changes"))
    compact(log, cutoff)
    return log.read().select(*SESSION_CHANGE_SCHEMA.names)


def session_repair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge events recovered from the stored errors into the stored sessions.

    Returns the rows of rides with recovered events; `outcome` gives the repair result for each.
    """
    tables = _create_populated_tables(spark, data_dir, "session-repair")
    repairer = SessionRepairer(tables)
    repairer.run(read_table(spark, data_dir, "stored_errors"))
    repaired = tables.read().join(repairer.outcomes(), "session_id")
    return repaired.select("dest_table", *SESSION_VERSION_SCHEMA.names, "outcome")


def dataset_catalog_job(
    spark: SparkSession,
    data_dir: str,
    database: str = "fleet",
    as_of: date = date(2025, 4, 2),
) -> DataFrame:
    """Report the totals of each catalog view after a load, an upsert and partition expiration.

    The tables are published to `database` in the Spark session catalog.
    """
    dataset = Dataset(spark, new_workspace(spark, "dataset-catalog"), name=database)

    def snapshot_totals(stage: str) -> DataFrame:
        totals = _compute_table_totals(dataset, database).select(
            F.lit(stage).alias("stage"), "*"
        )
        return totals.filter(F.col("row_count") > 0)

    dataset.errors.append(read_table(spark, data_dir, "stored_errors"))
    dataset.sessions.apply(read_table(spark, data_dir, "stored_sessions"))
    snapshots = [snapshot_totals("loaded")]
    dataset.sessions.apply(read_table(spark, data_dir, "session_changes"))
    snapshots.append(snapshot_totals("merged"))
    dataset.sessions.expire(as_of)
    return reduce(DataFrame.union, snapshots, snapshot_totals("expired"))


def _compute_table_totals(dataset: Dataset, database: str) -> DataFrame:
    """Compute and checkpoint per-table totals from the current catalog views."""
    row_count = F.count("*").alias("row_count")
    errors_table = f"{database}.{dataset.errors.name}"
    error_totals = dataset.spark.table(errors_table).agg(
        F.lit(errors_table).alias("table_name"), row_count
    )
    sessions_by_table = dataset.sessions.read_by_name().groupBy(
        F.col("dest_table").alias("table_name")
    )
    session_totals = sessions_by_table.agg(
        row_count,
        F.sum("count_events").alias("event_total"),
        F.count_if(is_partial()).alias("partial_rows"),
        F.min("ingest_day").alias("oldest_day"),
    )
    return checkpoint_reliably(
        session_totals.unionByName(error_totals, allowMissingColumns=True)
    )


def error_table_compaction(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: date = date(2025, 4, 1),
    hours_per_append: int = 6,
) -> DataFrame:
    """Compact error partitions before `cutoff_date` and return statistics per ingestion day.

    Rejected messages are appended in one batch per period. After compaction, the first batch is
    replayed to simulate a writer restart; the replay must not add any rows.
    """
    table = ErrorTable(spark, new_workspace(spark, "error-compaction"))
    errors = parse_messages(
        repartition_small_input(read_table(spark, data_dir, "ride_messages"))
    ).errors
    errors = checkpoint_reliably(
        errors.withColumnRenamed("received_at", "ingested_at").hint("rebalance")
    )
    period_col = floor_div(F.unix_micros("ingested_at"), hours_per_append * HOUR)
    all_periods = sorted(
        period for (period,) in errors.select(period_col).distinct().collect()
    )

    def append_periods(periods: list[int]) -> None:
        for period in periods:
            table.append(
                errors.filter(period_col == period),
                BatchId("recorded", period - all_periods[0]),
            )

    append_periods(all_periods)
    files_before = table.files_per_day()
    table.compact(cutoff_date)
    append_periods(all_periods[:1])
    file_counts = spark.createDataFrame(
        [
            (day, files_before[day], files_after)
            for day, files_after in table.files_per_day().items()
        ],
        record(ingest_day=DATE, files_before=BIGINT, files_after=BIGINT),
    )
    errors_by_day = table.storage.read().groupBy("ingest_day")
    return errors_by_day.agg(
        F.count("*").alias("error_rows"),
        F.count_distinct("input_data").alias("distinct_inputs"),
        F.zeroifnull(F.sum(F.octet_length("input_data"))).alias("input_bytes"),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    ).join(file_counts, "ingest_day")
