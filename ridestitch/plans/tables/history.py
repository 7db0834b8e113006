"""Queries on the current and historical state of the session tables, based on the change log."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import EARLY, HOUR, MINUTE
from ridestitch.functions.clock import floor_to, is_window_id, parse_window, truncate
from ridestitch.functions.versions import (
    destination,
    has_key,
    is_partial,
    version_rank,
    write_rank,
)
from ridestitch.operators.ordered import (
    FIRST_SLICE,
    SLICE_COLUMN,
    RunningAggregate,
    build_time_slice_column,
    with_running_aggregates,
)
from ridestitch.operators.ranking import deduplicate_by_max
from ridestitch.schemas import SESSION_VERSION_SCHEMA
from ridestitch.sources.tables import read_table

_KEY_COLUMNS = ["session_id"]
_WRITE_ORDER = ["ingested_at", "change_id"]


def _read_keyed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_changes").filter(has_key())


def current_session_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked version of each window not contained in another of the same ride.

    This includes every session of a ride, whereas the session tables store only one per ride.
    """
    start, end = parse_window(F.col("window_id"))
    bounds = {"window_start": start, "window_end": end}
    valid_changes = _read_keyed_changes(spark, data_dir).filter(
        is_window_id(F.col("window_id"))
    )
    changes = valid_changes.withColumns(bounds)
    # Keep the longest window per start time, then drop it if an earlier window contains it.
    longest_windows = (
        deduplicate_by_max(
            changes,
            [*_KEY_COLUMNS, "window_start"],
            F.struct("window_end", write_rank()),
        )
        .dropna(subset=list(bounds))
        .withColumn(SLICE_COLUMN, floor_to(F.unix_micros("window_start"), HOUR))
    )
    max_previous_end = RunningAggregate("max", F.col("window_end"))
    return (
        with_running_aggregates(
            longest_windows, _KEY_COLUMNS, ["window_start"], covered=max_previous_end
        )
        .filter(F.col("covered").isNull() | (F.col("covered") < F.col("window_end")))
        .select(*SESSION_VERSION_SCHEMA.names, *bounds)
    )


def session_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each session row with its validity interval (SCD Type 2).

    Stale changes and retries are excluded because they were never applied.
    """
    changes = _read_keyed_changes(spark, data_dir).drop(
        "begin_timestamp", "begin_status"
    )
    # Exact duplicates would be filtered out below, but deduplicating first avoids task skew.
    writes = changes.distinct().select(
        "*", build_time_slice_column(changes, _KEY_COLUMNS, "ingested_at")
    )
    with_previous_rank = with_running_aggregates(
        writes,
        _KEY_COLUMNS,
        _WRITE_ORDER,
        rival=RunningAggregate("max", version_rank()),
    )
    applied_changes = with_previous_rank.filter(
        F.col("rival").isNull() | (version_rank() > F.col("rival"))
    )
    versions = with_running_aggregates(
        applied_changes,
        _KEY_COLUMNS,
        _WRITE_ORDER,
        earlier=RunningAggregate("sum", F.lit(1)),
        valid_to=RunningAggregate("min", F.col("ingested_at"), later=True),
    )
    return versions.select(
        "session_id",
        (F.col("earlier") + 1).cast("int").alias("version"),
        "change_id",
        "count_events",
        "end_status",
        "window_id",
        "trigger_info",
        F.col("ingested_at").alias("valid_from"),
        "valid_to",
    )


def session_table_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session table totals as of the end of each hour that received changes.

    Snapshots are not materialized. Each key contributes the delta caused by its top-ranked change
    in the hour, and the totals are a running sum of those deltas.
    """
    metrics = {
        "sessions": F.lit(1),
        "partial_rows": is_partial(),
        "early_rows": F.col("trigger_info") == EARLY,
        "events": F.col("count_events"),
    }
    ranked_metrics = F.struct(
        write_rank(),
        *[metric.cast("bigint").alias(name) for name, metric in metrics.items()]
    )
    as_of = F.timestamp_micros(floor_to(F.unix_micros("ingested_at"), HOUR) + HOUR)
    per_session_window = Window.partitionBy("session_id").orderBy("as_of")
    hourly_deltas = (
        _read_keyed_changes(spark, data_dir)
        .groupBy("session_id", as_of.alias("as_of"))
        .agg(F.max(ranked_metrics).alias("best"))
        .withColumn("now", F.max("best").over(per_session_window))
        .withColumn("before", F.lag("now").over(per_session_window))
        .groupBy("as_of")
        .agg(
            *[
                F.sum(F.col("now")[name] - F.zeroifnull(F.col("before")[name])).alias(
                    name
                )
                for name in metrics
            ]
        )
    )
    cumulative_window = Window.orderBy("as_of")
    return hourly_deltas.select(
        "as_of", *[F.sum(name).over(cumulative_window).alias(name) for name in metrics]
    )


def upsert_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates, duplicates of the current row and stale writes per destination.

    Many duplicate or stale writes indicate frequent producer retries or out-of-order delivery.
    """
    changes = _read_keyed_changes(spark, data_dir)
    rank = F.col("rank")
    max_previous_rank = F.col("rival")
    write_count = F.col("copies")
    time_slice = build_time_slice_column(changes, _KEY_COLUMNS, "ingested_at")
    writes = changes.groupBy(
        *_KEY_COLUMNS, time_slice, *_WRITE_ORDER, version_rank().alias("rank")
    ).agg(F.count("*").alias("copies"))
    stored_sessions = read_table(spark, data_dir, "stored_sessions").select(
        *_KEY_COLUMNS,
        F.lit(FIRST_SLICE).alias(SLICE_COLUMN),
        version_rank().alias("rank")
    )
    all_versions = writes.unionByName(stored_sessions, allowMissingColumns=True)
    is_applied = max_previous_rank.isNull() | (rank > max_previous_rank)
    duplicate_count = (
        F.when(is_applied, write_count - 1)
        .when(rank == max_previous_rank, write_count)
        .otherwise(0)
    )
    return (
        with_running_aggregates(
            all_versions,
            _KEY_COLUMNS,
            _WRITE_ORDER,
            rival=RunningAggregate("max", rank),
        )
        .filter(F.col(SLICE_COLUMN) != FIRST_SLICE)
        .groupBy(destination())
        .agg(
            F.sum(write_count).alias("writes"),
            F.count_distinct(F.when(is_applied, F.col("session_id"))).alias(
                "changed_keys"
            ),
            F.count_if(max_previous_rank.isNull()).alias("inserted"),
            F.count_if(rank > max_previous_rank).alias("updated"),
            F.sum(duplicate_count).alias("repeated"),
            F.sum(F.when(rank < max_previous_rank, write_count).otherwise(0)).alias(
                "stale"
            ),
        )
    )


def destination_write_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the write skew from routing by first character, and the hottest key in each table.

    Duplicate writes are counted because the destination still has to process them.
    """
    changes = _read_keyed_changes(spark, data_dir).select("*", destination())
    write_count = F.col("count")
    key_stats = (
        changes.groupBy("dest_table", "session_id")
        .count()
        .groupBy("dest_table")
        .agg(
            F.sum(write_count).alias("writes"),
            F.count("*").alias("session_ids"),
            F.min_by("session_id", F.struct(-write_count, "session_id")).alias(
                "busiest_id"
            ),
            (F.max(write_count) / F.sum(write_count)).alias("busiest_id_share"),
        )
    )
    peak_rates = (
        changes.groupBy("dest_table", truncate("ingested_at", MINUTE))
        .count()
        .groupBy("dest_table")
        .agg(F.max(write_count).alias("peak_writes_per_minute"))
    )
    return key_stats.join(peak_rates, "dest_table")
