"""Analysis of late and out-of-order events and their effect on sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import (
    DEFAULT_POLICY,
    EARLY,
    HOUR,
    ON_TIME,
    SECOND,
    SessionPolicy,
)
from ridestitch.functions.clock import (
    floor_div,
    micros_between,
    millis_between,
    truncate,
)
from ridestitch.functions.versions import version_rank
from ridestitch.operators.lateness import overdue, verdict
from ridestitch.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    build_time_slice_column,
    with_running_aggregates,
)
from ridestitch.operators.panes import compute_pane_summaries, replay_panes
from ridestitch.operators.ranking import first_deliveries, deduplicate_by_max
from ridestitch.operators.sessions import recover_sessions, replay_sessions, window_end
from ridestitch.operators.spans import merge_spans
from ridestitch.operators.watermarks import (
    get_watermark_advances,
    with_first_watermark_advance,
)
from ridestitch.runtime import checkpoint_reliably, estimate_task_count
from ridestitch.schemas import ARRIVAL_ORDER
from ridestitch.sources.tables import read_table


def late_events(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return deliveries that arrived after their own window ended, and whether they were accepted.

    `verdict` is 'late' within the allowed lateness and 'dropped' beyond it.
    """
    delivery_columns = ("message_id", "received_at", "ride_id", "ts")
    overdue_ms = millis_between("ts", "watermark") - policy.gap_seconds * 1000
    return (
        read_table(spark, data_dir, "ride_events")
        .filter(overdue(policy) >= 0)
        .groupBy(
            *delivery_columns,
            verdict(policy).alias("verdict"),
            overdue_ms.alias("overdue_ms")
        )
        .agg(F.count("*").alias("copies"))
    )


def derived_watermark_lateness(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Classify each delivery's lateness against the maximum event time received before it.

    This shows what would be dropped if the source did not provide its own watermark.
    """
    events = read_table(spark, data_dir, "ride_events")
    deliveries = events.select(
        *ARRIVAL_ORDER, "ts", build_time_slice_column(events, [], "received_at")
    ).distinct()
    max_event_time = RunningAggregate("max", F.col("ts"), skip_ties=True)
    return with_running_aggregates(
        deliveries.withColumn("arrived", F.unix_micros("received_at")),
        [],
        ["arrived"],
        derived_watermark=max_event_time,
    ).select(
        "message_id",
        "received_at",
        "derived_watermark",
        verdict(policy, "derived_watermark").alias("verdict"),
    )


def sessions_with_lateness(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reproduce the streaming job's final sessions in batch from the recorded deliveries.

    Unlike `ride_sessions`, this drops events beyond the allowed lateness and never reopens a
    closed session.
    """
    return replay_sessions(read_table(spark, data_dir, "ride_events"), policy)


def pane_replay(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Rebuild the change log of early, on-time and late panes in batch from recorded events.

    The result matches the output of `session_panes`, so it can restore or audit that log.
    """
    return replay_panes(read_table(spark, data_dir, "ride_events"), policy)


def on_time_latency(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report ON_TIME pane latency, grouped by the hour in which each window ended.

    An ON_TIME pane fires on the first delivery whose watermark has reached the window end. `panes`
    counts all of them, including those of sessions later updated by late events. `unfired` counts
    those emitted only at end of input, which have no latency. `never_on_time` counts the final
    `sessions` that had no ON_TIME pane at any stage.
    """
    events = read_table(spark, data_dir, "ride_events")
    panes = compute_pane_summaries(events, policy).filter(
        F.col("trigger_info") != EARLY
    )
    is_on_time = (F.col("trigger_info") == ON_TIME).alias("on_time")
    panes = checkpoint_reliably(panes.select("ride_id", "reach", "last_ts", is_on_time))
    end_micros = window_end(policy).alias("at")
    firings = with_first_watermark_advance(
        panes.filter("on_time").select(end_micros), get_watermark_advances(events)
    )
    # A session's last pane spans all its earlier ones, so merging the panes gives the sessions.
    sessions = merge_spans(panes, ["ride_id"], {"on_time": F.max}).select(
        end_micros, "on_time"
    )
    is_pane = F.isnull("on_time")
    latency = (F.col("rise.clock") - F.col("at")) / SECOND
    return (
        firings.unionByName(sessions, allowMissingColumns=True)
        .groupBy(truncate(F.timestamp_micros("at"), HOUR).alias("hour_start"))
        .agg(
            F.count_if(is_pane).alias("panes"),
            F.count_if(is_pane & F.isnull("rise")).alias("unfired"),
            F.avg(latency).alias("mean_latency_seconds"),
            F.max(latency).alias("max_latency_seconds"),
            F.count("on_time").alias("sessions"),
            F.count_if(~F.col("on_time")).alias("never_on_time"),
        )
    )


def live_batch_reconciliation(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find rides whose streaming result differs from a full batch recomputation.

    A backfill would correct these rides. `verdict` identifies the most severe mismatch.
    """

    def get_highest_versions(sessions: DataFrame, alias: str) -> DataFrame:
        deduplicated = deduplicate_by_max(sessions, ["session_id"], version_rank())
        session_struct = F.struct(*deduplicated.drop("session_id").columns)
        return deduplicated.select(
            F.col("session_id").alias("ride_id"), session_struct.alias(alias)
        )

    def has_mismatch(*fields: str) -> Column:
        live_values, batch_values = (
            F.struct(*[side[field] for field in fields]) for side in (live, batch)
        )
        return live_values != batch_values

    events = read_table(spark, data_dir, "ride_events")
    recomputed = recover_sessions(events, policy).withColumn(
        "trigger_info", F.lit(ON_TIME)
    )
    live, batch = F.col("live"), F.col("batch")
    mismatch_type = (
        F.when(live.isNull(), "missing")
        .when(has_mismatch("begin_status", "end_status"), "status")
        .when(has_mismatch("begin_timestamp", "end_timestamp", "window_id"), "times")
        .when(has_mismatch("count_events"), "count")
    )
    return (
        get_highest_versions(recomputed, "batch")
        .join(
            get_highest_versions(replay_sessions(events, policy), "live"),
            "ride_id",
            "left",
        )
        .select(
            "ride_id",
            mismatch_type.alias("verdict"),
            live["count_events"].alias("live_events"),
            batch["count_events"].alias("batch_events"),
            live["window_id"].alias("live_window_id"),
            batch["window_id"].alias("batch_window_id"),
        )
        .dropna(subset="verdict")
    )


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each ride's out-of-order messages and measure their maximum lag.

    A message is out of order if it arrived after one with a later `ts`; only its first delivery is
    considered. This helps identify devices that buffer their messages.
    """
    events = read_table(spark, data_dir, "ride_events")
    messages = first_deliveries(events, "ride_id", "ts")
    messages = messages.select(
        "*", build_time_slice_column(events, ["ride_id"], "received_at")
    )
    return (
        with_running_aggregates(
            messages,
            ["ride_id"],
            ARRIVAL_ORDER,
            newest=RunningAggregate("max", F.col("ts")),
        )
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(F.col("newest") > F.col("ts")).alias("out_of_order"),
            F.greatest(F.max(millis_between("ts", "newest")), F.lit(0)).alias(
                "max_setback_ms"
            ),
            F.max(millis_between("ts", "received_at")).alias("max_delay_ms"),
        )
    )


def session_window_merges(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Find deliveries that merged two separate sessions of the same ride.

    Event time is split into buckets one session gap wide. Relevant neighbours can only be in an
    event's own bucket or an adjacent one, so each event is replicated to three buckets. A running
    min and max in arrival order then find the neighbours without a self-join.
    """
    ts, bucket_offset = F.col("ts"), F.col("side")
    events = read_table(spark, data_dir, "ride_events")
    # Only the first delivery of each (ride_id, ts) can change session boundaries.
    first_arrivals = (
        events.groupBy("ride_id", "ts")
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("first"))
        .select("ride_id", "ts", "first.*")
    )
    bucketed_events = _explode_to_adjacent_buckets(
        first_arrivals, policy.gap, estimate_task_count(events)
    )
    preceding_window = (
        Window.partitionBy("ride_id", SLICE_COLUMN, "stretch")
        .orderBy(*ARRIVAL_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # If the event's own bucket already has events on both sides of it, left_ts exceeds right_ts
    # and the event cannot merge two sessions.
    neighbour_bounds = {
        "left_ts": F.max(F.when(bucket_offset <= 0, ts)).over(preceding_window),
        "right_ts": F.min(F.when(bucket_offset >= 0, ts)).over(preceding_window),
        "outer_left": F.max(F.when(bucket_offset < 0, ts)).over(preceding_window),
        "outer_right": F.min(F.when(bucket_offset > 0, ts)).over(preceding_window),
    }
    is_new_min = F.col("right_ts") > ts
    is_new_max = F.col("left_ts") < ts
    nearest_neighbours = {
        "left_ts": F.when(is_new_max, F.col("left_ts")).otherwise(F.col("outer_left")),
        "right_ts": F.when(is_new_min, F.col("right_ts")).otherwise(
            F.col("outer_right")
        ),
    }
    return (
        bucketed_events.withColumns(neighbour_bounds)
        .filter((bucket_offset == 0) & (is_new_min | is_new_max))
        .withColumns(nearest_neighbours)
        .filter(micros_between("left_ts", ts) < policy.gap)
        .filter(micros_between(ts, "right_ts") < policy.gap)
        .filter(micros_between("left_ts", "right_ts") >= policy.gap)
        .select("message_id", "received_at", "ride_id", "ts", "left_ts", "right_ts")
    )


def _explode_to_adjacent_buckets(
    events: DataFrame,
    bucket_size: int,
    num_partitions: int | None,
    buckets_per_slice: int = 32,
) -> DataFrame:
    """Replicate each event to its own time bucket (`stretch`) and both adjacent ones (`side` != 0).

    Events are shuffled by slices of many buckets before being exploded threefold. Spark would size
    the shuffle from the pre-explode rows, so large inputs must specify `num_partitions`.
    """
    bucket = floor_div(F.unix_micros("ts"), bucket_size)
    slices = F.sequence(
        floor_div(bucket - 1, buckets_per_slice),
        floor_div(bucket + 1, buckets_per_slice),
    )
    sliced = events.withColumn(SLICE_COLUMN, F.explode(slices))
    keys = ("ride_id", SLICE_COLUMN)
    repartitioned = (
        sliced.repartition(num_partitions, *keys)
        if num_partitions
        else sliced.repartition(*keys)
    )
    return (
        repartitioned.withColumn("side", F.explode(F.lit([-1, 0, 1])))
        .withColumn("stretch", bucket - F.col("side"))
        .filter(floor_div(F.col("stretch"), buckets_per_slice) == F.col(SLICE_COLUMN))
    )
