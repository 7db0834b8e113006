"""Reports for tuning the session gap, allowed lateness and trigger interval."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import (
    DEFAULT_POLICY,
    DROPOFF,
    MILLISECOND,
    ON_TIME,
    PICKUP,
    SECOND,
    SessionPolicy,
)
from ridestitch.functions.clock import floor_div, floor_to
from ridestitch.functions.versions import is_partial
from ridestitch.operators.lateness import is_within_allowed_lateness, overdue
from ridestitch.operators.panes import compute_pane_summaries
from ridestitch.operators.sessions import (
    to_session_records,
    summarize_sessions,
    window_end,
)
from ridestitch.operators.watermarks import (
    get_watermark_advances,
    with_first_watermark_advance,
)
from ridestitch.runtime import checkpoint_reliably, estimate_task_count
from ridestitch.sources.tables import read_table


def _sessions_with_pauses(events: DataFrame, policy: SessionPolicy) -> DataFrame:
    """Summarize sessions and add `pause`, the microseconds since the ride's previous event."""
    ride_window = Window.partitionBy("ride_id").orderBy("first_ts")
    summaries = summarize_sessions(events, policy, estimate_task_count(events))
    return summaries.withColumn(
        "pause", F.col("first_ts") - F.lag("last_ts").over(ride_window)
    )


def gap_sweep(
    spark: SparkSession, data_dir: str, gaps: Sequence[int] = (10, 20, 30, 60, 120, 300)
) -> DataFrame:
    """Report session completeness and split rides for each session gap, given in seconds.

    Events are sessionized once with the smallest gap. A session under a larger gap is a run of
    those base sessions. Running aggregates summarize each run on its last row, so all gaps share
    a single sort.
    """
    gaps = sorted(set(gaps))
    events = read_table(spark, data_dir, "ride_events")
    ride_window = Window.partitionBy("ride_id").orderBy("first_ts")
    running_window = ride_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    session_indexes = {
        f"number_{n}": F.count_if(F.col("pause") >= gap * SECOND).over(running_window)
        for n, gap in enumerate(gaps)
    }

    def build_running_summary(gap: int, session_index: Column) -> Column:
        # Putting the session index first in the struct resets the running min/max for each session.
        begin_status = F.min(F.struct(-session_index, "begin")).over(running_window)[
            "begin"
        ]["ride_status"]
        end_status = F.max(F.struct(session_index, "end")).over(running_window)["end"][
            "ride_status"
        ]
        is_start, is_end = (
            F.isnull(pause_column) | (F.col(pause_column) >= gap * SECOND)
            for pause_column in ("pause", "next_pause")
        )
        return F.struct(
            F.lit(gap).alias("gap_seconds"),
            session_index.alias("number"),
            is_end.alias("closes"),
            ((begin_status == PICKUP) & (end_status == DROPOFF)).alias("complete"),
            (is_start & (F.col("count_events") == 1)).alias("single"),
            (
                F.col("last_ts")
                - F.max(F.when(is_start, F.col("first_ts"))).over(running_window)
            ).alias("span"),
        )

    sessions = (
        _sessions_with_pauses(events, SessionPolicy(min(gaps)))
        .withColumns(
            {"next_pause": F.lead("pause").over(ride_window), **session_indexes}
        )
        .select(
            F.array(
                *map(build_running_summary, gaps, map(F.col, session_indexes))
            ).alias("by_gap")
        )
        .select(F.inline("by_gap"))
        .filter("closes")
    )
    return sessions.groupBy("gap_seconds").agg(
        F.count("*").alias("sessions"),
        F.count_if("complete").alias("complete_sessions"),
        F.count_if("single").alias("single_event_sessions"),
        F.count_if(F.col("number") == 1).alias("split_rides"),
        (F.avg("span") / SECOND).alias("mean_span_seconds"),
    )


def late_wait_sweep(
    spark: SparkSession,
    data_dir: str,
    thresholds: Sequence[int] = (0, 10, 30, 60, 300, 3600),
    policy: SessionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report data loss by row, message, ride and dropoff for each allowed lateness threshold.

    Thresholds are in seconds. Anything dropped at one threshold is also dropped at all lower ones,
    so a single scan counts the thresholds that drop each row, then rolls up by message and by ride.
    """
    thresholds = sorted(set(thresholds))
    lateness = overdue(policy)
    thresholds_reached = sum(
        (lateness >= threshold * SECOND).cast("int") for threshold in thresholds
    )
    dropoff_thresholds_reached = F.when(
        F.col("ride_status") == DROPOFF, thresholds_reached
    ).alias("dropoff")
    row_counts = {"overdue": F.count_if(lateness >= 0)}
    row_counts |= {
        f"dropped_{n}": F.count_if(thresholds_reached > n)
        for n in range(len(thresholds))
    }
    counts = row_counts | {
        f"lost_{n}": (F.min(thresholds_reached) > n).cast("int")
        for n in range(len(thresholds))
    }
    message_stats = (
        read_table(spark, data_dir, "ride_events")
        .groupBy("message_id")
        .agg(
            F.min(thresholds_reached).alias("lost_by"),
            F.collect_set(F.struct("ride_id", dropoff_thresholds_reached)).alias(
                "rides"
            ),
            *[count.alias(name) for name, count in counts.items()],
        )
    )
    # Deliveries of one message may have different ride IDs. Attribute its counts to the first only.
    ride_stats = (
        message_stats.select("*", F.posexplode("rides").alias("place", "ride"))
        .filter((F.col("overdue") > 0) | F.isnotnull("ride.dropoff"))
        .groupBy("ride.ride_id")
        .agg(
            F.max("lost_by").alias("affected_by"),
            F.min("ride.dropoff").alias("unfinished_by"),
            *[
                F.sum(F.when(F.col("place") == 0, F.col(name))).alias(name)
                for name in counts
            ],
        )
    )
    totals = {name: F.zeroifnull(F.sum(name)) for name in counts}
    report = [
        F.struct(
            F.lit(threshold).alias("wait_seconds"),
            (totals["overdue"] - totals[f"dropped_{n}"]).alias("late_rows"),
            totals[f"dropped_{n}"].alias("dropped_rows"),
            totals[f"lost_{n}"].alias("lost_messages"),
            F.count_if(F.col("affected_by") > n).alias("rides_affected"),
            F.count_if(F.col("unfinished_by") > n).alias("dropoffs_lost"),
        )
        for n, threshold in enumerate(thresholds)
    ]
    return ride_stats.agg(F.array(*report).alias("report")).select(F.inline("report"))


def trigger_interval_sweep(
    spark: SparkSession,
    data_dir: str,
    intervals: Sequence[int] = (5, 30, 60, 300),
    policy: SessionPolicy = DEFAULT_POLICY,
) -> DataFrame:
    """Report streaming upsert volume and event latency for each trigger interval, given in seconds.

    A trigger upserts one row for each ride that, since the previous trigger, had an accepted event
    or a session window passed by the watermark. End of input does not count as a trigger.
    """
    events = read_table(spark, data_dir, "ride_events")
    on_time_panes = compute_pane_summaries(events, policy).filter(
        F.col("trigger_info") == ON_TIME
    )
    window_ends = checkpoint_reliably(
        on_time_panes.select("ride_id", window_end(policy).alias("at"))
    )
    watermark_firings = with_first_watermark_advance(
        window_ends, get_watermark_advances(events)
    ).dropna(subset="rise")
    updates = (
        events.filter(is_within_allowed_lateness(policy))
        .select(
            "ride_id",
            F.unix_micros("received_at").alias("clock"),
            F.lit(1).alias("events"),
        )
        .union(watermark_firings.select("ride_id", "rise.clock", F.lit(0)))
    )
    processing_time = F.col("clock")
    interval_seconds = F.col("interval_seconds").cast("bigint")
    trigger_time = (
        floor_to(processing_time, interval_seconds * SECOND) + interval_seconds * SECOND
    )
    return (
        updates.withColumn("interval_seconds", F.explode(F.lit(sorted(set(intervals)))))
        .groupBy("interval_seconds", trigger_time)
        .agg(
            F.sum("events").alias("events"),
            F.count_distinct("ride_id").alias("upserts"),
            F.sum(F.col("events") * (trigger_time - processing_time) / SECOND).alias(
                "waited"
            ),
        )
        .groupBy("interval_seconds")
        .agg(
            F.count("*").alias("busy_triggers"),
            F.sum("upserts").alias("upserts"),
            F.max("upserts").alias("peak_upserts"),
            (F.sum("events") / F.sum("upserts")).alias("events_per_upsert"),
            (F.sum("waited") / F.sum("events")).alias("mean_wait_seconds"),
        )
    )


def split_ride_loss(
    spark: SparkSession, data_dir: str, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Report rides with multiple sessions and the data lost by storing only one session per ride.

    `dropoff_lost` flags completed rides that appear incomplete in the session tables.
    """
    summaries = _sessions_with_pauses(
        read_table(spark, data_dir, "ride_events"), policy
    )
    ranking_key = F.struct(
        "count_events", "end_timestamp", "window_id", is_partial().alias("partial")
    )
    retained_session = F.max(ranking_key)
    return (
        to_session_records(summaries, policy, "ride_id", "pause")
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("sessions"),
            retained_session["window_id"].alias("kept_window_id"),
            retained_session["count_events"].cast("bigint").alias("kept_events"),
            (F.sum("count_events") - retained_session["count_events"]).alias(
                "lost_events"
            ),
            floor_div(F.max("pause"), MILLISECOND).alias("longest_pause_ms"),
            (retained_session["partial"] & F.bool_or(~is_partial())).alias(
                "dropoff_lost"
            ),
        )
        .filter(F.col("sessions") > 1)
    )
