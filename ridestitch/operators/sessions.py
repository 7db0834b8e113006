"""Gap-based sessionization of rides.

Two timestamps are used: the `ts` attribute defines windows, and the payload's `timestamp` gives the
reported begin and end. Operators exchange sessions as *summaries*, which are spans with mergeable
aggregates; `to_session_records` converts summaries to the published records.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType

from ridestitch.config import DEFAULT_POLICY, LATE, ON_TIME, SessionPolicy
from ridestitch.functions.clock import format_window, wall_clock_micros
from ridestitch.operators.lateness import is_within_allowed_lateness
from ridestitch.operators.spans import Aggregations, merge_spans
from ridestitch.runtime import built_once
from ridestitch.schemas import BIGINT, INT, STRING, TIMESTAMP, record

# Events are ordered by these fields to find a session's begin and end.
POINT_SCHEMA = record(timestamp=TIMESTAMP, point_idx=INT, ride_status=STRING)

# Event columns required for sessionization.
SESSION_INPUT_COLUMNS = ("ride_id", "ts", *POINT_SCHEMA.names)

SUMMARY_SCHEMA = record(
    ride_id=STRING,
    reach=BIGINT,
    last_ts=BIGINT,
    first_ts=BIGINT,
    count_events=BIGINT,
    begin=POINT_SCHEMA,
    end=POINT_SCHEMA,
)
SUMMARY_AGGREGATIONS: Aggregations = {
    "first_ts": F.min,
    "count_events": F.sum,
    "begin": F.min,
    "end": F.max,
}

# `watermark` is the highest watermark at which the session has been emitted, in microseconds.
LIVE_SUMMARY_SCHEMA = record(SUMMARY_SCHEMA, watermark=BIGINT)
LIVE_SUMMARY_AGGREGATIONS: Aggregations = {**SUMMARY_AGGREGATIONS, "watermark": F.max}


def recover_sessions(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one record per ride session, counting all events, including late and duplicate ones."""
    return to_session_records(summarize_sessions(events, policy), policy)


def replay_sessions(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Reproduce the streaming job's final version of each session, after late drops and expiry."""
    trigger = F.when(is_past_window_end(policy), LATE).otherwise(ON_TIME)
    return to_session_records(
        summarize_live_sessions(events, policy), policy, trigger.alias("trigger_info")
    )


def summarize_sessions(
    events: DataFrame,
    policy: SessionPolicy = DEFAULT_POLICY,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one summary per ride session, using `num_partitions` shuffle partitions if given."""
    return merge_spans(
        build_event_spans(events, policy),
        ["ride_id"],
        SUMMARY_AGGREGATIONS,
        num_partitions,
    )


def summarize_live_sessions(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return one live summary per session, taking each event's watermark into account."""
    return merge_spans(
        build_live_event_spans(events, policy), ["ride_id"], LIVE_SUMMARY_AGGREGATIONS
    )


def build_event_spans(
    events: DataFrame, policy: SessionPolicy, *extra_columns: Column | str
) -> DataFrame:
    """Convert each event to a single-event session summary and append `extra_columns`."""
    ts = F.unix_micros("ts")
    point = F.struct(*POINT_SCHEMA.names)
    return events.select(
        "ride_id",
        (ts - policy.gap).alias("reach"),
        ts.alias("last_ts"),
        ts.alias("first_ts"),
        F.lit(1).cast("bigint").alias("count_events"),
        point.alias("begin"),
        point.alias("end"),
        *extra_columns,
    )


def build_live_event_spans(
    events: DataFrame, policy: SessionPolicy, *extra_columns: Column | str
) -> DataFrame:
    """Like `build_event_spans`, but use the watermark to drop late events and expire sessions.

    When an event arrives, sessions whose last event is at or before `watermark - lifetime` have
    expired, and events up to that cutoff are dropped. Expiry is therefore equivalent to clamping the
    event's `reach` to the cutoff. Because the watermark is monotonic, merging the clamped spans in
    any order gives the same sessions as processing the events one at a time.
    """
    accepted_events = events.filter(is_within_allowed_lateness(policy))
    spans = build_event_spans(
        accepted_events,
        policy,
        F.unix_micros("watermark").alias("watermark"),
        *extra_columns,
    )
    return spans.withColumn(
        "reach", F.greatest("reach", F.col("watermark") - policy.lifetime)
    )


def window_end(policy: SessionPolicy) -> Column:
    """Return the exclusive end of a summary's window, in microseconds."""
    return F.col("last_ts") + policy.gap


def window_id(policy: SessionPolicy) -> Column:
    """Return the id of a summary's window, which spans its first event to one gap after its last."""
    start = F.timestamp_micros("first_ts")
    end = F.timestamp_micros(window_end(policy))
    return format_window(start, end).alias("window_id")


def is_past_window_end(policy: SessionPolicy) -> Column:
    """Check whether a live summary's window had already ended when it was last emitted."""
    return window_end(policy) <= F.col("watermark")


def to_session_records(
    summaries: DataFrame, policy: SessionPolicy, *extra_columns: Column | str
) -> DataFrame:
    """Convert each summary to a session record and append `extra_columns`."""
    return summaries.select(*_session_record_columns(policy), *extra_columns)


@built_once
def _session_record_columns(policy: SessionPolicy) -> tuple[Column, ...]:
    return (
        F.col("ride_id").alias("session_id"),
        F.col("begin.timestamp").alias("begin_timestamp"),
        F.col("end.timestamp").alias("end_timestamp"),
        F.col("count_events").cast("int"),
        F.col("begin.ride_status").alias("begin_status"),
        F.col("end.ride_status").alias("end_status"),
        window_id(policy),
    )


def sessionize_log(
    log: DataFrame,
    key_column: str,
    time_column: str,
    status_column: str,
    gap_seconds: int,
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Sessionize any keyed log, returning begin and end time, row count, and first and last status.

    `time_column` may be TIMESTAMP or TIMESTAMP_NTZ. Rows with a null key or time are dropped.
    """
    is_ntz = isinstance(log.schema[time_column].dataType, TimestampNTZType)
    micros = (
        wall_clock_micros(F.col(time_column)) if is_ntz else F.unix_micros(time_column)
    )
    point = F.struct(time_column, *tie_breakers, status_column)
    spans = log.dropna(subset=[key_column, time_column]).select(
        key_column,
        (micros - SessionPolicy(gap_seconds).gap).alias("reach"),
        micros.alias("last_ts"),
        F.lit(1).alias("count_events"),
        point.alias("begin"),
        point.alias("end"),
    )
    sessions = merge_spans(
        spans, [key_column], {"count_events": F.sum, "begin": F.min, "end": F.max}
    )
    return sessions.select(
        key_column,
        F.col("begin")[time_column].alias("begin_ts"),
        F.col("end")[time_column].alias("end_ts"),
        F.col("count_events").cast("int"),
        F.col("begin")[status_column].alias("begin_status"),
        F.col("end")[status_column].alias("end_status"),
    )
