"""Compute panes: the successive versions of a session, one per event in arrival order.

Panes accumulate all of a session's events so far, so they form a running merge. To keep that
parallel for a heavily skewed ride id, arrival time is split into slices:

1. each slice's events are merged into partial sessions, inside the JVM;
2. a pass over those few rows finds the sessions that are open at the start of each slice;
3. each slice independently replays its events on top of those sessions: with window functions if
   they arrive in session order, and otherwise sequentially in an Arrow step.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, EARLY, LATE, ON_TIME, SessionPolicy
from ridestitch.operators.groups import map_groups, map_sorted_groups
from ridestitch.operators.ordered import (
    FIRST_SLICE,
    SLICE_COLUMN,
    build_time_slice_column,
)
from ridestitch.operators.running_merge import NO_ROW, compute_running_merge
from ridestitch.operators.running_windows import (
    IN_ORDER_COLUMN,
    assign_session_numbers,
    compute_in_order_panes,
)
from ridestitch.operators.sessions import (
    LIVE_SUMMARY_AGGREGATIONS,
    LIVE_SUMMARY_SCHEMA,
    build_live_event_spans,
    to_session_records,
    is_past_window_end,
)
from ridestitch.operators.spans import merge_spans
from ridestitch.runtime import empty_dataframe
from ridestitch.schemas import ARRIVAL_ORDER, BIGINT, BOOLEAN, STRING, TIMESTAMP, record

# `received_at` and `message_id` come from the event that fired the pane. `reopens` is true if that
# event merged with a session whose window had already ended.
PANE_SCHEMA = record(
    LIVE_SUMMARY_SCHEMA,
    received_at=TIMESTAMP,
    message_id=BIGINT,
    trigger_info=STRING,
    reopens=BOOLEAN,
)

_PARTIAL_SESSION_SCHEMA = record(LIVE_SUMMARY_SCHEMA, slice=BIGINT)


def replay_panes(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Compute, in one batch, every pane that streaming these recorded events would fire."""
    return to_session_records(
        compute_pane_summaries(events, policy), policy, "trigger_info"
    )


def compute_pane_summaries(events: DataFrame, policy: SessionPolicy) -> DataFrame:
    """Return the panes of `replay_panes` as live summaries, with their `trigger_info`."""
    spans = build_sliced_spans(events, policy)
    partial_sessions = build_partial_sessions(spans)
    fired_panes = fire_panes(
        spans,
        partial_sessions,
        empty_dataframe(events.sparkSession, LIVE_SUMMARY_SCHEMA),
        policy,
    )
    pending = merge_spans(
        partial_sessions, ["ride_id"], LIVE_SUMMARY_AGGREGATIONS
    ).filter(~is_past_window_end(policy))
    final_panes = pending.withColumn("trigger_info", F.lit(ON_TIME))
    return fired_panes.select(*final_panes.columns).union(final_panes)


def build_sliced_spans(events: DataFrame, policy: SessionPolicy) -> DataFrame:
    """Build spans for the accepted events, with their arrival columns and arrival-time slice."""
    return build_live_event_spans(
        events,
        policy,
        *ARRIVAL_ORDER,
        build_time_slice_column(events, ["ride_id"], "received_at")
    )


def build_partial_sessions(spans: DataFrame) -> DataFrame:
    """Merge the spans within each ride and slice into partial sessions."""
    return merge_spans(spans, ["ride_id", SLICE_COLUMN], LIVE_SUMMARY_AGGREGATIONS)


def fire_panes(
    spans: DataFrame, pieces: DataFrame, open_sessions: DataFrame, policy: SessionPolicy
) -> DataFrame:
    """Return the panes fired by the events in `spans`, given the previously open sessions.

    Each event fires an EARLY or a LATE pane. If it merges with a session whose ON_TIME pane is due,
    that pane fires first. The caller handles ON_TIME panes of sessions that no event merges with.
    `pieces` is the result of `build_partial_sessions(spans)`.
    """
    prior_sessions = open_sessions.withColumn(SLICE_COLUMN, F.lit(FIRST_SLICE))
    carry_forward = partial(_carry_forward_open_sessions, lifetime=policy.lifetime)
    initial_state = map_groups(
        pieces.unionByName(prior_sessions),
        ["ride_id"],
        [SLICE_COLUMN],
        carry_forward,
        _PARTIAL_SESSION_SCHEMA,
    )
    combined = spans.unionByName(initial_state, allowMissingColumns=True)
    numbered = assign_session_numbers(combined)
    out_of_order = numbered.filter(~F.col(IN_ORDER_COLUMN)).select(*combined.columns)
    fire_sequentially = partial(_fire, gap=policy.gap)
    return compute_in_order_panes(
        numbered.filter(IN_ORDER_COLUMN), policy.gap
    ).unionByName(
        map_sorted_groups(
            out_of_order,
            ["ride_id", SLICE_COLUMN],
            ARRIVAL_ORDER,
            fire_sequentially,
            PANE_SCHEMA,
        )
    )


def _carry_forward_open_sessions(
    pieces: pa.Table, bounds: np.ndarray, lifetime: int
) -> pa.Table:
    """Carry each session forward through its ride's slices until it is merged or expires."""
    sessions, merged_into = compute_running_merge(pieces, bounds)
    slices, last_ts, watermark = (
        sessions[n].to_numpy() for n in (SLICE_COLUMN, "last_ts", "watermark")
    )
    slice_starts = np.append(np.flatnonzero(slices[1:] != slices[:-1]) + 1, len(slices))
    ride_last_row = np.repeat(bounds[1:] - 1, np.diff(bounds))
    valid_until = np.where(merged_into == NO_ROW, ride_last_row, merged_into)

    rows = cursors = np.arange(len(slices))
    carryover = []
    while len(rows):
        cursors = slice_starts[np.searchsorted(slice_starts, cursors, side="right")]
        is_open = last_ts[rows] > watermark[cursors - 1] - lifetime
        should_carry = is_open & (cursors <= valid_until[rows])
        rows = rows[should_carry]
        cursors = cursors[should_carry]
        carryover.append([rows, slices[cursors]])
    rows, target_slices = np.concatenate(carryover, axis=1)
    return (
        sessions.select(LIVE_SUMMARY_SCHEMA.names)
        .take(rows)
        .append_column(SLICE_COLUMN, [target_slices])
    )


def _fire(rows: pa.Table, bounds: np.ndarray, gap: int) -> pa.Table:
    """Compute panes for complete slices. Carried-over sessions have null arrivals and sort first."""
    sessions, merged_into = compute_running_merge(rows, bounds)
    window_ends = sessions["last_ts"].to_numpy() + gap
    watermark = sessions["watermark"].to_numpy()
    is_late = window_ends <= watermark
    ended_before_merge = (merged_into != NO_ROW) & (
        window_ends <= watermark[merged_into]
    )

    def build_panes(
        summary_rows: np.ndarray, trigger_rows: np.ndarray, **columns: pa.Array
    ) -> pa.Table:
        summaries = {
            name: sessions[name].take(summary_rows)
            for name in LIVE_SUMMARY_SCHEMA.names
        }
        arrivals = {name: sessions[name].take(trigger_rows) for name in ARRIVAL_ORDER}
        return pa.table(summaries | arrivals | columns)

    event_rows = np.flatnonzero(rows["received_at"].is_valid())
    event_panes = build_panes(
        event_rows,
        event_rows,
        trigger_info=pc.if_else(is_late[event_rows], LATE, EARLY),
        reopens=pa.array(np.isin(event_rows, merged_into[ended_before_merge])),
    )
    due_rows = np.flatnonzero(ended_before_merge & ~is_late)
    watermark_panes = build_panes(
        due_rows,
        merged_into[due_rows],
        trigger_info=pa.repeat(ON_TIME, len(due_rows)),
        reopens=pa.repeat(False, len(due_rows)),
    )
    return pa.concat_tables([event_panes, watermark_panes]).combine_chunks()
