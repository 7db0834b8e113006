"""Delay LATE panes so that late events arriving close together fire a single pane."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.config import LATE
from ridestitch.operators.groups import map_groups
from ridestitch.operators.ranking import deduplicate_by_max
from ridestitch.operators.sessions import LIVE_SUMMARY_SCHEMA
from ridestitch.schemas import BIGINT, record

HELD_PANE = record(LIVE_SUMMARY_SCHEMA, due=BIGINT)


def hold_late_panes(
    panes: DataFrame, held_panes: DataFrame, hold_micros: int
) -> DataFrame:
    """Delay LATE panes by `hold_micros` of arrival time and return those not superseded meanwhile.

    A pane superseded before it is due passes its timer to the next LATE pane, while an EARLY pane
    cancels the timer. `held_panes` are still pending from earlier batches. In the result, `due` is
    when each pane fires unless a later event supersedes it first.
    """
    is_late = F.col("trigger_info") == LATE
    arrival_micros = F.unix_micros("received_at")
    candidates = panes.filter(is_late | F.col("reopens")).select(
        *LIVE_SUMMARY_SCHEMA.names,
        F.when(is_late, arrival_micros + hold_micros).alias("due"),
        arrival_micros.alias("arrived"),
        "message_id",
    )
    # Only the last pane per session, arrival time and trigger type matters. Deduplicating bounds a
    # ride's rows by the batch's time range, regardless of its event count.
    dedup_keys = ["ride_id", "first_ts", "arrived", "due"]
    latest_panes = deduplicate_by_max(candidates, dedup_keys, F.col("count_events"))
    grouped = _assign_timer_groups(
        latest_panes.unionByName(held_panes, allowMissingColumns=True)
    )
    order = ["arrived", "message_id", "count_events"]
    return map_groups(
        grouped, ["ride_id", "session", "burst"], order, _run_timers, HELD_PANE
    )


def _assign_timer_groups(panes: DataFrame) -> DataFrame:
    """Assign group ids to the panes of a ride that can affect each other's timers.

    Panes in a group overlap in event time, and none arrives after all earlier timers have expired.
    """

    def add_group_id(
        df: DataFrame, keys: list[str], start: str, end: str, name: str
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(start)
        max_previous_end = F.max(end).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )
        flagged = df.withColumn(name, F.col(start) > max_previous_end)
        return flagged.withColumn(name, F.count_if(name).over(window))

    sessions = add_group_id(panes, ["ride_id"], "first_ts", "last_ts", "session")
    return add_group_id(sessions, ["ride_id", "session"], "arrived", "due", "burst")


def _run_timers(panes: pa.Table, bounds: np.ndarray) -> pa.Table:
    first_ts, last_ts, due, arrived = (
        panes[name].to_pylist() for name in ("first_ts", "last_ts", "due", "arrived")
    )
    output_rows = []
    for start, stop in pairwise(bounds.tolist()):
        pending: list[int] = []
        for row in range(start, stop):
            previous_pending, pending = pending, []
            for pending_row in previous_pending:
                if arrived[row] is not None and due[pending_row] <= arrived[row]:
                    output_rows.append(pending_row)
                elif not first_ts[row] <= first_ts[pending_row] <= last_ts[row]:
                    pending.append(pending_row)
                elif due[row] is not None:
                    due[row] = min(due[row], due[pending_row])
            if due[row] is not None:
                pending.append(row)
        output_rows += pending
    summaries = panes.select(LIVE_SUMMARY_SCHEMA.names)
    scheduled = summaries.append_column("due", pa.array(due, "int64"))
    return scheduled.take(np.array(output_rows, np.int64))
