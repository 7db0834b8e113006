"""Pane firing with window functions, for ride slices whose events arrive in session order.

In such a slice, each event joins the ride's latest session or starts a later one, though events may
be out of order within a session. This covers nearly all traffic and needs only running aggregates.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridestitch.config import EARLY, LATE, ON_TIME
from ridestitch.operators.ordered import SLICE_COLUMN
from ridestitch.operators.sessions import LIVE_SUMMARY_AGGREGATIONS, LIVE_SUMMARY_SCHEMA
from ridestitch.schemas import ARRIVAL_ORDER

IN_ORDER_COLUMN = "_in_order"

_SLICE_KEYS = ("ride_id", SLICE_COLUMN)


def assign_session_numbers(spans: DataFrame) -> DataFrame:
    """Number each slice's sessions assuming session order, and set IN_ORDER_COLUMN where it holds.

    `spans` contains event spans and sessions carried over into the slice, which have no arrival time.
    """
    arrival_window = _arrival_window(*_SLICE_KEYS)
    running_window = arrival_window.rowsBetween(Window.unboundedPreceding, 0)
    prev_max_ts = F.max("last_ts").over(
        arrival_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_session_start = F.isnull("_covered") | (F.col("reach") >= F.col("_covered"))
    prev_session_end = F.max(F.when(is_session_start, F.col("_covered"))).over(
        running_window
    )
    latest_session_reach = F.max(F.when(is_session_start, F.col("reach"))).over(
        running_window
    )
    is_out_of_order = (F.col("reach") < prev_session_end) | (
        F.col("last_ts") <= latest_session_reach
    )
    return (
        spans.withColumn("_covered", prev_max_ts)
        .withColumns(
            {
                "_session": F.count_if(is_session_start).over(running_window),
                "_strays": is_out_of_order,
            }
        )
        .withColumn(
            IN_ORDER_COLUMN,
            F.count_if("_strays").over(Window.partitionBy(*_SLICE_KEYS)) == 0,
        )
    )


def compute_in_order_panes(numbered_spans: DataFrame, gap: int) -> DataFrame:
    """Compute panes for in-order slices: one per event, plus any ON_TIME pane that fires before it."""
    arrival_window = _arrival_window(*_SLICE_KEYS, "_session")
    running_window = arrival_window.rowsBetween(Window.unboundedPreceding, 0)
    aggregations = {"reach": F.min, "last_ts": F.max, **LIVE_SUMMARY_AGGREGATIONS}
    sessions = numbered_spans.withColumns(
        {
            **{
                name: agg_fn(name).over(running_window)
                for name, agg_fn in aggregations.items()
            },
            "_next": F.lead(F.struct(*ARRIVAL_ORDER, "watermark")).over(arrival_window),
        }
    )
    window_end = F.col("last_ts") + gap
    is_late = window_end <= F.col("watermark")
    event_pane = F.struct(
        *ARRIVAL_ORDER,
        F.when(is_late, LATE).otherwise(EARLY).alias("trigger_info"),
        F.expr(f"(reach < _covered AND _covered + {gap} <= watermark) IS TRUE").alias(
            "reopens"
        ),
    )
    on_time_pane = F.struct(
        *[F.col("_next")[name].alias(name) for name in ARRIVAL_ORDER],
        F.lit(ON_TIME).alias("trigger_info"),
        F.lit(False).alias("reopens"),
    )
    panes = F.array(
        F.when(F.isnotnull("received_at"), event_pane),
        F.when(~is_late & (window_end <= F.col("_next.watermark")), on_time_pane),
    )
    return sessions.select(*LIVE_SUMMARY_SCHEMA.names, F.inline(panes)).dropna(
        subset="trigger_info"
    )


def _arrival_window(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(*ARRIVAL_ORDER, "last_ts")
