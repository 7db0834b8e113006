"""Classify an event's lateness by comparing its own window, [ts, ts + gap), to a watermark."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestitch.config import SessionPolicy
from ridestitch.functions.clock import micros_between


def overdue(policy: SessionPolicy, watermark_col: str = "watermark") -> Column:
    """Return how far the watermark is past the window end, in microseconds; negative if on time."""
    return micros_between("ts", watermark_col) - policy.gap


def is_within_allowed_lateness(
    policy: SessionPolicy, watermark_col: str = "watermark"
) -> Column:
    """Return whether the event arrived before the allowed lateness expired."""
    return overdue(policy, watermark_col) < policy.late_wait


def verdict(policy: SessionPolicy, watermark_col: str = "watermark") -> Column:
    """Classify the event as 'on_time', 'late' or 'dropped'. A null watermark gives 'on_time'."""
    return (
        F.when(~is_within_allowed_lateness(policy, watermark_col), "dropped")
        .when(overdue(policy, watermark_col) >= 0, "late")
        .otherwise("on_time")
    )
