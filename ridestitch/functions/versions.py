"""Column expressions for routing session rows and ranking their versions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestitch.config import DROPOFF, LATE, ON_TIME, PICKUP


def has_key() -> Column:
    """Return whether the row can be routed, which requires a non-empty session_id."""
    return F.col("session_id") != ""


def destination(prefix: str = "sessions") -> Column:
    """Return the destination table name: `<prefix>_<first character of session_id>`."""
    return F.concat(F.lit(f"{prefix}_"), F.substring("session_id", 1, 1)).alias(
        "dest_table"
    )


def sequence_number() -> Column:
    """Format the event count as lowercase hexadecimal, using 32-bit two's complement."""
    unsigned = F.col("count_events").cast("bigint").bitwiseAND(0xFFFFFFFF)
    return F.lower(F.hex(unsigned)).alias("sequence_number")


def is_complete() -> Column:
    """Return whether the session starts with a pickup and ends with a dropoff."""
    return (F.col("begin_status") == PICKUP) & (F.col("end_status") == DROPOFF)


def is_partial() -> Column:
    """Return whether the session has not reached a dropoff."""
    return F.col("end_status") != DROPOFF


def version_rank() -> Column:
    """Return a struct that orders the versions of a key. Equal ranks are duplicate writes.

    The event count takes precedence and is compared numerically, because its hexadecimal string
    would sort 10 ("a") above 16 ("10").
    """
    trigger = F.col("trigger_info")
    trigger_rank = F.when(trigger == LATE, 2).when(trigger == ON_TIME, 1).otherwise(0)
    return F.struct(
        "count_events", trigger_rank.alias("firing"), "end_timestamp", "window_id"
    )


def write_rank() -> Column:
    """Return a struct that ranks a key's writes by version, with the earliest write winning ties.

    A row with a null change_id was loaded directly rather than sent as a change record, and is
    treated as written before any change.
    """
    return F.struct(
        version_rank().alias("version"),
        F.col("change_id").isNull().alias("loaded"),
        F.bitwise_not(F.unix_micros("ingested_at")).alias("earlier"),
        F.bitwise_not("change_id").alias("lower_id"),
    )
