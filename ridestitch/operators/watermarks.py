"""Find when the watermark first reached a timestamp, firing ON_TIME for windows that end there."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.config import HOUR
from ridestitch.functions.clock import floor_to
from ridestitch.operators.ordered import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)


def get_watermark_advances(deliveries: DataFrame) -> DataFrame:
    """Return each delivery's watermark (`at`) and `rise` struct (clock, by_message), in microseconds."""
    advance = F.struct(
        F.unix_micros("received_at").alias("clock"), F.lit(True).alias("by_message")
    )
    return deliveries.select(
        F.unix_micros("watermark").alias("at"), advance.alias("rise")
    )


def with_first_watermark_advance(df: DataFrame, advances: DataFrame) -> DataFrame:
    """Add `rise`, the earliest watermark advance that reached the row's `at`, or null if none did.

    Both inputs are read more than once. Only one row per distinct timestamp is sorted.
    """
    timestamps = (
        df.select("at")
        .unionByName(advances, allowMissingColumns=True)
        .groupBy("at")
        .agg(F.min("rise").alias("rise"))
        .withColumn(SLICE_COLUMN, floor_to(F.col("at"), HOUR))
    )
    later_advances = with_running_aggregates(
        timestamps, [], ["at"], later=RunningAggregate("min", F.col("rise"), later=True)
    )
    return df.join(
        later_advances.select("at", F.least("rise", "later").alias("rise")),
        "at",
        "left",
    )
