"""Data quality checks for faulty devices and invalid ride lifecycles in schema-valid events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.batch.screening import EventQualityTables, has_finite_meter
from ridestitch.functions.clock import micros_between, seconds_between
from ridestitch.functions.geo import metres_between
from ridestitch.operators.ordered import build_time_slice_column, with_lag_lead
from ridestitch.operators.ranking import first_deliveries
from ridestitch.operators.sessions import POINT_SCHEMA
from ridestitch.operators.tracks import (
    MAX_SPEED_METRES_PER_SECOND,
    TRACK_ORDER,
    get_points_with_neighbours,
)
from ridestitch.runtime import new_workspace
from ridestitch.sinks.batches import BatchId
from ridestitch.sources.tables import read_table


def event_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the events and return one row per quarantined delivery and failed rule.

    Valid events are written unchanged to a clean table for downstream use.
    """
    tables = EventQualityTables(spark, new_workspace(spark, "event-validation"))
    tables.screen(read_table(spark, data_dir, "ride_events"), BatchId("recorded"))
    quarantined = tables.quarantine.read()
    rule = F.explode("failed_rules").alias("rule_name")
    return quarantined.select("message_id", "received_at", rule, "ride_id").distinct()


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count status transitions within rides, ordering events by payload timestamp.

    This exposes invalid lifecycles, such as points after a dropoff.
    """
    events = read_table(spark, data_dir, "ride_events")
    slice_column = build_time_slice_column(events, ["ride_id"], "timestamp")
    points = (
        events.select("ride_id", *POINT_SCHEMA.names)
        .distinct()
        .select("*", slice_column)
    )
    from_status_total = F.sum("transitions").over(Window.partitionBy("from_status"))
    return (
        with_lag_lead(points, ["ride_id"], POINT_SCHEMA.names)
        .dropna(subset="previous")
        .groupBy(
            F.col("previous.ride_status").alias("from_status"),
            F.col("ride_status").alias("to_status"),
        )
        .agg(
            F.count("*").alias("transitions"),
            F.count_distinct("ride_id").alias("rides"),
        )
        .withColumn("share", F.col("transitions") / from_status_total)
    )


def position_jumps(
    spark: SparkSession, data_dir: str, tolerance_metres: float = 100
) -> DataFrame:
    """Detect single-point position outliers and interpolate a corrected position for each.

    A point is an outlier if the steps to and from it both imply an impossible speed, while the
    direct step between its neighbours does not.
    """

    def exceeds_max_speed(start_prefix: str, end_prefix: str) -> Column:
        max_metres = MAX_SPEED_METRES_PER_SECOND * seconds_between(
            f"{start_prefix}ts", f"{end_prefix}ts"
        )
        return metres_between(start_prefix, end_prefix) > tolerance_metres + max_metres

    def interpolate(name: str) -> Column:
        elapsed = micros_between("previous.ts", "ts")
        fraction = F.zeroifnull(
            F.try_divide(elapsed, micros_between("previous.ts", "next.ts"))
        )
        prev_value = F.col("previous")[name]
        next_value = F.col("next")[name]
        return (prev_value + fraction * (next_value - prev_value)).alias(
            f"fixed_{name}"
        )

    return (
        get_points_with_neighbours(
            read_table(spark, data_dir, "ride_events"), ["previous", "next"]
        )
        .filter(exceeds_max_speed("previous.", "") & exceeds_max_speed("", "next."))
        .filter(~exceeds_max_speed("previous.", "next."))
        .select(
            "message_id",
            "ride_id",
            "ts",
            interpolate("latitude"),
            interpolate("longitude"),
        )
    )


def meter_audit(
    spark: SparkSession, data_dir: str, tolerance: float = 0.01
) -> DataFrame:
    """Find points where the change in meter reading differs from the reported increment.

    Only consecutive point indices are compared, so missing messages do not cause false positives.
    """
    events = read_table(spark, data_dir, "ride_events")
    readings = (
        first_deliveries(
            events, "ride_id", "ts", "point_idx", "meter_reading", "meter_increment"
        )
        .filter(has_finite_meter())
        .select("*", build_time_slice_column(events, ["ride_id"], "ts"))
        .drop("received_at")
    )
    reading = F.col("meter_reading")
    prev_reading = F.col("previous.meter_reading")
    discrepancy = reading - prev_reading - F.col("meter_increment")
    return (
        with_lag_lead(readings, ["ride_id"], TRACK_ORDER)
        .filter(F.col("point_idx").cast("bigint") - F.col("previous.point_idx") == 1)
        .select(
            "message_id",
            "ride_id",
            "point_idx",
            prev_reading.alias("previous_reading"),
            reading,
            F.round(discrepancy, 4).alias("discrepancy"),
            F.when(reading < prev_reading, "reset").otherwise("jump").alias("kind"),
        )
        .filter(F.abs("discrepancy") > tolerance)
    )
