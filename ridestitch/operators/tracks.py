"""Ride tracks: ordered valid points, the steps between them, and the resulting trips."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.config import DROPOFF, PICKUP
from ridestitch.functions.clock import seconds_between
from ridestitch.functions.geo import is_valid_position, metres_between
from ridestitch.functions.numbers import finite_or_null
from ridestitch.operators.ordered import (
    SLICE_COLUMN,
    build_time_slice_column,
    with_lag_lead,
    slice_window,
)
from ridestitch.operators.ranking import first_deliveries, filter_first_deliveries

TRACK_ORDER = ("ts", "point_idx", "message_id")
MAX_SPEED_METRES_PER_SECOND = 50

_POINT_COLUMNS = ("ride_id", "ts", "point_idx", "latitude", "longitude")
_TRIP_COLUMNS = ("ride_status", "passenger_count", "meter_reading")


def get_ride_points(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each message's earliest delivery, with `extra_columns`, if its position is valid."""
    messages = first_deliveries(events, *_POINT_COLUMNS, *extra_columns)
    return messages.filter(_has_valid_position()).drop("received_at")


def pickups(events: DataFrame) -> DataFrame:
    """Return the message_id, latitude and longitude of valid points with status 'pickup'."""
    is_valid_pickup = (F.col("ride_status") == PICKUP) & _has_valid_position()
    return filter_first_deliveries(
        events, is_valid_pickup, "latitude", "longitude"
    ).drop("received_at")


def get_points_with_neighbours(
    events: DataFrame, directions: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return `get_ride_points` rows with their `previous` and/or `next` point, partitioned by slice."""
    points = get_ride_points(events, *extra_columns).select(
        "*", build_time_slice_column(events, ["ride_id"], "ts")
    )
    return with_lag_lead(points, ["ride_id"], TRACK_ORDER, directions)


def compute_ride_steps(events: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each point with `step_metres` and `step_seconds` from its `previous` point, if any."""
    step_columns = {
        "step_metres": metres_between("previous.", ""),
        "step_seconds": seconds_between("previous.ts", "ts"),
    }
    return get_points_with_neighbours(events, ["previous"], *extra_columns).withColumns(
        step_columns
    )


def is_plausible_step() -> Column:
    """Check that the step's implied speed does not exceed the maximum vehicle speed."""
    return F.col("step_metres") <= MAX_SPEED_METRES_PER_SECOND * F.col("step_seconds")


def trips(events: DataFrame) -> DataFrame:
    """Return endpoints, passengers, fare and duration per ride with a pickup and a later dropoff."""
    is_valid_endpoint = (
        F.col("ride_status").isin(PICKUP, DROPOFF) & _has_valid_position()
    )
    endpoints = filter_first_deliveries(
        events, is_valid_endpoint, *_POINT_COLUMNS, *_TRIP_COLUMNS
    )
    return _to_trip_records(
        endpoints.groupBy("ride_id").agg(*_trip_endpoint_aggregates())
    )


def compute_trips_with_distance(events: DataFrame) -> DataFrame:
    """Return `trips` with `distance_m`, the sum of the plausible steps from pickup to dropoff.

    Cumulative distance (`odometer`) is computed per track slice and captured at the pickup and
    dropoff. This avoids joining the endpoints back to all points of the ride.
    """
    running_window = slice_window(["ride_id"], TRACK_ORDER).rowsBetween(
        Window.unboundedPreceding, 0
    )
    cumulative_metres = F.sum(
        F.when(is_plausible_step(), F.col("step_metres")).otherwise(0)
    ).over(running_window)
    slices = (
        compute_ride_steps(events, *_TRIP_COLUMNS)
        .withColumn("odometer", cumulative_metres)
        .groupBy("ride_id", SLICE_COLUMN)
        .agg(
            F.max("odometer").alias("odometer"),
            *_trip_endpoint_aggregates(SLICE_COLUMN, "odometer"),
        )
    )
    ride_window = Window.partitionBy("ride_id")
    slice_id = F.col(SLICE_COLUMN)
    pickup_slice = F.col("pickup")[SLICE_COLUMN]
    dropoff_slice = F.col("dropoff")[SLICE_COLUMN]
    start_metres = F.when(slice_id == pickup_slice, F.col("pickup.odometer")).otherwise(
        0
    )
    end_metres = F.when(slice_id == dropoff_slice, F.col("dropoff.odometer")).otherwise(
        F.col("odometer")
    )
    rides = (
        slices.withColumn("pickup", F.min("pickup").over(ride_window))
        .withColumn("dropoff", F.max("dropoff").over(ride_window))
        .filter(slice_id.between(pickup_slice, dropoff_slice))
        .groupBy("ride_id")
        .agg(
            F.first("pickup").alias("pickup"),
            F.first("dropoff").alias("dropoff"),
            F.sum(end_metres - start_metres).alias("distance_m"),
        )
    )
    return _to_trip_records(rides, "distance_m")


def _has_valid_position() -> Column:
    return is_valid_position(F.col("latitude"), F.col("longitude"))


def _trip_endpoint_aggregates(*extra_columns: str) -> list[Column]:
    """Build aggregate expressions for the first pickup and the last dropoff."""
    fields = ("latitude", "longitude", "passenger_count", "meter_reading")
    point = F.struct(*TRACK_ORDER, *fields, *extra_columns)
    status = F.col("ride_status")
    return [
        F.min(F.when(status == PICKUP, point)).alias("pickup"),
        F.max(F.when(status == DROPOFF, point)).alias("dropoff"),
    ]


def _to_trip_records(rides: DataFrame, *extra_columns: str) -> DataFrame:
    endpoint_columns = [
        F.col(endpoint)[name].alias(f"{endpoint}_{name}")
        for endpoint in ("pickup", "dropoff")
        for name in ("ts", "latitude", "longitude")
    ]
    return rides.filter(F.col("dropoff.ts") > F.col("pickup.ts")).select(
        "ride_id",
        *endpoint_columns,
        "pickup.passenger_count",
        finite_or_null("dropoff.meter_reading").alias("fare"),
        seconds_between("pickup.ts", "dropoff.ts").alias("duration_seconds"),
        *extra_columns,
    )
