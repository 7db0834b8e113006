"""Queries on trips, tracks, origins and destinations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.functions.clock import micros_between, seconds_between
from ridestitch.functions.geo import grid_index
from ridestitch.operators.chains import chain_rides
from ridestitch.operators.hotspots import find_hotspots
from ridestitch.operators.medians import median_seconds
from ridestitch.operators.ordered import SLICE_COLUMN, slice_window
from ridestitch.operators.simplify import simplify_tracks
from ridestitch.operators.tracks import (
    TRACK_ORDER,
    compute_trips_with_distance,
    pickups,
    compute_ride_steps,
    trips,
)
from ridestitch.sources.tables import read_table


def ride_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per completed ride with endpoints, passengers, fare, duration and distance.

    A trip runs from the ride's first pickup to its last dropoff, including any pauses. Steps with
    an implausible speed are excluded from the distance.
    """
    return compute_trips_with_distance(read_table(spark, data_dir, "ride_events"))


def origin_destination_flows(
    spark: SparkSession, data_dir: str, cells_per_degree: int = 100
) -> DataFrame:
    """Compute trip count, total fare and median duration per origin and destination grid cell.

    The results show where vehicles are needed and which routes generate the most revenue.
    """
    cell_columns = {
        "from_row": grid_index("pickup_latitude", cells_per_degree),
        "from_col": grid_index("pickup_longitude", cells_per_degree),
        "to_row": grid_index("dropoff_latitude", cells_per_degree),
        "to_col": grid_index("dropoff_longitude", cells_per_degree),
    }
    trips_with_cells = trips(read_table(spark, data_dir, "ride_events")).withColumns(
        cell_columns
    )
    totals = trips_with_cells.groupBy(*cell_columns).agg(
        F.count("*").alias("trips"), F.zeroifnull(F.sum("fare")).alias("fare_total")
    )
    medians = median_seconds(
        trips_with_cells, list(cell_columns), micros_between("pickup_ts", "dropoff_ts")
    )
    return totals.join(medians, list(cell_columns))


def ride_stops(
    spark: SparkSession,
    data_dir: str,
    min_movement_metres: float = 10,
    min_stop_seconds: float = 60,
) -> DataFrame:
    """Detect where and for how long vehicles were stationary.

    Runs of stationary steps are first detected within each track slice. Only runs that meet the
    minimum duration or touch a slice boundary are then merged per ride.
    """
    has_moved = F.coalesce(F.col("step_metres") >= min_movement_metres, F.lit(True))
    track_slice_window = slice_window(["ride_id"], TRACK_ORDER)
    meets_min_duration = seconds_between("stop_start", "stop_end") >= min_stop_seconds
    sum_exprs = [
        F.sum(name).alias(name) for name in ("points", "latitude", "longitude")
    ]
    runs = (
        compute_ride_steps(read_table(spark, data_dir, "ride_events"))
        .withColumns(
            {
                # Run 0 continues the last run of the previous slice.
                "run": F.count_if(has_moved).over(
                    track_slice_window.rowsBetween(Window.unboundedPreceding, 0)
                ),
                "ends_slice": F.lead("ts").over(track_slice_window).isNull(),
                "points": F.lit(1),
            }
        )
        .groupBy("ride_id", SLICE_COLUMN, "run")
        .agg(
            F.min("ts").alias("stop_start"),
            F.max("ts").alias("stop_end"),
            F.max("ends_slice").alias("ends_slice"),
            *sum_exprs,
        )
        .filter(meets_min_duration | (F.col("run") == 0) | F.col("ends_slice"))
    )
    ride_window = Window.partitionBy("ride_id").orderBy(SLICE_COLUMN, "run")
    return (
        runs.withColumn("stop", F.count_if(F.col("run") > 0).over(ride_window))
        .groupBy("ride_id", "stop")
        .agg(
            F.min("stop_start").alias("stop_start"),
            F.max("stop_end").alias("stop_end"),
            *sum_exprs,
        )
        .filter(meets_min_duration)
        .withColumns(
            {name: F.col(name) / F.col("points") for name in ("latitude", "longitude")}
        )
        .drop("stop")
    )


def ride_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each ride to the chain of rides that belong to the same trip.

    A restarted meter continues under a new id, so one trip would otherwise be counted several times.
    """
    return chain_rides(read_table(spark, data_dir, "ride_events"))


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster grid cells with high pickup density into contiguous areas.

    The clusters can have any shape and show where demand is concentrated.
    """
    return find_hotspots(pickups(read_table(spark, data_dir, "ride_events")))


def track_simplify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each track to the points needed to preserve its shape.

    The simplified tracks are sufficient for maps and long-term storage.
    """
    return simplify_tracks(read_table(spark, data_dir, "ride_events"))
