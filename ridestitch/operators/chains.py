"""Link rides that belong to one trip but were split when the meter restarted with a new id."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, DROPOFF, PICKUP
from ridestitch.functions.geo import EARTH_RADIUS_METRES, cartesian
from ridestitch.operators.components import connected_components
from ridestitch.operators.lookups import salted_left_join
from ridestitch.operators.proximity import MatchThreshold, build_proximity_edges
from ridestitch.operators.tracks import TRACK_ORDER, get_ride_points
from ridestitch.runtime import checkpoint_reliably

_SITE_COLUMNS = ("is_start", "kind", "time", "x", "y", "z")


def chain_rides(
    events: DataFrame,
    within_micros: int = DEFAULT_POLICY.gap,
    within_metres: float = 400,
) -> DataFrame:
    """Return each ride with its chain id (the chain's minimum ride id) and the chain's ride count.

    A ride with no pickup continues a ride with no dropoff if it starts less than `within_micros`
    after that ride ends, at most `within_metres` away and with the same passenger count.
    """
    point = F.struct(
        *TRACK_ORDER, "latitude", "longitude", "ride_status", "passenger_count"
    )
    rides = checkpoint_reliably(
        get_ride_points(events, "ride_status", "passenger_count")
        .groupBy("ride_id")
        .agg(F.min(point).alias("first"), F.max(point).alias("last"))
        .select(
            "ride_id",
            _dangling_endpoint("first", PICKUP),
            _dangling_endpoint("last", DROPOFF),
        )
    )
    members = connected_components(_build_edges(rides, within_micros, within_metres))
    members = members.toDF("ride_id", "chain_id")
    sizes = members.groupBy("chain_id").agg((F.count("*") + 1).alias("chain_rides"))
    roots = sizes.withColumn("ride_id", F.col("chain_id"))
    chained = salted_left_join(
        members, sizes, "chain_id", salt_by="ride_id"
    ).unionByName(roots)
    return rides.join(chained, "ride_id", "left").select(
        "ride_id",
        F.coalesce("chain_id", "ride_id").alias("chain_id"),
        F.coalesce("chain_rides", F.lit(1)).alias("chain_rides"),
    )


def _dangling_endpoint(endpoint_col: str, expected_status: str) -> Column:
    """Return the site struct for a ride's first or last point, or null if it has `expected_status`."""
    point = F.col(endpoint_col)
    position = cartesian(point["latitude"], point["longitude"])
    site = F.struct(
        F.lit(endpoint_col == "first").alias("is_start"),
        point["passenger_count"].alias("kind"),
        F.unix_micros(point["ts"]).alias("time"),
        *[metres.alias(axis) for axis, metres in position.items()],
    )
    return F.when(point["ride_status"] != expected_status, site).alias(endpoint_col)


def _build_edges(
    rides: DataFrame, within_micros: int, within_metres: float
) -> DataFrame:
    """Build edges (a, b) with the same connected components as all end-to-start matches."""
    endpoints = rides.select(
        "ride_id", F.inline(F.array_compact(F.array("first", "last")))
    )
    # Deduplicate endpoints with the same position and time, matching them via one representative ride.
    node = F.concat(
        F.when(F.col("is_start"), "+").otherwise("-"), F.min("ride_id")
    ).alias("node")
    sites = checkpoint_reliably(endpoints.groupBy(*_SITE_COLUMNS).agg(node))
    chord = (
        2 * EARTH_RADIUS_METRES * math.sin(within_metres / (2 * EARTH_RADIUS_METRES))
    )
    edges = checkpoint_reliably(
        build_proximity_edges(sites, MatchThreshold(within_micros, chord))
    )

    matched_nodes = edges.select(F.explode(F.array("a", "b")).alias("node"))
    duplicate_endpoints = (
        endpoints.join(sites, list(_SITE_COLUMNS))
        .filter(F.col("ride_id") != _representative_ride("node"))
        .join(matched_nodes, "node", "left_semi")
    )
    site_edges = edges.select(
        _representative_ride("a").alias("a"), _representative_ride("b").alias("b")
    )
    return site_edges.union(
        duplicate_endpoints.select("ride_id", _representative_ride("node"))
    )


def _representative_ride(node_col: str) -> Column:
    """Extract the representative ride id from a node id by stripping its "+" or "-" prefix."""
    return F.substr(node_col, F.lit(2))
