"""Geospatial coordinate and distance functions using a spherical Earth model."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_METRES = 6_371_000


def in_range(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are within valid bounds. NaN is out of range."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def has_fix(latitude: Column, longitude: Column) -> Column:
    """Return false for (0, 0), which a receiver reports when it has no GPS fix."""
    return (latitude != 0) | (longitude != 0)


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check whether a position is in range and has a GPS fix."""
    return in_range(latitude, longitude) & has_fix(latitude, longitude)


def metres_between(start_prefix: str, end_prefix: str) -> Column:
    """Return the haversine distance in metres between two positions, given their column prefixes.

    "pickup_" selects pickup_latitude and pickup_longitude, "previous." selects the fields of a
    struct, and "" selects the unprefixed latitude and longitude columns.
    """
    lat_a, lat_b = (
        F.radians(f"{prefix}latitude") for prefix in (start_prefix, end_prefix)
    )
    lon_a, lon_b = (
        F.radians(f"{prefix}longitude") for prefix in (start_prefix, end_prefix)
    )
    haversine = (
        F.sin((lat_b - lat_a) / 2) ** 2
        + F.cos(lat_a) * F.cos(lat_b) * F.sin((lon_b - lon_a) / 2) ** 2
    )
    # Clamp the haversine, since rounding error can push it just above 1 for antipodal points.
    return (
        2
        * EARTH_RADIUS_METRES
        * F.asin(F.sqrt(F.when(haversine > 1, 1).otherwise(haversine)))
    )


def cartesian(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Return Earth-centred x, y and z in metres, continuous across the poles and antimeridian."""
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    return {
        "x": EARTH_RADIUS_METRES * F.cos(lat) * F.cos(lon),
        "y": EARTH_RADIUS_METRES * F.cos(lat) * F.sin(lon),
        "z": EARTH_RADIUS_METRES * F.sin(lat),
    }


def grid_index(coordinate_col: str, cells_per_degree: int) -> Column:
    """Return the grid row or column index for a coordinate in degrees."""
    return F.floor(F.col(coordinate_col) * cells_per_degree).cast("int")
