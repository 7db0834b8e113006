"""Simplify tracks while preserving their shape (Douglas and Peucker, 1973)."""

from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DAY, HOUR, MINUTE, SECOND
from ridestitch.functions.clock import floor_div
from ridestitch.operators.groups import map_groups
from ridestitch.operators.ordered import ROWS_PER_SLICE, SLICE_COLUMN
from ridestitch.operators.tracks import TRACK_ORDER, get_ride_points
from ridestitch.runtime import checkpoint_reliably

_SLICE_KEYS = ["ride_id", SLICE_COLUMN]


def simplify_tracks(
    events: DataFrame,
    tolerance_degrees: float = 0.0002,
    points_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Simplify each track so that every dropped point lies within the tolerance of the result.

    Tracks with more than `points_per_slice` points are simplified in slices, which retains two extra
    points at each slice boundary. Boundaries depend only on the ride's own distinct points.
    """
    points = _assign_slices(
        checkpoint_reliably(get_ride_points(events)), points_per_slice
    )
    simplify = partial(_simplify_douglas_peucker, tolerance=tolerance_degrees)
    simplified = map_groups(points, _SLICE_KEYS, TRACK_ORDER, simplify, points.schema)
    return simplified.select("message_id", "ride_id", "ts", "latitude", "longitude")


def _assign_slices(points: DataFrame, max_points: int) -> DataFrame:
    """Set SLICE_COLUMN to each point's coarsest bucket that has at most `max_points` points."""
    assigned_dfs = []
    for level, bucket_columns in enumerate(_build_slice_levels(max_points)):
        points = points.withColumn(
            SLICE_COLUMN, F.concat_ws(" ", F.lit(level), *bucket_columns)
        )
        counts = points.groupBy(*_SLICE_KEYS).count()
        oversized_slices = checkpoint_reliably(
            counts.filter(F.col("count") > max_points)
        )
        if oversized_slices.isEmpty():
            break
        assigned_dfs.append(points.join(oversized_slices, _SLICE_KEYS, "left_anti"))
        points = points.join(oversized_slices, _SLICE_KEYS, "left_semi")
    return reduce(DataFrame.unionByName, assigned_dfs, points)


def _build_slice_levels(max_points: int) -> list[list[Column]]:
    """Build bucket keys in track order, from the whole track to `max_points` consecutive message ids."""
    micros = F.unix_micros("ts")
    time_buckets = [
        [floor_div(micros, width)]
        for width in (DAY, HOUR, MINUTE, SECOND, SECOND // 50, 1)
    ]
    index = F.col("point_idx")
    return [
        [],
        *time_buckets,
        [micros, index],
        [micros, index, floor_div(F.col("message_id"), max_points)],
    ]


def _simplify_douglas_peucker(
    points: pa.Table, bounds: np.ndarray, tolerance: float
) -> pa.Table:
    """Split the segments of all tracks at their farthest points, one recursion level per iteration."""
    coords = points["longitude"].to_numpy() + 1j * points["latitude"].to_numpy()
    keep_mask = np.zeros(len(coords), dtype=bool)
    starts, ends = bounds[:-1], bounds[1:] - 1
    keep_mask[starts] = keep_mask[ends] = True
    while (has_interior := ends - starts > 1).any():
        starts = starts[has_interior]
        ends = ends[has_interior]
        farthest, distance = _find_farthest_points(coords, starts, ends)
        should_split = distance > tolerance
        keep_mask[farthest[should_split]] = True
        starts = np.concatenate([starts[should_split], farthest[should_split]])
        ends = np.concatenate([farthest[should_split], ends[should_split]])
    return points.filter(keep_mask)


def _find_farthest_points(
    coords: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of the interior point farthest from each segment."""
    sizes = ends - starts - 1
    offsets = np.cumsum(sizes) - sizes
    interior_indices = np.arange(sizes.sum()) + np.repeat(starts + 1 - offsets, sizes)
    relative_coords = coords[interior_indices] - np.repeat(coords[starts], sizes)
    chord = np.repeat(coords[ends] - coords[starts], sizes)
    projection = np.divide(
        relative_coords, chord, out=np.zeros_like(relative_coords), where=chord != 0
    ).real
    distance = np.abs(relative_coords - np.clip(projection, 0, 1) * chord)

    max_distance = np.maximum.reduceat(distance, offsets)
    is_farthest = distance == np.repeat(max_distance, sizes)
    # Break ties with the middle point to avoid quadratic runtime on back-and-forth tracks.
    tie_counts = np.add.reduceat(is_farthest, offsets, dtype=np.int64)
    return (
        interior_indices[is_farthest][
            np.cumsum(tie_counts) - tie_counts + (tie_counts - 1) // 2
        ],
        max_distance,
    )
