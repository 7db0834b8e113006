"""Connect end sites to the start sites that follow them closely in space and time.

In dense traffic, the number of matching pairs is quadratic in the number of sites. Only
connectivity matters, so the full set of pairs is never materialized:

1. in cells small enough that all sites are within the distance threshold, matching depends only on
   time, and each site is linked to a hub. This aggregation connects nearly all of a dense area;
2. distances are computed only between sites that are not yet connected, one bounded tile at a time.
"""

import math
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.functions.clock import floor_div
from ridestitch.operators.components import connected_components, min_reachable_nodes
from ridestitch.operators.groups import map_groups
from ridestitch.runtime import checkpoint_reliably
from ridestitch.schemas import STRING, record

SITES_PER_TILE = 500

_AXES = ("x", "y", "z")
_BLOCK_KEYS = ("kind", "block_time", "block_x", "block_y", "block_z")
_EDGE_SCHEMA = record(a=STRING, b=STRING)
_MAX_PAIRS_PER_BATCH = 1 << 20


class MatchThreshold(NamedTuple):
    """A start matches an end if it is less than `micros` later and at most `metres` away."""

    micros: int
    metres: float


def build_proximity_edges(sites: DataFrame, reach: MatchThreshold) -> DataFrame:
    """Return edges (a, b) with the same connectivity as all matches, omitting unmatched sites.

    `sites` has a string id `node`, `is_start`, `time`, the position `x`, `y` and `z` in metres, and
    a `kind` that matching sites must share. It is scanned several times.
    """
    components = connected_components(
        checkpoint_reliably(_build_hub_edges(sites, reach))
    )
    labelled = sites.join(components, "node", "left")
    tiles = build_candidate_tiles(
        labelled.withColumn("component", F.coalesce("component", "node")), reach
    )
    tile_edges = map_groups(
        tiles,
        [*_BLOCK_KEYS, "tile"],
        ["is_start"],
        partial(_match_within_tiles, reach),
        _EDGE_SCHEMA,
    )
    return tile_edges.union(components)


def build_candidate_tiles(sites: DataFrame, reach: MatchThreshold) -> DataFrame:
    """Replicate each site to every `tile` (a chunk of ends and a chunk of starts) that needs it.

    A block's starts and ends are chunked separately. A large component gets dedicated chunks, which
    do not need to be compared with each other.
    """
    side_keys = [*_BLOCK_KEYS, "is_start"]
    component_keys = [*_BLOCK_KEYS, "is_start", "component"]
    blocked = _assign_blocks(sites, reach)
    counts = blocked.groupBy(*component_keys).count()
    large_components = counts.filter(F.col("count") > SITES_PER_TILE).withColumn(
        "crowd", F.col("component")
    )
    blocked = blocked.join(
        checkpoint_reliably(large_components.drop("count")), component_keys, "left"
    )
    blocked = blocked.fillna("", "crowd")
    num_chunks = F.ceil(F.count("*") / SITES_PER_TILE).alias("chunks")
    chunk_counts = checkpoint_reliably(
        blocked.groupBy(*side_keys, "crowd").agg(num_chunks)
    )

    chunks = chunk_counts.select(
        "*", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("n")
    )
    opposite_chunks = chunks.selectExpr(
        *_BLOCK_KEYS, "NOT is_start AS is_start", "struct(crowd, n) AS other"
    )
    chunk_id = F.struct("crowd", F.pmod(F.xxhash64("node"), "chunks").alias("n"))
    chunk_pair = F.when(F.col("is_start"), F.array("other", chunk_id)).otherwise(
        F.array(chunk_id, "other")
    )
    return (
        blocked.join(chunk_counts, [*side_keys, "crowd"])
        .join(opposite_chunks, side_keys)
        .filter((F.col("crowd") == "") | (F.col("crowd") != F.col("other.crowd")))
        .select(*side_keys, F.to_json(chunk_pair).alias("tile"), "node", "time", *_AXES)
    )


def _build_hub_edges(sites: DataFrame, reach: MatchThreshold) -> DataFrame:
    """Link the matches within the cells of two staggered grids, with two edges per site and grid.

    Time is bucketed into periods of `reach.micros`, and an end can match starts in the same or the
    next period. Each case has a sort order in which an end matches all starts after it. So every
    matched start matches the first end, and every matched end matches the last start.
    """
    cell_size = 0.999 * reach.metres / math.sqrt(len(_AXES))
    is_start = F.col("is_start")
    time = F.col("time")
    cross_period = F.col("across") == 1
    period = floor_div(time, reach.micros)
    sort_key = (
        F.when(~cross_period, time)
        .when(is_start, -time)
        .otherwise(1 - reach.micros - time)
    )
    grids = sites.select("*", F.explode(F.lit([0.0, 0.5])).alias("shift"))
    cell_sites = grids.select("*", F.explode(F.lit([0, 1])).alias("across")).select(
        F.struct(
            "kind",
            "shift",
            "across",
            (period + (cross_period & ~is_start).cast("int")).alias("period"),
            *[
                F.floor(F.col(axis) / cell_size + F.col("shift")).alias(axis)
                for axis in _AXES
            ],
        ).alias("cell"),
        "is_start",
        F.struct(sort_key.alias("place"), "node").alias("site"),
    )
    hubs = cell_sites.groupBy("cell").agg(
        F.min(F.when(~is_start, F.col("site"))).alias("first_end"),
        F.max(F.when(is_start, F.col("site"))).alias("last_start"),
    )
    joined = cell_sites.join(
        checkpoint_reliably(hubs.filter("first_end.place <= last_start.place")), "cell"
    )
    pairs = joined.selectExpr(
        "IF(is_start, first_end, site) AS end",
        "IF(is_start, site, last_start) AS start",
    )
    return pairs.filter("end.place <= start.place").selectExpr(
        "end.node AS a", "start.node AS b"
    )


def _assign_blocks(sites: DataFrame, reach: MatchThreshold) -> DataFrame:
    """Assign each start to its enclosing block, and each end to every block that may hold a match."""
    search_ranges = {
        "time": (0, reach.micros),
        **dict.fromkeys(_AXES, (reach.metres, reach.metres)),
    }
    is_end = (~F.col("is_start")).cast("int")
    for axis, (lookback, lookahead) in search_ranges.items():
        block_size = lookback + lookahead
        first_block = F.floor((F.col(axis) - is_end * lookback) / block_size)
        last_block = F.floor((F.col(axis) + is_end * lookahead) / block_size)
        sites = sites.withColumn(
            f"block_{axis}", F.explode(F.sequence(first_block, last_block))
        )
    return sites


def _match_within_tiles(
    reach: MatchThreshold, sites: pa.Table, bounds: np.ndarray
) -> pa.Table:
    """Match each tile's ends to its starts, returning an edge from each non-root site to its root."""
    is_start = sites["is_start"].to_numpy()
    time = sites["time"].to_numpy()
    position = np.column_stack([sites[axis].to_numpy() for axis in _AXES])
    end_rows = np.flatnonzero(~is_start)
    tiles = np.searchsorted(bounds, end_rows, side="right") - 1
    candidate_counts = np.add.reduceat(is_start, bounds[:-1], dtype=np.int64)[tiles]

    roots = np.arange(len(sites))
    batch_splits = (
        np.flatnonzero(np.diff(np.cumsum(candidate_counts) // _MAX_PAIRS_PER_BATCH)) + 1
    )
    for batch in np.split(np.arange(len(end_rows)), batch_splits):
        counts = candidate_counts[batch]
        end = np.repeat(end_rows[batch], counts)
        start = np.arange(len(end)) + np.repeat(
            bounds[tiles[batch] + 1] - np.cumsum(counts), counts
        )
        time_gap = time[start] - time[end]
        within_radius = (
            np.square(position[start] - position[end]).sum(axis=1) <= reach.metres**2
        )
        is_match = within_radius & (time_gap >= 0) & (time_gap < reach.micros)
        roots = min_reachable_nodes(
            len(roots), roots[end[is_match]], roots[start[is_match]]
        )[roots]
    leaves = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {"a": sites["node"].take(leaves), "b": sites["node"].take(roots[leaves])}
    )
