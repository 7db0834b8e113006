"""Connected components of a graph given as a table of edges.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014). They need a polylogarithmic number of passes and never add edges. Each task
first contracts its partition's edges locally, which resolves most small components up front.
"""

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.operators.groups import map_batches
from ridestitch.operators.lookups import salted_left_join
from ridestitch.runtime import checkpoint_reliably

_BATCHES_PER_CONTRACTION = 100


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for undirected edges (a, b). A component's id is its minimum node.

    The minimum node itself is omitted, as is any node whose only edge is a self-loop.
    """
    oriented = _orient_edges(edges, "a", "b").repartitionByRange("low")
    oriented = checkpoint_reliably(
        map_batches(oriented, _contract, oriented.schema).distinct()
    )
    while not _is_star_forest(oriented):
        oriented = checkpoint_reliably(_small_star(_large_star(oriented)))
    return oriented.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    oriented = edges.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return oriented.filter(F.col("high") != F.col("low"))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    targets = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = salted_left_join(edges, targets, "low", salt_by="high")
    return joined.select("high", F.coalesce("least", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    targets = _min_neighbours(edges)
    rewired = _orient_edges(
        salted_left_join(edges, targets, "high", salt_by="low"), "low", "least"
    )
    return rewired.union(targets).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has exactly one edge."""
    endpoints = edges.select(
        F.col("high").alias("node"), F.lit(True).alias("points")
    ).union(edges.select("low", F.lit(False)))
    nodes = endpoints.groupBy("node").agg(
        (F.max("points") & (F.count("*") > 1)).alias("tangled")
    )
    return nodes.filter("tangled").isEmpty()


def _contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract each bounded chunk of edges into stars with the same connectivity."""
    while chunk := list(islice(batches, _BATCHES_PER_CONTRACTION)):
        edges = pa.Table.from_batches(chunk)
        nodes = pc.unique(
            pa.chunked_array(edges["high"].chunks + edges["low"].chunks)
        ).sort()
        high, low = (
            pc.index_in(edges[name], nodes).to_numpy() for name in ("high", "low")
        )
        roots = min_reachable_nodes(len(nodes), high, low)
        leaves = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"high": nodes.take(leaves), "low": nodes.take(roots[leaves])}
        )


def min_reachable_nodes(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Return the minimum node reachable from each of `size` nodes via in-memory edges (src, dst)."""
    roots = np.arange(size)
    while (roots[src] != roots[dst]).any():
        edge_roots = roots[src], roots[dst]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
