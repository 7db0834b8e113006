"""Find contiguous areas of any shape with high pickup density."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.functions.geo import grid_index
from ridestitch.operators.components import connected_components
from ridestitch.runtime import checkpoint_reliably

# A cell's id is row * _ROW_STRIDE + column, so ids sort in (row, column) order.
_ROW_STRIDE = 2**32
_FORWARD_NEIGHBOUR_OFFSETS = [1, _ROW_STRIDE - 1, _ROW_STRIDE, _ROW_STRIDE + 1]


def find_hotspots(pickups: DataFrame, cells_per_degree: int = 1000) -> DataFrame:
    """Return each cell with more pickups than the mean non-empty cell, with its hotspot's totals.

    Dense cells that share a side or a corner form a hotspot, identified by its minimum cell.
    """
    cells = checkpoint_reliably(
        pickups.groupBy(
            grid_index("latitude", cells_per_degree).alias("cell_row"),
            grid_index("longitude", cells_per_degree).alias("cell_col"),
        ).agg(F.count("*").alias("pickups"))
    )
    dense = cells.filter(F.col("pickups") > cells.agg(F.avg("pickups")).scalar())
    dense = dense.withColumn(
        "node", F.col("cell_row") * _ROW_STRIDE + F.col("cell_col")
    )
    edges = (
        dense.select(
            F.col("node").alias("a"),
            F.explode(F.lit(_FORWARD_NEIGHBOUR_OFFSETS)).alias("step"),
        )
        .select("a", (F.col("a") + F.col("step")).alias("b"))
        .join(dense.select(F.col("node").alias("b")), "b", "left_semi")
    )
    labelled = dense.join(connected_components(edges), "node", "left")
    labelled = labelled.withColumn("component", F.coalesce("component", "node"))
    hotspots = labelled.groupBy("component").agg(
        F.min_by("cell_row", "node").alias("hotspot_row"),
        F.min_by("cell_col", "node").alias("hotspot_col"),
        F.count("*").alias("hotspot_cells"),
        F.sum("pickups").alias("hotspot_pickups"),
    )
    return labelled.join(hotspots, "component").drop("component", "node")
