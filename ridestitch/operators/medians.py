"""Compute exact medians without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.config import SECOND
from ridestitch.functions.clock import floor_div


def compute_median_bounds(
    counts: DataFrame, keys: Sequence[str], value: str, weight: str, band_width: int
) -> DataFrame:
    """Return `lower_middle` and `upper_middle` of an integer column per key; equal for odd counts.

    `counts` has one row per key and `value`, with its frequency in `weight`. A histogram with bands
    of `band_width` locates the band containing the median, and only the values in that band, at
    most `band_width` of them, are sorted.
    """
    counts = counts.withColumn("_band", floor_div(F.col(value), band_width))
    key_window = Window.partitionBy(*keys)
    total = F.sum("_size").over(key_window)
    median_bands = (
        counts.groupBy(*keys, "_band")
        .agg(F.sum(weight).alias("_size"))
        .withColumn(
            "_below", F.sum("_size").over(key_window.orderBy("_band")) - F.col("_size")
        )
        .withColumn("_lower", floor_div(total + 1, 2) - F.col("_below"))
        .withColumn("_upper", floor_div(total + 2, 2) - F.col("_below"))
        .filter((F.col("_lower") <= F.col("_size")) & (F.col("_upper") >= 1))
    )
    cumulative_count = F.sum(weight).over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    return (
        counts.join(median_bands, [*keys, "_band"])
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_reached") >= F.col("_lower"), F.col(value))).alias(
                "lower_middle"
            ),
            F.min(F.when(F.col("_reached") >= F.col("_upper"), F.col(value))).alias(
                "upper_middle"
            ),
        )
    )


def median_seconds(
    df: DataFrame, keys: Sequence[str], micros: Column, weight: str | None = None
) -> DataFrame:
    """Compute `median_seconds` per key from durations in microseconds, ignoring nulls.

    Each row counts once, unless `weight` names a frequency column.
    """
    frequency = (F.sum(weight) if weight else F.count("*")).alias("count")
    counts = (
        df.groupBy(*keys, micros.alias("micros")).agg(frequency).dropna(subset="micros")
    )
    bounds = compute_median_bounds(
        counts, keys, "micros", weight="count", band_width=SECOND
    )
    median = (F.col("lower_middle") + F.col("upper_middle")) / (2 * SECOND)
    return bounds.select(*keys, median.alias("median_seconds"))
