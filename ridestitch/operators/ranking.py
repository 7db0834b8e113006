"""Deduplicate by key. Each map task shuffles at most one row per key, so hot keys cause no skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def deduplicate_by_max(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the maximum `rank` for each key."""
    return _deduplicate_by_rank(df, keys, rank, F.max_by)


def deduplicate_by_min(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the minimum `rank` for each key."""
    return _deduplicate_by_rank(df, keys, rank, F.min_by)


def first_deliveries(deliveries: DataFrame, *columns: str) -> DataFrame:
    """Return `message_id`, `received_at` and `columns` for each message's earliest delivery."""
    projected = deliveries.select("message_id", "received_at", *columns)
    return deduplicate_by_min(projected, ["message_id"], F.col("received_at"))


def filter_first_deliveries(
    deliveries: DataFrame, condition: Column, *columns: str
) -> DataFrame:
    """Return the `first_deliveries` that satisfy a highly selective `condition`.

    The filter cannot simply run before deduplication, because a redelivery may differ from the
    original. For non-matching rows, though, only the id and arrival time need to be shuffled.
    """
    matching_ids = (
        deliveries.groupBy("message_id")
        .agg(F.min_by(condition, "received_at").alias("_wanted"))
        .filter("_wanted")
    )
    candidates = first_deliveries(deliveries.filter(condition), *columns)
    return candidates.join(matching_ids, "message_id", "left_semi")


def _deduplicate_by_rank(
    df: DataFrame,
    keys: Sequence[str],
    rank: Column,
    agg_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    value_struct = F.struct(*[name for name in df.columns if name not in keys])
    deduplicated = df.groupBy(*keys).agg(agg_fn(value_struct, rank).alias("_kept"))
    return deduplicated.select(*keys, "_kept.*").select(*df.columns)
