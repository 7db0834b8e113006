"""Apply a sequential or NumPy function to sorted groups, many groups per call."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

import ridestitch

BatchStep = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]
GroupStep = Callable[[pa.Table, np.ndarray], pa.Table]
"""Receives complete groups and their bounds: group i is rows [bounds[i], bounds[i + 1])."""


def map_batches(df: DataFrame, func: BatchStep, schema: StructType) -> DataFrame:
    """Run `mapInArrow` with `func` pickled by value, so executors do not need this package."""
    cloudpickle.register_pickle_by_value(ridestitch)
    return df.mapInArrow(func, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupStep,
    schema: StructType,
) -> DataFrame:
    """Repartition by `keys`, which must not be null, sort each group by `order` and apply `func`.

    `applyInPandas` costs a round trip per group, which dominates when groups are single rides. Here
    a call covers an Arrow batch. Each group is held in memory, so the keys must bound its size.
    """
    return map_sorted_groups(df.repartition(*keys), keys, order, func, schema)


def map_sorted_groups(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    func: GroupStep,
    schema: StructType,
) -> DataFrame:
    """Run `map_groups` without the shuffle, for rows already partitioned by a window on `keys`."""

    def apply_to_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _align_batches_to_groups(batches, keys):
            yield from func(table, _group_bounds(table, keys)).to_batches()

    return map_batches(df.sortWithinPartitions(*keys, *order), apply_to_groups, schema)


def _align_batches_to_groups(
    batches: Iterator[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.Table]:
    """Rebatch sorted input so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = _group_bounds(batch, keys)[-2]
        if last_group_start > 0:
            yield pa.Table.from_batches(
                [*buffered, batch[:last_group_start]]
            ).combine_chunks()
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.Table.from_batches(buffered).combine_chunks()


def _group_bounds(rows: pa.Table | pa.RecordBatch, keys: Sequence[str]) -> np.ndarray:
    key_changed = np.zeros(len(rows) - 1, dtype=bool)
    for key in keys:
        key_changed |= pc.not_equal(rows[key][1:], rows[key][:-1]).to_numpy(
            zero_copy_only=False
        )
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [len(rows)]])
