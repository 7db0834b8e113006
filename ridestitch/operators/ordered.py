"""Window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task. Here each key is split along its sort order
into *slices*. Windows run within a slice, and values from beyond its boundaries are joined in from
a table with one row per slice. The results match those of the standard window for any slicing.
"""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ridestitch.config import HOUR
from ridestitch.functions.clock import floor_to
from ridestitch.runtime import MEGABYTE, estimate_size_bytes

SLICE_COLUMN = "slice"
FIRST_SLICE = -(2**63)
ROWS_PER_SLICE = 200_000

_SAMPLES_PER_SLICE = 100
_MAX_HOT_KEYS = 256
_PERIODS_PER_KEY = 16
_TOO_SMALL_TO_PROFILE = 16 * MEGABYTE
_PERIODS_BY_KEY_SCHEMA = (
    "array<struct<key: bigint, periods: array<struct<start: bigint, width: bigint>>>>"
)


def build_time_slice_column(
    rows: DataFrame, keys: Sequence[str], time: str, width: int = HOUR
) -> Column:
    """Build a slice column for `rows`, or rows derived from them, when ordered by `time`.

    Slices are `width` microseconds long. Large inputs are sampled to detect hot keys, whose slices
    are narrowed to about `ROWS_PER_SLICE` rows each. This affects only load balancing, never the
    results.
    """
    micros = F.unix_micros(time)
    key = F.xxhash64(F.lit(0), *keys)
    default_slice = floor_to(micros, width)
    is_large = estimate_size_bytes(rows) > _TOO_SMALL_TO_PROFILE
    hot_keys = _find_hot_keys(rows, key, micros, width) if is_large else []
    if not hot_keys:
        return default_slice.alias(SLICE_COLUMN)
    periods = F.map_from_entries(
        F.from_json(F.lit(json.dumps(hot_keys)), _PERIODS_BY_KEY_SCHEMA)
    )[key]
    started_periods = F.filter(
        periods, lambda period, i: (i == 0) | (period["start"] <= micros)
    )
    # The single-element array binds the row's period to a variable, so it is looked up only once.
    hot_key_slice = F.transform(
        F.slice(started_periods, -1, 1),
        lambda period: F.greatest(floor_to(micros, period["width"]), period["start"]),
    )
    return F.coalesce(hot_key_slice[0], default_slice).alias(SLICE_COLUMN)


def _find_hot_keys(
    rows: DataFrame, key: Column, micros: Column, width: int
) -> list[dict]:
    """Return the keys that would exceed the target slice size, with a slice width per time period.

    Periods are bounded by quantiles of the key's timestamps, so bursts get narrower slices.
    """
    fraction = min(1.0, _SAMPLES_PER_SLICE / ROWS_PER_SLICE)
    quantiles = [i / _PERIODS_PER_KEY for i in range(_PERIODS_PER_KEY + 1)]
    top_keys = (
        rows.select(key.alias("key"), micros.alias("micros"))
        .sample(fraction, seed=0)
        .groupBy("key")
        .agg(
            (F.count("*") / fraction / ROWS_PER_SLICE).alias("slices"),
            F.percentile_approx("micros", quantiles, 1000).alias("bounds"),
        )
        .filter(F.col("slices") > 1)
        .orderBy(F.desc("slices"))
        .take(_MAX_HOT_KEYS)
    )

    def build_period(start: int, end: int, num_slices: float) -> dict:
        target_width = int((end - start) * _PERIODS_PER_KEY / num_slices)
        return {"start": start, "width": max(1, min(width, target_width))}

    profiles = [
        {
            "key": row.key,
            "periods": [
                build_period(*bounds, row.slices) for bounds in pairwise(row.bounds)
            ],
        }
        for row in top_keys
    ]
    return [
        profile
        for profile in profiles
        if any(p["width"] < width for p in profile["periods"])
    ]


def slice_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    """Return a window partitioned by `keys` and slice, and sorted by `order`."""
    return Window.partitionBy(*keys, SLICE_COLUMN).orderBy(*order)


def with_lag_lead(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    directions: Sequence[str] = ("previous",),
) -> DataFrame:
    """Add the struct columns named in `directions`: the key's `previous` and `next` row, or null.

    `rows` must have a slice column that is non-decreasing in `order`. The result is partitioned by
    key and slice, so further windows and aggregates over those need no shuffle.
    """
    value_cols = [
        name for name in rows.columns if name not in (*keys, SLICE_COLUMN, *order)
    ]
    row_struct = F.struct(*order, *value_cols)
    boundary_fns = {"previous": F.max, "next": F.min}
    shift_fns = {"previous": F.lag, "next": F.lead}
    key_window = Window.partitionBy(*keys).orderBy(SLICE_COLUMN)

    rows = rows.repartition(*keys, SLICE_COLUMN)
    cross_slice = (
        rows.groupBy(*keys, SLICE_COLUMN)
        .agg(*[boundary_fns[name](row_struct).alias(name) for name in directions])
        .withColumns(
            {name: shift_fns[name](name).over(key_window) for name in directions}
        )
    )
    within_slice = rows.withColumns(
        {
            name: shift_fns[name](row_struct).over(slice_window(keys, order))
            for name in directions
        }
    )
    return _combine_across_slices(
        within_slice, cross_slice, keys, dict.fromkeys(directions, F.coalesce)
    )


@dataclass(frozen=True)
class RunningAggregate:
    """The 'sum', 'min' or 'max' of `value` over a key's preceding rows (following rows if `later`).

    With `skip_ties`, rows tied with the current row are excluded; order by a single integer column.
    """

    kind: str
    value: Column
    later: bool = False
    skip_ties: bool = False

    def total(self, values: Column) -> Column:
        """Return the aggregate expression without a window."""
        return {"sum": F.sum, "min": F.min, "max": F.max}[self.kind](values)

    def over(self, values: Column, keys: Sequence[str], order: Sequence[str]) -> Column:
        """Return the aggregate as a window function that excludes the current row."""
        direction = F.desc if self.later else F.asc
        window = Window.partitionBy(*keys).orderBy(*map(direction, order))
        frame = window.rangeBetween if self.skip_ties else window.rowsBetween
        return self.total(values).over(frame(Window.unboundedPreceding, -1))

    def add(self, left: Column, right: Column) -> Column:
        """Combine two partial aggregates, either of which may be null."""
        if self.kind == "sum":
            return F.zeroifnull(left) + F.zeroifnull(right)
        return (F.least if self.kind == "min" else F.greatest)(left, right)


def with_running_aggregates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **aggs: RunningAggregate
) -> DataFrame:
    """Add running aggregates per key. Over an empty frame, sum is 0 and min and max are null.

    `rows` must have a slice column that is non-decreasing in `order`. With no `keys` the aggregates
    run over the whole table.
    """
    cross_slice = (
        rows.groupBy(*keys, SLICE_COLUMN)
        .agg(*[agg.total(agg.value).alias(name) for name, agg in aggs.items()])
        .withColumns(
            {
                name: agg.over(F.col(name), keys, [SLICE_COLUMN])
                for name, agg in aggs.items()
            }
        )
    )
    within_slice = rows.withColumns(
        {
            name: agg.over(agg.value, [*keys, SLICE_COLUMN], order)
            for name, agg in aggs.items()
        }
    )
    return _combine_across_slices(
        within_slice, cross_slice, keys, {name: agg.add for name, agg in aggs.items()}
    )


def _combine_across_slices(
    within_slice: DataFrame,
    cross_slice: DataFrame,
    keys: Sequence[str],
    combiners: dict[str, Callable[[Column, Column], Column]],
) -> DataFrame:
    """Combine columns computed within each slice with the same-named columns from other slices."""
    # The generator stops the join's null checks from being pushed down only this branch. Both
    # branches then share the same subplan, so Spark runs its shuffles only once.
    entry = F.struct(*keys, SLICE_COLUMN, F.struct(*combiners).alias("_across"))
    carryover = cross_slice.dropna(how="all", subset=list(combiners)).select(
        F.inline(F.array(entry))
    )
    combined = {
        name: fn(F.col(name), F.col("_across")[name]) for name, fn in combiners.items()
    }
    return (
        within_slice.join(carryover, [*keys, SLICE_COLUMN], "left")
        .withColumns(combined)
        .drop("_across")
    )
