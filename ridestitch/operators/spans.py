"""Merge overlapping time spans per key. All sessionization in the library is built on this.

Each row is the half-open interval (`reach`, `last_ts`] in microseconds. An event at `ts` merges with
anything less than one gap before it, so its span is (ts - gap, ts]. A session is a maximal union of
overlapping spans; spans that are only adjacent are not merged. A merged row is itself a span, so
stored sessions, partial sessions and raw events give the same result in any merge order or grouping.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Aggregations = Mapping[str, Callable[[str], Column]]
"""Maps each column to an aggregate that can also merge partial results, such as min, max or sum."""

_BOUND_AGGREGATIONS: Aggregations = {"reach": F.min, "last_ts": F.max}


def merge_spans(
    spans: DataFrame,
    keys: Sequence[str],
    aggregations: Aggregations,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return one row per key and maximal run of overlapping spans, applying `aggregations` per run.

    Spans that share an anchor point are pre-aggregated with a map-side combine. The per-key sort
    then handles about one row per gap-length interval of the key's lifetime, regardless of how many
    events the key has.

    If `num_partitions` is set, both steps use that many partitions instead of letting Spark size
    them by compressed bytes. This skips the map-side combine, which would sort an entire input
    split. Hot keys are still distributed across partitions by anchor point.
    """

    def maybe_repartition(df: DataFrame, *columns: str) -> DataFrame:
        return df.repartition(num_partitions, *columns) if num_partitions else df

    agg_exprs = build_span_aggregates(aggregations)
    anchored = maybe_repartition(
        spans.withColumn("_anchor", _anchor()), *keys, "_anchor"
    )
    pre_aggregated = maybe_repartition(
        anchored.groupBy(*keys, "_anchor").agg(*agg_exprs), *keys
    )

    key_window = Window.partitionBy(*keys).orderBy("reach", "_anchor")
    prev_max_ts = F.max("last_ts").over(
        key_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    run_id = F.count_if("_starts").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        pre_aggregated.withColumn("_starts", F.col("reach") >= prev_max_ts)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
        .agg(*agg_exprs)
        .drop("_run")
    )


def build_span_aggregates(aggregations: Aggregations) -> list[Column]:
    """Build the aggregate expressions that merge a group of connected spans into one."""
    return [
        agg_fn(name).alias(name)
        for name, agg_fn in {**_BOUND_AGGREGATIONS, **aggregations}.items()
    ]


def _anchor() -> Column:
    """Return the value in the span with the most trailing zero bits.

    Nearby spans of any length tend to share this value. Any point in the span is a valid anchor, so
    `greatest` is enough to guard against rounding errors in the logarithm.
    """
    reach, last_ts = F.col("reach"), F.col("last_ts")
    num_low_bits = F.log2(reach.bitwiseXOR(last_ts)).cast("int")
    mask = F.call_function("shiftleft", F.lit(-1).cast("bigint"), num_low_bits)
    return F.greatest(last_ts.bitwiseAND(mask), reach + 1)
