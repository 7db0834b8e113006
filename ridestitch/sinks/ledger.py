"""A session summary table that is updated incrementally, without reprocessing past events."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestitch.config import DAY
from ridestitch.functions.clock import floor_div
from ridestitch.operators.sessions import SUMMARY_AGGREGATIONS, SUMMARY_SCHEMA
from ridestitch.operators.spans import Aggregations, merge_spans
from ridestitch.runtime import persisted
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.partitioned import FILE_COLUMN, Partition, PartitionedTable

OnChange = Callable[[DataFrame, DataFrame], None]
"""Callback that receives the stored sessions about to be replaced and their replacements."""


class SessionSummaryStore:
    """Stores mergeable session summaries, which stay open to updates indefinitely.

    The table is partitioned by the first and last day of each span, in days since 1970-01-01.
    Overlapping spans share a day, so the days of new events are enough to prune partitions.
    Files are clustered by end time, which colocates active rides in the most recent files.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType = SUMMARY_SCHEMA,
        aggregations: Aggregations = SUMMARY_AGGREGATIONS,
    ) -> None:
        self.table = PartitionedTable(
            spark, path, schema, _day_partition_columns(), cluster_by=["last_ts"]
        )
        self._measures = aggregations

    def read(self) -> DataFrame:
        """Return all session summaries."""
        return self.table.read()

    def merge(
        self, spans: DataFrame, batch: BatchId, on_change: OnChange | None = None
    ) -> None:
        """Create, extend or combine sessions from new spans, unless `batch` is already committed.

        Only sessions that overlap the new time range of the same ride are merged again, and only
        the files containing them are rewritten. `on_change` is called before the write.
        """
        if self.table.has(batch):
            return
        with (
            persisted(merge_spans(spans, ["ride_id"], self._measures)) as new_spans,
            persisted(self._touched_by(new_spans)) as affected,
        ):
            files = sorted(
                row[FILE_COLUMN]
                for row in affected.select(FILE_COLUMN).distinct().collect()
            )
            combined = new_spans.union(affected.select(*new_spans.columns))
            with persisted(
                merge_spans(combined, ["ride_id"], self._measures)
            ) as merged:
                if on_change:
                    on_change(affected, merged)
                unchanged = self.table.scan(files).join(
                    affected, ["ride_id", "last_ts"], "left_anti"
                )
                self.table.swap(
                    files, merged.union(unchanged.select(*merged.columns)), batch
                )

    def _touched_by(self, new_spans: DataFrame) -> DataFrame:
        day_ranges = (
            new_spans.select(*_day_partition_columns().values()).distinct().collect()
        )

        def is_affected(partition: Partition) -> bool:
            start, end = map(int, partition.values())
            return any(first <= end and start <= last for first, last in day_ranges)

        ride_bounds = new_spans.groupBy(F.col("ride_id").alias("ride")).agg(
            F.min("reach").alias("since"), F.max("last_ts").alias("until")
        )
        overlaps = F.expr("ride_id = ride AND last_ts > since AND reach < until")
        return self.table.scan(self.table.files(is_affected)).join(
            ride_bounds, overlaps, "left_semi"
        )


def _day_partition_columns() -> dict[str, Column]:
    bounds = {"first_day": "reach", "last_day": "last_ts"}
    return {name: floor_div(F.col(bound), DAY) for name, bound in bounds.items()}
