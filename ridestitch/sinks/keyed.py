"""Primary key upserts, implemented with joins and aggregations over Parquet."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestitch.operators.ranking import deduplicate_by_max
from ridestitch.runtime import persisted
from ridestitch.sinks.partitioned import FILE_COLUMN, PartitionedTable, every_partition


class UpsertTable(PartitionedTable):
    """A table that keeps only the row with the highest `rank` for each key.

    Upserts are therefore idempotent and order-independent. `routed_by` lists the partition columns
    derived from the key alone, which are used for partition pruning during key lookups.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        rank: Column,
        partition_by: Mapping[str, Column],
        routed_by: Sequence[str] = (),
    ) -> None:
        super().__init__(
            spark, path, schema, partition_by, cluster_by=keys, looked_up_by=keys
        )
        self._keys = list(keys)
        self._rank = rank
        self._routes = {name: partition_by[name].cast("string") for name in routed_by}

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys, replace lower-ranked existing rows and ignore stale updates.

        Only files that contain a replaced row are rewritten.
        """
        if not self.files():
            self.overwrite(df)
            return
        with persisted(self._best(df)) as source_df, persisted(
            self._winners(source_df)
        ) as upserts_df:
            affected_files = {
                row[FILE_COLUMN]
                for row in upserts_df.select(FILE_COLUMN).distinct().collect()
            }
            if affected_files:
                files_to_rewrite = sorted(affected_files - {None})
                unchanged_df = self.scan(files_to_rewrite).join(
                    upserts_df, self._keys, "left_anti"
                )
                self.swap(
                    files_to_rewrite,
                    unchanged_df.unionByName(upserts_df, allowMissingColumns=True),
                )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the table with the top-ranked row for each key in `df`."""
        self.replace(every_partition, self._best(df))

    def rivals(self, source_df: DataFrame) -> DataFrame:
        """Return the existing rows whose keys appear in `source_df`, each with its data file.

        Collecting the routing values materializes the cached `source_df`, so Spark plans the join
        with its actual size. A small batch's keys are broadcast, so no existing rows are shuffled.
        """
        routing_values = {
            tuple(row)
            for row in source_df.select(*self._routes.values()).distinct().collect()
        }
        files = self.files(
            lambda partition: tuple(map(partition.get, self._routes)) in routing_values
        )
        return self.scan(files).join(
            source_df.select(*self._keys), self._keys, "left_semi"
        )

    def _winners(self, source_df: DataFrame) -> DataFrame:
        """Return the source rows to apply, each with the file of the row it replaces, if any."""
        existing_df = self.rivals(source_df).select(
            *self._keys, self._rank.alias("_to_beat"), FILE_COLUMN
        )
        joined_df = source_df.join(existing_df, self._keys, "left")
        return joined_df.filter(
            F.isnull(FILE_COLUMN) | (self._rank > F.col("_to_beat"))
        ).drop("_to_beat")

    def _best(self, df: DataFrame) -> DataFrame:
        return deduplicate_by_max(df.select(*self.schema.names), self._keys, self._rank)
