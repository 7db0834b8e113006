"""Dead-letter table for rejected messages."""

from collections import Counter
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.functions.clock import utc_date
from ridestitch.schemas import PARSING_ERROR_SCHEMA, TIMESTAMP, record
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.catalog import Catalog, CatalogEntry
from ridestitch.sinks.partitioned import (
    PartitionedTable,
    every_partition,
    parse_partition_values,
)

_DESCRIPTION = (
    "The messages that could not be parsed, each with its text, a reason and its time."
)


class ErrorTable:
    """The append-only table `name` in the dataset at `root`, partitioned by ingestion day.

    `ingested_at` defaults to the write time if the input does not have that column.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str = "errors",
        catalog: Catalog | None = None,
    ) -> None:
        schema = record(PARSING_ERROR_SCHEMA, ingested_at=TIMESTAMP)
        partition_by = {"ingest_day": utc_date("ingested_at")}
        self.name = name
        self.storage = PartitionedTable(spark, f"{root}/{name}", schema, partition_by)
        self._catalog = catalog

    def read(self) -> DataFrame:
        """Return the rejected messages from all partitions."""
        return self.storage.read().select(*PARSING_ERROR_SCHEMA.names)

    def files_per_day(self) -> Counter[date]:
        """Count the data files in each daily partition."""
        days = [
            parse_partition_values(file)["ingest_day"] for file in self.storage.files()
        ]
        return Counter(map(date.fromisoformat, days))

    def append(self, errors: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows, skipping an already committed batch even if it has since been compacted."""
        if not (batch_id and self.storage.has(batch_id)):
            self.storage.append(_with_ingested_at(errors), batch_id)
        self.publish()

    def overwrite(self, errors: DataFrame) -> None:
        """Replace all rows."""
        self.storage.replace(every_partition, _with_ingested_at(errors))
        self.publish()

    def compact(self, cutoff_date: date) -> None:
        """Atomically compact each daily partition before `cutoff_date` into fewer files."""
        partitions_to_compact = [
            partition
            for partition in self.storage.scattered_partitions()
            if date.fromisoformat(partition["ingest_day"]) < cutoff_date
        ]
        if partitions_to_compact:
            df = self.storage.read(partitions_to_compact.__contains__).hint(
                "rebalance", "ingest_day"
            )
            self.storage.replace(partitions_to_compact.__contains__, df)
            self.publish()

    def publish(self) -> None:
        """Point the table's view at its current files, if a catalog is configured."""
        if self._catalog:
            entry = CatalogEntry(_DESCRIPTION, self.storage.files())
            self._catalog.publish(self.storage, {self.name: entry})


def _with_ingested_at(errors: DataFrame) -> DataFrame:
    ingested_at = (
        F.col("ingested_at")
        if "ingested_at" in errors.columns
        else F.current_timestamp()
    )
    return errors.select(
        *PARSING_ERROR_SCHEMA.names, ingested_at.alias("ingested_at")
    ).hint("rebalance")
