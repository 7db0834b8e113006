"""A plain Parquet table that supports exactly-once writes from `foreachBatch`.

Each batch is written to a staging directory, then committed by renaming it to a directory named
after the batch ID. A micro-batch replayed after a restart is skipped if its directory exists. Like
Spark's streaming checkpoints, this requires a file system with atomic renames.
"""

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridestitch.runtime import conform_to_schema, empty_dataframe
from ridestitch.sinks.folders import Folder, new_staging_name
from ridestitch.sinks.parquet import write_parquet

# Grace period during which running queries can still read superseded files.
READER_GRACE_SECONDS = 3600


class BatchId(NamedTuple):
    """Identifies a write, such as a micro-batch. Numbers increase monotonically per writer."""

    writer: str
    number: int = 0

    def __str__(self) -> str:
        return f"{self.writer}-{self.number}"


class BatchTable:
    """A table stored under <path>/generation=<latest>/batch=*, created on the first write.

    An overwrite starts a new generation, so existing rows stay readable until it commits.
    Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        grace_seconds: float = READER_GRACE_SECONDS,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._grace_seconds = grace_seconds

    def read(self) -> DataFrame:
        """Return a snapshot of the table. Later writes do not affect the result."""
        generation = self._generation()
        if not self.folder.exists(generation):
            return empty_dataframe(self.spark, self.schema)
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.folder.path}/{generation}"
        )
        return df.drop("batch")

    def batches(self) -> list[str]:
        """List the batch names in the current generation."""
        batch_dirs = self.folder.glob(f"{self._generation()}/batch=*")
        return [batch_dir.partition("/batch=")[2] for batch_dir in batch_dirs]

    def has(self, batch_id: BatchId) -> bool:
        """Return whether the table contains the given batch."""
        return self.folder.exists(f"{self._generation()}/batch={batch_id}")

    def append(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Append rows unless the batch is already in the table. Existing rows are not modified."""
        batch_id = batch_id or BatchId(uuid.uuid4().hex)
        staging_dir = new_staging_name()
        if self.has(batch_id):
            return
        staging_path = f"{self.folder.path}/{staging_dir}"
        write_parquet(conform_to_schema(df, self.schema), staging_path)
        if self.spark.read.schema(self.schema).parquet(staging_path).isEmpty():
            # Otherwise an idle stream would leave a directory with an empty file on every trigger.
            self.folder.claim([staging_dir])
            self.folder.discard([staging_dir])
        else:
            self.folder.rename(staging_dir, f"{self._generation()}/batch={batch_id}")

    def overwrite(self, df: DataFrame, batch_id: BatchId | None = None) -> None:
        """Replace all rows. `df` may be derived from the table itself."""
        batch_id = batch_id or BatchId(uuid.uuid4().hex)
        staging_dir = new_staging_name()
        write_parquet(
            conform_to_schema(df, self.schema),
            f"{self.folder.path}/{staging_dir}/batch={batch_id}",
        )
        self._start_generation(staging_dir)

    def clear(self) -> None:
        """Truncate the table."""
        if self.batches():
            staging_dir = new_staging_name()
            self.folder.create_folder(staging_dir)
            self._start_generation(staging_dir)

    def unused_paths(self) -> list[str]:
        """List paths orphaned by overwrites and failed writes; safe to delete when no job runs."""
        orphaned = self.folder.glob("_draft-*") + self.folder.glob("generation=*")[:-1]
        return [f"{self.folder.path}/{name}" for name in orphaned]

    def _generation(self, ahead: int = 0) -> str:
        generations = [
            int(name.partition("=")[2]) for name in self.folder.glob("generation=*")
        ]
        return f"generation={max(generations, default=0) + ahead:09d}"

    def _start_generation(self, staging_dir: str) -> None:
        old_generation = self._generation()
        new_generation = self._generation(ahead=1)
        self.folder.rename(staging_dir, new_generation)
        self.folder.claim([new_generation])
        self.folder.discard([old_generation], self._grace_seconds)
