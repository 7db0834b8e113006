"""A partitioned Parquet table with atomic file replacement.

Spark's dynamic partition overwrite deletes old files before the new ones are in place, and cannot
empty a partition. Instead, each write goes to new `write=<id>` directories and is committed by a
small manifest that lists the current files. If the writer fails at any point, readers see either
the old snapshot or the new one.
"""

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ridestitch.runtime import conform_to_schema, empty_dataframe, settings
from ridestitch.sinks.batches import READER_GRACE_SECONDS, BatchId
from ridestitch.sinks.folders import Folder
from ridestitch.sinks.parquet import write_parquet

Partition = dict[str, str]
PartitionFilter = Callable[[Partition], bool]

FILE_COLUMN = "_file"

_WRITE = "write"
_KEPT_LISTINGS = 5
# File creation dominates the cost of a small write to many partitions, so keep it parallel.
_SMALL_PARTITION_CONF = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"
}


def every_partition(partition: Partition) -> bool:
    """Match all partitions, selecting the whole table."""
    return True


class PartitionedTable:
    """A table at `path` that is created on first write and supports one writer at a time.

    `partition_by` maps each partition column to an expression whose values must be plain directory
    names, such as dates. The files of each write contain sorted, disjoint ranges of `cluster_by`
    and a Bloom filter for each column in `looked_up_by`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: Mapping[str, Column],
        cluster_by: Sequence[str] = (),
        looked_up_by: Sequence[str] = (),
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.folder = Folder(spark, path)
        self._partition_by = dict(partition_by)
        self._cluster_by = list(cluster_by)
        self._looked_up_by = list(looked_up_by)
        *parent_columns, leaf_column = partition_by
        self._levels = [*parent_columns, _WRITE, leaf_column]
        self._last_scan: tuple[list[str], DataFrame] | None = None
        self._listing = {"version": 0, "files": [], "batches": {}}

    def files(self, where: PartitionFilter = every_partition) -> list[str]:
        """List the current data files in the partitions matching `where`."""
        return [
            name
            for name in self._current()["files"]
            if where(parse_partition_values(name))
        ]

    def scattered_partitions(self) -> list[Partition]:
        """List fragmented partitions, which contain files from more than one write."""
        dirs_by_partition = defaultdict(set)
        for name in self.files():
            dirs_by_partition[tuple(parse_partition_values(name).items())].add(
                _parent_dir(name)
            )
        return [
            dict(partition)
            for partition, dirs in dirs_by_partition.items()
            if len(dirs) > 1
        ]

    def has(self, batch: BatchId) -> bool:
        """Return whether `batch` has already been committed."""
        return self._current()["batches"].get(batch.writer, -1) >= batch.number

    def read(self, where: PartitionFilter = every_partition) -> DataFrame:
        """Read the current snapshot with its partition columns. Later writes do not affect it."""
        return self.scan(self.files(where)).drop(FILE_COLUMN)

    def scan(self, files: list[str]) -> DataFrame:
        """Read `files` with their partition columns and each row's source file in `FILE_COLUMN`."""
        if not self._last_scan or self._last_scan[0] != files:
            self._last_scan = (files, self._scan(files))
        return self._last_scan[1]

    def append(self, rows: DataFrame, batch: BatchId | None = None) -> None:
        """Append rows to their partitions."""
        self._publish(self._write(rows), [], batch)

    def replace(
        self, where: PartitionFilter, rows: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Overwrite the partitions matching `where` with `rows`, which may be derived from them.

        Rows that belong to other partitions are appended to those partitions.
        """
        self.swap(self.files(where), rows, batch)

    def swap(
        self, files: list[str], rows: DataFrame, batch: BatchId | None = None
    ) -> None:
        """Atomically replace `files` with `rows`, which may be derived from them."""
        self._publish(self._write(rows), files, batch)
        self.folder.discard(files, READER_GRACE_SECONDS)

    def drop(self, where: PartitionFilter) -> None:
        """Drop the partitions matching `where` without reading or writing any rows."""
        if dropped := self.files(where):
            self._publish([], dropped, None)
            self.folder.discard(dropped, READER_GRACE_SECONDS)

    def unused_paths(self) -> list[str]:
        """List paths orphaned by expiry, rewrites or failed writes. Delete only while no job runs."""
        pattern = "/".join(f"{level}=*" for level in self._levels)
        current_files = set(self.files())
        orphan_dirs = set(self.folder.glob(pattern)) - set(
            map(_parent_dir, current_files)
        )
        orphan_files = set(self.folder.glob(f"{pattern}/part-*")) - current_files
        unused = orphan_dirs | {
            name for name in orphan_files if _parent_dir(name) not in orphan_dirs
        }
        return [f"{self.folder.path}/{name}" for name in sorted(unused)]

    def _scan(self, files: list[str]) -> DataFrame:
        empty_df = empty_dataframe(self.spark, self.schema).withColumns(
            self._partition_by
        )
        if not files:
            return empty_df.withColumn(FILE_COLUMN, F.lit(None).cast("string"))
        reader = self.spark.read.schema(empty_df.schema).option(
            "basePath", self.folder.path
        )
        with self.listing_by_core():
            df = reader.parquet(*[f"{self.folder.path}/{name}" for name in files])
        relative_path = F.substring_index(
            "_metadata.file_path", "/", -len(self._levels) - 1
        )
        return df.select(*empty_df.columns, relative_path.alias(FILE_COLUMN))

    def _write(self, rows: DataFrame) -> list[str]:
        write_id = f"w{uuid.uuid4().hex[:12]}"
        rows = conform_to_schema(rows, self.schema)
        rows = rows.withColumns({**self._partition_by, _WRITE: F.lit(write_id)})
        if self._cluster_by:
            rows = rows.repartitionByRange(*self._partition_by, *self._cluster_by)
            rows = rows.sortWithinPartitions(*self._levels, *self._cluster_by)
        # After a write, Spark refreshes the file listing of any cached scan of this table.
        with settings(rows.sparkSession, _SMALL_PARTITION_CONF), self.listing_by_core():
            write_parquet(
                rows, self.folder.path, self._levels, True, indexed=self._looked_up_by
            )
        pattern = "/".join(
            f"{level}={write_id if level == _WRITE else '*'}" for level in self._levels
        )
        written_files = self.folder.glob(f"{pattern}/part-*")
        self.folder.claim(written_files)
        return written_files

    def listing_by_core(self) -> AbstractContextManager:
        """Temporarily run partition discovery with one task per core, not one per directory."""
        conf_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        return settings(
            self.spark, {conf_key: str(self.spark.sparkContext.defaultParallelism)}
        )

    def _publish(
        self, added: list[str], dropped: list[str], batch: BatchId | None
    ) -> None:
        previous = self._current()
        manifest = {
            "version": previous["version"] + 1,
            "files": sorted(set(previous["files"]) - set(dropped) | set(added)),
            "batches": previous["batches"]
            | ({batch.writer: batch.number} if batch else {}),
        }
        self.folder.create_text(
            _manifest_path(manifest["version"]), json.dumps(manifest)
        )
        self._listing = manifest
        self.folder.claim([_manifest_path(manifest["version"])])
        self.folder.discard([_manifest_path(manifest["version"] - _KEPT_LISTINGS)])

    def _current(self) -> dict:
        latest_path = max(
            self.folder.glob("_versions/*.json"), default=_manifest_path(0)
        )
        if latest_path != _manifest_path(self._listing["version"]):
            self._listing = json.loads(self.folder.read_text(latest_path))
        return self._listing


def _manifest_path(version: int) -> str:
    return f"_versions/{version:012d}.json"


def parse_partition_values(file: str) -> Partition:
    """Parse the partition column values from a data file's relative path."""
    levels = (level.split("=", 1) for level in _parent_dir(file).split("/"))
    return {name: value for name, value in levels if name != _WRITE}


def _parent_dir(file: str) -> str:
    return file.rpartition("/")[0]
