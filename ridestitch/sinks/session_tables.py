"""The session sink, sharded into tables by the first character of the session id."""

import json
import re
from collections import defaultdict
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.config import RETENTION_DAYS
from ridestitch.functions.clock import utc_date
from ridestitch.functions.versions import has_key, write_rank
from ridestitch.schemas import SESSION_CHANGE_SCHEMA
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.catalog import Catalog, CatalogEntry
from ridestitch.sinks.keyed import UpsertTable
from ridestitch.sinks.partitioned import parse_partition_values

IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")

_DEFINITION_FILE = "_table.json"
_PUBLISHED_COLUMNS = ("ingest_day", *SESSION_CHANGE_SCHEMA.names)


def table_folder(prefix: str = "sessions") -> Column:
    """Return a row's destination directory, e.g. sessions_a for "a" and sessions_x43 for "C".

    Ids may begin with any character. Anything outside [a-z0-9] is hex-encoded as UTF-8 to keep
    tables distinct on file systems that are case-insensitive or do not support the character.
    """
    first_char = F.substring("session_id", 1, 1)
    escaped = F.concat(F.lit("x"), F.lower(F.hex(first_char)))
    return F.concat(
        F.lit(f"{prefix}_"),
        F.when(first_char.rlike("[a-z0-9]"), first_char).otherwise(escaped),
    )


def _table_name(prefix: str) -> Column:
    """Decode the table name from the `table` partition column, reversing `table_folder`."""
    suffix = F.substr("table", F.lit(len(prefix) + 2))
    unescaped = F.unhex(F.substr(suffix, F.lit(2))).cast("string")
    first_char = F.when(F.length(suffix) == 1, suffix).otherwise(unescaped)
    return F.concat(F.lit(f"{prefix}_"), first_char)


class SessionTables:
    """The `<prefix>_<first character>` tables of the dataset at `root`, written in one Spark job.

    Each table is created on first write, keyed and clustered by session_id, and partitioned by
    ingestion day. Rows with an empty session_id cannot be routed and are quarantined in
    `unroutable`. If a `catalog` is given, each table is registered under its directory name.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        prefix: str = "sessions",
        retention_days: int = RETENTION_DAYS,
        catalog: Catalog | None = None,
    ) -> None:
        if not IDENTIFIER_PATTERN.fullmatch(prefix):
            raise ValueError(f"not a table name: {prefix!r}")
        self.prefix = prefix
        self.retention_days = retention_days
        self.storage = UpsertTable(
            spark,
            f"{root}/{prefix}",
            SESSION_CHANGE_SCHEMA,
            keys=["session_id"],
            rank=write_rank(),
            partition_by={
                "table": table_folder(prefix),
                "ingest_day": utc_date("ingested_at"),
            },
            routed_by=["table"],
        )
        self.unroutable = BatchTable(
            spark, f"{root}/{prefix}/unroutable", SESSION_CHANGE_SCHEMA
        )
        self._folder = self.storage.folder
        self._catalog = catalog
        self._defined = {table["folder"] for table in self.definitions()}

    def read(self) -> DataFrame:
        """Read all tables. Filters on `dest_table` and `ingest_day` prune partitions."""
        dest_table = _table_name(self.prefix).alias("dest_table")
        return self.storage.read().select(dest_table, *_PUBLISHED_COLUMNS)

    def read_by_name(self) -> DataFrame:
        """Read all tables through the catalog, qualifying `dest_table` with the dataset name."""
        df = self.storage.scan([]).select(
            F.lit("").alias("dest_table"), *_PUBLISHED_COLUMNS
        )
        with self.storage.listing_by_core():
            for table in self.definitions():
                dest_table = F.lit(f"{self._catalog.name}.{table['name']}")
                df = df.union(
                    self._catalog.read(table["folder"]).select(
                        dest_table, *_PUBLISHED_COLUMNS
                    )
                )
        return df

    def lookup(self, session_id: str) -> DataFrame:
        """Look up one session, scanning only the matching key ranges of its table."""
        table_df = self.read().filter(
            F.col("dest_table") == f"{self.prefix}_{session_id[:1]}"
        )
        return table_df.filter(F.col("session_id") == session_id)

    def definitions(self) -> list[dict]:
        """Return the name, description, schema and layout of every table created so far."""
        files = self._folder.glob(f"table=*/{_DEFINITION_FILE}")
        return [json.loads(self._folder.read_text(name)) for name in files]

    def apply(self, changes: DataFrame, batch: BatchId | None = None) -> None:
        """Upsert session versions from any source, quarantining those without a key."""
        self.unroutable.append(_to_change_records(changes).filter(~has_key()), batch)
        self.upsert(changes.filter(has_key()))

    def upsert(self, versions: DataFrame) -> None:
        """Upsert session versions that are known to have a key."""
        self.storage.upsert(_to_change_records(versions))
        self.publish()

    def overwrite(self, versions: DataFrame) -> None:
        """Overwrite all tables with the highest-ranked row in `versions` for each session."""
        self.storage.overwrite(_to_change_records(versions))
        self.publish()

    def oldest_kept_day(self, as_of: date) -> date:
        """Return the earliest ingestion day still within the retention period on `as_of`."""
        return as_of - timedelta(days=self.retention_days)

    def expire(self, as_of: date) -> None:
        """Drop the partitions that are past retention on `as_of`."""
        cutoff = self.oldest_kept_day(as_of)
        self.storage.drop(
            lambda partition: date.fromisoformat(partition["ingest_day"]) < cutoff
        )
        self.publish()

    def publish(self) -> None:
        """Write definitions for new tables and point any catalog entries at the current files."""
        files_by_table = defaultdict(list)
        for file in self.storage.files():
            files_by_table[parse_partition_values(file)["table"]].append(file)
        for name in files_by_table.keys() - self._defined:
            file = f"table={name}/{_DEFINITION_FILE}"
            if not self._folder.exists(file):
                self._folder.create_text(file, json.dumps(self._definition(name)))
            self._defined.add(name)
        if self._catalog:
            descriptions = {
                name: self._definition(name)["description"] for name in self._defined
            }
            entries = {
                name: CatalogEntry(text, files_by_table[name])
                for name, text in descriptions.items()
            }
            self._catalog.publish(self.storage, entries)

    def _definition(self, folder_name: str) -> dict:
        suffix = folder_name.removeprefix(f"{self.prefix}_")
        first_char = (
            suffix
            if len(suffix) == 1
            else bytes.fromhex(suffix[1:]).decode(errors="replace")
        )
        return {
            "name": f"{self.prefix}_{first_char}",
            "folder": folder_name,
            "description": f"The current session of each ride whose id begins with {first_char!r}.",
            "schema": SESSION_CHANGE_SCHEMA.jsonValue(),
            "primary_key": ["session_id"],
            "clustered_by": ["session_id"],
            "partitioned_by": ["ingest_day"],
            "retention_days": self.retention_days,
        }


def _to_change_records(versions: DataFrame) -> DataFrame:
    """Add the `ingested_at` (current time) and `change_id` (null) columns if they are missing."""
    defaults = {
        "ingested_at": F.current_timestamp(),
        "change_id": F.lit(None).cast("bigint"),
    }
    missing = {
        name: value for name, value in defaults.items() if name not in versions.columns
    }
    return versions.withColumns(missing)
