"""Register a dataset's tables as views in the Spark session catalog."""

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from ridestitch.sinks.partitioned import PartitionedTable

_MAX_CONCURRENT_STATEMENTS = 8


class CatalogEntry(NamedTuple):
    """The description and data files of a catalog view."""

    description: str
    files: Sequence[str]


class Catalog:
    """The database `name`, with one view per table defined over that table's current files.

    Writers replace the view after each write, which switches all readers over at once. Readers
    need only SQL and never see superseded or expired rows.
    """

    def __init__(self, spark: SparkSession, name: str, path: str) -> None:
        self.name = name
        self._spark = spark
        self._published: dict[str, CatalogEntry] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS `{name}` LOCATION {_quote_sql_string(path)}"
        )

    def read(self, name: str) -> DataFrame:
        """Return the current rows of the named view."""
        return self._spark.table(f"`{self.name}`.`{name}`")

    def publish(
        self, table: PartitionedTable, entries: Mapping[str, CatalogEntry]
    ) -> None:
        """Create or replace a view over each entry's files in `table`, skipping unchanged ones."""
        changed_entries = {
            name: entry
            for name, entry in entries.items()
            if self._published.get(name) != entry
        }
        statements = [
            self._view(table, name, entry) for name, entry in changed_entries.items()
        ]
        with table.listing_by_core(), ThreadPoolExecutor(
            _MAX_CONCURRENT_STATEMENTS
        ) as pool:
            list(pool.map(self._spark.sql, statements))
        self._published |= changed_entries

    def _view(self, table: PartitionedTable, name: str, entry: CatalogEntry) -> str:
        column_types = {
            field.name: field.dataType.simpleString() for field in table.schema
        }
        column_types["ingest_day"] = "date"
        if entry.files:
            base_path = table.folder.qualified_path()
            file_glob = f"{base_path}/{{{','.join(entry.files)}}}".replace("`", "``")
            select_body = f"{', '.join(column_types)} FROM parquet.`{file_glob}` WITH (basePath = {_quote_sql_string(base_path)})"
        else:
            null_columns = [
                f"CAST(NULL AS {data_type}) AS {column}"
                for column, data_type in column_types.items()
            ]
            select_body = f"{', '.join(null_columns)} LIMIT 0"
        view_clause = (
            f"`{self.name}`.`{name}` COMMENT {_quote_sql_string(entry.description)}"
        )
        return f"CREATE OR REPLACE VIEW {view_clause} AS SELECT {select_body}"


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
