"""The output dataset of the streaming and backfill jobs."""

from datetime import date

from pyspark.sql import SparkSession

from ridestitch.sinks.catalog import Catalog
from ridestitch.sinks.errors import ErrorTable
from ridestitch.sinks.session_tables import SessionTables


class Dataset:
    """A directory containing the session tables and an append-only table of rejected messages.

    If `name` is set, every write also publishes them to the catalog, e.g. as `fleet.sessions_a`.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        sessions_table: str = "sessions",
        errors_table: str = "errors",
        name: str | None = None,
    ) -> None:
        sessions_name = sessions_table.lower()
        errors_name = errors_table.lower()
        if errors_name == sessions_name or errors_name[:-1] == f"{sessions_name}_":
            raise ValueError(
                "the session tables and the errors table need different names"
            )
        catalog = Catalog(spark, name, path) if name else None
        self.spark = spark
        self.errors = ErrorTable(spark, path, errors_table, catalog)
        self.sessions = SessionTables(spark, path, sessions_table, catalog=catalog)

    def publish(self) -> None:
        """Register the tables now, for catalogs that do not persist across Spark sessions."""
        self.errors.publish()
        self.sessions.publish()

    def create_views(self) -> None:
        """Create temporary views over snapshots of the errors and the combined session tables."""
        self.errors.read().createOrReplaceTempView(self.errors.name)
        self.sessions.read().createOrReplaceTempView(self.sessions.prefix)

    def tidy(self, today: date) -> None:
        """Run daily maintenance: expire old sessions and compact errors from before `today`."""
        self.sessions.expire(today)
        self.errors.compact(today)

    def unused_paths(self) -> list[str]:
        """List orphaned paths that no table references; safe to delete when no job runs."""
        tables = (self.errors.storage, self.sessions.storage, self.sessions.unroutable)
        return [path for table in tables for path in table.unused_paths()]
