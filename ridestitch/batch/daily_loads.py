"""Maintain a sessions table through idempotent, incremental daily loads."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, SessionPolicy
from ridestitch.operators.sessions import (
    SUMMARY_AGGREGATIONS,
    SUMMARY_SCHEMA,
    to_session_records,
    build_event_spans,
)
from ridestitch.schemas import DATE_ARRAY, record
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.ledger import SessionSummaryStore


class DailySessionLoader:
    """Loads daily events into a sessions table and tracks each session's contributing loads."""

    def __init__(
        self, spark: SparkSession, path: str, policy: SessionPolicy = DEFAULT_POLICY
    ) -> None:
        aggregations = {**SUMMARY_AGGREGATIONS, "days": _union_load_days}
        self._ledger = SessionSummaryStore(
            spark, path, record(SUMMARY_SCHEMA, days=DATE_ARRAY), aggregations
        )
        self._policy = policy

    def load(self, load_date: date, events_df: DataFrame) -> None:
        """Merge one day's events into the stored sessions. Reloading the same date is a no-op."""
        spans_df = build_event_spans(
            events_df, self._policy, F.array(F.lit(load_date)).alias("days")
        )
        self._ledger.merge(spans_df, BatchId(f"load-of-{load_date}"))

    def read(self) -> DataFrame:
        """Return each session with its first load date, last load date and load count."""
        return to_session_records(
            self._ledger.read(),
            self._policy,
            F.array_min("days").alias("first_load"),
            F.array_max("days").alias("last_load"),
            F.size("days").alias("loads"),
        )


def _union_load_days(days: str) -> Column:
    """Collect a group's distinct load dates. The result has at most one entry per load."""
    return F.array_distinct(F.flatten(F.collect_set(days)))
