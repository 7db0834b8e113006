"""Correct stored sessions with events recovered from the errors table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, LATE, SessionPolicy
from ridestitch.functions.clock import is_window_id, parse_window
from ridestitch.functions.versions import version_rank
from ridestitch.operators.parsing import select_valid_events, validate_messages
from ridestitch.operators.ranking import deduplicate_by_max
from ridestitch.operators.sessions import (
    SUMMARY_AGGREGATIONS,
    POINT_SCHEMA,
    SESSION_INPUT_COLUMNS,
    to_session_records,
    build_event_spans,
)
from ridestitch.operators.spans import merge_spans
from ridestitch.runtime import persisted
from ridestitch.schemas import SESSION_VERSION_SCHEMA, STRING, record
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.session_tables import SessionTables
from ridestitch.streaming.state import StateTable

# Each row holds either a processed error's hash or a repaired session with its outcome.
_REPAIR_STEP = record(SESSION_VERSION_SCHEMA, outcome=STRING, error=STRING)


class SessionRepairer:
    """Merges recovered events into the stored sessions, without the rides' original messages.

    To avoid double-counting events, each run saves its plan as a write-ahead log, applies it, and
    archives it as the record of processed errors. An interrupted run is completed by the next one.
    """

    def __init__(
        self, tables: SessionTables, policy: SessionPolicy = DEFAULT_POLICY
    ) -> None:
        spark = tables.storage.spark
        repairs_path = f"{tables.storage.folder.path}/repairs"
        self._planned = StateTable(spark, repairs_path, "planned", _REPAIR_STEP)
        self._done = BatchTable(spark, f"{repairs_path}/done", _REPAIR_STEP)
        self._tables = tables
        self._policy = policy

    def run(self, errors_df: DataFrame) -> None:
        """Reparse unprocessed errors, allowing quoted numbers, and upsert the sessions as LATE."""
        self._planned.drain(self._carry_out)
        error_hash = F.sha2(F.concat_ws(" ", F.unix_micros("ts"), "value"), 256)
        messages_df = errors_df.select(
            F.col("input_data").alias("value"), F.col("timestamp").alias("ts")
        )
        validated_df = validate_messages(
            messages_df.withColumn("error", error_hash), allow_quoted_numbers=True
        )
        recovered_df = (
            select_valid_events(validated_df)
            .select("error", *SESSION_INPUT_COLUMNS)
            .distinct()
        )
        with persisted(
            recovered_df.join(self._done.read(), "error", "left_anti")
        ) as events_df:
            if events_df.count():
                processed_errors_df = events_df.select("error")
                plan_df = self._repaired(events_df).unionByName(
                    processed_errors_df, allowMissingColumns=True
                )
                self._planned.overwrite(plan_df)
        self._planned.drain(self._carry_out)

    def outcomes(self) -> DataFrame:
        """Return the outcome per run and ride: 'inserted', 'extended', 'replaced' or 'kept'."""
        return (
            self._done.read().dropna(subset="outcome").select("session_id", "outcome")
        )

    def _carry_out(self, plan_df: DataFrame, batch_id: BatchId) -> None:
        self._tables.upsert(plan_df.filter(F.col("outcome") != "kept"))
        self._done.append(plan_df, batch_id)

    def _repaired(self, events_df: DataFrame) -> DataFrame:
        """Return each ride's top-ranked session containing a recovered event, with its outcome."""
        session_ids_df = events_df.select(F.col("ride_id").alias("session_id"))
        existing_df = self._tables.read().join(
            session_ids_df, "session_id", "left_semi"
        )
        spans_df = build_event_spans(
            events_df, self._policy, F.lit(True).alias("repaired")
        ).unionByName(self._stored_spans(existing_df), allowMissingColumns=True)
        aggregations = {
            **SUMMARY_AGGREGATIONS,
            "repaired": F.max,
            "old_begin": F.min,
            "old_end": F.max,
        }
        merged_df = merge_spans(spans_df, ["ride_id"], aggregations).filter("repaired")
        keep_old_begin = F.col("old_begin.timestamp") <= F.col("begin.timestamp")
        keep_old_end = F.col("old_end.timestamp") >= F.col("end.timestamp")
        merged_df = merged_df.withColumns(
            {
                "begin": F.when(keep_old_begin, F.col("old_begin")).otherwise(
                    F.col("begin")
                ),
                "end": F.when(keep_old_end, F.col("old_end")).otherwise(F.col("end")),
            }
        )
        versions_df = to_session_records(
            merged_df, self._policy, F.lit(LATE).alias("trigger_info"), "old_begin"
        )
        outcome = (
            F.when(F.isnull("to_beat"), "inserted")
            .when(version_rank() <= F.col("to_beat"), "kept")
            .when(F.isnotnull("old_begin"), "extended")
            .otherwise("replaced")
        )
        existing_ranks_df = existing_df.select(
            "session_id", version_rank().alias("to_beat")
        )
        return (
            deduplicate_by_max(versions_df, ["session_id"], version_rank())
            .join(existing_ranks_df, "session_id", "left")
            .select(*SESSION_VERSION_SCHEMA.names, outcome.alias("outcome"))
        )

    def _stored_spans(self, existing_df: DataFrame) -> DataFrame:
        """Convert stored session windows to spans, skipping unparsable or empty windows."""
        start, end = map(F.unix_micros, parse_window(F.col("window_id")))
        return existing_df.filter(
            is_window_id(F.col("window_id")) & (start < end)
        ).select(
            F.col("session_id").alias("ride_id"),
            (start - self._policy.gap).alias("reach"),
            (end - self._policy.gap).alias("last_ts"),
            start.alias("first_ts"),
            "count_events",
            _stored_point("begin"),
            _stored_point("end"),
        )


def _stored_point(boundary: str) -> Column:
    point = F.struct(f"{boundary}_timestamp", F.lit(0), f"{boundary}_status")
    return point.cast(POINT_SCHEMA).alias(f"old_{boundary}")
