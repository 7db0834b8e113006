"""Rebuild a dataset in batch to include messages that were missed or arrived too late."""

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, ON_TIME, SessionPolicy
from ridestitch.operators.parsing import (
    select_valid_events,
    validate_messages,
    refused,
    clear_valid_raw_text,
)
from ridestitch.operators.ranking import deduplicate_by_min
from ridestitch.operators.sessions import (
    SESSION_INPUT_COLUMNS,
    to_session_records,
    summarize_sessions,
)
from ridestitch.runtime import persisted
from ridestitch.schemas import SESSION_VERSION_SCHEMA
from ridestitch.sinks.dataset import Dataset
from ridestitch.sources.exports import deduplication_order, union_message_sources
from ridestitch.sources.tables import repartition_small_input

HandoffCallback = Callable[[DataFrame, DataFrame], None]
"""Callback that receives all session summaries and the `message_id` of every message read."""


def backfill(
    live_df: DataFrame,
    exported_df: DataFrame,
    dataset: Dataset,
    policy: SessionPolicy = DEFAULT_POLICY,
    loaded_at: datetime | None = None,
    hand_over: HandoffCallback | None = None,
) -> None:
    """Overwrite the dataset's errors and sessions by reprocessing live and exported messages.

    Messages are deduplicated by message_id and never treated as late. `loaded_at` (default: now)
    is the ingestion time, so retention starts then regardless of message age. Existing sessions
    keep their ingestion time, so a rerun produces the same tables and partitions.

    Pass `RideJob.take_over` as `hand_over` to let a streaming job resume from the backfill.
    """
    ingested_at = F.lit(loaded_at or datetime.now(timezone.utc))
    # Parse before deduplicating to avoid shuffling the raw text of valid messages.
    messages_df = clear_valid_raw_text(
        validate_messages(
            repartition_small_input(union_message_sources(live_df, exported_df))
        )
    ).select(
        "message_id",
        "exported",
        "arrived_at",
        "value",
        "error_message",
        *SESSION_INPUT_COLUMNS
    )
    with persisted(
        deduplicate_by_min(messages_df, ["message_id"], deduplication_order())
    ) as deduplicated_df:
        dataset.errors.overwrite(
            refused(deduplicated_df).withColumn("ingested_at", ingested_at)
        )
        summaries_df = summarize_sessions(select_valid_events(deduplicated_df), policy)
        sessions_df = to_session_records(
            summaries_df, policy, F.lit(ON_TIME).alias("trigger_info")
        )
        existing_df = dataset.sessions.read().select(
            *SESSION_VERSION_SCHEMA.names, "ingested_at"
        )
        joined_df = sessions_df.join(existing_df, SESSION_VERSION_SCHEMA.names, "left")
        dataset.sessions.overwrite(
            joined_df.withColumn("ingested_at", F.coalesce("ingested_at", ingested_at))
        )
        if hand_over:
            hand_over(summaries_df, deduplicated_df.select("message_id"))
