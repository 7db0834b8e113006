"""Parse raw and exported messages into typed events and error records."""

from pyspark.sql import DataFrame, SparkSession

from ridestitch.operators.parsing import select_valid_events, refused
from ridestitch.plans.messages import checked_messages
from ridestitch.schemas import PARSING_ERROR_SCHEMA, PAYLOAD_SCHEMA
from ridestitch.sources.exports import decode_export, merge_message_sources
from ridestitch.sources.tables import read_table


def parse_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one typed ride event per valid delivery, without deduplicating.

    A message is valid if it is a JSON object with all nine fields, each of the expected type, and a
    non-empty ride ID. `parse_errors` returns all other deliveries.
    """
    events = select_valid_events(checked_messages(spark, data_dir))
    return events.select("message_id", "received_at", "ts", *PAYLOAD_SCHEMA.names)


def parse_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per invalid delivery, with an error message naming the first invalid field.

    Error messages are fixed strings, so they can be counted and sent to the responsible publisher.
    """
    return refused(checked_messages(spark, data_dir)).select(
        "message_id", *PARSING_ERROR_SCHEMA.names
    )


def event_time_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each exported message to text and assign its event time from the `ts` attribute.

    This normalizes exports to the live message format so that both can use the same parser.
    """
    decoded = decode_export(read_table(spark, data_dir, "backlog_messages"))
    return decoded.select("message_id", "value", "ts", "ts_form").distinct()


def message_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge subscription and backlog messages, with each message's row count per source.

    A message with no live rows was missed by the subscription.
    """
    live_messages = read_table(spark, data_dir, "ride_messages")
    return merge_message_sources(
        live_messages, read_table(spark, data_dir, "backlog_messages")
    )
