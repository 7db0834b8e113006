"""Retry rejected messages with more lenient parsing."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch.operators.parsing import (
    select_valid_events,
    validate_messages,
    is_invalid,
    clear_valid_raw_text,
)
from ridestitch.runtime import persisted
from ridestitch.schemas import BOOLEAN, PAYLOAD_SCHEMA, STRING, TIMESTAMP, record
from ridestitch.sinks.parquet import write_parquet

RECOVERED_EVENT = record(record(ts=TIMESTAMP), PAYLOAD_SCHEMA, repaired=BOOLEAN)
FAILED_INPUT = record(input_data=STRING, timestamp=TIMESTAMP)


def retry_errors(errors_df: DataFrame, recovered_path: str, failed_path: str) -> None:
    """Reparse each distinct stored error, allowing quoted numbers.

    Recovered events and inputs that still fail are written to separate new Parquet tables.
    """
    messages_df = errors_df.select(
        F.col("input_data").alias("value"), F.col("timestamp").alias("ts")
    )
    validated_df = validate_messages(messages_df.distinct(), allow_quoted_numbers=True)
    with persisted(clear_valid_raw_text(validated_df)) as results_df:
        write_parquet(
            select_valid_events(results_df).select(*RECOVERED_EVENT.names),
            recovered_path,
        )
        failed_df = results_df.filter(is_invalid()).select("value", "ts")
        write_parquet(failed_df.toDF(*FAILED_INPUT.names), failed_path)
