"""Queries on the errors table: failure causes, affected rides and dead-letter replay."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.batch.retries import RECOVERED_EVENT, retry_errors
from ridestitch.operators.lookups import salted_left_join
from ridestitch.runtime import new_workspace
from ridestitch.sources.tables import read_table

_RIDE_ID_PATTERN = r'"ride_id"\s*+:\s*+"([^"]++)"'


def error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stored errors by template: the first line with quoted text and numbers masked.

    This reduces thousands of distinct messages to a few causes, each with a count and time range.
    """
    first_line = F.substring_index("error_message", "\n", 1)
    template = F.regexp_replace(
        F.regexp_replace(first_line, '"[^"]*+"', "?"), "[0-9]+", "#"
    )
    return (
        read_table(spark, data_dir, "stored_errors")
        .groupBy(template.alias("template"))
        .agg(
            F.count("*").alias("error_rows"),
            F.count_distinct("input_data").alias("distinct_inputs"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def dead_letter_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reparse stored errors with more lenient rules and return the recovered ride events.

    `repaired` is true if quoted numbers had to be coerced, and false if the input passes the
    current validation rules. Inputs that still fail are written to a separate table.
    """
    workspace = new_workspace(spark, "dead-letter-replay")
    errors = read_table(spark, data_dir, "stored_errors")
    retry_errors(errors, f"{workspace}/recovered", f"{workspace}/still_failing")
    return spark.read.schema(RECOVERED_EVENT).parquet(f"{workspace}/recovered")


def error_session_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid messages by the ride ID in their raw text and join the ride's stored session.

    `errors_inside` counts those within the session's time range, which the session is missing.
    """
    error_counts = (
        read_table(spark, data_dir, "stored_errors")
        .groupBy(
            F.regexp_extract("input_data", _RIDE_ID_PATTERN, 1).alias("ride_id"),
            "timestamp",
        )
        .agg(F.count("*").alias("rows"))
        .filter(F.col("ride_id") != "")
    )
    sessions = read_table(spark, data_dir, "stored_sessions")
    sessions_by_ride = sessions.withColumn("ride_id", F.col("session_id"))
    is_within_session = F.col("timestamp").between(
        F.col("begin_timestamp"), F.col("end_timestamp")
    )
    return (
        salted_left_join(error_counts, sessions_by_ride, "ride_id", salt_by="timestamp")
        .groupBy("ride_id", "session_id", "count_events", "end_status")
        .agg(
            F.sum("rows").alias("error_rows"),
            F.sum(F.when(is_within_session, F.col("rows")).otherwise(0)).alias(
                "errors_inside"
            ),
        )
        .select(
            "ride_id",
            "error_rows",
            F.col("session_id").isNotNull().alias("has_session"),
            "count_events",
            "end_status",
            "errors_inside",
        )
    )
