"""Reports on the stored sessions."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import EARLY, HOUR, SECOND
from ridestitch.functions.clock import (
    floor_div,
    floor_to,
    micros_between,
    millis_between,
    reporting_periods,
    utc_date,
    utc_hour,
)
from ridestitch.functions.versions import is_complete, is_partial
from ridestitch.operators.medians import median_seconds
from ridestitch.runtime import checkpoint_reliably
from ridestitch.sources.tables import read_table


def _duration_ms() -> Column:
    return millis_between("begin_timestamp", "end_timestamp")


def partial_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions that have not reached a dropoff, with their open status and age.

    An open session is a ride in progress; a closed or old one ended without completing.
    """
    stored_sessions = read_table(spark, data_dir, "stored_sessions")
    latest_ingested_at = stored_sessions.agg(F.max("ingested_at")).scalar()
    return stored_sessions.filter(is_partial()).select(
        "session_id",
        "end_status",
        "end_timestamp",
        "count_events",
        (F.col("trigger_info") == EARLY).alias("still_open"),
        floor_div(micros_between("ingested_at", latest_ingested_at), SECOND).alias(
            "age_seconds"
        ),
    )


def session_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session volume, completeness and duration by hour, by day and overall.

    Durations include only complete sessions, and the median is exact. The table is scanned once
    to build an hourly duration histogram, from which every period is aggregated.
    """
    hour = F.timestamp_micros(floor_to(F.unix_micros("begin_timestamp"), HOUR))
    duration = F.when(is_complete(), micros_between("begin_timestamp", "end_timestamp"))
    histogram = checkpoint_reliably(
        read_table(spark, data_dir, "stored_sessions")
        .groupBy(hour.alias("hour"), duration.alias("duration"))
        .agg(F.count("*").alias("sessions"), F.sum("count_events").alias("events"))
    ).withColumn("period", F.explode(reporting_periods("hour")))
    complete_count = F.sum(F.when(F.col("duration").isNotNull(), F.col("sessions")))
    total_micros = F.sum(F.col("duration").cast("double") * F.col("sessions"))
    totals = histogram.groupBy("period").agg(
        F.sum("sessions").alias("sessions"),
        F.zeroifnull(complete_count).alias("complete_sessions"),
        F.sum("events").alias("events"),
        (total_micros / complete_count / SECOND).alias("mean_seconds"),
    )
    medians = median_seconds(
        histogram, ["period"], F.col("duration"), weight="sessions"
    )
    return totals.join(medians, "period", "left")


def longest_sessions(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Return the `top_n` longest sessions per day, which helps find meters left running.

    Spark limits each input partition to `top_n` rows per day before the shuffle.
    """
    ranking_window = Window.partitionBy("begin_day").orderBy(
        F.desc("duration_ms"), "session_id"
    )
    return (
        read_table(spark, data_dir, "stored_sessions")
        .withColumns(
            {"begin_day": utc_date("begin_timestamp"), "duration_ms": _duration_ms()}
        )
        .withColumn("place", F.row_number().over(ranking_window))
        .filter(F.col("place") <= top_n)
        .select(
            "begin_day",
            "place",
            "session_id",
            "duration_ms",
            "count_events",
            "end_status",
        )
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 durations of complete trips by hour of day (0.1% rank error).

    Quantile sketches keep this cheap regardless of how much history is stored.
    """
    quantiles = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
    estimates = F.percentile_approx(
        _duration_ms(), list(quantiles.values()), accuracy=1000
    )
    return (
        read_table(spark, data_dir, "stored_sessions")
        .filter(is_complete())
        .groupBy(utc_hour("begin_timestamp").alias("hour_of_day"))
        .agg(
            F.count("*").alias("sessions"),
            *[estimates[index].alias(name) for index, name in enumerate(quantiles)],
        )
    )
