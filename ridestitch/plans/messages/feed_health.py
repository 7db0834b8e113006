"""Health reports on the raw feed for operators of the publishers and the subscription."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import HOUR, MINUTE
from ridestitch.functions.clock import (
    floor_div,
    micros_between,
    millis_between,
    truncate,
    utc_date,
    utc_hour,
    utc_minute,
)
from ridestitch.functions.json_values import field_types
from ridestitch.operators.medians import compute_median_bounds
from ridestitch.operators.ordered import (
    ROWS_PER_SLICE,
    SLICE_COLUMN,
    build_time_slice_column,
    with_lag_lead,
)
from ridestitch.operators.parsing import is_invalid, parse_messages
from ridestitch.operators.spans import merge_spans
from ridestitch.plans.messages import checked_messages
from ridestitch.plans.messages.intake import parse_rides
from ridestitch.runtime import checkpoint_reliably
from ridestitch.schemas import PAYLOAD_SCHEMA
from ridestitch.sources.tables import read_table, repartition_small_input


def parse_split_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events and parse errors per arrival hour.

    The two counts sum to the number of deliveries, confirming that the parser drops no rows.
    """
    hour = truncate("received_at", HOUR).alias("received_hour")
    return (
        checked_messages(spark, data_dir)
        .groupBy(hour)
        .agg(
            F.count("*").alias("deliveries"),
            F.count_distinct("message_id").alias("messages"),
            F.count_if(~is_invalid()).alias("events"),
            F.count_if(is_invalid()).alias("errors"),
        )
        .withColumn("error_share", F.col("errors") / F.col("deliveries"))
    )


def ride_event_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events and rides per status and UTC minute of day, using the payload timestamp.

    Aggregating across all dates gives the feed's daily load profile.
    """
    return (
        parse_rides(spark, data_dir)
        .groupBy(
            utc_hour("timestamp").alias("hour_of_day"),
            utc_minute("timestamp").alias("minute_of_hour"),
            "ride_status",
        )
        .agg(F.count("*").alias("events"), F.count_distinct("ride_id").alias("rides"))
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level fields and JSON types received each day, with their first-seen dates.

    This detects schema drift (added, renamed or retyped fields) whether or not parsing fails.
    """
    fields = field_types(F.col("value"), usual=PAYLOAD_SCHEMA)
    field_type_window = Window.partitionBy("field_name", "json_type")
    return (
        repartition_small_input(read_table(spark, data_dir, "ride_messages"))
        .select(utc_date("received_at").alias("received_day"), F.inline(fields))
        .groupBy("received_day", "field_name", "json_type")
        .agg(F.count("*").alias("deliveries"))
        .withColumn("in_schema", F.col("field_name").isin(PAYLOAD_SCHEMA.names))
        .withColumn("first_day", F.min("received_day").over(field_type_window))
    )


def error_bursts(
    spark: SparkSession,
    data_dir: str,
    bucket_size: int = 10 * MINUTE,
    min_errors: int = 3,
    min_error_rate: float = 0.2,
) -> DataFrame:
    """Find runs of consecutive time buckets that meet both parse error thresholds.

    A burst usually indicates a faulty publisher release. `bucket_size` is in microseconds.
    """
    start_micros = F.unix_micros("burst_start")
    high_error_buckets = (
        checked_messages(spark, data_dir)
        .groupBy(truncate("received_at", bucket_size).alias("burst_start"))
        .agg(F.count("*").alias("deliveries"), F.count_if(is_invalid()).alias("errors"))
        .withColumn("peak_share", F.col("errors") / F.col("deliveries"))
        .filter(
            (F.col("errors") >= min_errors) & (F.col("peak_share") >= min_error_rate)
        )
        # Extend each start back by one microsecond so that adjacent buckets overlap and merge.
        .withColumns({"reach": start_micros - 1, "last_ts": start_micros + bucket_size})
    )
    aggregations = {"deliveries": F.sum, "errors": F.sum, "peak_share": F.max}
    bursts = merge_spans(high_error_buckets, [], {"burst_start": F.min, **aggregations})
    return bursts.select(
        "burst_start", F.timestamp_micros("last_ts").alias("burst_end"), *aggregations
    )


def missing_point_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each ride's valid point indexes, with the timestamps before and after each gap.

    Use these ranges to ask a publisher to resend the missing points.
    """
    points = (
        parse_rides(spark, data_dir)
        .groupBy("ride_id", "point_idx")
        .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
        .withColumn(
            SLICE_COLUMN, floor_div(F.col("point_idx").cast("bigint"), ROWS_PER_SLICE)
        )
    )
    previous_idx = F.col("previous.point_idx")
    current_idx = F.col("point_idx")
    missing_count = current_idx.cast("bigint") - previous_idx - 1
    return (
        with_lag_lead(points, ["ride_id"], ["point_idx"])
        .filter(missing_count > 0)
        .select(
            "ride_id",
            (previous_idx + 1).alias("first_missing"),
            (current_idx - 1).alias("last_missing"),
            missing_count.alias("missing_points"),
            F.col("previous.last_ts").alias("before_ts"),
            F.col("first_ts").alias("after_ts"),
        )
    )


def clock_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report clock skew for rides whose payload timestamp differs from the `ts` attribute.

    Windowing uses `ts` while session start and end times use the payload timestamp, so these rides
    get incorrect durations.
    """
    messages = repartition_small_input(
        read_table(spark, data_dir, "ride_messages")
    ).dropna(subset="ts")
    skew = F.col("skew")
    skew_counts = checkpoint_reliably(
        parse_messages(messages)
        .events.groupBy("ride_id", millis_between("ts", "timestamp").alias("skew"))
        .agg(F.count("*").alias("events"))
    )
    ride_stats = skew_counts.groupBy("ride_id").agg(
        F.sum("events").alias("events"),
        F.sum(F.when(skew != 0, F.col("events"))).alias("mismatched"),
        F.min(skew).alias("min_skew_ms"),
        F.max(skew).alias("max_skew_ms"),
    )
    medians = compute_median_bounds(
        skew_counts, ["ride_id"], "skew", weight="events", band_width=100_000
    )
    medians = medians.select("ride_id", F.col("lower_middle").alias("median_skew_ms"))
    return ride_stats.filter(F.col("mismatched") > 0).join(medians, "ride_id")


def watermark_stalls(
    spark: SparkSession, data_dir: str, min_duration: int = MINUTE
) -> DataFrame:
    """Find watermarks that stalled for at least `min_duration` microseconds while messages arrived.

    During a stall, no ON_TIME version is emitted and open sessions accumulate in state.
    """
    messages = read_table(spark, data_dir, "ride_messages")
    watermarks = (
        messages.groupBy("watermark")
        .agg(
            F.min("received_at").alias("stalled_from"),
            F.max("received_at").alias("stalled_until"),
            F.count("*").alias("deliveries"),
        )
        .select("*", build_time_slice_column(messages, [], "watermark"))
    )
    return (
        with_lag_lead(watermarks, [], ["watermark"], ["next"])
        .filter(micros_between("stalled_from", "stalled_until") >= min_duration)
        .withColumn("max_lag_ms", millis_between("watermark", "stalled_until"))
        .withColumn("resumed_at", F.col("next.stalled_from"))
        .drop(SLICE_COLUMN, "next")
    )
