"""Estimates of fleet activity from small, mergeable sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.config import HOUR
from ridestitch.functions.clock import reporting_periods, truncate
from ridestitch.runtime import new_workspace
from ridestitch.schemas import BIGINT, BINARY, TIMESTAMP, record
from ridestitch.sinks.parquet import write_parquet
from ridestitch.sources.tables import read_table

HOURLY_ACTIVITY_SCHEMA = record(hour_start=TIMESTAMP, event_rows=BIGINT, rides=BINARY)

# 2**14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# Tracking this many ids keeps each count's error below 0.1% of the total row count.
_MAX_TRACKED_IDS = 3000
_MERGE_GROUPS = 256


def hourly_activity(events: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of ride ids for each hour of `ts`."""
    # Hash the ids first because the sketch ignores empty strings.
    return events.groupBy(truncate("ts", HOUR).alias("hour_start")).agg(
        F.count("*").alias("event_rows"),
        F.hll_sketch_agg(F.xxhash64("ride_id"), _REGISTER_BITS).alias("rides"),
    )


def roll_up_activity(hourly: DataFrame) -> DataFrame:
    """Roll up `hourly_activity` to hourly, daily and overall row counts and distinct ride estimates."""
    return (
        hourly.withColumn("period", F.explode(reporting_periods("hour_start")))
        .groupBy("period")
        .agg(
            F.sum("event_rows").alias("event_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("rides")).alias("rides"),
        )
    )


def approx_active_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write hourly sketches and use them to estimate the number of active rides in each period.

    Sketches are mergeable, so daily or yearly estimates do not require rescanning the events.
    """
    sketch_path = new_workspace(spark, "hourly-activity")
    write_parquet(
        hourly_activity(read_table(spark, data_dir, "ride_events")), sketch_path
    )
    return roll_up_activity(
        spark.read.schema(HOURLY_ACTIVITY_SCHEMA).parquet(sketch_path)
    )


def approx_heavy_rides(
    spark: SparkSession, data_dir: str, min_share: float = 0.0075
) -> DataFrame:
    """Find ride ids that account for at least `min_share` of all rows, within 0.1% of the total.

    These heavy hitters are placeholder ids sent by many meters. Each task builds a frequent-items
    sketch, and only the sketches are shuffled. A two-stage merge avoids sending them all to one task.
    """
    max_tracked_ids = F.lit(_MAX_TRACKED_IDS)
    merged_sketch = (
        read_table(spark, data_dir, "ride_events")
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("ride_id"), max_tracked_ids
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
        # Spark cannot combine zero sketches. Unlike a global aggregate, this emits no row on empty input.
        .groupBy(F.lit("all"))
        .agg(
            F.call_function(
                "approx_top_k_combine", F.col("sketch"), max_tracked_ids
            ).alias("sketch"),
            F.sum("rows").alias("total_rows"),
        )
    )
    frequent_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), max_tracked_ids
    )
    return (
        merged_sketch.select(F.inline(frequent_items), "total_rows")
        .toDF("ride_id", "event_rows", "total_rows")
        .filter(F.col("event_rows") >= min_share * F.col("total_rows"))
    )
