"""Streaming queries that monitor the message feed and the fleet."""

from pyspark.sql import DataFrame, SparkSession

from ridestitch.runtime import new_job_paths
from ridestitch.schemas import ARRIVAL_ORDER
from ridestitch.sources.streams import replay, stream_table
from ridestitch.sources.tables import read_table
from ridestitch.streaming.deliveries import DelayQuantilesJob, DeduplicationJob
from ridestitch.streaming.meter_rate import MeterRateJob
from ridestitch.streaming.ride_watch import (
    LatestPositionsJob,
    InactivityAlertJob,
    TripPairsJob,
)


def _read_events(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, data_dir, "ride_events").select(*ARRIVAL_ORDER, *columns)


def stream_dedup_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the stream, appending the first delivery of each message to a table.

    This turns the broker's at-least-once delivery into a feed that contains each message once.
    """
    job = DeduplicationJob(spark, *new_job_paths(spark, "first-deliveries"))
    with replay(
        read_table(spark, data_dir, "ride_messages").drop("watermark"), ARRIVAL_ORDER
    ) as source:
        job.run_to_end(source.stream(spark))
    return job.table.read()


def stream_meter_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate messages, pickups and revenue over five-minute windows that slide every minute.

    Each message counts once per window, unless it arrives after the watermark has closed that window.
    """
    job = MeterRateJob(spark, *new_job_paths(spark, "meter-rate"))
    events = _read_events(
        spark, data_dir, "watermark", "ts", "ride_status", "meter_increment"
    )
    with replay(events, ARRIVAL_ORDER) as source:
        job.run_to_end(source.stream(spark))
    return job.read()


def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each ride's latest position, status and meter reading from the stream.

    The result feeds a live map. An out-of-order point never overwrites a newer position.
    """
    job = LatestPositionsJob(spark, *new_job_paths(spark, "latest-positions"))
    job.run_to_end(stream_table(spark, data_dir, "ride_events"))
    return job.read()


def stream_pickup_dropoff_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each pickup to its dropoff, leaving it unmatched if there is none within two hours.

    Unlike sessions, pairs are not split by gaps in the ride's messages.
    """
    job = TripPairsJob(spark, *new_job_paths(spark, "trip-pairs"))
    with replay(
        _read_events(spark, data_dir, "ride_id", "ts", "ride_status"), ARRIVAL_ORDER
    ) as source:
        job.run_to_end(source.stream(spark))
    return job.read()


def stream_silent_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inactivity alerts for unfinished rides that sent no messages for two minutes.

    The alerts let dispatchers respond promptly to a failed device or a stranded vehicle.
    """
    job = InactivityAlertJob(spark, *new_job_paths(spark, "silent-rides"))
    with replay(
        _read_events(spark, data_dir, "ride_id", "ride_status"), ARRIVAL_ORDER
    ) as source:
        job.run_to_end(source.stream(spark))
    return job.alerts.read()


def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of delivery delay per arrival day from the stream.

    The tail quantiles indicate how long to wait for late data.
    """
    job = DelayQuantilesJob(spark, *new_job_paths(spark, "delay-quantiles"))
    job.run_to_end(stream_table(spark, data_dir, "ride_messages"))
    return job.table.read()
