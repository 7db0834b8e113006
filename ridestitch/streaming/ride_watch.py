"""Streaming jobs that monitor individual rides: latest positions, trip pairs and inactivity alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridestitch.config import DROPOFF, HOUR, MINUTE, PICKUP
from ridestitch.functions.clock import floor_div, micros_between, utc_date
from ridestitch.functions.geo import is_valid_position
from ridestitch.operators.ordered import (
    RunningAggregate,
    build_time_slice_column,
    with_running_aggregates,
)
from ridestitch.operators.spans import merge_spans
from ridestitch.runtime import persisted
from ridestitch.schemas import (
    ARRIVAL_ORDER,
    BIGINT,
    BOOLEAN,
    DOUBLE,
    INT,
    STRING,
    TIMESTAMP,
    record,
)
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.keyed import UpsertTable
from ridestitch.sinks.partitioned import PartitionedTable
from ridestitch.streaming.jobs import MicroBatchJob
from ridestitch.streaming.state import StateTable

POSITION_SCHEMA = record(
    ride_id=STRING,
    ts=TIMESTAMP,
    point_idx=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    ride_status=STRING,
    meter_reading=DOUBLE,
)
TRIP_PAIR_SCHEMA = record(
    pickup_id=BIGINT,
    ride_id=STRING,
    pickup_ts=TIMESTAMP,
    dropoff_id=BIGINT,
    dropoff_ts=TIMESTAMP,
)
ALERT_SCHEMA = record(
    ride_id=STRING, last_heard_at=TIMESTAMP, alert_at=TIMESTAMP, rows_so_far=BIGINT
)

_TRIP_ENDPOINT_SCHEMA = record(
    message_id=BIGINT, ride_id=STRING, ts=TIMESTAMP, is_dropoff=BOOLEAN
)
_PENDING_ALERT_SCHEMA = record(ride_id=STRING, last_ts=BIGINT, rows_so_far=BIGINT)


class LatestPositionsJob(MicroBatchJob):
    """Maintains each ride's latest valid position, tolerating duplicate and out-of-order events."""

    def __init__(self, spark: SparkSession, path: str, checkpoint: str) -> None:
        super().__init__(checkpoint)
        self._table = UpsertTable(
            spark,
            path,
            record(POSITION_SCHEMA, message_id=BIGINT, received_at=TIMESTAMP),
            keys=["ride_id"],
            rank=F.struct("ts", "point_idx", "message_id", "received_at"),
            partition_by={"seen_day": utc_date("ts")},
        )

    def process(self, events: DataFrame, batch_id: BatchId) -> None:
        """Upsert one micro-batch. The upsert is idempotent, so `batch_id` is unused."""
        self._table.upsert(
            events.filter(is_valid_position(F.col("latitude"), F.col("longitude")))
        )

    def read(self) -> DataFrame:
        """Return the latest position of each ride."""
        return self._table.read().select(*POSITION_SCHEMA.names)


class TripPairsJob(MicroBatchJob):
    """Pairs each pickup with its ride's next dropoff, at most `max_duration` microseconds later.

    A pickup is written as soon as it arrives, and its match is set or updated as dropoffs arrive.
    Messages are deduplicated to their first delivery, so micro-batches must be in arrival order.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        checkpoint: str,
        max_duration: int = 2 * HOUR,
    ) -> None:
        super().__init__(checkpoint)
        endpoints_path = f"{checkpoint}/trip_ends"
        self._ends = PartitionedTable(
            spark, endpoints_path, _TRIP_ENDPOINT_SCHEMA, {"day": utc_date("ts")}
        )
        rank = F.struct(
            F.bitwise_not(F.unix_micros("dropoff_ts")).alias("earlier"),
            F.bitwise_not("dropoff_id").alias("lower_id"),
        )
        partition_by = {"pickup_day": utc_date("pickup_ts")}
        self._pairs = UpsertTable(
            spark, f"{path}/pairs", TRIP_PAIR_SCHEMA, ["pickup_id"], rank, partition_by
        )
        self._within = max_duration

    def prepare(self, source: DataFrame) -> DataFrame:
        """Return the pickup and dropoff deliveries, plus a marker row for each first delivery.

        Spark's state store tracks when each message first arrived and whether it was a trip endpoint.
        """
        status = F.col("ride_status")
        is_endpoint = status.isin(PICKUP, DROPOFF)
        endpoint = F.struct(
            "ride_id", "ts", (status == DROPOFF).alias("is_dropoff")
        ).alias("end")
        first_deliveries = source.groupBy("message_id").agg(
            F.min("received_at").alias("received_at"),
            F.min_by(is_endpoint, "received_at").alias("counts"),
        )
        endpoints = source.filter(is_endpoint).select(*ARRIVAL_ORDER, endpoint)
        return endpoints.unionByName(
            first_deliveries.filter("counts"), allowMissingColumns=True
        )

    def process(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Match one micro-batch's pickups and dropoffs with each other and with earlier ones."""
        deliveries = batch_df.groupBy(*ARRIVAL_ORDER).agg(
            *[F.max(c).alias(c) for c in ("end", "counts")]
        )
        deduplicated = deliveries.dropna(subset=["end", "counts"]).select(
            "message_id", "end.*"
        )
        with persisted(deduplicated) as incoming:
            lookback_start = F.timestamp_micros(
                F.unix_micros(F.min("ts")) - self._within
            )
            start_date = incoming.agg(utc_date(lookback_start)).first()[0]
            if start_date is None or self._ends.has(batch_id):
                return
            recent = self._ends.read(
                lambda partition: partition["day"] >= start_date.isoformat()
            )
            self._pairs.upsert(
                self._match(
                    incoming.unionByName(self._partners(recent, incoming)), incoming
                )
            )
            self._ends.append(incoming, batch_id)

    def read(self) -> DataFrame:
        """Return one row per pickup, with null dropoff columns while it is unmatched."""
        return self._pairs.read().select(*TRIP_PAIR_SCHEMA.names)

    def _partners(self, stored: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return stored match candidates: pickups shortly before a new dropoff, dropoffs after a new pickup."""
        period = floor_div(F.unix_micros("ts"), self._within)
        adjacent_period = period + F.when(F.col("is_dropoff"), -1).otherwise(1)
        join_keys = incoming.select(
            "ride_id",
            (~F.col("is_dropoff")).alias("is_dropoff"),
            F.explode(F.array(period, adjacent_period)).alias("period"),
        )
        candidates = stored.withColumn("period", period).join(
            join_keys.distinct(), join_keys.columns, "semi"
        )
        return candidates.select(*_TRIP_ENDPOINT_SCHEMA.names)

    def _match(self, endpoints: DataFrame, incoming: DataFrame) -> DataFrame:
        """Run an as-of match in one sorted pass; a join would pair all endpoints that share a ride id."""
        sliced = endpoints.select(
            "*", build_time_slice_column(incoming, ["ride_id"], "ts")
        )
        dropoff = F.when(F.col("is_dropoff"), F.struct("ts", "message_id"))
        order_by = ["ts", "is_dropoff", "message_id"]
        with_next = with_running_aggregates(
            sliced,
            ["ride_id"],
            order_by,
            next=RunningAggregate("min", dropoff, later=True),
        )
        match = F.when(micros_between("ts", "next.ts") <= self._within, F.col("next"))
        return with_next.filter(~F.col("is_dropoff")).select(
            F.col("message_id").alias("pickup_id"),
            "ride_id",
            F.col("ts").alias("pickup_ts"),
            match["message_id"].alias("dropoff_id"),
            match["ts"].alias("dropoff_ts"),
        )


class InactivityAlertJob(MicroBatchJob):
    """Appends an alert whenever a ride without a dropoff is inactive for `timeout` microseconds.

    Time is measured in `received_at`, and micro-batches must be in arrival order.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, path: str, checkpoint: str, timeout: int = 2 * MINUTE
    ) -> None:
        super().__init__(checkpoint)
        self.alerts = BatchTable(spark, path, ALERT_SCHEMA)
        self._pending = StateTable(
            spark, checkpoint, "pending_alerts", _PENDING_ALERT_SCHEMA
        )
        self._patience = timeout

    def prepare(self, source: DataFrame) -> DataFrame:
        """Return every arrival, plus the per-ride running totals kept in Spark's state store."""
        arrival_micros = F.unix_micros("received_at")
        arrivals = source.select(
            "ride_id", arrival_micros.alias("last_ts"), F.lit(1).alias("rows")
        )
        totals = source.groupBy("ride_id").agg(
            F.max(arrival_micros).alias("last_ts"),
            F.count("*").alias("rows_so_far"),
            F.min(F.when(F.col("ride_status") == DROPOFF, arrival_micros)).alias(
                "finished_at"
            ),
        )
        return arrivals.unionByName(totals, allowMissingColumns=True)

    def process(self, activity: DataFrame, batch_id: BatchId) -> None:
        """Emit the alerts that become due in one micro-batch."""
        with persisted(self._bursts(activity)) as activity_sessions:
            now = activity_sessions.agg(F.max("last_ts")).first()[0]
            if now is None or self._pending.has(batch_id):
                return
            unfinished = activity_sessions.filter(~F.col("finished"))
            is_due = F.col("last_ts") + self._patience <= now
            self._raise(unfinished.filter(is_due), batch_id)
            self._pending.overwrite(unfinished.filter(~is_due), batch_id)

    def finish(self) -> None:
        """Signal end of input and emit all pending alerts."""
        self._pending.drain(self._raise)

    def _bursts(self, activity: DataFrame) -> DataFrame:
        """Sessionize arrivals by inactivity gap, with the ride's row count and status at each session end."""
        spans = activity.unionByName(self._pending.read(), allowMissingColumns=True)
        spans = spans.withColumn("reach", F.col("last_ts") - self._patience)
        aggregations = {"rows": F.sum, "rows_so_far": F.max, "finished_at": F.min}
        ride_window = Window.partitionBy("ride_id")
        later_window = ride_window.orderBy(F.desc("last_ts")).rowsBetween(
            Window.unboundedPreceding, -1
        )
        later_row_count = F.zeroifnull(F.sum("rows").over(later_window))
        is_finished = F.min("finished_at").over(ride_window) <= F.col("last_ts")
        return merge_spans(spans, ["ride_id"], aggregations).select(
            "ride_id",
            "last_ts",
            (F.max("rows_so_far").over(ride_window) - later_row_count).alias(
                "rows_so_far"
            ),
            F.coalesce(is_finished, F.lit(False)).alias("finished"),
        )

    def _raise(self, inactive_rides: DataFrame, batch_id: BatchId) -> None:
        timestamp_columns = {
            "last_heard_at": F.timestamp_micros("last_ts"),
            "alert_at": F.timestamp_micros(F.col("last_ts") + self._patience),
        }
        self.alerts.append(inactive_rides.withColumns(timestamp_columns), batch_id)
