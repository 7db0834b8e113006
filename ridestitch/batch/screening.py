"""Quarantine events that match the schema but fail data quality rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from ridestitch.config import DROPOFF, ENROUTE, PICKUP
from ridestitch.functions.geo import has_fix, in_range
from ridestitch.functions.numbers import is_finite
from ridestitch.schemas import RIDE_EVENT_SCHEMA, STRING, record
from ridestitch.sinks.batches import BatchId, BatchTable

QUARANTINED_EVENT = record(RIDE_EVENT_SCHEMA, failed_rules=ArrayType(STRING))


def event_rules() -> dict[str, Column]:
    """Return the data quality predicates that an event must satisfy, keyed by rule name."""
    position = F.col("latitude"), F.col("longitude")
    return {
        "position": in_range(*position),
        "no_fix": has_fix(*position),
        "meter": has_finite_meter()
        & (F.least("meter_reading", "meter_increment") >= 0),
        "status": F.col("ride_status").isin(PICKUP, ENROUTE, DROPOFF),
        "passengers": F.col("passenger_count").between(1, 8),
    }


def has_finite_meter() -> Column:
    """Check whether the meter reading and its increment are both finite."""
    return is_finite("meter_reading") & is_finite("meter_increment")


class EventQualityTables:
    """The `clean` and `quarantine` tables under `path`. Quarantined events list failed rules."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.clean = BatchTable(spark, f"{path}/clean", RIDE_EVENT_SCHEMA)
        self.quarantine = BatchTable(spark, f"{path}/quarantine", QUARANTINED_EVENT)

    def screen(self, events_df: DataFrame, batch_id: BatchId) -> None:
        """Append each event to `clean` or `quarantine`. Writes are idempotent per `batch_id`."""
        rules = event_rules()
        is_valid = F.least(*rules.values())
        failed_rules = F.array_compact(
            F.array(*[F.when(~rule, name) for name, rule in rules.items()])
        )
        self.clean.append(events_df.filter(is_valid), batch_id)
        self.quarantine.append(
            events_df.filter(~is_valid).withColumn("failed_rules", failed_rules),
            batch_id,
        )
