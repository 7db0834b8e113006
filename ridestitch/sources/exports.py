"""Decode broker exports (raw payloads with attributes) and merge them with live messages."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.functions.clock import parse_instant, to_millis

EVENT_TIME_ATTRIBUTE = "ts"

_EPOCH_MILLIS_PATTERN = r"\A[0-9]{1,13}\z"


def decode_text(payload: Column) -> Column:
    """Decode UTF-8 bytes, replacing each invalid sequence with U+FFFD."""
    return F.make_valid_utf8(payload.cast("string"))


def parse_attribute_timestamp(text: Column) -> Column:
    """Parse an attribute as epoch milliseconds or ISO-8601, returning null if it is neither."""
    epoch_ts = F.timestamp_millis(text.try_cast("bigint"))
    return F.when(text.rlike(_EPOCH_MILLIS_PATTERN), epoch_ts).otherwise(
        parse_instant(text)
    )


def decode_export(exported: DataFrame) -> DataFrame:
    """Decode each exported message's payload into `value` and its event time into `ts`.

    Event time comes from the first `ts` attribute, never from the payload. `ts_form` records its
    source format: 'epoch_ms', 'iso', 'missing' or 'unreadable'.
    """
    ts_attributes = F.filter(
        "attributes", lambda attribute: attribute["name"] == EVENT_TIME_ATTRIBUTE
    )
    ts_text = F.col("_ts_text")
    ts_format = (
        F.when(ts_text.isNull(), "missing")
        .when(F.col("ts").isNull(), "unreadable")
        .when(ts_text.rlike(_EPOCH_MILLIS_PATTERN), "epoch_ms")
        .otherwise("iso")
    )
    return (
        exported.withColumn("_ts_text", F.get(ts_attributes, 0)["value"])
        .withColumns(
            {
                "value": decode_text(F.col("payload")),
                "ts": parse_attribute_timestamp(ts_text),
            }
        )
        .select("message_id", "published_at", "value", "ts", ts_format.alias("ts_form"))
    )


def union_message_sources(live: DataFrame, exported: DataFrame) -> DataFrame:
    """Union both sources under a common schema, with the receive or publish time as `arrived_at`."""
    live_messages = live.select(
        "message_id",
        "value",
        to_millis("ts").alias("ts"),
        F.col("received_at").alias("arrived_at"),
        F.lit(False).alias("exported"),
    )
    exported_messages = decode_export(exported).select(
        "message_id",
        "value",
        "ts",
        F.col("published_at").alias("arrived_at"),
        F.lit(True).alias("exported"),
    )
    return live_messages.unionByName(exported_messages)


def deduplication_order() -> Column:
    """Return the sort key for duplicates: live before exported, then by arrival. Keep the minimum."""
    return F.struct("exported", "arrived_at")


def merge_message_sources(live: DataFrame, exported: DataFrame) -> DataFrame:
    """Deduplicate by message_id and count each message's occurrences in each source."""
    preferred_record = F.min_by(F.struct("value", "ts"), deduplication_order())
    return (
        union_message_sources(live, exported)
        .groupBy("message_id")
        .agg(
            preferred_record.alias("chosen"),
            F.count_if(~F.col("exported")).alias("live_rows"),
            F.count_if("exported").alias("backlog_rows"),
        )
        .select("message_id", "chosen.*", "live_rows", "backlog_rows")
    )
