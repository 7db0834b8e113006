"""Explicit schemas for all data the library reads and writes. Schema inference is never used."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DATE_ARRAY = ArrayType(DATE)
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def record(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, followed by `fields`."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The JSON body of a message. Every field is required.
PAYLOAD_SCHEMA = record(
    ride_id=STRING,
    point_idx=INT,
    latitude=DOUBLE,
    longitude=DOUBLE,
    timestamp=TIMESTAMP,
    meter_reading=DOUBLE,
    meter_increment=DOUBLE,
    ride_status=STRING,
    passenger_count=INT,
)

# Delivery metadata added by the broker. `ts` is the event time used for windowing and lateness.
ENVELOPE_SCHEMA = record(
    message_id=BIGINT, received_at=TIMESTAMP, watermark=TIMESTAMP, ts=TIMESTAMP
)

# Sort columns for arrival order. Rows that match on both columns are duplicates.
ARRIVAL_ORDER = ("received_at", "message_id")

MESSAGE_SCHEMA = record(ENVELOPE_SCHEMA, value=STRING)

# Message schema for sources that do not report a watermark.
MESSAGE_WITHOUT_WATERMARK_SCHEMA = StructType(
    [field for field in MESSAGE_SCHEMA if field.name != "watermark"]
)

RIDE_EVENT_SCHEMA = record(ENVELOPE_SCHEMA, PAYLOAD_SCHEMA)

EXPORTED_MESSAGE_SCHEMA = record(
    message_id=BIGINT,
    published_at=TIMESTAMP,
    attributes=ArrayType(record(name=STRING, value=STRING)),
    payload=BINARY,
)

PARSING_ERROR_SCHEMA = record(
    input_data=STRING, error_message=STRING, timestamp=TIMESTAMP
)

SESSION_SCHEMA = record(
    session_id=STRING,
    begin_timestamp=TIMESTAMP,
    end_timestamp=TIMESTAMP,
    count_events=INT,
    begin_status=STRING,
    end_status=STRING,
    window_id=STRING,
)

SESSION_VERSION_SCHEMA = record(SESSION_SCHEMA, trigger_info=STRING)

STORED_SESSION_SCHEMA = record(SESSION_VERSION_SCHEMA, ingested_at=TIMESTAMP)

SESSION_CHANGE_SCHEMA = record(record(change_id=BIGINT), STORED_SESSION_SCHEMA)

USER_EVENT_SCHEMA = record(
    event_id=BIGINT,
    ts=TimestampNTZType(),
    user_id=BIGINT,
    event_type=STRING,
    value=DOUBLE,
    props=STRING,
)
