"""Validate raw JSON messages against the ride event schema and split valid from invalid rows.

All operations run row by row inside the JVM, so they support both batch and streaming input, and
no message can fail the job.

Messages are first parsed with a typed `from_json`. This fast path handles the vast majority, whose
fields are all present and have unambiguous JSON types. Only the rest fall back to the slower strict
parser in `json_values`, which accepts valid edge cases and reports an error for the others.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from ridestitch.functions import json_values
from ridestitch.functions.clock import parse_instant, to_millis
from ridestitch.runtime import built_once
from ridestitch.schemas import PAYLOAD_SCHEMA, STRING, TIMESTAMP

_BLANK_PATTERN = r"\A[ \t\r\n]*+\z"


class ParseResult(NamedTuple):
    """Parsed events and error records. Every input row appears in exactly one of the two."""

    events: DataFrame
    errors: DataFrame


def parse_messages(messages: DataFrame) -> ParseResult:
    """Split messages (`value`, `ts` and any other columns) into ride events and error records."""
    validated = validate_messages(messages)
    return ParseResult(select_valid_events(validated), refused(validated))


def validate_messages(
    messages: DataFrame, allow_quoted_numbers: bool = False
) -> DataFrame:
    """Add the typed payload fields of `value`, and an `error_message` that is null if it is valid.

    With `allow_quoted_numbers`, numeric fields may also be strings like "12.5"; the added
    `repaired` column flags those rows.
    """
    fast_parsed, timestamp, result = _build_parse_expressions(allow_quoted_numbers)
    # Predicate pushdown through a projection duplicates each expression the filter uses, which
    # would parse a message many times. Filters are not pushed past a generator.
    parsed = messages.select("*", fast_parsed).select("*", timestamp)
    return parsed.select(*messages.columns, F.inline_outer(result))


def select_valid_events(validated: DataFrame) -> DataFrame:
    """Return the valid rows from `validate_messages` as events."""
    valid = validated.filter(~is_invalid())
    return valid.withColumn("ts", event_time()).drop("value", "error_message")


def refused(validated: DataFrame) -> DataFrame:
    """Return the invalid rows from `validate_messages`, with raw text, error and event time."""
    return (
        validated.filter(is_invalid())
        .drop(*PAYLOAD_SCHEMA.names)
        .withColumnRenamed("value", "input_data")
        .withColumn("timestamp", to_millis("ts"))
        .drop("ts")
    )


def clear_valid_raw_text(validated: DataFrame) -> DataFrame:
    """Null out the raw text of valid rows before caching, since neither output needs it."""
    return validated.withColumn("value", F.when(is_invalid(), F.col("value")))


def event_time() -> Column:
    """Return `ts` for a valid row from `validate_messages`, or the payload timestamp if null."""
    return F.coalesce(to_millis("ts"), "timestamp")


def is_invalid() -> Column:
    """Return whether a row from `validate_messages` is invalid."""
    return F.col("error_message").isNotNull()


@built_once
def _build_parse_expressions(
    allow_quoted_numbers: bool,
) -> tuple[Column, Column, Column]:
    """Build the fast-path parse, its timestamp, and the final result as an array of one struct."""
    raw_types = {
        f.name: STRING if f.dataType == TIMESTAMP else f.dataType
        for f in PAYLOAD_SCHEMA
    }
    fast_parsed = F.col("_plain")
    values = {name: fast_parsed[name] for name in PAYLOAD_SCHEMA.names} | {
        "timestamp": F.col("_instant")
    }
    use_fast_path = (
        ~json_values.is_malformed(fast_parsed)
        & F.least(*map(F.isnotnull, values.values()))
        & json_values.is_unambiguous_string(values["ride_id"])
        & json_values.is_unambiguous_string(values["ride_status"])
    )
    fast_result = _build_result_struct(
        values, F.lit(None), F.lit(False) if allow_quoted_numbers else None
    )
    # The single-element array binds the parsed object to a variable, avoiding a reparse per field.
    strict_parsed = F.array(
        json_values.parse_tagged(F.col("value"), PAYLOAD_SCHEMA.names)
    )
    strict_result = F.transform(
        strict_parsed, lambda parsed: _validate_payload(parsed, allow_quoted_numbers)
    )
    return (
        json_values.parse_untagged(F.col("value"), raw_types).alias("_plain"),
        parse_instant(fast_parsed["timestamp"]).alias("_instant"),
        F.when(use_fast_path, F.array(fast_result)).otherwise(strict_result),
    )


def _validate_payload(parsed: Column, allow_quoted_numbers: bool) -> Column:
    """Validate the strictly parsed `value` and return its result struct."""
    text = F.col("value")
    is_blank = text.isNull() | text.rlike(_BLANK_PATTERN)
    parse_error = F.when(is_blank, "empty message").otherwise("malformed JSON")
    error = F.when(json_values.is_malformed(parsed), parse_error)
    values, quoted_flags = {}, []
    for field in PAYLOAD_SCHEMA:
        tagged = json_values.field(parsed, field.name)
        values[field.name] = _cast_field(tagged, field, allow_quoted_numbers)
        error = error.when(F.isnull(tagged), f"missing field: {field.name}")
        error = error.when(F.isnull(values[field.name]), f"bad value: {field.name}")
        if allow_quoted_numbers and isinstance(field.dataType, NumericType):
            quoted_flags.append(json_values.is_string(tagged))
    return _build_result_struct(
        values, error, F.greatest(*quoted_flags) if quoted_flags else None
    )


def _build_result_struct(
    values: dict[str, Column], error: Column, repaired: Column | None
) -> Column:
    fields = values | {"error_message": error, "repaired": repaired}
    return F.struct(
        *[value.alias(name) for name, value in fields.items() if value is not None]
    )


def _cast_field(
    tagged: Column, field: StructField, allow_quoted_numbers: bool
) -> Column:
    """Cast the JSON value to the field's declared type, or return null if it is incompatible."""
    if field.dataType == TIMESTAMP:
        return parse_instant(json_values.string_content(tagged))
    number = json_values.number_text(tagged)
    if field.dataType == STRING:
        text = F.coalesce(json_values.string_content(tagged), number)
        return F.when(text != "", text) if field.name == "ride_id" else text
    if allow_quoted_numbers:
        number = F.coalesce(number, json_values.quoted_number_text(tagged))
    return number.try_cast(field.dataType)
