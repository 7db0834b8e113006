"""Time arithmetic and time text in UTC, whatever the session's time zone is."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridestitch.config import DAY, HOUR, MILLISECOND, MINUTE, SECOND

_DATE_TIME = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}"
_INSTANT = rf"\A{_DATE_TIME}(?:\.[0-9]+)?(?:Z|[+-][0-9]{{2}}:[0-9]{{2}})\z"
_UTC_MILLIS = rf"{_DATE_TIME}\.[0-9]{{3}}Z"
_WINDOW_ID = rf"\A\[{_UTC_MILLIS}\.\.{_UTC_MILLIS}\)\z"


def floor_to(value: Column, step: int | Column) -> Column:
    """The greatest multiple of `step` that does not exceed the integer `value`."""
    return value - F.pmod(value, F.lit(step))


def floor_div(value: Column, step: int | Column) -> Column:
    """Integer division that rounds down, exact over the whole range of bigint."""
    return F.call_function("div", floor_to(value, step), F.lit(step))


def truncate(instant: Column | str, unit: int) -> Column:
    """The start of the period of `unit` microseconds, aligned to UTC, that holds `instant`."""
    return F.timestamp_micros(floor_to(F.unix_micros(instant), unit))


def to_millis(instant: Column | str) -> Column:
    """`instant` cut to milliseconds, the precision of both clocks of an event."""
    return F.timestamp_millis(F.unix_millis(instant))


def utc_date(instant: Column | str) -> Column:
    """The UTC calendar date of `instant`."""
    return F.date_from_unix_date(floor_div(F.unix_micros(instant), DAY).cast("int"))


def utc_hour(instant: Column | str) -> Column:
    """The UTC hour of the day, 0 to 23."""
    return _extract_time_field(instant, HOUR, DAY)


def utc_minute(instant: Column | str) -> Column:
    """The minute of the UTC hour, 0 to 59."""
    return _extract_time_field(instant, MINUTE, HOUR)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """`end` minus `start` in microseconds."""
    return F.unix_micros(end) - F.unix_micros(start)


def millis_between(start: Column | str, end: Column | str) -> Column:
    """`end` minus `start` in whole milliseconds, rounded down."""
    return floor_div(micros_between(start, end), MILLISECOND)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """`end` minus `start` in seconds, with the fraction."""
    return micros_between(start, end) / SECOND


def wall_clock_micros(local_time: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a timestamp that has no time zone."""
    elapsed = local_time - F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19, 6)") * SECOND).cast("bigint")


def parse_instant(text: Column) -> Column:
    """Read ISO-8601 text with a zone offset, to the millisecond; anything else gives null."""
    return F.when(text.rlike(_INSTANT), to_millis(text.try_cast("timestamp_ltz")))


def format_hour(instant: Column | str) -> Column:
    """Text like 2025-03-29T08."""
    return F.concat(
        utc_date(instant).cast("string"), F.lit("T"), _zero_pad(utc_hour(instant), 2)
    )


def format_instant(instant: Column | str) -> Column:
    """Text like 2025-03-29T08:05:09.040Z."""
    return F.concat(
        format_hour(instant),
        F.lit(":"),
        _zero_pad(utc_minute(instant), 2),
        F.lit(":"),
        _zero_pad(_extract_time_field(instant, SECOND, MINUTE), 2),
        F.lit("."),
        _zero_pad(_extract_time_field(instant, MILLISECOND, SECOND), 3),
        F.lit("Z"),
    )


def format_window(start: Column, end: Column) -> Column:
    """The id of a half-open window: [START..END)."""
    return F.concat(
        F.lit("["), format_instant(start), F.lit(".."), format_instant(end), F.lit(")")
    )


def is_window_id(text: Column) -> Column:
    """Whether text is laid out like the result of `format_window`."""
    return text.rlike(_WINDOW_ID)


def parse_window(window_id: Column) -> tuple[Column, Column]:
    """Start and end of an id that `has_window_form`; null where it names no real time."""
    times = F.btrim(window_id, F.lit("[)"))
    start, end = (F.substring_index(times, "..", side) for side in (1, -1))
    return start.try_cast("timestamp_ltz"), end.try_cast("timestamp_ltz")


def reporting_periods(instant: Column | str) -> Column:
    """The names of the hour, the day and the all-time period that hold `instant`."""
    return F.array(format_hour(instant), utc_date(instant).cast("string"), F.lit("all"))


def _extract_time_field(instant: Column | str, unit: int, cycle: int) -> Column:
    return (F.pmod(F.unix_micros(instant), F.lit(cycle)) / unit).cast("int")


def _zero_pad(number: Column, digits: int) -> Column:
    return F.lpad(number.cast("string"), digits, "0")
