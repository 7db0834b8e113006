"""Forecast hourly ride demand for the coming week."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.config import HOUR, SECOND
from ridestitch.functions.clock import floor_div

_WEEK_HOURS = 7 * 24
_PRIOR_SESSIONS = 100


def forecast_week(
    sessions: DataFrame, week_start: datetime, training_weeks: int
) -> DataFrame:
    """Forecast a week's hourly session counts from the preceding weeks, alongside actual counts.

    The baseline is the weekday's total times the hour's share of daily demand. Each hour of the week
    is then adjusted towards its own history, which gets more weight the more sessions it contains.
    """
    origin = int(week_start.timestamp()) * SECOND
    start, end = (origin + weeks * _WEEK_HOURS * HOUR for weeks in (-training_weeks, 1))
    begin_ts = F.col("begin_timestamp")
    hour = floor_div(F.unix_micros(begin_ts) - origin, HOUR)
    counts = (
        sessions.filter(begin_ts >= F.timestamp_micros(F.lit(start)))
        .filter(begin_ts < F.timestamp_micros(F.lit(end)))
        .groupBy(F.pmod(hour, F.lit(_WEEK_HOURS)).alias("id"))
        .agg(
            F.count_if(hour < 0).alias("past"),
            F.count_if(hour >= 0).alias("actual_sessions"),
        )
    )
    week_hours = sessions.sparkSession.range(_WEEK_HOURS, numPartitions=1)
    hour_of_week = F.col("id")
    weekday_total = F.sum("past").over(Window.partitionBy(floor_div(hour_of_week, 24)))
    hour_total = F.sum("past").over(Window.partitionBy(hour_of_week % 24))
    hour_share = F.try_divide(hour_total, F.sum("past").over(Window.partitionBy()))
    expected = F.col("expected")
    correction = (F.col("past") + _PRIOR_SESSIONS) / (expected + _PRIOR_SESSIONS)
    return (
        week_hours.join(counts, "id", "left")
        .fillna(0)
        .withColumn("expected", weekday_total * F.zeroifnull(hour_share))
        .select(
            F.timestamp_micros(origin + hour_of_week * HOUR).alias("hour_start"),
            "actual_sessions",
            (expected * correction / training_weeks).alias("forecast_sessions"),
        )
    )
