"""Train models on a data directory and apply them to the same data or a time-based holdout set."""

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridestitch.models.anomalies import score_rides
from ridestitch.models.demand import forecast_week
from ridestitch.models.resumption import (
    fit_resumption,
    predict_resumption,
    unfinished_sessions,
)
from ridestitch.models.stands import assign_to_stands
from ridestitch.models.tariff import learn_tariff
from ridestitch.models.trip_duration import DurationModel
from ridestitch.operators.tracks import pickups, trips
from ridestitch.runtime import checkpoint_reliably
from ridestitch.sources.tables import read_table

HOLD_OUT_FROM = datetime(2025, 4, 1, tzinfo=timezone.utc)
FORECAST_WEEK = datetime(2025, 3, 22, tzinfo=timezone.utc)


def tariff_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the per-kilometre and per-minute rates for each hour of the day.

    The rates are fitted to meter increments so they can be checked against the published tariff.
    """
    return learn_tariff(read_table(spark, data_dir, "ride_events"))


def trip_duration_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return actual and predicted durations of holdout trips, training on trips that ended earlier.

    Predictions use only features available at pickup, so they can be used to estimate arrival times.
    """
    completed_trips = checkpoint_reliably(
        trips(read_table(spark, data_dir, "ride_events"))
    )
    model = DurationModel.fit(
        completed_trips.filter(F.col("dropoff_ts") < holdout_start)
    )
    predictions = model.predict(
        completed_trips.filter(F.col("pickup_ts") >= holdout_start)
    )
    return predictions.select("ride_id", "duration_seconds", "predicted_seconds")


def session_resume_model(
    spark: SparkSession, data_dir: str, holdout_start: datetime = HOLD_OUT_FROM
) -> DataFrame:
    """Return whether each holdout session without a dropoff resumed, and the predicted probability.

    The probability distinguishes signal loss from an abandoned ride.
    """
    sessions = checkpoint_reliably(
        unfinished_sessions(read_table(spark, data_dir, "ride_events"))
    )
    is_holdout = F.col("ended_at") >= holdout_start
    model = fit_resumption(sessions.filter(~is_holdout))
    predictions = predict_resumption(model, sessions.filter(is_holdout))
    return predictions.select(
        "session_id", "window_id", "resumed", "resume_probability"
    )


def demand_forecast(
    spark: SparkSession,
    data_dir: str,
    week_start: datetime = FORECAST_WEEK,
    training_weeks: int = 5,
) -> DataFrame:
    """Return forecast and actual session counts for each hour of a week.

    The forecast is intended for shift planning and is trained only on weeks before `week_start`.
    """
    return forecast_week(
        read_table(spark, data_dir, "stored_sessions"), week_start, training_weeks
    )


def pickup_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each pickup to the nearest of twelve taxi stands found by clustering.

    The stands are placed to minimize the distance from waiting vehicles to pickups.
    """
    return assign_to_stands(
        checkpoint_reliably(pickups(read_table(spark, data_dir, "ride_events")))
    )


def ride_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ride for anomalies in its fare, route and device faults.

    High scores flag tampered meters, detours and faulty devices for inspection.
    """
    return score_rides(read_table(spark, data_dir, "ride_events"))
