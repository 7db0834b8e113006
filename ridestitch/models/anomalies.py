"""Score each ride for meter tampering, detours and device faults."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.functions.clock import utc_hour
from ridestitch.functions.geo import metres_between
from ridestitch.models.tariff import fit_tariff, is_metered_step, step_charge
from ridestitch.operators.tracks import (
    TRACK_ORDER,
    is_plausible_step,
    compute_ride_steps,
)
from ridestitch.runtime import checkpoint_reliably

# Lower bound on each signal's spread, for fleets with almost no variance between rides.
_MIN_SPREAD = {"meter": 0.02, "detour": 0.05, "device": 0.02}
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
_METER_TOLERANCE = 0.01
# Additive smoothing for the ratios, so that noise does not make very short rides outliers.
_SLACK_METRES = 500
_SLACK_STEPS = 5


def score_rides(events: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return three ratios, their scores and the suspected anomaly for each ride with a position.

    - `fare_ratio` is the actual charge divided by the charge under the fleet's tariff for that hour;
    - `detour_ratio` is the track length divided by the straight-line distance between its endpoints;
    - `fault_share` is the fraction of steps with implausible movement or an inconsistent meter.

    Each score is a robust z-score measuring how far the ride is above the fleet median.
    `suspicion` names the highest-scoring signal if it reaches `threshold`, and is null otherwise.
    """
    rides = _ratios(checkpoint_reliably(_ride_totals(events)))
    signals = {
        "meter": F.log("fare_ratio"),
        "detour": F.log("detour_ratio"),
        "device": F.col("fault_share"),
    }
    quartile_aggs = [
        F.percentile_approx(signal, [0.25, 0.5, 0.75]) for signal in signals.values()
    ]
    scores = {
        name: _robust_score(signal, quartiles, _MIN_SPREAD[name])
        for (name, signal), quartiles in zip(
            signals.items(), rides.agg(*quartile_aggs).first()
        )
    }
    named_scores = [
        F.struct(scores[name].alias("score"), F.lit(name).alias("name"))
        for name in scores
    ]
    top_signal = F.greatest(*named_scores)
    return rides.select(
        "*",
        *[score.alias(f"{name}_score") for name, score in scores.items()],
        top_signal["score"].alias("anomaly_score"),
        F.when(top_signal["score"] >= threshold, top_signal["name"]).alias("suspicion"),
    )


def _ride_totals(events: DataFrame) -> DataFrame:
    meter_delta = F.col("meter_reading") - F.col("previous.meter_reading")
    is_meter_consistent = (
        F.abs(meter_delta - F.col("meter_increment")) <= _METER_TOLERANCE
    )
    is_faulty = ~is_plausible_step() | (is_metered_step() & ~is_meter_consistent)
    is_charged = is_metered_step() & is_meter_consistent
    point = F.struct(*TRACK_ORDER, "latitude", "longitude")
    return (
        compute_ride_steps(events, "meter_reading", "meter_increment")
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("points"),
            F.count_if(is_faulty).alias("faults"),
            F.sum(F.when(is_plausible_step(), F.col("step_metres")).otherwise(0)).alias(
                "track_metres"
            ),
            F.min(point).alias("first"),
            F.max(point).alias("last"),
            *[
                F.sum(F.when(is_charged, term)).alias(name)
                for name, term in step_charge().items()
            ],
        )
        .withColumn("hour_of_day", utc_hour("first.ts"))
        .withColumn("straight_metres", metres_between("first.", "last."))
        .drop("first", "last")
    )


def _ratios(totals: DataFrame) -> DataFrame:
    # Normalize by duration so that every ride has equal weight in the tariff fit.
    rates = totals.dropna(subset="charge").withColumns(
        {name: F.col(name) / F.col("minutes") for name in step_charge()}
    )
    # Safe to broadcast: at most 24 rows.
    tariff = F.broadcast(
        fit_tariff(rates).select("hour_of_day", "per_km", "per_minute")
    )
    expected_charge = F.col("per_km") * F.col("km") + F.col("per_minute") * F.col(
        "minutes"
    )
    detour = (F.col("track_metres") + _SLACK_METRES) / (
        F.col("straight_metres") + _SLACK_METRES
    )
    return totals.join(tariff, "hour_of_day", "left").select(
        "ride_id",
        "points",
        F.when(expected_charge > 0, F.col("charge") / expected_charge).alias(
            "fare_ratio"
        ),
        detour.alias("detour_ratio"),
        (F.col("faults") / (F.col("points") - 1 + _SLACK_STEPS)).alias("fault_share"),
    )


def _robust_score(
    signal: Column, quartiles: list[float] | None, min_spread: float
) -> Column:
    lower, median, upper = quartiles or (0.0, 0.0, 0.0)
    spread = max((upper - lower) / _NORMAL_IQR, min_spread)
    return F.greatest((signal - median) / spread, F.lit(0.0))
