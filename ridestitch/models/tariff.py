"""Estimate per-kilometre and per-minute rates from meter data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY
from ridestitch.functions.clock import utc_hour
from ridestitch.functions.numbers import is_finite
from ridestitch.operators.tracks import is_plausible_step, compute_ride_steps

# A determinant below this fraction of its upper bound is rounding noise, so the fit is not unique.
_SINGULARITY_TOLERANCE = 1e-12


def learn_tariff(events: DataFrame, min_steps: int = 30) -> DataFrame:
    """Estimate the tariff for each UTC hour of the day with at least `min_steps` metered steps."""
    steps = compute_ride_steps(events, "meter_increment").filter(is_metered_step())
    charges = steps.withColumns({"hour_of_day": utc_hour("ts"), **step_charge()})
    tariff = fit_tariff(charges).withColumnRenamed("samples", "step_count")
    return tariff.filter(F.col("step_count") >= min_steps)


def is_metered_step() -> Column:
    """Return whether a step links consecutive events, so that its meter increment is its charge."""
    seconds = F.col("step_seconds")
    return (
        (F.col("point_idx").cast("bigint") - F.col("previous.point_idx") == 1)
        & (seconds > 0)
        & (seconds < DEFAULT_POLICY.gap_seconds)
        & is_finite("meter_increment")
        & is_plausible_step()
    )


def step_charge() -> dict[str, Column]:
    """Return a step's `km`, `minutes` and `charge` columns, as expected by `fit_tariff`."""
    return {
        "km": F.col("step_metres") / 1000,
        "minutes": F.col("step_seconds") / 60,
        "charge": F.col("meter_increment"),
    }


def fit_tariff(charges: DataFrame) -> DataFrame:
    """Regress `charge` on `km` and `minutes` per `hour_of_day` by least squares, with no intercept.

    A single aggregation computes the sums for the normal equations, which are solved in closed form.
    """

    def dot(left: str, right: str) -> Column:
        return F.sum(F.col(left) * F.col(right))

    sums = charges.groupBy("hour_of_day").agg(
        F.count("*").alias("samples"),
        dot("km", "km").alias("kk"),
        dot("km", "minutes").alias("km"),
        dot("minutes", "minutes").alias("mm"),
        dot("km", "charge").alias("kc"),
        dot("minutes", "charge").alias("mc"),
        dot("charge", "charge").alias("cc"),
    )
    kk, km, mm, kc, mc, cc = map(F.col, ("kk", "km", "mm", "kc", "mc", "cc"))
    determinant = F.when(
        kk * mm - km * km > _SINGULARITY_TOLERANCE * kk * mm, kk * mm - km * km
    )
    per_km = (mm * kc - km * mc) / determinant
    per_minute = (kk * mc - km * kc) / determinant
    squared_residuals = F.abs(cc - per_km * kc - per_minute * mc)
    return sums.select(
        "hour_of_day",
        "samples",
        per_km.alias("per_km"),
        per_minute.alias("per_minute"),
        F.sqrt(squared_residuals / F.col("samples")).alias("rmse"),
    )
