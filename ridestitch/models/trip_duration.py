"""Predict trip duration from the pickup and dropoff positions and the time of day."""

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridestitch.functions.clock import utc_hour
from ridestitch.functions.geo import EARTH_RADIUS_METRES, metres_between

# Distance offset for the fixed overhead of departing and stopping, however short the trip is.
_MANOEUVRE_METRES = 200
_TRIM_FRACTION = 0.05


@dataclass(frozen=True)
class DurationModel:
    """Linear regression of log duration on log distances and the one-hot encoded hour of day."""

    regression: LinearRegressionModel | None

    @classmethod
    def fit(cls, trips: DataFrame) -> "DurationModel":
        """Fit the model, scanning `trips` several times.

        Meters left running produce extreme outliers, so the model is refit after trimming the trips
        with the most extreme residuals in the initial fit.
        """
        if trips.isEmpty():
            return cls(None)
        examples = trips.select(_features(), F.log("duration_seconds").alias("label"))
        estimator = LinearRegression(solver="normal", regParam=0.001)
        predictions = estimator.fit(examples).transform(examples)
        residuals = predictions.withColumn(
            "residual", F.col("label") - F.col("prediction")
        )
        low, high = residuals.approxQuantile(
            "residual", [_TRIM_FRACTION, 1 - _TRIM_FRACTION], 1e-4
        )
        inliers = residuals.filter(F.col("residual").between(low, high)).select(
            "features", "label"
        )
        return cls(estimator.fit(inliers))

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add `predicted_seconds`, which is null if the training data was empty."""
        if self.regression is None:
            return trips.withColumn("predicted_seconds", F.lit(None).cast("double"))
        scored = self.regression.transform(trips.select("*", _features()))
        # Clamp the prediction so that extreme distances cannot overflow the exponential.
        log_seconds = F.least(F.greatest("prediction", F.lit(-20)), F.lit(20))
        return scored.select(
            *trips.columns, F.exp(log_seconds).alias("predicted_seconds")
        )


def _features() -> Column:
    straight_line = metres_between("pickup_", "dropoff_")
    latitude_delta = F.abs(F.col("dropoff_latitude") - F.col("pickup_latitude"))
    north_south = F.radians(latitude_delta) * EARTH_RADIUS_METRES
    manhattan = north_south + F.sqrt(
        F.abs(straight_line * straight_line - north_south * north_south)
    )
    log_distances = [
        F.log(metres + _MANOEUVRE_METRES) for metres in (straight_line, manhattan)
    ]
    pickup_hour = utc_hour("pickup_ts")
    hour_one_hot = [(pickup_hour == hour).cast("double") for hour in range(24)]
    return array_to_vector(F.array(*log_distances, *hour_one_hot)).alias("features")
