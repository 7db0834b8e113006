"""Distinguish temporary signal loss from abandoned rides.

Signal loss recurs at the same locations, such as tunnels, while "cancelled" rides do not resume.
The model is the resumption rate by end status and grid cell, computed at increasing resolutions.
Cells with few observations are smoothed towards their parent cell's estimate. Fitting only counts
rows, so results are deterministic and independent of partitioning.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridestitch.config import DEFAULT_POLICY, SessionPolicy
from ridestitch.functions.geo import grid_index, is_valid_position
from ridestitch.functions.versions import is_partial
from ridestitch.operators.lookups import salted_left_join
from ridestitch.operators.sessions import (
    SUMMARY_AGGREGATIONS,
    to_session_records,
    build_event_spans,
)
from ridestitch.operators.spans import merge_spans

# Grid resolutions, from a single global cell down to cells of about 100 metres.
_CELLS_PER_DEGREE = (0, 100, 300, 900)
_PRIOR_WEIGHT = 4


def unfinished_sessions(
    events: DataFrame, policy: SessionPolicy = DEFAULT_POLICY
) -> DataFrame:
    """Return sessions without a dropoff, with their end time, last position and `resumed` flag."""
    has_valid_position = is_valid_position(F.col("latitude"), F.col("longitude"))
    gps_fix = F.when(has_valid_position, F.struct("ts", "latitude", "longitude")).alias(
        "fix"
    )
    spans = build_event_spans(events, policy, gps_fix)
    summaries = merge_spans(spans, ["ride_id"], {**SUMMARY_AGGREGATIONS, "fix": F.max})
    resumed = F.col("last_ts") < F.max("last_ts").over(Window.partitionBy("ride_id"))
    return to_session_records(
        summaries,
        policy,
        F.timestamp_micros("last_ts").alias("ended_at"),
        "fix.latitude",
        "fix.longitude",
        resumed.alias("resumed"),
    ).filter(is_partial())


def fit_resumption(sessions: DataFrame) -> DataFrame:
    """Return the model as a table of ended and resumed session counts per context."""
    return (
        sessions.select(F.explode(_contexts()).alias("context"), "resumed")
        .groupBy("context")
        .agg(F.count("*").alias("ended"), F.count_if("resumed").alias("went_on"))
    )


def predict_resumption(model: DataFrame, sessions: DataFrame) -> DataFrame:
    """Add `resume_probability`, using only each session's end status and last position."""

    def update_estimate(prior: Column, counts: Column) -> Column:
        n_resumed = F.zeroifnull(counts["went_on"])
        n_ended = F.zeroifnull(counts["ended"])
        return (n_resumed + _PRIOR_WEIGHT * prior) / (n_ended + _PRIOR_WEIGHT)

    with_contexts = sessions.withColumn("contexts", _contexts())
    # The collected list has one entry per grid resolution.
    coarse_to_fine = F.sort_array(F.collect_list(F.struct(*model.columns)))
    scores = (
        with_contexts.select("contexts")
        .distinct()
        .withColumn("context", F.explode("contexts"))
        .join(model, "context", "left")
        .groupBy("contexts")
        .agg(
            F.aggregate(coarse_to_fine, F.lit(0.5), update_estimate).alias(
                "resume_probability"
            )
        )
    )
    return salted_left_join(
        with_contexts, scores, "contexts", salt_by="window_id"
    ).drop("contexts")


def _contexts() -> Column:
    """Build an array of a session's end status and last grid cell at each resolution."""
    contexts = [
        F.struct(
            F.lit(resolution).alias("cells_per_degree"),
            "end_status",
            grid_index("latitude", resolution).alias("cell_row"),
            grid_index("longitude", resolution).alias("cell_col"),
        )
        for resolution in _CELLS_PER_DEGREE
    ]
    return F.array(*contexts)
