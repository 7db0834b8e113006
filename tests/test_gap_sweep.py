"""Tests for the gap sweep and its session merging, including inputs too large for one task."""

import pytest

from ridestitch.plans.sessions.tuning import gap_sweep, split_ride_loss
from tests.builders import at, make_event, write_tables
from tests.compare import assert_matches_sql
from tests.test_plans import get_executed_plan


def test_sessions_are_not_sorted_once_per_gap(spark, odd_data):
    plan_after_explode = get_executed_plan(gap_sweep(spark, odd_data)).partition(
        "Generate"
    )[0]
    assert "Sort" not in plan_after_explode


def test_merged_session_takes_begin_and_end_from_any_subsession(spark, tmp_path):
    events = [
        make_event(1, "ride", 0),
        make_event(2, "ride", 15, timestamp=at(900), ride_status="dropoff"),
        make_event(3, "ride", 30, timestamp=at(-900), ride_status="pickup"),
        make_event(4, "ride", 45),
        make_event(5, "ride", 65),
    ]
    actual_df = gap_sweep(
        spark, write_tables(tmp_path, ride_events=events), gaps=[20, 10, 30, 20]
    )
    expected = [(10, 5, 0, 5, 1, 0), (20, 2, 1, 1, 1, 22.5), (30, 1, 1, 0, 0, 65)]
    assert sorted(actual_df.collect()) == expected


@pytest.mark.parametrize("query", [gap_sweep, split_ride_loss])
def test_merge_partition_count_scales_with_input_size(
    spark, query, data_dir, tasks_needed
):
    assert (
        get_executed_plan(query(spark, data_dir)).count(
            f", {tasks_needed}), REPARTITION_BY_NUM"
        )
        == 2
    )
    assert assert_matches_sql(spark, query, data_dir)
