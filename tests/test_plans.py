"""Scalability tests for query plan structure and data skew handling."""

import io
from contextlib import redirect_stdout

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridestitch import recover_sessions
from ridestitch.operators import panes, proximity
from ridestitch.operators.lookups import salted_left_join
from ridestitch.operators.sessions import summarize_sessions
from ridestitch.operators.tracks import compute_ride_steps
from ridestitch.plans.catalog import discover_queries
from ridestitch.runtime import persisted, settings
from ridestitch.sinks.batches import BatchId
from ridestitch.sinks.ledger import SessionSummaryStore
from ridestitch.sinks.session_tables import SessionTables
from tests import brute_force
from tests.builders import make_change, make_event, make_dataframe
from tests.compare import assert_matches_sql, assert_same_rows, collect_rows

ROW_COUNT = 60_000


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    explain_conf = {"spark.sql.maxMetadataStringLength": "10000"}
    with settings(df.sparkSession, explain_conf), redirect_stdout(
        io.StringIO()
    ) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition."""
    partition_ids = df.select("*", F.spark_partition_id().alias("task")).toPandas()[
        "task"
    ]
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def query_plan(spark, samples):
    return lambda name: get_executed_plan(
        discover_queries()[name](spark, str(samples / "sf0.001"))
    )


@pytest.fixture
def skewed_events(spark):
    """Yield synthetic events, one per second, with a third sharing a single ride ID.

    Automatic broadcast joins and partition coalescing are disabled to simulate a large dataset.
    """
    large_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, large_data_conf):
        yield spark.range(ROW_COUNT).selectExpr(
            "id AS message_id",
            "if(id % 3 = 0, 'shared', string(id div 60)) AS ride_id",
            *[
                f"timestamp_seconds(id) AS {name}"
                for name in ("received_at", "ts", "timestamp")
            ],
            "0 AS point_idx",
            "46D AS latitude",
            "-31D AS longitude",
            "'enroute' AS ride_status",
        )


@pytest.mark.parametrize("name", ["parse_rides", "parse_errors"])
def test_messages_are_parsed_in_jvm_without_reparsing_for_filters(query_plan, name):
    plan = query_plan(name)
    assert (
        plan.count("from_json") == 2
    ), "the plain reading, and the strict one for doubtful rows"
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "name",
    "ride_trips position_jumps meter_audit status_transitions gap_sweep late_wait_sweep".split(),
)
def test_order_dependent_queries_scan_events_once(query_plan, name):
    assert query_plan(name).count("FileScan") == 1


def test_session_window_merges_scales_partitions_with_input_size(
    spark, data_dir, tasks_needed
):
    query = discover_queries()["session_window_merges"]
    last_shuffle = (
        get_executed_plan(query(spark, data_dir))
        .partition("Exchange")[2]
        .splitlines()[0]
    )
    assert f", {tasks_needed}), REPARTITION_BY_NUM" in last_shuffle
    assert assert_matches_sql(spark, query, data_dir)


def test_session_rollup_does_not_rescan_source_table(query_plan):
    assert "FileScan" not in query_plan("session_rollup")


def test_lookup_reads_only_target_table(spark, tmp_path):
    tables = SessionTables(spark, str(tmp_path))
    tables.apply(
        make_dataframe(
            spark, "session_changes", [make_change(1, "a1", 1), make_change(2, "b1", 1)]
        )
    )
    for file in tmp_path.glob("sessions/table=sessions_b/*/*/*.parquet"):
        file.write_bytes(b"made unreadable for the test")
    assert "EqualTo(session_id,a1)" in get_executed_plan(tables.lookup("a1"))


def test_upsert_filters_large_table_to_batch_keys_before_shuffle(spark, tmp_path):
    tables = SessionTables(spark, str(tmp_path))
    seed_df = make_dataframe(
        spark, "session_changes", [make_change(1, "", 1)]
    ).withColumn("number", F.explode(F.sequence(F.lit(1), F.lit(ROW_COUNT))))
    tables.upsert(
        seed_df.withColumn("session_id", F.md5(F.col("number").cast("string")))
    )
    key = tables.read().first().session_id
    batch_df = make_dataframe(
        spark, "session_changes", [make_change(2, key, 2)]
    ).dropDuplicates(["session_id"])
    low_broadcast_threshold_conf = {"spark.sql.autoBroadcastJoinThreshold": "1k"}
    with settings(spark, low_broadcast_threshold_conf), persisted(
        batch_df
    ) as incoming_df:
        existing_df = tables.storage.rivals(incoming_df)
        plan_above_scan = get_executed_plan(existing_df).partition("FileScan")[0]
        assert "LeftSemi" in plan_above_scan and "Exchange" not in plan_above_scan
        assert all(
            f"table=sessions_{key[0]}/" in file for file in existing_df.inputFiles()
        )
        assert existing_df.count() == 1


def test_summary_store_merges_only_sessions_affected_by_new_events(spark, tmp_path):
    def make_summaries(*events):
        return summarize_sessions(make_dataframe(spark, "ride_events", list(events)))

    def capture_merge(old_df, new_df):
        captured.extend(
            df.select("ride_id", "count_events").collect() for df in (old_df, new_df)
        )

    store = SessionSummaryStore(spark, str(tmp_path))
    captured = []
    store.merge(
        make_summaries(
            make_event(1, "a", 0), make_event(2, "a", 100), make_event(3, "b", 100)
        ),
        BatchId("q", 0),
    )
    store.merge(make_summaries(make_event(4, "a", 110)), BatchId("q", 1), capture_merge)
    assert captured == [[("a", 1)], [("a", 2)]]
    assert sorted(row.count_events for row in store.read().collect()) == [1, 1, 2]


def test_only_rides_out_of_session_order_reach_python(spark, monkeypatch):
    def fire_only_out_of_order(rows, bounds, gap, original_fire=panes._fire):
        if set(rows["ride_id"].to_pylist()) != {"stray"}:
            raise AssertionError("a ride in order has reached Python")
        return original_fire(rows, bounds, gap)

    monkeypatch.setattr(panes, "_fire", fire_only_out_of_order)
    times_by_ride = {"tidy": [0, 20, 10, 90, 95], "stray": [0, 50, 25, 90, 95]}
    events = [
        make_event(
            10 * event_idx + ride_idx,
            ride_id,
            times[event_idx],
            watermark=14 * event_idx,
        )
        for ride_idx, (ride_id, times) in enumerate(times_by_ride.items())
        for event_idx in range(5)
    ]
    panes_df = panes.replay_panes(make_dataframe(spark, "ride_events", events))
    assert_same_rows(panes_df, brute_force.simulate_live_job(events).panes)


def test_dense_block_is_split_and_linked_sites_are_not_compared(spark):
    sites_df = spark.range(ROW_COUNT).selectExpr(
        "string(id) AS node",
        "IF(id = 0, 'loner', 'crowd') AS component",
        "id % 2 = 0 AS is_start",
        "1 AS kind",
        "0L AS time",
        *[f"id / 1000 AS {axis}" for axis in "xyz"],
    )
    tiles_df = proximity.build_candidate_tiles(
        sites_df, proximity.MatchThreshold(30, 400)
    )
    sizes = [row["count"] for row in tiles_df.groupBy("tile").count().collect()]
    assert max(sizes) < 1.5 * proximity.SITES_PER_TILE
    assert sum(sizes) == ROW_COUNT // 2 + len(
        sizes
    ), "each end meets the one start that is not linked"


def test_hot_key_forms_single_complete_session(skewed_events):
    (session,) = collect_rows(
        recover_sessions(skewed_events).where("session_id = 'shared'")
    )
    assert session["count_events"] == ROW_COUNT // 3


def test_ride_steps_distribute_hot_key_across_partitions(skewed_events):
    steps_df = compute_ride_steps(skewed_events).select("ride_id", "step_seconds")
    assert max_partition_fraction(steps_df) < 0.25
    assert (
        steps_df.where("ride_id = 'shared' AND step_seconds = 3").count()
        == ROW_COUNT // 3 - 1
    )


def test_salted_join_distributes_hot_key_and_matches_unsalted_join(skewed_events):
    events_df = skewed_events.select("ride_id", "message_id")
    lookup_df = events_df.groupBy("ride_id").count().where("ride_id <> '7'")
    joined_df = salted_left_join(events_df, lookup_df, "ride_id", salt_by="message_id")
    assert max_partition_fraction(joined_df) < 0.25
    assert_same_rows(
        joined_df, collect_rows(events_df.join(lookup_df, "ride_id", "left"))
    )
