"""Tests for atomic writes, upserts, table routing and partition expiry."""

import os
from datetime import date, datetime, timezone
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ridestitch.batch.change_log import (
    change_log,
    compact,
    write_change_feed,
    read_change_feed,
)
from ridestitch.schemas import SESSION_CHANGE_SCHEMA
from ridestitch.sinks import partitioned
from ridestitch.sinks.batches import BatchId, BatchTable
from ridestitch.sinks.dataset import Dataset
from ridestitch.sinks.session_tables import SessionTables
from tests.builders import (
    EDGE_CASE_IDS,
    at,
    make_change,
    make_dataframe,
    make_edge_case_changes,
)
from tests.compare import assert_same_rows, collect_rows

SECONDS_PER_DAY = 86400


def make_changes_df(spark, *rows: dict):
    return make_dataframe(spark, "session_changes", list(rows))


def ids(df) -> list[int]:
    return sorted(row["change_id"] for row in collect_rows(df))


def get_data_file_mtimes(directory: Path) -> dict[Path, int]:
    return {file: file.stat().st_mtime_ns for file in directory.rglob("part-*.parquet")}


def test_append_with_batch_id_is_idempotent_across_writers(spark, tmp_path):
    for batch_id in (0, 1, 1, 0):
        table = BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA)
        table.append(
            make_changes_df(spark, make_change(batch_id, "a", 1)),
            BatchId("query", batch_id),
        )
    table.append(
        make_changes_df(spark, make_change(9, "a", 1)), BatchId("another query", 0)
    )
    assert ids(table.read()) == [0, 1, 9]


def test_empty_batch_leaves_no_files(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA)
    table.append(make_changes_df(spark), BatchId("query"))
    assert table.read().isEmpty() and not list(tmp_path.iterdir())


def test_failed_overwrite_preserves_existing_rows(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA)
    table.append(make_changes_df(spark, make_change(1, "a", 1)))
    with pytest.raises(Exception, match="made-up failure"):
        table.overwrite(
            table.read().withColumn("change_id", F.raise_error("made-up failure"))
        )
    assert ids(BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA).read()) == [1]


def test_writer_deletes_only_its_own_superseded_directories(spark, tmp_path):
    BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA).append(
        make_changes_df(spark, make_change(1, "a", 1))
    )
    existing_files = get_data_file_mtimes(tmp_path)
    table = BatchTable(spark, str(tmp_path), SESSION_CHANGE_SCHEMA, grace_seconds=0)
    for change_id in (2, 3):
        table.overwrite(make_changes_df(spark, make_change(change_id, "a", 1)))
    assert ids(table.read()) == [3]
    assert table.unused_paths() == [str(file.parent.parent) for file in existing_files]


def test_upsert_results_are_independent_of_batching(spark, tmp_path):
    rows = make_edge_case_changes(seed=5)
    single_batch_tables = SessionTables(spark, f"{tmp_path}/at_once")
    single_batch_tables.apply(make_changes_df(spark, *rows))

    tables = SessionTables(spark, f"{tmp_path}/batched")
    batches = [rows[::-1][start::3] for start in range(3)]
    for batch_id in (0, 1, 1, 2):
        tables.apply(
            make_changes_df(spark, *batches[batch_id]), BatchId("query", batch_id)
        )
        keys = [row["session_id"] for row in collect_rows(tables.read())]
        assert len(keys) == len(set(keys))
    assert_same_rows(tables.read(), collect_rows(single_batch_tables.read()))
    assert_same_rows(
        tables.unroutable.read(), [row for row in rows if not row["session_id"]]
    )


def test_upsert_rewrites_only_files_with_superseded_rows(spark, tmp_path):
    tables = SessionTables(spark, str(tmp_path))
    tables.apply(
        make_changes_df(
            spark,
            make_change(1, "a1", 10),
            make_change(2, "b1", 10),
            make_change(3, "a2", 10),
        )
    )
    a1_file = [name for name in tables.storage.files() if "sessions_a" in name][0]
    tables.apply(make_changes_df(spark, make_change(6, "a3", 10)))
    files_before = set(tables.storage.files())
    next_day = at(SECONDS_PER_DAY)
    tables.apply(
        make_changes_df(
            spark,
            make_change(4, "a1", 16, ingested_at=next_day),
            make_change(5, "b1", 9),
        )
    )

    assert files_before - set(tables.storage.files()) == {a1_file}
    assert ids(tables.read()) == [2, 3, 4, 6]
    assert [row["ingest_day"] for row in collect_rows(tables.lookup("a1"))] == [
        next_day.date()
    ]


def test_catalog_tables_return_current_rows_after_each_write(spark, tmp_path):
    tables = Dataset(spark, f"{tmp_path}/it's here", name="depot").sessions
    reader = spark.newSession()
    tables.upsert(
        make_changes_df(spark, make_change(1, "a1", 1), make_change(2, "A1", 1))
    )
    assert ids(reader.sql("SELECT * FROM depot.sessions_a")) == [1]
    assert not reader.catalog.tableExists("depot.sessions_b")

    tables.upsert(
        make_changes_df(
            spark,
            make_change(3, "b1", 1),
            make_change(4, "a1", 2, ingested_at=at(SECONDS_PER_DAY)),
        )
    )
    ids_by_suffix = {
        suffix: ids(reader.table(f"depot.sessions_{suffix}"))
        for suffix in ("a", "b", "x41")
    }
    assert ids_by_suffix == {"a": [4], "b": [3], "x41": [2]}
    assert (
        "begins with 'A'" in reader.catalog.getTable("depot.sessions_x41").description
    )

    tables.expire(date(2026, 4, 1))
    ids_by_suffix = {
        suffix: ids(reader.table(f"depot.sessions_{suffix}"))
        for suffix in ids_by_suffix
    }
    assert ids_by_suffix == {"a": [4], "b": [], "x41": []}
    assert (
        reader.table("depot.sessions_a").dtypes
        == reader.table("depot.sessions_b").dtypes
    )


def test_reader_sees_latest_version_after_old_manifests_are_pruned(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(partitioned, "_KEPT_LISTINGS", 1)
    reader = SessionTables(spark, str(tmp_path))
    writer = SessionTables(spark, str(tmp_path))
    assert ids(reader.read()) == []
    for version in (1, 2, 3):
        writer.upsert(make_changes_df(spark, make_change(version, "a", version)))
    assert ids(reader.read()) == [3]
    assert len(list(tmp_path.glob("sessions/_versions/*.json"))) == 1


def test_routes_by_first_character_to_clustered_tables_with_metadata(spark, tmp_path):
    keys = [key + suffix for key in EDGE_CASE_IDS for suffix in "zaM"]
    tables = SessionTables(spark, str(tmp_path), prefix="rides")
    tables.apply(
        make_changes_df(
            spark,
            *[make_change(change_id, key, 1) for change_id, key in enumerate(keys)],
        )
    )

    definitions = tables.definitions()
    assert {table["name"] for table in definitions} == {
        f"rides_{key[0]}" for key in keys
    }
    assert all(
        table["description"] and table["retention_days"] == 365 for table in definitions
    )
    for file in get_data_file_mtimes(tmp_path):
        stored_keys = (
            pq.ParquetFile(file).read(["session_id"])["session_id"].to_pylist()
        )
        assert (
            stored_keys == sorted(stored_keys)
            and len({key[0] for key in stored_keys}) == 1
        )
        assert os.path.relpath(file, tmp_path).isascii()
    for key in ("Cz", "🚕a", " cM"):
        assert [row["session_id"] for row in collect_rows(tables.lookup(key))] == [key]


def test_expire_drops_only_partitions_past_retention(spark, tmp_path):
    last_expired = datetime(2024, 4, 1, 23, 59, 59)
    first_retained = datetime(2024, 4, 2)
    rows = [
        make_change(1, "a1", 1, ingested_at=last_expired),
        make_change(2, "a2", 1, ingested_at=first_retained),
    ]
    SessionTables(spark, str(tmp_path)).apply(make_changes_df(spark, *rows))
    mtimes_before = get_data_file_mtimes(tmp_path)
    for _ in range(2):
        SessionTables(spark, str(tmp_path)).expire(date(2025, 4, 2))
        assert ids(SessionTables(spark, str(tmp_path)).read()) == [2]
    assert get_data_file_mtimes(tmp_path) == mtimes_before
    (unused_path,) = SessionTables(spark, str(tmp_path)).storage.unused_paths()
    assert unused_path.endswith("ingest_day=2024-04-01")


def test_log_compaction_is_idempotent_and_preserves_table_contents(spark, tmp_path):
    log = change_log(spark, f"{tmp_path}/log")
    log.append(make_changes_df(spark, *make_edge_case_changes(seed=6)))
    log_snapshots, tables = [], []
    for i in range(3):
        log_snapshots.append(ids(log.read()))
        if i < 2:
            tables.append(SessionTables(spark, f"{tmp_path}/{i}"))
            tables[-1].apply(log.read())
            compact(log, datetime(2025, 4, 1, tzinfo=timezone.utc))
    assert (
        len(log_snapshots[0]) > len(log_snapshots[1])
        and log_snapshots[1] == log_snapshots[2]
    )
    assert_same_rows(tables[1].read(), collect_rows(tables[0].read()))


def test_change_feed_write_is_partitioned_by_destination_and_idempotent(
    spark, tmp_path
):
    changes_df = make_changes_df(
        spark, make_change(1, "c", 10), make_change(2, "C", -1), make_change(3, "", 1)
    )
    for _ in range(2):
        write_change_feed(changes_df, str(tmp_path), BatchId("monday"))
    rows = collect_rows(read_change_feed(spark, str(tmp_path)))
    assert sorted(
        (row["table"], row["dest_table"], row["sequence_number"]) for row in rows
    ) == [
        ("sessions_c", "sessions_c", "a"),
        ("sessions_x43", "sessions_C", "ffffffff"),
    ]
    assert ids(spark.read.parquet(f"{tmp_path}/unroutable")) == [3]
