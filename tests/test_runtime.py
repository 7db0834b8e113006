"""Tests for checkpoint and workspace directories and scoped Spark configuration."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from ridestitch.runtime import (
    CHECKPOINT_DIR_CONF,
    checkpoint_reliably,
    new_workspace,
    settings,
)
from ridestitch.sinks.folders import Folder


def test_checkpoints_and_workspaces_use_configured_directory(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_DIR_CONF))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    assert checkpoint_reliably(spark.range(3)).count() == 3
    assert set(checkpoint_dir.glob("*/rdd-*")) > checkpoints_before
    assert Path(new_workspace(spark, "trial")).is_relative_to(checkpoint_dir)


def test_requires_shared_checkpoint_dir_on_cluster():
    # Stub SparkSession: no connection is made to this master.
    stub_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_CONF):
        new_workspace(SimpleNamespace(sparkContext=stub_context, conf={}), "trial")


def test_scoped_settings_preserve_user_config_and_reset_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    original_value = spark.conf.get(configured_key)
    with settings(spark, {configured_key: "999", unset_key: "5"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            original_value,
            "5",
        )
    assert spark.conf.get(unset_key, None) is None


def test_folder_deletes_only_claimed_paths(spark, tmp_path):
    (tmp_path / "found").mkdir()
    folder = Folder(spark, str(tmp_path))
    folder.create_folder("made")
    folder.claim(["made"])
    folder.discard(["found", "made"])
    assert [path.name for path in tmp_path.iterdir()] == ["found"]
