"""Tests for table storage and the shared working directory."""

from collections import Counter
from types import SimpleNamespace

import pytest

from metricmill.operators.reshape import create_literal_df
from metricmill.storage.tables import UpsertTable, publish
from metricmill.storage.workspace import (
    CHECKPOINT_SETTING,
    new_scratch_dir,
    get_shared_dir,
)
from tests.compare import read_stored_rows


def test_upsert_is_idempotent_across_batch_replays_and_snapshots(spark, output):
    table = UpsertTable(spark, output, "key int, value int", ["key"], max_changes=2)
    expected, expected_by_batch = {}, {}
    for batch_id in (0, 1, 1, 2, 2, 3, 4, 5, 6):
        changes = {None: batch_id, batch_id: batch_id}
        table.upsert(create_literal_df(spark, changes.items(), table.schema), batch_id)
        expected_by_batch[batch_id] = expected = expected | changes
        assert Counter(table.read().collect()) == Counter(expected.items())
    assert dict(table.read(before_batch=2).collect()) == expected_by_batch[1]
    scanned_dirs = {tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()}
    assert scanned_dirs == {("snapshots", "batch=5"), ("changes", "batch=6")}


def test_republishing_run_overwrites_only_its_partition(spark, output):
    for run, value in (("a", 1), ("b", 2), ("a", 3)):
        publish(
            output, run, {"chart": create_literal_df(spark, [[value]], "value int")}
        )
    assert read_stored_rows(output, "chart") == [
        {"value": 3, "run": "a"},
        {"value": 2, "run": "b"},
    ]


def test_scratch_dir_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get(CHECKPOINT_SETTING) in new_scratch_dir(spark, "anything")


def test_cluster_session_requires_shared_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_local_session_without_shared_dir_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(sparkContext=context, conf={})
    assert (
        get_shared_dir(session) == get_shared_dir(session) == str(*tmp_path.iterdir())
    )
