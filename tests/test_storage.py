"""Test scratch storage and journal files."""

from __future__ import annotations

from unittest.mock import Mock

from types import SimpleNamespace

import pytest

from laurelbeat.sources import scratch
from laurelbeat.sources.files import Journal


def mock_cluster_session(checkpoint_dir: str | None) -> Mock:
    session = Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_folder_uses_cluster_checkpoint_dir(monkeypatch):
    monkeypatch.setattr(
        scratch.files,
        "TemporaryFolder",
        lambda _, *parts: SimpleNamespace(path="/".join(parts)),
    )
    scratch_dir = scratch.scratch_folder(
        mock_cluster_session("hdfs:///shared/"), "edges"
    )
    assert scratch_dir.startswith("hdfs:///shared/laurelbeat/edges-")


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(mock_cluster_session(None), "edges")


def test_journal_returns_latest_entry_and_rejects_overwrites(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert journal.latest() == (0, {})
    for version in range(1, 19):
        journal.add(version, {"entry": version})
        assert journal.latest() == (version, {"entry": version})
    with pytest.raises(FileExistsError):
        journal.add(18, {})


def test_release_deletes_only_scratch_tables(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "given"))
    source_df = spark.read.parquet(str(tmp_path / "given"))
    released_df = scratch.materialize(source_df)
    retained_df = scratch.materialize(source_df)
    released_files = released_df.inputFiles()
    scratch.release(source_df, released_df, retained_df.select("id"))
    assert not any(scratch.files.exists(spark, path) for path in released_files)
    assert source_df.count() == retained_df.count() == 3
