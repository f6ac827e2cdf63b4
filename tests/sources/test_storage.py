from types import SimpleNamespace

import pytest

from stayscore.errors import ConfigurationError
from stayscore.sources.storage import (
    VersionedDirectory,
    exists,
    new_scratch_path,
    overwrite_table,
    scratch_folder,
)


def test_overwrite_replaces_existing_output(spark, tmp_path):
    for row_count in (5, 2):
        overwrite_table(spark.range(row_count), str(tmp_path))
    assert spark.read.parquet(str(tmp_path)).count() == 2


def test_overwrite_rejects_directory_with_unrelated_files(spark, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(ConfigurationError, match="thesis.txt"):
        overwrite_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first, second = (new_scratch_path(spark, "job") for _ in range(2))
    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ConfigurationError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "job")


def test_local_session_without_checkpoint_dir_is_not_modified():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(conf={}, sparkContext=context)
    assert new_scratch_path(session, "job") != new_scratch_path(session, "job")
    assert session.conf == {}


def test_scratch_folder_is_removed_after_use(spark):
    with scratch_folder(spark) as scratch_dir:
        spark.range(1).write.parquet(scratch_dir)
        assert exists(spark, scratch_dir)
    assert not exists(spark, scratch_dir)


def test_version_is_visible_only_after_commit(spark, tmp_path):
    versions = VersionedDirectory(spark, str(tmp_path))
    with versions.publish() as first:
        assert versions.latest() is None
    with pytest.raises(KeyboardInterrupt), versions.publish():
        raise KeyboardInterrupt
    assert versions.latest() == first
    with versions.publish() as second:
        pass
    assert versions.committed() == {0: first, 1: second}


def test_republished_version_is_listed_once(spark, tmp_path):
    versions = VersionedDirectory(spark, str(tmp_path))
    for version in (10, 2, 10):
        with versions.publish(version):
            pass
    assert list(versions.committed()) == [2, 10]
