from types import SimpleNamespace

import pytest
from pyspark.sql.functions import assert_true, col

from logcellar import frames
from logcellar.sources.staging import StagedAppend, recover_committed_appends
from logcellar.storage import Folder, new_work_path
from tests.building import read_visible_files


def make_fake_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_work_paths_are_unique_and_under_checkpoint_dir():
    cluster_session = make_fake_session("yarn", "hdfs://cluster/shared/")
    first = new_work_path(cluster_session, "job")
    second = new_work_path(cluster_session, "job")
    assert first.startswith("hdfs://cluster/shared/job-")
    assert first != second


def test_work_path_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_path(make_fake_session("yarn", None), "job")


def test_broadcasts_only_dataframes_within_row_limit(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 10)
    small_df = spark.range(10)
    large_df = spark.range(11)
    assert frames.broadcast_if_small(large_df) is large_df
    assert frames.broadcast_if_small(small_df) is not small_df
    assert frames.broadcast_if_small(small_df).count() == 10


def test_oversized_metadata_raises_instead_of_truncating(spark, monkeypatch):
    monkeypatch.setattr(frames, "METADATA_ROWS", 3)
    with pytest.raises(ValueError, match="more than 3 partitions"):
        frames.collect_metadata(spark.range(4), "partitions")


def make_three_file_writer(spark):
    return spark.range(3, numPartitions=3).write.format("csv")


def test_staged_files_are_visible_only_after_commit(spark, tmp_path):
    folder = Folder(spark, str(tmp_path))
    staged_append = StagedAppend(folder, make_three_file_writer(spark))
    recover_committed_appends(folder)
    assert read_visible_files(tmp_path) == {}

    staged_append.commit()
    assert sorted(read_visible_files(tmp_path).values()) == [b"0\n", b"1\n", b"2\n"]
    assert not list(tmp_path.glob("_*"))


def test_recovery_completes_append_interrupted_while_moving_files(spark, tmp_path):
    class FailAfterFirstMoveFolder(Folder):
        def move(self, source, target):
            if read_visible_files(tmp_path):
                raise KeyboardInterrupt
            super().move(source, target)

    with pytest.raises(KeyboardInterrupt):
        StagedAppend(
            FailAfterFirstMoveFolder(spark, str(tmp_path)),
            make_three_file_writer(spark),
        ).commit()
    assert len(read_visible_files(tmp_path)) == 1

    for _ in range(2):
        recover_committed_appends(Folder(spark, str(tmp_path)))
        assert sorted(read_visible_files(tmp_path).values()) == [b"0\n", b"1\n", b"2\n"]


def test_failed_write_leaves_no_visible_files(spark, tmp_path):
    failing_df = spark.range(3, numPartitions=3).filter(
        assert_true(col("id") < 2).isNull()
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        StagedAppend(Folder(spark, str(tmp_path)), failing_df.write.format("csv"))
    recover_committed_appends(Folder(spark, str(tmp_path)))
    assert read_visible_files(tmp_path) == {}
