import pytest
from pyspark.sql import functions as F

from logcellar.frames import create_local_df
from logcellar.sources import merge_table
from logcellar.sources.merge_table import MergeTable
from tests.comparing import assert_rows

SCHEMA = "key BIGINT, n BIGINT"


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("n").alias("n"))


def make_counter_table(spark, path):
    return MergeTable(spark, str(path), SCHEMA, add_up)


def make_increments_df(spark, keys):
    return create_local_df(spark, [(key, 1) for key in keys], SCHEMA)


def test_replayed_batch_is_merged_once(spark, tmp_path):
    assert_rows(make_counter_table(spark, tmp_path).read(), [])
    for batch_id, keys in [(0, [1, 2]), (1, [2, 3]), (1, [2, 3])]:
        make_counter_table(spark, tmp_path).merge(
            make_increments_df(spark, keys), batch_id
        )
    assert_rows(make_counter_table(spark, tmp_path).read(), [(1, 1), (2, 2), (3, 1)])
    with pytest.raises(RuntimeError, match="ahead of its stream"):
        make_counter_table(spark, tmp_path).merge(make_increments_df(spark, [9]), 0)


def test_uncommitted_part_is_ignored(spark, tmp_path):
    table = make_counter_table(spark, tmp_path)
    table.merge(make_increments_df(spark, [1]), 0)
    make_increments_df(spark, [7]).write.parquet(str(tmp_path / "batches-0-1-crashed"))
    assert_rows(table.read(), [(1, 1)])
    assert table.obsolete_folders() == [str(tmp_path / "batches-0-1-crashed")]
    table.merge(make_increments_df(spark, [1]), 1)
    assert_rows(table.read(), [(1, 2)])


def test_small_batches_do_not_rewrite_a_large_table(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(merge_table, "REWRITE_BYTES", 0)
    table = make_counter_table(spark, tmp_path)
    table.merge(make_increments_df(spark, range(20_000)), 0)
    [large_part] = tmp_path.glob("batches-*")
    for batch_id in range(1, 9):
        table.merge(make_increments_df(spark, [0]), batch_id)

    assert large_part.exists()
    assert str(large_part) not in table.obsolete_folders()
    assert len(list(tmp_path.glob("batches-*"))) - len(table.obsolete_folders()) <= 4
    assert_rows(table.read(), [(key, 1 if key else 9) for key in range(20_000)])


def test_cleanup_deletes_only_parts_written_by_current_run(spark, tmp_path):
    make_counter_table(spark, tmp_path).merge(make_increments_df(spark, [1]), 0)
    table = make_counter_table(spark, tmp_path)
    for batch_id in (1, 2, 3):
        table.merge(make_increments_df(spark, [1]), batch_id)
    remaining_parts = sorted(
        path.name.rpartition("-")[0] for path in tmp_path.glob("batches-*")
    )
    assert remaining_parts == ["batches-0-0", "batches-0-2", "batches-0-3"]
