"""Tests for the files that maintenance jobs write. Results are checked against SQL elsewhere."""

import logging
import os

import pytest

from logcellar import (
    FileLog,
    FlatArchive,
    PartitionedArchive,
    archive_partitions,
    archive_topic,
)
from logcellar.operators import (
    audit,
    flat_audit,
    maintenance,
    offset_sets,
    payload_formats,
)
from logcellar.plans import upkeep
from logcellar.streaming.batches import stop_after_batch
from tests.building import (
    expected_archive_rows,
    at,
    read_visible_files,
    flat_files,
    make_record,
    make_records,
    make_archive_row,
    table,
)
from tests.comparing import assert_rows, to_row_multiset


def parquet(spark, path):
    return spark.read.parquet(str(path))


def test_backfill_fills_only_gaps_and_is_idempotent(spark, tmp_path):
    log_df = table(
        spark,
        "topic_records",
        make_records([*range(70), 3]) + make_records([0], partition=1),
    )
    archive_df = table(
        spark,
        "archive_rows",
        [make_archive_row(2), make_archive_row(66), make_archive_row(None, "v1")],
    )
    archive = PartitionedArchive(spark, str(tmp_path / "a")).create(archive_df)
    files_before = read_visible_files(tmp_path)

    assert_rows(
        maintenance.backfill(log_df, archive),
        expected_archive_rows(set(range(66)) - {2}),
    )
    files_after = read_visible_files(tmp_path)
    assert files_before.items() < files_after.items()
    assert archive.resume_positions() == {("t", 0): 67}
    assert_rows(archive.read().dropna(), expected_archive_rows(range(67)))

    assert_rows(maintenance.backfill(log_df, archive), [])
    assert read_visible_files(tmp_path) == files_after


def test_backfill_does_not_treat_interrupted_append_as_gap(
    spark, tmp_path, monkeypatch
):
    archive = PartitionedArchive(spark, str(tmp_path / "a"))
    archive.create(table(spark, "archive_rows", [make_archive_row(2)]))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(archive.folder, "move", None)
        archive.append(table(spark, "archive_rows", [make_archive_row(0)]))

    appended_df = maintenance.backfill(
        table(spark, "topic_records", make_records(range(3))), archive
    )
    assert_rows(appended_df, expected_archive_rows([1]))
    assert_rows(archive.read(), expected_archive_rows(range(3)))


def test_repaired_archive_matches_log_and_preserves_history(spark, tmp_path):
    log_df = table(
        spark,
        "topic_records",
        [*make_records([1, 2]), make_record(3, None), make_record(4, "")],
    )
    corrupt_rows = [
        make_archive_row(0),
        make_archive_row(0, "v"),
        make_archive_row(1),
        make_archive_row(1),
        make_archive_row(3, ""),
        make_archive_row(4, None),
    ]
    archive_df = table(
        spark,
        "archive_rows",
        [*corrupt_rows, make_archive_row(None, "lost", file_id=9)],
    )
    maintenance.repair(log_df, archive_df, str(tmp_path))

    repaired_df = PartitionedArchive(spark, str(tmp_path / "archive")).read()
    assert_rows(audit.reconcile(log_df, repaired_df), [("t", 0, 0, "v0", "extra")])
    assert_rows(parquet(spark, tmp_path / "quarantine"), [(9, "t", 0, None, "lost")])
    second_merge_df = maintenance.merge_log(log_df, repaired_df).select(
        "offset", "action"
    )
    assert_rows(
        second_merge_df,
        [(0, "kept")] + [(offset, "confirmed") for offset in (1, 2, 3, 4)],
    )


def test_compaction_writes_full_files_in_offset_order(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(offset_sets, "LOT_ROWS", 7)
    offsets = [n * n for n in range(50)]
    rows = [make_archive_row(offset) for offset in offsets * 2] + [
        make_archive_row(0, "v"),
        make_archive_row(None),
    ]
    compacted = maintenance.compact(
        table(spark, "archive_rows", rows), str(tmp_path / "once"), 4
    )

    chunks = [offsets[start : start + 4] for start in range(0, 50, 4)]
    expected_contents = [
        "".join(f"{offset},v{offset},{file_no}\n" for offset in chunk).encode()
        for file_no, chunk in enumerate(chunks)
    ]
    assert sorted(read_visible_files(tmp_path / "once/archive").values()) == sorted(
        expected_contents
    )
    file_numbers_df = compacted.read().select("offset", "file_no")
    assert_rows(
        file_numbers_df, [(offset, rank // 4) for rank, offset in enumerate(offsets)]
    )
    assert parquet(spark, tmp_path / "once/quarantine").count() == 1

    maintenance.compact(compacted.read(), str(tmp_path / "twice"), 4)
    assert sorted(read_visible_files(tmp_path / "twice/archive").values()) == sorted(
        expected_contents
    )


def test_expiry_preserves_resume_positions(spark, tmp_path):
    expired_time, recent_time = at(hours=-169), at()
    mtimes = {
        1: expired_time,
        2: expired_time,
        3: at(hours=-168),
        4: recent_time,
        5: expired_time,
    }
    listing = [(n, "t", 0, f"{n}.csv", 1, mtime, None) for n, mtime in mtimes.items()]
    rows = [
        make_archive_row(0),
        make_archive_row(9, file_id=2),
        make_archive_row(1, file_id=3),
        make_archive_row(2, file_id=99),
    ]
    maintenance.store_unexpired(
        table(spark, "archive_rows", rows),
        table(spark, "archive_files", listing),
        str(tmp_path),
    )
    retained_archive = PartitionedArchive(spark, str(tmp_path / "archive"))
    assert_rows(retained_archive.read(), expected_archive_rows([9, 1, 2]))
    assert retained_archive.resume_positions() == {("t", 0): 10}
    dropped_df = parquet(spark, tmp_path / "dropped_files").select("file_name")
    assert_rows(dropped_df, [("1.csv",), ("5.csv",)])


def test_restored_topic_supports_resuming_by_row_count(spark, tmp_path):
    archive_df = table(
        spark, "archive_rows", [make_archive_row(n) for n in (70, 70, 5, 10**12, None)]
    )
    maintenance.restore_topics(archive_df, str(tmp_path))
    expected_map = [("t", 0, 5, 0), ("t", 0, 70, 1), ("t", 0, 10**12, 2)]
    assert_rows(parquet(spark, tmp_path / "offset_map"), expected_map)

    folder = str(tmp_path / "flat")
    for _ in range(2):
        archive_topic(
            FileLog(spark, str(tmp_path / "log")), folder, "t"
        ).awaitTermination()
    assert_rows(
        FlatArchive(spark, folder).read(), [(0, "v5"), (1, "v70"), (2, f"v{10**12}")]
    )


def test_restored_log_supports_restart_between_single_file_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(offset_sets, "LOT_ROWS", 5)
    rows = [
        make_archive_row(n * 9, f"v{n}", partition=partition)
        for n in range(20)
        for partition in (0, 1)
    ]
    maintenance.restore_topics(table(spark, "archive_rows", rows), str(tmp_path))
    assert len(read_visible_files(tmp_path / "log")) >= 4

    log = FileLog(spark, str(tmp_path / "log"), max_files=1)
    archive = PartitionedArchive(spark, str(tmp_path / "archive"))
    stop_after_batch(archive_partitions(log, archive, interval_ms=10**9))
    assert archive.read().count() < 40
    archive_partitions(log, archive).awaitTermination()
    assert_rows(
        archive.read(),
        expected_archive_rows(range(20))
        + expected_archive_rows(range(20), partition=1),
    )


def test_in_place_expiry_does_not_rewrite_files(spark, tmp_path):
    archive = PartitionedArchive(spark, str(tmp_path))
    for offset in (0, 9, 5):
        archive.append(table(spark, "archive_rows", [make_archive_row(offset)]))
    files_before = read_visible_files(tmp_path)
    for name in (
        name for name, content in files_before.items() if content != b"5,v5\n"
    ):
        os.utime(tmp_path / name, (0, 0))

    actions_df = maintenance.expire(archive).select("action")
    assert_rows(actions_df, [("dropped",), ("pinned",), ("kept",)])
    assert read_visible_files(tmp_path) == files_before
    assert_rows(archive.read(), expected_archive_rows([5, 9]))
    assert archive.resume_positions() == {("t", 0): 10}
    assert (archive.listing().count(), archive.retired_files().count()) == (2, 1)


def test_purge_erases_tombstoned_payloads_and_preserves_all_rows(spark, tmp_path):
    log = [
        make_record(0, "secret", key=b""),
        make_record(1, None, key=b""),
        make_record(2, None),
    ]
    log += [make_record(3, None, key=b"back"), make_record(4, "", key=b"back")]
    log += [make_record(0, key=b"", partition=1)]
    rows = [
        make_archive_row(0, "secret"),
        make_archive_row(0, "secr"),
        make_archive_row(2),
        make_archive_row(3),
        make_archive_row(4, ""),
    ]
    rows += [
        make_archive_row(0, partition=1),
        make_archive_row(5),
        make_archive_row(None, "lost"),
    ]
    log = table(spark, "topic_records", log * 2)
    rows = table(spark, "archive_rows", rows)
    first_purge_df = maintenance.purge_tombstoned_keys(
        log, rows, str(tmp_path / "once")
    ).read()

    retained_rows = [
        (2, "v2", "kept"),
        (3, "v3", "kept"),
        (4, "", "kept"),
        (0, "v0", "kept"),
    ]
    unmatched_rows = [(5, "v5", "untraced"), (None, "lost", "untraced")]
    assert_rows(
        first_purge_df.drop("topic", "partition"),
        [(0, None, "erased")] * 2 + retained_rows + unmatched_rows,
    )
    assert not any(
        b"secr" in content for content in read_visible_files(tmp_path).values()
    )
    second_purge_df = maintenance.purge_tombstoned_keys(
        log, first_purge_df, str(tmp_path / "twice")
    ).read()
    assert to_row_multiset(second_purge_df) == to_row_multiset(first_purge_df)


def test_builtin_job_writes_to_target_and_logs_path(
    spark, sample_tables, tmp_path, caplog
):
    with caplog.at_level(logging.INFO, "logcellar"):
        upkeep.archive_repair_merge(spark, sample_tables, target=str(tmp_path))
    assert str(tmp_path) in caplog.text
    assert sorted(path.name for path in tmp_path.iterdir()) == ["archive", "quarantine"]


def test_validation_quarantines_bad_records_with_source_file_name(spark, tmp_path):
    files_df = flat_files(
        spark, {"f/a.csv": 'offset,"a,b"\n0,x\n,\n', "f/_b.csv": "hidden\n"}
    )
    flat_audit.validate(files_df, str(tmp_path / "bad"))
    expected = [("f", "a.csv", "offset", "a,b"), ("f", "a.csv", None, None)]
    assert_rows(parquet(spark, tmp_path / "bad"), expected)


def test_resume_rule_is_safe_only_for_unique_contiguous_offsets_from_zero(spark):
    contents = {
        "safe/a": '1,"a\nb"\n0,\n',
        "skips/a": "0,a\nheader\n",
        "repeats/a": "0,a\n5,b\n",
        "holes/a": "0,a\n2,b\n2,b\n",
    }
    verdicts_df = flat_audit.audit_resume_rule(flat_files(spark, contents)).select(
        "folder", "verdict"
    )
    assert len(to_row_multiset(verdicts_df)) == 4
    assert all(folder == verdict for folder, verdict in to_row_multiset(verdicts_df))


def test_migration_writes_each_matched_record_once(spark, tmp_path):
    log = [
        make_record(0, " padded "),
        make_record(1, "twin"),
        make_record(1, "twin", partition=1),
    ]
    files = {"a/1.csv": "0,padded\n1,twin\n2,gone\nnote\n", "b/1.csv": "0,padded\n"}
    jobs_df = table(spark, "ingest_jobs", [(1, "a", "t", "1"), (2, "b", "t", "1")])
    flat_audit.migrate(
        flat_files(spark, files),
        jobs_df,
        table(spark, "topic_records", log),
        str(tmp_path),
    )
    migrated = PartitionedArchive(spark, str(tmp_path / "archive"))
    assert_rows(migrated.read(), [("t", 0, 0, "padded")])
    quarantined_df = parquet(spark, tmp_path / "quarantine")
    assert_rows(
        quarantined_df.select("status", "offset", "raw_offset", "file_name"),
        [
            ("ambiguous", 1, None, None),
            ("unknown", 2, None, None),
            ("bad", None, "note", "1.csv"),
        ],
    )


def test_typed_and_rejected_rows_are_written_separately(spark, tmp_path):
    archive_df = table(
        spark,
        "archive_rows",
        [make_archive_row(0, " 01,,3"), make_archive_row(1, " 1,2,3/3 ")],
    )
    payload_formats.write_fields_table(archive_df, str(tmp_path / "out"), n_fields=3)
    typed_df = parquet(spark, tmp_path / "out/output=table").select("offset", "fields")
    assert_rows(typed_df, [(0, (1, None, 3))])
    rejected_df = parquet(spark, tmp_path / "out/output=quarantine").select(
        "status", "value"
    )
    assert_rows(rejected_df, [("not_number", " 1,2,3/3 ")])
