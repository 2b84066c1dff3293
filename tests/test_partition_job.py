import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from logcellar import Journal, PartitionedArchive, archive_partitions, catch_up, skew
from logcellar.operators import batch_reports, files, offset_sets
from logcellar.plans.archiving import archive_live_broker
from logcellar.storage import Folder
from logcellar.streaming import partition_job
from logcellar.streaming.batches import stop_after_batch
from tests.building import (
    StreamInputFolder,
    expected_archive_rows,
    read_visible_files,
    make_records,
    make_archive_row,
    table,
    wait_until,
)
from tests.comparing import assert_rows
from tests.flat_text import random_texts


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "log")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "archive"


@pytest.fixture
def archive(spark, folder):
    return PartitionedArchive(spark, str(folder))


def run_job(source, archive, **options):
    """Archive all available records and return the batch reports."""
    reports = []
    archive_partitions(
        source, archive, on_batch=reports.append, **options
    ).awaitTermination()
    return reports


def counts(reports):
    return [report.n_rows for report in reports if not report.idle]


def test_text_values_round_trip_unchanged(spark, archive):
    values = [None, "", "\\N", "x" * 300_000 + "\\", *random_texts(30_000)]
    rows = [make_archive_row(n, value) for n, value in enumerate(values)] + [
        make_archive_row(None, None)
    ]
    archive.create(table(spark, "archive_rows", rows))
    assert_rows(archive.read(), [row[1:] for row in rows])


def test_skewed_duplicates_are_written_by_multiple_tasks(spark, folder, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    duplicates_df = session.range(1600, numPartitions=16).selectExpr(
        "'t' AS topic", "0 AS partition", "7L AS offset", "'v7' AS value"
    )
    archive = PartitionedArchive(session, str(folder)).create(duplicates_df)
    assert_rows(archive.read(), expected_archive_rows([7] * 1600))
    assert (
        max(content.count(b"\n") for content in read_visible_files(folder).values())
        <= 600
    )


def test_default_reader_ignores_annotation_columns(spark, archive, folder):
    archive_df = table(
        spark,
        "archive_rows",
        [make_archive_row(0, None, file_id=7), make_archive_row(1, "", file_id=8)],
    )
    annotated_archive = PartitionedArchive(
        spark, str(folder), notes="file_id BIGINT"
    ).create(archive_df)
    assert_rows(annotated_archive.read(), [("t", 0, 0, None, 7), ("t", 0, 1, "", 8)])
    assert_rows(archive.read(), [("t", 0, 0, None), ("t", 0, 1, "")])
    assert archive.resume_positions() == {("t", 0): 2}


def test_records_are_written_exactly_once_across_restarts(inbox, archive, folder):
    inbox.deliver(
        make_records([2**40, 2**40, 2**40 + 9])
        + make_records([0], topic="u", partition=5)
    )
    assert counts(run_job(inbox.log(), archive)) == [3]
    first_run_files = read_visible_files(folder)

    inbox.deliver(
        make_records([2**40 + 9, 2**40 + 10]) + make_records([4], partition=1)
    )
    assert counts(run_job(inbox.log(), archive)) == [2]
    second_run_files = read_visible_files(folder)
    assert counts(run_job(inbox.log(), archive)) == [0]

    assert first_run_files.items() < second_run_files.items()
    assert read_visible_files(folder) == second_run_files
    expected = expected_archive_rows(
        [2**40, 2**40 + 9, 2**40 + 10]
    ) + expected_archive_rows([0], "u", 5)
    assert_rows(archive.read(), expected + expected_archive_rows([4], partition=1))
    assert [
        content
        for name, content in second_run_files.items()
        if "topic=u/partition=5" in name
    ] == [b"0,v0\n"]


def test_restart_after_committed_batch_reads_no_data_files(
    spark, inbox, archive, folder
):
    archive.create(table(spark, "archive_rows", [make_archive_row(1)]))
    run_job(inbox.deliver(make_records([3, 8])).log(), archive)
    for name in read_visible_files(folder):
        # Simulate corruption: the stored checksum no longer matches, so any read would fail.
        (folder / name).write_text("9" * (folder / name).stat().st_size)
    assert archive.resume_positions() == {("t", 0): 9}


def test_resume_includes_files_added_after_last_batch_regardless_of_mtime(
    spark, inbox, archive, folder
):
    archive.create(table(spark, "archive_rows", [make_archive_row(1, partition=1)]))
    run_job(
        inbox.deliver(make_records([8]) + make_records([8], partition=1)).log(), archive
    )
    archive.append(
        table(
            spark,
            "archive_rows",
            [make_archive_row(2), make_archive_row(20, partition=1)],
        )
    )
    for reverse in (False, True):
        for mtime, name in enumerate(
            sorted(read_visible_files(folder), reverse=reverse)
        ):
            os.utime(folder / name, (mtime, mtime))
        assert archive.resume_point().positions == {("t", 0): 9, ("t", 1): 21}


def test_builds_file_index_from_archive_on_disk(inbox, archive):
    run_job(
        inbox.deliver(make_records([0, 1])).deliver(make_records([5])).log(max_files=1),
        archive,
    )
    index_df = files.build_file_index(archive.rows_by_file(), archive.listing())
    assert_rows(
        index_df.select("listed", "size_bytes", "first_offset", "last_offset"),
        [(True, 10, 0, 1), (True, 5, 5, 5)],
    )


def test_job_fails_on_unreadable_archive(inbox, archive, folder):
    (folder / "topic=t/partition=0").mkdir(parents=True)
    (folder / "topic=t/partition=0/old.csv.gz").write_text("not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        run_job(inbox.deliver(make_records([0])).log(), archive)
    assert len(read_visible_files(folder)) == 1


def test_flat_folder_is_not_treated_as_empty_archive(archive, folder):
    folder.mkdir()
    (folder / "part-0.csv").write_text("0,a\n")
    with pytest.raises(ValueError, match="outside"):
        archive.resume_positions()


def test_overlapping_batches_append_only_new_records(inbox, archive):
    reports = []
    query = archive_partitions(
        inbox.log(max_files=1), archive, None, 10, on_batch=reports.append
    )
    for offsets in ([5, 6], [6, 7], [1, 5], [7]):
        inbox.deliver(make_records(offsets))
    stop_after_batch(query, 3)
    assert counts(reports) == [2, 1, 1, 0]
    assert_rows(archive.read(), expected_archive_rows([1, 5, 6, 7]))
    assert archive.resume_positions() == {("t", 0): 8}


def test_batch_without_duplicates_is_written_without_shuffle(
    inbox, archive, monkeypatch
):
    monkeypatch.delattr(partition_job, "sorted_unique")
    inbox.deliver(make_records(range(100))).deliver(
        make_records(range(100), partition=1)
    )
    assert counts(run_job(inbox.log(), archive)) == [200]


def test_skewed_batch_is_deduplicated(inbox, archive, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100)
    assert counts(
        run_job(inbox.deliver(make_records([0, 2] + [1] * 500)).log(), archive)
    ) == [3]
    assert_rows(archive.read(), expected_archive_rows([0, 1, 2]))


def test_catch_up_splits_backlog_into_batches_within_limit(inbox, archive):
    inbox.deliver(
        make_records([0, 1, 1, 70, 71, 10**12]) + make_records([5, 6, 7], partition=1)
    )
    reports = []
    catch_up(inbox.log(), archive, 2, on_batch=reports.append)
    assert [
        (report.batch_id, [span[1:] for span in report.spans]) for report in reports
    ] == [
        (0, [(0, 0, 1, 2), (1, 5, 6, 2)]),
        (1, [(0, 70, 71, 2), (1, 7, 7, 1)]),
        (2, [(0, 10**12, 10**12, 1)]),
    ]
    assert_rows(
        archive.read(),
        expected_archive_rows([0, 1, 70, 71, 10**12])
        + expected_archive_rows([5, 6, 7], partition=1),
    )


def test_each_catch_up_micro_batch_reads_only_its_own_files(
    inbox, archive, monkeypatch
):
    queries = []
    original_start = DataStreamWriter.start

    def start_and_capture_query(writer):
        queries.append(original_start(writer))
        return queries[-1]

    monkeypatch.setattr(DataStreamWriter, "start", start_and_capture_query)
    for first_offset in (200, 0, 100):
        inbox.deliver(make_records(range(first_offset, first_offset + 100)))
    catch_up(inbox.log(), archive, 100)
    assert [
        progress.numInputRows for query in queries for progress in query.recentProgress
    ] == [100] * 3


def test_failed_catch_up_resumes_without_recomputing_ranks(inbox, archive, monkeypatch):
    def fail_after_second_batch(report):
        assert report.batch_id < 1, "crash"

    with pytest.raises(StreamingQueryException, match="crash"):
        catch_up(
            inbox.deliver(make_records(range(8))).log(),
            archive,
            2,
            on_batch=fail_after_second_batch,
        )
    reports = []
    with monkeypatch.context() as patch:
        patch.delattr(offset_sets, "ranks")
        catch_up(inbox.log(), archive, 2, on_batch=reports.append)
    catch_up(
        inbox.deliver(make_records([8])).log(), archive, 2, on_batch=reports.append
    )
    assert [(report.batch_id, report.n_rows) for report in reports] == [
        (2, 2),
        (3, 2),
        (4, 1),
    ]
    assert_rows(archive.read(), expected_archive_rows(range(9)))


def test_batch_ids_continue_across_runs(inbox, archive):
    for offset in range(2):
        run_job(inbox.deliver(make_records([offset])).log(), archive)
    assert_rows(archive.listing().select("batch_id"), [(0,), (1,)])


def test_journal_passes_audits_after_two_runs(spark, inbox, archive, folder):
    journal = Journal(spark, str(folder / "_journal"))
    assert journal.batch_log().isEmpty()
    run_job(
        inbox.deliver(make_records([0, 1]) + make_records([0], topic="u")).log(),
        archive,
        journal=journal,
    )
    reports = []
    log = inbox.deliver(make_records([2])).log()
    query = archive_partitions(
        log, archive, None, 200, journal=journal, on_batch=reports.append
    )
    wait_until(lambda: sum(report.idle for report in reports) >= 2)
    query.stop()

    batch_log_df = journal.batch_log()
    assert (
        batch_log_df.select("batch_id").distinct().count() == batch_log_df.count() >= 8
    )
    for listing_df in (journal.listing(), archive.listing()):
        assert batch_reports.audit_counts(
            batch_log_df, listing_df, archive.rows_by_file()
        ).isEmpty()
    files_on_disk = archive.listing().drop("modified_at").collect()
    assert_rows(journal.listing().drop("modified_at"), files_on_disk)
    history_df = batch_reports.run_history(batch_log_df).filter("topic = 't'")
    run_metrics_df = history_df.selectExpr(
        "run_id", "n_rows", "n_empty >= 2", "downtime_us > 0"
    )
    assert_rows(run_metrics_df, [(1, 2, False, None), (2, 1, True, True)])


def test_broker_job_resumes_from_target_archive(spark, tmp_path, folder):
    inbox = StreamInputFolder(spark, tmp_path / "topic_records.parquet")
    for offsets in ([0], [0, 1]):
        inbox.deliver(make_records(offsets) + make_records(offsets, topic="u"))
        archive_df = archive_live_broker(spark, str(tmp_path), "t", target=str(folder))
        assert_rows(archive_df, expected_archive_rows(offsets))


def die_while_writing(archive):
    def append_batch(batch_df, _batch_id, _end_offsets):
        archive.stage(batch_df.filter(col("offset").isin(2, 4)))
        raise RuntimeError("crash")

    archive.append_batch = append_batch


def die_while_moving(archive):
    def move(source, target):
        if "partition=1" in target:
            raise RuntimeError("crash")
        Folder.move(archive.folder, source, target)

    archive.folder.move = move


def die_before_the_checkpoint(archive):
    def append_batch(*args):
        PartitionedArchive.append_batch(archive, *args)
        raise RuntimeError("crash")

    archive.append_batch = append_batch


@pytest.mark.parametrize(
    ("sabotage", "keep_checkpoint"),
    [
        (die_while_writing, True),
        (die_while_moving, False),
        (die_before_the_checkpoint, True),
    ],
)
def test_crash_recovery_neither_loses_nor_duplicates_records(
    spark, inbox, archive, folder, sabotage, keep_checkpoint
):
    checkpoint = str(folder.parent / "checkpoint") if keep_checkpoint else None
    run_job(inbox.deliver(make_records([0, 1])).log(), archive, checkpoint=checkpoint)
    committed_files = read_visible_files(folder)

    inbox.deliver(make_records([2, 3, 4]) + make_records([2, 3, 4], partition=1))
    failing_archive = PartitionedArchive(spark, str(folder))
    sabotage(failing_archive)
    with pytest.raises(StreamingQueryException, match="crash"):
        run_job(inbox.log(), failing_archive, checkpoint=checkpoint)
    run_job(inbox.log(), archive, checkpoint=checkpoint)

    assert committed_files.items() < read_visible_files(folder).items()
    assert_rows(
        archive.read(),
        expected_archive_rows(range(5)) + expected_archive_rows([2, 3, 4], partition=1),
    )


STEP = st.tuples(st.integers(0, 2), st.sampled_from([0, 1, 1, 2, 64, 10**9]))


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(st.lists(STEP, max_size=12), st.booleans()), min_size=2, max_size=4
    )
)
def test_archive_is_independent_of_batch_boundaries_and_restarts(
    spark, tmp_path_factory, deliveries
):
    path = tmp_path_factory.mktemp("cuts")
    inbox = StreamInputFolder(spark, path / "log")
    archive = PartitionedArchive(spark, str(path / "archive"))
    max_offsets, expected = [0, 0, 0], set()
    for steps, restart in deliveries:
        rows = []
        for partition, offset_delta in steps:
            max_offsets[partition] += offset_delta
            rows += make_records([max_offsets[partition]], partition=partition)
            expected.update(
                expected_archive_rows([max_offsets[partition]], partition=partition)
            )
        inbox.deliver(rows)
        if restart:
            run_job(inbox.log(max_files=1), archive)
    run_job(inbox.log(max_files=1), archive)
    assert_rows(archive.read(), expected)
