import logging
import threading
import time

import pytest

from logcellar import (
    FlatArchive,
    Fleet,
    TopicFolders,
    archive_by_topic,
    archive_topic,
    each_batch,
    stop_when_drained,
)
from logcellar.streaming.batches import DeliveryTrace, await_batch, stop_after_batch
from logcellar.streaming.topic_job import JobArguments
from tests.building import (
    StreamInputFolder,
    read_visible_files,
    make_record,
    make_records,
    table,
    wait_until,
)
from tests.comparing import assert_rows


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "log")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "archive"


def run_job(source, folder, **options):
    """Archive the backlog of topic `t` and return the row count of each batch."""
    reports = []
    archive_topic(
        source, str(folder), "t", on_batch=reports.append, **options
    ).awaitTermination()
    return [report.n_rows for report in reports]


def read_archived_offsets(spark, folder):
    return sorted(
        row.offset for row in FlatArchive(spark, str(folder)).read().collect()
    )


def test_archives_each_message_as_quoted_csv_line(spark, inbox, folder):
    messages = [f"{n},410,2,0,{21000 + n},1,12,450,3300,120" for n in range(10)]
    messages[4] = "4,410,2,0,21004,,12,450,3300,3/14/2025"
    inbox.deliver([make_record(n, message) for n, message in enumerate(messages)])
    archive = FlatArchive(spark, str(folder))
    assert archive.resume_offset() == 0
    assert not folder.exists()

    stop_when_drained(archive_topic(inbox.log(), str(folder), "t", 1000))

    expected_csv = "".join(f'{n},"{message}"\n' for n, message in enumerate(messages))
    assert list(read_visible_files(folder).values()) == [expected_csv.encode()]
    assert_rows(
        spark.read.csv(str(folder)),
        [(str(n), message) for n, message in enumerate(messages)],
    )
    assert archive.resume_offset() == 10


def test_restart_resumes_from_archived_row_count(spark, inbox, folder):
    inbox.deliver([make_record(0, "x\n999,y"), make_record(1, None)])
    assert run_job(inbox.log(), folder) == [2]
    first_run_files = read_visible_files(folder)

    inbox.deliver(make_records([2, 3, 4]))
    assert run_job(inbox.log(), folder) == [3]
    second_run_files = read_visible_files(folder)
    assert run_job(inbox.log(), folder) == [0]

    assert first_run_files.items() < second_run_files.items()
    assert read_visible_files(folder) == second_run_files
    assert read_archived_offsets(spark, folder) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize(
    ("before", "after", "stored"),
    [([0, 1, 5], [6], [0, 1, 5, 5, 6]), ([0, 1, 1], [2, 3], [0, 1, 1, 3])],
    ids=["a gap repeats records", "a copy skips one"],
)
def test_resume_offset_uses_row_count_despite_gaps_or_duplicates(
    spark, inbox, folder, before, after, stored
):
    run_job(inbox.deliver(make_records(before)).log(), folder)
    run_job(inbox.deliver(make_records(after)).log(), folder)
    assert read_archived_offsets(spark, folder) == stored


def test_empty_batch_is_logged_and_creates_no_output(inbox, folder, caplog):
    inbox.deliver(make_records([0], topic="T") + make_records([0], partition=1))
    with caplog.at_level(logging.INFO, "logcellar"):
        archive_topic(inbox.log(), str(folder), "t").awaitTermination()
    assert "batch 0: empty" in caplog.text
    assert not folder.exists()


def test_reports_row_count_per_batch(inbox, folder):
    inbox.deliver(make_records([0, 1])).deliver(make_records([2, 3, 3])).deliver(
        []
    ).deliver(make_records([4]))
    assert run_job(inbox.log(max_files=1), folder, start_offset=2) == [0, 3, 0, 1]
    assert len(read_visible_files(folder)) == 2


def test_other_partitions_start_from_latest_offset(spark, inbox, folder):
    inbox.deliver(make_records([0, 1], partition=2) + make_records([10, 11]))
    query = archive_topic(inbox.log(), str(folder), "t", 10, partition=2)
    await_batch(query, 0)
    inbox.deliver(make_records([2], partition=2) + make_records([12]))
    stop_when_drained(query)
    assert read_archived_offsets(spark, folder) == [0, 1, 2, 12]


def test_idle_intervals_are_reported_unless_job_is_blocked(inbox, folder):
    reports, unblock_event = [], threading.Event()

    def block_after_write(report):
        reports.append(report)
        if report.written:
            unblock_event.wait(60)

    query = archive_topic(inbox.log(), str(folder), "t", 50, on_batch=block_after_write)
    wait_until(lambda: len(reports) >= 3)
    assert all(report.idle for report in reports) and not folder.exists()
    inbox.deliver(make_records([0]))
    wait_until(lambda: reports[-1].written)
    assert not query.awaitTermination(0.5) and reports[-1].written
    unblock_event.set()
    wait_until(lambda: reports[-1].idle)
    query.stop()


def test_job_on_empty_log_can_be_stopped_immediately(inbox, folder):
    query = archive_topic(inbox.log(), str(folder), "t", 3_600_000)
    stop_after_batch(query)
    assert not query.isActive


def test_batches_run_in_order_at_trigger_interval(spark, inbox, tmp_path):
    for offsets in ([0, 0], [1], [2], [3], [4]):
        inbox.deliver(make_records(offsets))
    trace = DeliveryTrace(str(tmp_path / "trace"))
    start_times = []

    def process_batch(batch_df, batch_id):
        start_times.append(time.monotonic())
        trace(batch_df, batch_id)

    stop_after_batch(
        each_batch(inbox.log(max_files=1).stream(), process_batch, 1000), 4
    )
    # Triggers align to interval boundaries, and at most one batch starts per interval.
    assert start_times[4] - start_times[0] > 2
    expected = [(0, 2, 0), (1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 1, 4)]
    assert_rows(trace.read(spark).select("offset", "n_rows", "batch_id"), expected)


def test_topics_without_rows_are_reported_but_create_no_folder(spark, inbox, folder):
    inbox.deliver(
        make_records([0, 1, 1])
        + make_records([0], topic="u")
        + make_records([0], topic="unlisted")
    )
    reports = []
    archive_by_topic(
        inbox.log(),
        TopicFolders(spark, str(folder)),
        ["t", "u", "unlisted"],
        {("t", 0): 1, ("u", 0): 1},
        on_batch=reports.append,
    ).awaitTermination()
    summary = [(report.target, report.n_rows, report.written) for report in reports]
    assert summary == [("t", 2, True), ("u", 0, False), ("unlisted", 0, False)]
    assert [path.name for path in folder.iterdir()] == ["topic=t"]


@pytest.mark.parametrize(
    "arguments",
    [(None, "t", "1"), ("", "t", "1"), ("f", None, "1"), ("f", "", "1")]
    + [
        ("f", "t", interval)
        for interval in (None, "", "0", "3s", "-1", " 1", "1\n", "1_0", "9" * 19)
    ],
)
def test_rejects_invalid_arguments(arguments):
    with pytest.raises(ValueError):
        JobArguments.parse(*arguments)


def test_fleet_resolves_all_start_offsets_before_any_job_writes(spark, inbox, folder):
    (folder / "shared").mkdir(parents=True)
    (folder / "shared/old.csv").write_text("0,old\n")
    inbox.deliver(make_records(range(2))).deliver(
        make_records(range(2, 4)) + make_records(range(3), topic="u")
    )
    jobs = [
        (1, "shared", "t", "60000"),
        (2, "shared", "u", "5"),
        (3, "new", "u", "5"),
        (4, "idle", "unknown", "5"),
        (5, "refused", "t", "3s"),
    ]
    log = inbox.log(max_files=1)
    fleet = Fleet(
        log, table(spark, "ingest_jobs", jobs), lambda name: str(folder / name)
    )
    fleet.drain()

    completed_jobs = [
        (1, "done", 1, 3, 6),
        (2, "done", 1, 2, 6),
        (3, "done", 0, 3, 3),
        (4, "done", 0, 0, 0),
    ]
    assert_rows(fleet.summary(), [*completed_jobs, (5, "rejected", None, None, None)])
    assert sorted(path.name for path in folder.iterdir()) == ["new", "shared"]
    assert not spark.streams.active


def test_started_fleet_runs_at_trigger_intervals_until_stopped(spark, inbox, folder):
    inbox.deliver(make_records([0])).deliver(make_records([1]))
    fleet = Fleet(
        inbox.log(max_files=1),
        table(spark, "ingest_jobs", [(1, str(folder), "t", "5")]),
    )
    fleet.start()
    fleet.queries[1].processAllAvailable()
    fleet.stop()
    assert_rows(fleet.summary(), [(1, "done", 0, 2, 2)])
