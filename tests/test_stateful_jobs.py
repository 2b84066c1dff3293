"""Tests for stateful streaming jobs, restarting each job between input batches."""

from datetime import date
from random import Random

import pytest

from logcellar import frames, schemas, skew
from logcellar.sources.log import stream_files
from logcellar.streaming import day_archive
from logcellar.streaming.day_archive import DailyArchive, MessageArchive
from logcellar.streaming.monitors import (
    ArchiveDeadlineMonitor,
    IdlePeriodMonitor,
    PartitionProgress,
    ThroughputMonitor,
)
from logcellar.streaming.quarantine import QuarantiningArchive
from logcellar.streaming.views import FlatRecords, LatestValues
from tests.building import (
    StreamInputFolder,
    at,
    read_visible_files,
    make_record,
    make_records,
    make_archive_row,
    table,
)
from tests.comparing import assert_rows


class RestartingJobRunner:
    """Run a new job instance for each input batch, sharing only the job folder between runs."""

    def __init__(self, spark, tmp_path, job_type, table_name="topic_records"):
        self.folder = tmp_path / "job"
        self._inbox = StreamInputFolder(spark, tmp_path / "input", table_name)
        self._stream = lambda: stream_files(
            spark, str(self._inbox.path), schemas.TABLE_SCHEMAS[table_name]
        )
        self.job = lambda: job_type(spark, str(self.folder))

    def feed(self, *batches):
        for rows in batches:
            self._inbox.deliver(rows)
            self.job().follow(self._stream()).awaitTermination()
        return self.job().read()

    def repeat_last_batch(self):
        """Replay the last batch by simulating a crash just before its checkpoint commit."""
        last_commit = max((self.folder / "_checkpoint/commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink()
        self.job().follow(self._stream()).awaitTermination()
        assert last_commit.exists()
        return self.job().read()


def test_daily_archive_writes_full_records_to_day_partitions_exactly_once(
    spark, tmp_path
):
    runner = RestartingJobRunner(spark, tmp_path, DailyArchive)
    # The invalid UTF-8 bytes are synthetic test data.
    on_time = make_record(5, b"\xff", key=b"", time=at())
    no_timestamp = make_record(6, None)
    very_late = make_record(1, b"", time=at(days=-400))
    expected = [
        ("t", 0, 5, date(2025, 3, 9), b"", b"\xff", at()),
        ("t", 0, 6, None, None, None, None),
        ("t", 0, 1, date(2024, 2, 3), None, b"", at(days=-400)),
    ]
    assert_rows(
        runner.feed(
            [on_time, on_time, no_timestamp], [], [very_late, no_timestamp, on_time]
        ),
        expected,
    )
    assert_rows(runner.repeat_last_batch(), expected)
    assert sorted(
        name.rpartition("/")[0] for name in read_visible_files(runner.folder)
    ) == [
        "topic=t/day=2024-02-03",
        "topic=t/day=2025-03-09",
        "topic=t/day=__HIVE_DEFAULT_PARTITION__",
    ]


def test_deduplicates_batches_exceeding_optimization_thresholds(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(day_archive, "_TIME_TESTS", 1)
    monkeypatch.setattr(skew, "HOT_ROWS", 10)
    rows = [make_record(n, time=at(days=n) if n else None) for n in range(6)]
    result_df = RestartingJobRunner(spark, tmp_path, DailyArchive).feed(
        rows[:4], rows + rows[5:] * 50
    )
    assert_rows(result_df.drop("day"), rows)


@pytest.mark.parametrize("job_type", [DailyArchive, MessageArchive])
def test_batch_prunes_files_of_other_days_topics_and_null_timestamp_history(
    spark, tmp_path, job_type
):
    runner = RestartingJobRunner(spark, tmp_path, job_type)
    history = (
        make_records([0, 1])
        + make_records([2], time=at(days=1))
        + make_records([0], topic="u", time=at())
    )
    runner.feed(history)
    original_files = read_visible_files(runner.folder)
    for name in original_files:
        # Deliberately corrupt the file so that opening it would fail the batch.
        (runner.folder / name).write_bytes(b"unreadable")
    new_records = make_records([3]) + [
        make_record(4 + n, time=at(days=2 * n)) for n in range(70)
    ]
    runner.feed(new_records)
    for name, content in original_files.items():
        (runner.folder / name).write_bytes(content)
    assert_rows(runner.job().read().drop("day"), history + new_records)


def test_message_archive_drops_late_duplicates_and_keeps_distinct_messages(
    spark, tmp_path
):
    original = make_record(0, "ab", key=b"k", time=at())
    distinct_records = [
        make_record(2, "b", key=b"ka", time=at()),
        make_record(3, "", key=None, time=at()),
        make_record(4, None, key=b"", time=at()),
        make_record(5, None, key=None, time=at()),
        make_record(6, "untimed"),
        make_record(7, "untimed"),
    ]
    near_duplicates = [
        make_record(10, "ab", key=b"k", time=at(microseconds=1)),
        make_record(11, "ab", key=b"k", time=at(days=-99)),
        make_record(12, "untimed"),
        make_record(0, "ab", key=b"k", time=at(), partition=1),
    ]
    duplicates = [
        make_record(8, "ab", key=b"k", time=at()),
        make_record(9, None, time=at()),
        distinct_records[-1],
    ]
    result_df = RestartingJobRunner(spark, tmp_path, MessageArchive).feed(
        [make_record(1, "ab", key=b"k", time=at()), original, *distinct_records],
        duplicates + near_duplicates,
    )
    assert_rows(result_df.drop("day"), [original, *distinct_records, *near_duplicates])


def test_invalid_utf8_is_quarantined_unchanged(spark, tmp_path):
    runner = RestartingJobRunner(spark, tmp_path, QuarantiningArchive)
    # The corrupt payload is synthetic test data.
    runner.feed(
        [make_record(0, None), make_record(1, b"a\xff"), make_record(1, b"a\xff")],
        [make_record(2, "\ufffd")],
    )
    assert_rows(
        runner.repeat_last_batch().drop("topic", "partition"),
        [(0, "archive", None, None), (2, "archive", "\ufffd", None)]
        + [(1, "quarantine", None, b"a\xff")] * 2,
    )


def test_only_newer_records_update_or_restore_a_key(spark, tmp_path):
    result_df = RestartingJobRunner(spark, tmp_path, LatestValues).feed(
        [
            make_record(5, None, key=b"gone"),
            make_record(6, key=b"kept"),
            make_record(7, None, key=b"back"),
        ],
        [
            make_record(1, key=b"gone"),
            make_record(2, None, key=b"kept"),
            make_record(8, key=b"back"),
        ],
        [make_record(9, "", key=b""), make_record(10)],
    )
    expected = [(b"kept", 6, "v6"), (b"back", 8, "v8"), (b"", 9, "")]
    assert_rows(result_df.drop("topic", "partition"), expected)


def test_progress_matches_full_recomputation_after_each_batch(spark, tmp_path):
    runner, rng, seen_offsets = (
        RestartingJobRunner(spark, tmp_path, PartitionProgress),
        Random(3),
        [],
    )

    def compute_expected_progress():
        distinct_offsets = set(seen_offsets)
        n_gaps = (
            sum(offset - 1 not in distinct_offsets for offset in distinct_offsets) - 1
        )
        return [
            (
                "t",
                0,
                len(seen_offsets),
                len(distinct_offsets),
                min(seen_offsets),
                max(seen_offsets) + 1,
                n_gaps,
                None,
            )
        ]

    for offsets in ([64, 127, 10**12], [128, 63], rng.choices(range(300), k=400)):
        seen_offsets += offsets
        assert_rows(runner.feed(make_records(offsets)), compute_expected_progress())
    assert_rows(runner.repeat_last_batch(), compute_expected_progress())


def test_progress_recovers_from_crash_between_table_commits(spark, tmp_path):
    runner = RestartingJobRunner(spark, tmp_path, PartitionProgress)
    runner.feed(make_records([0, 2], time=at()), make_records([1, 2, 9]))
    [commit_marker] = runner.folder.glob("seen/batches-*-1-*/_COMPLETE*")
    commit_marker.unlink()
    runner.repeat_last_batch()
    assert_rows(runner.feed(make_records([1, 8])), [("t", 0, 7, 5, 0, 10, 1, at())])


def test_flat_files_are_loaded_once_and_invalid_records_quarantined(spark, tmp_path):
    runner = RestartingJobRunner(spark, tmp_path, FlatRecords, "flat_files")
    runner.feed(
        [
            (1, "f", "a.csv", at(), "0,x\n0,x\n0,\n"),
            (2, "f", "_hidden", at(days=-1), "0,x\n"),
        ],
        [(3, "f", "b.csv", at(hours=-1), "offset,value\n0,x\n0,y\n")],
    )
    assert_rows(
        runner.repeat_last_batch(),
        [
            ("f", 0, "x", 3, at(hours=-1)),
            ("f", 0, None, 1, at()),
            ("f", 0, "y", 1, at(hours=-1)),
        ],
    )
    assert_rows(runner.job().quarantine.read(), [("f", "b.csv", "offset", "value")])


def test_late_rows_are_counted_in_their_event_time_windows(spark, tmp_path):
    result_df = RestartingJobRunner(spark, tmp_path, ThroughputMonitor).feed(
        [
            make_record(0, "abc", time=at()),
            make_record(1, None, time=at(days=30)),
            make_record(2),
        ],
        [make_record(3, "a", time=at(minutes=30, microseconds=-1))] * 2,
    )
    assert_rows(
        result_df.drop("topic", "partition"),
        [(at(minutes=start), 3, 5, 3) for start in (-30, 0)]
        + [(at(days=30, minutes=start), 1, 0, 0) for start in (-30, 0)],
    )


def test_late_row_splits_or_removes_idle_period(spark, tmp_path):
    def make_timestamped_records(minute_by_offset):
        return [
            make_record(offset, time=at(minutes=minute))
            for offset, minute in minute_by_offset.items()
        ]

    runner = RestartingJobRunner(spark, tmp_path, IdlePeriodMonitor)
    before_df = runner.feed(make_timestamped_records({5: 0, 6: 60, 7: 200}))
    assert_rows(before_df.select("resumed_offset"), [(6,), (7,)])
    after_df = runner.feed(make_timestamped_records({8: 30, 9: 100, 1: 200}))
    assert_rows(
        after_df.drop("topic", "partition"),
        [(at(minutes=60), at(minutes=100), 9), (at(minutes=100), at(minutes=200), 1)],
    )


def test_deadline_monitor_handles_either_stream_arriving_first(spark, tmp_path):
    log_input = StreamInputFolder(spark, tmp_path / "log")
    archive_input = StreamInputFolder(spark, tmp_path / "rows", "archive_rows")
    past_deadline = at(hours=6, microseconds=1)
    file_listing = [
        (1, "t", 0, "a", 0, at(hours=6), None),
        (2, "t", 0, "b", 0, past_deadline, None),
    ]

    def run_monitor():
        files_df = table(spark, "archive_files", file_listing)
        monitor = ArchiveDeadlineMonitor(spark, str(tmp_path / "job"), lambda: files_df)
        archive_stream = stream_files(
            spark, str(archive_input.path), schemas.TABLE_SCHEMAS["archive_rows"]
        )
        monitor.follow(
            monitor.sightings(log_input.log().stream(), archive_stream)
        ).awaitTermination()
        return monitor.read().select("offset", "archived_at", "issue")

    log_input.deliver(make_records([0, 1, 2], time=at()))
    archive_input.deliver(
        [
            make_archive_row(0, file_id=2),
            make_archive_row(3, file_id=2),
            make_archive_row(4, file_id=2),
        ]
    )
    assert_rows(
        run_monitor(),
        [(0, past_deadline, "late"), (1, None, "missing"), (2, None, "missing")],
    )
    log_input.deliver([make_record(3, time=at()), make_record(4)])
    archive_input.deliver(
        [make_archive_row(0), make_archive_row(1), make_archive_row(2, file_id=99)]
    )
    assert_rows(run_monitor(), [(2, None, "missing"), (3, past_deadline, "late")])

    file_listing.append((99, "t", 0, "listed late", 0, at(), None))
    assert_rows(run_monitor(), [(3, past_deadline, "late")])
    log_input.deliver(
        make_records(range(640), time=at())[5:] + make_records([0], time=at())
    )
    archive_input.deliver([make_archive_row(offset) for offset in range(5, 640)])
    run_monitor()
    file_listing.clear()
    assert_rows(run_monitor(), [(3, past_deadline, "late")])
    state_df = ArchiveDeadlineMonitor(spark, str(tmp_path / "job"), None).table.read()
    assert state_df.count() == 640 // 64 + 1


def test_window_duration_must_be_multiple_of_slide_duration(spark, tmp_path):
    with pytest.raises(ValueError):
        ThroughputMonitor(spark, str(tmp_path), window_minutes=60, slide_minutes=25)
