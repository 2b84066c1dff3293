import pytest

from logcellar import FlatArchive, PartitionedArchive
from logcellar.cli import main
from tests.building import StreamInputFolder, expected_archive_rows, make_records
from tests.comparing import assert_rows


@pytest.fixture
def log_options(spark, tmp_path):
    input_folder = StreamInputFolder(spark, tmp_path / "log").deliver(
        make_records([0, 1]) + make_records([4], topic="u")
    )
    return ["--log", str(input_folder.path), "--drain"]


def test_archives_topic_given_three_positional_arguments(spark, tmp_path, log_options):
    main(["topic", str(tmp_path / "out"), "t", "3000", *log_options])
    assert_rows(
        FlatArchive(spark, str(tmp_path / "out")).read(), [(0, "v0"), (1, "v1")]
    )


def test_archives_all_topics_by_default(spark, tmp_path, log_options):
    main(["partitions", str(tmp_path / "out"), *log_options])
    archive = PartitionedArchive(spark, str(tmp_path / "out"))
    assert_rows(
        archive.read(), expected_archive_rows([0, 1]) + expected_archive_rows([4], "u")
    )


def test_persists_and_reads_monitor_state(spark, tmp_path, log_options):
    main(["follow", "progress", str(tmp_path / "state"), "u", *log_options])
    main(
        ["read", "progress", str(tmp_path / "state"), "--output", str(tmp_path / "out")]
    )
    progress = spark.read.parquet(str(tmp_path / "out"))
    assert_rows(progress.select("topic", "next_offset"), [("u", 5)])


def test_rejects_invalid_interval_before_writing_output(tmp_path, log_options, capsys):
    with pytest.raises(SystemExit):
        main(["topic", str(tmp_path / "out"), "t", "3s", *log_options])
    assert "whole number of ms" in capsys.readouterr().err
    assert not (tmp_path / "out").exists()


def test_lists_and_runs_builtin_jobs(spark, tmp_path, sample_tables, capsys):
    main(["jobs"])
    assert "resume_offset_max" in capsys.readouterr().out
    main(["run", "resume_offset_max", sample_tables, "--output", str(tmp_path / "out")])
    assert spark.read.parquet(str(tmp_path / "out")).count() > 0


def test_passes_command_line_parameters_to_job(spark, tmp_path, sample_tables):
    options = ["--set", "intervals_ms=[500,7000]", "--output", str(tmp_path / "out")]
    main(["run", "batch_interval_sizing", sample_tables, *options])
    intervals = (
        spark.read.parquet(str(tmp_path / "out")).select("interval_ms").distinct()
    )
    assert_rows(intervals, [(500,), (7000,)])
