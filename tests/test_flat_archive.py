"""Test the on-disk flat archive format. All corrupt files and edge-case payloads are synthetic."""

import gzip
from codecs import BOM_UTF8
from pathlib import Path
from random import Random

import pytest

from logcellar import FlatArchive, TopicFolders
from logcellar.frames import create_local_df
from logcellar.functions.text import TRIM_CHARS
from logcellar.sources import flat_archive, flat_format, flat_reader, flat_snapshot
from tests.building import read_visible_files, flat_files
from tests.comparing import assert_rows
from tests.flat_text import format_record, parse_file, quote_field, random_texts

ROW_SCHEMA = "offset BIGINT, value STRING"


def make_corrupt_files(count):
    """Yield file contents with one to three fields per record, randomly truncating about half the files."""
    rng = Random(2)
    texts = iter(random_texts(9 * count))

    def make_field():
        text = next(texts)
        can_omit_quotes = not set(text) & set(",\r\n") and not text.startswith(
            ('"', "\ufeff")
        )
        return text if can_omit_quotes and rng.random() < 0.7 else quote_field(text)

    for _ in range(count):
        lines = [
            ",".join(make_field() for _ in range(rng.randint(1, 3))) for _ in range(3)
        ]
        content = "".join(f"{line}\n" for line in lines)
        yield content if rng.random() < 0.5 else content[: rng.randint(0, len(content))]


def test_writes_and_reads_arbitrary_text_in_flat_format(spark, tmp_path):
    rows = list(enumerate([None, "x" * 300_000 + '"', *random_texts(30_000)]))
    archive = FlatArchive(spark, str(tmp_path))
    assert archive.append(create_local_df(spark, rows, ROW_SCHEMA).coalesce(1)) == len(
        rows
    )

    [content] = read_visible_files(tmp_path).values()
    assert content == "".join(f"{format_record(*row)}\n" for row in rows).encode()
    assert archive.resume_offset() == len(rows)
    assert_rows(
        archive.read(),
        [(n, (value or "").strip(TRIM_CHARS) or None) for n, value in rows],
    )


def test_parse_records_matches_reference_parser(spark):
    contents = [*make_corrupt_files(500), '1,"' + 'long \\" ' * 100_000]
    files_df = flat_files(
        spark, {f"f/{n}": content for n, content in enumerate(contents)}
    )
    expected = [
        (str(n), *row)
        for n, content in enumerate(contents)
        for row in parse_file(content)
    ]
    assert_rows(
        flat_format.parse_records(files_df, "file_name").drop("offset"), expected
    )


@pytest.mark.parametrize("lines_per_batch", [1, 7, 10_000])
def test_counts_and_reads_corrupt_files_consistently_across_batch_sizes(
    spark, tmp_path, lines_per_batch
):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 16)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    suffixes = ['3,"', '6,"b\\', '7,"c\n', '8,"\n\n', '9,"d\\\n']
    contents = [
        *make_corrupt_files(300),
        *('1,"a\n\n2,b"\n' * 100 + suffix for suffix in suffixes),
    ]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content.encode())
    expected = [row for content in contents for row in parse_file(content)]
    archive = FlatArchive(session, str(tmp_path))
    assert archive.resume_offset() == len(expected)
    assert_rows(archive.read_text(), expected)


@pytest.mark.parametrize("lines_per_batch", [1, 7, 10_000])
@pytest.mark.parametrize(
    "small_bytes", [0, 30, 10_000], ids=["streamed", "mixed", "whole"]
)
def test_streamed_and_whole_file_reads_return_same_records(
    spark, tmp_path, monkeypatch, small_bytes, lines_per_batch
):
    monkeypatch.setattr(flat_reader, "SMALL_FILE_BYTES", small_bytes)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 16)
    session.conf.set("spark.sql.files.openCostInBytes", 0)
    session.conf.set("spark.sql.files.maxPartitionNum", 4)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", lines_per_batch)
    suffixes = [
        b"",
        b'3,"',
        b'6,"b\\',
        b'7,"c\n',
        b'8,"\n\n',
        b'9,"d\\\n',
        b'4,"\xe2\x82\n\xff\n',
    ]
    prefixes = [b"", BOM_UTF8, b"\n", b'1,"a\r\n\n2,b"\n' * 100]
    contents = [content.encode() for content in make_corrupt_files(300)]
    contents += [prefix + suffix for prefix in prefixes for suffix in suffixes]
    for index, content in enumerate(contents):
        (tmp_path / f"{index}.csv").write_bytes(content)
    texts = [content.decode("utf-8-sig", "replace") for content in contents]
    expected = [row for text in texts for row in parse_file(text)]
    assert_rows(FlatArchive(session, str(tmp_path)).read_text(), expected)


@pytest.mark.parametrize("by_name", [1, 2], ids=["listed again", "looked up by name"])
def test_small_large_and_compressed_files_are_each_read_once(
    spark, tmp_path, monkeypatch, by_name
):
    monkeypatch.setattr(flat_reader, "_FILES_BY_NAME", by_name)
    long_line = "1," + "x" * flat_reader.SMALL_FILE_BYTES
    folder = tmp_path / "a [b] {c,d} 5%/topic=t%2Au"
    folder.mkdir(parents=True)
    (folder / "small.csv").write_text("0,a\n")
    (folder / "large [1]*.csv").write_text(f"{long_line}\n")
    (folder / "packed.csv.gz").write_bytes(gzip.compress(b"2,c\n"))
    expected = [("t*u", line) for line in ("0,a", long_line, "2,c")]
    assert_rows(TopicFolders(spark, str(folder.parent)).lines(), expected)
    assert FlatArchive(spark, str(folder)).resume_offset() == 3


def test_small_files_are_read_in_few_partitions_without_text_scan(
    spark, tmp_path, capsys
):
    n_cores = spark.sparkContext.defaultParallelism
    for index in range(100 * n_cores):
        (tmp_path / f"{index}.csv").write_text(f'{index},"a\nb"\n')
    original_conf = spark.conf.getAll
    lines_df = FlatArchive(spark, str(tmp_path)).lines()
    assert n_cores <= lines_df.rdd.getNumPartitions() <= n_cores + 1
    assert lines_df.count() == 100 * n_cores
    lines_df.explain()
    assert "FileScan text" not in capsys.readouterr().out
    assert lines_df.sparkSession is spark and spark.conf.getAll == original_conf


def test_parses_only_digit_offsets_and_ignores_extra_fields(spark, tmp_path):
    (tmp_path / "a.csv").write_text(f"-1,a\n+5,b\n{2**62},c\n7,d{',x' * 21_000}\n")
    archive = FlatArchive(spark, str(tmp_path))
    assert archive.resume_offset() == 4
    assert_rows(archive.read(), [(None, "a"), (None, "b"), (None, "c"), (7, "d")])
    assert_rows(
        archive.read(flat_archive.BIGINT_DIGITS).dropna(), [(2**62, "c"), (7, "d")]
    )


def test_append_neither_commits_nor_deletes_orphaned_temp_files(spark, tmp_path):
    orphaned_file = tmp_path / "_temporary/0/task_1_0001_m_000000/part-00000.csv"
    orphaned_file.parent.mkdir(parents=True)
    orphaned_file.write_text("0,half written\n")
    archive = FlatArchive(spark, str(tmp_path))
    archive.append(create_local_df(spark, [(0, "a")], ROW_SCHEMA))
    assert_rows(archive.read(), [(0, "a")])
    assert orphaned_file.exists()


def test_only_a_missing_or_empty_folder_is_a_cold_start(spark, tmp_path):
    assert FlatArchive(spark, str(tmp_path / "missing")).resume_offset() == 0
    (tmp_path / "_SUCCESS").touch()
    assert FlatArchive(spark, str(tmp_path)).resume_offset() == 0

    (tmp_path / "part-0.csv.gz").write_text("not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        FlatArchive(spark, str(tmp_path)).resume_offset()
    with pytest.raises(NotADirectoryError):
        FlatArchive(spark, str(tmp_path / "_SUCCESS")).resume_offset()


def test_unreadable_file_raises_even_with_ignore_corrupt_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.ignoreCorruptFiles", "true")
    (tmp_path / "part-0.csv.gz").write_text("not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        FlatArchive(session, str(tmp_path)).resume_offset()


def test_each_topic_folder_is_an_append_only_flat_archive(spark, tmp_path):
    folders = TopicFolders(spark, str(tmp_path))
    schema = f"topic STRING, {ROW_SCHEMA}"
    folders.append(create_local_df(spark, [("a", 0, "x,y")], schema))
    first_batch = read_visible_files(tmp_path)
    folders.append(create_local_df(spark, [("a", 1, " "), ("b", 0, None)], schema))

    assert first_batch.items() < read_visible_files(tmp_path).items()
    assert_rows(folders.lines(), [("a", '0,"x,y"'), ("a", '1,""'), ("b", "0,")])
    assert FlatArchive(spark, str(tmp_path / "topic=a")).resume_offset() == 2


def test_snapshot_round_trip(spark, tmp_path):
    contents = {
        "a/part-0.csv": '0,"cut\r\noff',
        "a/part-1.csv": "1,\xe9\n",
        "b/part-0.csv": "x",
    }
    root = str(tmp_path / "un packed")
    flat_snapshot.restore_snapshot(
        flat_files(spark, contents | {"a/_temporary/0/x.csv": "9,x\n"}), root
    )

    paths = {folder: flat_snapshot.unpacked_path(root, folder) for folder in "ab"}
    snapshot_df = flat_snapshot.create_snapshot(spark, paths).select(
        "folder", "file_name", "content"
    )
    assert_rows(
        snapshot_df, [(*path.split("/"), text) for path, text in contents.items()]
    )
    assert Path(paths["a"], "_temporary/0/x.csv").read_text() == "9,x\n"
    with pytest.raises(ValueError, match="cannot be packed"):
        flat_snapshot.create_snapshot(spark, paths, most_bytes=5)


def test_restore_snapshot_prevents_path_traversal(spark, tmp_path):
    root = tmp_path / "a/b/root"
    files_df = flat_files(
        spark, {"../x/../../../up.csv": "0,a\n", "../../../hidden.csv": "1,b\n"}
    )
    flat_snapshot.restore_snapshot(files_df, str(root))
    assert all(root in path.parents for path in tmp_path.rglob("*") if path.is_file())
    assert_rows(
        FlatArchive(spark, flat_snapshot.unpacked_path(str(root), "..")).read(),
        [(0, "a")],
    )
    with pytest.raises(FileExistsError):
        flat_snapshot.restore_snapshot(files_df, str(root))
