"""Generate a full set of small tables in which nearly every row is an edge case.

All content is synthetic test data, including the deliberately corrupted bytes and files.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path
from random import Random

from tests.building import at, write_table
from tests.flat_text import format_record

TOPICS = ["desk_searches", "web_searches", "Desk_Searches", "a/b=c %2F'[x]", "007", ""]
PARTITIONS = [(topic, partition) for topic in TOPICS for partition in (0, 3)]
FOLDERS = ["landing/desk", "landing/desk/", "../up", "mixed", "no job"]

VALUES = [
    None,
    b"",
    b"   ",
    b"\\N",
    b"NULL",
    b'""',
    b'"',
    b"ends in \\",
    b'a,"b",\\"c\\',
    b"  padded\t",
    b"one\ntwo",
    b"x\n999,y",
    b"cr\rlf\r\nend\r\n",
    b"\x00nul\x00",
    b"#hash",
    b"a\xffb",
    b"cut \xe5\xb3",
    "\ufeffmark \ufffd e\u0301 \U0001f600\u2028".encode(),
    b"1,2,3,4,5,6,7,8,9,10",
    b" 01,,3,4,5,6,7,8,9, ",
    b"1,2,3,4,5,6,7,8,9,6/26/2015",
    b"1,2,3,4,5,6,7,8,9,1234567890123456789",
    b"1,2,3,4,5,6,7,8,9,10,",
    b"long " * 40 + b"a",
    b"long " * 40 + b"b",
]
KEYS = [None, b"", b"k", b"K", b"k ", b"\xff", b"\xfe"]
FIRST_OFFSETS = [0, 0, 61, 4090, 65_530, 2**31 - 3, 2**22 - 5, 2**62]
OFFSET_INCREMENTS = [1] * 12 + [2, 3, 63, 64, 65, 5000, 10**12]
FILE_NAMES = [
    "part-{}.csv",
    "_tmp/{}.csv",
    ".{}.crc",
    "sub/_{}",
    "notes {}.gz",
    "a:{}.csv",
]
MALFORMED_LINES = [
    "offset,value",
    "",
    "   ",
    ",",
    '"7","x",more',
    "8",
    "-1,x",
    " 9,x",
    '1"0,a"b',
]
DURATIONS = [
    "3000",
    "1",
    "9" * 18,
    "9" * 19,
    "0",
    "000",
    "",
    None,
    " 5",
    "5\n",
    "-5",
    "\u0665",
]


def write_edge_case_tables(folder: Path, seed: int) -> str:
    rng = Random(seed)
    log_rows = _generate_log(rng)
    archive_rows = _archive(rng, log_rows)
    for table_name, rows in {
        "topic_records": log_rows + rng.choices(log_rows, k=40),
        "topic_partitions": _generate_partitions(rng),
        "start_positions": _generate_start_positions(rng, log_rows),
        "ingest_jobs": _generate_jobs(rng),
        "flat_files": _generate_flat_files(rng, log_rows),
        "archive_rows": archive_rows,
        "archive_files": _listing(rng),
        "batch_log": _generate_batch_log(rng),
        "replay_requests": _generate_requests(rng, log_rows),
        "record_arrivals": _generate_arrivals(rng, log_rows),
        "annex_rows": [("annex", *row[2:]) for row in archive_rows[:60]],
    }.items():
        write_table(
            folder / f"{table_name}.parquet", table_name, rng.sample(rows, len(rows))
        )
    return str(folder)


def _generate_timestamp(rng: Random) -> datetime | None:
    """Return a timestamp, usually at or near a half-hour boundary, sometimes pre-epoch or None."""
    boundary = at(
        minutes=30 * rng.randint(-500, 50), microseconds=rng.choice([-1, 0, 0, 1])
    )
    pre_epoch = datetime(1969, 12, 31, 23, 59, 59, 500)
    return rng.choices(
        [boundary, at(), at(minutes=30), pre_epoch, None], [12, 4, 1, 1, 2]
    )[0]


def _decode_value(value: bytes | None) -> str | None:
    return None if value is None else value.decode(errors="replace")


def _generate_log(rng: Random) -> list[tuple]:
    rows = []
    for topic, partition in PARTITIONS:
        is_contiguous = (topic, partition) == PARTITIONS[0]
        offset = 0 if is_contiguous else rng.choice(FIRST_OFFSETS)
        message = None
        for _ in range(140 if is_contiguous else rng.choice([1, 2, 30, 30, 70])):
            if message is None or rng.random() < 0.9:
                message = rng.choice(KEYS), rng.choice(VALUES), _generate_timestamp(rng)
            rows.append((topic, partition, offset, *message))
            offset += 1 if is_contiguous else rng.choice(OFFSET_INCREMENTS)
    return rows


def _archive(rng: Random, log_rows: list[tuple]) -> list[tuple]:
    rows = [(7, "deleted", 0, 5, "history"), (8, "unreadable", 0, None, None)]
    for i, (topic, partition, offset, _, value, _) in enumerate(log_rows):
        if (topic, partition) == PARTITIONS[5] or i // 20 % 4 == 3:
            continue
        for _ in range(rng.choices([0, 1, 2, 3], [2, 12, 2, 1])[0]):
            file_id = i // 6 + rng.choice([0, 0, 1]) - 3
            archived_offset = rng.choices([offset, None, offset + 7], [30, 1, 1])[0]
            archived_value = _decode_value(
                value if rng.random() < 0.8 else rng.choice(VALUES)
            )
            rows.append((file_id, topic, partition, archived_offset, archived_value))
    return rows


def _listing(rng: Random) -> list[tuple]:
    hour_deltas = [0, -6, -167, -168, -169, -300]
    return [
        (
            file_id,
            *rng.choice(PARTITIONS),
            f"part-{file_id}.csv",
            rng.randint(0, 99),
            at(hours=rng.choice(hour_deltas)),
            rng.choice([None, *range(25)]),
        )
        for file_id in range(-2, 90)
        if rng.random() < 0.9
    ]


def _generate_batch_log(rng: Random) -> list[tuple]:
    rows = []
    for batch_id in range(3, 45):
        start = at(minutes=rng.randint(0, 9))
        end = start + timedelta(microseconds=rng.randint(-(10**6), 5 * 10**6))
        topic = rng.choice(TOPICS)
        n_rows = 7 if topic == TOPICS[1] else rng.choice([0, 5, 12, 18, 300])
        finished_at = rng.choice([end, end, None])
        rows.append((batch_id, batch_id % 4, topic, start, finished_at, n_rows))
    return rows + rows[:5]


def _generate_partitions(rng: Random) -> list[tuple]:
    policies = ["delete", "delete", "delete", "compact", "Delete"]
    return [
        (
            *partition_key,
            rng.choice([0, 61]),
            rng.choice(policies),
            rng.choice([None, 0, 12, 168]),
        )
        for partition_key in [*PARTITIONS[:-1], ("empty", 0)]
    ]


def _generate_start_positions(rng: Random, log_rows: list[tuple]) -> list[tuple]:
    positions = {
        row[:2]: row[2] + rng.choice([0, 1]) for row in rng.sample(log_rows, 14)
    }
    positions |= {("empty", 0): 640, ("unknown", 0): 0, PARTITIONS[3]: 0}
    return [(*partition_key, offset) for partition_key, offset in positions.items()]


def _generate_requests(rng: Random, log_rows: list[tuple]) -> list[tuple]:
    ranges = [
        (*partition_key, -5, 2**63 - 1) for partition_key in PARTITIONS[::3]
    ] + [("unknown", 0, 0, 9)]
    for topic, partition, offset, *_ in rng.sample(log_rows, 40):
        range_size = rng.choice([-3, 0, 1, 2, 128, 2048, 5000, 10**6, 10**12 + 1])
        ranges.append((topic, partition, offset, offset + range_size))
    return [(i, *offset_range) for i, offset_range in enumerate(ranges + ranges[:2])]


def _generate_arrivals(rng: Random, log_rows: list[tuple]) -> list[tuple]:
    """Generate out-of-order arrivals around midnight, with some records duplicated or missing."""
    record_ids = [row[:3] for row in rng.choices(log_rows, k=len(log_rows))] + [
        ("unknown", 0, 0)
    ]
    arrival_times = [at(), at(hours=12, microseconds=-1), at(hours=12), at(days=9)]
    return [
        (i, *record_id, rng.choice(arrival_times))
        for i, record_id in enumerate(record_ids)
    ]


def _generate_jobs(rng: Random) -> list[tuple]:
    jobs = [
        ("landing/desk", "desk_searches", "3000"),
        ("landing/desk/", "desk_searches", "1"),
        ("mixed", "web_searches", "3000"),
        ("mixed", TOPICS[3], "3000"),
        ("mixed", TOPICS[3], "3s"),
        ("../up", "", "3000"),
        ("new", "unknown", "3000"),
        ("", "007", "3000"),
        (None, "007", "3000"),
        ("new", None, "3000"),
    ]
    jobs += [("fresh", rng.choice(TOPICS[:2]), duration) for duration in DURATIONS]
    return [(job_id, *job) for job_id, job in enumerate(jobs)]


def _generate_flat_files(rng: Random, log_rows: list[tuple]) -> list[tuple]:
    files = [
        ("markers only", "_SUCCESS", ""),
        ("blank", "a.csv", "\n\n"),
        ("blank", "b.csv", ""),
    ]
    files += [
        ("landing/desk", "cut-1.csv", '3,"'),
        ("landing/desk", "cut-2.csv", '4,"a\\"'),
    ]
    for file_index in range(45):
        lines = [
            format_record(row[2], _decode_value(row[4]))
            for row in rng.sample(log_rows, 6)
        ]
        lines.insert(rng.randint(0, 6), rng.choice(MALFORMED_LINES))
        content = "".join(f"{line}\n" for line in lines)
        if rng.random() < 0.3:
            content = content[: rng.randint(0, len(content))]
        file_name = rng.choices(FILE_NAMES, [10, 1, 1, 1, 1, 1])[0].format(file_index)
        files.append((rng.choice(FOLDERS), file_name, content))
    files += [
        (folder, f"copy-{i}.csv", text)
        for i, (folder, _, text) in enumerate(files[:10])
    ]
    return [
        (file_id, folder, file_name, at(minutes=rng.randint(0, 99)), content)
        for file_id, (folder, file_name, content) in enumerate(files)
    ]
