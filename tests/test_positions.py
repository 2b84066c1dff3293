import re
from itertools import product

import pytest

from logcellar.sources.positions import (
    fill_missing_with_latest,
    seek,
    filter_by_offset_ranges,
)
from tests.building import StreamInputFolder, make_record

RECORD_KEYS = list(product((f"t{n}" for n in range(201)), range(3), range(9)))


@pytest.fixture(scope="module")
def log(spark, tmp_path_factory):
    rows = [
        make_record(offset, topic=topic, partition=partition)
        for topic, partition, offset in RECORD_KEYS
    ]
    input_folder = StreamInputFolder(
        spark, tmp_path_factory.mktemp("positions") / "log"
    )
    return (
        input_folder.deliver(rows[:27])
        .deliver(rows[27:-27])
        .deliver(rows[-27:])
        .log()
        .read()
    )


def collect_record_keys(df):
    return sorted(map(tuple, df.select("topic", "partition", "offset").collect()))


def make_positions(n_topics):
    return {
        (f"t{n}", partition): 1 + n % 7
        for n in range(n_topics)
        for partition in range(1 + n % 3)
    }


@pytest.mark.parametrize("n_topics", [0, 1, 5, 200])
def test_positions_and_offset_ranges_are_exact_for_any_topic_count(log, n_topics):
    start_offsets = make_positions(n_topics)
    for keep_unlisted, default_offset in ((True, 0), (False, 99)):
        expected = sorted(
            key
            for key in RECORD_KEYS
            if key[2] >= start_offsets.get(key[:2], default_offset)
        )
        assert collect_record_keys(seek(log, start_offsets, keep_unlisted)) == expected
    offset_ranges = {
        topic_partition: (start, start + 2)
        for topic_partition, start in start_offsets.items()
    }
    expected = sorted(
        key for key in RECORD_KEYS if 0 <= key[2] - start_offsets.get(key[:2], 99) <= 2
    )
    assert collect_record_keys(filter_by_offset_ranges(log, offset_ranges)) == expected
    assert fill_missing_with_latest(log, start_offsets) == {
        key[:2]: start_offsets.get(key[:2], 9) for key in RECORD_KEYS
    }


def test_seek_filters_every_topic_before_join(log):
    plan = (
        seek(log, make_positions(40), keep_unlisted=True)
        ._jdf.queryExecution()
        .optimizedPlan()
    )
    join_subtree = plan.toString().partition("Join")[2]
    assert set(re.findall(r"\bt\d+\b", join_subtree)) == {f"t{n}" for n in range(40)}
