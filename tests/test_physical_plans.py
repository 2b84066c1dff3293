"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest

from logcellar import Tables, skew
from logcellar.operators import audit, maintenance, offset_sets, traffic
from logcellar.plans.catalog import JOBS
from logcellar.sources.positions import seek


@pytest.fixture
def log(spark, sample_tables):
    return Tables(spark, sample_tables)["topic_records"]


@pytest.fixture
def archive(spark, sample_tables):
    return Tables(spark, sample_tables)["archive_rows"]


@pytest.fixture
def final_plan(capsys):
    """Provide a function that executes a DataFrame and returns its final physical plan."""

    def execute_and_explain(df, mode="simple"):
        df.collect()
        df.explain(mode)
        plan = capsys.readouterr().out
        return re.sub(
            r"#\d+L?",
            "",
            plan if mode == "formatted" else plan.split("Initial Plan")[0],
        )

    return execute_and_explain


def get_scanned_columns(plan):
    return re.findall(r"FileScan parquet \[(.*?)\]", plan)


def get_shuffle_keys(plan):
    return re.findall(r"- Exchange hashpartitioning\((.*?), \d+\),", plan)


@pytest.mark.parametrize(
    "name", ["record_decode", "offset_value_project", "csv_sink_scan"]
)
def test_row_level_jobs_use_no_shuffles_or_python_udfs(
    spark, sample_tables, final_plan, name
):
    assert not re.search(
        "Exchange|Python", final_plan(JOBS[name](spark, sample_tables))
    )


@pytest.mark.parametrize(
    "name",
    ["resume_offset_max", "offset_reset", "record_lateness", "batch_interval_sizing"],
)
def test_offset_jobs_prune_payload_columns(spark, sample_tables, final_plan, name):
    columns = get_scanned_columns(final_plan(JOBS[name](spark, sample_tables)))
    assert columns
    assert not re.search("key|value", ",".join(columns))


def test_offset_filters_are_pushed_down_to_parquet(log, final_plan):
    positions = {("web_searches", 0): 70, ("web_searches", 1): 9000}
    plan = final_plan(seek(log, positions, keep_unlisted=True), "formatted")
    pushed_filters = re.search("PushedFilters: .*", plan)[0]
    assert "GreaterThanOrEqual(offset,70)" in pushed_filters
    assert "GreaterThanOrEqual(offset,9000)" in pushed_filters
    assert "hashpartitioning" not in plan


def test_reconcile_scans_each_input_once_without_joins(log, archive, final_plan):
    plan = final_plan(audit.reconcile(log, archive))
    assert len(get_scanned_columns(plan)) == 2
    assert "Join" not in plan


def test_merge_shuffles_once_by_record_key(log, archive, final_plan):
    plan = final_plan(maintenance.merge_log(log, archive))
    assert get_shuffle_keys(plan) == ["topic, partition, offset"]


def test_two_level_ranking_uses_single_scan(archive, final_plan):
    assert get_scanned_columns(final_plan(offset_sets.ranks(archive))) == [
        "topic,partition,offset"
    ]


def test_ranking_shuffles_payloads_once_and_broadcasts_only_bucket_boundaries(
    archive, final_plan
):
    plan = final_plan(offset_sets.deduplicate_and_rank(archive))
    assert get_shuffle_keys(plan).count("topic, partition, lot") == 1
    assert "topic, partition, offset" not in get_shuffle_keys(plan)
    assert "Join [topic, partition, offset]" not in plan


def test_compacted_archive_is_read_in_single_scan(spark, sample_tables, final_plan):
    plan = final_plan(JOBS["archive_compaction"](spark, sample_tables))
    assert plan.count("FileScan") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize("name", ["sink_reconcile", "flat_archive_reconcile"])
def test_repartition_applies_only_to_skewed_duplicates_and_uses_shuffle_partitions(
    spark, sample_tables, final_plan, capsys, name
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 333)
    issues_df = JOBS[name](session, sample_tables)
    issues_df.explain()
    assert re.findall(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out) == [
        "333"
    ]
    assert "REPARTITION_BY_NUM" not in final_plan(issues_df)


def test_replay_task_count_scales_with_output_size(
    spark, sample_tables, capsys, monkeypatch
):
    def get_task_count(rows_per_task):
        monkeypatch.setattr(skew, "TASK_ROWS", rows_per_task)
        JOBS["archive_replay_ranges"](spark, sample_tables).explain()
        return int(
            re.search(r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)[1]
        )

    assert get_task_count(1) == 2 * get_task_count(2) > 1000


def test_hot_key_detection_does_not_shuffle_by_key(log, final_plan):
    assert get_shuffle_keys(final_plan(traffic.find_hot_keys(log))) == [
        "topic",
        "topic, _salt",
    ]
