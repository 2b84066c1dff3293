"""Check that each catalog job with a reference SQL query returns the same result as that query."""

import inspect

import pytest

from logcellar.plans.catalog import JOBS
from tests.comparing import assert_matches_sql

SQL_BY_JOB = {
    name: getattr(inspect.getmodule(job), f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}


@pytest.mark.parametrize("name", [name for name in JOBS if SQL_BY_JOB[name]])
def test_job_matches_reference_sql(spark, tables, name):
    assert_matches_sql(JOBS[name](spark, tables), SQL_BY_JOB[name], tables)


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    assert {name for name in JOBS if not SQL_BY_JOB[name]} == {
        "approx_distinct_keys",
        "approx_hot_keys",
        "approx_value_sizes",
        "archive_block_checksums",
        "flat_topic_accuracy",
        "flat_topic_classifier",
        "payload_format_catalog",
        "payload_format_discovery",
        "volume_forecast",
    }
