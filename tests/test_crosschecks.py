"""Check that each job with a SQL equivalent returns the same rows as its DuckDB query."""

import inspect
from importlib.resources import files

import pytest

from lotline.crosscheck import build_crosscheck_sql
from lotline.jobs import JOBS
from lotline.quality.reconcile import PUBLISHED_THROUGH_DAY, reconcile_by_plant_month
from tests.comparing import assert_same_rows, run_duckdb


def get_job_package(job) -> str:
    return job.__module__.rpartition(".")[0]


def run_crosscheck_query(job, raw_dir: str):
    return run_duckdb(
        raw_dir,
        build_crosscheck_sql(
            get_job_package(job), job.__name__, past_day=PUBLISHED_THROUGH_DAY
        ),
    )


parametrize_jobs_with_sql = pytest.mark.parametrize(
    "job",
    [
        job
        for job in JOBS
        if files(get_job_package(job)).joinpath("sql", f"{job.__name__}.sql").is_file()
    ],
    ids=lambda job: job.__name__,
)


@parametrize_jobs_with_sql
def test_job_matches_duckdb_on_dirty_data(spark, job, dirty_dir, as_on_large_data):
    expected = run_crosscheck_query(job, dirty_dir)
    assert expected.num_rows > 0
    assert_same_rows(job(spark, dirty_dir), expected)
