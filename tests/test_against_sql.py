"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from tests.ahead import prefetch_results
from tests.compare import to_arrow_table, assert_same, run_sql
from tests.statements import JOBS, SQL


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, odd_dir):
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def run_job_and_sql(job, data):
        return to_arrow_table(JOBS[job](spark, data_dirs[data])), run_sql(
            SQL[job], data_dirs[data]
        )

    yield from prefetch_results(request, run_job_and_sql, "job", "data")


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("job", SQL)
def test_job_matches_reference_sql(results, job, data):
    result, expected = results(job, data)
    assert len(expected) > 0
    assert_same(result, expected)
