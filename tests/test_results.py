"""Test every job against its reference SQL on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.statements import REFERENCE_SQL_BY_JOB
from tests.support import assert_matches_sql
from weirline.operators.skew import MIN_SLICE_ROWS_SETTING


@pytest.fixture(scope="module", params=["sample_dir", "dirty_dir", "empty_dir"])
def comparisons(request, spark):
    """Run the selected jobs' comparisons concurrently, since small jobs leave most cores idle."""
    data_dir = request.getfixturevalue(request.param)

    def compare(job):
        session = spark.newSession()
        if request.param == "dirty_dir":
            session.conf.set(MIN_SLICE_ROWS_SETTING, "5")
        assert_matches_sql(job(session, data_dir), REFERENCE_SQL_BY_JOB[job], data_dir)

    tests = (test for test in request.session.items if test.module is request.module)
    selected_jobs = dict.fromkeys(test.callspec.params["job"] for test in tests)
    pool = ThreadPoolExecutor(4)
    yield {job: pool.submit(compare, job) for job in selected_jobs}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_result_matches_reference_sql(comparisons, job):
    comparisons[job].result()
