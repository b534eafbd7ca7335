"""Check that every job with a reference SQL definition returns exactly the same columns, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from bounceback import definitions
from bounceback.jobs import JOBS
from tests.support import assert_same_rows, run_reference_query


@pytest.fixture(scope="module")
def results(request, spark, sample, awkward, empty):
    """Yield a future of (actual, expected) results per selected case.

    Jobs run concurrently, as each uses only one core on tables this small.
    """
    sources = {"sample": sample, "awkward": awkward, "empty": empty}

    def run_case(job, source):
        return JOBS[job](
            spark.newSession(), sources[source]
        ).toArrow(), run_reference_query(sources[source], job)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["job"], case["source"]): pool.submit(run_case, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", [name for name in JOBS if name in definitions.names()])
@pytest.mark.parametrize("source", ["sample", "awkward", "empty"])
def test_job_matches_sql_definition(results, job, source):
    actual, expected = results[job, source].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
    assert actual.num_rows > 0 or source == "empty"
