"""Tests that every job with a DuckDB reference query returns the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from rxlake import api
from tests.support import assert_same_rows, rows_of, run_job, run_reference_query

JOBS_WITH_REFERENCE_SQL = sorted(
    path.stem
    for path in Path(api.__file__).parent.rglob("*.sql")
    if path.stem in api.__all__
)


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected jobs, run concurrently because a single job leaves most cores idle."""

    def run_named_job(name, data_dir):
        return run_job(spark, getattr(api, name), data_dir)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (case["name"], case["folder"]): pool.submit(
                run_named_job, case["name"], request.getfixturevalue(case["folder"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name",
    [
        "clean_facts",
        "hospital_cost_spikes",
        "practice_shortage_exposure",
        "product_code_families",
    ],
)
def test_job_matches_reference_query_with_broadcast_disabled(
    spark, awkward_dir, like_a_cluster, name
):
    assert_same_rows(
        rows_of(getattr(api, name)(spark, awkward_dir)),
        run_reference_query(awkward_dir, name),
    )


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", JOBS_WITH_REFERENCE_SQL)
def test_job_matches_reference_query(request, results, name, folder):
    expected = run_reference_query(request.getfixturevalue(folder), name)
    assert expected
    assert_same_rows(results[name, folder].result(), expected)
