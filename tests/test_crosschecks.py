"""Tests that each job with a SQL cross-check query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

import askloom.plans
from askloom.cli import discover_jobs
from tests.support import assert_same_rows, run_crosscheck_query

ALL_JOBS = discover_jobs()
CROSSCHECKED_JOBS = [
    name
    for name in ALL_JOBS
    if any(Path(askloom.plans.__file__).parent.glob(f"*/{name}.sql"))
]
CORE_JOBS = [
    "survey_catalog",
    "codebook",
    "responses_long",
    "tracker_long",
    "option_counts",
    "routing_check",
]


@pytest.fixture(scope="module")
def folders(odd_dir, sample_dir):
    return {"odd": odd_dir, "sample": sample_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected jobs in a thread pool, since query planning dominates runtime on small inputs."""

    def run_job(downloads, name):
        return ALL_JOBS[name](spark, folders[downloads]).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["downloads"], case["name"]): pool.submit(run_job, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("downloads", "name"),
    [
        *(("odd", name) for name in CROSSCHECKED_JOBS),
        *(("sample", name) for name in CORE_JOBS),
    ],
)
def test_job_matches_crosscheck_query(folders, results, downloads, name):
    actual = results[downloads, name].result()
    expected = run_crosscheck_query(folders[downloads], name)
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
