"""Verify that every job with a reference SQL query returns the same result as that query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from panelwise.jobs import JOBS
from tests.support import (
    CONSTRAINED_SETTINGS,
    assert_matches_sql,
    session_with,
    load_reference_queries,
)

# Input fixture name and session settings per scenario. Every job is tested in each scenario.
SCENARIOS = {
    "given": ("given", {}),
    "odd": ("odd", {}),
    "odd_and_cramped": ("odd", CONSTRAINED_SETTINGS),
    "empty": ("empty", {}),
}
REFERENCE_QUERIES = load_reference_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons concurrently, since a small job uses only one core."""

    def compare(job: str, data_dir: str, settings: dict[str, str]) -> None:
        assert_matches_sql(
            JOBS[job](session_with(spark, settings), data_dir),
            data_dir,
            REFERENCE_QUERIES[job],
        )

    pool, futures = ThreadPoolExecutor(6), {}
    for item in request.session.items:
        if item.originalname == "test_job_matches_its_sql":
            job, scenario = (
                item.callspec.params["job"],
                item.callspec.params["situation"],
            )
            fixture_name, settings = SCENARIOS[scenario]
            data_dir = request.getfixturevalue(fixture_name)
            futures[job, scenario] = pool.submit(compare, job, data_dir, settings)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_QUERIES)
@pytest.mark.parametrize("situation", SCENARIOS)
def test_job_matches_its_sql(comparisons, job, situation):
    comparisons[job, situation].result()
