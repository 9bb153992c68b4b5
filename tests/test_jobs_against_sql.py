"""Compare each job's output with its reference SQL on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from fieldgrant.catalog import JOBS
from fieldgrant.plain_sql import has_plain_sql
from tests.comparison import diff_against_sql

JOBS_WITH_SQL = [name for name, job in JOBS.items() if has_plain_sql(job)]

# The edge-case ("awkward") tables exercise salted shuffle joins; the others use broadcast joins.
SETUPS = {
    "sample": ("spark", "sample_data"),
    "awkward": ("shuffling_spark", "awkward_data"),
    "empty": ("spark", "empty_data"),
}


@pytest.fixture(scope="module", params=SETUPS)
def comparisons(request: pytest.FixtureRequest) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently; running them serially would leave most cores idle."""
    spark, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    selected_tests = (
        item for item in request.session.items if "comparisons" in item.fixturenames
    )
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)

    def compare(name: str) -> list[str]:
        return diff_against_sql(JOBS[name](spark, data_dir), JOBS[name], data_dir)

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    assert comparisons[name].result()[:5] == []


def test_only_jobs_with_dedicated_tests_lack_reference_sql():
    jobs_without_sql = set(JOBS) - set(JOBS_WITH_SQL)
    assert jobs_without_sql == {
        "entity_upsert_load",
        "staging_column_profile",
        "star_restatement",
    }
