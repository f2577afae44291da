"""Check that every job and report with a reference SQL query returns the same rows as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from rightsledger.catalog import jobs
from rightsledger.errors import NoExportError, UnreadableInputError
from tests.support import to_multiset, run_sql, build_weekly_exports, write_dataset

JOBS = jobs()
WITH_SQL = sorted(name for name, job in JOBS.items() if job.sql)


@pytest.fixture(scope="module")
def folders(samples, awkward, tmp_path_factory):
    empty_export_dir = write_dataset(
        tmp_path_factory.mktemp("hollow"), **build_weekly_exports([])
    )
    return {
        "sample": str(samples / "sf0.01"),
        "awkward": awkward,
        "hollow": empty_export_dir,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected test cases concurrently, since a single case leaves most cores idle."""

    def run_job(job_name, dataset_name):
        result_df = JOBS[job_name].run(spark, folders[dataset_name])
        return result_df.columns, to_multiset(result_df)

    selected = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in selected
    ]
    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "awkward"])
@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql(results, folders, name, data):
    expected = run_sql(folders[data], JOBS[name].sql)
    columns, rows = results[name, data].result()
    assert columns == list(expected.columns)
    assert rows == to_multiset(expected.fetchall())
    assert rows, "the data should give this job something to do"


@pytest.mark.parametrize("data", ["hollow"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_handles_dataset_with_only_an_empty_export(results, folders, name, data):
    if name == "archive_snapshot":
        assert isinstance(results[name, data].exception(), NoExportError)
    elif name == "split_checked_list":
        assert isinstance(results[name, data].exception(), UnreadableInputError)
    elif name == "approx_distinct_overview":
        assert results[name, data].result()[1] == to_multiset(
            [("total", None, None, 0, 0, 0, 0)]
        )
    else:
        expected = (
            run_sql(folders[data], JOBS[name].sql).fetchall() if JOBS[name].sql else []
        )
        assert results[name, data].result()[1] == to_multiset(expected)
