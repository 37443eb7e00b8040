"""Verify that each job with a SQL equivalent matches the DuckDB result for that query."""

import math
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest

from panelcast.jobs import JOBS
from panelcast.sql_twins import has_sql_equivalent, load_equivalent_sql
from tests.compare import assert_matches_sql, assert_same_rows

JOBS_WITH_SQL = [name for name in JOBS if has_sql_equivalent(name)]


def _run_selected_jobs(request, test_func, data_dir: str) -> dict[str, Future]:
    """Run the jobs selected for a test concurrently, since the small test tables leave most cores idle."""
    spark = request.getfixturevalue("spark")
    job_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(lambda job: job(spark, data_dir).toArrow(), JOBS[name])
            for name in sorted(job_names)
        }


@pytest.fixture(scope="module")
def results(request, data_dir) -> dict[str, Future]:
    return _run_selected_jobs(request, test_job_equals_its_sql, data_dir)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_equals_its_sql(results, data_dir, name):
    assert_matches_sql(results[name].result(), data_dir, load_equivalent_sql(name))


@pytest.mark.parametrize(
    "name", ["asof_nearest_events", "long_series_lags", "stream_whatif_answers"]
)
def test_results_are_independent_of_session_time_zone(
    spark, awkward_dir, settings, tiny_chunks, name
):
    settings({"spark.sql.session.timeZone": "America/New_York"})
    assert_matches_sql(
        JOBS[name](spark, awkward_dir), awkward_dir, load_equivalent_sql(name)
    )


@pytest.mark.parametrize(
    "other",
    [[(1, 1.001)], [(1, None)], [(1, math.nan)], [(2, 1.0)], [(1, 1.0), (1, 1.0)], []],
)
def test_assertion_helpers_detect_mismatches(tmp_path, other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 1.0)], other)
    table = pa.Table.from_pylist(
        [{"a": a, "b": b} for a, b in other],
        pa.schema({"a": pa.int32(), "b": pa.float64()}),
    )
    with pytest.raises(AssertionError):
        assert_matches_sql(table, str(tmp_path), "SELECT 1 AS a, 1::DOUBLE AS b")
