"""Test that jobs match their reference SQL and handle empty input tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from retentia.cli import discover_jobs, requires_options
from retentia.errors import RetentiaError
from retentia.runtime import session_settings
from retentia.statements import list_statement_names
from tests.comparing import assert_matches_statement
from tests.sessions import large_table_paths

JOBS = {name: job for name, job in discover_jobs().items() if not requires_options(job)}
JOBS_WITH_SQL = sorted(JOBS.keys() & set(list_statement_names()))

JOBS_REJECTING_EMPTY_INPUT = {
    "evaluation_report",
    "retrain_and_serve",
    "score_configured_model",
    "serve_chosen_classifier",
    "train_configured_model",
}
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinality": 50,
    "approx_value_quantiles": 12,
    "churn_model_selection": 3,
    "kmodes_choose_k": 13,
    "kmodes_cv_stability": 5,
    "kmodes_warm_start": 5,
    "ks_drift": 4,
}


def run_checks_concurrently(request, check):
    """Submit ``check`` for each selected test in the class and yield the futures by job name.

    Small jobs spend most of their time in query planning, so several can run concurrently.
    """
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.parent is request.node
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def compare(spark, folder, name):
    assert_matches_statement(JOBS[name](spark, folder), name, folder)


def run_without_rows(spark, folder, name):
    if name in JOBS_REJECTING_EMPTY_INPUT:
        with pytest.raises(RetentiaError, match="no contracts|No churn classifier"):
            JOBS[name](spark, folder)
    elif name in JOBS_WITH_SQL:
        compare(spark, folder, name)
    else:
        assert len(JOBS[name](spark, folder).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
            name, 0
        )


@pytest.fixture(scope="class")
def on_sample_tables(request, spark, medium):
    yield from run_checks_concurrently(request, partial(compare, spark, medium))


@pytest.fixture(scope="class")
def on_awkward_tables(request, spark, awkward):
    with large_table_paths(spark), session_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ):
        yield from run_checks_concurrently(request, partial(compare, spark, awkward))


@pytest.fixture(scope="class")
def on_empty_tables(request, spark, empty):
    yield from run_checks_concurrently(request, partial(run_without_rows, spark, empty))


class TestSampleTables:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_reference_sql(self, on_sample_tables, name):
        on_sample_tables[name].result()


class TestAwkwardTables:
    @pytest.mark.parametrize("name", JOBS_WITH_SQL)
    def test_matches_reference_sql_with_shuffles_and_daylight_saving(
        self, on_awkward_tables, name
    ):
        on_awkward_tables[name].result()


class TestEmptyTables:
    @pytest.mark.parametrize("name", JOBS)
    def test_returns_expected_rows_or_raises_clear_error(self, on_empty_tables, name):
        on_empty_tables[name].result()
