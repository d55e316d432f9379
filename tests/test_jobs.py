"""Tests that jobs with reference SQL match its output on sample, edge-case and empty datasets."""

import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module, resources

import pytest

from quayside import jobs
from quayside.operators.skew import ROWS_PER_TASK_SETTING
from quayside.sources.tables import Layout
from tests.compare import assert_matches_sql, get_physical_plan
from tests.hostile import build_stress_session

SQL_JOB_NAMES = sorted(
    path.name.removesuffix(".sql") for path in (resources.files(jobs) / "sql").iterdir()
)
JOBS = {
    name: job
    for module in pkgutil.iter_modules(jobs.__path__, f"{jobs.__name__}.")
    for name, job in vars(import_module(module.name)).items()
    if name in SQL_JOB_NAMES
}
SLOW_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_no_slow_operator(df) -> None:
    plan = get_physical_plan(df)
    assert not [operator for operator in SLOW_OPERATORS if operator in plan]


def with_plan_check(write):
    """Wrap ``write`` to check each written DataFrame for slow operators in stress sessions."""

    def checked_write(layout, df, folder):
        if df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, None):
            assert_no_slow_operator(df)
        write(layout, df, folder)

    return checked_write


def compare(spark, name: str, data_dir: str) -> None:
    result_df = JOBS[name](spark, data_dir)
    assert_no_slow_operator(result_df)
    assert_matches_sql(result_df, data_dir, jobs.expected_sql(name))


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run concurrently since small jobs mostly wait."""
    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_tests = [
        item for item in module_tests if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    futures = {}
    patch = pytest.MonkeyPatch()
    patch.setattr(Layout, "write", with_plan_check(Layout.write))
    for test in selected_tests:
        name = test.callspec.params["name"]
        tables = test.callspec.params["tables"]
        session = (
            build_stress_session(spark) if tables == "hostile" else spark.newSession()
        )
        data_dir = request.getfixturevalue(f"{tables}_dir")
        futures[name, tables] = pool.submit(compare, session, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)
    patch.undo()


def test_every_sql_file_has_a_job():
    assert sorted(JOBS) == SQL_JOB_NAMES


@pytest.mark.parametrize("tables", ["sample", "hostile", "empty"])
@pytest.mark.parametrize("name", SQL_JOB_NAMES)
def test_job_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
