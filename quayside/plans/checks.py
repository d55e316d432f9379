"""Run a project's data tests and store the results."""

import logging
from collections import ChainMap
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from quayside.errors import QuaysideError, RunFailedError
from quayside.frames import collect_metadata, literal_rows
from quayside.operators.quality import (
    DataTest,
    TableResolver,
    count_failures,
    failing_together,
    group_tests_by_shuffle,
)
from quayside.session import run_in_parallel
from quayside.sources.tables import Table
from quayside.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

RESULTS_TABLE = "data_test_results"


@dataclass(frozen=True)
class DataTestResults:
    """The ``failures`` count and ``status`` of each data test.

    ``failed`` lists the tests that did not pass; ``broken`` is the subset that could not run.
    """

    results: DataFrame
    failed: Sequence[str]
    broken: Sequence[str]

    def raise_for_failures(self) -> None:
        if self.failed:
            raise RunFailedError(f"data tests did not pass: {', '.join(self.failed)}")


def run_tests(
    warehouse: Warehouse,
    tests: Sequence[DataTest],
    resolver: TableResolver | None = None,
) -> DataTestResults:
    """Run all tests in one Spark query and store their results.

    ``resolver`` looks up tables by name and defaults to the warehouse. A test that cannot run, e.g.
    due to an unknown column or division by zero, gets the status ``error``. In that case the tests
    are rerun individually so that it does not block the others.
    """
    resolver = cache(resolver or warehouse.read)
    errored: list[str] = []

    def collect_failure_counts(group: Sequence[DataTest]) -> list[tuple]:
        try:
            counts_df = count_failures(group, resolver).select("test_name", "failures")
            return list(map(tuple, collect_metadata(counts_df, "data tests")))
        except (PySparkException, Py4JJavaError, QuaysideError) as error:
            if len(group) > 1:
                return [row for test in group for row in collect_failure_counts([test])]
            log.error("the data test %s cannot run: %s", group[0].name, error)
            errored.append(group[0].name)
            return [(group[0].name, None)]

    counts = collect_failure_counts(tests) if tests else []
    results_df = literal_rows(
        warehouse.spark, counts, "test_name string, failures bigint"
    ).coalesce(1)
    failures = col("failures")
    status = when(failures == 0, "pass").when(failures > 0, "fail").otherwise("error")
    results_df = warehouse.store(
        RESULTS_TABLE, results_df.withColumn("status", status)
    ).read()
    failed = sorted(name for name, count in counts if count != 0)
    if failed:
        log.warning(
            "%d of %d data tests did not pass: %s", len(failed), len(tests), failed
        )
    return DataTestResults(results_df, failed, errored)


def store_failing_rows(
    warehouse: Warehouse,
    tests: Sequence[DataTest],
    resolver: TableResolver | None = None,
) -> dict[str, Table]:
    """Store each test's failing rows as ``failures_<name>``, overwriting the previous run's."""
    resolver = cache(resolver or warehouse.read)

    def store_group(group: Sequence[DataTest]) -> dict[str, Table]:
        with failing_together(group, resolver) as failing_dfs:
            test_failures = zip(group, failing_dfs, strict=True)
            return {
                test.name: warehouse.store(f"failures_{test.name}", df)
                for test, df in test_failures
            }

    failure_tables = ChainMap(
        *run_in_parallel(
            warehouse.spark, store_group, group_tests_by_shuffle(tests, resolver)
        )
    )
    return {test.name: failure_tables[test.name] for test in tests}
