"""The command line. A command exits with 1 if it fails, so that a scheduler can act on that."""

import json
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from quayside.errors import QuaysideError, RunFailedError
from quayside.project import Project
from quayside.project_file import read_project
from quayside.scratch import cached
from quayside.session import build_session
from quayside.sources.jdbc import RemoteDatabase
from quayside.sources.warehouse import Warehouse, export
from quayside.streaming.drift import check_drift, repair_drift

# The source database's JDBC URL may hold a password, so it is not taken as an argument.
DATABASE_VARIABLE = "QUAYSIDE_DATABASE_URL"

MAX_DISPLAY_ROWS = 100


def _show(rows: DataFrame) -> None:
    rows.show(MAX_DISPLAY_ROWS, truncate=False)


def build(project: Project, given: Namespace) -> None:
    """Refresh, replicate, build all models and test them."""
    project.build(given.threads)


def refresh(project: Project, given: Namespace) -> None:
    """Link the input tables, create the audit table and load the seeds."""
    project.refresh()


def replicate(project: Project, given: Namespace) -> None:
    """Install mirrors and apply the changes that have arrived."""
    project.replicate(given.mirrors)
    followed = [
        it for it in project.mirrors(given.mirrors) if given.follow and project.feed(it)
    ]
    for mirror in followed:
        mirror.start(project.feed(mirror))
    if followed:
        project.warehouse.spark.streams.awaitAnyTermination()


def synthesize(project: Project, given: Namespace) -> None:
    """Install the mirrors from synthetic rows, to try the models without real data."""
    project.synthesize(given.rows, given.seed)


def resync(project: Project, given: Namespace) -> None:
    """Replace what mirrors hold by a fresh snapshot."""
    project.resync(given.mirrors, given.position)


def status(project: Project, given: Namespace) -> None:
    """Show whether mirrors are installed, and how far each destination has come."""
    for mirror in project.mirrors(given.mirrors):
        print(f"{mirror.config.name}: {mirror.state}")
        if mirror.installed:
            _show(mirror.status())


def drift(project: Project, given: Namespace) -> None:
    """Count the keys in which mirrors differ from their sources, and mend them if asked to."""
    for mirror in project.mirrors(given.mirrors):
        if given.repair_at is None:
            _show(check_drift(mirror, project.sources(mirror)).report)
        else:
            _show(repair_drift(mirror, project.sources(mirror), given.repair_at).report)


def compact(project: Project, given: Namespace) -> None:
    """Shrink the closed days of stopped mirrors to one row per key."""
    for mirror in project.mirrors(given.mirrors):
        for replica in mirror.replicas.values():
            replica.compact(given.full)


def uninstall(project: Project, given: Namespace) -> None:
    """Drop the tables and the progress of mirrors."""
    for mirror in project.mirrors(given.mirrors):
        for folder in mirror.uninstall():
            print(f"no longer in use: {folder}")


def run(project: Project, given: Namespace) -> None:
    """Build models in dependency order."""
    result = project.run(
        dict(given.var),
        select=given.select,
        exclude=given.exclude,
        full_refresh=given.full_refresh,
        fail_fast=not given.keep_going,
        retry=given.retry,
        threads=given.threads,
    )
    for record in result.records:
        print(f"{record.model_name}: {record.status}")
    result.raise_for_errors()


def test(project: Project, given: Namespace) -> None:
    """Run the data tests."""
    outcome = project.test(given.store_failures)
    _show(outcome.results.orderBy("status", "test_name"))
    outcome.raise_for_failures()


def freshness(project: Project, given: Namespace) -> None:
    """Grade how long ago each table was last loaded."""
    with cached(project.check_freshness()) as grades:
        _show(grades)
        if not grades.filter("status = 'error'").isEmpty():
            raise RunFailedError("some tables were not loaded in time")


def describe(project: Project, given: Namespace) -> None:
    """Rebuild models, and print the columns of all described models for the project file."""
    print(project.describe(given.models))


def query(project: Project, given: Namespace) -> None:
    """Run a statement over the warehouse, and show its first rows or export all of them."""
    rows = project.sql(given.statement, dict(given.var))
    if given.export:
        export(rows, given.export, given.format)
    else:
        _show(rows)


def _variable(text: str) -> tuple[str, Any]:
    """``NAME=VALUE``, where the value is JSON or else plain text."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("quayside", description="Run a warehouse project on Spark.")
    parser.add_argument("--project", default=".", help="the folder with project.toml")
    parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )
    parser.add_argument(
        "--warehouse", required=True, help="the folder to keep all tables in"
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(action: Callable) -> ArgumentParser:
        added = commands.add_parser(action.__name__, help=action.__doc__)
        added.set_defaults(action=action)
        return added

    actions = [
        build,
        refresh,
        replicate,
        synthesize,
        resync,
        status,
        drift,
        compact,
        uninstall,
    ]
    of = {it: command(it) for it in [*actions, run, test, freshness, describe, query]}
    for it in (replicate, status, compact):
        of[it].add_argument("mirrors", nargs="*", help="by default all")
    for it in (resync, drift, uninstall):
        of[it].add_argument("mirrors", nargs="+")
    for it in (run, query):
        of[it].add_argument(
            "--var", type=_variable, action="append", default=[], help="NAME=VALUE"
        )
    for it in (build, run):
        of[it].add_argument(
            "--threads", type=int, default=4, help="models to build side by side"
        )
    of[replicate].add_argument("--follow", action="store_true", help="keep running")
    of[synthesize].add_argument("--rows", type=int, default=1000, help="per table")
    of[synthesize].add_argument("--seed", type=int, default=0)
    of[resync].add_argument("--position", type=int, help="the snapshot's log position")
    of[drift].add_argument(
        "--repair-at", type=int, help="the log position of the sources"
    )
    of[compact].add_argument(
        "--full", action="store_true", help="rewrite the whole log"
    )
    of[run].add_argument(
        "--select", nargs="+", default=[], help="NAME, tag:TAG, +NAME or NAME+"
    )
    of[run].add_argument(
        "--exclude", nargs="+", default=[], help="selectors to leave out"
    )
    of[run].add_argument(
        "--full-refresh", action="store_true", help="rebuild from scratch"
    )
    of[run].add_argument(
        "--keep-going", action="store_true", help="go on after a failed model"
    )
    of[run].add_argument("--retry", action="store_true", help="finish the last run")
    of[test].add_argument(
        "--store-failures", action="store_true", help="keep the failing rows"
    )
    of[describe].add_argument("models", nargs="+")
    of[query].add_argument("statement")
    of[query].add_argument("--export", metavar="FOLDER")
    of[query].add_argument(
        "--format", default="parquet", choices=["parquet", "csv", "json", "orc"]
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit code."""
    given = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quayside").setLevel(logging.INFO)
    url = os.environ.get(DATABASE_VARIABLE)
    try:
        config = read_project(given.project)
        warehouse = Warehouse(build_session(master=given.master), given.warehouse)
        project = Project(
            config, warehouse, given.data, RemoteDatabase(url) if url else None
        )
        given.action(project, given)
    except (QuaysideError, AnalysisException) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0
