"""Project configuration and orchestration for a warehouse's mirrors, seeds, models and tests."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from typing import Any

from pyspark.sql import DataFrame

from quayside.errors import ConfigError
from quayside.files import HadoopFileSystem
from quayside.frames import union_all
from quayside.functions.times import utc_now
from quayside.operators.conform import conform_to_spec
from quayside.operators.factories import generate_rows
from quayside.operators.freshness import FreshnessCheck
from quayside.operators.quality import DataTest
from quayside.plans.checks import DataTestResults, run_tests, store_failing_rows
from quayside.plans.loads import refresh_project
from quayside.plans.models import Model
from quayside.plans.registry import registry_to_toml, export_schemas
from quayside.plans.runs import RunResult, run_models
from quayside.schema.identifiers import source_table
from quayside.schema.specs import TableSpec
from quayside.sources.datasets import (
    SourceTable,
    find_source,
    read_source,
    read_table,
    get_table_path,
)
from quayside.sources.jdbc import RemoteDatabase
from quayside.sources.seeds import Seed
from quayside.sources.warehouse import Warehouse
from quayside.streaming.mirror import Mirror, SourceTables, read_database_sources
from quayside.streaming.mirror_config import MirrorConfig


@dataclass(frozen=True)
class FreshnessRule:
    """A table's load timestamp column and its freshness thresholds."""

    table: str
    loaded_at: str
    warn_after: timedelta
    error_after: timedelta


@dataclass(frozen=True)
class ProjectConfig:
    """Project configuration, loaded from a directory by ``quayside.project_file``.

    ``inputs``, mirror ``feeds`` and source table ``snapshots`` all refer to Parquet tables in the
    data directory. ``remote_tables`` are queried directly from the source database. Each seed is
    paired with the directory containing its files, and a test may use one of the
    ``test_statements`` as its table. SQL statements reference tables declared in ``sources`` as
    ``<source>_<table>``.
    """

    variables: Mapping[str, Any] = field(default_factory=dict)
    inputs: Sequence[str] = ()
    sources: Sequence[SourceTable] = ()
    remote_tables: Mapping[str, str] = field(default_factory=dict)
    snapshots: Mapping[str, str] = field(default_factory=dict)
    destinations: Sequence[TableSpec] = ()
    mirrors: Sequence[MirrorConfig] = ()
    feeds: Mapping[str, str] = field(default_factory=dict)
    seeds: Sequence[tuple[Seed, str | DataFrame]] = ()
    models: Sequence[Model] = ()
    tests: Sequence[DataTest] = ()
    test_statements: Mapping[str, str] = field(default_factory=dict)
    freshness: Sequence[FreshnessRule] = ()


@dataclass(frozen=True)
class Project:
    """A project bound to a warehouse. Source snapshots are read from ``database`` if it is set."""

    config: ProjectConfig
    warehouse: Warehouse
    data_dir: str
    database: RemoteDatabase | None = None
    _attached: set[str] = field(default_factory=set, init=False, repr=False)

    def refresh(self) -> None:
        """Link the input tables, create the audit table and load the seeds."""
        for name in self.config.inputs:
            self.warehouse.link(name, get_table_path(self.data_dir, name))
        refresh_project(self.warehouse, self.config.seeds)

    def mirrors(self, names: Sequence[str] = ()) -> list[Mirror]:
        """Return the named mirrors, or all mirrors if ``names`` is empty."""
        configs = {config.name: config for config in self.config.mirrors}
        if unknown := [name for name in names if name not in configs]:
            raise ConfigError(f"the project has no mirrors {unknown}")
        destination_specs = self.config.destinations
        return [
            Mirror(self.warehouse, configs[name], destination_specs)
            for name in names or configs
        ]

    def sources(self, mirror: Mirror) -> SourceTables:
        """Read the current contents of a mirror's available source tables."""
        spark = self.warehouse.spark
        if self.database:
            return read_database_sources(spark, self.database, mirror.config)
        snapshots = self.config.snapshots
        tables = snapshots.keys() & {
            mapping.source_table for mapping in mirror.config.mappings
        }
        return {
            table: read_table(spark, self.data_dir, snapshots[table])
            for table in tables
        }

    def feed(self, mirror: Mirror) -> str | None:
        """Where a mirror's changes arrive; None if it only takes a snapshot."""
        if mirror.config.initial_snapshot_only:
            return None
        if mirror.config.name not in self.config.feeds:
            raise ConfigError(f"the mirror {mirror.config.name} has no feed")
        return get_table_path(self.data_dir, self.config.feeds[mirror.config.name])

    def replicate(
        self, names: Sequence[str] = (), run_time: datetime | None = None
    ) -> None:
        """Install the mirrors and apply pending changes from their feeds.

        All mirrors are validated before any data is written. Each destination gets a
        ``<name>_current`` view of its active rows for models to read.
        """
        validated = []
        for mirror in self.mirrors(names):
            # Computing JDBC partition bounds scans the source table, so only do it when needed.
            needs_snapshot = mirror.config.resync or not mirror.is_complete
            sources = self.sources(mirror) if needs_snapshot else None
            mirror.check(sources)
            validated.append((mirror, sources, self.feed(mirror)))
        for mirror, sources, feed_path in validated:
            mirror.run(sources, feed_path, run_time, live=bool(self.database))
            mirror.create_views()

    def resync(self, names: Sequence[str] = (), position: int | None = None) -> None:
        """Reload the mirrors' snapshots, then replay the changes they do not include."""
        for mirror in self.mirrors(names):
            is_live = bool(self.database)
            mirror.resync(
                self.sources(mirror), None, position, self.feed(mirror), is_live
            )

    def source(self, source_name: str, table_name: str) -> DataFrame:
        """Read a source table with its declared schema.

        Reads from the warehouse if the table exists there, and from the data directory otherwise.
        """
        source_def = find_source(self.config.sources, source_name, table_name)
        if self.warehouse.table(source_def.stored_as).exists:
            return conform_to_spec(
                self.warehouse.read(source_def.stored_as), source_def.spec
            ).typed()
        return read_source(
            self.warehouse.spark, self.data_dir, [source_def], source_name, table_name
        )

    def synthesize(self, num_rows: int, seed: int = 0) -> None:
        """Install the mirrors with synthetic rows so that models can run without real data."""
        spark, now = self.warehouse.spark, utc_now()
        for mirror in self.mirrors():
            if mirror.installed:
                raise ConfigError(
                    f"the mirror {mirror.config.name} is already installed"
                )
            sources = {
                replica.mapping.source_table: generate_rows(
                    spark,
                    replica.declared,
                    num_rows,
                    now,
                    seed,
                    key=replica.mapping.key,
                )
                for replica in mirror.replicas.values()
            }
            mirror.install(sources, now)
            mirror.create_views()

    def sql(
        self, statement: str, variables: Mapping[str, Any] | None = None
    ) -> DataFrame:
        """Run a SQL statement, with ``variables`` overriding the project variables."""
        self._attach(statement)
        return self.warehouse.sql(
            statement, {**self.config.variables, **(variables or {})}
        )

    def run(self, variables: Mapping[str, Any] | None = None, **options) -> RunResult:
        """Build models via ``run_models``, with ``variables`` overriding the project variables."""
        self._attach()
        variables = {**self.config.variables, **(variables or {})}
        return run_models(
            self.warehouse, self.config.models, variables=variables, **options
        )

    def describe(self, names: Sequence[str]) -> str:
        """Rebuild the named models and return the full schema registry as TOML."""
        models = self.config.models
        variables = self.config.variables
        self._attach()
        return registry_to_toml(
            export_schemas(self.warehouse, models, names, variables=variables).read()
        )

    def test(self, store_failures: bool = False) -> DataTestResults:
        """Run the data tests and optionally store the failing rows."""
        self._attach()
        statements = self.config.test_statements

        def resolve_table(name: str) -> DataFrame:
            return (
                self.sql(statements[name])
                if name in statements
                else self.warehouse.read(name)
            )

        results = run_tests(self.warehouse, self.config.tests, resolve_table)
        if store_failures:
            runnable_tests = [
                test for test in self.config.tests if test.name not in results.broken
            ]
            store_failing_rows(self.warehouse, runnable_tests, resolve_table)
        return results

    def check_freshness(self, check_time: datetime | None = None) -> DataFrame:
        """Return the freshness status of each table that has a freshness rule."""
        if not self.config.freshness:
            raise ConfigError("the project has no freshness rules")
        check_time = check_time or utc_now()
        status_dfs = []
        for rule in self.config.freshness:
            check = FreshnessCheck(check_time, rule.warn_after, rule.error_after)
            status_dfs.append(
                check.of(self.warehouse.read(rule.table), rule.table, rule.loaded_at)
            )
        return union_all(status_dfs)

    def build(self, threads: int = 4) -> None:
        """Refresh, replicate, build all models and test them; stop at the first step that fails."""
        self.refresh()
        self.replicate()
        self.run(threads=threads).raise_for_errors()
        self.test().raise_for_failures()

    def _attach(self, statement: str = "") -> None:
        """Register temporary views for remote tables and for declared sources referenced in SQL.

        The views are session-scoped because connection details must not be persisted.
        """
        model_statements = [
            model.definition
            for model in self.config.models
            if isinstance(model.definition, str)
        ]
        tokens = set(
            re.findall(r"\w+", " ".join([statement, *model_statements]).lower())
        )
        for source_def in self.config.sources:
            name = f"{source_def.source}_{source_def.spec.name}"
            path = get_table_path(self.data_dir, source_def.stored_as)
            in_data_dir = HadoopFileSystem(self.warehouse.spark, path).exists(path)
            if name.lower() in tokens and (
                in_data_dir or self.warehouse.table(source_def.stored_as).exists
            ):
                self.source(
                    source_def.source, source_def.spec.name
                ).createOrReplaceTempView(name)
        for name in self.config.remote_tables.keys() - self._attached:
            if not self.database:
                raise ConfigError(f"the remote table {name} needs a source database")
            schema, table = source_table(self.config.remote_tables[name]).split(".")
            self.database.scan(
                self.warehouse.spark, schema, table
            ).createOrReplaceTempView(name)
            self._attached.add(name)
