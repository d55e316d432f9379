"""A directory-based catalog of tables and views that can be queried with Spark SQL."""

import json
import re
import threading
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from quayside.errors import ConfigError
from quayside.files import HadoopFileSystem, is_own, generate_unique_path
from quayside.frames import column, quote
from quayside.functions.sql import register_functions
from quayside.functions.times import literal
from quayside.operators.masking import apply_masking
from quayside.schema.specs import ColumnSpec, TableSpec
from quayside.scratch import new_scratch_dir
from quayside.sources.tables import Layout, Table

_TABLE_NAME = re.compile("[A-Za-z][A-Za-z0-9_]*")

# The Catalyst rule that resolves CTE references, distinguishing them from table references.
_CTE_SUBSTITUTION_RULE = "org.apache.spark.sql.catalyst.analysis.CTESubstitution"

# Warehouses in the same session share its temp view namespace. This lock is held from
# registering a statement's tables until Spark has resolved them.
_RESOLUTION_LOCK = threading.RLock()

# Session UUID -> temp view name -> root of the warehouse that registered it.
_VIEW_OWNERS: dict[str, dict[str, str]] = defaultdict(dict)


@dataclass(frozen=True)
class Name:
    """A SQL parameter holding a table or column identifier, for use as ``IDENTIFIER(:x)``."""

    name: str


def _bind_parameters(parameters: Mapping[str, Any]) -> dict:
    return {
        key: quote(value.name) if isinstance(value, Name) else literal(value)
        for key, value in parameters.items()
    }


class Warehouse:
    """A catalog of the tables and views under ``root``, which all executors must have access to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFileSystem(spark, root)
        self._tables: dict[str, Table] = {}
        self._owners = _VIEW_OWNERS[spark._jsparkSession.sessionUUID()]

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch space."""
        return cls(spark, new_scratch_dir(spark, "warehouse"))

    def table(self, name: str) -> Table:
        """Return a handle to the named table, which need not exist yet."""
        if not _TABLE_NAME.fullmatch(name):
            raise ConfigError(f"{name!r} is no valid table name")
        if name not in self._tables:
            self._tables.setdefault(
                name, Table(self.spark, f"{self.root}/{name}", self._refresh)
            )
        return self._tables[name]

    def names(self) -> list[str]:
        """Return the sorted names of all tables and views."""
        return [name for name in self._folders() if self.table(name).exists]

    def is_view(self, name: str) -> bool:
        """Return whether ``name`` is a SQL view or a link to external files."""
        return (
            not self.table(name)
            .properties.keys()
            .isdisjoint({"statement", "linked_path"})
        )

    def read(self, name: str) -> DataFrame:
        """Read the current contents of a table or view."""
        table = self.table(name)
        properties = table.properties
        if "linked_path" in properties:
            return self.spark.read.schema(table.schema).parquet(
                properties["linked_path"]
            )
        if "statement" not in properties:
            return table.read()
        with _RESOLUTION_LOCK:
            self.register([name])
            return self.spark.table(quote(name))

    def store(self, name: str, df: DataFrame, layout: Layout = Layout()) -> Table:
        """Create or replace a table from ``df``, and return it."""
        table = self.table(name)
        table.replace(df, layout)
        return table

    def create_view(
        self,
        name: str,
        statement: str,
        variables: Mapping | None = None,
        masking_spec: TableSpec | None = None,
    ) -> None:
        """Create or replace a view, persisting only its SQL, variables and masking rules.

        Variables are serialized as JSON, so dates and timestamps are bound as strings.
        """
        used_vars = {
            key: value
            for key, value in (variables or {}).items()
            if f":{key}" in statement
        }
        columns = (
            [asdict(col_spec) for col_spec in masking_spec.columns]
            if masking_spec
            else []
        )
        definition = {
            "statement": statement,
            "variables": used_vars,
            "columns": columns,
        }
        definition = json.loads(json.dumps(definition, default=str))
        with _RESOLUTION_LOCK:
            self._register_view(name, definition, {name})
            schema = self.spark.table(quote(name)).schema
        self.table(name).create(schema, properties=definition)

    def link(self, name: str, path: str) -> None:
        """Expose external Parquet files as a view with their current schema."""
        schema = self.spark.read.parquet(path).schema
        self.table(name).create(schema, properties={"linked_path": path})

    def sql(
        self,
        statement: str,
        parameters: Mapping[str, Any] | None = None,
        columns: Sequence[str] | None = None,
    ) -> DataFrame:
        """Run a SQL statement against the warehouse, optionally selecting only ``columns``.

        A parameter ``:x`` accepts a scalar, a list or a ``Name``. Spark binds it as a typed value
        and never interprets it as SQL. An unknown table or column raises an error.
        """
        parameters = parameters or {}
        identifiers = [
            value.name for value in parameters.values() if isinstance(value, Name)
        ]
        with _RESOLUTION_LOCK:
            self.register(self._mentioned_in(" ".join([statement, *identifiers])))
            register_functions(self.spark, statement)
            df = self.spark.sql(statement, _bind_parameters(parameters))
        return df if columns is None else df.select(*map(column, columns))

    def tables_read_by(self, statement: str) -> set[str]:
        """Return a statement's input table names in lowercase, or an empty set if parsing fails."""
        parser = self.spark._jsparkSession.sessionState().sqlParser()
        cte_rule = getattr(self.spark._jvm, _CTE_SUBSTITUTION_RULE)
        try:
            plan = cte_rule.apply(parser.parsePlan(statement)).toString().lower()
        except AnalysisException:
            return set()
        return set(re.findall(r"'unresolvedrelation \[(\w+)\]", plan))

    def register(self, names: Iterable[str]) -> None:
        """Register tables and views as temp views, dropping those of other warehouses.

        The temp views reflect later writes made through this instance.
        """
        with _RESOLUTION_LOCK:
            for name in [
                name for name, root in self._owners.items() if root != self.root
            ]:
                self._forget(name)
            self._register(names, set())

    def _register(self, names: Iterable[str], visited: set[str]) -> None:
        for name in names:
            if name in visited:
                continue
            visited.add(name)
            table = self.table(name)
            if "statement" in table.properties:
                self._register_view(name, table.properties, visited)
            else:
                self.read(name).createOrReplaceTempView(quote(name))
                self._owners[name] = self.root

    def _register_view(self, name: str, definition: Mapping, visited: set[str]) -> None:
        statement = definition["statement"]
        variables = _bind_parameters(definition["variables"])
        self._register(self._mentioned_in(statement), visited)
        register_functions(self.spark, statement)
        if definition["columns"]:
            spec = TableSpec(
                name,
                tuple(ColumnSpec(**col_spec) for col_spec in definition["columns"]),
            )
            masked_df = apply_masking(self.spark.sql(statement, variables), spec)
            masked_df.createOrReplaceTempView(quote(name))
        else:
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {quote(name)} AS {statement}", variables
            )
        self._owners[name] = self.root

    def _refresh(self, table: Table) -> None:
        with _RESOLUTION_LOCK:
            if (
                self._owners.get(table.name) != self.root
                or "statement" in table.properties
            ):
                return
            if table.exists:
                self.register([table.name])
            else:
                self._forget(table.name)

    def _forget(self, name: str) -> None:
        self.spark.catalog.dropTempView(name)
        del self._owners[name]

    def _folders(self) -> list[str]:
        return [
            name for name in self.files.names(self.root) if _TABLE_NAME.fullmatch(name)
        ]

    def _mentioned_in(self, sql_text: str) -> list[str]:
        """Return the tables the SQL may reference, so registration avoids listing others' files."""
        tokens = set(re.findall(r"\w+", sql_text.lower()))
        return [
            name
            for name in self._folders()
            if name.lower() in tokens and self.table(name).exists
        ]


def export(df: DataFrame, output_dir: str, file_format: str = "parquet") -> DataFrame:
    """Export ``df`` as plain files in ``output_dir`` and return the data read back from them.

    A previous export from this run is replaced once the new one is written. Files from other runs
    are never deleted, so a directory containing any is rejected to avoid mixing exports.
    """
    spark = df.sparkSession
    output_dir = output_dir.rstrip("/")
    layout = Layout(file_format=file_format)
    fs = HadoopFileSystem(spark, output_dir)

    def list_data_files(parent: str) -> list[str]:
        return [
            f"{parent}/{name}"
            for name in fs.names(parent)
            if not name.startswith(("_", "."))
        ]

    existing_files = list_data_files(output_dir)
    if not all(map(is_own, existing_files)):
        raise ConfigError(
            f"{output_dir} holds files of another run; empty it or export elsewhere"
        )
    staging_dir = generate_unique_path(output_dir, "_draft-")
    try:
        layout.write(df, staging_dir)
        for path in existing_files:
            fs.remove_own(path)
        for index, path in enumerate(list_data_files(staging_dir)):
            fs.rename(
                path,
                generate_unique_path(
                    output_dir, f"part-{index:05}-", f".{file_format}"
                ),
            )
    finally:
        fs.remove_own(staging_dir)
    return spark.read.load(output_dir, file_format, df.schema, **layout.options)
