"""Models (named transformations) and their materializations."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, raise_error, when

from quayside.errors import ConfigError, ContractError
from quayside.frames import column, join_null_safe
from quayside.functions.casts import safe_cast
from quayside.functions.times import utc_now
from quayside.operators.conform import conform_to_spec
from quayside.operators.masking import apply_masking
from quayside.plans import incremental
from quayside.plans.batches import RangeBatches, BatchRange, build_missing_batches
from quayside.plans.incremental import Increment
from quayside.plans.ledger import Ledger
from quayside.plans.snapshots import take_snapshot
from quayside.schema.specs import TableSpec, Versioning
from quayside.schema.types import declared_type
from quayside.scratch import staged
from quayside.sources.tables import Layout, Table
from quayside.sources.warehouse import Warehouse

MATERIALIZATIONS = ("view", "table", "incremental", "snapshot", "batched")
STRATEGIES = ("append", "merge", "delete_insert", "insert_overwrite")


@dataclass(frozen=True)
class Run:
    """The run context available to a model while it is being built."""

    warehouse: Warehouse
    run_id: int = 1
    variables: Mapping[str, Any] = field(default_factory=dict)
    full_refresh: bool = False
    started_at: datetime = field(default_factory=utc_now)
    batch: BatchRange | None = None
    is_incremental: bool = False
    increment: Increment | None = None
    unordered: frozenset[str] = frozenset()  # Models that may be built after this one

    @property
    def parameters(self) -> Mapping[str, Any]:
        """The named SQL parameters: run variables, cursor values and batch bounds."""
        builtin_params = {"is_incremental": self.is_incremental}
        if self.increment:
            builtin_params |= {
                "cursor": self.increment.since,
                "next_cursor": self.increment.until,
            }
        if self.batch:
            builtin_params |= {
                "batch_start": self.batch.start,
                "batch_end": self.batch.end,
            }
        return {**self.variables, **builtin_params}

    def ref(self, name: str) -> DataFrame:
        """Read a table or view. A batched build filters its ``source`` to the current batch."""
        if name in self.unordered:
            raise ConfigError(
                f"the model {name} is read, but is missing from depends_on"
            )
        df = self.warehouse.read(name)
        return (
            df.filter(self.batch.contains)
            if self.batch and name == self.batch.source
            else df
        )

    def new_rows(self, name: str) -> DataFrame:
        """Return input rows above the stored cursor, or all on an initial load or full refresh."""
        df = self.ref(name)
        if not self.increment:
            return df
        return (
            self.increment.of(df)
            if self.is_incremental
            else self.increment.with_past(df)
        )


@dataclass(frozen=True)
class Model:
    """A transformation defined as a SQL statement or as a function that takes a ``Run``.

    SQL statements reference run variables as ``:name``. Batched builds also provide
    ``:batch_start`` and ``:batch_end``.

    An incremental model writes rows according to its ``strategy``. With a ``cursor`` column, it
    loads only rows above the stored high-water mark. If ``cursor_source`` names an input, the
    cursor tracks that input's column instead, and the model must select the affected rows itself,
    using ``Run.new_rows`` or ``:is_incremental``, ``:cursor`` and ``:next_cursor``.

    A merge also deletes keys whose ``deleted`` flag is set. With ``version`` columns, it tracks
    each key's latest version in a ledger and ignores late-arriving older rows. The model's
    ``full_refresh`` overrides the run's, so False protects a table that cannot be rebuilt.

    ``column_types`` casts columns to their declared types, and a failed cast fails the build.
    ``columns`` declares masking policies and, with ``enforce_contract``, the type and nullability
    constraints that rows must satisfy before they are published.
    """

    name: str
    definition: str | Callable[[Run], DataFrame]
    materialized: str = "view"
    depends_on: Sequence[str] = ()
    tags: Sequence[str] = ()
    enabled: bool = True
    layout: Layout = Layout()
    column_types: Mapping[str, str] = field(default_factory=dict)
    columns: TableSpec | None = None
    enforce_contract: bool = False
    stamp_run_id: bool = False
    strategy: str = "append"
    cursor: str | None = None
    cursor_source: str | None = None
    version: Sequence[str] = ()
    unique_key: Sequence[str] = ()
    deleted: str | None = None
    on_schema_change: str = "ignore"
    full_refresh: bool | None = None
    batches: RangeBatches | None = None

    def __post_init__(self):
        is_view = self.materialized == "view"
        requires_table = self.enforce_contract or self.column_types or self.stamp_run_id
        requires_key = (
            self.strategy in ("merge", "delete_insert")
            or self.materialized == "snapshot"
        )
        is_partitioned = bool(self.layout.partition_by)
        is_batched = self.materialized == "batched"
        lacks_batch_filter = (
            isinstance(self.definition, str) and ":batch_start" not in self.definition
        )
        checks = {
            "an unknown materialization": self.materialized not in MATERIALIZATIONS,
            "an unknown strategy": self.strategy not in STRATEGIES,
            "no statement to store as a view": is_view
            and not isinstance(self.definition, str),
            "settings that a view cannot apply": is_view and requires_table,
            "no unique key": requires_key and not self.unique_key,
            "no range to build in batches": is_batched and not self.batches,
            "a statement that ignores :batch_start": is_batched and lacks_batch_filter,
            "a cursor source but no cursor": self.cursor_source and not self.cursor,
            "versions but no merge": self.version and self.strategy != "merge",
            "no partitions to overwrite": self.strategy == "insert_overwrite"
            and not is_partitioned,
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ConfigError(f"the model {self.name} has {' and '.join(errors)}")

    def rows(self, run: Run) -> DataFrame:
        """Return the model's DataFrame with any configured casts, masking and run ID applied."""
        if isinstance(self.definition, str):
            df = run.warehouse.sql(self.definition, run.parameters)
        else:
            df = self.definition(run)
        for col_name, type_name in self.column_types.items():
            df = df.withColumn(
                col_name, _cast_to_declared_type(df, col_name, type_name)
            )
        if self.columns:
            df = apply_masking(df, self.columns)
        return df.withColumn("_run_id", lit(run.run_id)) if self.stamp_run_id else df

    def audit(self, staged_df: DataFrame) -> None:
        """Validate written but unpublished rows against the contract, if one is enforced."""
        if not (self.columns and self.enforce_contract):
            return
        col_specs = tuple(
            spec for spec in self.columns.columns if spec.name != self.deleted
        )
        actual_types = dict(staged_df.dtypes)
        for spec in col_specs:
            if actual_types.get(spec.name) != spec.type.spark_type.simpleString():
                actual_type = actual_types.get(spec.name, "missing")
                raise ContractError(
                    f"{self.name}.{spec.name} is {actual_type}, not {spec.data_type}"
                )
        conform_to_spec(staged_df, TableSpec(self.name, col_specs)).enforce()


def build(model: Model, run: Run) -> int | None:
    """Materialize a model and return the number of rows written, or None for a view."""
    table = run.warehouse.table(model.name)
    if model.materialized == "view":
        run.warehouse.create_view(
            model.name, model.definition, run.variables, model.columns
        )
        return None
    if model.full_refresh is not None:
        run = replace(run, full_refresh=model.full_refresh)
    if model.materialized == "batched":
        return _build_batched(model, run, table)
    if model.materialized == "incremental":
        return _build_incremental(model, run, table)
    if model.materialized == "snapshot":
        take_snapshot(
            table, model.rows(run), model.unique_key, run.started_at, model.audit
        )
    else:
        table.replace(
            _prepare_initial_load(model, model.rows(run)),
            model.layout,
            audit=model.audit,
        )
    return table.read_newest().count()


def _cast_to_declared_type(rows: DataFrame, col_name: str, type_name: str) -> Column:
    value = column(col_name)
    cast_value = safe_cast(
        value, rows.schema[col_name].dataType, declared_type(type_name)
    )
    cast_error = raise_error(f"a value of {col_name} does not fit {type_name}")
    return when(value.isNotNull(), coalesce(cast_value, cast_error))


def _build_incremental(model: Model, run: Run, table: Table) -> int:
    """Build an incremental model.

    The source cursor is committed atomically with the rows, so a failed run changes neither.
    """
    is_incremental = (
        table.exists and not run.warehouse.is_view(model.name) and not run.full_refresh
    )
    increment, properties = None, {}
    if model.cursor_source:
        if is_incremental and "cursor" not in table.properties:
            raise ConfigError(
                f"{model.name} has no stored cursor yet and needs a full refresh"
            )
        increment = Increment(
            model.cursor, table.properties["cursor"] if is_incremental else None
        )
        increment = increment.reaching(run.ref(model.cursor_source))
        if is_incremental and increment.until is None:
            return 0
        properties = {"cursor": increment.until}
    elif model.cursor:
        increment = Increment(
            model.cursor, table.highest(model.cursor) if is_incremental else None
        )
    run = replace(run, is_incremental=is_incremental, increment=increment)
    df = model.rows(run)
    df = increment.of(df) if increment and not model.cursor_source else df
    with _drop_stale_versions(model, run, df) as df:
        if is_incremental:
            return _apply_incremental_strategy(model, table, df, properties)
        table.replace(
            _prepare_initial_load(model, df), model.layout, properties, model.audit
        )
    return table.read_newest().count()


@contextmanager
def _drop_stale_versions(
    model: Model, run: Run, rows: DataFrame
) -> Iterator[DataFrame]:
    """Yield the rows at the latest version seen for their key, including deleted keys.

    The ledger is written first. If the merge then fails, the same rows are still accepted on retry.
    """
    if not model.version:
        yield rows
        return
    key_cols = list(model.unique_key)
    version_cols = list(model.version)
    versioning = Versioning(tuple(key_cols), None, None, None, tuple(version_cols))
    with staged(
        incremental.deduplicate_by_key(rows, key_cols, version_cols)
    ) as deduped_df:
        with run.warehouse.table(f"{model.name}_ledger").draft() as ledger:
            if not run.is_incremental:
                ledger.truncate()
            transitions_df = Ledger(ledger, versioning).advance(
                deduped_df, [], utc_now().isoformat()
            )
        max_versions_df = transitions_df.select(
            *key_cols, *[col("after")[name].alias(name) for name in version_cols]
        )
        latest_df = join_null_safe(
            deduped_df, max_versions_df, [*key_cols, *version_cols], "left_semi"
        )
        yield latest_df if run.is_incremental else deduped_df


def _apply_incremental_strategy(
    model: Model, table: Table, rows: DataFrame, properties: Mapping
) -> int:
    """Write new rows to the table using the model's incremental strategy."""
    key_cols = model.unique_key
    order_by = _get_merge_order(model)
    options = {"on_schema_change": model.on_schema_change, "audit": model.audit}
    options["properties"] = properties
    match model.strategy:
        case "merge":
            return incremental.merge(
                table, rows, key_cols, order_by, model.deleted, **options
            )
        case "delete_insert":
            return incremental.delete_insert(table, rows, key_cols, **options)
        case "insert_overwrite":
            incremental.insert_overwrite(table, rows, **options)
        case "append":
            incremental.append(table, rows, **options)
    return table.read_newest().count()


def _get_merge_order(model: Model) -> list[str]:
    """Return the ordering columns used to deduplicate a batch by key."""
    has_own_cursor = model.cursor and not model.cursor_source
    return list(model.version) or ([model.cursor] if has_own_cursor else [])


def _prepare_initial_load(model: Model, rows: DataFrame) -> DataFrame:
    """Return the rows for an initial load. For a merge, deduplicate and drop deleted rows."""
    if model.strategy != "merge":
        return rows
    rows = incremental.deduplicate_by_key(
        rows, model.unique_key, _get_merge_order(model)
    )
    deleted_col = model.deleted
    return (
        incremental.drop_deleted(rows, deleted_col).drop(deleted_col)
        if deleted_col
        else rows
    )


def _build_batched(model: Model, run: Run, table: Table) -> int:
    """Build the missing batches. A full refresh rebuilds all and publishes them atomically."""

    def build_into(target: Table) -> list[BatchRange]:
        return build_missing_batches(
            target,
            model.batches,
            lambda batch: model.rows(replace(run, batch=batch)),
            model.audit,
        )

    if run.full_refresh and table.exists:
        with table.draft() as draft:
            draft.truncate()
            built_batches = build_into(draft)
    else:
        built_batches = build_into(table)
    return (
        table.read([batch.number for batch in built_batches]).count()
        if built_batches
        else 0
    )
