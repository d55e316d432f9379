"""Column, table and row versioning specs for a project's tables."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import StructField, StructType

from quayside.errors import ConfigError
from quayside.schema.types import DeclaredType, declared_type


@dataclass(frozen=True)
class ColumnSpec:
    """A column definition.

    ``default`` replaces nulls on load, ``masking_policy`` names the policy that masks the
    column in published models, and ``type_override`` takes precedence over ``data_type``.
    Columns with ``primary_key`` set form the primary key. Columns with a ``sort_key`` position
    define the storage sort order, lowest position first.
    """

    name: str
    data_type: str
    default: Any = None
    masking_policy: str | None = None
    type_override: str | None = None
    primary_key: bool = False
    sort_key: int | None = None

    @property
    def type(self) -> DeclaredType:
        return declared_type(self.type_override or self.data_type)


@dataclass(frozen=True)
class TableSpec:
    """A table definition with a name and ordered columns."""

    name: str
    columns: tuple[ColumnSpec, ...]

    @classmethod
    def of(
        cls, name: str, columns: Mapping[str, str | Mapping[str, Any]]
    ) -> "TableSpec":
        """Build a spec from a mapping of column names to type names or ColumnSpec fields."""
        specs = [
            (
                ColumnSpec(column, spec)
                if isinstance(spec, str)
                else ColumnSpec(column, **spec)
            )
            for column, spec in columns.items()
        ]
        return cls(name, tuple(specs))

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def key(self) -> list[str]:
        return [column.name for column in self.columns if column.primary_key]

    @property
    def sort_key(self) -> list[str]:
        sort_columns = [
            (column.sort_key, column.name)
            for column in self.columns
            if column.sort_key is not None
        ]
        return [name for _, name in sorted(sort_columns)]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(spec.name, spec.type.spark_type) for spec in self.columns]
        )

    def require_in(self, columns: list[str]) -> None:
        """Raise a ConfigError listing any declared columns missing from ``columns``."""
        missing = [name for name in self.names if name not in columns]
        if missing:
            raise ConfigError(f"{self.name} lacks the declared columns {missing}")


@dataclass(frozen=True)
class Versioning:
    """Rules for selecting the current row per key in a table that stores every row version.

    Rows are ranked by ``version``, then ``synced_at``, then ``tie_break``, all descending.
    Columns that are not configured are skipped. Without ``is_deleted``, keys are never
    treated as deleted.
    """

    key: tuple[str, ...] = ("id",)
    version: str | None = "_version"
    is_deleted: str | None = "_is_deleted"
    synced_at: str | None = "_synced_at"
    tie_break: tuple[str, ...] = ()
    allow_nullable_key: bool = False

    def __post_init__(self):
        if not self.key or not self.order:
            raise ConfigError(
                "a versioned table needs a key and a column that orders its rows"
            )

    @property
    def order(self) -> list[str]:
        """The columns used to rank rows within a key, in order of precedence."""
        return [
            name for name in (self.version, self.synced_at, *self.tie_break) if name
        ]
