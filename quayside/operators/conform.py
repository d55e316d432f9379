"""Conform rows to a table spec: types, limits, nullability and defaults."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    lit,
    struct,
    when,
)

from quayside.errors import ContractError
from quayside.frames import column
from quayside.functions.casts import safe_cast, rejection_reason, fill_required_nulls
from quayside.functions.text import names_where
from quayside.functions.times import literal, timestamp_literal, utc_now
from quayside.schema.specs import ColumnSpec, TableSpec

# Placeholder default that resolves to the load timestamp.
RUN_TIME = "now()"


@dataclass(frozen=True)
class ConformedRows:
    """Raw rows with a ``_typed`` struct of their values cast to the declared types."""

    rows: DataFrame
    spec: TableSpec

    def value(self, name: str) -> Column:
        """Return a declared column's cast value, or null if the raw value is invalid."""
        return F.col("_typed")[name].alias(name)

    @property
    def reasons(self) -> Column:
        """A row's validation errors in column order, such as ``age:range``; empty if valid."""
        errors = [
            concat(
                lit(f"{col.name}:"),
                rejection_reason(column(col.name), self.value(col.name), col.type),
            )
            for col in self.spec.columns
        ]
        return array_compact(array(*errors)).alias("reasons")

    @property
    def refused(self) -> Column:
        """The names of the columns whose non-null value was cast to null."""
        cast_failed = {
            name: column(name).isNotNull() & self.value(name).isNull()
            for name in self.spec.names
        }
        return names_where(cast_failed).alias("refused")

    @property
    def conforms(self) -> Column:
        """Whether a row passes validation."""
        is_valid = lit(True)
        for col in self.spec.columns:
            has_value = self.value(col.name).isNotNull()
            is_valid &= (
                has_value | column(col.name).isNull()
                if col.type.nullable
                else has_value
            )
        return is_valid

    def typed(self, *extra: Column | str) -> DataFrame:
        """Return all rows with the declared columns (null if invalid), followed by ``extra``."""
        return self.rows.select("_typed.*", *extra)

    def accepted(self) -> DataFrame:
        """Return the valid rows with the declared columns."""
        return self.rows.filter(self.conforms).select("_typed.*")

    def rejected(self) -> DataFrame:
        """Return the invalid rows with their raw values and rejection ``reasons``."""
        return self.rows.filter(~self.conforms).select("*", self.reasons).drop("_typed")

    def sorted_out(self) -> DataFrame:
        """Route each row to an ``accepted`` or ``rejected`` struct, leaving the other null."""
        raw_columns = map(column, self.rows.drop("_typed").columns)
        return self.rows.select(
            when(self.conforms, F.col("_typed")).alias("accepted"),
            when(~self.conforms, struct(*raw_columns, self.reasons)).alias("rejected"),
        )

    def enforce(self) -> None:
        """Raise ``ContractError`` on the first invalid row found, naming columns but not values."""
        invalid_row = self.rejected().select("reasons").first()
        if invalid_row:
            raise ContractError(
                f"rows break the contract of {self.spec.name}: {invalid_row.reasons}"
            )


def conform_to_spec(df: DataFrame, spec: TableSpec) -> ConformedRows:
    """Cast the columns of ``df`` to their declared types. Raise if a declared column is missing."""
    spec.require_in(df.columns)
    schema = df.schema
    typed_columns = [
        safe_cast(column(col.name), schema[col.name].dataType, col.type).alias(col.name)
        for col in spec.columns
    ]
    return ConformedRows(df.withColumn("_typed", struct(*typed_columns)), spec)


def fill_defaults(
    df: DataFrame, spec: TableSpec, run_time: datetime | None = None
) -> DataFrame:
    """Fill nulls in non-nullable columns with the declared default, or else the type's default."""
    run_time = run_time or utc_now()

    def fill_column(col: ColumnSpec) -> Column:
        value = column(col.name)
        if col.default is not None and not col.type.nullable:
            default = (
                timestamp_literal(run_time)
                if col.default == RUN_TIME
                else literal(col.default)
            )
            value = coalesce(value, default.cast(col.type.spark_type))
        return fill_required_nulls(value, col.type)

    spec.require_in(df.columns)
    return df.withColumns({col.name: fill_column(col) for col in spec.columns})
