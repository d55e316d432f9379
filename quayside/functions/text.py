"""Helpers for regex matching and qualified table identifiers."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    btrim,
    concat,
    lit,
    size,
    split,
    transform,
    try_element_at,
    when,
)


def full_match(text: Column, pattern: str) -> Column:
    """Check that the whole string matches ``pattern``. Unlike ``$``, allows no trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [when(condition, name) for name, condition in conditions.items()]
    return array_compact(array(*names)).cast("array<string>")


def _pieces(identifier: Column, quote: str, most: int) -> Column:
    parts = split(identifier, r"\.")
    unquoted = transform(parts, lambda part: btrim(part, lit(quote)))
    return when(size(parts) <= most, unquoted)


def parse_source_identifier(identifier: Column) -> tuple[Column, Column]:
    """Extract schema and table from ``[[database.]schema.]table``; null if it has more parts."""
    parts = _pieces(identifier, quote='"', most=3)
    return try_element_at(parts, lit(-2)), try_element_at(parts, lit(-1))


def parse_destination_table(identifier: Column) -> Column:
    """Extract the table name from ``[database.]table``; null if it has more parts."""
    return try_element_at(_pieces(identifier, quote="`", most=2), lit(-1))


def qualified_table_name(schema: Column | str, table: Column | str) -> Column:
    """Build the ``schema.table`` name used in the change stream; null if either part is null."""
    return concat(schema, lit("."), table)
