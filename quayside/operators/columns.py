"""Select, rename and override columns."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from quayside.errors import ConfigError
from quayside.frames import column
from quayside.functions.times import literal


def undeclared(columns: Iterable[str], declared: Iterable[str]) -> list[str]:
    """Return the undeclared columns, which replication skips, sorted by name."""
    return sorted(set(columns) - set(declared))


def project_columns(
    df: DataFrame,
    include: Sequence[str] | None = None,
    exclude: Sequence[str] = (),
    public_names: bool = False,
    renames: Mapping[str, str] | None = None,
    overrides: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Select and rename columns, then apply constant overrides.

    ``include``, ``exclude`` and ``renames`` use the original names; ``exclude`` takes precedence.
    ``public_names`` strips leading underscores from columns that are not renamed. ``overrides``
    use the new names, and replace or add columns.
    """
    renames = renames or {}
    included = df.columns if include is None else include
    if unknown := undeclared([*included, *exclude, *renames], df.columns):
        raise ConfigError(f"no such columns: {unknown}")
    aliases = {
        name: renames.get(name, name.lstrip("_") if public_names else name)
        for name in included
        if name not in exclude
    }
    alias_counts = Counter(alias.lower() for alias in aliases.values())
    if collisions := [
        name for name, alias in aliases.items() if alias_counts[alias.lower()] > 1
    ]:
        raise ConfigError(f"the columns {collisions} would end up with one name")
    projected = df.select(
        [column(name).alias(alias) for name, alias in aliases.items()]
    )
    return projected.withColumns(
        {name: literal(value) for name, value in (overrides or {}).items()}
    )
