"""Masking of sensitive columns using the policies declared in table specs."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from quayside.errors import ConfigError
from quayside.frames import column
from quayside.functions.masks import MaskingPolicy, full_mask, null_mask, static_mask
from quayside.operators.columns import undeclared
from quayside.schema.specs import TableSpec

_policies: dict[str, MaskingPolicy] = {
    "full_mask": full_mask,
    "null_mask": null_mask,
    "static_mask": static_mask,
}


def register_policy(name: str, policy: MaskingPolicy) -> None:
    """Register a masking policy for table specs. A name cannot be rebound to another policy."""
    if _policies.setdefault(name, policy) is not policy:
        raise ConfigError(f"another masking policy is already registered as {name!r}")


def apply_masking(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply each column's declared masking policy, leaving columns without one unchanged.

    Raises ``ConfigError`` for an unknown policy. If the spec declares any columns, an undeclared
    column also raises, because it has not been reviewed for sensitive data.
    """
    if spec.columns and (undeclared_cols := undeclared(df.columns, spec.names)):
        raise ConfigError(f"{spec.name} does not declare the columns {undeclared_cols}")
    policy_by_column = {
        col.name: col.masking_policy for col in spec.columns if col.masking_policy
    }
    if unknown_policies := undeclared(policy_by_column.values(), _policies):
        raise ConfigError(
            f"{spec.name} names the unknown masking policies {unknown_policies}"
        )
    masked_cols = {
        field.name: _policies[policy_by_column[field.name]](
            column(field.name), field.dataType
        )
        for field in df.schema
        if field.name in policy_by_column
    }
    return df.withColumns(masked_cols)


def build_masked_models(
    df: DataFrame, specs: Iterable[TableSpec]
) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Build one masked projection of ``df`` per table spec.

    Returns the built models and the error messages of those that failed, both keyed by name.
    """
    models, errors = {}, {}
    for spec in specs:
        try:
            spec.require_in(df.columns)
            models[spec.name] = apply_masking(df.select(*map(column, spec.names)), spec)
        except ConfigError as error:
            errors[spec.name] = str(error)
    return models, errors
