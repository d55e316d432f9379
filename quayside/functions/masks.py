"""Built-in masking policies. Each takes a column and its type and returns the masked column."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import length, lit, repeat, when
from pyspark.sql.types import DataType, StringType

from quayside.errors import ConfigError

MaskingPolicy = Callable[[Column, DataType], Column]

STATIC_MASK = "********"
_STRING_TYPE = StringType()


def _require_string_type(policy_name: str, data_type: DataType) -> None:
    if not isinstance(data_type, StringType):
        raise ConfigError(
            f"{policy_name} needs a text column, not {data_type.simpleString()}"
        )


def full_mask(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Replace each code point with an asterisk, revealing only the length. Preserves nulls."""
    _require_string_type("full_mask", data_type)
    return repeat(lit("*"), length(value))


def static_mask(value: Column, data_type: DataType = _STRING_TYPE) -> Column:
    """Replace the value with eight asterisks, revealing only its presence. Preserves nulls."""
    _require_string_type("static_mask", data_type)
    return when(value.isNotNull(), STATIC_MASK)


def null_mask(value: Column, data_type: DataType) -> Column:
    """Replace every value with null, preserving the column type."""
    return lit(None).cast(data_type)
