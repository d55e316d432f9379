"""Strict casts to declared types. Invalid values become null.

Spark's built-in casts are too lenient for ingestion: they parse ``1999`` as a date, ``yes`` as true
and ``2.5f`` as a float. Strings are therefore validated against the target type's format first.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    coalesce,
    concat,
    convert_timezone,
    create_map,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    map_from_arrays,
    map_keys,
    map_values,
    octet_length,
    regexp_replace,
    schema_of_variant,
    size,
    struct,
    to_json,
    transform,
    transform_values,
    trim,
    try_variant_get,
    when,
    zip_with,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from quayside.frames import evaluate_once
from quayside.functions.json_text import variant_to_map, parse_json_strict
from quayside.functions.text import full_match
from quayside.functions.times import floor_timestamp
from quayside.schema.types import MAX_DECIMAL_DIGITS, DeclaredType

_INTEGER_PATTERN = "[+-]?[0-9]++"
_NUMBER_PATTERN = _INTEGER_PATTERN + r"(?:\.[0-9]++)?"
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Accepted string format for each scalar kind.
TYPE_PATTERNS = {
    "integer": _INTEGER_PATTERN,
    "decimal": _NUMBER_PATTERN,
    "float": f"{_NUMBER_PATTERN}(?:[eE]{_INTEGER_PATTERN})?",
    "boolean": "(?i:true|false)|1|0",
    "date": _DATE_PATTERN,
    "time": _DATE_PATTERN
    + r"[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,9})?",
}

# Accepted JSON types for each scalar kind, as reported by ``schema_of_variant``.
_JSON_TYPES = {
    "integer": r"BIGINT|DECIMAL\([23][0-9],0\)",
    "decimal": "BIGINT|DECIMAL.*",
    "float": "BIGINT|DECIMAL.*|DOUBLE",
    "boolean": "BOOLEAN",
}
_CONTAINER_TYPES = {"array": ArrayType, "map": MapType, "tuple": StructType}
_VARIANT = VariantType()


def is_finite(number: Column) -> Column:
    """Return false for both infinities and for NaN, which Spark orders above all numbers."""
    return (number > float("-inf")) & (number < float("inf"))


def safe_cast(
    value: Column, source_type: DataType, target_type: DeclaredType
) -> Column:
    """Cast from ``source_type`` to ``target_type``, returning null for null or invalid values.

    Strings are trimmed unless the target is free text. Arrays, maps and tuples are cast from JSON
    strings or the equivalent Spark types, and one invalid element makes the whole value null.
    """
    if source_type == target_type.spark_type and target_type.is_plain:
        return value
    if isinstance(source_type, VariantType):
        return _cast_from_json(value, target_type)
    if isinstance(source_type, StringType):
        return _cast_from_string(value, target_type)
    if isinstance(source_type, _CONTAINER_TYPES.get(target_type.kind, ())):
        return _cast_from_container(value, source_type, target_type)
    if target_type.kind in _CONTAINER_TYPES or not isinstance(source_type, AtomicType):
        return lit(None).cast(target_type.spark_type)
    return _cast_from_scalar(value, source_type, target_type)


def rejection_reason(
    value: Column, converted: Column, target_type: DeclaredType
) -> Column:
    """Return why a value is rejected (``null``, ``range`` or ``type``), or null if it is valid."""
    reason = when(converted.isNotNull(), None)
    reason = reason.when(value.isNull(), None if target_type.nullable else "null")
    if target_type.kind == "integer":
        reason = reason.when(
            full_match(trim(value.cast("string")), _INTEGER_PATTERN), "range"
        )
    return reason.otherwise("type")


def _apply_type_limits(value: Column, target_type: DeclaredType) -> Column:
    """Apply the declared precision and bounds to a value already cast to the target Spark type."""
    if target_type.kind == "float":
        return when(is_finite(value), value)
    if target_type.kind == "time" and target_type.digits < 6:
        value = floor_timestamp(
            value, timedelta(microseconds=10 ** (6 - target_type.digits))
        )
    if target_type.bounds and not target_type.is_plain:
        low, high = (
            lit(str(bound)).cast(target_type.spark_type) for bound in target_type.bounds
        )
        return when(value.between(low, high), value)
    return value


def _is_wide_integer(target_type: DeclaredType) -> bool:
    return target_type.kind == "integer" and target_type.spark_type == StringType()


def _parse_wide_integer(text: Column, target_type: DeclaredType) -> Column:
    """Strip leading zeros from an integer string and check its bounds by length, then by digits."""
    digits = regexp_replace(text, r"^[+-]?(?:0(?=[0-9]))*+", "")
    is_negative = text.startswith("-") & (digits != "0")
    limit = when(is_negative, str(-target_type.bounds[0])).otherwise(
        str(target_type.bounds[1])
    )
    in_range = struct(length(digits), digits) <= struct(length(limit), limit)
    signed = concat(when(is_negative, "-").otherwise(""), digits)
    return when(full_match(text, _INTEGER_PATTERN) & in_range, signed)


def _cast_from_string(text: Column, target_type: DeclaredType) -> Column:
    trimmed = trim(text)
    if _is_wide_integer(target_type):
        return _parse_wide_integer(trimmed, target_type)
    if target_type.kind in TYPE_PATTERNS:
        converted = _apply_type_limits(
            trimmed.try_cast(target_type.spark_type), target_type
        )
        return when(full_match(trimmed, TYPE_PATTERNS[target_type.kind]), converted)
    if target_type.kind in _CONTAINER_TYPES:
        return evaluate_once(
            parse_json_strict(text),
            lambda variant: _cast_from_json(variant, target_type),
        )
    if target_type.kind == "json":
        return when(parse_json_strict(text).isNotNull(), text)
    if target_type.names:
        return when(trimmed.isin(*target_type.names), trimmed)
    if target_type.pattern:
        return when(full_match(trimmed, f"(?i){target_type.pattern}"), lower(trimmed))
    if target_type.max_bytes is not None:
        return when(octet_length(text) <= target_type.max_bytes, text)
    return text


def _cast_from_scalar(
    value: Column, source_type: DataType, target_type: DeclaredType
) -> Column:
    if isinstance(source_type, TimestampType):
        value = convert_timezone(None, lit("UTC"), value.cast("timestamp_ntz"))
        source_type = TimestampNTZType()
    if target_type.kind == "float" and source_type in (
        FloatType(),
        target_type.spark_type,
    ):
        return value.cast(target_type.spark_type)
    if isinstance(source_type, NumericType) and _is_wide_integer(target_type):
        integral = value.try_cast(DecimalType(MAX_DECIMAL_DIGITS, 0))
        return when(
            integral == value, _parse_wide_integer(integral.cast("string"), target_type)
        )
    converted = value.try_cast(target_type.spark_type)
    if isinstance(source_type, NumericType) and target_type.kind in (
        "decimal",
        "float",
    ):
        return _apply_type_limits(converted, target_type)
    if isinstance(source_type, NumericType) and target_type.kind == "integer":
        return when(converted == value, _apply_type_limits(converted, target_type))
    if isinstance(source_type, DateType | TimestampNTZType) and target_type.kind in (
        "date",
        "time",
    ):
        return _apply_type_limits(converted, target_type)
    return _cast_from_string(value.cast("string"), target_type)


def _cast_from_json(variant: Column, target_type: DeclaredType) -> Column:
    if target_type.kind == "json":
        return when(~is_variant_null(variant), to_json(variant))
    if target_type.kind == "array":
        items = try_variant_get(variant, "$", "array<variant>")
        return _cast_from_container(items, ArrayType(_VARIANT), target_type)
    if target_type.kind == "map":
        return _cast_from_container(
            variant_to_map(variant), MapType(StringType(), _VARIANT), target_type
        )
    if target_type.kind == "tuple":
        schema = StructType([StructField(name, _VARIANT) for name in target_type.names])
        items = try_variant_get(variant, "$", "array<variant>")
        by_position = struct(
            *[get(items, i).alias(name) for i, name in enumerate(schema.names)]
        )
        fields = when(size(items) == len(schema), by_position).otherwise(
            variant.try_cast(schema)
        )
        return _cast_from_container(fields, schema, target_type)
    if _is_wide_integer(target_type):
        # Spark parses JSON numbers over 38 digits as floats, so wide integers may be quoted.
        return _parse_wide_integer(try_variant_get(variant, "$", "string"), target_type)
    if target_type.kind in _JSON_TYPES:
        converted = try_variant_get(variant, "$", target_type.spark_type.simpleString())
        value = _apply_type_limits(converted, target_type)
    else:
        value = _cast_from_string(try_variant_get(variant, "$", "string"), target_type)
    type_pattern = _JSON_TYPES.get(target_type.kind, "STRING")
    return when(full_match(schema_of_variant(variant), type_pattern), value)


def _is_valid_cast(
    value: Column, converted: Column, source_type: DataType, target_type: DeclaredType
) -> Column:
    if not target_type.nullable:
        return converted.isNotNull()
    is_null = (
        value.isNull() | is_variant_null(value)
        if source_type == _VARIANT
        else value.isNull()
    )
    return is_null | converted.isNotNull()


def _cast_from_container(
    value: Column, source_type: DataType, target_type: DeclaredType
) -> Column:
    if target_type.kind == "array":
        return _cast_elements(value, source_type.elementType, target_type.parts[0])
    if target_type.kind == "map":
        keys = _cast_elements(
            map_keys(value), source_type.keyType, target_type.parts[0]
        )
        values = _cast_elements(
            map_values(value), source_type.valueType, target_type.parts[1]
        )
        has_unique_keys = size(array_distinct(keys)) == size(value)
        return when(has_unique_keys, map_from_arrays(keys, values))
    if not set(target_type.names) <= set(source_type.names):
        return lit(None).cast(target_type.spark_type)
    all_valid, fields = value.isNotNull(), []
    for name, field_type in zip(target_type.names, target_type.parts):
        converted = safe_cast(value[name], source_type[name].dataType, field_type)
        all_valid &= _is_valid_cast(
            value[name], converted, source_type[name].dataType, field_type
        )
        fields.append(converted.alias(name))
    return when(all_valid, struct(*fields))


def _cast_elements(
    items: Column, source_type: DataType, target_type: DeclaredType
) -> Column:
    def null_if_any_invalid(converted: Column) -> Column:
        valid_flags = zip_with(
            items,
            converted,
            lambda raw, typed: _is_valid_cast(raw, typed, source_type, target_type),
        )
        return when(~array_contains(valid_flags, False), converted)

    return evaluate_once(
        transform(items, lambda item: safe_cast(item, source_type, target_type)),
        null_if_any_invalid,
    )


def type_default(target_type: DeclaredType) -> Column:
    """Return the type's implicit default: null if nullable, else zero, empty, false or the epoch."""
    if target_type.nullable:
        default = lit(None)
    elif target_type.kind == "array":
        default = array()
    elif target_type.kind == "map":
        default = create_map()
    elif target_type.kind == "tuple":
        default = struct(
            *[type_default(field_type) for field_type in target_type.parts]
        )
    elif target_type.kind in ("date", "time"):
        default = lit("1970-01-01")
    elif target_type.kind in ("text", "json"):
        default = lit(target_type.names[0] if target_type.names else target_type.blank)
    else:
        default = lit(0)
    return default.cast(target_type.spark_type)


def fill_required_nulls(value: Column, target_type: DeclaredType) -> Column:
    """Recursively replace nulls with the type default wherever ``target_type`` is non-nullable."""
    if target_type.kind == "array":
        value = transform(
            value, lambda item: fill_required_nulls(item, target_type.parts[0])
        )
    elif target_type.kind == "map":
        value = transform_values(
            value, lambda _, item: fill_required_nulls(item, target_type.parts[1])
        )
    elif target_type.kind == "tuple":
        fields = [
            fill_required_nulls(value[name], field_type).alias(name)
            for name, field_type in zip(target_type.names, target_type.parts)
        ]
        value = when(value.isNotNull(), struct(*fields))
    return value if target_type.nullable else coalesce(value, type_default(target_type))


def to_bounded_decimal(
    text: Column, precision: int = 38, scale: int = 18
) -> tuple[Column, Column]:
    """Cast an arbitrary-precision numeric string to a decimal, rounding half away from zero.

    Returns the decimal and a status: ``missing``, ``not_numeric``, ``overflow``,
    ``rounded`` or ``exact``. The decimal is null for the first three.
    """
    is_numeric = full_match(text, _NUMBER_PATTERN)
    # Only the first digit beyond the scale affects rounding.
    truncated = regexp_replace(text, rf"(\.[0-9]{{{scale + 1}}})[0-9]++", "$1")
    value = when(is_numeric, truncated.try_cast(DecimalType(precision, scale)))
    status = (
        when(text.isNull(), "missing")
        .when(~is_numeric, "not_numeric")
        .when(value.isNull(), "overflow")
        .when(text.rlike(rf"\.[0-9]{{{scale}}}0*+[1-9]"), "rounded")
        .otherwise("exact")
    )
    return value, status
