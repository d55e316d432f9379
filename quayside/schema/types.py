"""Declared type names, such as ``Nullable(UInt8)``, and the Spark types that hold their values.

Spark has no unsigned, enumerated or UUID types. Such a type is stored in a wider Spark type, and
the declared type keeps the limits that ``quayside.functions.casts`` enforces.
"""

import re
from dataclasses import dataclass, replace
from functools import cache

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    MapType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

from quayside.errors import ConfigError

MAX_DECIMAL_DIGITS = 38
TIMESTAMP_BOUNDS = ("0001-01-01 00:00:00", "9999-12-31 23:59:59.999999")


@dataclass(frozen=True)
class DeclaredType:
    """A Spark type and the declared constraints on its values."""

    kind: str
    spark_type: DataType
    nullable: bool = False
    bounds: tuple | None = None  # min and max value of an integer, date or timestamp
    digits: int = 0  # fractional-second precision of a timestamp
    pattern: str | None = None  # validation regex for a UUID or IP address
    blank: str = ""  # default value for string-backed types
    max_bytes: int | None = None  # byte limit of a fixed-size string
    names: tuple[str, ...] = ()  # enum members or tuple field names
    parts: tuple[
        "DeclaredType", ...
    ] = ()  # array element, map key/value, or tuple field types

    @property
    def is_plain(self) -> bool:
        """Whether every value of the underlying Spark type is allowed."""
        if isinstance(self.spark_type, IntegralType):
            return self.bounds[0] < 0
        constraints = (
            self.bounds,
            self.pattern,
            self.names,
            self.parts,
            self.kind == "json",
        )
        return self.max_bytes is None and not any(constraints)


def _make_integer_type(bits: int, signed: bool) -> DeclaredType:
    """Build an integer type, stored as a string without leading zeros if too wide for a decimal."""
    min_value, max_value = (
        (-(2 ** (bits - 1)), 2 ** (bits - 1) - 1) if signed else (0, 2**bits - 1)
    )
    native_types = {8: ByteType(), 16: ShortType(), 32: IntegerType(), 64: LongType()}
    precision = len(str(max_value))
    fallback_type = (
        DecimalType(precision, 0) if precision <= MAX_DECIMAL_DIGITS else StringType()
    )
    spark_type = native_types.get(bits if signed else 2 * bits, fallback_type)
    return DeclaredType("integer", spark_type, bounds=(min_value, max_value))


def _make_array_type(element_type: DeclaredType) -> DeclaredType:
    return DeclaredType(
        "array", ArrayType(element_type.spark_type), parts=(element_type,)
    )


def _make_tuple_type(fields: dict[str, DeclaredType]) -> DeclaredType:
    spark_type = StructType(
        [
            StructField(name, field_type.spark_type)
            for name, field_type in fields.items()
        ]
    )
    return DeclaredType(
        "tuple", spark_type, names=tuple(fields), parts=tuple(fields.values())
    )


def _make_timestamp_type(
    precision: int, min_value: str, max_value: str
) -> DeclaredType:
    return DeclaredType(
        "time",
        TimestampNTZType(),
        bounds=(min_value, max_value),
        digits=min(precision, 6),
    )


_UUID = "[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}"
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_IPV4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_IPV6_FULL = "[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){7}"
_IPV6_OPTIONAL_GROUPS = "(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,6})?"
_IPV6_COMPRESSED = (
    f"(?!(?::*+[0-9a-f]++){{8}}){_IPV6_OPTIONAL_GROUPS}::{_IPV6_OPTIONAL_GROUPS}"
)

_TEXT = DeclaredType("text", StringType())
_DOUBLE = DeclaredType("float", DoubleType())
_POINT = _make_tuple_type({"x": _DOUBLE, "y": _DOUBLE})

# Non-parameterized types, keyed by canonical name.
_SIMPLE_TYPES = {
    **{
        f"Int{bits}": _make_integer_type(bits, signed=True)
        for bits in (8, 16, 32, 64, 128, 256)
    },
    **{
        f"UInt{bits}": _make_integer_type(bits, signed=False)
        for bits in (8, 16, 32, 64, 128, 256)
    },
    "Int": _make_integer_type(32, signed=True),
    "Float": DeclaredType("float", FloatType()),
    "Float32": DeclaredType("float", FloatType()),
    "Float64": _DOUBLE,
    "Bool": DeclaredType("boolean", BooleanType()),
    "Boolean": DeclaredType("boolean", BooleanType()),
    "String": _TEXT,
    "JSON": DeclaredType("json", StringType(), blank="{}"),
    "UUID": replace(_TEXT, pattern=_UUID, blank="00000000-0000-0000-0000-000000000000"),
    "IPv4": replace(_TEXT, pattern=_IPV4, blank="0.0.0.0"),
    "IPv6": replace(_TEXT, pattern=f"{_IPV6_FULL}|{_IPV6_COMPRESSED}", blank="::"),
    "Date": DeclaredType("date", DateType(), bounds=("1970-01-01", "2149-06-06")),
    "Date32": DeclaredType("date", DateType(), bounds=("1900-01-01", "2299-12-31")),
    "DateTime": _make_timestamp_type(0, "1970-01-01 00:00:00", "2106-02-07 06:28:15"),
    "Timestamp": _make_timestamp_type(6, *TIMESTAMP_BOUNDS),
    "Point": _POINT,
    "Ring": _make_array_type(_POINT),
    "Polygon": _make_array_type(_make_array_type(_POINT)),
    "MultiPolygon": _make_array_type(_make_array_type(_make_array_type(_POINT))),
}
_SIMPLE_TYPES_BY_LOWER_NAME = {
    name.lower(): declared for name, declared in _SIMPLE_TYPES.items()
}

_CANONICAL_NAMES = {
    ByteType(): "Int8",
    ShortType(): "Int16",
    IntegerType(): "Int32",
    LongType(): "Int64",
    FloatType(): "Float32",
    DoubleType(): "Float64",
    BooleanType(): "Boolean",
    StringType(): "String",
    BinaryType(): "String",
    DateType(): "Date32",
    TimestampNTZType(): "DateTime64(6)",
    TimestampType(): "DateTime64(6)",
    VariantType(): "JSON",
}


def _split_arguments(text: str) -> list[str]:
    """Split on top-level commas, ignoring those inside parentheses or quotes."""
    arguments, depth = [""], 0
    for token in re.findall(r"'[^']*'|.", text, re.DOTALL):
        depth += (token == "(") - (token == ")")
        if token == "," and depth == 0:
            arguments.append("")
        else:
            arguments[-1] += token
    return [argument.strip() for argument in arguments if argument.strip()]


def _fields(arguments: list[str]) -> dict[str, DeclaredType]:
    """Parse tuple fields. Unnamed fields get positional names: ``_1``, ``_2`` and so on."""
    fields = {}
    for position, argument in enumerate(arguments, start=1):
        named_match = re.fullmatch(r"(\w+)\s+(\w.*)", argument, re.DOTALL)
        name, type_name = (
            named_match.groups() if named_match else (f"_{position}", argument)
        )
        fields[name] = declared_type(type_name)
    return fields


@cache
def declared_type(text: str) -> DeclaredType:
    """Parse a case-insensitive type name, such as ``Map(String, Nullable(Int64))``."""
    type_match = re.fullmatch(r"\s*(\w+)\s*(?:\((.*)\))?\s*", text, re.DOTALL)
    name, arguments = (
        (type_match[1].lower(), _split_arguments(type_match[2] or ""))
        if type_match
        else ("", [])
    )
    match name, arguments:
        case _, [] if name in _SIMPLE_TYPES_BY_LOWER_NAME:
            return _SIMPLE_TYPES_BY_LOWER_NAME[name]
        case "nullable", [inner]:
            return replace(declared_type(inner), nullable=True)
        case ("lowcardinality", [inner]) | ("simpleaggregatefunction", [_, inner]):
            return declared_type(inner)
        case "decimal", [precision, scale] if precision.isdigit() and scale.isdigit():
            if int(scale) <= int(precision) <= MAX_DECIMAL_DIGITS:
                return DeclaredType("decimal", DecimalType(int(precision), int(scale)))
        case "datetime", [_]:
            return _SIMPLE_TYPES["DateTime"]
        case "datetime64", [precision] | [precision, _] if precision.isdigit():
            return _make_timestamp_type(
                int(precision), "1900-01-01 00:00:00", "2299-12-31 23:59:59.999999"
            )
        case "fixedstring", [size] if size.isdigit():
            return replace(_TEXT, max_bytes=int(size))
        case "enum" | "enum8" | "enum16", [_, *_]:
            if members := re.findall("'([^']*)'", text):
                return replace(_TEXT, names=tuple(members))
        case "object" | "variant", _:
            return _SIMPLE_TYPES["JSON"]
        case "array", [element]:
            return _make_array_type(declared_type(element))
        case "map", [key, value]:
            entry_types = declared_type(key), declared_type(value)
            spark_type = MapType(entry_types[0].spark_type, entry_types[1].spark_type)
            return DeclaredType("map", spark_type, parts=entry_types)
        case "tuple", [_, *_]:
            return _make_tuple_type(_fields(arguments))
        case "nested", [_, *_]:
            return _make_array_type(_make_tuple_type(_fields(arguments)))
    raise ConfigError(f"{text!r} is no type that a table can store")


def get_canonical_type_name(spark_type: DataType) -> str:
    """Return the canonical declared type name for a Spark type."""
    match spark_type:
        case DecimalType():
            return f"Decimal({spark_type.precision},{spark_type.scale})"
        case ArrayType():
            return f"Array({get_canonical_type_name(spark_type.elementType)})"
        case MapType():
            return f"Map({get_canonical_type_name(spark_type.keyType)}, {get_canonical_type_name(spark_type.valueType)})"
        case StructType():
            fields = ", ".join(
                f"{field.name} {get_canonical_type_name(field.dataType)}"
                for field in spark_type
            )
            return f"Tuple({fields})"
    if spark_type not in _CANONICAL_NAMES:
        raise ConfigError(f"no declared type matches {spark_type.simpleString()}")
    return _CANONICAL_NAMES[spark_type]
