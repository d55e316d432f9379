"""Strict JSON parsing and ASCII-only JSON serialization."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    create_map,
    expr,
    from_json,
    get,
    lit,
    lower,
    lpad,
    map_entries,
    octet_length,
    regexp_extract_all,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from quayside.frames import evaluate_once
from quayside.functions.text import full_match

# Field in which ``parse_json_struct`` stores the raw JSON when a value has the wrong type.
CORRUPT_RECORD_COLUMN = "_misfit"

_READ_OPTIONS = {
    "allowSingleQuotes": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}

# Printable ASCII, excluding the double quote and the backslash.
_UNESCAPED_CHAR_PATTERN = r"[ !#-\[\]-~]"
_SHORT_ESCAPES = {
    '"': r"\"",
    "\\": r"\\",
    "\n": r"\n",
    "\r": r"\r",
    "\t": r"\t",
    "\b": r"\b",
    "\f": r"\f",
}


def _is_flat(text: Column, brackets: str) -> Column:
    """Check that the first closing bracket is the last character, ruling out trailing content."""
    opening, closing = brackets
    prefix = substring(text.cast("binary"), 1, octet_length(text) - 1).cast("string")
    return text.startswith(opening) & text.endswith(closing) & ~prefix.contains(closing)


def _is_single_json_value(text: Column) -> Column:
    """Check for a single JSON value by parsing ``[text, checksum]``; the checksum must be second.

    This is needed because Spark stops parsing after the first value, and so accepts ``{} junk``.
    """
    checksum = xxhash64(text).cast("string")
    wrapped = concat(lit("["), text, lit(","), checksum, lit("]"))
    return get(from_json(wrapped, "array<string>", _READ_OPTIONS), 1) == checksum


def _single_object_or_null(text: Column) -> Column:
    """Return the text, or null for non-objects and trailing content. It may still be malformed."""
    starts_with_brace = text.rlike(r"\A[ \t\r\n]*+\{")
    return when(
        _is_flat(text, "{}") | (starts_with_brace & _is_single_json_value(text)), text
    )


def _read(text: Column, fields: StructType) -> Column:
    schema = StructType([*fields, StructField(CORRUPT_RECORD_COLUMN, StringType())])
    return from_json(text, schema, _READ_OPTIONS)


def _is_well_formed(text: Column) -> Column:
    """Check syntax by parsing with an empty schema, so only malformed objects count as corrupt."""
    return _read(text, StructType()).eqNullSafe(
        struct(expr(f"string(NULL) AS {CORRUPT_RECORD_COLUMN}"))
    )


def is_json_object(text: Column) -> Column:
    """Return whether the text is exactly one JSON object. The result is never null."""
    return _is_well_formed(_single_object_or_null(text))


def parse_json_struct(text: Column, fields: StructType) -> Column:
    """Parse exactly one JSON object into a struct of ``fields``. Return null for any other input.

    Missing fields are null. Fields of the wrong type are null and set ``CORRUPT_RECORD_COLUMN``.
    """
    return evaluate_once(
        _read(_single_object_or_null(text), fields),
        lambda record: when(
            record[CORRUPT_RECORD_COLUMN].isNull()
            | _is_well_formed(record[CORRUPT_RECORD_COLUMN]),
            record,
        ),
    )


def parse_json_map(text: Column) -> Column:
    """Parse exactly one JSON object into a map of strings. Return null for any other input."""
    return from_json(_single_object_or_null(text), "map<string,string>", _READ_OPTIONS)


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a variant. Return null for any other input.

    This is slower than ``parse_json_struct``, but preserves every value and its JSON type.
    """
    return try_parse_json(_single_object_or_null(text))


def parse_json_strict(text: Column) -> Column:
    """Parse exactly one JSON value into a variant. Return null for any other input."""
    is_single_value = (
        _is_flat(text, "{}") | _is_flat(text, "[]") | _is_single_json_value(text)
    )
    return when(is_single_value, try_parse_json(text))


def variant_to_map(variant: Column) -> Column:
    """Return the top-level fields of a variant object as a map from name to variant."""
    return try_variant_get(variant, "$", "map<string,variant>")


def _escape_code_unit(code_unit: Column) -> Column:
    return concat(lit(r"\u"), lpad(lower(F.hex(code_unit)), 4, "0"))


def _escape(piece: Column) -> Column:
    """Escape one special character, or return a run of safe characters unchanged."""
    escape_map = create_map(
        *[lit(text) for pair in _SHORT_ESCAPES.items() for text in pair]
    )
    code_point = F.ascii(piece)
    offset = code_point - 0x10000
    surrogates = concat(
        _escape_code_unit(shiftright(offset, 10) + 0xD800),
        _escape_code_unit(offset.bitwiseAND(0x3FF) + 0xDC00),
    )
    return coalesce(
        try_element_at(escape_map, piece),
        when(code_point.between(0x20, 0x7E), piece).when(
            offset < 0, _escape_code_unit(code_point)
        ),
        surrogates,
    )


def _quote_string(text: Column) -> Column:
    tokens = regexp_extract_all(text, lit(f"(?s){_UNESCAPED_CHAR_PATTERN}++|."), 0)
    escaped = array_join(transform(tokens, _escape), "")
    body = when(full_match(text, f"{_UNESCAPED_CHAR_PATTERN}*+"), text).otherwise(
        escaped
    )
    return concat(lit('"'), body, lit('"'))


def _join_in_brackets(opening: str, items: Column, closing: str) -> Column:
    return concat(lit(opening), array_join(items, ", "), lit(closing))


def to_json_string(value: Column, data_type: DataType) -> Column:
    """Serialize a value of any type to JSON, formatted like Python's ``json.dumps``.

    Unlike ``to_json``, this accepts scalars, writes every null, adds a space after commas and
    colons, and escapes all characters outside printable ASCII. The result is never null.
    """
    match data_type:
        case BooleanType() | NumericType():
            text = value.cast("string")
        case ArrayType():
            items = transform(
                value, lambda item: to_json_string(item, data_type.elementType)
            )
            text = _join_in_brackets("[", items, "]")
        case MapType():
            members = transform(
                map_entries(value),
                lambda entry: concat(
                    _quote_string(entry["key"].cast("string")),
                    lit(": "),
                    to_json_string(entry["value"], data_type.valueType),
                ),
            )
            text = _join_in_brackets("{", members, "}")
        case StructType():
            members = [
                concat(
                    lit(f"{json.dumps(field.name)}: "),
                    to_json_string(value[field.name], field.dataType),
                )
                for field in data_type
            ]
            text = when(value.isNotNull(), _join_in_brackets("{", array(*members), "}"))
        case _:
            text = _quote_string(value.cast("string"))
    return coalesce(text, lit("null"))
