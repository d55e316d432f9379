"""Read seeds: manually maintained lookup tables stored as delimited files with a header.

Spark's CSV reader tolerates misplaced quotes and does not report which line was malformed. This
module reads the files as text and either parses each line strictly or rejects it with a reason.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    max_by,
    regexp_extract_all,
    regexp_replace,
    size,
    struct,
    substring,
    transform,
    trim,
    when,
)
from pyspark.sql.types import StringType, StructField

from quayside.errors import ConfigError
from quayside.frames import as_schema, with_expensive_column
from quayside.functions.casts import safe_cast, rejection_reason
from quayside.functions.text import full_match
from quayside.operators.joins import lookup_join
from quayside.schema.types import (
    TIMESTAMP_BOUNDS,
    declared_type,
    get_canonical_type_name,
)
from quayside.scratch import materialize


@dataclass(frozen=True)
class Seed:
    """The schema and parsing options for a seed's files.

    ``column_types`` is a DDL schema, such as ``code string NOT NULL, rate int``. Each file's header
    must contain every column exactly once, in any order. If ``by_header`` is false, the header is
    ignored and columns are matched by position. ``formats`` maps columns to validation regexes.
    """

    name: str
    column_types: str
    delimiter: str = ","
    unique_key: Sequence[str] = ()
    formats: Mapping[str, str] = field(default_factory=dict)
    by_header: bool = True

    def __post_init__(self):
        if len(self.delimiter) != 1 or self.delimiter == '"':
            raise ConfigError(
                f"the delimiter of {self.name} must be one character, and no quote"
            )


def read_lines(spark: SparkSession, seed_dir: str) -> DataFrame:
    """Read all files in ``seed_dir`` as rows with ``file_name``, ``line_no`` and ``line_text``.

    ``line_id`` orders rows by file, then by line. Large files are read in splits, so lines are
    numbered within each split and then offset by the line count of the preceding splits.
    """
    split_keys = ["_path", "_offset"]
    lines_df = materialize(
        spark.read.text(seed_dir).selectExpr(
            "_metadata.file_name",
            "_metadata.file_path AS _path",
            "_metadata.file_block_start AS _offset",
            "monotonically_increasing_id() AS _serial",
            "value AS line_text",
        )
    )
    split_stats_df = lines_df.groupBy(*split_keys).agg(
        F.min("_serial").alias("first"), F.count("*").alias("size")
    )
    preceding_line_count = F.sum("size").over(
        Window.partitionBy("_path").orderBy("_offset")
    ) - col("size")
    line_offsets_df = materialize(
        split_stats_df.select(
            *split_keys, (preceding_line_count - col("first")).alias("_shift")
        )
    )
    line_no = (col("_serial") + col("_shift") + 1).alias("line_no")
    return lookup_join(lines_df, line_offsets_df, split_keys).select(
        struct("_path", line_no).alias("line_id"), "file_name", line_no, "line_text"
    )


def parse_lines(lines_df: DataFrame, seed: Seed) -> DataFrame:
    """Parse each data line into a typed ``row`` struct, with a rejection ``reason`` if invalid.

    Fields are never trimmed, and empty fields become null. Quoted fields may contain the delimiter
    and doubled quotes. Empty lines and valid headers are dropped. An invalid header is rejected
    along with every line in its file, with a reason such as ``header:missing:rate``.
    """
    schema = as_schema(seed.column_types)
    if seed.by_header:
        lines_df = lookup_join(
            lines_df, materialize(_parse_headers(lines_df, seed)), ["file_name"]
        )
        header_error = when(isnull("_header"), "header:absent").otherwise(
            col("_header.refusal")
        )
        positions, field_count = col("_header.places"), col("_header.width")
    else:
        header_error, positions, field_count = (
            lit(None),
            range(len(schema)),
            len(schema),
        )
    line_filter = when(col("line_no") == 1, header_error.isNotNull()).otherwise(
        col("line_text") != ""
    )
    fields_df = with_expensive_column(
        lines_df.filter(line_filter), "_fields", _fields(col("line_text"), seed)
    )
    values, field_errors = zip(
        *(
            _typed(get("_fields", positions[index]), target_field, seed)
            for index, target_field in enumerate(schema)
        )
    )
    parse_error = when(isnull("_fields"), "misplaced_quote")
    parse_error = parse_error.when(size("_fields") != field_count, "field_count")
    parsed_columns = {
        "row": struct(*values),
        "reason": coalesce(header_error, parse_error, *field_errors),
    }
    return fields_df.withColumns(parsed_columns).drop("_fields", "_header")


def _fields(line: Column, seed: Seed) -> Column:
    """Split a line into fields, returning null if it has a misplaced quote."""
    delimiter = re.escape(seed.delimiter)
    field_pattern = f'("(?:[^"]|"")*+"|[^"{delimiter}]*+){delimiter}'
    line = concat(line, lit(seed.delimiter))
    fields = transform(regexp_extract_all(line, lit(field_pattern), 1), _unquote_field)
    return when(full_match(line, f"(?:{field_pattern})++"), fields)


def _parse_headers(lines_df: DataFrame, seed: Seed) -> DataFrame:
    """Return a ``_header`` struct per file with column positions, field count and any error."""
    header_text = regexp_replace(
        max_by("line_text", "line_id"), "^\N{BYTE ORDER MARK}", ""
    )
    headers_df = (
        lines_df.filter("line_no = 1")
        .groupBy("file_name")
        .agg(header_text.alias("text"))
    )
    headers_df = with_expensive_column(headers_df, "names", _fields(col("text"), seed))

    def get_column_error(name: str) -> Column:
        count = size(F.filter("names", lambda header_name: header_name == name))
        return when(count == 0, f"missing:{name}").when(count > 1, f"repeated:{name}")

    column_names = as_schema(seed.column_types).names
    header_error = coalesce(
        when(isnull("names"), "misplaced_quote"), *map(get_column_error, column_names)
    )
    positions = [array_position("names", name).cast("int") - 1 for name in column_names]
    header = struct(
        array(*positions).alias("places"),
        size("names").alias("width"),
        concat(lit("header:"), header_error).alias("refusal"),
    )
    return headers_df.select("file_name", header.alias("_header"))


def _unquote_field(text: Column) -> Column:
    unquoted = F.replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return (
        when(text.isin("", '""'), None)
        .when(text.startswith('"'), unquoted)
        .otherwise(text)
    )


def _typed(
    text: Column, target_field: StructField, seed: Seed
) -> tuple[Column, Column]:
    """Cast a field to its target type, returning the value and rejection reason (null if valid)."""
    target_type = replace(
        declared_type(get_canonical_type_name(target_field.dataType)),
        nullable=target_field.nullable,
    )
    if target_type.kind in ("date", "time"):
        target_type = replace(target_type, bounds=TIMESTAMP_BOUNDS)
    is_well_formed = lit(True) if target_type.kind == "text" else text == trim(text)
    if target_field.name in seed.formats:
        is_well_formed &= full_match(text, seed.formats[target_field.name])
    value = when(is_well_formed, safe_cast(text, StringType(), target_type))
    field_error = concat(
        lit(f"{target_field.name}:"), rejection_reason(text, value, target_type)
    )
    return value.alias(target_field.name), field_error
