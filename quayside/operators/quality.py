"""Declarative data quality tests and the queries that find their failing rows."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field
from functools import reduce
from operator import and_, or_
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count_if,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from quayside.errors import ConfigError
from quayside.frames import (
    column,
    can_broadcast,
    literal_rows,
    alias_columns,
    union_all,
)
from quayside.functions.times import literal
from quayside.operators.joins import lookup_join
from quayside.operators.skew import estimate_hot_keys
from quayside.scratch import materialize, staged

TableResolver = Callable[[str], DataFrame]

# Supported test kinds and their required arguments.
ARGUMENTS_BY_KIND = {
    "not_null": set(),
    "accepted_values": {"values"},
    "range": {"min", "max"},
    "expression": {"holds"},
    "no_rows": set(),
    "unique": set(),
    "unique_key": set(),
    "relationships": {"to", "field"},
    "related_expression": {"to", "field", "holds"},
}
_VALUE_KINDS = ("not_null", "accepted_values", "range")
_ROW_LEVEL_KINDS = (*_VALUE_KINDS, "expression", "no_rows")


def _to_name_list(names: str | Sequence[str]) -> list[str]:
    return [names] if isinstance(names, str) else list(names)


@dataclass(frozen=True)
class DataTest:
    """A data quality test on one or more columns of a table.

    Nulls pass, with two exceptions: they fail ``not_null``, and ``unique_key`` (unlike ``unique``)
    treats null as a regular value. ``expression`` requires the SQL condition ``holds`` for every
    row. ``relationships`` requires a row in the table ``to`` with a matching ``field``, and
    ``related_expression`` takes a condition that refers to that row as ``related``. ``no_rows``
    is for a view or statement that selects invalid rows and should be empty.
    """

    name: str
    kind: str
    table: str
    column: str | Sequence[str] = ()
    arguments: Mapping[str, Any] = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in ARGUMENTS_BY_KIND:
            raise ConfigError(
                f"the test {self.name} has the unknown kind {self.kind!r}"
            )
        if set(self.arguments) != (required_args := ARGUMENTS_BY_KIND[self.kind]):
            raise ConfigError(
                f"the test {self.name} takes the arguments {sorted(required_args)}"
            )
        if not self.column and self.kind not in ("expression", "no_rows"):
            raise ConfigError(f"the test {self.name} needs a column")

    @property
    def columns(self) -> list[str]:
        return _to_name_list(self.column)

    def every_column(self, condition: Callable[[Column], Column]) -> Column:
        return reduce(and_, (condition(column(name)) for name in self.columns))


def _build_failure_condition(test: DataTest) -> Column:
    """Build the failure condition for a row-level test. A null result is not a failure."""
    args = test.arguments
    if test.kind == "not_null":
        return ~test.every_column(isnotnull)
    if test.kind == "accepted_values":
        return ~test.every_column(
            lambda col: col.isin([literal(value) for value in args["values"]])
        )
    if test.kind == "range":
        low = literal(args["min"])
        high = literal(args["max"])
        return ~test.every_column(lambda col: col.between(low, high))
    return lit(True) if test.kind == "no_rows" else ~expr(args["holds"])


def _get_related_table(test: DataTest, tables: TableResolver) -> DataFrame:
    """Return the referenced rows as ``related`` structs, with keys aliased to the test's columns."""
    key_pairs = zip(_to_name_list(test.arguments["field"]), test.columns, strict=True)
    join_keys = [
        column(related_col).alias(test_col) for related_col, test_col in key_pairs
    ]
    return tables(test.arguments["to"]).select(*join_keys, struct("*").alias("related"))


def _find_failing_keys(
    df: DataFrame, test: DataTest, tables: TableResolver
) -> DataFrame:
    """Return the duplicate or orphaned keys, each with its row count in ``_rows``."""
    if test.kind != "unique_key":
        df = df.filter(test.every_column(isnotnull))
    key_counts_df = df.groupBy(*test.columns).agg(F.count("*").alias("_rows"))
    if test.kind == "relationships":
        return key_counts_df.join(
            _get_related_table(test, tables), test.columns, "left_anti"
        )
    return key_counts_df.filter("_rows > 1")


def failing_rows(test: DataTest, tables: TableResolver) -> DataFrame:
    """Return the rows that fail the test, with all columns of the tested table."""
    return _filter_failing_rows(tables(test.table), test, tables)


def _filter_failing_rows(
    df: DataFrame, test: DataTest, tables: TableResolver
) -> DataFrame:
    if test.kind in _ROW_LEVEL_KINDS:
        return df.filter(_build_failure_condition(test))
    if test.kind == "related_expression":
        joined_df = lookup_join(
            df, _get_related_table(test, tables), test.columns, "inner"
        )
        failing_df = joined_df.filter(_build_failure_condition(test))
    else:
        # There are usually few failing keys. Materializing them exposes their size, so they can be
        # broadcast instead of shuffling the wide rows. The struct key makes the join null-safe.
        key_struct = struct(*test.columns).alias("_key")
        failing_keys_df = materialize(
            _find_failing_keys(df, test, tables).select(key_struct)
        )
        failing_df = lookup_join(
            df.select("*", key_struct), failing_keys_df, ["_key"], "left_semi"
        )
    return failing_df.select(*map(column, df.columns))


def group_tests_by_shuffle(
    tests: Sequence[DataTest], tables: TableResolver
) -> list[list[DataTest]]:
    """Group each ``related_expression`` test with the key tests that can share its shuffle.

    A group of several tests already scans the full table, so it also includes that table's value
    tests. Every other test gets its own group.
    """
    groups = [[test] for test in tests if test.kind == "related_expression"]
    standalone_groups = []
    for test in sorted(tests, key=lambda t: t.kind in _VALUE_KINDS):
        if group := next(
            (g for g in groups if _can_share_shuffle(g, test, tables)), None
        ):
            group.append(test)
        elif test.kind != "related_expression":
            standalone_groups.append([test])
    return groups + standalone_groups


def _can_share_shuffle(
    group: Sequence[DataTest], test: DataTest, tables: TableResolver
) -> bool:
    join_test, join_keys = group[0], group[0].columns
    if test.kind in _VALUE_KINDS:
        # A standalone test may use a broadcast join, which saves more than sharing a scan would.
        return len(group) > 1 and test.table == join_test.table
    if test.kind == "relationships":
        same_field = _to_name_list(test.arguments["field"]) == _to_name_list(
            join_test.arguments["field"]
        )
        same_lookup = same_field and test.arguments["to"] == join_test.arguments["to"]
        is_compatible = same_lookup and test.columns == join_keys
    else:
        is_compatible = test.kind in ("unique", "unique_key") and set(join_keys) <= set(
            test.columns
        )
    if not is_compatible or test.table != join_test.table:
        return False
    # Casting the join keys would trigger another shuffle and could make distinct keys equal.
    return (
        tables(test.table).select(join_keys).dtypes
        == _get_related_table(join_test, tables).select(join_keys).dtypes
    )


@contextmanager
def failing_together(
    group: Sequence[DataTest], tables: TableResolver
) -> Iterator[list[DataFrame]]:
    """Yield the ``failing_rows`` of each test in a shuffle group, for use in a ``with`` block.

    Run separately, each test would shuffle the full table once its lookup is too large to
    broadcast. Here it is shuffled only once. Only rows with hot keys are tested separately, and
    they are staged first so that each test does not have to rescan the table for them.
    """
    if len(group) == 1:
        yield [failing_rows(group[0], tables)]
        return
    df = tables(group[0].table)
    hot_keys = estimate_hot_keys(df, group[0].columns)
    non_hot_df = hot_keys.mark(df, "left_anti") if hot_keys else df
    with staged(_find_group_failures(non_hot_df, group, tables)) as flagged_df:
        output_cols = [column(name) for name in df.columns]
        failing_dfs = [
            flagged_df.filter(f"_fails_{index}").select(output_cols)
            for index in range(len(group))
        ]
        if hot_keys is None:
            yield failing_dfs
            return
        related_df = _get_related_table(group[0], tables)
        hot_related_df = hot_keys.mark(related_df, "left_semi").select("related.*")
        # With a small related table, all keys may be hot, and staging every row is not worthwhile.
        maybe_stage = nullcontext if can_broadcast(related_df) else staged
        with maybe_stage(hot_keys.mark(df, "left_semi")) as hot_df:
            yield [
                failing_df.union(
                    _filter_failing_rows(hot_df, test, lambda _: hot_related_df)
                )
                for failing_df, test in zip(failing_dfs, group)
            ]


def _find_group_failures(
    df: DataFrame, group: Sequence[DataTest], tables: TableResolver
) -> DataFrame:
    """Return the rows that fail any test in the group, with a ``_fails_<index>`` flag per test."""
    join_keys = group[0].columns

    def is_duplicate(test: DataTest) -> Column:
        # Put the join keys first so that the count and the join share one sort.
        key_window = Window.partitionBy(
            *join_keys, *(name for name in test.columns if name not in join_keys)
        )
        has_duplicates = F.count("*").over(key_window) > 1
        return (
            has_duplicates
            if test.kind == "unique_key"
            else has_duplicates & test.every_column(isnotnull)
        )

    # The join fans out to one row per match, but key and value tests must report a row only once.
    match_number = F.col("_match")
    flagged_df = df.repartition(*join_keys)
    failure_flags = {}
    is_first = match_number.isNull() | (match_number == 1)
    for index, test in enumerate(group):
        name = f"_fails_{index}"
        if test.kind == "related_expression":
            failure_flags[name] = when(
                match_number.isNotNull(), _build_failure_condition(test)
            )
        elif test.kind == "relationships":
            failure_flags[name] = match_number.isNull() & test.every_column(isnotnull)
        elif test.kind in _VALUE_KINDS:
            failure_flags[name] = _build_failure_condition(test) & is_first
        else:
            flagged_df = flagged_df.withColumn(name, is_duplicate(test))
            failure_flags[name] = F.col(name) & is_first
    row_number = F.row_number().over(Window.partitionBy(*join_keys).orderBy(*join_keys))
    flagged_df = flagged_df.join(
        _get_related_table(group[0], tables).withColumn("_match", row_number),
        join_keys,
        "left",
    )
    flagged_df = flagged_df.select(
        *map(column, df.columns), *alias_columns(failure_flags)
    )
    return flagged_df.filter(reduce(or_, map(F.col, failure_flags)))


def count_failures(tests: Iterable[DataTest], tables: TableResolver) -> DataFrame:
    """Return one row per ``test_name`` with its number of ``failures``.

    Uniqueness tests count duplicated values, and all other kinds count rows. All row-level tests
    on a table share one scan, and keys are aggregated before they are joined.
    """

    def build_report(df: DataFrame, failures: dict[str, Column]) -> DataFrame:
        results = [
            struct(
                lit(name).alias("test_name"), coalesce(count, lit(0)).alias("failures")
            )
            for name, count in failures.items()
        ]
        return df.agg(array(*results).alias("results")).select(inline("results"))

    reports, failures_by_table = [], defaultdict(dict)
    for test in tests:
        if test.kind in _ROW_LEVEL_KINDS:
            failures_by_table[test.table][test.name] = count_if(
                _build_failure_condition(test)
            )
        elif test.kind == "related_expression":
            reports.append(
                build_report(failing_rows(test, tables), {test.name: F.count("*")})
            )
        else:
            failures = F.sum("_rows") if test.kind == "relationships" else F.count("*")
            failing_keys_df = _find_failing_keys(tables(test.table), test, tables)
            reports.append(build_report(failing_keys_df, {test.name: failures}))
    reports += [
        build_report(tables(table), failures)
        for table, failures in failures_by_table.items()
    ]
    return union_all(reports)


def check_rows_exist(spark: SparkSession, checks: Mapping[str, DataFrame]) -> DataFrame:
    """Return whether any row is ``found`` per ``check_name``. Each check stops at its first row."""
    results = [
        struct(lit(name).alias("check_name"), df.exists().alias("found"))
        for name, df in checks.items()
    ]
    single_row_df = literal_rows(spark, [(0,)], "nothing int")
    return single_row_df.select(array(*results).alias("answers")).select(
        inline("answers")
    )
