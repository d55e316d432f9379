"""Reconciliation of desired and existing state by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_and, bool_or, col, explode, lit, struct, when

from quayside.errors import ConfigError
from quayside.frames import column, union_all
from quayside.functions.text import names_where


def compare_membership(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return each distinct row with ``in_left`` and ``in_right`` flags.

    Both inputs must have the same columns. The comparison is null-safe.
    """
    tagged_dfs = [
        left_df.withColumn("_left", lit(True)),
        right_df.withColumn("_left", lit(False)),
    ]
    return (
        union_all(tagged_dfs)
        .groupBy(*map(column, left_df.columns))
        .agg(
            bool_or("_left").alias("in_left"), bool_or(~col("_left")).alias("in_right")
        )
    )


def compute_set_operations(
    left_df: DataFrame, right_df: DataFrame, left_name: str, right_name: str
) -> DataFrame:
    """Compute union, intersection and both differences in one shuffle, labeled by ``set_name``."""
    in_left = col("in_left")
    in_right = col("in_right")
    set_conditions = {
        "either": in_left | in_right,
        "both": in_left & in_right,
        f"only_{left_name}": ~in_right,
        f"only_{right_name}": ~in_left,
    }
    set_name = explode(names_where(set_conditions)).alias("set_name")
    return compare_membership(left_df, right_df).select(
        set_name, *map(column, left_df.columns)
    )


def join_desired_and_existing(
    desired_df: DataFrame, existing_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Full outer join two tables on a unique key, returning ``desired`` and ``existing`` structs.

    Each struct has the non-key columns of ``desired_df``, and is null if its side lacks the key.
    """
    value_struct = struct(
        *[column(name) for name in desired_df.columns if name not in join_keys]
    )
    # Wrap the keys in a struct to make the join null-safe.
    key_struct = struct(*map(column, join_keys)).alias("_key")
    return (
        desired_df.select(key_struct, value_struct.alias("desired"))
        .join(
            existing_df.select(key_struct, value_struct.alias("existing")),
            "_key",
            "full",
        )
        .select("_key.*", "desired", "existing")
    )


def sync_action(prune: bool) -> Column:
    """Return the sync action for a row of ``join_desired_and_existing``.

    Rows that exist but are not desired are kept unless ``prune`` is set.
    """
    desired = col("desired")
    existing = col("existing")
    return (
        when(existing.isNull(), "create")
        .when(desired.isNull(), "delete" if prune else "keep")
        .when(desired == existing, "unchanged")
        .otherwise("update")
    )


def plan_command(
    command: str, selected_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Plan the ``outcome`` of a bulk command for each selected key.

    ``deploy`` resumes existing keys and creates the others. ``delete`` skips missing keys.
    ``pause`` and ``resume`` are all-or-nothing: if any key is missing, the plan contains only
    the missing keys, marked ``not_found``.
    """
    keys_df = compare_membership(selected_df, existing_df).filter("in_left")
    exists = col("in_right")
    if command == "deploy":
        outcome = when(exists, "resume").otherwise("create")
    elif command == "delete":
        keys_df = keys_df.filter(exists)
        outcome = lit("delete")
    elif command in ("pause", "resume"):
        all_exist = keys_df.select(bool_and(exists)).scalar()
        keys_df = keys_df.filter(exists == all_exist)
        outcome = when(exists, command).otherwise("not_found")
    else:
        raise ConfigError(f"unknown command {command!r}")
    return keys_df.select(*map(column, selected_df.columns), outcome.alias("outcome"))
