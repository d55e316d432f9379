"""Skew-resistant joins for data with hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    sequence,
    sqrt,
    struct,
    when,
)

from quayside.frames import column, can_broadcast, row_hash, union_all
from quayside.operators.ordered import Timeline, last_seen
from quayside.operators.skew import select_hot_keys, estimate_hot_keys, compute_salt
from quayside.operators.versions import latest


def _explode_range(count: Column) -> Column:
    """Emit one row per integer in ``[0, count)``, or a single row with 0 if ``count`` is null."""
    return explode(sequence(lit(0), coalesce(count, lit(1)) - 1))


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, which may have hot keys, to a lookup table with few rows per key.

    The lookup is broadcast if it fits the session's broadcast threshold. Otherwise hot keys are
    salted, and only their lookup rows are replicated for each salt value.
    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Pass ``sample_from`` to detect
    hot keys on a DataFrame that has the same keys as ``df`` but is cheaper to scan.
    """
    join_keys = list(join_keys)
    if can_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), join_keys, how)
    hot_keys = estimate_hot_keys(df if sample_from is None else sample_from, join_keys)
    if hot_keys is None:
        return df.join(lookup_df, join_keys, how)
    num_splits = col("_pieces")
    salted_df = hot_keys.mark(df, _pieces=hot_keys.pieces).withColumn(
        "_salt", compute_salt(df, num_splits)
    )
    replicated_df = hot_keys.mark(lookup_df, _pieces=hot_keys.pieces).withColumn(
        "_salt", _explode_range(num_splits)
    )
    return (
        salted_df.drop("_pieces")
        .join(replicated_df.drop("_pieces"), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def full_outer_join(
    left_df: DataFrame, right_df: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Perform a many-to-many full outer join where either side may have hot keys.

    Adaptive query execution cannot split a skewed full outer join, so each hot key is salted over
    a 2D grid. A left row is assigned to one grid row and a right row to one grid column, so every
    pair matches in exactly one cell. The two sides must not share a column name.
    """
    left_df = left_df.withColumn("_key", column(left_key))
    right_df = right_df.withColumn("_key", column(right_key))
    key_counts_df = (
        union_all(
            [
                left_df.selectExpr("_key", "1 AS _left"),
                right_df.selectExpr("_key", "1 AS _right"),
            ]
        )
        .groupBy("_key")
        .agg(F.count("_left").alias("_left"), F.count("_right").alias("_right"))
    )
    left_count = col("_left").cast("double")
    right_count = col("_right").cast("double")
    is_matched = col("_key").isNotNull() & (left_count > 0) & (right_count > 0)
    output_count = when(is_matched, left_count * right_count).otherwise(
        left_count + right_count
    )
    hot_keys = select_hot_keys(
        key_counts_df.withColumn("_rows", output_count), ["_key"]
    )
    join_condition = column(left_key) == column(right_key)
    if hot_keys is None:
        return left_df.drop("_key").join(right_df.drop("_key"), join_condition, "full")

    # Size the grid in proportion to the two sides' row counts to minimize replication.
    grid_rows = ceil(
        sqrt(hot_keys.pieces * left_count / greatest(right_count, lit(1)))
    ).cast("int")
    grid_rows = greatest(least(grid_rows, hot_keys.pieces), lit(1))
    grid_cols = ceil(hot_keys.pieces / grid_rows).cast("int")

    def salt_and_replicate(
        df: DataFrame, side: str, num_salts: Column, num_replicas: Column
    ) -> DataFrame:
        marked_df = hot_keys.mark(
            df,
            _dealt=when(is_matched, num_salts).otherwise(hot_keys.pieces),
            _repeated=when(is_matched, num_replicas),
        )
        salted_df = marked_df.withColumn(
            f"_{side}_dealt", compute_salt(df, col("_dealt"))
        ).select(
            "*",
            _explode_range(col("_repeated")).alias(f"_{side}_copy"),
            col("_repeated").isNull().alias(f"_{side}_whole"),
        )
        return salted_df.drop("_key", "_dealt", "_repeated")

    joined_df = salt_and_replicate(left_df, "left", grid_rows, grid_cols).join(
        salt_and_replicate(right_df, "right", grid_cols, grid_rows),
        join_condition
        & expr("_left_dealt = _right_copy AND _left_copy = _right_dealt"),
        "full",
    )
    # Drop unmatched replicas: the same row has its matches in other grid cells.
    keep_condition = "(_left_dealt IS NOT NULL AND _right_dealt IS NOT NULL) OR _left_whole OR _right_whole"
    return joined_df.filter(keep_condition).select(
        [column(name) for name in left_df.columns + right_df.columns if name != "_key"]
    )


def as_of_join(
    df: DataFrame,
    versions_df: DataFrame,
    join_keys: Sequence[str],
    time_col: str,
    tie_break_cols: Sequence[str] = (),
    following: bool = False,
) -> DataFrame:
    """Add a ``match`` struct with the version of each row's key in effect at its ``time_col``.

    The match is the latest version at or before the row's time, with ties resolved by the highest
    ``tie_break_cols``. With ``following``, it is the first version strictly after the row instead.
    ``match`` holds the version's other columns, or is null if there is no match. Null keys and
    times never match. The inputs are unioned into one timeline to avoid generating candidate pairs.
    """
    versions_df = versions_df.dropna(subset=[*join_keys, time_col])
    value_cols = [
        column(name)
        for name in versions_df.columns
        if name not in (*join_keys, time_col)
    ]
    probe_df = df.withColumns({"_asks": lit(True), "_spread": row_hash(df)})
    deduped_versions_df = latest(
        versions_df, [*join_keys, time_col], tie_break_cols or [time_col]
    ).select(*join_keys, time_col, struct(*value_cols).alias("_answer"))
    # Versions have a null _asks, so they sort before probe rows with the same time.
    timeline = Timeline.of(
        union_all([probe_df, deduped_versions_df]),
        join_keys,
        [time_col, "_asks", "_spread"],
        sample_from=union_all([probe_df, versions_df.select(*join_keys, time_col)]),
    )
    scan = timeline.backward if following else timeline.forward
    joined_df = scan(match=last_seen(col("_answer"))).rows.filter("_asks")
    match = when(column(time_col).isNotNull(), col("match"))
    return joined_df.select(*map(column, df.columns), match.alias("match"))
