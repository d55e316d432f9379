"""Versioned logs: tables that keep every version of a row and mark deletes with tombstones."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime
from functools import reduce
from operator import and_
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_sub,
    explode,
    greatest,
    inline,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    when,
    xxhash64,
)

from quayside.frames import align_to_schema, column
from quayside.functions.text import names_where
from quayside.functions.times import timestamp_literal
from quayside.operators.ordered import Timeline, running_max, last_seen, running_sum
from quayside.schema.specs import Versioning

REPLICA_VERSIONING = Versioning()


def with_version_metadata(
    rows: DataFrame,
    synced_at: Column,
    version: Column | int = 0,
    is_deleted: Column | bool = False,
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Add the three metadata columns. Version 0 marks a snapshot, which any change supersedes."""
    return rows.withColumns(
        {
            versioning.synced_at: synced_at,
            versioning.is_deleted: lit(is_deleted).cast("tinyint"),
            versioning.version: lit(version).cast("bigint"),
        }
    )


def latest(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` per key, plus per-key ``aggregates``.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    values = struct(*[column(name) for name in rows.columns if name not in key])
    # Spark sorts by the grouping columns, which is fastest when the first has high cardinality.
    hash_prefix = (
        [xxhash64(*map(column, key)).alias("_key_hash")] if len(key) > 1 else []
    )
    latest_df = rows.groupBy(*hash_prefix, *map(column, key)).agg(
        max_by(values, struct(*map(column, order))).alias("_winner"),
        *[aggregate.alias(name) for name, aggregate in aggregates.items()],
    )
    latest_row = col("_winner")
    output_cols = [
        column(name) if name in key else latest_row[name].alias(name)
        for name in rows.columns
    ]
    return latest_df.select(*output_cols, *aggregates)


def has_valid_key(versioning: Versioning) -> Column:
    """Return whether all key columns are non-null; always true if nullable keys are allowed."""
    not_null_checks = [column(name).isNotNull() for name in versioning.key]
    return lit(True) if versioning.allow_nullable_key else reduce(and_, not_null_checks)


def find_null_key_rows(log_df: DataFrame, versioning: Versioning) -> DataFrame:
    """Return the rows rejected for a null key column, with their ``reasons``."""
    null_checks = {f"{name}:null": column(name).isNull() for name in versioning.key}
    return log_df.filter(~has_valid_key(versioning)).withColumn(
        "reasons", names_where(null_checks)
    )


def get_latest_versions(
    log_df: DataFrame, versioning: Versioning = REPLICA_VERSIONING, **aggregates: Column
) -> DataFrame:
    """Return the latest version per key, including tombstones but excluding invalid keys."""
    valid_df = log_df.filter(has_valid_key(versioning))
    return latest(valid_df, versioning.key, versioning.order, **aggregates)


def get_latest_versions_by_subset(
    log_df: DataFrame,
    label_col: str,
    subsets: Mapping[Any, Column],
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Return the latest version per key and subset in one pass, labeled in ``label_col``."""
    key_cols = [column(name) for name in versioning.key]
    values = struct(
        *[column(name) for name in log_df.columns if name not in versioning.key]
    )
    order = struct(*map(column, versioning.order))
    latest_per_subset = [
        struct(
            lit(name).alias(label_col),
            max_by(values, when(condition, order)).alias("_winner"),
        )
        for name, condition in subsets.items()
    ]
    return (
        log_df.filter(has_valid_key(versioning))
        .groupBy(*key_cols)
        .agg(array(*latest_per_subset).alias("_found"))
        .select(*key_cols, inline("_found"))
        .filter("_winner IS NOT NULL")
        .select(label_col, *key_cols, "_winner.*")
    )


def is_live(versioning: Versioning = REPLICA_VERSIONING) -> Column:
    """Return whether a row is live, i.e. not a tombstone."""
    return column(versioning.is_deleted) == 0 if versioning.is_deleted else lit(True)


def prune_columns(
    log_df: DataFrame,
    columns: Sequence[str],
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Select the key, ``columns`` and version metadata. Spark cannot prune through ``latest``."""
    required_cols = {
        *versioning.key,
        *columns,
        *versioning.order,
        versioning.is_deleted,
    }
    return log_df.select(
        [column(name) for name in log_df.columns if name in required_cols]
    )


def get_current_state(
    log_df: DataFrame,
    versioning: Versioning = REPLICA_VERSIONING,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return live rows. Tombstones are dropped after deduplication, so old rows never reappear."""
    log_df = log_df if columns is None else prune_columns(log_df, columns, versioning)
    return get_latest_versions(log_df, versioning).filter(is_live(versioning))


def filter_synced_before(
    log_df: DataFrame,
    cutoff: datetime | str | None,
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Return the rows synced before ``cutoff``, or all rows if it is None."""
    return (
        log_df
        if cutoff is None
        else log_df.filter(column(versioning.synced_at) < timestamp_literal(cutoff))
    )


def build_tombstones(
    log_df: DataFrame,
    condition: Column,
    run_time: datetime,
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Build a tombstone with the next version for each live row that matches ``condition``."""
    flagged_df = get_current_state(
        log_df.withColumn("_doomed", condition), versioning, ["_doomed"]
    )
    delete_keys_df = flagged_df.filter("_doomed").select(
        *versioning.key, versioning.version
    )
    next_version = column(versioning.version) + 1
    return align_to_schema(
        with_version_metadata(
            delete_keys_df, timestamp_literal(run_time), next_version, True, versioning
        ),
        log_df.schema,
    )


def history(
    log_df: DataFrame,
    tracked_cols: Sequence[str],
    initial_cols: Sequence[str] = (),
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Build SCD Type 2 history: one row per period a key was live with constant ``tracked_cols``.

    A period spans ``versions`` versions, from ``from_version`` (inclusive) to ``to_version``
    (exclusive). ``ended_by`` is ``change`` or ``delete``; both it and ``to_version`` are null for
    an open period. ``initial_cols`` are taken from the period's first version.
    """
    key = list(versioning.key)
    version = versioning.version
    projected_df = log_df.select(
        *key,
        *versioning.order,
        struct(lit(0).alias("_filler"), *initial_cols).alias("_at_start"),
        when(is_live(versioning), struct(*tracked_cols)).alias("_state"),
    )
    versions_df = latest(projected_df, [*key, version], versioning.order)
    state = col("_state")
    position = coalesce("_passed", lit(0))
    is_boundary = ~state.eqNullSafe(col("_previous._state"))
    boundary = struct(col(version).alias("version"), position.alias("place"), state)
    timeline = (
        Timeline.of(versions_df, key, [version], sample_from=log_df)
        .forward(_previous=last_seen(struct(state)), _passed=running_sum(lit(1)))
        .backward(
            _next=last_seen(when(is_boundary, boundary)),
            _last_place=running_max(position),
        )
    )
    end_position = coalesce("_next.place", greatest("_last_place", position) + 1)
    ended_by = when(col("_next._state").isNull(), "delete").otherwise("change")
    return timeline.rows.filter(is_boundary & state.isNotNull()).select(
        *key,
        col(version).alias("from_version"),
        col("_next.version").alias("to_version"),
        "_state.*",
        *[col("_at_start")[name].alias(name) for name in initial_cols],
        (end_position - position).alias("versions"),
        when(col("_next").isNotNull(), ended_by).alias("ended_by"),
    )


def compute_daily_totals(
    log_df: DataFrame,
    by: Sequence[str],
    sums: Mapping[str, Column],
    first_day: date,
    last_day: date,
    versioning: Versioning = REPLICA_VERSIONING,
) -> DataFrame:
    """Compute the end-of-day ``live_rows`` count and ``sums`` per ``state_date`` and group.

    Instead of building a snapshot for each day, the log is reduced to one row per key and day in
    the range, which also bounds the window sizes. Each new version adds its values and retracts
    those of the version it supersedes, and only the aggregated deltas are accumulated across days.
    """
    day = greatest(col(versioning.synced_at).cast("date"), lit(first_day))
    contribution = struct(
        *by, *[coalesce(expr, lit(0)).alias(name) for name, expr in sums.items()]
    )
    entry = struct(
        *versioning.order, when(is_live(versioning), contribution).alias("share")
    )
    daily_latest_df = (
        log_df.filter(day <= lit(last_day))
        .groupBy(*versioning.key, day.alias("_day"))
        .agg(F.max(entry).alias("_entry"))
    )
    preceding_window = Window.partitionBy(*versioning.key).orderBy("_day")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    changes_df = daily_latest_df.withColumn(
        "_beaten", F.max("_entry").over(preceding_window)
    ).filter("_beaten IS NULL OR _entry > _beaten")
    deltas_df = (
        changes_df.selectExpr(
            "_day", "stack(2, 1, _entry.share, -1, _beaten.share) AS (_sign, it)"
        )
        .filter("it IS NOT NULL")
        .select("_day", "_sign", "it.*")
        .groupBy(*by, "_day")
        .agg(
            F.sum("_sign").alias("live_rows"),
            *[
                F.sum(col(name) * col("_sign").cast("bigint")).alias(name)
                for name in sums
            ],
        )
    )
    day_window = Window.partitionBy(*by).orderBy("_day")
    valid_until = coalesce(date_sub(lead("_day").over(day_window), 1), lit(last_day))
    total_cols = ["live_rows", *sums]
    return (
        deltas_df.withColumns(
            {name: F.sum(name).over(day_window) for name in total_cols}
        )
        .withColumn("_until", valid_until)
        .filter("live_rows > 0")
        .select(
            explode(sequence("_day", "_until")).alias("state_date"), *by, *total_cols
        )
    )
