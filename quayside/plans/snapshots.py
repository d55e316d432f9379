"""Type 2 slowly changing dimensions (SCD2), maintained from periodic table snapshots."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, stack, struct, when

from quayside.frames import column
from quayside.functions.times import timestamp_literal
from quayside.sources.tables import AuditCallback, Layout, Table


def take_snapshot(
    history: Table,
    df: DataFrame,
    key_cols: Sequence[str],
    run_time: datetime,
    audit: AuditCallback | None = None,
) -> None:
    """Record changes since the last snapshot in ``history``. ``df`` must have one row per key.

    Changed and deleted keys have their current row closed with ``valid_to`` set to ``run_time``.
    Changed and new keys get a new current row with ``valid_from`` set to ``run_time``. Current rows
    are stored in a separate partition, so closed rows are never read or rewritten. This is a no-op
    unless ``run_time`` is later than the last snapshot.
    """
    run_ts = timestamp_literal(run_time)
    null_ts = lit(None).cast("timestamp_ntz")
    if not history.exists:
        scd_cols = {"valid_from": run_ts, "valid_to": null_ts, "_closed_by": lit(0)}
        history.create(
            df.withColumns(scd_cols).schema, Layout(partition_by="_closed_by")
        )
    if history.properties.get("taken_at", "") >= run_time.isoformat():
        return
    run_number = history.properties.get("runs", 0) + 1

    join_key = struct(*map(column, key_cols)).alias("_key")
    row_struct = struct(*map(column, df.columns))
    current_df = history.read([0]).select(
        join_key, row_struct.alias("_old"), "valid_from"
    )
    joined_df = df.select(join_key, row_struct.alias("_new")).join(
        current_df, "_key", "full"
    )
    old_row, new_row = col("_old"), col("_new")
    has_changed = ~old_row.eqNullSafe(new_row)
    scd_cols = stack(
        lit(2),
        *(old_row, col("valid_from"), when(has_changed, run_ts)),
        *(when(has_changed, new_row), run_ts, null_ts),
    )
    closed_by = when(col("valid_to").isNull(), 0).otherwise(run_number)
    output_df = (
        joined_df.select(scd_cols.alias("_row", "valid_from", "valid_to"))
        .filter("_row IS NOT NULL")
        .select("_row.*", "valid_from", "valid_to", closed_by.alias("_closed_by"))
    )
    history.overwrite(
        output_df, [0], {"taken_at": run_time.isoformat(), "runs": run_number}, audit
    )
